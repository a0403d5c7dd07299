"""Column helpers for null handling, conditional sums and comparisons."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, struct, when


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def added(terms: Iterable[Column]) -> Column:
    return reduce(operator.add, terms)


def all_not_null(*columns: str) -> Column:
    """Return a condition that is true where all of the columns are non-null."""
    return all_of(col(column).isNotNull() for column in columns)


def coalesce_zero(column: Column | str) -> Column:
    return coalesce(column, lit(0))


def sum_or_zero(column: Column | str) -> Column:
    return coalesce_zero(F.sum(column))


def sum_where(condition: Column, column: str) -> Column:
    """Sum the column over rows that match the condition, returning 0 if none match."""
    return sum_or_zero(when(condition, col(column)))


def most_frequent(value_col: str, count_col: str) -> Column:
    """Return the value with the highest count, breaking ties by the lowest value."""
    return min_by(value_col, struct(-col(count_col), col(value_col)))
