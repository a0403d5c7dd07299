"""Exact null, distinct and skew statistics for every column of a table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    grouping,
    inline,
    lit,
    struct,
    when,
)

from tillbook.functions.measures import coalesce_zero, sum_where


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row of statistics per column, computed for all columns in a single scan.

    ``top_value_rows`` is the number of rows that hold the most frequent non-null value.
    """
    grouping_column = coalesce(
        *(when(grouping(name) == 0, name) for name in df.columns)
    )
    value_counts = df.groupingSets([[name] for name in df.columns], *df.columns).agg(
        grouping_column.alias("_column"), count("*").alias("_rows")
    )

    def build_stats(name: str) -> Column:
        in_grouping_set = col("_column") == name
        has_value = col(name).isNotNull()
        return struct(
            lit(name).alias("column_name"),
            sum_where(in_grouping_set, "_rows").alias("row_count"),
            sum_where(in_grouping_set & ~has_value, "_rows").alias("null_count"),
            count(name).alias("distinct_count"),
            coalesce_zero(F.max(when(has_value, col("_rows")))).alias("top_value_rows"),
        )

    profile = value_counts.agg(
        array([build_stats(name) for name in df.columns]).alias("columns")
    )
    return profile.select(inline("columns"))


def filled_rows(df: DataFrame) -> DataFrame:
    """Return each column's name, 1-based position and non-null row count."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(position).alias("column_position"),
            count(name).alias("filled_rows"),
        )
        for position, name in enumerate(df.columns, start=1)
    ]
    return df.agg(array(column_stats).alias("columns")).select(inline("columns"))
