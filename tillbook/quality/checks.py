"""Key constraint checks. Each returns its violations as rows, so an empty result is a pass.

Comparisons are sensitive to case and whitespace, and an empty string is not treated as null.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, when

from tillbook.functions.measures import all_not_null, sum_where
from tillbook.operators.keyed import union_by_name
from tillbook.sources import SOURCES, Sources
from tillbook.storage import materialize


@dataclass(frozen=True)
class Check:
    table: str
    column: str
    name: Literal["not_null", "unique"]

    def __str__(self) -> str:
        return f"{self.name}({self.table}.{self.column})"


DECLARED_CHECKS = (
    Check("raw_customers", "id", "not_null"),
    Check("raw_customers", "id", "unique"),
    Check("raw_orders", "id", "not_null"),
    Check("raw_orders", "id", "unique"),
)


class ChecksFailed(ValueError):
    """Raised when a required data quality check fails."""


@dataclass(frozen=True)
class CheckRun:
    report: DataFrame
    failed: tuple[Check, ...]

    @property
    def passed(self) -> bool:
        return not self.failed

    @property
    def summary(self) -> str:
        return (
            "All tests passed"
            if self.passed
            else f"Failed: {', '.join(map(str, self.failed))}"
        )

    def raise_if_failed(self) -> None:
        if self.failed:
            raise ChecksFailed(self.summary)


def not_null(rows: DataFrame, column: str) -> DataFrame:
    """Return the rows in which ``column`` is null."""
    return rows.filter(col(column).isNull())


def unique(rows: DataFrame, column: str) -> DataFrame:
    """Return each duplicated non-null value with its ``row_count``."""
    return _value_counts(rows, column).filter(col("row_count") > 1)


def find_orphan_keys(
    rows: DataFrame, column: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return each non-null foreign key that has no matching parent row, with its ``row_count``."""
    parent_keys_df = parent_df.select(col(parent_key).alias(column)).distinct()
    return _value_counts(rows, column).join(parent_keys_df, column, "anti")


def _value_counts(rows: DataFrame, column: str) -> DataFrame:
    return (
        rows.filter(all_not_null(column))
        .groupBy(column)
        .agg(count("*").alias("row_count"))
    )


def count_key_violations(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count null-key rows (``not_null``) and duplicate keys (``unique``) in one pass, as one row."""
    counts = rows.groupBy(*keys).agg(count("*").alias("_rows"))
    return counts.agg(
        sum_where(~all_not_null(*keys), "_rows").alias("not_null"),
        count_if(all_not_null(*keys) & (col("_rows") > 1)).alias("unique"),
    )


def require_unique_key(rows: DataFrame, keys: Sequence[str]) -> None:
    """Raise unless ``rows`` pass both the not-null and the unique check on ``keys``."""
    null_count, duplicate_count = count_key_violations(rows, keys).first()
    if null_count or duplicate_count:
        raise ChecksFailed(
            f"Key {list(keys)}: {null_count} rows lack it and {duplicate_count} values repeat"
        )


def run_checks(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> CheckRun:
    """Run all checks eagerly and report one row per check. A failed check does not stop the run."""
    check_names_by_column = defaultdict(list)
    for check in checks:
        check_names_by_column[check.table, check.column].append(check.name)
    report = materialize(
        union_by_name(
            count_key_violations(tables[table], [column])
            .unpivot([], check_names, "check_name", "failures")
            .select(
                lit(table).alias("table_name"),
                lit(column).alias("column_name"),
                "check_name",
                "failures",
                when(col("failures") == 0, "pass").otherwise("fail").alias("status"),
            )
            for (table, column), check_names in check_names_by_column.items()
        )
    )
    failed_checks = {
        Check(*row[:3]) for row in report.filter(col("status") == "fail").collect()
    }
    return CheckRun(report, tuple(check for check in checks if check in failed_checks))


def check_sources(
    sources: Sources, checks: Sequence[Check] = DECLARED_CHECKS
) -> CheckRun:
    checked_tables = {check.table for check in checks}
    tables = {
        source.table: sources.read(name)
        for name, source in SOURCES.items()
        if source.table in checked_tables
    }
    return run_checks(tables, checks)
