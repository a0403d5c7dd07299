"""Restate stored monthly sales to reflect late-arriving and corrected orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillbook.functions.dates import month_start
from tillbook.functions.measures import sum_or_zero
from tillbook.incremental.backlog import Backlog, steps
from tillbook.incremental.loads import latest_records
from tillbook.operators.joins import matching
from tillbook.operators.skew import materialize_if_large
from tillbook.storage import materialize, scratch_scope
from tillbook.storage.table import Table

_GROUP_KEYS = ["store_id", "order_month"]


def monthly_sales(orders: DataFrame) -> DataFrame:
    return orders.groupBy(
        "store_id", month_start("ordered_at").alias("order_month")
    ).agg(count("*").alias("order_rows"), sum_or_zero("order_total").alias("sales"))


@scratch_scope()
def restate(orders: DataFrame, log: DataFrame, path: str) -> DataFrame:
    """Update the monthly sales table at ``path`` and compare it with its initial snapshot.

    The first run builds the table from ``orders``. A backfill subtracts the orders superseded by
    the log, adds the log's latest records, and overwrites only the month partitions that changed.
    """
    baseline = Table(orders.sparkSession, f"{path}_opening")
    table = Table(orders.sparkSession, path, by_month="order_month")
    if not baseline.exists():
        baseline.replace(monthly_sales(orders))
    if not table.exists():
        table.replace(baseline.read())

    backlog = Backlog(log.select("batch_no"), table.progress)
    for batches in steps(backlog, at_once=True):
        backlog.take(batches)
        corrected = materialize(_apply_corrections(baseline.read(), orders, log))
        changed = compare_monthly_sales(table.read(), corrected).filter("restated")
        months = [
            month for (month,) in changed.select("order_month").distinct().collect()
        ]
        month_col = col("order_month")
        updates = corrected.filter(
            month_col.isin(months) | (month_col.isNull() & lit(None in months))
        )
        table.replace_months(months, updates, backlog.progress)
    return compare_monthly_sales(baseline.read(), table.read())


def _apply_corrections(
    baseline: DataFrame, orders: DataFrame, log: DataFrame
) -> DataFrame:
    latest_orders = materialize_if_large(latest_records(log, "order_id"))
    superseded = monthly_sales(matching(orders, latest_orders.select("order_id")))
    reversals = superseded.withColumns(
        {name: -col(name) for name in ("order_rows", "sales")}
    )
    return (
        baseline.unionByName(reversals)
        .unionByName(monthly_sales(latest_orders))
        .groupBy(_GROUP_KEYS)
        .agg(F.sum("order_rows").alias("order_rows"), F.sum("sales").alias("sales"))
        .filter(col("order_rows") > 0)
    )


def compare_monthly_sales(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two monthly sales snapshots, using zeros for groups missing from either side."""

    def suffix_measures(df: DataFrame, suffix: str) -> DataFrame:
        return df.withColumnsRenamed(
            {"order_rows": f"rows_{suffix}", "sales": f"sales_{suffix}"}
        )

    measures = ("rows_before", "rows_after", "sales_before", "sales_after")
    rows_before, rows_after, sales_before, sales_after = map(col, measures)
    return (
        suffix_measures(before, "before")
        .unionByName(suffix_measures(after, "after"), allowMissingColumns=True)
        .groupBy(_GROUP_KEYS)
        .agg(*(sum_or_zero(name).alias(name) for name in measures))
        .withColumn(
            "restated", (rows_before != rows_after) | (sales_before != sales_after)
        )
    )
