"""Close each trading day once load timestamps pass its late-arrival cutoff."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, to_date

from tillbook.functions.dates import day_start
from tillbook.functions.measures import all_not_null, sum_or_zero, sum_where
from tillbook.incremental.loads import first_arrivals
from tillbook.models.staging import stage_order_loads
from tillbook.operators.joins import lookup, matching
from tillbook.operators.keyed import union_by_name, upsert
from tillbook.session import run_concurrently
from tillbook.storage import materialize
from tillbook.streaming.runner import StreamJob

CLOSE_AFTER = timedelta(days=7)


def with_late_flag(
    df: DataFrame, loads: DataFrame, close_after: timedelta
) -> DataFrame:
    """Add ``is_late``: whether an earlier batch in ``loads`` had reached the order date's cutoff."""
    # This unpartitioned window only processes one row per batch.
    prior_batches = Window.orderBy("batch_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    high_water_marks = loads.groupBy("batch_no").agg(
        F.max(F.max("loaded_at")).over(prior_batches).alias("clock")
    )
    closes_at = day_start("order_date") + (timedelta(days=1) + close_after)
    is_late = coalesce(col("clock") >= closes_at, lit(False))
    return (
        lookup(df, high_water_marks, "batch_no")
        .withColumn("is_late", is_late)
        .drop("clock")
    )


def summarize_daily_sales(totals: DataFrame, close_after: timedelta) -> DataFrame:
    """Aggregate totals per batch and day into daily on-time and late order counts and sales."""

    def sum_metrics(prefix: str, condition: Column) -> list[Column]:
        return [
            sum_where(condition, name).alias(f"{prefix}_{name}")
            for name in ("orders", "sales")
        ]

    valid_totals = totals.filter(all_not_null("order_date") & (col("orders") > 0))
    return (
        with_late_flag(valid_totals, totals, close_after)
        .groupBy("order_date")
        .agg(
            *sum_metrics("on_time", ~col("is_late")),
            *sum_metrics("late", col("is_late")),
        )
    )


class DailyClose(StreamJob):
    """Compute daily sales from each order's first delivery, reporting late orders separately.

    As long as batches arrive in ascending order, a closed day's on-time metrics never change. If a
    batch arrives out of order, the affected days are restated as if it had arrived in order.
    """

    name = "daily_close"
    _ARRIVAL = "order_id string, batch_no int, load_seq bigint, order_date date, order_total bigint"
    _TOTALS = "batch_no int, order_date date, orders bigint, sales bigint, loaded_at timestamp_ntz"
    _DAY = """order_date date, on_time_orders bigint, on_time_sales bigint,
        late_orders bigint, late_sales bigint"""

    def __init__(
        self,
        spark: SparkSession,
        target: str | None = None,
        close_after: timedelta = CLOSE_AFTER,
    ):
        super().__init__(spark, target)
        self.close_after = close_after
        self.arrivals = self.table(
            "first_arrivals", self._ARRIVAL, ["order_id"], "order_date"
        )
        self.totals = self.table("batch_totals", self._TOTALS)
        self.late_orders = self.table("late_orders", self._ARRIVAL, ["order_id"])
        self.output = self.table("days", self._DAY)

    def transform(self, order_loads: DataFrame) -> DataFrame:
        order_date = to_date("ordered_at").alias("order_date")
        return stage_order_loads(order_loads).select(
            "order_id", "batch_no", "load_seq", order_date, "order_total", "loaded_at"
        )

    def absorb(self, batch_df: DataFrame, epoch: int) -> None:
        existing_df = materialize(
            matching(self.arrivals.read(), batch_df.select("order_id"))
        )
        candidates = batch_df.drop("loaded_at").unionByName(existing_df)
        first_arrivals_df = materialize(first_arrivals(candidates, "order_id"))
        self.totals.replace_once(
            self._new_totals(batch_df, first_arrivals_df, existing_df), epoch
        )

        # The high-water mark may have changed for every batch after the lowest batch_no here.
        (min_batch_no,) = batch_df.agg(F.min("batch_no")).first()
        later_arrivals = self.arrivals.read().filter(col("batch_no") > min_batch_no)
        affected_df = upsert(later_arrivals, first_arrivals_df, ["order_id"])
        totals = self.totals.read()
        late_df = (
            with_late_flag(affected_df, totals, self.close_after)
            .filter("is_late")
            .drop("is_late")
        )
        run_concurrently(
            self.spark,
            partial(self.late_orders.upsert_once, late_df, epoch, cleared=existing_df),
            partial(
                self.output.replace_once,
                summarize_daily_sales(totals, self.close_after),
                epoch,
            ),
        )
        # Commit arrivals last so that a replay of this micro-batch reads the same existing rows.
        self.arrivals.upsert_once(first_arrivals_df, epoch)

    def _new_totals(
        self, batch_df: DataFrame, added: DataFrame, replaced: DataFrame
    ) -> DataFrame:
        def to_deltas(arrivals: DataFrame, sign: int) -> DataFrame:
            sales = sign * col("order_total")
            return arrivals.withColumns({"orders": lit(sign), "sales": sales})

        dfs = [
            self.totals.read(),
            batch_df,
            to_deltas(added, 1),
            to_deltas(replaced, -1),
        ]
        return (
            union_by_name(dfs, fill_missing=True)
            .groupBy("batch_no", "order_date")
            .agg(
                sum_or_zero("orders").alias("orders"),
                sum_or_zero("sales").alias("sales"),
                F.max("loaded_at").alias("loaded_at"),
            )
        )
