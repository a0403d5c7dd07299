"""Streaming jobs that maintain each customer's status and sessionized visits.

The walk-in account is a hot key with a large share of all orders, and a stateful function would
process all of its rows in one task. These jobs use aggregates, which allow map-side aggregation.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    current_timestamp,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from tillbook.functions.dates import clock, month_start, time_bucket
from tillbook.functions.measures import all_not_null
from tillbook.models.marts import customer_type
from tillbook.models.staging import stage_orders
from tillbook.operators.joins import lookup, matching
from tillbook.operators.keyed import union_by_name
from tillbook.operators.skew import materialize_if_large
from tillbook.storage import materialize
from tillbook.storage.table import MONTH_COLUMN
from tillbook.streaming.runner import StreamJob

VISIT_GAP = timedelta(minutes=30)

_VISIT_KEYS = ["customer_id", "store_id"]


def customer_status(orders: DataFrame) -> DataFrame:
    """Compute each customer's status and first two orders from one row per customer and order id.

    Each input row holds the order's ``earliest`` and ``latest`` timestamps and ``new_orders``, its
    increment to the order count.
    """
    order_rank = row_number().over(
        Window.partitionBy("customer_id").orderBy("earliest", "order_id")
    )
    # Spark pushes the rank limit below the shuffle, keeping two rows per customer in each task.
    first_two_orders = (
        orders.filter(all_not_null("order_id", "earliest"))
        .withColumn("number", order_rank)
        .filter(col("number") <= 2)
        .groupBy("customer_id")
        .agg(
            F.max(when(col("number") == 2, col("earliest"))).alias("returning_since"),
            collect_list(struct("order_id", "earliest")).alias("first_two_orders"),
        )
    )
    order_count = F.sum("new_orders")
    totals = orders.groupBy("customer_id").agg(
        order_count.alias("count_lifetime_orders"),
        F.min("earliest").alias("first_ordered_at"),
        F.max("latest").alias("last_ordered_at"),
        customer_type(order_count > 1),
    )
    return totals.join(first_two_orders, "customer_id", "left")


def _merge_stored_orders(orders: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Merge each customer's stored totals and first two orders into ``orders``."""
    totals = existing_df.select(
        "customer_id",
        col("first_ordered_at").alias("earliest"),
        col("last_ordered_at").alias("latest"),
        col("count_lifetime_orders").alias("new_orders"),
    )
    first_two_orders = existing_df.select("customer_id", inline("first_two_orders"))
    return (
        union_by_name([orders, totals, first_two_orders], fill_missing=True)
        .groupBy("customer_id", "order_id")
        .agg(
            F.min("earliest").alias("earliest"),
            F.max("latest").alias("latest"),
            F.sum("new_orders").alias("new_orders"),
        )
    )


class CustomerStatus(StreamJob):
    """Track each customer's exact order count, type, and when they became a returning customer.

    The state store holds one small row per customer and order id to detect duplicate orders.
    """

    name = "customer_status"
    _SCHEMA = """customer_id string, count_lifetime_orders bigint, first_ordered_at timestamp_ntz,
        last_ordered_at timestamp_ntz, customer_type string, returning_since timestamp_ntz,
        first_two_orders array<struct<order_id: string, earliest: timestamp_ntz>>"""

    def __init__(self, spark: SparkSession, target: str | None = None):
        super().__init__(spark, target)
        self.output = self.table("status", self._SCHEMA, ["customer_id"])

    def transform(self, raw_orders: DataFrame) -> DataFrame:
        # current_timestamp() is constant within a micro-batch, so an id with only one distinct
        # seen_at value is new in the current micro-batch.
        is_new = F.min("seen_at") == F.max("seen_at")
        return (
            stage_orders(raw_orders)
            .filter(all_not_null("customer_id"))
            .withColumn("seen_at", current_timestamp())
            .groupBy("customer_id", "order_id")
            .agg(
                F.min("ordered_at").alias("earliest"),
                F.max("ordered_at").alias("latest"),
                (all_not_null("order_id") & is_new).cast("long").alias("new_orders"),
            )
        )

    def absorb(self, batch_df: DataFrame, epoch: int) -> None:
        orders = materialize(batch_df)
        if self.output.exists():
            existing_df = materialize_if_large(
                matching(self.output.read(), orders.select("customer_id"))
            )
            orders = materialize_if_large(_merge_stored_orders(orders, existing_df))
        self.output.upsert_once(customer_status(orders), epoch)

    def result(self) -> DataFrame:
        return self.output.read().drop("first_two_orders")


def merge_visits(intervals: DataFrame, gap: timedelta = VISIT_GAP) -> DataFrame:
    """Sessionize by customer and store, merging intervals that are at most ``gap`` apart.

    Intervals that start in the same ``gap``-sized time bucket always merge, so they are
    pre-aggregated. The window then processes at most one row per bucket, even for a hot key.
    """
    agg_exprs = (
        F.min("visit_start").alias("visit_start"),
        F.max("visit_end").alias("visit_end"),
        F.sum("order_rows").alias("order_rows"),
        F.sum("spend").alias("spend"),
    )
    visit_window = Window.partitionBy(_VISIT_KEYS).orderBy("visit_start")
    previous_end = F.max("visit_end").over(
        visit_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.groupBy(*_VISIT_KEYS, time_bucket(col("visit_start"), gap))
        .agg(*agg_exprs)
        .withColumn("starts_visit", col("visit_start") - previous_end > gap)
        .withColumn("visit_no", count_if("starts_visit").over(visit_window))
        .groupBy(*_VISIT_KEYS, "visit_no")
        .agg(*agg_exprs)
        .drop("visit_no")
    )


class CustomerVisits(StreamJob):
    """Track visits per customer and store. A late order may merge two existing visits into one."""

    name = "customer_visits"
    _SCHEMA = """customer_id string, store_id string, visit_start timestamp_ntz,
        visit_end timestamp_ntz, order_rows bigint, spend bigint"""

    def __init__(
        self, spark: SparkSession, target: str | None = None, gap: timedelta = VISIT_GAP
    ):
        super().__init__(spark, target)
        self.gap = gap
        keys = [*_VISIT_KEYS, "visit_start"]
        self.output = self.table("visits", self._SCHEMA, keys, by_month="visit_end")

    def transform(self, raw_orders: DataFrame) -> DataFrame:
        return (
            stage_orders(raw_orders)
            .filter(all_not_null("customer_id", "store_id", "ordered_at"))
            .select(
                "customer_id",
                "store_id",
                col("ordered_at").alias("visit_start"),
                col("ordered_at").alias("visit_end"),
                lit(1).cast("long").alias("order_rows"),
                col("order_total").alias("spend"),
            )
        )

    def absorb(self, batch_df: DataFrame, epoch: int) -> None:
        intervals, affected_visits = batch_df, None
        if self.output.exists():
            affected_visits = materialize(self.within_reach(batch_df))
            intervals = batch_df.unionByName(affected_visits)
        self.output.upsert_once(
            merge_visits(intervals, self.gap), epoch, cleared=affected_visits
        )

    def within_reach(self, intervals: DataFrame) -> DataFrame:
        """Return the existing visits that may merge with ``intervals``, pruning older partitions."""
        (min_start,) = intervals.agg(F.min("visit_start")).first()
        if min_start is None:
            return self.output.read().limit(0)
        cutoff = clock(min_start) - self.gap
        is_recent = (col(MONTH_COLUMN) >= month_start(cutoff)) & (
            col("visit_end") >= cutoff
        )
        time_bounds = intervals.groupBy(_VISIT_KEYS).agg(
            (F.min("visit_start") - self.gap).alias("reach_start"),
            (F.max("visit_end") + self.gap).alias("reach_end"),
        )
        return (
            lookup(
                self.output.scan().filter(is_recent),
                materialize_if_large(time_bounds),
                _VISIT_KEYS,
                "inner",
            )
            .filter("visit_end >= reach_start AND visit_start <= reach_end")
            .select(intervals.columns)
        )
