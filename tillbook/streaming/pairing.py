"""Join the item delivery stream to the order delivery stream."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode

from tillbook.functions.dates import clock, time_bucket
from tillbook.functions.measures import all_not_null
from tillbook.models.staging import stage_item_loads, stage_order_loads
from tillbook.operators.joins import matching, skew_join
from tillbook.operators.skew import materialize_if_large
from tillbook.session import run_concurrently
from tillbook.storage import materialize
from tillbook.storage.table import Table
from tillbook.streaming.runner import StreamJob

MATCH_WINDOW = timedelta(hours=24)


def join_item_order_deliveries(
    items: DataFrame, orders: DataFrame, tolerance: timedelta
) -> DataFrame:
    """Left join item deliveries to deliveries of their order loaded within ``tolerance`` of them.

    An unmatched item produces one row. The join key is the order id plus a load time bucket, so an
    item is never compared with distant deliveries of a frequently redelivered order.
    """
    # An order's match window and a bucket are both 2 * tolerance wide, so it spans two buckets.
    first_bucket = time_bucket(col("order_loaded_at") - tolerance, 2 * tolerance)
    binned_orders = orders.withColumn(
        "slot", explode(array(first_bucket, first_bucket + 1))
    )
    binned_items = items.withColumn(
        "slot", time_bucket(col("item_loaded_at"), 2 * tolerance)
    )
    matched_df = (
        skew_join(binned_items, binned_orders, ["order_id", "slot"], "inner")
        .filter(F.abs(col("item_loaded_at") - col("order_loaded_at")) <= tolerance)
        .drop("slot", "order_loaded_at")
    )
    matched_df = materialize_if_large(matched_df)
    unmatched_df = items.join(
        matched_df.select("item_load_seq").distinct(), "item_load_seq", "anti"
    )
    return matched_df.unionByName(unmatched_df, allowMissingColumns=True)


class MatchItemsToOrders(StreamJob):
    """Join the item and order delivery logs, regardless of which side arrives first.

    An unmatched item is written immediately, and its row is replaced when a matching order arrives.
    A stream-stream outer join would instead buffer it until the watermark passed and drop late rows.
    """

    name = "matched_items"
    _ITEMS = {
        "item_load_seq": "load_seq",
        "item_loaded_at": "loaded_at",
        "order_item_id": "order_item_id",
        "order_id": "order_id",
        "product_id": "product_id",
    }
    _ORDERS = {
        "order_load_seq": "load_seq",
        "order_loaded_at": "loaded_at",
        "order_id": "order_id",
        "ordered_at": "ordered_at",
        "order_total": "order_total",
    }

    def __init__(
        self,
        spark: SparkSession,
        target: str | None = None,
        tolerance: timedelta = MATCH_WINDOW,
    ):
        super().__init__(spark, target)
        self.within = tolerance
        item_ddl = "order_item_id string, order_id string, product_id string"
        order_ddl = "ordered_at timestamp_ntz, order_total bigint"
        self.items = self.table(
            "items", f"item_load_seq long, item_loaded_at timestamp_ntz, {item_ddl}"
        )
        self.orders = self.table(
            "orders",
            f"order_load_seq long, order_loaded_at timestamp_ntz, order_id string, {order_ddl}",
        )
        match_ddl = f"item_load_seq long, order_load_seq long, {item_ddl}, {order_ddl}"
        self.output = self.table(
            "matches",
            f"{match_ddl}, item_loaded_at timestamp_ntz",
            ["item_load_seq"],
            "item_loaded_at",
        )

    def transform(self, item_loads: DataFrame, order_loads: DataFrame) -> DataFrame:
        def select_aliased(df: DataFrame, column_map: dict[str, str]) -> DataFrame:
            return df.select(
                [
                    col(source_col).alias(alias)
                    for alias, source_col in column_map.items()
                ]
            )

        items = select_aliased(stage_item_loads(item_loads), self._ITEMS)
        orders = select_aliased(stage_order_loads(order_loads), self._ORDERS).filter(
            all_not_null("order_id")
        )
        return items.unionByName(orders, allowMissingColumns=True)

    def absorb(self, batch_df: DataFrame, epoch: int) -> None:
        deduplicated_df = materialize(batch_df.distinct())
        items = deduplicated_df.filter(all_not_null("item_load_seq")).select(
            *self._ITEMS
        )
        orders = deduplicated_df.filter(all_not_null("order_load_seq")).select(
            *self._ORDERS
        )
        run_concurrently(
            self.spark,
            partial(self.items.append_once, items, epoch),
            partial(self.orders.append_once, orders, epoch),
        )
        if self.output.exists():
            candidate_items = self._near(
                self.items, "item_loaded_at", orders, "order_loaded_at"
            )
            items = materialize(items.unionByName(candidate_items).distinct())
            orders = self._near(self.orders, "order_loaded_at", items, "item_loaded_at")
            orders = materialize_if_large(orders.distinct())
        self.output.upsert_once(
            join_item_order_deliveries(items, orders, self.within), epoch
        )

    def result(self) -> DataFrame:
        return self.output.read().drop("item_loaded_at")

    def _near(
        self, table: Table, time_col: str, other_df: DataFrame, other_time_col: str
    ) -> DataFrame:
        """Return rows of ``table`` that could match ``other_df``, skipping files by time range."""
        min_time, max_time = other_df.agg(
            F.min(other_time_col), F.max(other_time_col)
        ).first()
        if min_time is None:
            return table.read().limit(0)
        in_range = col(time_col).between(
            clock(min_time) - self.within, clock(max_time) + self.within
        )
        return matching(table.read().filter(in_range), other_df.select("order_id"))
