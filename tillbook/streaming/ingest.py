"""Streaming ingestion jobs that deduplicate, upsert or enrich incoming rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tillbook.functions.measures import all_not_null
from tillbook.models import items
from tillbook.models.staging import (
    ORDER_FIELDS,
    StagedTables,
    stage_items,
    stage_order_loads,
)
from tillbook.operators.joins import matching
from tillbook.operators.keyed import latest_per_key, union_by_name
from tillbook.quality.validation import keyless
from tillbook.session import run_concurrently
from tillbook.sources.schemas import LOG_ORDER_COLUMNS
from tillbook.storage import materialize
from tillbook.streaming.runner import StreamJob

_ORDER_SCHEMA = """order_id string, customer_id string, ordered_at timestamp_ntz, store_id string,
    subtotal bigint, tax_paid bigint, order_total bigint"""
_QUARANTINE_SCHEMA = f"load_seq bigint, batch_no int, loaded_at timestamp_ntz, {_ORDER_SCHEMA}, reason string"


class StageOrders(StreamJob):
    """Append each order log delivery exactly once, quarantining those with a null order id.

    Rows are deduplicated against the target tables, which avoids unbounded streaming state. The
    tables are written in log order, so Parquet can skip data outside a micro-batch's ``load_seq``
    range.
    """

    name = "staged_orders"

    def __init__(self, spark: SparkSession, target: str | None = None):
        super().__init__(spark, target)
        self.output = self.table(
            "orders", f"load_seq bigint, loaded_at timestamp_ntz, {_ORDER_SCHEMA}"
        )
        self.quarantine = self.table("quarantine", _QUARANTINE_SCHEMA)

    def transform(self, order_loads: DataFrame) -> DataFrame:
        return stage_order_loads(order_loads)

    def absorb(self, batch_df: DataFrame, epoch: int) -> None:
        min_seq, max_seq = batch_df.agg(F.min("load_seq"), F.max("load_seq")).first()
        existing_seqs = union_by_name(
            table.read().select("load_seq") for table in (self.output, self.quarantine)
        )
        seqs_in_range = existing_seqs.filter(col("load_seq").between(min_seq, max_seq))
        new_df = materialize(
            batch_df.distinct().join(seqs_in_range, "load_seq", "anti")
        )
        valid_df = new_df.filter(all_not_null("order_id")).drop("batch_no")
        run_concurrently(
            self.spark,
            lambda: self.output.append_once(valid_df, epoch),
            lambda: self.quarantine.append_once(keyless(new_df, "order_id"), epoch),
        )


class UpsertOrders(StreamJob):
    """Upsert the latest delivery of each order, even if deliveries arrive out of order."""

    name = "current_orders"
    _COLUMNS = ("order_id", *ORDER_FIELDS, *LOG_ORDER_COLUMNS)

    def __init__(self, spark: SparkSession, target: str | None = None):
        super().__init__(spark, target)
        schema = f"{_ORDER_SCHEMA}, batch_no int, load_seq bigint"
        self.output = self.table("orders", schema, ["order_id"], by_month="ordered_at")
        self.quarantine = self.table("quarantine", _QUARANTINE_SCHEMA, ["load_seq"])

    def transform(self, order_loads: DataFrame) -> DataFrame:
        # Group null order ids by load_seq so that each survives deduplication and is quarantined.
        fallback_key = when(col("order_id").isNull(), col("load_seq"))
        deliveries = stage_order_loads(order_loads).withColumn(
            "own_group", fallback_key
        )
        return latest_per_key(
            deliveries, ["order_id", "own_group"], LOG_ORDER_COLUMNS
        ).drop("own_group")

    def absorb(self, batch_df: DataFrame, epoch: int) -> None:
        latest_df = materialize(batch_df)
        valid_df = latest_df.filter(all_not_null("order_id")).select(*self._COLUMNS)
        run_concurrently(
            self.spark,
            lambda: self.output.upsert_once(valid_df, epoch),
            lambda: self.quarantine.upsert_once(keyless(latest_df, "order_id"), epoch),
        )


class EnrichItems(StreamJob):
    """Enrich incoming items from ``static_tables`` using the batch model, and append them."""

    name = "enriched_items"
    _SCHEMA = """order_item_id string, order_id string, product_id string, product_price bigint,
        supply_cost bigint, ordered_at timestamp_ntz, order_total bigint"""

    def __init__(
        self,
        spark: SparkSession,
        static_tables: StagedTables,
        target: str | None = None,
    ):
        super().__init__(spark, target)
        self.standing = static_tables
        self.output = self.table("items", self._SCHEMA)

    def transform(self, raw_items: DataFrame) -> DataFrame:
        return stage_items(raw_items)

    def absorb(self, batch_df: DataFrame, epoch: int) -> None:
        # Pre-filter orders by the micro-batch's keys to avoid shuffling the full table each time.
        orders = matching(
            self.standing.orders, batch_df.select("order_id"), exact=False
        )
        products = self.standing.products
        supplies = self.standing.supplies
        self.output.append_once(
            items.int_order_items(batch_df, orders, products, supplies), epoch
        )
