"""Entry points that run a streaming job on the sources and return its output table.

By default, a job processes all available data and stops. Rerunning it with the same ``target``
resumes from its checkpoint. With a trigger interval in ``every``, such as ``"5 minutes"``, it runs
until stopped.
"""

from pyspark.sql import DataFrame, SparkSession

from tillbook.models.staging import StagedTables
from tillbook.sources import Location, Sources
from tillbook.streaming.closing import DailyClose
from tillbook.streaming.counters import KeyChecks, StoreHourlySales
from tillbook.streaming.customers import CustomerStatus, CustomerVisits
from tillbook.streaming.ingest import EnrichItems, StageOrders, UpsertOrders
from tillbook.streaming.pairing import MatchItemsToOrders


def stream_stage_orders(
    spark: SparkSession,
    location: Location,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append each order delivery to a staging table exactly once, quarantining null-key rows."""
    loads = Sources(spark, location).stream("order_loads")
    return StageOrders(spark, target).run(loads, every=every)


def stream_upsert_orders(
    spark: SparkSession,
    location: Location,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert the latest version of each order from a stream of new and corrected rows."""
    loads = Sources(spark, location).stream("order_loads")
    return UpsertOrders(spark, target).run(loads, every=every)


def stream_enrich_items(
    spark: SparkSession,
    location: Location,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Enrich incoming items with price, supply cost and order details from the static tables."""
    static_tables = StagedTables(spark, location)
    return EnrichItems(spark, static_tables, target).run(
        static_tables.sources.stream("items"), every=every
    )


def stream_match_items_orders(
    spark: SparkSession,
    location: Location,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Left join the item and order streams. Items with no order within 24 hours stay unmatched."""
    sources = Sources(spark, location)
    streams = sources.stream("item_loads"), sources.stream("order_loads")
    return MatchItemsToOrders(spark, target).run(*streams, every=every)


def stream_store_hourly_sales(
    spark: SparkSession,
    location: Location,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Keep each store's hourly order count, sales and tax up to date."""
    orders = Sources(spark, location).stream("orders")
    return StoreHourlySales(spark, target).run(orders, every=every)


def stream_customer_status(
    spark: SparkSession,
    location: Location,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Keep each customer's order count, type and first repeat order time up to date."""
    orders = Sources(spark, location).stream("orders")
    return CustomerStatus(spark, target).run(orders, every=every)


def stream_customer_visits(
    spark: SparkSession,
    location: Location,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Sessionize orders by customer and store, so closely spaced orders count as one visit."""
    orders = Sources(spark, location).stream("orders")
    return CustomerVisits(spark, target).run(orders, every=every)


def stream_key_checks(
    spark: SparkSession,
    location: Location,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Run not-null and uniqueness checks on order ids continuously."""
    orders = Sources(spark, location).stream("orders")
    return KeyChecks(spark, target).run(orders, every=every)


def stream_daily_close(
    spark: SparkSession,
    location: Location,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Close each trading day a week after it ends, and count late-arriving orders separately."""
    loads = Sources(spark, location).stream("order_loads")
    return DailyClose(spark, target).run(loads, every=every)
