"""Jobs that load the change logs into persisted tables and report on the loads.

A job given a ``target`` persists its tables there. A rerun applies only new or partially processed
rows, regardless of their batch. Batches are committed one at a time; to catch up on a backlog,
``at_once`` merges all pending batches in a single rewrite.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillbook.incremental import backfill, history, prices, reports
from tillbook.incremental.loads import KeyedLoad, after_loads, latest_records
from tillbook.incremental.marts import MaintainedMarts
from tillbook.incremental.model import run_incremental
from tillbook.models.staging import ORDER_FIELDS, StagedTables
from tillbook.operators.keyed import union_by_name
from tillbook.sources import Location, Sources
from tillbook.sources.schemas import LOAD_COLUMNS
from tillbook.storage import target_or_scratch
from tillbook.storage.table import Table


def incremental_keyed_load(
    spark: SparkSession,
    location: Location,
    target: str | None = None,
    at_once: bool = False,
) -> DataFrame:
    """Create the texts table from the first batch and upsert later batches by id."""
    change_log = Sources(spark, location).read("text_loads")
    load = KeyedLoad(change_log, ["id"], f"{target_or_scratch(spark, target)}/texts")
    return load.catch_up(at_once).select(
        *change_log.drop(*LOAD_COLUMNS).columns, "batch_no"
    )


def incremental_run_modes(
    spark: SparkSession, location: Location, target: str | None = None
) -> DataFrame:
    """Return an incremental model's rows after an initial run, two reruns and a full refresh.

    The model selects the first batch of texts, or all batches once its table exists.
    Every call starts with a new table.
    """
    change_log = Sources(spark, location).read("text_loads")
    path = f"{target_or_scratch(spark, target)}/incremental_texts/{uuid4().hex}"
    table = Table(spark, path, ["id"])
    (first_batch,) = change_log.agg(F.min("batch_no")).first()

    def select_batch(existing: DataFrame | None) -> DataFrame:
        batch = (
            change_log.filter(col("batch_no") == first_batch)
            if existing is None
            else change_log
        )
        return latest_records(batch, "id").select("id", "text")

    snapshots = []
    for run_no, full_refresh in enumerate([False, False, False, True], start=1):
        run_incremental(table, select_batch, full_refresh)
        snapshots.append(table.read().select(lit(run_no).alias("run_no"), "*"))
    return union_by_name(snapshots)


def incremental_upsert_orders(
    spark: SparkSession,
    location: Location,
    target: str | None = None,
    at_once: bool = False,
) -> DataFrame:
    """Seed the orders table, then upsert each batch of new, late and corrected orders by id."""
    staged = StagedTables(spark, location)
    path = f"{target_or_scratch(spark, target)}/orders"
    load = KeyedLoad(staged.order_loads, ["order_id"], path, by_month="ordered_at")
    load.start_from(staged.orders)
    return load.catch_up(at_once).select("order_id", *ORDER_FIELDS, "batch_no")


def incremental_fct_orders(
    spark: SparkSession,
    location: Location,
    target: str | None = None,
    at_once: bool = False,
) -> DataFrame:
    """Incrementally update the order fact table. The result matches a full refresh."""
    staged = StagedTables(spark, location)
    target = target_or_scratch(spark, target)
    marts = MaintainedMarts(staged, target, ["orders", "items"], dimension=False)
    return marts.catch_up(at_once).fact.read().drop("updated_at")


def incremental_dim_customers(
    spark: SparkSession,
    location: Location,
    target: str | None = None,
    at_once: bool = False,
) -> DataFrame:
    """Incrementally update the customer dimension. The result matches a full refresh."""
    staged = StagedTables(spark, location)
    target = target_or_scratch(spark, target)
    marts = MaintainedMarts(staged, target, ["orders", "items"], fact=False)
    return marts.catch_up(at_once).dimension.read()


def incremental_price_changes(
    spark: SparkSession,
    location: Location,
    target: str | None = None,
    at_once: bool = False,
) -> DataFrame:
    """Apply price and supply cost changes to both marts and return their amounts."""
    staged = StagedTables(spark, location)
    target = target_or_scratch(spark, target)
    marts = MaintainedMarts(staged, f"{target}/repriced", ["products", "supplies"])
    return _union_marts(
        marts.catch_up(at_once),
        ["order_id AS row_id", "order_cost"],
        ["customer_id AS row_id", "lifetime_spend_pretax", "lifetime_spend"],
    )


def incremental_deletes(
    spark: SparkSession,
    location: Location,
    target: str | None = None,
    at_once: bool = False,
) -> DataFrame:
    """Apply upserts and deletes to customers, orders, items and both marts; return the marts.

    A run vacuums the superseded versions that it wrote itself. It warns about versions left by
    earlier runs, which must be removed to complete an erasure.
    """
    staged = StagedTables(spark, location)
    target = target_or_scratch(spark, target)
    tracked_sources = ["customers", "orders", "items"]
    marts = MaintainedMarts(
        staged, f"{target}/erasable", tracked_sources, deletions=True
    )
    return _union_marts(
        marts.catch_up(at_once),
        ["order_id", "customer_id", "string(NULL) AS customer_name", "order_cost"],
        ["customer_id", "customer_name", "count_lifetime_orders", "lifetime_spend"],
    )


def _union_marts(
    marts: MaintainedMarts, fact_exprs: list[str], dim_exprs: list[str]
) -> DataFrame:
    fact = marts.fact.read().selectExpr("'fct_orders' AS model_name", *fact_exprs)
    dimension = marts.dimension.read().selectExpr(
        "'dim_customers' AS model_name", *dim_exprs
    )
    return fact.unionByName(dimension, allowMissingColumns=True)


def item_prices_at_sale(
    spark: SparkSession, location: Location, target: str | None = None
) -> DataFrame:
    """Persist the list price history and price each current item as of its order time."""
    staged = StagedTables(spark, location)
    history_table = Table(spark, f"{target_or_scratch(spark, target)}/price_history")
    history_table.replace(prices.price_history(staged.products, staged.product_loads))
    orders = staged.orders.select("order_id", "ordered_at")
    return prices.join_prices_at_sale(
        after_loads(staged.items, staged.item_loads, "order_item_id"),
        after_loads(orders, staged.order_loads, "order_id"),
        history_table.read(),
    )


def order_version_history(
    spark: SparkSession,
    location: Location,
    target: str | None = None,
    at_once: bool = False,
) -> DataFrame:
    """Persist every loaded version of each order, including those an upsert would overwrite."""
    path = f"{target_or_scratch(spark, target)}/order_versions"
    return history.keep_history(
        StagedTables(spark, location).order_loads, path, at_once
    )


def restate_monthly_sales(
    spark: SparkSession, location: Location, target: str | None = None
) -> DataFrame:
    """Backfill the monthly sales table and return each store's figures before and after."""
    staged = StagedTables(spark, location)
    path = f"{target_or_scratch(spark, target)}/monthly_sales"
    return backfill.restate(staged.orders, staged.order_loads, path)


def order_table_diff(spark: SparkSession, location: Location) -> DataFrame:
    """Preview which orders the loads would add or change, and in which columns."""
    staged = StagedTables(spark, location)
    return reports.get_pending_changes(staged.orders, staged.order_loads)


def incremental_load_audit(spark: SparkSession, location: Location) -> DataFrame:
    """Count the rows of each order batch by outcome, such as duplicate, inserted or updated."""
    staged = StagedTables(spark, location)
    return reports.audit_loads(staged.orders, staged.order_loads)


def load_lag_report(spark: SparkSession, location: Location) -> DataFrame:
    """Report new orders' ingestion lag per batch, to tune freshness limits and lookback windows."""
    staged = StagedTables(spark, location)
    return reports.compute_load_lags(staged.orders, staged.order_loads)
