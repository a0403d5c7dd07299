"""Jobs that check, profile and audit the sources without modifying them."""

import logging
from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tillbook.models import items, marts
from tillbook.models.staging import StagedTables, stage_customers, stage_orders
from tillbook.operators.keyed import union_by_name
from tillbook.periods import (
    FRESHNESS_CHECK_TIMES,
    LOAD_FRESHNESS_CHECK_TIME,
    YEAR_END_CLOSE,
)
from tillbook.quality import audits, checks
from tillbook.quality.freshness import (
    ERROR_AFTER,
    WARN_AFTER,
    compute_freshness,
    compute_store_freshness,
)
from tillbook.quality.profile import profile_columns
from tillbook.quality.validation import validate_key
from tillbook.session import run_concurrently
from tillbook.sources import DELIVERY_LOGS, REPLICA, SOURCES, Location, Sources
from tillbook.storage import materialize, scratch_scope, target_or_scratch
from tillbook.storage.table import Table

log = logging.getLogger(__name__)

# Each foreign key as (source, column, parent source, parent column).
FOREIGN_KEYS = (
    ("orders", "customer", "customers", "id"),
    ("orders", "store_id", "stores", "id"),
    ("items", "order_id", "orders", "id"),
    ("items", "sku", "products", "sku"),
    ("supplies", "sku", "products", "sku"),
)


def _with_table_name(source: str, df: DataFrame) -> DataFrame:
    return df.select(lit(SOURCES[source].table).alias("table_name"), "*")


def source_row_counts(spark: SparkSession, location: Location) -> DataFrame:
    """Read each source, which validates its schema, and report its table name and row count."""
    sources = Sources(spark, location)
    return union_by_name(
        df.select(
            lit(name).alias("source_name"),
            lit(sources.table_name(name)).alias("table_name"),
            count("*").alias("row_count"),
        )
        for name, df in sources.read_all(REPLICA).items()
    )


def source_column_profile(spark: SparkSession, location: Location) -> DataFrame:
    """Profile nulls, distinct values and skew per source column, to see which checks would pass."""
    return union_by_name(
        _with_table_name(name, profile_columns(df.select(*REPLICA[name].columns)))
        for name, df in Sources(spark, location).read_all(REPLICA).items()
    )


def check_report(
    spark: SparkSession, location: Location, strict: bool = False
) -> DataFrame:
    """Run the declared key checks. A failure is logged as a warning, or raised if ``strict``."""
    run = checks.check_sources(Sources(spark, location))
    if strict:
        run.raise_if_failed()
    log.log(logging.INFO if run.passed else logging.WARNING, run.summary)
    return run.report


def check_not_null(
    spark: SparkSession, location: Location, source: str = "orders", column: str = "id"
) -> DataFrame:
    """Return the source rows that fail the not-null check, so they can be fixed upstream."""
    df = Sources(spark, location).read(source).select(*SOURCES[source].columns)
    return checks.not_null(df, column)


def check_unique(spark: SparkSession, location: Location) -> DataFrame:
    """Return the customer and order IDs that fail the unique check, with their row counts."""
    tables = Sources(spark, location).read_all(["customers", "orders"])
    return union_by_name(
        _with_table_name(name, checks.unique(df, "id")) for name, df in tables.items()
    )


def check_relationships(spark: SparkSession, location: Location) -> DataFrame:
    """Return orphaned foreign keys, which the models' left joins silently tolerate."""
    tables = Sources(spark, location).read_all(REPLICA)
    return union_by_name(
        _with_table_name(
            source,
            checks.find_orphan_keys(
                tables[source], column, tables[parent], parent_key
            ).select(
                lit(column).alias("column_name"),
                col(column).alias("missing_value"),
                "row_count",
            ),
        )
        for source, column, parent, parent_key in FOREIGN_KEYS
    )


def check_item_grain(spark: SparkSession, location: Location) -> DataFrame:
    """Return items duplicated after enrichment, and the cause: source rows, orders or products."""
    staged = StagedTables(spark, location)
    return audits.find_duplicate_items(staged.items, staged.orders, staged.products)


def check_freshness(
    spark: SparkSession,
    location: Location,
    source: str = "orders",
    loaded_at: str = "ordered_at",
    warn_after: timedelta = WARN_AFTER,
    error_after: timedelta = ERROR_AFTER,
    clocks: Sequence[datetime | None] = FRESHNESS_CHECK_TIMES,
    strict: bool = False,
) -> DataFrame:
    """Check a source's freshness at each time in ``clocks``. If ``strict``, raise on ``error``."""
    df = Sources(spark, location).read(source)
    report = compute_freshness(df, loaded_at, warn_after, error_after, clocks)
    if strict:
        report = materialize(report)
        if not report.filter(col("status") == "error").isEmpty():
            raise checks.ChecksFailed(
                f"Source '{source}' has no row from the last {error_after}"
            )
    return report


def check_freshness_by_store(
    spark: SparkSession,
    location: Location,
    warn_after: timedelta = WARN_AFTER,
    error_after: timedelta = ERROR_AFTER,
    as_of: datetime | None = YEAR_END_CLOSE,
) -> DataFrame:
    """Find stores that have stopped reporting while the orders as a whole still look fresh."""
    staged = StagedTables(spark, location)
    return compute_store_freshness(
        staged.orders, staged.stores, warn_after, error_after, as_of
    )


def check_load_freshness(
    spark: SparkSession,
    location: Location,
    warn_after: timedelta = WARN_AFTER,
    error_after: timedelta = ERROR_AFTER,
    as_of: datetime | None = LOAD_FRESHNESS_CHECK_TIME,
) -> DataFrame:
    """Check each delivery log's freshness by load time, which a wrong POS clock cannot affect."""
    return union_by_name(
        _with_table_name(
            name, compute_freshness(df, "loaded_at", warn_after, error_after, [as_of])
        )
        for name, df in Sources(spark, location).read_all(DELIVERY_LOGS).items()
    )


def order_amount_reconciliation(spark: SparkSession, location: Location) -> DataFrame:
    """Find orders whose total isn't subtotal plus tax, or whose subtotal isn't their item total."""
    staged = StagedTables(spark, location)
    return audits.find_amount_mismatches(staged.orders, staged.items, staged.products)


def store_tax_audit(spark: SparkSession, location: Location) -> DataFrame:
    """Compare each store's monthly tax with its rate, and count orders dated before it opened."""
    staged = StagedTables(spark, location)
    return audits.tax_audit(staged.orders, staged.stores)


def supply_key_audit(spark: SparkSession, location: Location) -> DataFrame:
    """Compare each product's supply cost when supplies are joined on ID versus SKU."""
    staged = StagedTables(spark, location)
    return audits.find_uncounted_supply_costs(
        staged.supplies, staged.items, staged.products
    )


def sku_repair_suggestions(spark: SparkSession, location: Location) -> DataFrame:
    """Return sold SKUs missing from the catalog, and the revenue that correcting them would add."""
    staged = StagedTables(spark, location)
    return audits.suggest_sku_corrections(staged.items, staged.products)


def duplicate_charge_suspects(
    spark: SparkSession,
    location: Location,
    within: timedelta = audits.DOUBLE_CHARGE_WINDOW,
) -> DataFrame:
    """Return orders that were probably charged twice under different IDs."""
    return audits.find_double_charges(StagedTables(spark, location).orders, within)


def dim_customers_validated(
    spark: SparkSession, location: Location, target: str | None = None
) -> DataFrame:
    """Quarantine rows that fail the key checks, then publish a dimension with one row per customer.

    Writes ``accepted_<source>`` and ``quarantined_<source>`` for customers and orders. An accepted
    table only becomes readable once it has passed both the not-null and the unique check.
    """
    staged = StagedTables(spark, location)
    target = target_or_scratch(spark, target)

    def validate_and_write(source: str) -> DataFrame:
        accepted_table = Table(spark, f"{target}/accepted_{source}")
        with scratch_scope():
            result = validate_key(
                staged.sources.read(source).select(*REPLICA[source].columns), "id"
            )
            Table(spark, f"{target}/quarantined_{source}").replace(result.quarantined)
            accepted_table.replace(
                result.accepted, audit=partial(checks.require_unique_key, keys=["id"])
            )
        return accepted_table.read()

    customers, orders = run_concurrently(
        spark,
        lambda: stage_customers(validate_and_write("customers")),
        lambda: stage_orders(validate_and_write("orders")),
    )
    # Accepted orders are unique, so they cannot cause join fan-out of their items.
    totals = items.item_totals(items.with_price(staged.items, staged.products))
    dimension = marts.dim_customers(customers, orders, totals)
    dimension.createOrReplaceTempView("dim_customers_validated")
    return spark.table("dim_customers_validated")
