"""The shop's model definitions and their dependencies."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit, struct

from tillbook.models import items, marts, staging
from tillbook.plans.project import KeyTest, Model, Shortcut, changed

# The primary key of each mart, in dependency order.
MART_KEYS = {
    "int_order_items": "order_item_id",
    "fct_orders": "order_id",
    "dim_customers": "customer_id",
}

# The rows (id to text) that ``small_incremental`` writes on its first run and on later runs.
_FIRST_RUN_ROWS = {1: "something"}
_INCREMENTAL_RUN_ROWS = {1: "something", 2: "nothing"}


def small_incremental(stored: DataFrame | None) -> DataFrame:
    """Build a canary model whose second row appears only if the target table already exists."""
    text_by_id = _FIRST_RUN_ROWS if stored is None else _INCREMENTAL_RUN_ROWS
    rows = [
        struct(lit(key).alias("id"), lit(text_by_id[key]).alias("text"))
        for key in text_by_id
    ]
    return SparkSession.active().tvf.inline(array(rows))


def shop_models(
    as_of: datetime | None = None,
    supply_key: staging.SupplyKey = "id",
    spend_grain: marts.SpendGrain = "item",
) -> list[Model]:
    """Return nine views, one incremental table, and the order totals shared by two marts."""
    staging_inputs = ["stg_items", "stg_orders", "stg_products", "stg_supplies"]
    order_items = Model("int_order_items", items.int_order_items, inputs=staging_inputs)
    return [
        Model("stg_customers", staging.stage_customers, sources=["customers"]),
        Model(
            "stg_orders", partial(staging.stage_orders, as_of=as_of), sources=["orders"]
        ),
        Model("stg_items", staging.stage_items, sources=["items"]),
        Model("stg_products", staging.stage_products, sources=["products"]),
        Model("stg_stores", staging.stage_stores, sources=["stores"]),
        Model(
            "stg_supplies",
            partial(staging.stage_supplies, product_key=supply_key),
            sources=["supplies"],
        ),
        order_items,
        Model(
            "order_totals",
            items.item_totals,
            inputs=["int_order_items"],
            materialization="inline",
            shortcut=Shortcut(order_items, _build_order_totals, staging_inputs),
        ),
        Model("fct_orders", marts.fct_orders, inputs=["stg_orders", "order_totals"]),
        Model(
            "dim_customers",
            partial(marts.dim_customers, spend_grain=spend_grain),
            inputs=["stg_customers", "fct_orders", "order_totals"],
        ),
        Model(
            "small_incremental",
            small_incremental,
            materialization="incremental",
            unique_key=["id"],
        ),
    ]


def _build_order_totals(
    sold: DataFrame, orders: DataFrame, products: DataFrame, supplies: DataFrame
) -> DataFrame:
    return items.order_totals(items.enrich_items(sold, products, supplies), orders)


def with_stored_marts(models: Sequence[Model]) -> list[Model]:
    """Materialize the marts as tables, aggregating order items once for both downstream marts."""
    for name in MART_KEYS:
        partition_col = None if name == "dim_customers" else "ordered_at"
        models = changed(models, name, materialization="table", by_month=partition_col)
    return changed(models, "order_totals", materialization="scratch")


def with_key_tests(models: Sequence[Model], severity: str = "error") -> list[Model]:
    """Add ``not_null`` and ``unique`` tests on each mart's primary key."""
    for name, key in MART_KEYS.items():
        tests = [KeyTest(key, test, severity) for test in ("not_null", "unique")]
        models = changed(models, name, tests=tests)
    return list(models)
