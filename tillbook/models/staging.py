"""Rename raw table columns to the standard names used by downstream models.

Staging never filters, casts or deduplicates. Columns are selected explicitly, so extra raw
columns are dropped, while a column added here propagates to downstream models.
"""

from datetime import datetime
from functools import cached_property
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook.functions.dates import clock
from tillbook.sources import Location, Sources
from tillbook.sources.schemas import LOAD_COLUMNS

SupplyKey = Literal["id", "sku"]

# Maps each non-key staged order column to its source column.
ORDER_FIELDS = {
    "customer_id": "customer",
    "ordered_at": "ordered_at",
    "store_id": "store_id",
    "subtotal": "subtotal",
    "tax_paid": "tax_paid",
    "order_total": "order_total",
}


def staged_columns(source: str, supply_key: SupplyKey = "id") -> dict[str, str]:
    """Return the ordered mapping of staged column names to raw column names for ``source``.

    ``supply_key`` selects the product that a supply's cost is attributed to. With ``"id"`` it is
    the product matching the supply's own id, so only goods made in-house have a cost. With
    ``"sku"`` it is the product that uses the supply, so every ingredient is included.
    """
    if supply_key not in ("id", "sku"):
        raise ValueError(f"product_key must be 'id' or 'sku', not {supply_key!r}")
    product_cols = {
        f"product_{name}": name for name in ("name", "type", "price", "description")
    }
    supply_cols = {
        "name": "name",
        "supply_cost": "cost",
        "perishable": "perishable",
        "sku": "sku",
    }
    store_cols = {"name": "name", "opened_at": "opened_at", "tax_rate": "tax_rate"}
    return {
        "customers": {"customer_id": "id", "customer_name": "name"},
        "orders": {"order_id": "id", **ORDER_FIELDS},
        "items": {"order_item_id": "id", "order_id": "order_id", "product_id": "sku"},
        "products": {"product_id": "sku", **product_cols},
        "stores": {"store_id": "id", **store_cols},
        "supplies": {"product_id": supply_key, **supply_cols},
    }[source]


def _aliased_columns(source: str, supply_key: SupplyKey = "id") -> list[Column]:
    return [
        col(raw).alias(staged)
        for staged, raw in staged_columns(source, supply_key).items()
    ]


def stage_customers(raw: DataFrame) -> DataFrame:
    return raw.select(_aliased_columns("customers"))


def stage_orders(raw: DataFrame, as_of: datetime | None = None) -> DataFrame:
    return with_updated_at(raw.select(_aliased_columns("orders")), as_of)


def with_updated_at(orders: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Set ``updated_at`` to ``as_of``, or else the read time. It is not a change timestamp."""
    return orders.withColumn("updated_at", clock(as_of))


def stage_items(raw: DataFrame) -> DataFrame:
    return raw.select(_aliased_columns("items"))


def stage_products(raw: DataFrame) -> DataFrame:
    return raw.select(_aliased_columns("products"))


def stage_stores(raw: DataFrame) -> DataFrame:
    return raw.select(_aliased_columns("stores"))


def stage_supplies(raw: DataFrame, product_key: SupplyKey = "id") -> DataFrame:
    return raw.select(_aliased_columns("supplies", product_key))


def stage_order_loads(load_log: DataFrame) -> DataFrame:
    return load_log.select(*LOAD_COLUMNS, *_aliased_columns("orders"))


def stage_item_loads(load_log: DataFrame) -> DataFrame:
    return load_log.select(*LOAD_COLUMNS, *_aliased_columns("items"))


class StagedTables:
    """The staged tables for one source location, each loaded lazily on first access."""

    def __init__(
        self,
        spark: SparkSession,
        location: Location,
        as_of: datetime | None = None,
        supply_key: SupplyKey = "id",
    ):
        self.sources = Sources(spark, location)
        self._as_of = as_of
        self._supply_key = supply_key

    @cached_property
    def customers(self) -> DataFrame:
        return stage_customers(self.sources.read("customers"))

    @cached_property
    def orders(self) -> DataFrame:
        return stage_orders(self.sources.read("orders"), self._as_of)

    @cached_property
    def items(self) -> DataFrame:
        return stage_items(self.sources.read("items"))

    @cached_property
    def products(self) -> DataFrame:
        return stage_products(self.sources.read("products"))

    @cached_property
    def stores(self) -> DataFrame:
        return stage_stores(self.sources.read("stores"))

    @cached_property
    def supplies(self) -> DataFrame:
        return stage_supplies(self.sources.read("supplies"), self._supply_key)

    @cached_property
    def order_loads(self) -> DataFrame:
        return stage_order_loads(self.sources.read("order_loads"))

    @cached_property
    def item_loads(self) -> DataFrame:
        return stage_item_loads(self.sources.read("item_loads"))

    @cached_property
    def customer_loads(self) -> DataFrame:
        return self._log("customer_loads", "customers")

    @cached_property
    def product_loads(self) -> DataFrame:
        return self._log("product_loads", "products")

    @cached_property
    def supply_loads(self) -> DataFrame:
        return self._log("supply_loads", "supplies")

    def _log(self, log_name: str, source: str) -> DataFrame:
        return self.sources.read(log_name).select(
            *LOAD_COLUMNS, *_aliased_columns(source, self._supply_key)
        )
