"""Jobs that build individual models directly from the sources.

The jobs for the nine views publish their model under its name, along with its upstream views.
The jobs for variants, additional dimensions and intermediate steps do not publish anything.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.tags import PII, drop_tagged_columns
from tillbook.models import dimensions, items, marts
from tillbook.models.staging import StagedTables
from tillbook.operators.joins import skew_join
from tillbook.operators.skew import materialize_if_large
from tillbook.periods import YEAR_END_CLOSE
from tillbook.plans.project import Project
from tillbook.plans.shop import shop_models
from tillbook.sources import Location, Place, in_folder
from tillbook.sources.wholesale import wholesale_sources


def _read_published_model(
    spark: SparkSession,
    location: Location,
    model_name: str,
    as_of: datetime | None = None,
) -> DataFrame:
    Project(spark, location, shop_models(as_of)).run(model_name)
    return spark.table(model_name)


def _priced_order_totals(staged: StagedTables) -> DataFrame:
    return items.order_totals(
        items.with_price(staged.items, staged.products), staged.orders
    )


def stg_customers(spark: SparkSession, location: Location) -> DataFrame:
    """Stage customers with standardized column names."""
    return _read_published_model(spark, location, "stg_customers")


def stg_orders(
    spark: SparkSession, location: Location, as_of: datetime | None = YEAR_END_CLOSE
) -> DataFrame:
    """Stage orders, timestamped with ``as_of``, or with the read time if it is None."""
    return _read_published_model(spark, location, "stg_orders", as_of)


def stg_items(spark: SparkSession, location: Location) -> DataFrame:
    """Stage order items with standardized column names."""
    return _read_published_model(spark, location, "stg_items")


def stg_products(spark: SparkSession, location: Location) -> DataFrame:
    """Stage the product catalogue with standardized column names."""
    return _read_published_model(spark, location, "stg_products")


def stg_stores(spark: SparkSession, location: Location) -> DataFrame:
    """Stage stores with their opening time and tax rate."""
    return _read_published_model(spark, location, "stg_stores")


def stg_supplies(spark: SparkSession, location: Location) -> DataFrame:
    """Stage supplies, using each supply's own id as its product key."""
    return _read_published_model(spark, location, "stg_supplies")


def int_order_items(spark: SparkSession, location: Location) -> DataFrame:
    """Enrich each order item with its price, supply cost, order time and order total."""
    return _read_published_model(spark, location, "int_order_items")


def fct_orders(
    spark: SparkSession, location: Location, as_of: datetime | None = YEAR_END_CLOSE
) -> DataFrame:
    """Build the order fact: every order with the total supply cost of its items."""
    return _read_published_model(spark, location, "fct_orders", as_of)


def dim_customers(spark: SparkSession, location: Location) -> DataFrame:
    """Build the customer dimension: lifetime orders and spend, and a new or returning label."""
    return _read_published_model(spark, location, "dim_customers")


def fct_orders_by_sku(
    spark: SparkSession, location: Location, as_of: datetime | None = YEAR_END_CLOSE
) -> DataFrame:
    """Build the order fact with each ingredient's cost attributed to its product by SKU."""
    staged = StagedTables(spark, location, as_of, supply_key="sku")
    enriched_items = items.enrich_items(staged.items, staged.products, staged.supplies)
    return marts.fct_orders(
        staged.orders, items.order_totals(enriched_items, staged.orders)
    )


def dim_customers_order_grain(spark: SparkSession, location: Location) -> DataFrame:
    """Build the customer dimension, counting each order total once rather than once per item."""
    staged = StagedTables(spark, location)
    return marts.dim_customers(
        staged.customers, staged.orders, _priced_order_totals(staged), "order"
    )


def pii_tag_projection(
    spark: SparkSession, location: Location, tag: str = PII
) -> DataFrame:
    """Build the customer dimension without the columns tagged as PII in the source."""
    staged = StagedTables(spark, location)
    customer_dim = marts.dim_customers(
        staged.customers, staged.orders, _priced_order_totals(staged)
    )
    return drop_tagged_columns(customer_dim, tag)


def dim_stores(spark: SparkSession, location: Location) -> DataFrame:
    """Build the store dimension: every store with its lifetime orders, customers and sales."""
    staged = StagedTables(spark, location)
    return dimensions.dim_stores(staged.stores, staged.orders)


def dim_products(spark: SparkSession, location: Location) -> DataFrame:
    """Build the product dimension: every product with its ingredient cost, margin and sales."""
    staged = StagedTables(spark, location, supply_key="sku")
    return dimensions.dim_products(
        staged.products, staged.items, staged.orders, staged.supplies
    )


def customer_order_summary(spark: SparkSession, location: Location) -> DataFrame:
    """Compute lifetime measures per customer id in the orders, including unmatched and null ids."""
    staged = StagedTables(spark, location)
    return marts.customer_summary(staged.orders, _priced_order_totals(staged))


def product_supply_cost(spark: SparkSession, location: Location) -> DataFrame:
    """Sum supply costs by product key."""
    return items.product_supply_cost(StagedTables(spark, location).supplies)


def order_cost(spark: SparkSession, location: Location) -> DataFrame:
    """Total the item rows, list amount and cost per order id, including unmatched and null ids."""
    staged = StagedTables(spark, location)
    enriched_items = items.enrich_items(staged.items, staged.products, staged.supplies)
    return items.order_totals(enriched_items, staged.orders)


def join_items_orders(spark: SparkSession, location: Location) -> DataFrame:
    """Join each item to its order's time and total."""
    staged = StagedTables(spark, location)
    return items.with_order(staged.items, staged.orders)


def join_items_products(spark: SparkSession, location: Location) -> DataFrame:
    """Join each item to its product's list price."""
    staged = StagedTables(spark, location)
    return items.with_price(staged.items, staged.products)


def join_items_supply_cost(spark: SparkSession, location: Location) -> DataFrame:
    """Join each item to its product's total supply cost."""
    staged = StagedTables(spark, location)
    return items.with_supply_cost(staged.items, staged.supplies)


def join_orders_items(spark: SparkSession, location: Location) -> DataFrame:
    """Join each order row to its enriched items, giving the rows that lifetime spend sums over."""
    staged = StagedTables(spark, location)
    orders = staged.orders.select(
        "order_id", "customer_id", "ordered_at", "order_total"
    )
    enriched_items = items.int_order_items(
        staged.items, staged.orders, staged.products, staged.supplies
    )
    item_prices = enriched_items.select(
        "order_item_id", "order_id", "product_id", "product_price"
    )
    return skew_join(orders, materialize_if_large(item_prices), "order_id")


def marts_from_declared_sources(spark: SparkSession, location: Location) -> DataFrame:
    """Publish the customer dimension from the wholesale source tables at ``location``."""
    source_location = location if isinstance(location, Place) else in_folder(location)
    return _read_published_model(
        spark, wholesale_sources(source_location.table), "dim_customers"
    )
