"""Store and product dimensions. Each preserves every staged row and adds lifetime metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from tillbook.models.items import with_supply_cost
from tillbook.operators.joins import lookup, weighted_join


def dim_stores(stores: DataFrame, orders: DataFrame) -> DataFrame:
    """Add order row and customer counts, sales, and first and last order times to each store."""
    store_metrics = orders.groupBy("store_id").agg(
        count("*").alias("order_rows"),
        count_distinct("customer_id").alias("customer_count"),
        F.sum("order_total").alias("lifetime_sales"),
        F.min("ordered_at").alias("first_ordered_at"),
        F.max("ordered_at").alias("last_ordered_at"),
    )
    return lookup(stores, store_metrics, "store_id").fillna(
        0, ["order_rows", "customer_count"]
    )


def dim_products(
    products: DataFrame, items: DataFrame, orders: DataFrame, supplies: DataFrame
) -> DataFrame:
    """Add unit cost and margin, units sold, and first and last sale times to each product.

    As in the enriched items, an item counts once per matching order row, or once if none match.
    """
    item_keys = items.select("order_id", "product_id")
    order_times = orders.select("order_id", "ordered_at")
    sales = (
        weighted_join(item_keys, order_times, "order_id", "units", "left")
        .groupBy("product_id")
        .agg(
            F.sum("units").alias("units_sold"),
            F.min("ordered_at").alias("first_sold_at"),
            F.max("ordered_at").alias("last_sold_at"),
        )
    )
    margin = col("product_price") - col("supply_cost")
    products_with_margin = with_supply_cost(products, supplies).withColumn(
        "unit_margin", margin
    )
    return lookup(products_with_margin, sales, "product_id").fillna(0, ["units_sold"])
