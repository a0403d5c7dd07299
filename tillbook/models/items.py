"""Enriched items: each unit sold, joined to its price, supply cost and order.

All joins are left joins with SQL semantics: null keys never match, unmatched items are kept,
and a duplicate order id or SKU fans out the item. Nothing is deduplicated; the checks in
``tillbook.quality`` report such duplicates.

Enriched items are available at two grains. ``int_order_items`` is at item grain. ``order_totals``
aggregates to order grain, which is all that the order fact and the customer dimension need.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, when

from tillbook.operators.joins import lookup, skew_join

# Maps each optional item-level amount column to the name of its per-order total.
_ORDER_TOTAL_COLUMNS = {"product_price": "list_amount", "supply_cost": "order_cost"}


def product_supply_cost(supplies: DataFrame) -> DataFrame:
    return supplies.groupBy("product_id").agg(F.sum("supply_cost").alias("supply_cost"))


def with_price(items: DataFrame, products: DataFrame) -> DataFrame:
    return skew_join(
        items, products.select("product_id", "product_price"), "product_id"
    )


def with_supply_cost(items: DataFrame, supplies: DataFrame) -> DataFrame:
    return lookup(items, product_supply_cost(supplies), "product_id")


def with_order(items: DataFrame, orders: DataFrame) -> DataFrame:
    return skew_join(
        items, orders.select("order_id", "ordered_at", "order_total"), "order_id"
    )


def enrich_items(
    items: DataFrame, products: DataFrame, supplies: DataFrame
) -> DataFrame:
    return with_supply_cost(with_price(items, products), supplies)


def int_order_items(
    items: DataFrame, orders: DataFrame, products: DataFrame, supplies: DataFrame
) -> DataFrame:
    """Return the item columns followed by price, supply cost, order time and order total."""
    return with_order(enrich_items(items, products, supplies), orders)


def distinct_order_items(
    items: DataFrame, orders: DataFrame, products: DataFrame, supplies: DataFrame
) -> DataFrame:
    """Return ``int_order_items`` without exact duplicates, so a redelivered row counts once."""
    # Deduplicate orders first to avoid a join fan-out that the final distinct would only undo.
    orders = orders.select("order_id", "ordered_at", "order_total").distinct()
    return int_order_items(items, orders, products, supplies).distinct()


def item_totals(items: DataFrame) -> DataFrame:
    """Aggregate items by order id into ``item_rows`` and the sum of each amount column present."""
    return items.groupBy("order_id").agg(
        count("*").alias("item_rows"),
        *(
            F.sum(amount_col).alias(total_col)
            for amount_col, total_col in _get_amount_columns(items)
        ),
    )


def order_totals(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute ``item_totals(with_order(items, orders))`` without performing the join.

    The join only affects the totals by repeating each item once per matching order row, so order
    rows are counted in the same aggregation and the totals are multiplied by that count. Each task
    shuffles only one partial aggregate per order, however many items or duplicates the order has.
    """
    order_rows = orders.select("order_id", lit(True).alias("_is_order"))
    fanout = greatest(when(col("order_id").isNotNull(), count("_is_order")), lit(1))
    return (
        items.unionByName(order_rows, allowMissingColumns=True)
        .groupBy("order_id")
        .agg(
            ((count("*") - count("_is_order")) * fanout).alias("item_rows"),
            *(
                (F.sum(amount_col) * fanout).alias(total_col)
                for amount_col, total_col in _get_amount_columns(items)
            ),
        )
        .filter(col("item_rows") > 0)
    )


def _get_amount_columns(items: DataFrame) -> list[tuple[str, str]]:
    return [
        (amount_col, total_col)
        for amount_col, total_col in _ORDER_TOTAL_COLUMNS.items()
        if amount_col in items.columns
    ]
