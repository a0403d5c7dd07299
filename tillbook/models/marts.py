"""The order fact and the customer dimension.

Both take ``totals``: enriched items aggregated per order by ``items.order_totals`` or, for a
stored table of enriched items, by ``items.item_totals``. Nulls are never coalesced to zero: an
order without costed items has a null cost, and a customer without orders has null measures.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tillbook.operators.joins import lookup, split_lookup
from tillbook.operators.keyed import union_by_name

SpendGrain = Literal["item", "order"]

# The per-order total columns needed to compute spend.
SPEND_TOTAL_COLUMNS = ("item_rows", "list_amount")


def fct_orders(
    orders: DataFrame, totals: DataFrame, also: Sequence[str] = ()
) -> DataFrame:
    """Add ``order_cost``, the total supply cost of the order's items, to every order row.

    ``also`` lists additional columns to include from ``totals``.
    """
    return lookup(orders, totals.select("order_id", "order_cost", *also), "order_id")


def order_spend(
    orders: DataFrame, totals: DataFrame | None = None, spend_grain: SpendGrain = "item"
) -> DataFrame:
    """Compute each order row's contribution to its customer's lifetime spend.

    With ``spend_grain="item"`` an order's total counts once per item, or once if it has no items.
    This is the established definition of ``lifetime_spend``, although it overstates revenue.
    With ``"order"`` it counts once.

    ``totals`` can be omitted if ``orders`` already has the ``SPEND_TOTAL_COLUMNS``.
    """
    return union_by_name(_split_order_spend(orders, totals, spend_grain))


def customer_summary(
    orders: DataFrame, totals: DataFrame, spend_grain: SpendGrain = "item"
) -> DataFrame:
    """Compute lifetime measures for each customer id in ``orders``, including null."""
    return summarize_spend(*_split_order_spend(orders, totals, spend_grain))


def _split_order_spend(
    orders: DataFrame, totals: DataFrame | None, grain: SpendGrain
) -> list[DataFrame]:
    if grain not in ("item", "order"):
        raise ValueError(f"spend_grain must be 'item' or 'order', not {grain!r}")
    multiplier = coalesce("item_rows", lit(1)) if grain == "item" else lit(1)
    order_cols = ["order_id", "customer_id", "ordered_at"]
    pretax = col("list_amount").alias("spend_pretax")
    spend = (col("order_total") * multiplier).alias("spend")
    if totals is None:
        return [orders.select(*order_cols, pretax, spend)]
    joined_dfs = split_lookup(
        orders.select(*order_cols, "order_total"), totals, "order_id"
    )
    return [df.select(*order_cols, pretax, spend) for df in joined_dfs]


def summarize_spend(*spend_dfs: DataFrame) -> DataFrame:
    """Aggregate ``order_spend`` rows by customer. The inputs must have disjoint order ids."""
    order_summaries = (
        df.groupBy("customer_id", "order_id").agg(
            col("order_id").isNotNull().cast("long").alias("count_lifetime_orders"),
            F.min("ordered_at").alias("first_ordered_at"),
            F.max("ordered_at").alias("last_ordered_at"),
            F.sum("spend_pretax").alias("lifetime_spend_pretax"),
            F.sum("spend").alias("lifetime_spend"),
        )
        for df in spend_dfs
    )
    return merge_summaries(union_by_name(order_summaries))


def merge_summaries(partial_summaries: DataFrame) -> DataFrame:
    """Merge partial summaries into one row per customer. They must cover disjoint order ids."""
    order_count = F.sum("count_lifetime_orders")
    return partial_summaries.groupBy("customer_id").agg(
        order_count.alias("count_lifetime_orders"),
        (order_count > 1).alias("is_repeat_buyer"),
        F.min("first_ordered_at").alias("first_ordered_at"),
        F.max("last_ordered_at").alias("last_ordered_at"),
        F.sum("lifetime_spend_pretax").alias("lifetime_spend_pretax"),
        F.sum("lifetime_spend").alias("lifetime_spend"),
    )


def customer_type(is_repeat_buyer: Column) -> Column:
    return when(is_repeat_buyer, "returning").otherwise("new").alias("customer_type")


def with_lifetime_measures(customers: DataFrame, summary: DataFrame) -> DataFrame:
    joined_df = lookup(customers, summary, "customer_id")
    return joined_df.select("*", customer_type(col("is_repeat_buyer"))).drop(
        "is_repeat_buyer"
    )


def dim_customers(
    customers: DataFrame,
    orders: DataFrame,
    totals: DataFrame,
    spend_grain: SpendGrain = "item",
) -> DataFrame:
    """Add lifetime measures and ``customer_type`` to every customer row.

    ``orders`` is the order fact or the staged orders. Orders with no matching customer are ignored.
    """
    return with_lifetime_measures(
        customers, customer_summary(orders, totals, spend_grain)
    )
