"""Product analytics: sales by store and month, margins, and market basket analysis."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    grouping_id,
    lit,
    row_number,
    size,
    try_divide,
)

from tillbook.functions.dates import month_start
from tillbook.functions.measures import all_not_null, sum_where
from tillbook.models.items import product_supply_cost
from tillbook.operators import itemsets
from tillbook.operators.joins import lookup, skew_join, weighted_join
from tillbook.operators.ranks import with_share
from tillbook.storage import materialize

MIN_BASKETS = 5
MIN_SUPPORT = Fraction(1, 2000)


def units_sold(items: DataFrame, order_dimensions: DataFrame, how: str) -> DataFrame:
    """Sum ``units`` by product and by the columns of ``order_dimensions`` other than ``order_id``.

    An item counts once per matching order row. With ``how="left"``, unmatched items also count.
    """
    line_items = items.select("order_id", "product_id")
    joined = weighted_join(line_items, order_dimensions, "order_id", "units", how)
    group_cols = joined.drop("order_id", "units").columns
    return materialize(joined.groupBy(group_cols).agg(F.sum("units").alias("units")))


def _order_month() -> Column:
    return month_start("ordered_at").alias("order_month")


def sales_cube(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Build a cube of units, revenue and distinct orders by store, product type and month.

    ``rollup_level`` is a bitmask of the rolled-up dimensions: store 4, product type 2, month 1.

    A distinct count under ``cube`` would shuffle every order id eight times. Instead, each order
    flags its first product type, and its first (store, month) pair per store, per month and
    overall. Each subtotal counts only the rows flagged for its level, so the cube runs over
    small, additive pre-aggregates.
    """

    def is_first_row(order_by: list[str], *partition_by: str) -> Column:
        return (
            row_number().over(
                Window.partitionBy("order_id", *partition_by).orderBy(order_by)
            )
            == 1
        )

    catalog = products.select("product_id", "product_type", "product_price")
    order_type_totals = (
        skew_join(items, catalog, "product_id")
        .groupBy("order_id", "product_type")
        .agg(count("*").alias("units"), F.sum("product_price").alias("revenue"))
        .withColumn("first_type", is_first_row(["product_type"]))
    )
    store_month_cols = ["store_id", "order_month"]
    flags = {
        "first_in_store": is_first_row(store_month_cols, "store_id"),
        "first_in_month": is_first_row(store_month_cols, "order_month"),
        "first_place": is_first_row(store_month_cols),
    }
    order_store_months = (
        orders.groupBy("order_id", "store_id", _order_month())
        .agg(count("*").alias("copies"))
        .withColumns(flags)
    )

    dimensions = ["store_id", "product_type", "order_month"]
    pre_aggregated = (
        order_type_totals.join(order_store_months, "order_id", "left")
        .fillna({"copies": 1, **dict.fromkeys(flags, True)})
        .groupBy(*dimensions, "first_type", *flags)
        .agg(
            F.sum(col("units") * col("copies")).alias("units"),
            F.sum(col("revenue") * col("copies")).alias("revenue"),
            count("order_id").alias("orders"),
        )
    )

    first_type, first_in_store, first_in_month, first_overall = map(
        col, ["first_type", *flags]
    )
    conditions_by_level = [
        lit(True),
        first_in_store,
        first_type,
        first_type & first_in_store,
        first_in_month,
        first_overall,
        first_type & first_in_month,
        first_type & first_overall,
    ]
    level = grouping_id().cast("int")
    order_counts = array(
        [sum_where(condition, "orders") for condition in conditions_by_level]
    )
    return (
        pre_aggregated.cube(*dimensions)
        .agg(
            level.alias("rollup_level"),
            F.sum("units").alias("units"),
            F.sum("revenue").alias("revenue"),
            order_counts[level].alias("order_count"),
        )
        .select("rollup_level", *dimensions, "units", "revenue", "order_count")
    )


def monthly_margin(
    items: DataFrame, orders: DataFrame, products: DataFrame, supplies: DataFrame
) -> DataFrame:
    """Compute revenue, supply cost and margin per product and month, at list prices.

    Units are aggregated before prices are joined. As in the enriched items, a SKU with multiple
    catalog rows counts once per row.
    """
    catalog_totals = products.groupBy("product_id").agg(
        count("*").alias("listings"), F.sum("product_price").alias("listed_price")
    )
    enriched_units = col("units") * coalesce("listings", lit(1))
    margins = (
        units_sold(items, orders.select("order_id", _order_month()), "left")
        .join(catalog_totals, "product_id", "left")
        .join(product_supply_cost(supplies), "product_id", "left")
        .select(
            "product_id",
            "order_month",
            enriched_units.alias("units"),
            (col("units") * col("listed_price")).alias("revenue"),
            (enriched_units * col("supply_cost")).alias("supply_cost"),
        )
        .withColumn("margin", col("revenue") - col("supply_cost"))
        .withColumn("margin_rate", try_divide("margin", "revenue"))
    )
    return with_share(margins, ["order_month"], "revenue", "revenue_share")


def top_selling_products(
    items: DataFrame, orders: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` products by units per store and month, breaking ties by lowest SKU."""
    group_cols = ["store_id", "order_month"]
    order_dimensions = orders.select("order_id", "store_id", _order_month()).dropna()
    units = units_sold(
        items.filter(all_not_null("product_id")), order_dimensions, "inner"
    )
    rank_window = Window.partitionBy(group_cols).orderBy(desc("units"), "product_id")
    return (
        with_share(units, group_cols, "units", "unit_share")
        .withColumn("sales_rank", row_number().over(rank_window))
        .filter(col("sales_rank") <= top_n)
        .select(*group_cols, "sales_rank", "product_id", "units", "unit_share")
    )


def _baskets(items: DataFrame) -> tuple[DataFrame, int]:
    baskets = materialize(itemsets.weighted_baskets(items, "order_id", "product_id"))
    (total_baskets,) = baskets.agg(F.sum("baskets")).first()
    return baskets, total_baskets or 0


def product_pairs(items: DataFrame) -> DataFrame:
    """Compute basket count, confidence and lift for each pair of co-occurring products."""
    baskets, total_baskets = _baskets(items)
    product_counts = materialize(itemsets.item_counts(baskets))
    pairs = itemsets.pair_counts(baskets)
    for side in ("first", "second"):
        pairs = lookup(pairs, product_counts.toDF(side, f"{side}_baskets"), side)
    confidence = col("baskets") / col("first_baskets")
    return pairs.select(
        col("first").alias("product_a"),
        col("second").alias("product_b"),
        col("baskets").alias("basket_count"),
        confidence.alias("confidence_a_to_b"),
        (col("baskets") / col("second_baskets")).alias("confidence_b_to_a"),
        (confidence / (col("second_baskets") / total_baskets)).alias("lift"),
    )


def frequent_itemsets(
    items: DataFrame,
    min_baskets: int = MIN_BASKETS,
    min_support: Fraction = MIN_SUPPORT,
) -> DataFrame:
    """Find itemsets of two or more products that meet both ``min_baskets`` and ``min_support``."""
    baskets, total_baskets = _baskets(items)
    threshold = max(min_baskets, math.ceil(min_support * total_baskets))
    return (
        itemsets.frequent_itemsets(baskets, threshold)
        .filter(size("itemset") > 1)
        .select(
            col("itemset").alias("products"),
            size("itemset").alias("set_size"),
            col("baskets").alias("basket_count"),
            (col("baskets") / total_baskets).alias("support"),
        )
    )
