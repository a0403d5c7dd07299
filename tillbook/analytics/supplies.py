"""Trace supplies to downstream products, orders and customers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    to_date,
)

from tillbook.functions.dates import week_start
from tillbook.functions.measures import (
    added,
    all_not_null,
    coalesce_zero,
    sum_or_zero,
    sum_where,
)
from tillbook.operators.graphs import shortest_paths
from tillbook.operators.joins import lookup, skew_join, weighted_join


def perishable_usage(
    items: DataFrame, orders: DataFrame, supplies: DataFrame
) -> DataFrame:
    """Compute usage, cost and peak daily usage of each perishable supply per store and week.

    Sales are pre-aggregated to one row per store, week and product before the join to recipes,
    so item rows never fan out per ingredient.
    """
    day_cols = [f"day_{weekday}" for weekday in range(7)]
    dated_orders = orders.filter(all_not_null("ordered_at")).select(
        "order_id", "store_id", to_date("ordered_at").alias("order_date")
    )
    weekly_sales = (
        weighted_join(
            items.select("order_id", "product_id"), dated_orders, "order_id", "units"
        )
        .groupBy("store_id", week_start("order_date").alias("week_start"), "product_id")
        .agg(
            *(
                sum_where(F.weekday("order_date") == weekday, "units").alias(day)
                for weekday, day in enumerate(day_cols)
            )
        )
    )
    recipes = (
        _select_ingredients(supplies.filter("perishable"))
        .groupBy("product_id", "supply_id")
        .agg(count("*").alias("uses"), F.sum("supply_cost").alias("cost"))
    )
    weekly_units = added(map(col, day_cols))
    return (
        skew_join(weekly_sales, recipes, "product_id", "inner")
        .groupBy("store_id", "week_start", "supply_id")
        .agg(
            F.sum(weekly_units * col("uses")).alias("use_count"),
            count("*").alias("product_count"),
            F.sum(weekly_units * col("cost")).alias("supply_cost"),
            greatest(*(F.sum(col(day) * col("uses")) for day in day_cols)).alias(
                "peak_day_uses"
            ),
        )
    )


def recall_reach(supplies: DataFrame, items: DataFrame, orders: DataFrame) -> DataFrame:
    """Count the products, items and customers each supply affects, through recipes of any depth."""
    edges = _select_ingredients(supplies).select("supply_id", "product_id").dropna()
    reachable = shortest_paths(edges.toDF("source", "target")).toDF(
        "supply_id", "product_id", "depth"
    )

    item_counts = items.groupBy("product_id").agg(count("*").alias("item_rows"))
    product_stats = (
        lookup(reachable, item_counts, "product_id")
        .groupBy("supply_id")
        .agg(
            count("*").alias("products_reached"),
            F.max("depth").alias("max_depth"),
            sum_or_zero("item_rows").alias("item_rows"),
        )
    )

    line_items = items.select("order_id", "product_id").dropna()
    order_customers = orders.select("order_id", "customer_id").dropna()
    purchases = weighted_join(line_items, order_customers, "order_id", "units").drop(
        "order_id", "units"
    )
    # (customer, supply) pairs far outnumber purchases, so avoid shuffling them. Instead, collect
    # each customer's supplies into one array, whose length is bounded by the recipes.
    product_supplies = reachable.groupBy("product_id").agg(
        collect_list("supply_id").alias("supplies")
    )
    customer_counts = (
        lookup(
            purchases.distinct().repartition("customer_id"),
            product_supplies,
            "product_id",
            "inner",
        )
        .groupBy("customer_id")
        .agg(array_distinct(flatten(collect_list("supplies"))).alias("supplies"))
        .select(explode("supplies").alias("supply_id"))
        .groupBy("supply_id")
        .agg(count("*").alias("customer_count"))
    )
    joined = product_stats.join(customer_counts, "supply_id", "left")
    return joined.withColumn("customer_count", coalesce_zero("customer_count"))


def _select_ingredients(supplies: DataFrame) -> DataFrame:
    """Map supplies staged with the default key to ``supply_id``, ``product_id`` and cost."""
    return supplies.select(
        col("product_id").alias("supply_id"),
        col("sku").alias("product_id"),
        "supply_cost",
    )
