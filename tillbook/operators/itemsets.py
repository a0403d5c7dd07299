"""Count item co-occurrences and mine frequent itemsets from baskets.

Baskets are never self-joined. Identical baskets are aggregated into one weighted row, and an
itemset is extended only with the items that sort after it in the baskets that contain it.
Identical suffixes are aggregated again at each step, as in FP-growth (Han, Pei and Yin, 2000).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_set,
    count,
    explode,
    posexplode,
    size,
    sort_array,
)

from tillbook.operators.joins import lookup
from tillbook.operators.keyed import union_by_name
from tillbook.storage import materialize


def weighted_baskets(df: DataFrame, basket_col: str, item_col: str) -> DataFrame:
    """Return each distinct basket as a sorted ``items`` array, with its frequency in ``baskets``.

    Items are deduplicated within a basket, so its size is bounded by the number of distinct
    items, and duplicates are dropped map-side before the shuffle.
    """
    return (
        df.dropna(subset=[basket_col, item_col])
        .groupBy(basket_col)
        .agg(sort_array(collect_set(item_col)).alias("items"))
        .groupBy("items")
        .agg(count("*").alias("baskets"))
    )


def item_counts(baskets: DataFrame) -> DataFrame:
    return _sum_basket_counts(
        baskets.select(explode("items").alias("item"), "baskets"), "item"
    )


def pair_counts(baskets: DataFrame) -> DataFrame:
    """Count the ``baskets`` that contain each co-occurring item pair (``first``, ``second``)."""
    # The shuffle that aggregates identical suffixes also spreads a large basket across many tasks.
    suffixes = _explode_items(baskets).select(
        col("item").alias("first"), _remaining_items(), "baskets"
    )
    suffix_counts = _sum_basket_counts(
        suffixes.filter(size("items") > 0), "first", "items"
    )
    return _sum_basket_counts(
        suffix_counts.withColumn("second", explode("items")), "first", "second"
    )


def frequent_itemsets(baskets: DataFrame, min_support_count: int) -> DataFrame:
    """Return every ``itemset``, as a sorted array, in at least ``min_support_count`` ``baskets``.

    Each iteration finds all frequent itemsets of one size, stopping at the first size with none.
    Between iterations, each row holds a frequent prefix, a suffix of items and its basket count.
    """
    projected_baskets = baskets.withColumn("prefix", F.slice("items", 1, 0))
    extended_prefix = array_append("prefix", col("item"))
    itemset_dfs = []
    while True:
        candidates = projected_baskets.select(
            "prefix", explode("items").alias("item"), "baskets"
        )
        frequent_df = _sum_basket_counts(candidates, "prefix", "item").filter(
            col("baskets") >= min_support_count
        )
        frequent_df = materialize(frequent_df)
        itemset_dfs.append(
            frequent_df.select(extended_prefix.alias("itemset"), "baskets")
        )
        if frequent_df.isEmpty():
            return union_by_name(itemset_dfs)

        pruned_df = lookup(
            _explode_items(projected_baskets), frequent_df, ["prefix", "item"], "semi"
        )
        extended_df = pruned_df.select(
            extended_prefix.alias("prefix"), _remaining_items(), "baskets"
        )
        projected_baskets = materialize(
            _sum_basket_counts(extended_df.filter(size("items") > 0), "prefix", "items")
        )


def _explode_items(baskets: DataFrame) -> DataFrame:
    return baskets.select("*", posexplode("items").alias("index", "item"))


def _remaining_items() -> Column:
    """Return the suffix of ``items`` after position ``index``."""
    return F.slice("items", col("index") + 2, size("items")).alias("items")


def _sum_basket_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum("baskets").alias("baskets"))
