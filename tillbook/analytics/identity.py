"""Entity resolution: find customer accounts that probably belong to the same person.

Two accounts match if they have ordered at the same store and their names are within edit distance
1. Names are grouped by blocking key instead of being compared pairwise: names with the same prefix
and suffix around an edit position are all within one edit of each other. Within each block and
store, every account is linked to the lowest customer id, so the number of edges is linear rather
than quadratic in the number of accounts that share a name.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    length,
    lit,
    md5,
    struct,
    unhex,
    xxhash64,
)

from tillbook.functions.names import (
    split_at_edit_position,
    explode_edit_positions,
    explode_half_hashes,
    normalize_name,
)
from tillbook.models.marts import customer_type
from tillbook.operators.graphs import connected_components
from tillbook.operators.joins import lookup, skew_join
from tillbook.operators.skew import materialize_if_large
from tillbook.storage import materialize

# Shorter names, such as "guest", are too common to identify anyone.
MIN_NAME_LENGTH = 8


def duplicate_clusters(
    customers: DataFrame, orders: DataFrame, min_name_length: int = MIN_NAME_LENGTH
) -> DataFrame:
    """Return every customer id with its cluster id (the lowest member id) and cluster size."""
    components = materialize(
        connected_components(_build_match_edges(customers, orders, min_name_length))
    )
    component_sizes = components.groupBy("component").agg(count("*").alias("size"))
    cluster_members = lookup(
        components, component_sizes, "component"
    ).withColumnRenamed("node", "customer_id")
    customer_ids = customers.select("customer_id").dropna().distinct()
    return customer_ids.join(cluster_members, "customer_id", "left").select(
        "customer_id",
        coalesce("component", "customer_id").alias("cluster_id"),
        coalesce("size", lit(1)).alias("cluster_size"),
    )


def aggregate_by_cluster(clusters: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one row per cluster, with order metrics aggregated across all of its accounts."""
    clusters = materialize(clusters)
    order_metrics = (
        lookup(orders, clusters, "customer_id", "inner")
        .groupBy("cluster_id")
        .agg(
            count_distinct("order_id").alias("order_count"),
            F.min("ordered_at").alias("first_ordered_at"),
            F.max("ordered_at").alias("last_ordered_at"),
            F.sum("order_total").alias("sales"),
        )
    )
    persons = clusters.filter(col("customer_id") == col("cluster_id")).drop(
        "customer_id"
    )
    return (
        persons.join(order_metrics, "cluster_id", "left")
        .fillna(0, ["order_count"])
        .select("*", customer_type(col("order_count") > 1))
        .withColumnsRenamed(
            {"cluster_id": "person_id", "cluster_size": "account_count"}
        )
    )


def _build_match_edges(
    customers: DataFrame, orders: DataFrame, min_name_length: int
) -> DataFrame:
    customer_names = (
        customers.select("customer_id", "customer_name").dropna().distinct()
    )
    customer_names = customer_names.select(
        "customer_id", normalize_name(col("customer_name")).alias("name")
    )
    customer_names = materialize(customer_names).filter(
        length("name") >= min_name_length
    )
    customer_stores = materialize_if_large(
        orders.select("customer_id", "store_id").dropna().distinct()
    )
    accounts = materialize(
        skew_join(customer_stores, customer_names, "customer_id", "inner")
    )

    representatives = _get_min_customer_id(
        accounts, ["name", "store_id"], "customer_id"
    )
    candidate_names = materialize(
        _filter_by_half_hash(materialize_if_large(accounts.select("name").distinct()))
    )
    fuzzy_candidates = materialize(
        representatives.join(_get_shared_edit_keys(candidate_names), "name").drop(
            "name"
        )
    )
    exact_match_edges = _build_star_edges(accounts, ["name", "store_id"])
    return exact_match_edges.unionByName(
        _build_star_edges(fuzzy_candidates, ["edit", "store_id"])
    )


def _filter_by_half_hash(names: DataFrame) -> DataFrame:
    """Drop names that share no half hash. Long names cost the most to expand and rarely match."""
    half_hashes = names.withColumn("half", explode_half_hashes(col("name")))
    shared_hashes = half_hashes.groupBy("half").count().filter(col("count") > 1)
    return lookup(half_hashes, shared_hashes, "half", "semi").select("name").distinct()


def _get_shared_edit_keys(names: DataFrame) -> DataFrame:
    """Return each ``name`` with every ``edit`` blocking key that it shares with another name.

    Names and keys are shuffled as 128-bit hashes, so shuffle size is linear in name length. A key
    is shared by at most one name per character that can fill its edit position, which bounds skew.
    """
    name = col("name")
    hashed_names = names.withColumn("digest", unhex(md5(name)))
    prefix, suffix = split_at_edit_position(name, col("site"))
    high_bits, low_bits = (xxhash64(lit(seed), prefix, suffix) for seed in range(2))
    shared_keys = (
        hashed_names.withColumn("site", explode_edit_positions(name))
        .select("digest", high_bits.alias("high"), low_bits.alias("low"))
        .withColumn("names", count("*").over(Window.partitionBy("high")))
        .filter(col("names") > 1)
    )
    return shared_keys.join(hashed_names, "digest").select(
        "name", struct("high", "low").alias("edit")
    )


def _get_min_customer_id(
    accounts: DataFrame, group_cols: Sequence[str], output_col: str
) -> DataFrame:
    return accounts.groupBy(*group_cols).agg(F.min("customer_id").alias(output_col))


def _build_star_edges(accounts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    with_min_id = lookup(
        accounts,
        _get_min_customer_id(accounts, group_cols, "source"),
        group_cols,
        "inner",
    )
    return with_min_id.select("source", col("customer_id").alias("target"))
