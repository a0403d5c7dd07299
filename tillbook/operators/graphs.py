"""Iterative join-based graph algorithms on edges with non-null ``source`` and ``target`` columns.

Both algorithms run to convergence, in a number of iterations logarithmic in the length of the
longest path. Each iteration is materialized to shared storage to truncate its lineage.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tillbook.operators.joins import lookup, skew_join
from tillbook.storage import materialize


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the shortest directed ``distance`` for every reachable ``source``, ``target`` pair.

    Cycles are allowed. Once all distances up to n are known, each longer path up to 2n starts
    with a path of exactly length n, so every iteration doubles the maximum distance covered.
    """
    distances = materialize(
        edges.select("source", "target", lit(1).alias("distance")).distinct()
    )
    max_distance = 1
    while not (frontier := distances.filter(col("distance") == max_distance)).isEmpty():
        extended_paths = skew_join(
            frontier.select("source", col("target").alias("via")),
            distances.withColumnRenamed("source", "via"),
            "via",
            "inner",
        ).select("source", "target", (col("distance") + max_distance).alias("distance"))
        grouped_paths = distances.unionByName(extended_paths).groupBy(
            "source", "target"
        )
        distances = materialize(grouped_paths.agg(F.min("distance").alias("distance")))
        max_distance *= 2
    return distances


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge to another with the minimum node of its ``component``.

    Each iteration contracts every node into the lowest-ranked of itself and its neighbours, until
    no edges remain (based on Bögeholz, Brand and Todor, 2020). Iterations alternate between
    ranking by value, which contracts a star centred on its minimum node in one step, and ranking
    by hash, which shortens paths regardless of node order.
    """
    edges = materialize(_to_undirected(edges))
    label_maps = []
    for iteration in count():
        label_maps.append(materialize(_min_neighbour_labels(edges, iteration)))
        edges = materialize(
            _to_undirected(_relabel_nodes(edges, label_maps[-1], "source", "target"))
        )
        if edges.isEmpty():
            break

    # Compose the label maps in reverse, smallest first, to resolve each node's final label.
    labels = label_maps.pop()
    while label_maps:
        labels = materialize(_relabel_nodes(label_maps.pop(), labels, "label"))
    component_ids = labels.groupBy("label").agg(F.min("node").alias("component"))
    return lookup(labels, component_ids, "label").drop("label")


def _to_undirected(edges: DataFrame) -> DataFrame:
    endpoints = ("source", "target")
    canonical_edges = edges.select(
        least(*endpoints).alias("source"), greatest(*endpoints).alias("target")
    )
    return canonical_edges.filter(col("source") != col("target")).distinct()


def _min_neighbour_labels(edges: DataFrame, iteration: int) -> DataFrame:
    def rank_node(node_col: str):
        rank = xxhash64(node_col, lit(iteration)) if iteration % 2 else lit(0)
        return struct(rank.alias("rank"), col(node_col).alias("label"))

    min_endpoint = least(rank_node("source"), rank_node("target")).alias("lower")
    endpoints = edges.select(
        explode(array("source", "target")).alias("node"), min_endpoint
    )
    return endpoints.groupBy("node").agg(F.min("lower")["label"].alias("label"))


def _relabel_nodes(df: DataFrame, labels: DataFrame, *columns: str) -> DataFrame:
    """Replace the nodes in ``columns`` with their labels, leaving unlabelled nodes unchanged."""
    for column in columns:
        mapping = labels.select(col("node").alias(column), col("label").alias("_new"))
        df = lookup(df, mapping, column)
        df = df.withColumn(column, coalesce("_new", column)).drop("_new")
    return df
