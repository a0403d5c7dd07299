"""Cluster near-duplicate documents by word shingle similarity, with no false negatives.

Uses the metric-space join in ``metric_join``. Pivots can't separate unrelated texts, whose pairwise
distances are all close to 1, so the initial regions come from an exact prefix filter (Bayardo, Ma
and Srikant, 2007): with shingles sorted by ascending frequency, any two matching sets share a
shingle in their prefixes. Sets connected by shared prefix shingles form a region.
"""

from fractions import Fraction
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    first,
    monotonically_increasing_id,
    size,
    struct,
)

from tillbook.functions.measures import coalesce_zero
from tillbook.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    distinct,
    to_list_array,
    splitmix64,
    spread,
    segment_sums,
)
from tillbook.llm.documents import DOC_KEY_COLUMNS, as_doc_id, join_results, unpack_rows
from tillbook.llm.metric_join import REGION_CAPACITY, join_within_regions
from tillbook.llm.ngrams import chunk_documents, count_ngrams, map_with_ngram_counts
from tillbook.llm.steps import materialize, materialize_with_cleanup
from tillbook.llm.words import WordHashes
from tillbook.operators.graphs import connected_components
from tillbook.operators.joins import lookup

_SETS_SCHEMA = "set_id binary, n_shingles long, prefix array<long>, elements binary"


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    region_capacity: int = REGION_CAPACITY,
) -> DataFrame:
    """Cluster near-duplicates, adding ``n_shingles``, ``component_id``, ``n_links``, ``is_first``.

    Each document is represented by its distinct shingles of ``shingle_words`` words, after ASCII
    lowercasing and splitting on ASCII whitespace; a shorter text forms a single shingle. Two rows
    are linked if the Jaccard similarity of their sets is at least ``similarity``. ``component_id``
    is the minimum id in the connected component, and ``is_first`` flags that document. ``n_links``
    is the number of directly linked rows.

    Text with no words has an empty set and no links. Duplicate rows link to each other. Identical
    sets are deduplicated before the join, so extra copies add nothing to its cost.
    """
    if not 0 < similarity <= 1:
        raise ValueError("The similarity must be above 0 and at most 1")
    spark = docs.sparkSession
    threshold = Fraction(similarity).limit_denominator(10**6)

    def build_clusters() -> DataFrame:
        sets = materialize_with_cleanup(
            spark, lambda: _build_shingle_sets(docs, shingle_words, threshold)
        )
        clusters = materialize(_cluster_sets(sets, threshold, region_capacity))
        doc_sets = sets.select(*DOC_KEY_COLUMNS, "set_id", "n_shingles").distinct()
        return lookup(doc_sets, clusters, "set_id").drop("set_id")

    canonical_key = coalesce("first", struct(*DOC_KEY_COLUMNS))
    return unpack_rows(
        join_results(docs, materialize_with_cleanup(spark, build_clusters)),
        n_shingles=col("n_shingles"),
        component_id=as_doc_id(canonical_key["id"]),
        n_links=coalesce_zero("n_links"),
        is_first=canonical_key == struct(*DOC_KEY_COLUMNS),
    )


def _build_shingle_sets(docs: DataFrame, n: int, threshold: Fraction) -> DataFrame:
    chunks = chunk_documents(docs)
    counts = count_ngrams(chunks, lambda words: _shingles(words, n)[1], min_count=2)
    return map_with_ngram_counts(
        chunks,
        [counts],
        partial(_compute_set_signatures, n=n, threshold=threshold),
        _SETS_SCHEMA,
    )


def _shingles(words: WordHashes, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and hash of every shingle."""
    starts, hashes = words.ngrams(n)
    short_docs = np.flatnonzero((words.sizes > 0) & (words.sizes < n))
    doc_indices, positions = spread(words.sizes[short_docs])
    positional_hashes = splitmix64(
        words.hashes[words.bounds[short_docs][doc_indices] + positions]
        + positions.view(np.uint64)
    )
    short_doc_hashes = splitmix64(
        segment_sums(positional_hashes, sizes_to_offsets(words.sizes[short_docs]))
    )
    return np.concatenate([words.owners[starts], short_docs]), np.concatenate(
        [hashes, short_doc_hashes]
    )


def _compute_set_signatures(
    words: WordHashes, counts: list[np.ndarray], n: int, threshold: Fraction
) -> dict:
    """Compute each document's 128-bit ``set_id`` and its prefix shingles that recur in the corpus.

    Documents with no recurring prefix shingle cannot match, so their ``elements`` are left empty.
    """
    doc_indices, hashes = _shingles(words, n)
    hashes, inverse = np.unique(hashes, return_inverse=True)
    frequency_order = np.argsort(counts[0], kind="stable")
    ranks = np.empty_like(frequency_order)
    ranks[frequency_order] = np.arange(len(ranks))
    doc_rank_pairs = distinct(doc_indices << 32 | ranks[inverse])
    shingle_indices = frequency_order[doc_rank_pairs & 0xFFFFFFFF]
    hashes = hashes[shingle_indices]
    is_repeated = counts[0][shingle_indices] > 0

    sizes = np.bincount(doc_rank_pairs >> 32, minlength=len(words.sizes))
    offsets, (doc_indices, positions) = sizes_to_offsets(sizes), spread(sizes)
    max_unmatched = (
        sizes * (threshold.denominator - threshold.numerator) // threshold.denominator
    )
    in_prefix = (positions <= max_unmatched[doc_indices]) & is_repeated
    prefix_sizes = segment_sums(in_prefix, offsets)
    is_candidate = prefix_sizes > 0
    set_ids = np.column_stack(
        [segment_sums(hashes, offsets), segment_sums(splitmix64(hashes), offsets)]
    )
    return {
        "set_id": to_binary_array(set_ids.ravel(), 2 * np.arange(len(offsets))),
        "n_shingles": sizes,
        "prefix": to_list_array(
            hashes[in_prefix].view(np.int64), sizes_to_offsets(prefix_sizes)
        ),
        "elements": to_binary_array(
            hashes[is_candidate[doc_indices]], sizes_to_offsets(sizes * is_candidate)
        ),
    }


def _cluster_sets(sets: DataFrame, threshold: Fraction, capacity: int) -> DataFrame:
    """Return ``n_links`` and the component's ``first`` document key for each candidate set."""
    nodes = materialize(
        sets.filter(size("prefix") > 0)
        .groupBy("set_id")
        .agg(
            count("*").alias("weight"),
            F.min(struct(*DOC_KEY_COLUMNS)).alias("first"),
            first("prefix").alias("prefix"),
            first("elements").alias("elements"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    members = materialize(
        nodes.select("node", "weight", "elements").join(
            _assign_initial_regions(nodes), "node"
        )
    )
    edges = materialize(join_within_regions(members, threshold, capacity))

    components = connected_components(
        edges.select("node", "root").toDF("source", "target")
    )
    neighbour_counts = edges.groupBy("node").agg(
        F.sum("linked_weight").alias("partners")
    )
    clustered = materialize(
        nodes.join(components, "node", "left")
        .join(neighbour_counts, "node", "left")
        .select(
            "set_id",
            "first",
            coalesce("component", "node").alias("component"),
            (col("weight") - 1 + coalesce_zero("partners")).alias("n_links"),
        )
    )
    canonical_docs = materialize(
        clustered.groupBy("component").agg(F.min("first").alias("first"))
    )
    return lookup(clustered.drop("first"), canonical_docs, "component").drop(
        "component"
    )


def _assign_initial_regions(nodes: DataFrame) -> DataFrame:
    """Assign a ``region`` to nodes that share a prefix shingle, using a star graph per shingle."""
    postings = nodes.select(
        col("node").alias("source"), explode("prefix").alias("shingle")
    )
    hubs = postings.groupBy("shingle").agg(
        F.min("source").alias("target"), count("*").alias("n")
    )
    hubs = materialize(hubs.filter(col("n") > 1).drop("n"))
    star_edges = lookup(postings, hubs, "shingle", "inner")
    return connected_components(star_edges).withColumnRenamed("component", "region")
