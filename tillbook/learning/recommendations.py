"""Recommend products that a customer hasn't bought, using item-based collaborative filtering.

This is item-based top-N recommendation (Deshpande and Karypis, 2004). The model is a table of
item-item affinities, and a candidate's score is the sum of its affinities to the products the
customer has bought. Popularity breaks ties.
"""

from datetime import date
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    desc,
    explode,
    lit,
    log,
    pmod,
    row_number,
    sequence,
    sort_array,
    to_date,
    xxhash64,
)

from tillbook.functions.measures import sum_or_zero
from tillbook.operators import itemsets
from tillbook.operators.joins import lookup, weighted_join
from tillbook.operators.ranks import with_share
from tillbook.storage import materialize

# A candidate's affinities are divided by its buyer count raised to this power, so that popular
# products don't dominate every list.
POPULARITY_DAMPING = 0.3

# A task holds the affinities of one block of candidates at a time, as a matrix of about 32 MB.
MAX_MATRIX_CELLS = 4_000_000

_POPULARITY_WEIGHT = 1e-9
_SCORES_PER_CHUNK = 1_000_000
_PURCHASES_PER_SLICE = 500_000
_SCORES_SCHEMA = pa.schema(
    {"customer_id": pa.string(), "product_id": pa.string(), "score": pa.float64()}
)


def recommend(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    cutoff: date,
    top_n: int = 5,
    max_matrix_cells: int = MAX_MATRIX_CELLS,
) -> DataFrame:
    """Return each customer's ``top_n`` recommendations, excluding products already bought.

    Covers customers who bought a catalogue product before ``cutoff``.
    """
    past_orders = orders.filter(to_date("ordered_at") < cutoff).select(
        "order_id", "customer_id"
    )
    valid_items = lookup(
        items, products.select("product_id").distinct(), "product_id", "semi"
    )
    histories = materialize(
        weighted_join(
            valid_items.select("order_id", "product_id"),
            past_orders.dropna(),
            "order_id",
            "units",
        )
        .groupBy("customer_id")
        .agg(sort_array(collect_set("product_id")).alias("items"))
    )
    baskets = histories.select("items", lit(1).alias("baskets"))
    buyer_share = col("buyers") / histories.count()
    popularity = materialize(
        itemsets.item_counts(baskets)
        .toDF("product_id", "buyers")
        .withColumns(
            {"prior": _POPULARITY_WEIGHT * buyer_share, "rarity": -log(buyer_share)}
        )
    )
    affinities = materialize(_compute_affinities(baskets, popularity))
    num_products, num_purchases = popularity.agg(
        count("*"), sum_or_zero(col("buyers"))
    ).first()
    num_blocks = max(1, min(num_products, ceil(num_products**2 / max_matrix_cells)))
    num_slices = max(1, ceil(num_purchases / _PURCHASES_PER_SLICE))

    priors = popularity.select(lit(None).alias("bought"), "product_id", "prior")
    candidates = _get_top_candidates_per_block(
        histories, affinities.union(priors), num_blocks, num_slices, top_n
    )
    by_score = Window.partitionBy("customer_id").orderBy(desc("score"), "product_id")
    position = row_number().over(by_score).alias("list_position")
    ranked = candidates.select("customer_id", position, "product_id", "score")
    return ranked.filter(col("list_position") <= top_n)


def _compute_affinities(baskets: DataFrame, popularity: DataFrame) -> DataFrame:
    """Compute each ``bought`` product's affinity to others, weighting rare purchases more (IDF)."""
    pairs = materialize(itemsets.pair_counts(baskets))
    symmetric_pairs = pairs.union(pairs.select("second", "first", "baskets"))
    shares = with_share(
        symmetric_pairs.toDF("bought", "product_id", "both"),
        ["bought"],
        "both",
        "share",
    )
    idf_weights = popularity.select(col("product_id").alias("bought"), "rarity")
    enriched = lookup(
        lookup(shares, idf_weights, "bought"), popularity.drop("rarity"), "product_id"
    )
    affinity = col("rarity") * col("share") / F.pow("buyers", POPULARITY_DAMPING)
    return enriched.select("bought", "product_id", affinity.alias("affinity"))


def _get_top_candidates_per_block(
    histories: DataFrame,
    affinities: DataFrame,
    num_blocks: int,
    num_slices: int,
    top_n: int,
) -> DataFrame:
    """Return each customer's top candidates per block, cogrouping every slice with every block."""

    def hash_bucket(num_buckets: int, key: str) -> Column:
        return pmod(xxhash64(key), lit(num_buckets)).cast("int")

    def explode_buckets(num_buckets: int) -> Column:
        return explode(sequence(lit(0), lit(num_buckets - 1)))

    def score_group(customers: pa.Table, block: pa.Table) -> pa.Table:
        return _score_block(customers, block, top_n)

    histories = histories.withColumn("slice", hash_bucket(num_slices, "customer_id"))
    affinities = affinities.withColumn("block", hash_bucket(num_blocks, "product_id"))
    return (
        histories.withColumn("block", explode_buckets(num_blocks))
        .groupBy("block", "slice")
        .cogroup(
            affinities.withColumn("slice", explode_buckets(num_slices)).groupBy(
                "block", "slice"
            )
        )
        .applyInArrow(
            score_group, "customer_id string, product_id string, score double"
        )
    )


def _score_block(histories: pa.Table, affinities: pa.Table, top_n: int) -> pa.Table:
    """Return each customer's top candidates in one block. Rows with null ``bought`` hold priors."""
    if not len(histories) or not len(affinities):
        return _SCORES_SCHEMA.empty_table()
    prior_rows = affinities.filter(affinities["bought"].is_null()).sort_by("product_id")
    candidates = prior_rows["product_id"].combine_chunks()
    priors = prior_rows["affinity"].to_numpy()
    purchased_ids = pc.unique(pc.list_flatten(histories["items"]))
    affinities = affinities.filter(pc.is_in(affinities["bought"], purchased_ids))
    matrix = np.zeros((len(purchased_ids), len(candidates)))
    indices = pc.index_in(affinities["bought"], purchased_ids), pc.index_in(
        affinities["product_id"], candidates
    )
    matrix[indices[0].to_numpy(), indices[1].to_numpy()] = affinities["affinity"]
    # Mask products that the customer has already bought.
    candidate_rows = pc.index_in(candidates, purchased_ids)
    matrix[
        candidate_rows.drop_null().to_numpy(), np.flatnonzero(candidate_rows.is_valid())
    ] = -np.inf

    def score_chunk(customers: pa.RecordBatch) -> pa.RecordBatch:
        item_indices = pc.index_in(
            customers["items"].flatten(), purchased_ids
        ).to_numpy()
        lengths = customers["items"].value_lengths().to_numpy()
        offsets = np.cumsum(lengths) - lengths
        scores = np.tile(priors, (len(customers), 1))
        for i in range(lengths.max()):
            rows = np.flatnonzero(lengths > i)
            scores[rows] += matrix[item_indices[offsets[rows] + i]]
        top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :top_n]
        rows, positions = np.nonzero(
            np.isfinite(np.take_along_axis(scores, top_indices, axis=1))
        )
        return pa.record_batch(
            {
                "customer_id": customers["customer_id"].take(rows),
                "product_id": candidates.take(top_indices[rows, positions]),
                "score": scores[rows, top_indices[rows, positions]],
            }
        )

    chunks = histories.to_batches(max(1, _SCORES_PER_CHUNK // len(candidates)))
    return pa.Table.from_batches([score_chunk(chunk) for chunk in chunks if len(chunk)])
