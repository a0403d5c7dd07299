"""Approximate aggregations using mergeable sketches, where exact ones would need a full shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    pmod,
    sequence,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    xxhash64,
)

from tillbook.functions.dates import month_start
from tillbook.functions.measures import all_not_null
from tillbook.operators.sequences import with_sequence_columns
from tillbook.storage import materialize

# Sketch sizes and their relative errors.
HLL_LG_CONFIG_K = 14  # 0.8% standard error on a distinct count
THETA_LG_NOM_ENTRIES = 15  # 0.55% standard error on a union
QUANTILE_ACCURACY = 2000  # rank error of at most 0.05% of a group's rows
MAX_TRACKED_KEYS = 1500  # per-key count error of at most 0.2% of all rows

# Partial sketches are first merged into this many buckets, so no single task merges them all.
_MERGE_BUCKETS = 256


def _merge_bucket() -> Column:
    return pmod(spark_partition_id(), lit(_MERGE_BUCKETS)).alias("lane")


def _customer_hash() -> Column:
    # Hash the id because sketches ignore empty strings, which are valid customer ids here.
    return xxhash64("customer_id")


def build_reach_sketches(orders: DataFrame) -> DataFrame:
    """Compute the order row count and an HLL sketch of customers per store and month."""
    return (
        orders.filter(all_not_null("customer_id", "store_id", "ordered_at"))
        .groupBy("store_id", month_start("ordered_at").alias("order_month"))
        .agg(
            count("*").alias("order_rows"),
            hll_sketch_agg(_customer_hash(), HLL_LG_CONFIG_K).alias("customers"),
        )
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per store and month. A null dimension marks a subtotal."""
    return sketches.cube("store_id", "order_month").agg(
        F.sum("order_rows").alias("order_rows"),
        hll_sketch_estimate(hll_union_agg("customers")).alias("customer_estimate"),
    )


def order_total_quantiles(
    orders: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate percentiles of the order total per store and month."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = percentile_approx("order_total", fractions, QUANTILE_ACCURACY)
    return (
        orders.filter(all_not_null("order_total"))
        .groupBy("store_id", month_start("ordered_at").alias("order_month"))
        .agg(
            count("*").alias("order_rows"),
            *(
                quantiles[i].alias(f"p{percentile}")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.0075
) -> DataFrame:
    """Find values estimated to make up at least ``min_share`` of a string column's non-null rows.

    Uses a single scan. With the default, every value above 1% is reported and none below 0.5%.
    """
    max_tracked = lit(MAX_TRACKED_KEYS)
    partial_sketch = call_function("approx_top_k_accumulate", col("value"), max_tracked)
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), max_tracked)
    return (
        df.unpivot([], list(columns), "column_name", "value")
        .filter(all_not_null("value"))
        .select("*", _merge_bucket())
        .groupBy("column_name", "lane")
        .agg(partial_sketch.alias("sketch"), count("*").alias("total_rows"))
        .groupBy("column_name")
        .agg(merged_sketch.alias("sketch"), F.sum("total_rows").alias("total_rows"))
        .select(
            "*",
            inline(call_function("approx_top_k_estimate", col("sketch"), max_tracked)),
        )
        .filter(col("count") >= min_share * col("total_rows"))
        .select(
            "column_name",
            col("item").alias("key_value"),
            col("count").alias("row_estimate"),
            "total_rows",
        )
    )


def estimate_store_overlap(orders: DataFrame) -> DataFrame:
    """Estimate the size of the customer intersection and union for every pair of stores.

    Customers are aggregated into one theta sketch per store, and only the pairs that appear in
    the output are generated.
    """
    sketches = materialize(
        orders.filter(all_not_null("customer_id", "store_id"))
        .select("store_id", _customer_hash().alias("customer"), _merge_bucket())
        .groupBy("store_id", "lane")
        .agg(theta_sketch_agg("customer", THETA_LG_NOM_ENTRIES).alias("customers"))
        .groupBy("store_id")
        .agg(theta_union_agg("customers", THETA_LG_NOM_ENTRIES).alias("customers"))
    )
    stores = sketches.select("store_id", lit(0).alias("chain"))
    positions = with_sequence_columns(stores, ["chain"], ["store_id"], ["store_id"])
    indexed = materialize(
        sketches.join(positions.select("store_id", "position"), "store_id")
    )
    # Pair each store with every store at a lower position.
    lower_positions = explode(sequence(lit(1), col("position") - 1)).alias("first_no")
    pairs = indexed.filter("position > 1").select(
        lower_positions, col("position").alias("second_no")
    )
    sketch_a = col("first_customers")
    sketch_b = col("second_customers")
    union_size = theta_sketch_estimate(
        theta_union(sketch_a, sketch_b, THETA_LG_NOM_ENTRIES)
    )
    intersection_size = theta_sketch_estimate(theta_intersection(sketch_a, sketch_b))
    return (
        pairs
        # The pairs are small but CPU-intensive, so repartition regardless of data size.
        .repartition(
            orders.sparkSession.sparkContext.defaultParallelism, "first_no", "second_no"
        )
        .join(indexed.toDF("first", "first_customers", "first_no"), "first_no")
        .join(indexed.toDF("second", "second_customers", "second_no"), "second_no")
        .select(
            col("first").alias("store_a"),
            col("second").alias("store_b"),
            least(intersection_size, union_size).alias("shared_estimate"),
            union_size.alias("either_estimate"),
        )
    )
