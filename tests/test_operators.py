"""Compare the operators to plain Spark or Python references, with and without skew handling."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    col,
    greatest,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from tests.compare import assert_rows_equal, get_physical_plan
from tests.tables import create_df
from tillbook.operators import itemsets
from tillbook.operators.graphs import connected_components, shortest_paths
from tillbook.operators.joins import lookup, matching, skew_join, weighted_join
from tillbook.operators.keyed import (
    earliest_per_key,
    latest_per_key,
    replicate_rows,
    upsert,
)
from tillbook.operators.ranks import cumulative_counts
from tillbook.operators.sequences import with_sequence_columns
from tillbook.operators.skew import hot_keys
from tillbook.settings import BROADCAST_KEY_BYTES


@pytest.fixture
def left(spark):
    keys = (
        ["left"] * 30
        + ["both"] * 20
        + ["lonely"] * 15
        + [None] * 15
        + ["right", "a", "b", "b"]
    )
    return create_df(
        spark, [(n % 3, key) for n, key in enumerate(keys)], "x int, key string"
    )


@pytest.fixture
def right(spark):
    keys = ["right"] * 30 + ["both"] * 10 + [None] * 10 + ["left", "left", "b", "c"]
    return create_df(
        spark, [(key, n % 2) for n, key in enumerate(keys)], "key string, y int"
    )


@pytest.fixture
def one_third_hot(spark):
    """Yield 30,000 rows in 24 partitions, with every third row assigned key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    spark.conf.set("spark.sql.adaptive.enabled", False)
    yield spark.range(30_000, numPartitions=24).select("id", key)
    spark.conf.set("spark.sql.adaptive.enabled", True)


def largest_task_share(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_hot_keys_detects_frequent_keys_including_null(left, as_if_large):
    hot_keys_df = left.filter(hot_keys(left, ["key"]).is_hot).select("key").distinct()
    assert_rows_equal(hot_keys_df, [("left",), ("both",), ("lonely",), (None,)])


def test_hot_key_detection_skips_small_input(left):
    assert not hot_keys(left, ["key"])


def test_uniformly_distributed_keys_are_not_hot(spark, as_if_large):
    assert not hot_keys(
        spark.range(5000).select((col("id") % 100).alias("key")), ["key"]
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_matches_plain_join(left, right, how, as_if_large):
    expected_df = left.join(right, "key", how).select("x", "key", "y")
    assert_rows_equal(skew_join(left, right, "key", how), expected_df)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_weighted_join_weights_sum_to_plain_join_row_counts(
    left, right, how, either_plan
):
    weighted_df = weighted_join(left, right, "key", "weight", how)
    expected_df = left.join(right, "key", how).groupBy("x", "key", "y").count()
    assert_rows_equal(weighted_df.groupBy("x", "key", "y").sum("weight"), expected_df)


def test_weighted_join_avoids_many_to_many_explosion(spark, either_plan):
    skewed_df = spark.range(50_000).select(
        greatest(col("id") - 1999, lit(0)).alias("key")
    )
    weighted_df = weighted_join(skewed_df, skewed_df, "key", "weight")
    assert_rows_equal(weighted_df.filter("key = 0").limit(2), [(0, 2000 * 2000)])


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_matches_plain_join(left, right, how, as_if_large):
    lookup_df = right.groupBy("key").count()
    result_df = lookup(left, lookup_df, "key", how)
    assert result_df.columns[:2] == ["x", "key"]
    assert_rows_equal(
        result_df, left.join(lookup_df, "key", how).select(result_df.columns)
    )


def test_lookup_supports_null_safe_equality(left, right, either_plan):
    result_df = lookup(left, right.groupBy("key").count(), "key", nulls_match=True)
    assert_rows_equal(
        result_df.filter("key IS NULL").select("count").distinct(), [(10,)]
    )


@pytest.mark.parametrize("how", ["left", "anti"])
def test_lookup_skips_broadcast_when_only_null_is_hot(spark, how, as_if_large):
    df = spark.range(600).select(when(col("id") % 3 > 0, col("id")).alias("id"))
    lookup_df = spark.range(300).withColumn("found", lit(True))
    result_df = lookup(df, lookup_df, "id", how)
    assert "Union" in get_physical_plan(
        result_df
    ) and "Broadcast" not in get_physical_plan(result_df)
    assert_rows_equal(result_df, df.join(lookup_df, "id", how))


def test_lookup_rejects_mismatched_join_key_types(left, right):
    with pytest.raises(TypeError, match="int and bigint"):
        lookup(left, right.select(col("y").cast("long").alias("x")), "x")


@pytest.mark.parametrize("limit, broadcasts", [(0, False), (10_000, True)])
def test_matching_respects_broadcast_threshold(spark, limit, broadcasts, as_if_large):
    spark.conf.set(BROADCAST_KEY_BYTES.key, limit)
    result_df = matching(
        spark.range(100), create_df(spark, [(3,), (3,), (None,), (500,)], "id bigint")
    )
    assert ("Broadcast" in get_physical_plan(result_df)) == broadcasts
    assert_rows_equal(result_df, [(3,)])


def test_approximate_matching_filters_without_false_negatives(spark, as_if_large):
    spark.conf.set(BROADCAST_KEY_BYTES.key, 24_000)
    df = spark.range(100_000)
    keys_df = spark.range(0, 100_000, 50)
    filtered_df = matching(df, keys_df, exact=False)
    assert keys_df.exceptAll(filtered_df).isEmpty()
    assert 2000 < filtered_df.count() < 3000
    assert_rows_equal(matching(df, keys_df), keys_df)


@pytest.mark.parametrize(
    "operator",
    [
        lambda skewed_df, uniform_df: lookup(skewed_df, uniform_df, "key"),
        lambda skewed_df, uniform_df: skew_join(
            skewed_df.drop("id"), uniform_df, "key"
        ),
        lambda skewed_df, uniform_df: skew_join(
            uniform_df, skewed_df.drop("id"), "key"
        ),
        lambda skewed_df, uniform_df: with_sequence_columns(
            skewed_df, ["key"], ["id"], ["id"]
        ).filter("position > 0"),
    ],
    ids=["lookup", "hot_left", "hot_right", "sequence"],
)
def test_hot_key_is_distributed_across_partitions(
    spark, one_third_hot, operator, as_if_large
):
    uniform_df = spark.range(30_000).select(
        col("id").alias("key"), lit(1).alias("found")
    )
    assert largest_task_share(one_third_hot.join(uniform_df, "key")) > 1 / 3
    assert largest_task_share(operator(one_third_hot, uniform_df)) < 1 / 4


def test_sequence_columns_match_plain_window_functions(spark, either_plan):
    keys = ["hot"] * 200 + [None] * 100 + ["warm"] * 3 + ["single"]
    df = create_df(
        spark,
        [(key, n % 2, n) for n, key in enumerate(keys)],
        "key string, t int, n int",
    )
    window = Window.partitionBy("key").orderBy("t", "n")
    window_exprs = [row_number(), lag(struct("n")), lead(struct("n"))]
    expected_df = df.select("*", *(expr.over(window) for expr in window_exprs))
    assert_rows_equal(
        with_sequence_columns(df, ["key"], ["t", "n"], ["n"]), expected_df
    )


def test_deduplication_keeps_one_complete_row_per_key(spark):
    rows = [
        ("a", 1, 9, "old"),
        ("a", 2, 1, None),
        ("a", 2, 1, None),
        (None, 1, 2, "keyless"),
    ]
    changelog_df = create_df(spark, rows, "key string, batch int, seq int, text string")
    assert_rows_equal(latest_per_key(changelog_df, ["key"], ["batch", "seq"]), rows[2:])
    assert_rows_equal(
        earliest_per_key(changelog_df, ["key"], ["batch", "seq"]), [rows[0], rows[3]]
    )


def test_upsert_updates_inserts_and_preserves_unmatched_rows(spark):
    schema = "text string, id int"
    target_df = create_df(
        spark, [("kept", 1), ("old", 2), ("older", 2), ("keyless", None)], schema
    )
    batch_df = create_df(spark, [(None, 2), ("added", 3)], schema)
    expected = [("kept", 1), (None, 2), ("added", 3), ("keyless", None)]
    assert_rows_equal(upsert(target_df, batch_df, ["id"]), expected)
    assert_rows_equal(
        upsert(upsert(target_df, batch_df, ["id"]), batch_df, ["id"]), expected
    )


def test_replicate_rows_across_chunk_boundaries(spark):
    counts = [("once", 1), ("exact", 200_000), ("over", 100_001)]
    df = create_df(
        spark, [*counts, ("never", 0), ("unknown", None)], "name string, copies bigint"
    )
    assert_rows_equal(replicate_rows(df, "copies").groupBy("name").count(), counts)


def test_cumulative_counts_across_bucket_boundaries(spark):
    values = [-(2**62), -65_537, -65_536, -1, -1, 0, 65_535, 65_536, 65_536, 2**62]
    df = create_df(
        spark, [("a", value) for value in values] + [("b", 5)], "key string, v bigint"
    )
    expected = [
        ("a", v, values.count(v), values.index(v), len(values)) for v in set(values)
    ]
    assert_rows_equal(
        cumulative_counts(df, ["key"], "v"), [*expected, ("b", 5, 1, 0, 1)]
    )


def test_frequent_itemsets_match_brute_force_counts(spark, either_plan):
    rng = random.Random(3)
    baskets = [rng.choices("abcdefgh", k=rng.randint(1, 6)) for _ in range(40)] + [
        "uvwxy"
    ] * 3
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    items_df = create_df(
        spark, [*rows, (None, "a"), (0, None)], "basket int, item string"
    )
    subset_counts = Counter(
        subset
        for basket in baskets
        for size in range(1, 7)
        for subset in combinations(sorted(set(basket)), size)
    )
    result_df = itemsets.frequent_itemsets(
        itemsets.weighted_baskets(items_df, "basket", "item"), 3
    )
    assert_rows_equal(
        result_df, [(list(subset), n) for subset, n in subset_counts.items() if n >= 3]
    )


def test_shortest_paths_match_bfs_on_long_cycle_with_shortcut(spark, either_plan):
    edges = [(n, (n + 1) % 23) for n in range(23)] + [(0, 1), (2, 9), (30, 30), (31, 5)]
    expected = {}
    for source, _ in edges:
        frontier, distance = {source}, 0
        while frontier:
            distance += 1
            frontier = {
                dst
                for src, dst in edges
                if src in frontier and (source, dst) not in expected
            }
            expected.update({(source, target): distance for target in frontier})
    result_df = shortest_paths(create_df(spark, edges, "source int, target int"))
    assert_rows_equal(
        result_df, [(*pair, distance) for pair, distance in expected.items()]
    )


def test_connected_components_on_path_star_and_pair_graphs(spark, either_plan):
    path = [(n, n + 1) for n in range(60)]
    star = [(150, n) for n in range(100, 150)]
    edges_df = create_df(
        spark, [*path, *star, (201, 200), (200, 201), (7, 7)], "source int, target int"
    )
    components = [range(61), range(100, 151), range(200, 202)]
    assert_rows_equal(
        connected_components(edges_df),
        [(n, nodes[0]) for nodes in components for n in nodes],
    )


def test_matching_avoids_broadcast_join_for_large_key_set(spark, as_if_large):
    spark.conf.set(BROADCAST_KEY_BYTES.key, BROADCAST_KEY_BYTES.default)
    df = spark.range(200_000)
    keys_df = spark.range(0, 200_000, 10)
    result_df = matching(df, keys_df)
    assert "Broadcast" not in get_physical_plan(result_df)
    assert_rows_equal(result_df, keys_df)
    assert 20_000 < matching(df, keys_df, exact=False).count() < 22_000


def test_large_upsert_avoids_shuffling_most_unmatched_rows(spark, as_if_large):
    spark.conf.set(BROADCAST_KEY_BYTES.key, 24_000)
    target_df = spark.range(100_000, numPartitions=4).selectExpr(
        "nullif(id, 1) AS id", "'old' AS age"
    )
    batch_df = spark.range(0, 100_000, 50).selectExpr(
        "nullif(id, 0) AS id", "'new' AS age"
    )
    merged_rows = (
        upsert(target_df, batch_df, ["id"])
        .withColumn("task", spark_partition_id())
        .collect()
    )
    unchanged_rows = [row for row in merged_rows if row.age == "old"]
    assert sorted(row.id for row in unchanged_rows) == [
        0,
        *(n for n in range(2, 100_000) if n % 50),
    ]
    assert (
        len(merged_rows) == 100_000
        and sum(row.task != row.id // 25_000 for row in unchanged_rows) < 1500
    )
