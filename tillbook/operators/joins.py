"""Skew-aware equi-joins that preserve SQL semantics without sending a hot key to a single task.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle and
nothing relies on the join's partitioning. Joins against an aggregate, or before one, don't qualify,
so these operators handle hot keys explicitly. Without hot keys, each is a regular join.

All of them return the left side's columns in order, followed by the right side's non-key columns.
"""

from collections.abc import Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
)

from tillbook.functions.measures import all_not_null, sum_or_zero
from tillbook.operators import bloom
from tillbook.operators.skew import (
    HotKeys,
    fits_broadcast,
    hot_keys,
    input_bytes,
    is_small,
)
from tillbook.settings import BROADCAST_KEY_BYTES
from tillbook.storage import materialize

JoinKeys = str | Sequence[str]
JoinType = Literal["inner", "left"]

# A broadcast hash table stores each key twice, plus roughly this many bytes of overhead.
_HASH_ENTRY_OVERHEAD = 64

# Key sets larger than this are broadcast as a Bloom filter, at about two bytes per key.
_PLAIN_KEY_BYTES = 1024**2


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: JoinKeys,
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``df`` to a DataFrame with at most one row per key, such as an aggregate.

    Rows with a hot key skip the shuffle. Their matching lookup rows are broadcast, which is safe
    because there is at most one per hot key and the number of hot keys is bounded.
    """
    return reduce(DataFrame.union, split_lookup(df, lookup_df, on, how, nulls_match))


def split_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: JoinKeys,
    how: str = "left",
    nulls_match: bool = False,
) -> list[DataFrame]:
    """Return a ``lookup`` as parts with disjoint keys. Grouping each by key reuses its shuffle."""
    keys = _validate_join_keys(df, lookup_df, on)
    hot = HotKeys(keys, {}) if fits_broadcast(lookup_df) else hot_keys(df, keys)
    return _split_join_on_hot_keys(df, lookup_df, hot, how, nulls_match)


def _split_join_on_hot_keys(
    df: DataFrame, lookup_df: DataFrame, hot: HotKeys, how: str, nulls_match: bool
) -> list[DataFrame]:
    keys = list(hot.keys)
    if not hot:
        return [_join(df, lookup_df, keys, how, nulls_match)]
    # Null is often the only hot key, in which case there are no matching rows to scan for.
    hot_lookup_df = (
        lookup_df.limit(0)
        if hot.only_null and not nulls_match
        else lookup_df.filter(hot.is_hot)
    )
    return [
        _join(df.filter(~hot.is_hot), lookup_df, keys, how, nulls_match),
        _join(df.filter(hot.is_hot), broadcast(hot_lookup_df), keys, how, nulls_match),
    ]


def skew_join(
    left: DataFrame, right: DataFrame, on: JoinKeys, how: JoinType = "left"
) -> DataFrame:
    """Perform an inner or left join where either side may have duplicate or hot keys."""
    keys = _validate_join_keys(left, right, on)
    if fits_broadcast(right):
        return _join(left, right, keys, how)
    return _salted_join(
        left, right, keys, how, *_find_hot_keys_per_side(left, right, keys, how)
    )


def weighted_join(
    left: DataFrame,
    right: DataFrame,
    on: JoinKeys,
    weight_col: str,
    how: JoinType = "inner",
) -> DataFrame:
    """Join like ``skew_join``, but let each output row represent ``weight_col`` identical rows.

    Intended for callers that aggregate next. Each side is first pre-aggregated to distinct rows
    with counts, so duplicates multiply the weight instead of fanning out. This costs a shuffle,
    which a large side skips if it has no hot key and shares no frequent key with the other side.
    """
    keys = _validate_join_keys(left, right, on)
    left_hot, right_hot = _find_hot_keys_per_side(left, right, keys, how)
    shared_frequent_keys = left_hot.frequent & right_hot.frequent

    def with_row_count(df: DataFrame, hot: HotKeys, count_col: str) -> DataFrame:
        if (hot and not hot.only_null) or shared_frequent_keys or is_small(df):
            return df.groupBy(df.columns).agg(count("*").alias(count_col))
        return df.withColumn(count_col, lit(1).cast("long"))

    left = with_row_count(left, left_hot, "_left_rows")
    right = with_row_count(right, right_hot, "_right_rows")
    return (
        _salted_join(left, right, keys, how, left_hot, right_hot)
        .withColumn(weight_col, col("_left_rows") * coalesce("_right_rows", lit(1)))
        .drop("_left_rows", "_right_rows")
    )


def matching(
    df: DataFrame,
    keys_df: DataFrame,
    exact: bool = True,
    nulls_match: bool = False,
    materialize_candidates: bool = True,
) -> DataFrame:
    """Semi-join ``df`` to ``keys_df``, which holds only key columns and should be cheap to read.

    To avoid shuffling a large table for a small subset, the strategy depends on the size of the
    key set. Small sets are broadcast, larger ones become a Bloom filter applied before the
    shuffle, and beyond that all rows are shuffled. If ``exact`` is false, the shuffle is skipped
    and non-matching rows may remain. Rows that pass the Bloom filter are materialized; a caller
    that reads them only once can disable ``materialize_candidates``.
    """
    keys = _validate_join_keys(df, keys_df, keys_df.columns)
    if fits_broadcast(keys_df):
        return _join(df, keys_df, keys, "semi", nulls_match)
    should_broadcast, num_blocks = _choose_key_filter(df, keys_df)
    if should_broadcast:
        return _join(df, broadcast(keys_df), keys, "semi", nulls_match)
    if num_blocks:
        candidates_df, _ = bloom.split(df, keys_df, num_blocks)
        df = materialize(candidates_df) if materialize_candidates else candidates_df
    return lookup(df, keys_df.distinct(), keys, "semi", nulls_match) if exact else df


def split_anti_join(
    df: DataFrame, keys_df: DataFrame, nulls_match: bool = False
) -> tuple[DataFrame | None, DataFrame | None]:
    """Anti-join ``df`` to ``keys_df``, returning the unshuffled and shuffled rows separately.

    Either part may be None. With a Bloom filter, only possible matches are shuffled.
    """
    keys = _validate_join_keys(df, keys_df, keys_df.columns)
    if fits_broadcast(keys_df):
        return _join(df, keys_df, keys, "anti", nulls_match), None
    should_broadcast, num_blocks = _choose_key_filter(df, keys_df)
    if should_broadcast:
        return _join(df, broadcast(keys_df), keys, "anti", nulls_match), None
    candidates_df, unmatched_df = (
        bloom.split(df, keys_df, num_blocks) if num_blocks else (df, None)
    )
    hot = hot_keys(df, keys)
    parts = _split_join_on_hot_keys(
        candidates_df, keys_df.distinct(), hot, "anti", nulls_match
    )
    return unmatched_df, reduce(DataFrame.union, parts)


def _choose_key_filter(df: DataFrame, keys_df: DataFrame) -> tuple[bool, int]:
    """Return whether to broadcast the keys directly, and the Bloom filter block count (0 if none).

    A broadcast goes through the driver, so it only pays off if it avoids shuffling a much larger
    table.
    """
    if is_small(df) or 3 * input_bytes(keys_df) > input_bytes(df):
        return False, 0
    max_bytes = BROADCAST_KEY_BYTES.get(df.sparkSession)
    entry_bytes = (
        2 * octet_length(concat_ws("", *keys_df.columns)) + _HASH_ENTRY_OVERHEAD
    )
    key_count, key_bytes = keys_df.agg(count("*"), sum_or_zero(entry_bytes)).first()
    return key_bytes <= min(max_bytes, _PLAIN_KEY_BYTES), bloom.get_num_blocks(
        key_count, max_bytes
    )


def _validate_join_keys(left: DataFrame, right: DataFrame, on: JoinKeys) -> list[str]:
    """Return the join keys as a list. Types must match because keys are compared by hash."""
    keys = [on] if isinstance(on, str) else list(on)
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    for key in keys:
        if left_types[key] != right_types[key]:
            raise TypeError(
                f"Cannot join '{key}': {left_types[key]} and {right_types[key]} differ"
            )
    return keys


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    how: str,
    nulls_match: bool = False,
) -> DataFrame:
    right_aliases = {key: f"_twin_{key}" for key in keys}
    condition = [
        col(key).eqNullSafe(col(alias)) if nulls_match else col(key) == col(alias)
        for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def _find_hot_keys_per_side(
    left: DataFrame, right: DataFrame, keys: list[str], how: JoinType
) -> tuple[HotKeys, HotKeys]:
    """Return each side's hot keys. Null counts only on an outer side; Spark drops it elsewhere."""
    left_hot = hot_keys(left, keys)
    return left_hot if how == "left" else left_hot.without_null, hot_keys(
        right, keys
    ).without_null


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    how: JoinType,
    left_hot: HotKeys,
    right_hot: HotKeys,
) -> DataFrame:
    """Spread each hot key's rows over salt buckets and replicate its matches to every bucket."""
    salted_keys = [*keys, "_salt"]

    def add_salt(df: DataFrame, hot: HotKeys) -> DataFrame:
        # Salt by partition ID: unlike a hash it can separate identical rows, and unlike a random
        # number it is stable across task retries.
        return df.withColumn("_salt", pmod(spark_partition_id(), hot.pieces))

    def explode_salts(df: DataFrame, hot: HotKeys) -> DataFrame:
        salts = sequence(lit(0), hot.pieces - 1)
        return df.filter(all_not_null(*keys)).withColumn("_salt", explode(salts))

    def join_with_left_salted(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        if not left_hot:
            return _join(left_df, right_df, keys, how)
        if left_hot.only_null:
            # Salting blocks predicate pushdown, and rows with null keys don't need a salt.
            null_key_df = _join(
                left_df.filter(~all_not_null(*keys)), right_df.limit(0), keys, how
            )
            return _join(
                left_df.filter(all_not_null(*keys)), right_df, keys, how
            ).union(null_key_df)
        salted_df = _join(
            add_salt(left_df, left_hot),
            explode_salts(right_df, left_hot),
            salted_keys,
            how,
        )
        return salted_df.drop("_salt")

    if not right_hot:
        return join_with_left_salted(left, right)

    is_hot = right_hot.is_hot
    left_subset_df = left.filter(is_hot)
    right_subset_df = right.filter(is_hot)
    matched_df = _join(
        explode_salts(left_subset_df, right_hot),
        add_salt(right_subset_df, right_hot),
        salted_keys,
        "inner",
    )
    joined_df = join_with_left_salted(
        left.filter(~is_hot), right.filter(~is_hot)
    ).union(matched_df.drop("_salt"))
    if how == "inner":
        return joined_df
    # A replicated row may miss in one bucket and match in another, so find unmatched rows separately.
    unmatched_df = _join(
        left_subset_df, broadcast(right_subset_df.select(keys).distinct()), keys, "anti"
    )
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True)
