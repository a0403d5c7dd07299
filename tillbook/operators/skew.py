"""Estimate input sizes and detect hot keys that are too large for a single task.

Detection is one sampling job over the key columns. It runs while the plan is built, and only for
large inputs. It only selects between equivalent plans, so results never depend on the sample.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, map_from_arrays, when, xxhash64

from tillbook.functions.measures import all_of
from tillbook.settings import HOT_KEY_ROWS, SMALL_INPUT_BYTES
from tillbook.storage import materialize

# Expected number of sampled rows for the smallest hot key.
_SAMPLES_PER_HOT_KEY = 100

# Hot keys are split into salt buckets this many times smaller than an average partition, so that
# the load stays balanced when the buckets are hashed to tasks.
_SALT_BUCKETS_PER_PARTITION = 8

_NULL_HASH = 0

_BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
_SMALL_BROADCAST_BYTES = 256 * 1024

_hot_key_cache: ContextVar[dict | None] = ContextVar("hot_keys", default=None)


def input_bytes(rows: DataFrame) -> int:
    """Return the total stored size of the inputs to ``rows`` from plan stats. Reads no data."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def is_small(rows: DataFrame) -> bool:
    return input_bytes(rows) <= SMALL_INPUT_BYTES.get(rows.sparkSession)


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether ``rows`` is within the session's auto-broadcast join threshold."""
    return input_bytes(rows) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()


@contextmanager
def small_broadcasts(table: DataFrame) -> Iterator[None]:
    """Temporarily lower the session's auto-broadcast join threshold if ``table`` is large.

    Spark applies the threshold to each join independently. A loop over batches runs hundreds of
    joins against parts of a batch, and all of their broadcasts go through the driver.
    """
    spark = table.sparkSession
    if (
        is_small(table)
        or spark._jconf.autoBroadcastJoinThreshold() <= _SMALL_BROADCAST_BYTES
    ):
        yield
        return
    original_threshold = spark.conf.get(_BROADCAST_THRESHOLD_KEY)
    spark.conf.set(_BROADCAST_THRESHOLD_KEY, _SMALL_BROADCAST_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_BROADCAST_THRESHOLD_KEY, original_threshold)


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` for reuse if large; small inputs are recomputed on each read."""
    return rows if is_small(rows) else materialize(rows)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _key_hash(keys: Sequence[str]) -> Column:
    """Return a 64-bit hash that equals ``_NULL_HASH`` if and only if all key columns are null."""
    has_value = ~all_of(col(key).isNull() for key in keys)
    return xxhash64(*keys).bitwiseOR(1) * has_value.cast("long")


@dataclass(frozen=True)
class HotKeys:
    """The hot values of a set of key columns. Falsy if there are none.

    ``pieces_by_hash`` maps each hot key's hash to its number of salt buckets. ``frequent`` holds
    the hashes of the most common non-null values, whether or not they are hot.
    """

    keys: Sequence[str]
    pieces_by_hash: dict[int, int]
    frequent: frozenset[int] = frozenset()

    def __bool__(self) -> bool:
        return bool(self.pieces_by_hash)

    @property
    def only_null(self) -> bool:
        return list(self.pieces_by_hash) == [_NULL_HASH]

    @property
    def without_null(self) -> "HotKeys":
        non_null_buckets = {
            key_hash: n
            for key_hash, n in self.pieces_by_hash.items()
            if key_hash != _NULL_HASH
        }
        return replace(self, pieces_by_hash=non_null_buckets)

    @property
    def is_hot(self) -> Column:
        return _key_hash(self.keys).isin(*self.pieces_by_hash)

    @property
    def pieces(self) -> Column:
        """The number of salt buckets for a row's key; 1 unless the key is hot."""
        hashes = lit(list(self.pieces_by_hash)).cast("array<bigint>")
        bucket_counts = map_from_arrays(hashes, lit(list(self.pieces_by_hash.values())))
        return when(self.is_hot, bucket_counts[_key_hash(self.keys)]).otherwise(1)


@contextmanager
def sampling_once() -> Iterator[None]:
    """Cache hot key detection within the block, by first source table and key columns.

    This suits models, which enrich a table's rows without changing its key distribution.
    """
    token = _hot_key_cache.set(
        {} if _hot_key_cache.get() is None else _hot_key_cache.get()
    )
    try:
        yield
    finally:
        _hot_key_cache.reset(token)


def hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find the values of ``keys``, including null, that fill half an average shuffle partition.

    This threshold limits the number of hot keys to twice the number of partitions.
    """
    if is_small(rows):
        return HotKeys(keys, {})
    cache = _hot_key_cache.get()
    if cache is None:
        return _search(rows, keys)
    first_table = rows._jdf.queryExecution().analyzed().collectLeaves().head()
    cache_key = (first_table.semanticHash(), *keys)
    if cache_key not in cache:
        cache[cache_key] = _search(rows, keys)
    return cache[cache_key]


def _search(rows: DataFrame, keys: Sequence[str]) -> HotKeys:
    min_rows = HOT_KEY_ROWS.get(rows.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / min_rows)
    num_partitions = shuffle_partitions(rows.sparkSession)

    sample_df = (
        rows.select(*keys)
        .sample(fraction, seed=0)
        .select(_key_hash(keys).alias("hash"))
    )
    top_counts = dict(
        sample_df.rollup("hash")
        .count()
        .orderBy(desc("count"))
        .take(2 * num_partitions + 1)
    )
    partition_size = top_counts.pop(None, 0) / num_partitions
    threshold = max(min_rows * fraction, partition_size / 2)
    bucket_counts = {
        key_hash: math.ceil(_SALT_BUCKETS_PER_PARTITION * count / partition_size)
        for key_hash, count in top_counts.items()
        if count >= threshold
    }
    frequent = frozenset(
        key_hash for key_hash, count in top_counts.items() if count > 1
    )
    return HotKeys(keys, bucket_counts, frequent - {_NULL_HASH})
