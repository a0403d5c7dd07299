"""Operators to deduplicate and upsert by key, and to union and replicate rows."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
)

from tillbook.operators.joins import split_anti_join
from tillbook.operators.skew import shuffle_partitions

# Maximum number of copies of a single row that a task generates at a time.
_COPIES_PER_CHUNK = 100_000


def union_by_name(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union by column name, keeping duplicates. ``fill_missing`` fills absent columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, fill_missing), dfs)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` value for each key.

    Uses an aggregate instead of a window: each task emits one candidate per key, so a hot key
    costs no more to shuffle than any other.
    """
    return _select_row_per_key(df, keys, order_by, max_by)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the smallest ``order_by`` value for each key."""
    return _select_row_per_key(df, keys, order_by, min_by)


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func
) -> DataFrame:
    value_cols = [column for column in df.columns if column not in keys]
    deduped_df = df.groupBy(*keys).agg(
        agg_func(struct(*value_cols), struct(*order_by)).alias("_row")
    )
    return deduped_df.select(*keys, "_row.*").select(df.columns)


def upsert(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    replaced: DataFrame | None = None,
) -> DataFrame:
    """Drop the ``target`` rows whose key is in ``replaced``, then append ``batch``.

    ``replaced`` defaults to the batch's own keys. Key comparison is null-safe.
    """
    replaced = (batch if replaced is None else replaced).select(*keys)
    unchanged_parts = split_anti_join(target, replaced, nulls_match=True)
    return union_by_name(part for part in (*unchanged_parts, batch) if part is not None)


def replicate_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given by ``count_col``, then drop that column."""
    count = col(count_col).cast("long")
    chunk_starts = sequence(lit(0), count - 1, lit(_COPIES_PER_CHUNK))
    chunks_df = df.filter(count > 0).withColumn("_start", explode(chunk_starts))
    chunk_size = least(count - col("_start"), lit(_COPIES_PER_CHUNK))
    return (
        chunks_df.repartition(shuffle_partitions(df.sparkSession), *chunks_df.columns)
        .withColumn("_copy", explode(sequence(lit(1), chunk_size)))
        .drop(count_col, "_start", "_copy")
    )
