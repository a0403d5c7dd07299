"""Skew-aware ``row_number``, ``lag`` and ``lead`` for groups of any size.

A window sorts all rows of a key in a single task. To avoid that, hot keys are range-partitioned
into slices that are numbered independently, then combined using only each slice's row count and
boundary rows. All other keys use a regular window.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
)

from tillbook.operators.joins import lookup
from tillbook.operators.skew import HotKeys, hot_keys
from tillbook.storage import materialize

Columns = Sequence[str]


def with_sequence_columns(
    df: DataFrame, keys: Columns, order_by: Columns, value_cols: Columns
) -> DataFrame:
    """Add row number, lag and lead columns per key. ``order_by`` must be unique within a key.

    ``position`` starts at 1. ``previous`` and ``following`` are structs holding the ``value_cols``
    of the adjacent rows, and are null for the first and last row respectively.
    """
    hot = hot_keys(df, keys)
    if not hot:
        return _sequence_single_window(df, keys, order_by, value_cols)
    regular_df = _sequence_single_window(
        df.filter(~hot.is_hot), keys, order_by, value_cols
    )
    return regular_df.unionByName(
        _sequence_hot_keys(df.filter(hot.is_hot), hot, order_by, value_cols)
    )


def sequence_first_occurrences(
    df: DataFrame, keys: Columns, event_col: str, time_col: str
) -> DataFrame:
    """Return the first occurrence of each event per key, sequenced by time and then event.

    Adds the same columns as ``with_sequence_columns``, with the time and event of adjacent rows.
    """
    order_by = [time_col, event_col]

    def get_first_occurrences(events_df: DataFrame) -> DataFrame:
        return events_df.groupBy(*keys, event_col).agg(F.min(time_col).alias(time_col))

    def sequence_regular_keys(events_df: DataFrame) -> DataFrame:
        # Repartition by key so that the aggregate and the window share one shuffle.
        return _sequence_single_window(
            get_first_occurrences(events_df.repartition(*keys)),
            keys,
            order_by,
            order_by,
        )

    hot = hot_keys(df, keys)
    if not hot:
        return sequence_regular_keys(df)
    hot_df = _sequence_hot_keys(
        get_first_occurrences(df.filter(hot.is_hot)), hot, order_by, order_by
    )
    return sequence_regular_keys(df.filter(~hot.is_hot)).unionByName(hot_df)


def _sequence_single_window(
    df: DataFrame, keys: Columns, order_by: Columns, value_cols: Columns
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumns(
        {
            "position": row_number().over(window).cast("long"),
            "previous": lag(struct(*value_cols)).over(window),
            "following": lead(struct(*value_cols)).over(window),
        }
    )


def _sequence_hot_keys(
    df: DataFrame, hot: HotKeys, order_by: Columns, value_cols: Columns
) -> DataFrame:
    keys = hot.keys
    num_slices = sum(hot.pieces_by_hash.values())
    # Range bounds are sampled, so materialize the slices to keep both consumers consistent.
    partitioned_df = df.repartitionByRange(num_slices, *keys, *order_by)
    sliced_df = materialize(partitioned_df.withColumn("_slice", spark_partition_id()))
    slice_keys = [*keys, "_slice"]

    slice_stats_df = sliced_df.groupBy(slice_keys).agg(
        count("*").alias("_rows"),
        min_by(struct(*value_cols), struct(*order_by)).alias("_first"),
        max_by(struct(*value_cols), struct(*order_by)).alias("_last"),
    )
    key_window = Window.partitionBy(*keys).orderBy("_slice")
    boundaries_df = slice_stats_df.select(
        *slice_keys,
        (F.sum("_rows").over(key_window) - col("_rows")).alias("_rows_before"),
        lag("_last").over(key_window).alias("_row_before"),
        lead("_first").over(key_window).alias("_row_after"),
    )
    joined_df = lookup(
        sliced_df, materialize(boundaries_df), slice_keys, nulls_match=True
    )
    return _sequence_single_window(joined_df, slice_keys, order_by, value_cols).select(
        *df.columns,
        (col("_rows_before") + col("position")).alias("position"),
        coalesce("previous", "_row_before").alias("previous"),
        coalesce("following", "_row_after").alias("following"),
    )
