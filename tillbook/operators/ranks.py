"""Compute exact ranks and shares without sorting an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, shiftright, try_divide

from tillbook.operators.joins import lookup

# Values are bucketed into bands of at most 2 ** _BAND_BITS consecutive integers.
_BAND_BITS = 16


def cumulative_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the exact distribution of a non-null integer column within each non-null key.

    Returns one row per key and distinct value, with the counts ``rows_at`` (equal to the value),
    ``rows_below`` and ``rows_total``. The running count is computed within bands of values and
    then across band totals, so a window partition holds at most one band or one row per band.
    """
    counts_df = (
        df.groupBy(*keys, value_col)
        .agg(count("*").alias("rows_at"))
        .withColumn("_band", shiftright(col(value_col).cast("long"), _BAND_BITS))
    )
    key_window = Window.partitionBy(*keys)
    band_count = F.sum("rows_at")
    bands_df = counts_df.groupBy(*keys, "_band").agg(
        (F.sum(band_count).over(key_window.orderBy("_band")) - band_count).alias(
            "_below_band"
        ),
        F.sum(band_count).over(key_window).alias("rows_total"),
    )
    running_count = F.sum("rows_at").over(
        Window.partitionBy(*keys, "_band").orderBy(value_col)
    )
    return counts_df.join(bands_df, [*keys, "_band"]).select(
        *keys,
        value_col,
        "rows_at",
        (col("_below_band") + running_count - col("rows_at")).alias("rows_below"),
        "rows_total",
    )


def with_share(
    df: DataFrame, keys: Sequence[str], amount_col: str, share_col: str
) -> DataFrame:
    """Add each row's share of its key's total ``amount_col``; null if the total is 0 or null."""
    totals_df = df.groupBy(*keys).agg(F.sum(amount_col).alias("_total"))
    joined_df = lookup(df, totals_df, keys, nulls_match=True)
    return joined_df.withColumn(share_col, try_divide(amount_col, "_total")).drop(
        "_total"
    )
