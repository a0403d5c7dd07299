"""Dry-run reports on how the order loads would affect the orders table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    size,
    struct,
    when,
)

from tillbook.functions.dates import whole_seconds
from tillbook.functions.measures import all_not_null, coalesce_zero, sum_where
from tillbook.incremental.loads import first_arrivals, latest_records
from tillbook.models.staging import ORDER_FIELDS
from tillbook.operators.joins import matching
from tillbook.operators.keyed import latest_per_key
from tillbook.operators.ranks import cumulative_counts
from tillbook.operators.skew import materialize_if_large
from tillbook.quality.freshness import ERROR_AFTER, WARN_AFTER


def _diff_against_stored(records: DataFrame, orders: DataFrame) -> DataFrame:
    """Add ``old_rows``, the number of existing rows with the record's id, and ``changed_columns``.

    An id's existing rows all equal a value if and only if their min and max do and either none or
    all of them are null. Each id can therefore be aggregated to one row, even with many duplicates.
    """
    agg_exprs = [count("*").alias("old_rows")]
    change_exprs = []
    for name, source_name in ORDER_FIELDS.items():
        min_col = f"_least_{name}"
        max_col = f"_greatest_{name}"
        count_col = f"_values_{name}"
        agg_exprs += [F.min(name).alias(min_col), F.max(name).alias(max_col)]
        agg_exprs.append(count(name).alias(count_col))
        is_unchanged = (
            col(min_col).eqNullSafe(col(name))
            & col(max_col).eqNullSafe(col(name))
            & col(count_col).isin(0, col("old_rows"))
        )
        change_exprs.append(when(all_not_null("old_rows") & ~is_unchanged, source_name))

    existing = (
        matching(orders, records.select("order_id")).groupBy("order_id").agg(*agg_exprs)
    )
    return records.join(existing, "order_id", "left").select(
        *records.columns,
        coalesce_zero("old_rows").alias("old_rows"),
        array_compact(array(change_exprs)).alias("changed_columns"),
    )


def get_pending_changes(orders: DataFrame, change_log: DataFrame) -> DataFrame:
    """Return the orders that the full log would add or change, using source column names."""
    is_new = col("old_rows") == 0
    return (
        _diff_against_stored(
            materialize_if_large(latest_records(change_log, "order_id")), orders
        )
        .filter(is_new | (size("changed_columns") > 0))
        .select(
            "order_id",
            when(is_new, "added").otherwise("changed").alias("change_type"),
            "changed_columns",
            "old_rows",
        )
    )


def audit_loads(orders: DataFrame, change_log: DataFrame) -> DataFrame:
    """Count each batch's received rows by outcome, as if the batches were applied in order.

    Before a batch, the table holds an id's latest record from its previous batch, or else its
    original rows. One window over the latest record per id and batch therefore avoids a replay.
    """
    received_counts = (
        change_log.groupBy(
            "batch_no", "load_seq", all_not_null("order_id").alias("keyed")
        )
        .count()
        .groupBy("batch_no")
        .agg(
            F.sum("count").alias("received_rows"),
            (F.sum("count") - count("*")).alias("repeated_rows"),
            count_if(~col("keyed")).alias("null_key_rows"),
            count_if("keyed").alias("keyed_rows"),
        )
    )

    record = struct(*ORDER_FIELDS)
    previous_record = F.lag(record).over(
        Window.partitionBy("order_id").orderBy("batch_no")
    )
    latest_per_batch = latest_per_key(
        change_log.filter(all_not_null("order_id")),
        ["order_id", "batch_no"],
        ["load_seq"],
    )
    latest_per_batch = materialize_if_large(
        latest_per_batch.withColumn("previous", previous_record)
    )
    is_first_load = col("previous").isNull()
    matches_original = (col("old_rows") == 1) & (size("changed_columns") == 0)
    is_unchanged = when(is_first_load, matches_original).otherwise(
        record == col("previous")
    )
    outcome_counts = (
        _diff_against_stored(latest_per_batch, orders)
        .groupBy("batch_no")
        .agg(
            count("*").alias("winners"),
            count_if(is_first_load & (col("old_rows") == 0)).alias("inserted"),
            count_if(is_unchanged).alias("unchanged"),
        )
    )

    return received_counts.join(outcome_counts, "batch_no", "left").select(
        "batch_no",
        "received_rows",
        "repeated_rows",
        "null_key_rows",
        (col("keyed_rows") - coalesce_zero("winners")).alias("superseded_rows"),
        coalesce_zero("inserted").alias("inserted_rows"),
        coalesce_zero(col("winners") - col("inserted") - col("unchanged")).alias(
            "updated_rows"
        ),
        coalesce_zero("unchanged").alias("unchanged_rows"),
    )


def compute_load_lags(orders: DataFrame, change_log: DataFrame) -> DataFrame:
    """Return ingestion lag statistics per batch for the orders first seen in that batch.

    Percentiles are exact and use the nearest-rank method.
    """
    load_times = change_log.select(
        "order_id", "batch_no", "load_seq", "loaded_at", "ordered_at"
    )
    arrivals = materialize_if_large(
        first_arrivals(load_times, "order_id").filter(all_not_null("ordered_at"))
    )
    existing_ids = matching(
        orders.select("order_id"), arrivals.select("order_id")
    ).distinct()
    lags = arrivals.join(existing_ids, "order_id", "anti").select(
        "batch_no", whole_seconds(col("loaded_at") - col("ordered_at")).alias("lag")
    )
    lag = col("lag")
    cumulative_rows = col("rows_below") + col("rows_at")

    def percentile(percent: int):
        return F.min(when(100 * cumulative_rows >= percent * col("rows_total"), lag))

    return (
        cumulative_counts(lags, ["batch_no"], "lag")
        .groupBy("batch_no")
        .agg(
            F.sum("rows_at").alias("new_orders"),
            percentile(50).alias("median_lag_seconds"),
            percentile(99).alias("p99_lag_seconds"),
            F.max(lag).alias("max_lag_seconds"),
            sum_where(lag > WARN_AFTER.total_seconds(), "rows_at").alias("over_7_days"),
            sum_where(lag > ERROR_AFTER.total_seconds(), "rows_at").alias(
                "over_14_days"
            ),
            sum_where(lag < 0, "rows_at").alias("future_dated"),
        )
    )
