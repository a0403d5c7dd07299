"""Rank orders for review by anomaly score.

Each order gets six deviations from its store or customer baseline. Each deviation is converted to
a surprisal, -log10 of its empirical tail probability: 3 for one in a thousand, 6 for one in a
million. This puts all six on one scale without assuming a distribution, and their sum is the score
(as in empirical-distribution outlier detection; Li et al., 2022).
"""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    greatest,
    hour,
    least,
    lit,
    log,
    log1p,
    percentile_approx,
    sqrt,
    struct,
    when,
)

from tillbook.functions.measures import added, coalesce_zero
from tillbook.models.items import item_totals
from tillbook.operators.joins import lookup
from tillbook.operators.ranks import cumulative_counts, with_share
from tillbook.quality.audits import list_prices, deduplicate_stores
from tillbook.storage import materialize

SIGNALS = (
    "store_amount",
    "customer_amount",
    "basket_size",
    "list_price",
    "tax",
    "time",
)

# Deviations use bins of width 0.1; anything above 50 is clipped to the last bin.
_BINS_PER_UNIT = 10
_MAX_BIN = 500

# A customer's baseline is shrunk toward the store's, with a prior weight of this many orders.
_PRIOR_ORDERS = 4

# Minimum log-scale spread, so that a store with near-constant orders doesn't flag all others.
_MIN_SPREAD = 0.1

# The 16th and 84th percentiles are one standard deviation from the median of a normal distribution.
_PERCENTILES = [0.16, 0.5, 0.84]


def score_anomalies(
    orders: DataFrame, items: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Return each order row's surprisals, ``anomaly_score``, ``main_reason`` and ``review_rank``.

    Rank 1 is the most anomalous, and ties share a rank. Missing values are not anomalies.
    """
    deviations = materialize(
        _compute_binned_deviations(
            materialize(_add_order_features(orders, items, products)), stores
        )
    )
    surprisals = {
        f"{signal}_surprise": value
        for signal, value in _compute_surprisals(deviations).items()
    }
    reasons = [
        struct(col(f"{signal}_surprise").alias("surprise"), lit(signal).alias("signal"))
        for signal in SIGNALS
    ]
    scored = (
        deviations.withColumns(surprisals)
        .drop(*SIGNALS)
        .withColumn("points", floor(100 * added(map(col, surprisals))))
        .withColumn("anomaly_score", col("points") / 100)
        .withColumn(
            "main_reason", when(col("points") > 0, greatest(*reasons)["signal"])
        )
    )
    rows_above = col("rows_total") - col("rows_below") - col("rows_at")
    distribution = cumulative_counts(scored, [], "points")
    ranks = materialize(
        distribution.select("points", (rows_above + 1).alias("review_rank"))
    )
    return lookup(scored, ranks, "points").drop("points")


def _add_order_features(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Add each order's log ``amount``, log basket ``size`` and ``hour``.

    Refunds and free orders are routine. A refund is scored on its absolute amount and needs no
    items; a free order's amount is scored only against the list price of its items.
    """
    baskets = item_totals(lookup(items, list_prices(products), "product_id"))
    total = col("order_total")
    units = coalesce_zero("item_rows")
    return lookup(orders.drop("updated_at"), baskets, "order_id").withColumns(
        {
            "units": units,
            "amount": when(total != 0, log(F.abs(total))),
            "size": when(coalesce_zero(total) >= 0, log1p(units)),
            "hour": hour("ordered_at"),
        }
    )


def _compute_binned_deviations(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Return each order row with an integer deviation bin for every signal."""

    def robust_stats(name: str) -> list[Column]:
        p16, median, p84 = (
            percentile_approx(name, _PERCENTILES, 1000)[n] for n in range(3)
        )
        spread = greatest((p84 - p16) / 2, lit(_MIN_SPREAD))
        return [median.alias(f"usual_{name}"), spread.alias(f"{name}_spread")]

    store_stats = materialize(
        orders.groupBy("store_id").agg(*robust_stats("amount"), *robust_stats("size"))
    )
    hourly_counts = (
        orders.filter(col("hour").isNotNull()).groupBy("store_id", "hour").count()
    )
    hourly_counts = materialize(
        with_share(materialize(hourly_counts), ["store_id"], "count", "hour_share")
    )
    log_purchase = when(col("order_total") > 0, col("amount"))
    customer_sums = orders.groupBy("customer_id").agg(
        F.count(log_purchase).alias("purchases"),
        F.sum(log_purchase).alias("amounts"),
        F.sum(log_purchase * log_purchase).alias("squares"),
    )

    enriched = lookup(orders, customer_sums, "customer_id")
    enriched = lookup(enriched, deduplicate_stores(stores), "store_id")
    enriched = lookup(enriched, store_stats, "store_id", nulls_match=True)
    enriched = lookup(enriched, hourly_counts, ["store_id", "hour"], nulls_match=True)

    # Use a leave-one-out customer baseline; otherwise a single huge order would look normal.
    median = col("usual_amount")
    spread = col("amount_spread")
    weight = col("purchases") - log_purchase.isNotNull().cast("int") + _PRIOR_ORDERS
    mean = (
        coalesce_zero("amounts") - coalesce_zero(log_purchase) + _PRIOR_ORDERS * median
    ) / weight
    sum_squares = coalesce_zero("squares") - coalesce_zero(log_purchase * log_purchase)
    variance = (
        sum_squares + _PRIOR_ORDERS * (median * median + spread * spread)
    ) / weight - mean * mean
    customer_spread = sqrt(greatest(variance, lit(_MIN_SPREAD**2)))

    tax_error = F.abs(col("tax_paid") - col("subtotal") * col("rate"))
    is_before_opening = col("ordered_at") < col("opened_at")
    signals = {
        "store_amount": (col("amount") - median) / spread,
        "customer_amount": (col("amount") - mean) / customer_spread,
        "basket_size": (col("size") - col("usual_size")) / col("size_spread"),
        "list_price": log1p(F.abs(col("subtotal") - col("list_amount"))),
        "tax": when(tax_error > 1, log(tax_error)),
        "time": when(is_before_opening, _MAX_BIN).otherwise(log("hour_share")),
    }

    def to_bin(deviation: Column) -> Column:
        return least(
            coalesce_zero(F.abs(deviation) * _BINS_PER_UNIT), lit(_MAX_BIN)
        ).cast("int")

    output_columns = (
        "order_id",
        "customer_id",
        "store_id",
        "ordered_at",
        "order_total",
        "units",
    )
    return enriched.select(
        *output_columns, *(to_bin(signals[name]).alias(name) for name in SIGNALS)
    )


def _compute_surprisals(deviations: DataFrame) -> dict[str, Column]:
    """Return, per signal, -log10 of the share of orders with an equal or larger deviation."""
    counts = {signal: [0] * (_MAX_BIN + 1) for signal in SIGNALS}
    histogram = deviations.unpivot([], list(SIGNALS), "signal", "step").groupBy(
        "signal", "step"
    )
    for signal, bin_index, order_count in histogram.count().collect():
        counts[signal][bin_index] = order_count

    def surprisal(signal: str) -> Column:
        tail_counts = list(accumulate(reversed(counts[signal])))[::-1]
        surprisal_by_bin = [
            math.log10(tail_counts[0] / count) for count in tail_counts if count
        ]
        return lit(surprisal_by_bin).cast("array<double>")[col(signal)]

    return {signal: surprisal(signal) for signal in SIGNALS}
