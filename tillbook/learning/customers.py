"""Predict each customer's repeat purchases and spend for the next quarter, and segment customers.

To avoid leakage, training excludes orders on or after the cutoff. It shifts the cutoff back by
whole horizons, taking features as of each earlier cutoff and labels from the horizon after it.
"""

import math
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    datediff,
    exp,
    explode,
    greatest,
    lit,
    log1p,
    sqrt,
    stddev_pop,
    to_date,
    when,
)

from tillbook.analytics.customers import recency_frequency_monetary
from tillbook.functions.measures import all_not_null, sum_or_zero, sum_where
from tillbook.learning.fitting import (
    feature_vector,
    predict_amount,
    predict_probability,
)
from tillbook.storage import materialize

# Four earlier cutoffs, a quarter apart, cover each season once in the training data.
TRAINING_CUTOFFS = 4
HALF_LIVES_DAYS = (30, 120, 480)

# Added to tenure to smooth rates, so that one order yesterday doesn't imply one order per day.
_BURN_IN_DAYS = 30

# K-means has converged once no centroid moves by more than this many standard deviations.
_BURN_IN_TOLERANCE = 0.005


def build_snapshots(orders: DataFrame, cutoff: date, horizon_days: int) -> DataFrame:
    """Return each customer's features as of each cutoff, with labels from the following horizon.

    ``steps_back`` is the number of horizons before ``cutoff``: 0 for scoring, above 0 for training.
    """
    daily_spend = (
        orders.filter(all_not_null("customer_id", "ordered_at"))
        .groupBy("customer_id", datediff(lit(cutoff), "ordered_at").alias("days_ago"))
        .agg(sum_or_zero("order_total").alias("spend"))
        # The daily grain limits customer skew. Shuffle before the explode multiplies the rows.
        .repartition("customer_id")
        .withColumn("steps_back", explode(lit(list(range(TRAINING_CUTOFFS + 1)))))
        .withColumn("age", col("days_ago") - col("steps_back") * horizon_days)
        .filter(col("age") > -horizon_days)
    )
    is_past = col("age") > 0
    past_age = when(is_past, col("age"))
    decayed_sums = []
    for half_life in HALF_LIVES_DAYS:
        weight = exp(past_age * (-math.log(2) / half_life))
        decayed_sums.append(F.sum(weight).alias(f"visits_{half_life}"))
        decayed_sums.append(F.sum(weight * col("spend")).alias(f"spend_{half_life}"))
    return materialize(
        daily_spend.groupBy("customer_id", "steps_back")
        .agg(
            F.min(past_age).alias("recency"),
            F.max(past_age).alias("tenure"),
            count(past_age).alias("visits"),
            *decayed_sums,
            sum_where(is_past, "spend").alias("past_spend"),
            bool_or(~is_past).alias("reordered"),
            sum_where(~is_past, "spend").alias("actual_spend"),
        )
        .filter(col("visits") > 0)
    )


def _split_scoring_and_training(
    snapshots: DataFrame, label_col: str
) -> tuple[DataFrame, DataFrame]:
    is_current = col("steps_back") == 0
    return snapshots.filter(is_current), snapshots.filter(
        ~is_current
    ).withColumnRenamed(label_col, "label")


def _missed_visits() -> Column:
    """Return the expected number of visits since the last one, at the customer's usual rate."""
    return (col("recency") - 1) * col("visits") / (col("tenure") + _BURN_IN_DAYS)


def _decayed_daily_spend(half_life: int) -> Column:
    """Return the customer's exponentially weighted average daily spend."""
    bias_correction = 1 - F.pow(0.5, (col("tenure") + _BURN_IN_DAYS) / half_life)
    return greatest(f"spend_{half_life}", lit(0.0)) / (
        bias_correction * half_life / math.log(2)
    )


def repeat_probability(orders: DataFrame, cutoff: date, horizon_end: date) -> DataFrame:
    """Predict each existing customer's probability of ordering in [``cutoff``, ``horizon_end``)."""
    snapshots = build_snapshots(orders, cutoff, (horizon_end - cutoff).days)
    count_columns = [
        "recency",
        "tenure",
        "visits",
        *(f"visits_{days}" for days in HALF_LIVES_DAYS),
    ]
    features = [*map(log1p, [*count_columns, _missed_visits()]), sqrt("recency")]
    scored = predict_probability(
        *_split_scoring_and_training(snapshots, "reordered"), features, lit(0.5)
    )
    order_counts = (
        orders.filter(to_date("ordered_at") < cutoff)
        .groupBy("customer_id")
        .agg(count_distinct("order_id").alias("past_orders"))
    )
    return scored.join(order_counts, "customer_id").select(
        "customer_id", "past_orders", col("estimate").alias("probability"), "reordered"
    )


def spend_forecast(orders: DataFrame, cutoff: date, horizon_end: date) -> DataFrame:
    """Predict each existing customer's spend in [``cutoff``, ``horizon_end``).

    The model is linear in past spend rates, so it extrapolates to an account that spends a
    thousand times what others do. Sample weights keep such an account from dominating the fit.
    """
    horizon_days = (horizon_end - cutoff).days
    snapshots = build_snapshots(orders, cutoff, horizon_days)
    scoring_df, training_df = _split_scoring_and_training(snapshots, "actual_spend")
    run_rates = [
        _decayed_daily_spend(half_life) * horizon_days for half_life in HALF_LIVES_DAYS
    ]
    activity_score = exp(-_missed_visits() / 2)
    (mean_run_rate,) = training_df.agg(avg(run_rates[-1])).first()
    scored = predict_amount(
        scoring_df,
        training_df,
        features=[
            activity_score,
            *run_rates,
            *(rate * activity_score for rate in run_rates),
        ],
        weight=1 / (run_rates[-1] + (mean_run_rate or 1.0)),
        untrained=run_rates[-1],
    )
    return scored.select(
        "customer_id",
        "past_spend",
        col("estimate").alias("predicted_spend"),
        "actual_spend",
    )


def segment_customers(
    orders: DataFrame, as_of: date, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster customers with k-means on standardised log recency, frequency and spend (RFM)."""
    customers = materialize(recency_frequency_monetary(orders, as_of))
    log_features = [
        log1p(greatest(name, lit(0))) for name in customers.drop("customer_id").columns
    ]
    stddevs = customers.agg(*map(stddev_pop, log_features)).first()
    # Skip centring and drop constant features, since neither affects distances.
    scaled_features = [
        feature / stddev for feature, stddev in zip(log_features, stddevs) if stddev
    ]
    if not scaled_features:
        return customers.withColumn("segment", lit(0))
    features_df = customers.withColumn("features", feature_vector(scaled_features))
    k_means = KMeans(
        k=num_segments,
        predictionCol="segment",
        maxIter=100,
        tol=_BURN_IN_TOLERANCE,
        seed=seed,
    )
    return k_means.fit(features_df).transform(features_df).drop("features")
