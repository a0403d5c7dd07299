"""Forecast each store's daily orders.

Simple base forecasts are built for every store and day from its recent weeks, its recent quarter,
and the previous year's seasonality over the same weeks. A single chain-wide regression learns to
blend them, trained on rolling-origin forecasts from each earlier week.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_distinct,
    date_add,
    datediff,
    explode,
    lag,
    lit,
    pmod,
    sequence,
    to_date,
    try_divide,
    when,
)

from tillbook.analytics.stores import TRADING_YEAR_DAYS
from tillbook.functions.measures import all_not_null
from tillbook.learning.fitting import predict_amount
from tillbook.operators.series import fill_dates
from tillbook.storage import materialize

LEVEL_WEEKS = (1, 4, 13)
TRAINING_WEEKS = 52

# A store's weekday pattern is shrunk toward the chain's, with a prior weight of this many orders.
_PATTERN_PRIOR_ORDERS = 5000

# A store is treated as closed once it has had no orders for long enough to expect this many.
_MISSED_ORDERS_WHEN_CLOSED = 10


def demand_forecast(
    orders: DataFrame, cutoff: date, horizon_days: int = 28
) -> DataFrame:
    """Forecast daily orders from ``cutoff`` onward for each store with an earlier order.

    Also returns actual orders and a seasonal naive baseline: the last same weekday before
    ``cutoff``.
    """
    series = materialize(_build_daily_order_series(orders, cutoff, horizon_days))
    features_df = materialize(_build_rolling_origin_features(series, horizon_days))
    base_forecasts = [col(f"level_{weeks}") * col("pattern") for weeks in LEVEL_WEEKS]
    four_week_forecast = base_forecasts[1]
    scored = predict_amount(
        features_df.filter(col("origin") == -1),
        features_df.filter(col("day") < 0).withColumnRenamed("orders", "label"),
        features=[*base_forecasts, four_week_forecast * col("season")],
        weight=1 / (four_week_forecast + 1),
        untrained=four_week_forecast,
    )
    return scored.select(
        "store_id",
        "order_date",
        col("estimate").alias("predicted_orders"),
        "baseline_orders",
        col("orders").alias("actual_orders"),
    )


def _build_daily_order_series(
    orders: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Count each store's daily orders from its first day through the horizon.

    ``day`` 0 is the cutoff.
    """
    last_date = date_add(lit(cutoff), horizon_days - 1)
    order_counts = materialize(
        orders.filter(
            all_not_null("order_id", "store_id") & (to_date("ordered_at") <= last_date)
        )
        .groupBy("store_id", to_date("ordered_at").alias("order_date"))
        .agg(count_distinct("order_id").alias("orders"))
    )
    end_padding = order_counts.select(
        "store_id", last_date.alias("order_date"), lit(0).alias("orders")
    )
    by_store_day = order_counts.union(end_padding).groupBy("store_id", "order_date")
    daily_orders = by_store_day.agg(F.sum("orders").alias("orders"))
    series = fill_dates(daily_orders, ["store_id"], "order_date", "orders")
    return series.withColumn("day", datediff("order_date", lit(cutoff)))


def _build_rolling_origin_features(series: DataFrame, horizon_days: int) -> DataFrame:
    """Return a row per store, weekly ``origin`` and horizon day, with features as of the origin."""
    window = Window.partitionBy("store_id").orderBy("day")

    def rolling(agg_expr: Column, start: int, end: int = 0) -> Column:
        return agg_expr.over(window.rowsBetween(start, end))

    def rolling_mean(start: int, end: int = 0) -> Column:
        return rolling(avg("orders"), start, end)

    day = col("day")
    unbounded = Window.unboundedPreceding
    year = TRADING_YEAR_DAYS
    inactive_days = day - rolling(F.max(when(col("orders") > 0, day)), unbounded)
    is_closed = (inactive_days >= 7) & (
        inactive_days * rolling_mean(-90) >= _MISSED_ORDERS_WHEN_CLOSED
    )
    has_last_year = lag("orders", year + 27).over(window).isNotNull()
    orders_by_weekday = [
        when(pmod(day, 7) == weekday, col("orders")) for weekday in range(7)
    ]
    origins = series.select(
        "store_id",
        day.alias("origin"),
        *(
            when(is_closed, 0).otherwise(rolling_mean(1 - 7 * n)).alias(f"level_{n}")
            for n in LEVEL_WEEKS
        ),
        array([lag("orders", 6 - n, 0).over(window) for n in range(7)]).alias(
            "last_week"
        ),
        array(
            [
                rolling(F.sum(count.otherwise(0)), unbounded)
                for count in orders_by_weekday
            ]
        ).alias("weekdays"),
        rolling(F.sum("orders"), unbounded).alias("total"),
        when(has_last_year, rolling_mean(-year - 27, -year)).alias("year_ago_before"),
        when(has_last_year, rolling_mean(1 - year, min(horizon_days - year, 0))).alias(
            "year_ago_after"
        ),
    ).filter(col("origin").isin([-1 - 7 * week for week in range(TRAINING_WEEKS + 1)]))

    chain_seasonality = origins.groupBy("origin").agg(
        array([F.sum(col("weekdays")[n]) / F.sum("total") for n in range(7)]).alias(
            "shares"
        ),
        (try_divide(F.sum("year_ago_after"), F.sum("year_ago_before")) - 1).alias(
            "season"
        ),
    )
    weekday, origin = pmod(day, 7), col("origin")
    smoothed_orders = (
        col("weekdays")[weekday] + _PATTERN_PRIOR_ORDERS * col("shares")[weekday]
    )
    weekday_share = smoothed_orders / (col("total") + _PATTERN_PRIOR_ORDERS)
    return (
        origins.join(chain_seasonality.fillna(0), "origin")
        .withColumn("day", explode(sequence(origin + 1, origin + horizon_days)))
        .withColumns(
            {"pattern": 7 * weekday_share, "baseline_orders": col("last_week")[weekday]}
        )
        .drop("weekdays", "shares", "last_week")
        .join(series, ["store_id", "day"])
    )
