"""Jobs that train a model on the source data and return its predictions.

A forecast uses only orders before its ``cutoff``. Actuals are returned alongside the predictions
where the sources already have them, so the same job can be used for backtesting.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.learning import anomalies, customers, demand, recommendations
from tillbook.models.staging import StagedTables
from tillbook.periods import (
    LAST_FOUR_WEEKS_START,
    LAST_QUARTER_START,
    NEW_YEAR,
    YEAR_END_CLOSE,
)
from tillbook.sources import Location


def repeat_purchase_model(
    spark: SparkSession,
    location: Location,
    cutoff: date = LAST_QUARTER_START,
    horizon_end: date = NEW_YEAR,
) -> DataFrame:
    """Predict each customer's probability of ordering again in the next quarter."""
    return customers.repeat_probability(
        StagedTables(spark, location).orders, cutoff, horizon_end
    )


def customer_spend_forecast(
    spark: SparkSession,
    location: Location,
    cutoff: date = LAST_QUARTER_START,
    horizon_end: date = NEW_YEAR,
) -> DataFrame:
    """Forecast each customer's spend in the next quarter."""
    return customers.spend_forecast(
        StagedTables(spark, location).orders, cutoff, horizon_end
    )


def customer_segments(
    spark: SparkSession,
    location: Location,
    as_of: date = YEAR_END_CLOSE.date(),
    count: int = 5,
) -> DataFrame:
    """Segment customers by recency, frequency and spend, in more detail than new vs. returning."""
    return customers.segment_customers(
        StagedTables(spark, location).orders, as_of, count
    )


def store_demand_forecast(
    spark: SparkSession,
    location: Location,
    cutoff: date = LAST_FOUR_WEEKS_START,
    horizon_days: int = 28,
) -> DataFrame:
    """Forecast each store's daily orders for the next four weeks, with a baseline and actuals."""
    return demand.demand_forecast(
        StagedTables(spark, location).orders, cutoff, horizon_days
    )


def product_recommendations(
    spark: SparkSession,
    location: Location,
    cutoff: date = LAST_QUARTER_START,
    top: int = 5,
) -> DataFrame:
    """Recommend the products that each customer is most likely to try next."""
    staged = StagedTables(spark, location)
    return recommendations.recommend(
        staged.orders, staged.items, staged.products, cutoff, top
    )


def order_anomaly_scores(spark: SparkSession, location: Location) -> DataFrame:
    """Rank orders for review by how anomalous their amount, basket and time are."""
    staged = StagedTables(spark, location)
    return anomalies.score_anomalies(
        staged.orders, staged.items, staged.products, staged.stores
    )
