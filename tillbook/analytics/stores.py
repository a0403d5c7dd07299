"""Daily sales metrics per store. Window functions here run over one row per store and date."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    element_at,
    greatest,
    lag,
    lit,
    sort_array,
    to_date,
    transform,
    when,
    year,
)

from tillbook.functions.measures import all_not_null, sum_or_zero
from tillbook.models.items import item_totals
from tillbook.operators.joins import lookup
from tillbook.operators.series import fill_dates

# 52 weeks, so that year-over-year comparisons fall on the same weekday.
TRADING_YEAR_DAYS = 364


def daily_sales(orders: DataFrame, items: DataFrame, stores: DataFrame) -> DataFrame:
    """Aggregate sales per store and date. Each order row counts once, regardless of item count."""
    daily = (
        lookup(orders, item_totals(items), "order_id")
        .groupBy("store_id", to_date("ordered_at").alias("order_date"))
        .agg(
            count_distinct("order_id").alias("order_count"),
            count_distinct("customer_id").alias("customer_count"),
            sum_or_zero("item_rows").alias("units"),
            F.sum("subtotal").alias("sales_pretax"),
            F.sum("tax_paid").alias("tax"),
            F.sum("order_total").alias("sales"),
            avg("order_total").alias("avg_order_total"),
        )
    )
    store_names = stores.groupBy("store_id").agg(F.min("name").alias("store_name"))
    enriched = daily.join(store_names, "store_id", "left")
    return enriched.select(*daily.columns[:2], "store_name", *daily.columns[2:])


def _build_daily_series(
    orders: DataFrame, measure_name: str, measure: Column
) -> DataFrame:
    daily = (
        orders.filter(all_not_null("store_id", "ordered_at"))
        .groupBy("store_id", to_date("ordered_at").alias("order_date"))
        .agg(measure.alias(measure_name))
    )
    return fill_dates(daily, ["store_id"], "order_date", measure_name)


def sales_trend(orders: DataFrame) -> DataFrame:
    """Return gap-filled daily sales per store, with rolling, year-to-date and prior-year values."""
    date_window = Window.partitionBy("store_id").orderBy("order_date")
    ytd_window = Window.partitionBy("store_id", year("order_date")).orderBy(
        "order_date"
    )
    return _build_daily_series(orders, "sales", sum_or_zero("order_total")).withColumns(
        {
            "sales_7d": F.sum("sales").over(date_window.rowsBetween(-6, 0)),
            "sales_28d": F.sum("sales").over(date_window.rowsBetween(-27, 0)),
            "sales_year_to_date": F.sum("sales").over(ytd_window),
            "sales_year_ago": lag("sales", TRADING_YEAR_DAYS).over(date_window),
        }
    )


def volume_outliers(
    orders: DataFrame, weeks: int = 8, tolerance: float = 5.0
) -> DataFrame:
    """Find store days whose order row count is an outlier for that weekday.

    The baseline is the median of the same weekday over the previous ``weeks`` weeks. An outlier
    deviates from it by more than ``tolerance`` times the median absolute deviation, floored at 1.
    Using medians prevents an earlier outlier from masking a later one.
    """
    date_window = Window.partitionBy("store_id").orderBy("order_date")
    lagged_counts = array(
        [lag("order_rows", 7 * week).over(date_window) for week in range(1, weeks + 1)]
    )

    def array_median(values: Column) -> Column:
        sorted_values = sort_array(values)
        return (sorted_values[(weeks - 1) // 2] + sorted_values[weeks // 2]) / 2

    baseline = col("usual_rows")
    deviation = col("order_rows") - baseline
    return (
        _build_daily_series(orders, "order_rows", count("*"))
        .withColumn("earlier", lagged_counts)
        .filter(element_at("earlier", weeks).isNotNull())
        .withColumn("usual_rows", array_median(col("earlier")))
        .withColumn(
            "spread", array_median(transform("earlier", lambda x: F.abs(x - baseline)))
        )
        .filter(F.abs(deviation) > tolerance * greatest("spread", lit(1.0)))
        .withColumn("direction", when(deviation > 0, "high").otherwise("low"))
        .drop("earlier")
    )
