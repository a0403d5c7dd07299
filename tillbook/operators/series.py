"""Gap filling for daily time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, date_sub, lead, when

from tillbook.functions.dates import explode_date_range


def fill_dates(
    daily_df: DataFrame, keys: Sequence[str], date_col: str, value_col: str
) -> DataFrame:
    """Add a zero-valued row for each missing date between a key's first and last date.

    ``daily_df`` has one row per key and date, so the date range bounds each window partition.
    """
    next_date = lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    return (
        daily_df.withColumn("_through", coalesce(date_sub(next_date, 1), date_col))
        .withColumn("_date", explode_date_range(date_col, "_through"))
        .select(
            *keys,
            col("_date").alias(date_col),
            when(col("_date") == col(date_col), col(value_col))
            .otherwise(0)
            .alias(value_col),
        )
    )
