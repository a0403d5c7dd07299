"""Streaming jobs that maintain additive metrics with Spark's stateful aggregation.

Tasks pre-aggregate before the shuffle, so a hot store or heavily duplicated id costs one state row.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tillbook.functions.dates import hour_start
from tillbook.functions.measures import all_not_null
from tillbook.streaming.runner import StreamJob


class StoreHourlySales(StreamJob):
    """Aggregate order rows, sales and tax by store and hour. Late rows count by event time."""

    name = "store_hourly_sales"
    _SCHEMA = """store_id string, hour_start timestamp_ntz,
        order_rows bigint, sales bigint, tax bigint"""

    def __init__(self, spark: SparkSession, target: str | None = None):
        super().__init__(spark, target)
        self.output = self.table("sales", self._SCHEMA, ["store_id", "hour_start"])

    def transform(self, raw_orders: DataFrame) -> DataFrame:
        return (
            raw_orders.filter(all_not_null("ordered_at"))
            .groupBy("store_id", hour_start("ordered_at").alias("hour_start"))
            .agg(
                count("*").alias("order_rows"),
                F.sum("order_total").alias("sales"),
                F.sum("tax_paid").alias("tax"),
            )
        )

    def absorb(self, batch_df: DataFrame, epoch: int) -> None:
        self.output.upsert_once(batch_df, epoch)


class KeyChecks(StreamJob):
    """Track not-null and uniqueness violations on ``id`` across the stream's entire history."""

    name = "key_checks"
    _SCHEMA = "check_name string, id string, row_count bigint"

    def __init__(self, spark: SparkSession, target: str | None = None):
        super().__init__(spark, target)
        self.output = self.table("violations", self._SCHEMA, ["check_name", "id"])

    def transform(self, df: DataFrame) -> DataFrame:
        is_null_key = col("id").isNull()
        return (
            df.groupBy("id")
            .agg(count("*").alias("row_count"))
            .filter(is_null_key | (col("row_count") > 1))
            .select(
                when(is_null_key, "not_null").otherwise("unique").alias("check_name"),
                "*",
            )
        )

    def absorb(self, batch_df: DataFrame, epoch: int) -> None:
        self.output.upsert_once(batch_df, epoch)
