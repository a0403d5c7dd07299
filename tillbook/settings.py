"""Tuning settings, read from the Spark session so that a cluster can set them with ``--conf``."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Hot key detection is skipped for inputs whose stored size is at most this many bytes.
SMALL_INPUT_BYTES = Setting("spark.tillbook.smallInputBytes", 32 * 1024**2)

# Minimum row count for a key to be treated as hot, regardless of its share of the rows.
HOT_KEY_ROWS = Setting("spark.tillbook.hotKeyRows", 100_000)

# Memory limit for broadcasting the keys affected by a batch, or a filter built from them.
BROADCAST_KEY_BYTES = Setting("spark.tillbook.broadcastKeyBytes", 128 * 1024**2)

# Approximate number of bytes that a file stream reads per micro-batch.
MICRO_BATCH_BYTES = Setting("spark.tillbook.microBatchBytes", 64 * 1024**3)
