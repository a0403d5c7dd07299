"""Materialize intermediate results to shared storage and clean up their shuffle and scratch files."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillbook.storage import scratch_folder, scratch_scope

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Some intermediate rows are a megabyte or more; small row groups bound reader and writer memory.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(8 * 1024**2),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "100",
}


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, releasing its upstream shuffle files."""
    return _write_and_reload(df, scratch_folder(df.sparkSession))


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete any intermediate results it wrote."""
    path = scratch_folder(spark)
    with scratch_scope():
        return _write_and_reload(build_df(), path)


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        df.write.options(**_PARQUET_OPTIONS).parquet(f"{path}/rows")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_setting)
    return spark.read.schema(df.schema).parquet(f"{path}/rows")
