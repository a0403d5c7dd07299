"""Source freshness checks, based on the age of the latest row."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, when

from tillbook.functions.dates import clock, whole_seconds

# Freshness thresholds for the orders source.
WARN_AFTER = timedelta(days=7)
ERROR_AFTER = timedelta(days=14)


def compute_freshness(
    df: DataFrame,
    loaded_at: str,
    warn_after: timedelta = WARN_AFTER,
    error_after: timedelta = ERROR_AFTER,
    check_times: Sequence[datetime | None] = (None,),
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the latest ``loaded_at``, its age and a status per group and check time (None is now).

    The status is ``pass`` up to and including ``warn_after``, then ``warn`` up to and including
    ``error_after``. Beyond that, or if there is no non-null timestamp, it is ``error``.
    """
    age = col("as_of") - col("max_loaded_at")
    status = when(age > error_after, "error").when(age > warn_after, "warn")
    return (
        df.groupBy(*by)
        .agg(F.max(loaded_at).alias("max_loaded_at"))
        .withColumn("as_of", explode(array([clock(as_of) for as_of in check_times])))
        .select(
            *by,
            "as_of",
            "max_loaded_at",
            whole_seconds(age).alias("age_seconds"),
            status.when(age.isNotNull(), "pass").otherwise("error").alias("status"),
        )
    )


def compute_store_freshness(
    orders: DataFrame,
    stores: DataFrame,
    warn_after: timedelta = WARN_AFTER,
    error_after: timedelta = ERROR_AFTER,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return the freshness of each store that appears in ``stores`` or ``orders``."""
    order_times = (
        orders.select("store_id", "ordered_at")
        .unionByName(stores.select("store_id"), allowMissingColumns=True)
        .filter(col("store_id").isNotNull())
    )
    freshness = compute_freshness(
        order_times, "ordered_at", warn_after, error_after, [as_of], by=["store_id"]
    )
    return freshness.drop("as_of")
