"""Create a small, referentially consistent sample of the sources for model development."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, shiftrightunsigned, xxhash64

from tillbook.functions.measures import all_not_null, sum_or_zero
from tillbook.models.items import item_totals
from tillbook.operators.joins import lookup, matching
from tillbook.operators.skew import materialize_if_large
from tillbook.session import run_concurrently
from tillbook.sources import REPLICA, Sources, in_folder

SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 2025


def is_sampled(key_col: str, fraction: float, seed: int) -> Column:
    """Sample deterministically by hashing the key and seed. Larger fractions yield supersets."""
    uniform_hash = shiftrightunsigned(xxhash64(lit(seed), key_col), 11) / 2.0**53
    return all_not_null(key_col) & (uniform_hash < fraction)


def write_customer_slice(
    sources: Sources,
    output_dir: str,
    fraction: float = SAMPLE_FRACTION,
    seed: int = SAMPLE_SEED,
) -> None:
    """Write sampled customers with all their orders and items, and copy the other sources in full.

    Any job can then use ``output_dir`` as its location. Existing tables are never overwritten.
    """
    raw = sources.read_all(REPLICA)
    bindings = in_folder(output_dir)

    def write_table(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(bindings[name].path)
        return sources.spark.read.schema(df.schema).parquet(bindings[name].path)

    def write_sampled_tables() -> None:
        customers = write_table(
            "customers", raw["customers"].filter(is_sampled("id", fraction, seed))
        )
        orders = write_table(
            "orders", matching(raw["orders"], customers.select("id").toDF("customer"))
        )
        write_table(
            "items", matching(raw["items"], orders.select("id").toDF("order_id"))
        )

    def copy_reference_tables() -> None:
        for name in ("products", "stores", "supplies"):
            write_table(name, raw[name])

    run_concurrently(sources.spark, write_sampled_tables, copy_reference_tables)


def count_rows_per_customer(
    customers: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Count the customer, order and item rows for each customer id."""
    order_counts = orders.groupBy("customer_id", "order_id").agg(
        count("*").alias("order_rows")
    )
    activity_counts = (
        lookup(materialize_if_large(order_counts), item_totals(items), "order_id")
        .groupBy("customer_id")
        .agg(
            F.sum("order_rows").alias("order_rows"),
            sum_or_zero("item_rows").alias("item_rows"),
        )
    )
    customer_counts = customers.groupBy("customer_id").agg(
        count("*").alias("customer_rows")
    )
    return customer_counts.join(activity_counts, "customer_id", "left").fillna(0)
