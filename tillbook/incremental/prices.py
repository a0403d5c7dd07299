"""List price history (SCD Type 2) and point-in-time pricing of sold items."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    when,
    year,
)

from tillbook.functions.measures import all_not_null
from tillbook.operators.joins import lookup, skew_join
from tillbook.operators.keyed import latest_per_key
from tillbook.operators.sequences import with_sequence_columns
from tillbook.operators.skew import fits_broadcast, materialize_if_large
from tillbook.storage import materialize


def price_history(products: DataFrame, change_log: DataFrame) -> DataFrame:
    """Return each product's prices over [``valid_from``, ``valid_to``); null means unbounded.

    A product's intervals cover all time. Its initial price is its maximum catalogue price, or null
    if it has none. If several changes share a timestamp, the last one in the log is used.
    """
    valid_records = change_log.filter(all_not_null("product_id"))
    changes = latest_per_key(valid_records, ["product_id", "loaded_at"], ["load_seq"])
    changes = changes.select(
        "product_id", "product_price", col("loaded_at").alias("valid_from")
    )
    initial_prices = (
        products.filter(all_not_null("product_id"))
        .unionByName(changes.select("product_id"), allowMissingColumns=True)
        .groupBy("product_id")
        .agg(F.max("product_price").alias("product_price"))
    )
    versions = changes.unionByName(initial_prices, allowMissingColumns=True)
    intervals = with_sequence_columns(
        versions, ["product_id"], ["valid_from"], ["valid_from"]
    )
    return intervals.select(
        *versions.columns, col("following.valid_from").alias("valid_to")
    )


def join_prices_at_sale(
    items: DataFrame, orders: DataFrame, history: DataFrame
) -> DataFrame:
    """Add the order's earliest timestamp, ``price_at_sale`` and ``current_price`` to each item.

    The range join is binned by month: with product and month as the join key, an item matches only
    that month's prices, however long the history grows. All months before the first change share
    one bin, as do all months after the last.
    """
    change_month = _month_number(col("valid_from"))
    min_month, max_month = (
        history.agg(F.min(change_month), F.max(change_month)).fillna(0).first()
    )

    def month_bin(timestamp_col: str, default: int) -> Column:
        month = coalesce(_month_number(col(timestamp_col)), lit(default))
        return least(greatest(month, lit(min_month - 1)), lit(max_month + 1))

    current_prices = history.filter(col("valid_to").isNull()).select(
        "product_id", "product_price"
    )
    bins = sequence(
        month_bin("valid_from", min_month - 1), month_bin("valid_to", max_month + 1)
    )
    intervals = lookup(
        history, current_prices.toDF("product_id", "current_price"), "product_id"
    )
    # Materialize so Spark knows the size and can broadcast a small history, not shuffle the items.
    intervals = materialize(intervals.withColumn("_slot", explode(bins)))

    order_times = orders.groupBy("order_id").agg(
        F.min("ordered_at").alias("ordered_at")
    )
    sold_items = lookup(items, order_times, "order_id")
    if not fits_broadcast(intervals):
        sold_items = materialize_if_large(sold_items)
    binned_items = sold_items.withColumn(
        "_slot", month_bin("ordered_at", max_month + 1)
    )
    sold_at = col("ordered_at")
    is_out_of_range = (sold_at < col("valid_from")) | (sold_at >= col("valid_to"))
    price = when(sold_at.isNotNull(), col("product_price")).alias("price_at_sale")
    return (
        skew_join(binned_items, intervals, ["product_id", "_slot"])
        .filter(~is_out_of_range.eqNullSafe(True))
        .select(*sold_items.columns, price, "current_price")
    )


def _month_number(timestamp: Column) -> Column:
    return year(timestamp) * 12 + F.month(timestamp)
