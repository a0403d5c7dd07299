"""Match refunds to their original sales and book both in the month of the sale."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, when

from tillbook.functions.dates import month_start
from tillbook.operators.joins import lookup, matching
from tillbook.storage import materialize


def match_refunds(orders: DataFrame, refund_slips: DataFrame) -> DataFrame:
    """Match each order row with a negative total to a sale, using its latest slip's receipt id.

    ``status`` is ``matched`` or the failure reason: ``no_receipt``, ``no_sale`` or ``before_sale``.
    Matched refunds are booked in the month of the sale, and all others in the month of the refund.
    """
    refunds = orders.filter(col("order_total") < 0).select(
        col("order_id").alias("refund_id"),
        col("ordered_at").alias("refunded_at"),
        col("order_total").alias("refund_total"),
    )
    by_refund = refund_slips.groupBy(col("order_id").alias("refund_id"))
    receipts = materialize(
        by_refund.agg(max_by("receipt_id", "slip_no").alias("receipt_id"))
    )
    # Few sales are refunded, so filter down to those before the shuffle.
    sales = _filter_sales(orders).select(
        col("order_id").alias("receipt_id"), "ordered_at"
    )
    sales = matching(sales, receipts.select("receipt_id"), exact=False)
    sale_times = sales.groupBy("receipt_id").agg(F.min("ordered_at").alias("sold_at"))

    status = (
        when(col("receipt_id").isNull(), "no_receipt")
        .when(col("sold_at").isNull(), "no_sale")
        .when(col("refunded_at") < col("sold_at"), "before_sale")
        .otherwise("matched")
    )
    booked_at = when(status == "matched", col("sold_at")).otherwise(col("refunded_at"))
    return lookup(
        lookup(refunds, receipts, "refund_id"), sale_times, "receipt_id"
    ).withColumns({"status": status, "booked_month": month_start(booked_at)})


def net_sales(orders: DataFrame, refunds: DataFrame) -> DataFrame:
    """Compute sales net of ``refunds`` per booked month, including the null month."""
    sales = _filter_sales(orders).select(
        month_start("ordered_at").alias("booked_month"), "order_total"
    )
    transactions = sales.union(refunds.select("booked_month", "refund_total"))
    return transactions.groupBy("booked_month").agg(
        F.sum("order_total").alias("month_net_sales")
    )


def _filter_sales(orders: DataFrame) -> DataFrame:
    return orders.filter(col("order_total") >= 0)
