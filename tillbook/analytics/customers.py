"""Customer acquisition, retention and churn analytics.

Except in ``order_sequence``, windows partitioned by customer run on at most one row per day or
month, so the high-volume walk-in account does not cause partition skew.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    first,
    inline,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    to_date,
    try_divide,
    when,
)

from tillbook.functions.dates import (
    explode_date_range,
    explode_month_range,
    month_diff,
    month_start,
    whole_seconds,
)
from tillbook.functions.measures import (
    added,
    all_not_null,
    most_frequent,
    sum_or_zero,
    sum_where,
)
from tillbook.models.marts import customer_type
from tillbook.operators.joins import lookup, weighted_join
from tillbook.operators.ranks import cumulative_counts
from tillbook.operators.sequences import sequence_first_occurrences
from tillbook.operators.skew import materialize_if_large
from tillbook.storage import materialize

SCORE_LEVELS = 5
ACTIVITY_WINDOWS = (1, 7, 28)


def _filter_attributed_orders(orders: DataFrame) -> DataFrame:
    return orders.filter(all_not_null("customer_id", "ordered_at"))


def _get_order_time_range(orders: DataFrame) -> DataFrame:
    return orders.agg(
        F.min("ordered_at").alias("first"), F.max("ordered_at").alias("last")
    )


def order_sequence(orders: DataFrame) -> DataFrame:
    """Number each customer's orders chronologically and add the seconds since the previous one."""
    valid_orders = _filter_attributed_orders(orders).filter(all_not_null("order_id"))
    time_since_previous = col("ordered_at") - col("previous.ordered_at")
    return sequence_first_occurrences(
        valid_orders, ["customer_id"], "order_id", "ordered_at"
    ).select(
        "customer_id",
        "order_id",
        "ordered_at",
        col("position").alias("order_number"),
        whole_seconds(time_since_previous).alias("seconds_since_previous"),
        customer_type(col("position") > 1),
    )


def sales_by_customer_type(orders: DataFrame) -> DataFrame:
    """Aggregate each store's monthly sales, split into first, repeat and anonymous orders."""
    valid_orders = orders.filter(all_not_null("order_id", "ordered_at"))
    first_orders = valid_orders.groupBy("customer_id").agg(
        F.min(struct("ordered_at", "order_id"))["order_id"].alias("first_order_id")
    )
    customer_type_expr = when(col("customer_id").isNull(), "anonymous").otherwise(
        customer_type(col("order_id") != col("first_order_id"))
    )
    return (
        lookup(valid_orders, first_orders, "customer_id")
        .withColumns(
            {
                "order_month": month_start("ordered_at"),
                "customer_type": customer_type_expr,
            }
        )
        .groupBy("store_id", "order_month", "customer_type")
        .agg(
            count_distinct("order_id").alias("order_count"),
            count_distinct("customer_id").alias("customer_count"),
            F.sum("order_total").alias("sales"),
        )
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention and cumulative sales for each first-order-month cohort."""
    valid_orders = _filter_attributed_orders(orders)
    cohort_activity = (
        valid_orders.groupBy("customer_id", month_start("ordered_at").alias("month"))
        .agg(sum_or_zero("order_total").alias("sales"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", "month")
        .agg(count("*").alias("customers"), F.sum("sales").alias("sales"))
    )
    # Forward-fill each active month over the inactive months that follow it.
    cohort_window = Window.partitionBy("cohort_month").orderBy("month")
    fill_end_month = add_months(lead("month").over(cohort_window), -1)
    latest_date = valid_orders.agg(to_date(F.max("ordered_at"))).scalar()
    filled_activity = cohort_activity.withColumns(
        {
            "cohort_size": first("customers").over(cohort_window),
            "cumulative_sales": F.sum("sales").over(cohort_window),
            "through": coalesce(fill_end_month, latest_date),
        }
    ).withColumn("reported", explode_month_range("month", "through"))
    active_customers = when(
        col("reported") == col("month"), col("customers")
    ).otherwise(0)
    return filled_activity.select(
        "cohort_month",
        month_diff("cohort_month", "reported").alias("months_since"),
        "cohort_size",
        active_customers.alias("active_customers"),
        (active_customers / col("cohort_size")).alias("retention"),
        "cumulative_sales",
        (col("cumulative_sales") / col("cohort_size")).alias("sales_per_customer"),
    )


def growth_accounting(orders: DataFrame) -> DataFrame:
    """Count each month's active customers (new, retained or reactivated) and lapsed customers."""
    valid_orders = _filter_attributed_orders(orders)
    month = col("order_month")
    customer_window = Window.partitionBy("customer_id").orderBy(month)
    months_since_last = col("since_last")
    months_until_next = col("until_next")

    def build_event(event_month: Column, status: Column) -> Column:
        return struct(event_month.alias("order_month"), status.alias("kind"))

    active_status = when(months_since_last == 1, "retained").when(
        months_since_last > 1, "reactivated"
    )
    lapsed_status = when(~months_until_next.eqNullSafe(1), "lapsed")
    events = array(
        build_event(month, active_status.otherwise("new")),
        build_event(add_months(month, 1), lapsed_status),
    )
    monthly_counts = (
        valid_orders.select(
            "customer_id", month_start("ordered_at").alias("order_month")
        )
        .distinct()
        .withColumns(
            {
                "since_last": month_diff(lag(month).over(customer_window), month),
                "until_next": month_diff(month, lead(month).over(customer_window)),
            }
        )
        .select(inline(events))
        .groupBy(month)
        .agg(
            count_if(col("kind") != "lapsed").alias("active_customers"),
            *(
                count_if(col("kind") == status).alias(f"{status}_customers")
                for status in ("new", "retained", "reactivated", "lapsed")
            ),
        )
    )
    calendar = _get_order_time_range(valid_orders).select(
        explode_month_range("first", "last").alias("order_month")
    )
    return calendar.join(monthly_counts, "order_month", "left").fillna(0)


def rolling_active_counts(orders: DataFrame) -> DataFrame:
    """Compute exact distinct customer counts over trailing 1-, 7- and 28-day windows for each date.

    On any date, a customer is counted only under their most recent order day. This makes the counts
    additive, so customers can be pre-aggregated by order day and days until their next order.
    """
    valid_orders = _filter_attributed_orders(orders)
    next_order_day = lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    max_window_days = lit(max(ACTIVITY_WINDOWS))
    active_counts = (
        valid_orders.select("customer_id", to_date("ordered_at").alias("day"))
        .distinct()
        .withColumn(
            "days_as_latest", least(datediff(next_order_day, "day"), max_window_days)
        )
        .groupBy("day", "days_as_latest")
        .agg(count("*").alias("customers"))
        .withColumn("age", explode(sequence(lit(0), col("days_as_latest") - 1)))
        .groupBy(date_add("day", "age").alias("order_date"))
        .agg(
            *(
                sum_where(col("age") < days, "customers").alias(f"active_{days}d")
                for days in ACTIVITY_WINDOWS
            )
        )
    )
    calendar = _get_order_time_range(valid_orders).select(
        explode_date_range("first", "last").alias("order_date")
    )
    return (
        calendar.join(active_counts, "order_date", "left")
        .fillna(0)
        .withColumn("stickiness", try_divide("active_1d", "active_28d"))
    )


def recency_frequency_monetary(orders: DataFrame, as_of: date) -> DataFrame:
    """Compute each customer's recency, order count and total spend from orders before ``as_of``."""
    return (
        _filter_attributed_orders(orders)
        .filter(to_date("ordered_at") < as_of)
        .groupBy("customer_id")
        .agg(
            datediff(lit(as_of), F.max("ordered_at")).alias("recency_days"),
            count_distinct("order_id").alias("frequency"),
            sum_or_zero("order_total").alias("monetary"),
        )
    )


def rfm_scores(orders: DataFrame, as_of: date) -> DataFrame:
    """Score each RFM metric from 1 to 5 by the exact share of customers who rank strictly lower.

    To avoid a global sort of customers, four quintile thresholds are derived from each metric's
    cumulative distribution. A customer's score is 1 plus the number of thresholds they meet.
    """
    rfm = materialize(recency_frequency_monetary(orders, as_of))
    metrics = {
        "recency_score": -col("recency_days").cast("long"),
        "frequency_score": col("frequency"),
        "monetary_score": col("monetary"),
    }
    unpivoted_metrics = rfm.withColumns(metrics).unpivot(
        [], list(metrics), "score", "merit"
    )
    rows_below = col("rows_below")
    rows_total = col("rows_total")
    threshold_exprs = [
        F.min(when(SCORE_LEVELS * rows_below >= level * rows_total, col("merit")))
        for level in range(1, SCORE_LEVELS)
    ]
    distributions = cumulative_counts(unpivoted_metrics, ["score"], "merit").groupBy(
        "score"
    )
    thresholds = dict(
        distributions.agg(array_compact(array(threshold_exprs))).collect()
    )

    def compute_score(name: str) -> Column:
        thresholds_met = [
            (metrics[name] >= threshold).cast("int")
            for threshold in thresholds.get(name, [])
        ]
        return added([lit(1), *thresholds_met])

    return rfm.withColumns({name: compute_score(name) for name in metrics})


def favourites(customers: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return each known customer's most frequent store and product, breaking ties by lowest id."""
    valid_orders = orders.filter(all_not_null("customer_id", "order_id"))
    home_stores = (
        valid_orders.filter(all_not_null("store_id"))
        .groupBy("customer_id", "store_id")
        .agg(count_distinct("order_id").alias("orders"))
        .groupBy("customer_id")
        .agg(
            most_frequent("store_id", "orders").alias("home_store_id"),
            F.max("orders").alias("home_store_orders"),
        )
    )
    order_customers = materialize_if_large(
        valid_orders.select("order_id", "customer_id").distinct()
    )
    top_products = (
        weighted_join(
            items.select("order_id", "product_id").dropna(),
            order_customers,
            "order_id",
            "units",
        )
        .groupBy("customer_id", "product_id")
        .agg(F.sum("units").alias("units"))
        .groupBy("customer_id")
        .agg(
            most_frequent("product_id", "units").alias("favourite_product_id"),
            F.max("units").alias("favourite_units"),
            count("*").alias("distinct_products"),
        )
    )
    customer_ids = customers.select("customer_id").dropna().distinct()
    return (
        customer_ids.join(home_stores, "customer_id", "left")
        .join(top_products, "customer_id", "left")
        .fillna(0)
    )
