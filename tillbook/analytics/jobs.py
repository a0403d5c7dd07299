"""Job entry points that read the sources and run the analytics reports."""

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillbook.analytics import (
    customers,
    identity,
    products,
    refunds,
    sampling,
    sketches,
    stores,
    supplies,
)
from tillbook.models.staging import StagedTables
from tillbook.operators.joins import lookup
from tillbook.operators.keyed import union_by_name
from tillbook.periods import YEAR_END_CLOSE
from tillbook.sources import REPLICA, Location, Sources
from tillbook.storage import materialize, target_or_scratch
from tillbook.storage.table import Table

# Source columns that the models use as join and grouping keys.
JOIN_KEYS = {"items": ("sku", "order_id"), "orders": ("customer", "store_id")}


def store_daily_sales(spark: SparkSession, location: Location) -> DataFrame:
    """Aggregate orders, customers, units, sales and tax per store and trading day."""
    staged = StagedTables(spark, location)
    return stores.daily_sales(staged.orders, staged.items, staged.stores)


def refund_matches(
    spark: SparkSession, location: Location, target: str | None = None
) -> DataFrame:
    """Match each refund to its original sale and write net sales per booking month."""
    staged = StagedTables(spark, location)
    refund_slips = staged.sources.read("refund_slips")
    matched_refunds = materialize(refunds.match_refunds(staged.orders, refund_slips))
    net_sales_table = Table(spark, f"{target_or_scratch(spark, target)}/net_sales")
    net_sales_table.replace(refunds.net_sales(staged.orders, matched_refunds))
    return lookup(
        matched_refunds, net_sales_table.read(), "booked_month", nulls_match=True
    )


def store_sales_trend(spark: SparkSession, location: Location) -> DataFrame:
    """Compute each store's gap-filled daily sales, with rolling totals and prior-year sales."""
    return stores.sales_trend(StagedTables(spark, location).orders)


def store_volume_outliers(spark: SparkSession, location: Location) -> DataFrame:
    """Find store days with outlier order row counts, e.g. from events, outages or duplicate loads."""
    return stores.volume_outliers(StagedTables(spark, location).orders)


def sales_cube(spark: SparkSession, location: Location) -> DataFrame:
    """Aggregate units, revenue and orders by store, product type and month, with all subtotals."""
    staged = StagedTables(spark, location)
    return products.sales_cube(staged.items, staged.orders, staged.products)


def product_monthly_margin(spark: SparkSession, location: Location) -> DataFrame:
    """Compute each product's monthly revenue, ingredient cost, margin and share of revenue."""
    staged = StagedTables(spark, location, supply_key="sku")
    return products.monthly_margin(
        staged.items, staged.orders, staged.products, staged.supplies
    )


def top_products_per_store(
    spark: SparkSession, location: Location, top: int = 5
) -> DataFrame:
    """Return the best-selling products per store and month."""
    staged = StagedTables(spark, location)
    return products.top_selling_products(staged.items, staged.orders, top)


def basket_product_pairs(spark: SparkSession, location: Location) -> DataFrame:
    """Find pairs of products that are bought together, with confidence and lift."""
    return products.product_pairs(StagedTables(spark, location).items)


def frequent_baskets(
    spark: SparkSession,
    location: Location,
    min_baskets: int = products.MIN_BASKETS,
    min_support: Fraction = products.MIN_SUPPORT,
) -> DataFrame:
    """Find frequent itemsets as candidates for product bundles."""
    return products.frequent_itemsets(
        StagedTables(spark, location).items, min_baskets, min_support
    )


def perishable_supply_usage(spark: SparkSession, location: Location) -> DataFrame:
    """Compute each store's weekly usage and cost per perishable supply, to inform purchasing."""
    staged = StagedTables(spark, location)
    return supplies.perishable_usage(staged.items, staged.orders, staged.supplies)


def supply_recall_trace(spark: SparkSession, location: Location) -> DataFrame:
    """Report the products, items and customers that a recall of each supply would affect."""
    staged = StagedTables(spark, location)
    return supplies.recall_reach(staged.supplies, staged.items, staged.orders)


def customer_order_sequence(spark: SparkSession, location: Location) -> DataFrame:
    """Number each customer's orders chronologically and add the time since the previous one."""
    return customers.order_sequence(StagedTables(spark, location).orders)


def new_vs_returning_sales(spark: SparkSession, location: Location) -> DataFrame:
    """Aggregate each store's monthly orders and sales by new, returning and anonymous customers."""
    return customers.sales_by_customer_type(StagedTables(spark, location).orders)


def cohort_retention(spark: SparkSession, location: Location) -> DataFrame:
    """Compute retention and cumulative sales for each monthly cohort of new customers."""
    return customers.cohort_retention(StagedTables(spark, location).orders)


def customer_growth_accounting(spark: SparkSession, location: Location) -> DataFrame:
    """Count new, retained, reactivated and lapsed customers per month."""
    return customers.growth_accounting(StagedTables(spark, location).orders)


def rolling_active_customers(spark: SparkSession, location: Location) -> DataFrame:
    """Compute exact daily, 7-day and 28-day active customer counts for every date."""
    return customers.rolling_active_counts(StagedTables(spark, location).orders)


def customer_rfm_scores(
    spark: SparkSession, location: Location, as_of: date = YEAR_END_CLOSE.date()
) -> DataFrame:
    """Score each customer with orders from 1 to 5 on recency, frequency and monetary value."""
    return customers.rfm_scores(StagedTables(spark, location).orders, as_of)


def customer_favourites(spark: SparkSession, location: Location) -> DataFrame:
    """Return each customer's home store and most purchased product."""
    staged = StagedTables(spark, location)
    return customers.favourites(staged.customers, staged.orders, staged.items)


def customer_duplicate_clusters(spark: SparkSession, location: Location) -> DataFrame:
    """Cluster likely duplicate accounts, which would otherwise count as separate new customers."""
    staged = StagedTables(spark, location)
    return identity.duplicate_clusters(staged.customers, staged.orders)


def dim_people(spark: SparkSession, location: Location) -> DataFrame:
    """Compute orders, sales and new or returning status per person, merging duplicate accounts."""
    staged = StagedTables(spark, location)
    clusters = identity.duplicate_clusters(staged.customers, staged.orders)
    return identity.aggregate_by_cluster(clusters, staged.orders)


def approx_customer_reach(
    spark: SparkSession, location: Location, target: str | None = None
) -> DataFrame:
    """Write a customer sketch per store and month, and estimate all rollups from the sketches."""
    sketch_table = Table(spark, f"{target_or_scratch(spark, target)}/customer_reach")
    sketch_table.replace(
        sketches.build_reach_sketches(StagedTables(spark, location).orders)
    )
    return sketches.estimate_reach(sketch_table.read())


def approx_order_total_quantiles(spark: SparkSession, location: Location) -> DataFrame:
    """Estimate the median and upper percentiles of order value per store and month."""
    return sketches.order_total_quantiles(StagedTables(spark, location).orders)


def approx_heavy_keys(spark: SparkSession, location: Location) -> DataFrame:
    """Find the heavy-hitter product, order, customer and store keys that cause join skew."""
    return union_by_name(
        sketches.find_heavy_hitters(df, JOIN_KEYS[name]).select(
            lit(REPLICA[name].table).alias("table_name"), "*"
        )
        for name, df in Sources(spark, location).read_all(JOIN_KEYS).items()
    )


def approx_store_overlap(spark: SparkSession, location: Location) -> DataFrame:
    """Estimate the customer overlap between each pair of stores, to identify competing stores."""
    return sketches.estimate_store_overlap(StagedTables(spark, location).orders)


def sample_customer_slice(
    spark: SparkSession,
    location: Location,
    target: str | None = None,
    fraction: float = sampling.SAMPLE_FRACTION,
    seed: int = sampling.SAMPLE_SEED,
) -> DataFrame:
    """Write a deterministic sample of customers with their orders and items; return row counts."""
    output_dir = target_or_scratch(spark, target)
    sampling.write_customer_slice(Sources(spark, location), output_dir, fraction, seed)
    sample_tables = StagedTables(spark, output_dir)
    return sampling.count_rows_per_customer(
        sample_tables.customers, sample_tables.orders, sample_tables.items
    )
