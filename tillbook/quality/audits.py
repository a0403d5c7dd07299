"""Data quality audits of the staged tables, for errors that the key checks cannot detect."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    replace,
    upper,
    when,
)

from tillbook.functions.dates import month_start
from tillbook.functions.measures import all_of, all_not_null, coalesce_zero
from tillbook.models.items import product_supply_cost
from tillbook.operators.joins import lookup
from tillbook.operators.sequences import sequence_first_occurrences
from tillbook.operators.skew import materialize_if_large
from tillbook.quality.checks import find_orphan_keys, unique

TAX_TOLERANCE_CENTS = 1
DOUBLE_CHARGE_WINDOW = timedelta(seconds=60)


def list_prices(products: DataFrame) -> DataFrame:
    """Return the maximum price per SKU, so that joining to the catalog never duplicates an item."""
    return products.groupBy("product_id").agg(
        F.max("product_price").alias("product_price")
    )


def deduplicate_stores(stores: DataFrame) -> DataFrame:
    """Return one row per store with its maximum tax ``rate`` in [0, 1] and earliest opening time."""
    valid_rate = when(col("tax_rate").between(0, 1), col("tax_rate"))
    return stores.groupBy("store_id").agg(
        F.max(valid_rate).alias("rate"), F.min("opened_at").alias("opened_at")
    )


def find_duplicate_items(
    items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the item IDs that are duplicated after enrichment, and which table causes it.

    The full join is never computed: its fan-out is derived from the few duplicate keys.
    """
    items_with_counts = items.filter(all_not_null("order_item_id"))
    for parent_df, key in ((orders, "order_id"), (products, "product_id")):
        duplicates = materialize_if_large(unique(parent_df, key)).withColumnRenamed(
            "row_count", f"{key}_rows"
        )
        items_with_counts = lookup(items_with_counts, duplicates, key)
    fan_out = coalesce("order_id_rows", lit(1)) * coalesce("product_id_rows", lit(1))
    return (
        items_with_counts.groupBy("order_item_id")
        .agg(
            F.sum(fan_out).alias("row_count"),
            count("*").alias("source_rows"),
            bool_or(all_not_null("order_id_rows")).alias("repeated_order"),
            bool_or(all_not_null("product_id_rows")).alias("repeated_product"),
        )
        .filter(col("row_count") > 1)
    )


def find_amount_mismatches(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Return order rows whose amounts cannot be reconciled with their items or with each other."""
    item_totals = (
        lookup(items, list_prices(products), "product_id")
        .groupBy("order_id")
        .agg(
            count("*").alias("item_count"),
            count_if(col("product_price").isNull()).alias("unpriced_items"),
            F.sum("product_price").alias("list_amount"),
        )
    )
    reconciliation = lookup(orders, item_totals, "order_id").select(
        "order_id",
        coalesce_zero("item_count").alias("item_count"),
        coalesce_zero("unpriced_items").alias("unpriced_items"),
        "list_amount",
        (col("subtotal") - col("list_amount")).alias("subtotal_gap"),
        (col("order_total") - col("subtotal") - col("tax_paid")).alias("total_gap"),
    )
    mismatch_columns = ("subtotal_gap", "total_gap", "unpriced_items")
    return reconciliation.filter(
        ~all_of(col(name).eqNullSafe(0) for name in mismatch_columns)
    )


def tax_audit(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Compare the tax collected with the tax expected at the store's rate, per store and month."""
    is_checkable = all_not_null("subtotal", "tax_paid", "rate")
    difference = F.abs(col("tax_paid") - col("subtotal") * col("rate"))
    return (
        lookup(orders, deduplicate_stores(stores), "store_id")
        .groupBy("store_id", month_start("ordered_at").alias("order_month"))
        .agg(
            count("*").alias("order_rows"),
            count_if(is_checkable).alias("checked_rows"),
            F.sum(when(is_checkable, col("tax_paid"))).alias("tax_collected"),
            (F.sum(when(is_checkable, col("subtotal"))) * F.max("rate")).alias(
                "tax_expected"
            ),
            count_if(difference > TAX_TOLERANCE_CENTS).alias("mismatched_rows"),
            count_if(col("ordered_at") < col("opened_at")).alias("rows_before_opening"),
        )
    )


def find_uncounted_supply_costs(
    supplies: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the cost per product that is missed when supplies are joined on ID instead of SKU.

    ``supplies`` must be staged with the default key.
    """
    units_sold = (
        items.select("product_id", lit(1).alias("sold"))
        .unionByName(products.select("product_id", lit(0).alias("sold")))
        .filter(all_not_null("product_id"))
        .groupBy("product_id")
        .agg(F.sum("sold").alias("units_sold"))
    )
    cost_by_id = product_supply_cost(supplies)
    cost_by_sku = product_supply_cost(supplies.withColumn("product_id", col("sku")))
    unit_cost_diff = coalesce_zero("cost_by_sku") - coalesce_zero("cost_by_id")
    return (
        units_sold.join(
            cost_by_id.withColumnRenamed("supply_cost", "cost_by_id"),
            "product_id",
            "left",
        )
        .join(
            cost_by_sku.withColumnRenamed("supply_cost", "cost_by_sku"),
            "product_id",
            "left",
        )
        .withColumn("cost_gap", col("units_sold") * unit_cost_diff)
    )


def suggest_sku_corrections(items: DataFrame, products: DataFrame) -> DataFrame:
    """Return each sold SKU that is missing from the catalog, with a suggested correction.

    A suggestion is made only when exactly one catalog SKU matches, ignoring case and spaces.
    """
    normalized_sku = upper(replace(col("product_id"), lit(" "))).alias("code")
    suggestions = (
        products.groupBy(normalized_sku)
        .agg(
            F.min("product_id").alias("suggested_id"),
            F.max("product_price").alias("price"),
            count_distinct("product_id").alias("spellings"),
        )
        .filter(col("spellings") == 1)
    )
    orphan_skus = find_orphan_keys(items, "product_id", products, "product_id").select(
        "*", normalized_sku
    )
    return orphan_skus.join(suggestions, "code", "left").select(
        "product_id",
        col("row_count").alias("item_rows"),
        "suggested_id",
        (col("row_count") * col("price")).alias("recoverable_revenue"),
    )


def find_double_charges(
    orders: DataFrame, within: timedelta = DOUBLE_CHARGE_WINDOW
) -> DataFrame:
    """Return orders placed at most ``within`` after one with the same customer, store and total."""
    match_keys = ["customer_id", "store_id", "order_total"]
    paid_orders = orders.filter(
        all_not_null("order_id", "ordered_at", *match_keys) & (col("order_total") > 0)
    )
    return (
        sequence_first_occurrences(paid_orders, match_keys, "order_id", "ordered_at")
        .filter(col("ordered_at") - col("previous.ordered_at") <= within)
        .select(
            "order_id",
            *match_keys,
            "ordered_at",
            col("previous.order_id").alias("previous_order_id"),
        )
    )
