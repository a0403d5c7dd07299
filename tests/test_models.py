"""Test the data models on a small dataset with hand-computed expected results."""

import pytest
from pyspark.sql.functions import col, lit

from tests.compare import assert_rows_equal
from tests.tables import january
from tillbook.functions.tags import PII, get_tagged_columns
from tillbook.models import items, jobs, marts
from tillbook.models.staging import StagedTables, stage_supplies
from tillbook.sources import Sources


def test_items_without_matching_product_or_order_are_preserved(spark, tiny_shop):
    enriched_df = jobs.int_order_items(spark, tiny_shop)
    assert enriched_df.count() == 12
    assert_rows_equal(
        enriched_df.filter(col("order_item_id").isin("i1", "i2", "i6", "i11", "i12")),
        [
            ("i1", "o1", "p1", 1000, 150, january(1), 1650),
            ("i2", "o1", "p2", 500, None, january(1), 1650),
            ("i6", "o3", "p9", None, None, january(3), 880),
            ("i11", "o9", "p1", 1000, 150, None, None),
            ("i12", None, None, None, None, None, None),
        ],
    )


@pytest.mark.parametrize(
    "job, costs",
    [
        (jobs.fct_orders, [150, 150, None, None, None, None, 300]),
        (jobs.fct_orders_by_sku, [180, 130, 50, None, 50, 50, 260]),
    ],
)
def test_order_cost_for_each_supply_join_key(spark, tiny_shop, job, costs):
    expected = [(f"o{i}", cost) for i, cost in enumerate(costs, start=1)]
    assert_rows_equal(job(spark, tiny_shop).select("order_id", "order_cost"), expected)


def test_lifetime_spend_counts_order_once_per_item(spark, tiny_shop):
    jobs.dim_customers(spark, tiny_shop)
    assert_rows_equal(
        spark.sql("SELECT * FROM dim_customers"),
        [
            ("c1", "Ada", 2, january(1), january(5), 2500, 4350, "returning"),
            ("c2", "Bo", 1, january(3), january(3), 750, 2640, "new"),
            ("c3", "Cy", None, None, None, None, None, "new"),
            ("c4", "Di", 1, january(4), january(4), None, 220, "new"),
            ("c5", "Eli", 2, january(6), january(7), 1000, 1100, "returning"),
        ],
    )


def test_order_grain_counts_each_order_once_even_with_equal_totals(spark, tiny_shop):
    spend_df = jobs.dim_customers_order_grain(spark, tiny_shop).select(
        "customer_id", "lifetime_spend"
    )
    assert_rows_equal(
        spend_df, [("c1", 2700), ("c2", 880), ("c3", None), ("c4", 220), ("c5", 1100)]
    )


def test_order_totals_match_aggregation_of_joined_items(spark, messy_shop):
    staged = StagedTables(spark, messy_shop)
    enriched_df = items.enrich_items(staged.items, staged.products, staged.supplies)
    expected_df = items.item_totals(items.with_order(enriched_df, staged.orders))
    assert_rows_equal(items.order_totals(enriched_df, staged.orders), expected_df)


def test_order_totals_avoid_join_explosion_when_both_sides_are_skewed(spark):
    skewed_df = spark.range(1_000_000).select(lit("o1").alias("order_id"))
    totals_df = items.order_totals(
        skewed_df.withColumn("product_price", lit(2)), skewed_df
    )
    assert_rows_equal(totals_df, [("o1", 10**12, 2 * 10**12)])


def test_updated_at_is_evaluated_per_query_without_as_of(spark, tiny_shop):
    jobs.stg_orders(spark, tiny_shop, as_of=None)
    [(first,)] = spark.sql("SELECT DISTINCT updated_at FROM stg_orders").collect()
    [(second,)] = spark.sql("SELECT DISTINCT updated_at FROM stg_orders").collect()
    assert first < second <= spark.sql("SELECT localtimestamp()").first()[0]


def test_pii_tag_propagates_to_dim_customers(spark, messy_shop, either_plan):
    assert get_tagged_columns(Sources(spark, messy_shop).read("customers"), PII) == [
        "name"
    ]
    assert get_tagged_columns(jobs.dim_customers(spark, messy_shop), PII) == [
        "customer_name"
    ]
    assert (
        "customer_name"
        in jobs.pii_tag_projection(spark, messy_shop, tag="other").columns
    )


def test_invalid_options_raise_value_error(spark, tiny_shop):
    staged = StagedTables(spark, tiny_shop)
    with pytest.raises(ValueError, match="product_key"):
        stage_supplies(staged.sources.read("supplies"), "name")
    with pytest.raises(ValueError, match="spend_grain"):
        marts.order_spend(staged.orders, items.item_totals(staged.items), "customer")
