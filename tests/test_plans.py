"""Regression tests for the physical plan properties that let the jobs scale."""

import re
from collections import Counter
from unittest.mock import patch

import pytest

from tests.compare import get_physical_plan
from tests.tables import order, write_tables
from tillbook.analytics import jobs as analytics
from tillbook.models import jobs as models
from tillbook.operators import skew
from tillbook.plans.jobs import run_all_models
from tillbook.quality import jobs as quality


@pytest.fixture
def only_the_catalogue_is_small(spark, sample_data):
    """Yield a dataset where products and supplies are broadcast but orders and customers are not."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "50k")
    yield sample_data / "sf0.1"
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def get_scans(df) -> list[tuple[str, str]]:
    """Return the table name and columns read for each scan in the physical plan."""
    matches = re.findall(
        r"(\w+)\.parquet\].*?ReadSchema: struct<(.*?)>",
        get_physical_plan(df),
        re.DOTALL,
    )
    return sorted(
        (table, " ".join(re.findall(r"(\w+):", fields))) for table, fields in matches
    )


def get_shuffle_keys(df) -> list[str]:
    matches = re.findall(
        r"Arguments: hashpartitioning\((.*), \d+\)", get_physical_plan(df)
    )
    return sorted(re.sub(r"#\d+L?", "", keys) for keys in matches)


def test_dim_customers_prunes_supplies_and_unused_columns(
    spark, only_the_catalogue_is_small
):
    dim_df = models.dim_customers(spark, only_the_catalogue_is_small)
    assert get_scans(dim_df) == [
        ("raw_customers", "id name"),
        ("raw_items", "order_id sku"),
        ("raw_orders", "id"),
        ("raw_orders", "id customer ordered_at order_total"),
        ("raw_products", "sku price"),
    ]
    assert get_shuffle_keys(dim_df) == [
        "customer_id",
        "customer_id",
        "order_id",
        "order_id",
    ]


def test_fct_orders_shuffles_orders_totals_and_costs_once_each(
    spark, only_the_catalogue_is_small
):
    fact_df = models.fct_orders(spark, only_the_catalogue_is_small)
    assert get_shuffle_keys(fact_df) == ["order_id", "order_id", "product_id"]


def test_view_filter_is_pushed_down_to_scans(spark, only_the_catalogue_is_small):
    models.fct_orders(spark, only_the_catalogue_is_small)
    plan = get_physical_plan(
        spark.sql("SELECT order_cost FROM fct_orders WHERE order_id = 'o1'")
    )
    assert plan.count("EqualTo(id,o1)") == 2 and "EqualTo(order_id,o1)" in plan


def test_hot_null_order_ids_add_one_scan_without_increasing_shuffle(
    spark, tmp_path, as_if_large
):
    ids = range(200)
    data_dir = write_tables(
        tmp_path,
        customers=[(f"c{i}", None) for i in ids],
        orders=[order(f"o{i}" if i % 3 else None) for i in ids],
        items=[("i", f"o{i}", f"p{i}") for i in ids],
    )
    dim_df = models.dim_customers(spark, data_dir)
    scan_counts = Counter(table for table, _ in get_scans(dim_df))
    assert (scan_counts["raw_items"], scan_counts["raw_orders"]) == (1, 3)
    assert get_shuffle_keys(dim_df).count("customer_id, order_id") == 1


@pytest.fixture
def hot_null_items(tmp_path, as_if_large):
    return write_tables(
        tmp_path,
        orders=[order(f"o{i}", f"c{i}") for i in range(200)],
        items=[("i", f"o{i}" if i % 3 else None, f"p{i}") for i in range(200)],
    )


def test_filter_is_pushed_down_to_items_with_hot_null_order_ids(spark, hot_null_items):
    enriched_df = models.int_order_items(spark, hot_null_items)
    assert "Union" in get_physical_plan(enriched_df)
    plan = get_physical_plan(enriched_df.filter("order_id = 'o1'"))
    pushed_filters = re.findall(r"raw_items\.parquet\]\n(.*)", plan)
    assert pushed_filters and all(
        "EqualTo(order_id,o1)" in filters for filters in pushed_filters
    )


def test_run_all_models_samples_each_table_and_key_once(spark, hot_null_items):
    with patch.object(skew, "_search", wraps=skew._search) as search_spy:
        run_all_models(spark, hot_null_items)
    sample_counts = Counter(call.args[1][0] for call in search_spy.call_args_list)
    assert sample_counts == {"order_id": 2, "product_id": 2, "customer_id": 1, "id": 1}


def test_freshness_check_reads_one_column(spark, tiny_shop):
    assert get_scans(quality.check_freshness(spark, tiny_shop)) == [
        ("raw_orders", "ordered_at")
    ]


def test_column_profile_scans_each_source_once(spark, tiny_shop):
    assert len(get_scans(quality.source_column_profile(spark, tiny_shop))) == 6


def test_order_sequence_uses_one_shuffle_without_skew(spark, tiny_shop):
    assert get_shuffle_keys(analytics.customer_order_sequence(spark, tiny_shop)) == [
        "customer_id"
    ]
