import re
from dataclasses import replace

import pytest
from pyspark.sql.functions import lit

from tests import tables
from tests.compare import assert_rows_equal, get_physical_plan
from tests.stops import Stopped, run_with_crashes, stop_after
from tests.tables import TINY_SHOP, append_source_file, order, write_tables
from tillbook.functions.tags import PII, get_tagged_columns
from tillbook.models.items import int_order_items
from tillbook.models.staging import stage_orders
from tillbook.plans import jobs
from tillbook.plans.project import KeyTest, Model, Project, changed
from tillbook.plans.shop import MART_KEYS, shop_models, with_stored_marts
from tillbook.quality.checks import ChecksFailed
from tillbook.storage.table import Table


@pytest.fixture
def shop(tmp_path):
    return write_tables(tmp_path / "sources", **TINY_SHOP)


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


def test_incremental_model_across_reruns_and_full_refresh(spark, shop, target):
    initial_rows = [(1, "something")]
    updated_rows = [(1, "something"), (2, "nothing")]
    for rebuild, expected in [
        (False, initial_rows),
        (False, updated_rows),
        (False, updated_rows),
        (True, initial_rows),
    ]:
        Project(spark, shop, shop_models(), target).run(
            "small_incremental", rebuild=rebuild
        )
        assert_rows_equal(spark.table("small_incremental"), expected)


def test_rerun_after_crash_completes_without_duplicates(spark, shop, target):
    with stop_after(1), pytest.raises(Stopped):
        jobs.run_all_models(spark, shop, target)
    row_counts = dict(
        jobs.run_models(spark, shop, target).select("model_name", "row_count").collect()
    )
    assert (
        len(row_counts),
        row_counts["small_incremental"],
        row_counts["fct_orders"],
    ) == (10, 2, 7)


def test_refreshed_views_reflect_source_changes_without_rerun(spark, shop, either_plan):
    project = Project(spark, shop, shop_models())
    project.run("dim_customers")
    query = "SELECT customer_type FROM dim_customers WHERE customer_id = 'c2'"
    assert_rows_equal(spark.sql(query), [("new",)])
    append_source_file(shop, "orders", [order("o8", "c2")])
    project.refresh()
    assert_rows_equal(spark.sql(query), [("returning",)])


def test_new_staging_column_propagates_to_fct_orders(spark, shop):
    def stage_orders_with_channel(raw_df):
        return stage_orders(raw_df).withColumn("channel", lit("till"))

    models = [
        (
            replace(model, build=stage_orders_with_channel)
            if model.name == "stg_orders"
            else model
        )
        for model in shop_models()
    ]
    Project(spark, shop, models).run("fct_orders")
    assert spark.table("fct_orders").columns[-3:] == [
        "updated_at",
        "channel",
        "order_cost",
    ]
    Project(spark, shop, shop_models()).run("fct_orders")
    assert "channel" not in spark.table("fct_orders").columns


def test_models_must_be_listed_in_dependency_order(spark, shop):
    with pytest.raises(ValueError, match="dim_customers must be listed after"):
        Project(spark, shop, shop_models()[::-1])


def test_quality_gate_preserves_previous_versions_of_skipped_models(spark, shop):
    assert {row.status for row in jobs.build_with_test_gate(spark, shop).collect()} == {
        "built"
    }

    append_source_file(shop, "customers", [("c1", "Ada again")])
    append_source_file(shop, "orders", [order("o8")])
    skipped_df = jobs.build_with_test_gate(spark, shop).filter("status = 'skipped'")
    expected_status = ("skipped", ["raw_customers"], None)
    assert_rows_equal(
        skipped_df,
        [("stg_customers", *expected_status), ("dim_customers", *expected_status)],
    )
    assert spark.table("fct_orders").count() == 8
    assert spark.table("dim_customers").count() == 5


def test_materialized_marts_resume_after_crash_and_are_overwritten_on_rerun(
    spark, shop, target
):
    mart_tables = [Table(spark, f"{target}/{name}") for name in MART_KEYS]
    totals_df, num_crashes = run_with_crashes(
        lambda: jobs.materialize_marts(spark, shop, target)
    )
    assert num_crashes == 2 and [table.version for table in mart_tables] == [1, 1, 1]
    assert_rows_equal(
        totals_df.filter("model_name = 'dim_customers'"),
        [("dim_customers", None, 5, 8310)],
    )
    assert get_tagged_columns(mart_tables[2].read(), PII) == ["customer_name"]

    append_source_file(shop, "orders", [order("o8")])
    with stop_after(1), pytest.raises(Stopped):
        jobs.materialize_marts(spark, shop, target)
    assert mart_tables[1].read().count() == 7
    jobs.materialize_marts(spark, shop, target)
    assert mart_tables[1].read().count() == 8 and [
        table.version for table in mart_tables
    ] == [2, 2, 2]


def test_registered_marts_can_be_queried_from_another_session(spark, shop, target):
    spark.sql("CREATE DATABASE marts")
    other_session = spark.newSession()
    for expected_count in (7, 8):
        jobs.materialize_marts(spark, shop, target, namespace="marts")
        assert other_session.table("marts.fct_orders").count() == expected_count
        append_source_file(shop, "orders", [order("o8")])
    assert_rows_equal(
        other_session.table("marts.dim_customers"), spark.table("dim_customers")
    )
    january_df = other_session.sql(
        "SELECT * FROM marts.fct_orders WHERE month = '2024-01-01'"
    )
    assert re.search(
        r"PartitionFilters: .*month#\d+ = 2024-01-01", get_physical_plan(january_df)
    )


def test_full_run_after_partial_run_overwrites_all_tables(spark, shop, target):
    Project(spark, shop, with_stored_marts(shop_models()), target).run(
        "int_order_items"
    )
    append_source_file(shop, "items", [("i13", "o1", "p1")])
    jobs.materialize_marts(spark, shop, target)
    assert Table(spark, f"{target}/int_order_items").read().count() == 13


def test_run_with_new_table_model_overwrites_existing_tables(spark, shop, target):
    jobs.materialize_marts(spark, shop, target)
    append_source_file(shop, "orders", [order("o8")])
    copy_model = Model(
        "fact_copy", lambda df: df, inputs=["fct_orders"], materialization="table"
    )
    Project(spark, shop, [*with_stored_marts(shop_models()), copy_model], target).run()
    assert Table(spark, f"{target}/fct_orders").read().count() == 8


def with_one_item_twice(*staged):
    enriched_df = int_order_items(*staged)
    return enriched_df.union(enriched_df.filter("order_item_id = 'i3'"))


@pytest.mark.parametrize("form", [list, with_stored_marts])
def test_upstream_model_change_propagates_to_both_marts(spark, shop, form):
    models = changed(shop_models(), "int_order_items", build=with_one_item_twice)
    Project(spark, shop, form(models)).run(*MART_KEYS)
    assert spark.table("fct_orders").filter("order_id = 'o2'").first().order_cost == 300
    customer = spark.table("dim_customers").filter("customer_id = 'c1'").first()
    assert (customer.lifetime_spend_pretax, customer.lifetime_spend) == (3500, 5400)


def test_change_impact_reports_diffs_without_modifying_published_models(spark, shop):
    assert_rows_equal(
        jobs.model_change_impact(spark, shop, replacement=with_one_item_twice),
        [
            ("fct_orders", "o2", "order_cost", 150, 300),
            ("dim_customers", "c1", "lifetime_spend_pretax", 2500, 3500),
            ("dim_customers", "c1", "lifetime_spend", 4350, 5400),
        ],
    )
    assert spark.table("int_order_items").count() == 12


@pytest.mark.parametrize("severity, fact_rows", [("warn", 8), ("error", 7)])
def test_failed_key_test_warns_or_blocks_downstream_models(
    spark, shop, severity, fact_rows
):
    key_test = KeyTest("order_id", "unique", severity)
    project = Project(
        spark, shop, changed(shop_models(), "stg_orders", tests=[key_test])
    )
    assert project.run(*MART_KEYS).failed == []
    append_source_file(shop, "orders", [order("o1")])
    report = project.run(*MART_KEYS)
    assert report.failed == [("stg_orders", key_test)]
    assert ("dim_customers" in report.skipped) == (severity == "error")
    assert (spark.table("stg_orders").count(), spark.table("fct_orders").count()) == (
        8,
        fact_rows,
    )


def test_quality_gate_raises_in_strict_mode(spark, shop):
    append_source_file(shop, "items", [("i1", "o1", "p1")])
    with pytest.raises(ChecksFailed, match="int_order_items"):
        jobs.model_test_gate(spark, shop, severity="error", strict=True)


def test_deployed_views_match_models_and_reflect_source_changes(spark, tmp_path):
    data_dir = write_tables(tmp_path, **tables.messy_shop())
    other_session = spark.newSession()
    for _ in range(2):
        jobs.run_models(spark, data_dir, namespace="deployed")
    views = [view.name for view in other_session.catalog.listTables("deployed")]
    assert len(views) == 9
    for view in views:
        deployed_df = other_session.table(f"deployed.{view}")
        model_df = spark.table(view)
        assert deployed_df.dtypes == model_df.dtypes
        assert_rows_equal(deployed_df.drop("updated_at"), model_df.drop("updated_at"))
    append_source_file(data_dir, "orders", [order("appended")])
    assert (
        other_session.table("deployed.fct_orders")
        .filter("order_id = 'appended'")
        .count()
        == 1
    )
