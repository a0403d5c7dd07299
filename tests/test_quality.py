from datetime import datetime, timedelta

import pytest

from tests.compare import assert_rows_equal
from tests.tables import TINY_SHOP, create_df, january, order, write_tables
from tillbook.models.jobs import int_order_items
from tillbook.quality import jobs
from tillbook.quality.checks import Check, ChecksFailed, check_sources, unique
from tillbook.quality.profile import profile_columns, filled_rows
from tillbook.sources import Sources
from tillbook.storage.table import Table


def test_clean_sources_pass(spark, tiny_shop):
    assert check_sources(Sources(spark, tiny_shop)).passed


def test_failed_checks_are_reported(spark, tmp_path, caplog):
    data_dir = write_tables(
        tmp_path, customers=[(None, "Ada")] * 2, orders=[order("o1")] * 3
    )
    result = check_sources(Sources(spark, data_dir))
    assert result.failed == (
        Check("raw_customers", "id", "not_null"),
        Check("raw_orders", "id", "unique"),
    )
    assert sorted(
        row.failures for row in jobs.check_report(spark, data_dir).collect()
    ) == [0, 0, 1, 2]
    assert "unique(raw_orders.id)" in caplog.text
    with pytest.raises(ChecksFailed, match="not_null"):
        jobs.check_report(spark, data_dir, strict=True)


def test_unique_check_detects_duplicate_order_item(spark, tiny_shop):
    enriched_df = int_order_items(spark, tiny_shop)
    with_duplicate_df = enriched_df.unionByName(
        enriched_df.filter("order_item_id = 'i1'")
    )
    assert_rows_equal(unique(with_duplicate_df, "order_item_id"), [("i1", 2)])


def test_freshness_status_changes_only_when_threshold_is_exceeded(spark, tiny_shop):
    status_by_age = {
        -1.5: "pass",
        604_800: "pass",
        604_800.5: "warn",
        1_209_600: "warn",
        1_209_601: "error",
    }
    age_by_check_time = {
        january(8) + timedelta(seconds=age): age for age in status_by_age
    }
    expected = [
        (ts, january(8), int(age), status_by_age[age])
        for ts, age in age_by_check_time.items()
    ]
    assert_rows_equal(
        jobs.check_freshness(spark, tiny_shop, clocks=list(age_by_check_time)), expected
    )


def test_freshness_accepts_custom_source_column_and_thresholds(spark, tiny_shop):
    thresholds = timedelta(hours=1), timedelta(hours=3)
    check_times = [datetime(2024, 1, 1, 2)]
    report_df = jobs.check_freshness(
        spark, tiny_shop, "stores", "opened_at", *thresholds, check_times, True
    )
    assert_rows_equal(report_df.select("age_seconds", "status"), [(7200, "warn")])
    with pytest.raises(ChecksFailed, match="'orders'"):
        jobs.check_freshness(spark, tiny_shop, clocks=[None], strict=True)


def test_profiles_use_sql_semantics_for_nan_and_negative_zero(spark):
    values = [float("nan"), float("nan"), 0.0, -0.0, 0.0, None]
    df = create_df(
        spark, [(value, None) for value in values], "rate double, blank string"
    )
    assert_rows_equal(
        profile_columns(df), [("rate", 6, 1, 2, 3), ("blank", 6, 6, 0, 0)]
    )
    assert_rows_equal(filled_rows(df), [("rate", 1, 5), ("blank", 2, 0)])


def test_validation_accepts_or_quarantines_every_source_row(
    spark, messy_shop, tmp_path
):
    jobs.dim_customers_validated(spark, messy_shop, str(tmp_path))
    for name, source_df in (
        Sources(spark, messy_shop).read_all(["customers", "orders"]).items()
    ):
        accepted_df = Table(spark, f"{tmp_path}/accepted_{name}").read()
        quarantined_df = Table(spark, f"{tmp_path}/quarantined_{name}").read()
        assert_rows_equal(
            accepted_df.unionByName(quarantined_df.drop("reason")), source_df
        )
    assert unique(spark.table("dim_customers_validated"), "customer_id").isEmpty()


def test_duplicate_charge_detection_compares_consecutive_charges(spark, tmp_path):
    offset_seconds = {"a": 0, "b": 0, "c": 60, "d": 120.000001}
    charges = [
        order(order_id, at=january(9) + timedelta(seconds=s))
        for order_id, s in offset_seconds.items()
    ]
    data_dir = write_tables(tmp_path, orders=[*TINY_SHOP["orders"], *charges, *charges])
    suspects_df = jobs.duplicate_charge_suspects(spark, data_dir).select(
        "order_id", "previous_order_id"
    )
    assert_rows_equal(suspects_df, [("b", "a"), ("c", "b")])
