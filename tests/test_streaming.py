"""Test that streaming output is the same regardless of micro-batch boundaries and restarts."""

import os
import re
from datetime import date, timedelta

import pytest

from tests import tables
from tests.compare import assert_rows_equal, get_physical_plan
from tests.tables import append_source_file, january, order, write_tables
from tillbook.sources import Sources
from tillbook.storage.table import Table
from tillbook.streaming import jobs
from tillbook.streaming.counters import KeyChecks
from tillbook.streaming.customers import CustomerVisits

STREAMED_SOURCES = {
    jobs.stream_stage_orders: ["order_loads"],
    jobs.stream_upsert_orders: ["order_loads"],
    jobs.stream_enrich_items: ["items"],
    jobs.stream_match_items_orders: ["item_loads", "order_loads"],
    jobs.stream_store_hourly_sales: ["orders"],
    jobs.stream_customer_status: ["orders"],
    jobs.stream_customer_visits: ["orders"],
    jobs.stream_key_checks: ["orders"],
    jobs.stream_daily_close: ["order_loads"],
}


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


@pytest.mark.parametrize(
    "job, name",
    [
        (jobs.stream_stage_orders, "staged_orders"),
        (jobs.stream_upsert_orders, "current_orders"),
    ],
)
def test_null_key_record_is_quarantined_once(spark, tmp_path, target, job, name):
    for _ in range(2):
        append_source_file(
            tmp_path, "order_loads", [(5, 1, january(2), *order(None))] * 2
        )
        assert job(spark, tmp_path, target).isEmpty()
    quarantine_df = Table(spark, f"{target}/{name}/quarantine").read()
    assert_rows_equal(quarantine_df.select("load_seq", "reason"), [(5, "null_key")])


def test_state_recovers_from_crash_between_write_and_checkpoint(
    spark, tmp_path, target
):
    class CrashingKeyChecks(KeyChecks):
        def absorb(self, batch_df, epoch):
            super().absorb(batch_df, epoch)
            raise InterruptedError("stopped for the test")

    append_source_file(tmp_path, "orders", [order("o1"), order("o1"), order("o2")])
    with pytest.raises(Exception, match="stopped for the test"):
        CrashingKeyChecks(spark, target).run(Sources(spark, tmp_path).stream("orders"))
    append_source_file(tmp_path, "orders", [order("o2")])
    violations = jobs.stream_key_checks(spark, tmp_path, target)
    assert_rows_equal(violations, [("unique", "o1", 2), ("unique", "o2", 2)])


def test_running_stream_reports_violations_as_they_arrive(spark, tmp_path, target):
    append_source_file(tmp_path, "orders", [order("o1")])
    checks = KeyChecks(spark, target)
    query = checks.start(
        Sources(spark, tmp_path).stream("orders"), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert checks.output.read().isEmpty()
        append_source_file(tmp_path, "orders", [order("o1")])
        query.processAllAvailable()
        assert_rows_equal(checks.output.read(), [("unique", "o1", 2)])
        assert "rocksdb" in query.lastProgress.json
    finally:
        query.stop()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_micro_batch_without_violations_updates_state_but_skips_rewrite(
    spark, tmp_path, target
):
    append_source_file(tmp_path, "orders", [order("o1"), order("o1")])
    jobs.stream_key_checks(spark, tmp_path, target)
    table = KeyChecks(spark, target).output
    folders_before = table.live_folders()

    append_source_file(tmp_path, "orders", [order("o2")])
    jobs.stream_key_checks(spark, tmp_path, target)
    assert (table.live_folders(), table.progress) == (folders_before, 1)

    append_source_file(tmp_path, "orders", [order("o2")])
    violations = jobs.stream_key_checks(spark, tmp_path, target)
    assert_rows_equal(violations, [("unique", "o1", 2), ("unique", "o2", 2)])


def test_file_with_old_modification_time_is_ingested(spark, tmp_path, target):
    append_source_file(tmp_path, "orders", [order("o1")])
    jobs.stream_key_checks(spark, tmp_path, target)
    os.utime(append_source_file(tmp_path, "orders", [order("o1")]), (0, 0))
    assert_rows_equal(
        jobs.stream_key_checks(spark, tmp_path, target), [("unique", "o1", 2)]
    )


def test_late_order_merges_two_visits(spark, tmp_path, target, either_plan):
    start, midpoint, end = (
        january(1) + timedelta(minutes=minutes) for minutes in (10, 40, 70)
    )
    append_source_file(tmp_path, "orders", [order("a", at=start), order("c", at=end)])
    assert jobs.stream_customer_visits(spark, tmp_path, target).count() == 2
    append_source_file(tmp_path, "orders", [order("b", at=midpoint)])
    visits = jobs.stream_customer_visits(spark, tmp_path, target)
    assert_rows_equal(visits, [("c1", "s1", start, end, 3, 300)])


def test_micro_batch_skips_earlier_visit_partitions(
    spark, tmp_path, target, as_if_large
):
    march = january(5).replace(month=3)
    append_source_file(tmp_path, "orders", [order("a"), order("b", at=march)])
    jobs.stream_customer_visits(spark, tmp_path, target)
    visits = CustomerVisits(spark, target)
    january_folder, march_folder = visits.output.live_folders()

    batch_df = spark.read.parquet(
        str(append_source_file(tmp_path, "orders", [order("c", at=march)]))
    )
    plan = get_physical_plan(visits.within_reach(visits.transform(batch_df)))
    assert re.search(r"PartitionFilters: .*month#\d+ >= 2024-03-01", plan)
    jobs.stream_customer_visits(spark, tmp_path, target)
    assert {january_folder, march_folder} & set(visits.output.live_folders()) == {
        january_folder
    }


def test_unmatched_item_is_updated_when_its_order_arrives(
    spark, tmp_path, target, either_plan
):
    def run_match_job():
        result = jobs.stream_match_items_orders(spark, tmp_path, target)
        return result.select("item_load_seq", "order_load_seq")

    write_tables(tmp_path, item_loads=[(1, 1, january(2), "i1", "o1", "p1")])
    assert_rows_equal(run_match_job(), [(1, None)])
    load_times = [january(1), january(3), january(3) + timedelta(microseconds=1)]
    append_source_file(
        tmp_path,
        "order_loads",
        [(seq, 1, ts, *order("o1")) for seq, ts in enumerate(load_times)],
    )
    assert_rows_equal(run_match_job(), [(1, 0), (1, 1)])


def test_out_of_order_batch_updates_late_orders(spark, tmp_path, target):
    def ingest_and_get_late_orders(*records):
        append_source_file(tmp_path, "order_loads", records)
        jobs.stream_daily_close(spark, tmp_path, target)
        return (
            Table(spark, f"{target}/daily_close/late_orders").read().select("order_id")
        )

    assert_rows_equal(ingest_and_get_late_orders((3, 3, january(20), *order("o1"))), [])
    assert_rows_equal(
        ingest_and_get_late_orders((2, 2, january(15), *order("o2"))), [("o1",)]
    )
    assert_rows_equal(ingest_and_get_late_orders((1, 1, january(2), *order("o1"))), [])


def test_late_orders_do_not_change_closed_day_totals(spark, tmp_path, target):
    # 1 January closes on the 9th. The third batch is the first whose watermark has reached that date.
    expected = [(1, 100, 0, 0), (2, 200, 0, 0), (2, 200, 1, 100)]
    for batch_no, (day, totals) in enumerate(zip((2, 9, 10), expected), start=1):
        new_order = (10 * batch_no, batch_no, january(day), *order(f"o{batch_no}"))
        resent_order = (
            10 * batch_no + 1,
            batch_no,
            january(day),
            *order("o1", total=999),
        )
        append_source_file(tmp_path, "order_loads", [new_order, resent_order])
        daily_totals = jobs.stream_daily_close(spark, tmp_path, target)
        assert_rows_equal(daily_totals, [(date(2024, 1, 1), *totals)])
    late_orders = Table(spark, f"{target}/daily_close/late_orders").read()
    assert_rows_equal(late_orders.select("order_id"), [("o3",)])
