"""Verify that incremental and crash-recovered loads match a single uninterrupted run."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from tests.compare import assert_matches_sql, assert_rows_equal, get_physical_plan
from tests.stops import Stopped, run_with_crashes, stop_after
from tests.tables import (
    TINY_SHOP,
    append_source_file,
    create_df,
    january,
    order,
    write_tables,
)
from tillbook.incremental import jobs
from tillbook.incremental.model import run_incremental
from tillbook.models.staging import StagedTables
from tillbook.operators.skew import fits_broadcast
from tillbook.quality.checks import ChecksFailed
from tillbook.settings import SMALL_INPUT_BYTES
from tillbook.sources import Files, Sources
from tillbook.sources.schemas import CHANGE_LOGS, DELIVERY_LOGS
from tillbook.statements import read_job_statement
from tillbook.storage.table import ColumnMismatch, Table

LOADED_AT = january(20)
TEXTS = [
    (1, 1, LOADED_AT, 7, "first"),
    (2, 1, LOADED_AT, None, "keyless"),
    (2, 1, LOADED_AT, None, "keyless"),
    (4, 2, LOADED_AT, 7, None),
    (3, 2, LOADED_AT, 7, "superseded"),
    (0, 3, LOADED_AT, 8, ""),
]


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


@pytest.fixture
def passes(monkeypatch) -> Counter:
    """Count, per source table, the Parquet writes whose query plan scans that table."""
    scan_counts = Counter()
    original_write = DataFrameWriter.parquet

    def count_and_write(writer, *args, **options):
        scan_counts.update({Path(file).parent.stem for file in writer._df.inputFiles()})
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", count_and_write)
    return scan_counts


def merge_into_two_batches(tables: dict) -> dict:
    """Return the delivery and change logs with their batches merged into two."""
    logs = DELIVERY_LOGS | CHANGE_LOGS
    return {
        log: [(row[0], int(row[1] > 2), *row[2:]) for row in tables[log]]
        for log in logs
    }


def test_load_recovers_from_crash_after_every_batch(spark, messy_shop, target):
    job = jobs.incremental_upsert_orders
    result_df, crash_count = run_with_crashes(
        lambda: job(spark, messy_shop, target), commits_per_run=2
    )
    assert crash_count == 4
    assert_matches_sql(result_df, read_job_statement(job), messy_shop)
    assert_rows_equal(job(spark, messy_shop, at_once=True), result_df)


def test_late_arriving_items_update_order_cost(spark, tmp_path, target):
    def load_and_get_order_cost():
        fact_df = jobs.incremental_fct_orders(spark, source_dir, target)
        return fact_df.filter("order_id = 'o8'").first().order_cost

    source_dir = write_tables(
        tmp_path, **TINY_SHOP, order_loads=[(1, 1, LOADED_AT, *order("o8"))]
    )
    assert load_and_get_order_cost() is None
    append_source_file(source_dir, "item_loads", [(1, 1, LOADED_AT, "i13", "o8", "p1")])
    assert load_and_get_order_cost() == 150


def test_late_arriving_older_version_is_inserted_into_history(spark, tmp_path, target):
    def make_version(batch_no: int, total: int) -> tuple:
        return (batch_no, batch_no, january(batch_no), *order("o1", total=total))

    source_dir = write_tables(
        tmp_path, order_loads=[make_version(1, 100), make_version(3, 100)]
    )
    load_jobs = [
        jobs.incremental_upsert_orders,
        jobs.order_version_history,
        jobs.restate_monthly_sales,
    ]
    for job in load_jobs:
        job(spark, source_dir, target)
    append_source_file(
        source_dir,
        "order_loads",
        [make_version(2, 70), (0, 1, LOADED_AT, *order("o2", total=5))],
    )
    current_df, history_df, sales_df = (
        job(spark, source_dir, target) for job in load_jobs
    )
    assert_rows_equal(current_df.select("order_total", "batch_no"), [(100, 3), (5, 1)])
    versions_df = history_df.filter("order_id = 'o1'").select(
        "version_no", "order_total", "valid_to"
    )
    assert_rows_equal(
        versions_df, [(1, 100, january(2)), (2, 70, january(3)), (3, 100, None)]
    )
    assert_rows_equal(sales_df.select("sales_after"), [(105,)])


def test_only_affected_orders_are_recomputed(spark, tmp_path, target):
    source_dir = write_tables(tmp_path, **TINY_SHOP)
    fact_table = Table(spark, f"{target}/fct_orders")
    jobs.incremental_fct_orders(spark, source_dir, target)
    initial_df = fact_table.read()
    append_source_file(source_dir, "item_loads", [(1, 1, LOADED_AT, "i3", "o5", "p1")])
    append_source_file(
        source_dir, "order_loads", [(1, 1, LOADED_AT, *order("o4", "c3"))]
    )
    jobs.incremental_fct_orders(spark, source_dir, target)
    updated_df = (
        fact_table.read().exceptAll(initial_df).select("order_id", "order_cost")
    )
    assert_rows_equal(updated_df, [("o2", None), ("o5", 150), ("o4", None)])
    dim_df = jobs.incremental_dim_customers(spark, source_dir, target)
    counts_df = dim_df.select("customer_id", "count_lifetime_orders")
    assert_rows_equal(
        counts_df, [("c1", 2), ("c2", 1), ("c3", 1), ("c4", None), ("c5", 2)]
    )


def test_deleted_customer_is_purged_from_files_and_not_reinserted(
    spark, tmp_path, target
):
    source_dir = write_tables(
        tmp_path,
        **TINY_SHOP | {"orders": [order("o1"), order(None), order("o3", "c2")]},
        delete_loads=[
            (1, 1, LOADED_AT, "customers", "c1"),
            (2, 1, LOADED_AT, "Orders", "o3"),
        ],
        customer_loads=[(1, 2, LOADED_AT, "c1", "Ada")],
    )
    marts_df = jobs.incremental_deletes(spark, source_dir, target)
    orders_df = marts_df.filter("model_name = 'fct_orders'").select(
        "order_id", "customer_id"
    )
    assert_rows_equal(orders_df, [("o1", None), (None, None), ("o3", "c2")])
    files = Path(target).rglob("*.parquet")
    file_contents = str([pq.ParquetFile(file).read().to_pylist() for file in files])
    assert "'Bo'" in file_contents and "'Ada'" not in file_contents
    quarantine_df = Table(
        spark, f"{target}/erasable/sources/deletions_quarantine"
    ).read()
    assert_rows_equal(quarantine_df.select("id", "reason"), [("o3", "unknown_source")])


def test_item_uses_price_as_of_order_time(spark, tmp_path):
    order_times = {
        "before": january(9),
        "at": january(10),
        "withdrawn": january(20),
        "undated": None,
    }
    price_changes = [
        (1, january(10), 1100),
        (2, january(10), 1200),
        (3, january(15), None),
    ]
    price_changes.append((4, january(1).replace(year=2026), 1300))
    source_dir = write_tables(
        tmp_path,
        products=TINY_SHOP["products"],
        orders=[
            order(order_id, at=ordered_at)
            for order_id, ordered_at in order_times.items()
        ],
        items=[(order_id, order_id, "p1") for order_id in order_times],
        product_loads=[
            (n, 1, loaded_at, "p1", None, None, price, None)
            for n, loaded_at, price in price_changes
        ],
    )
    prices_df = jobs.item_prices_at_sale(spark, source_dir)[
        "order_id", "price_at_sale", "current_price"
    ]
    assert_rows_equal(
        prices_df,
        [(*sale, 1300) for sale in zip(order_times, [1000, 1200, None, None])],
    )


def test_crashed_load_keeps_last_committed_batch_and_quarantines_once(
    spark, tmp_path, target
):
    source_dir = write_tables(tmp_path, text_loads=TEXTS)
    with stop_after(2), pytest.raises(Stopped):
        jobs.incremental_keyed_load(spark, source_dir, target)
    table = Table(spark, f"{target}/texts")
    assert_rows_equal(table.read().select("id", "text", "batch_no"), [(7, "first", 1)])

    assert_rows_equal(
        jobs.incremental_keyed_load(spark, source_dir, target),
        [(7, None, 2), (8, "", 3)],
    )
    assert table.version == 3
    assert_rows_equal(
        Table(spark, f"{target}/texts_quarantine").read(), [(*TEXTS[1], "null_key")]
    )


def test_rejects_load_with_new_column(spark, tmp_path, target):
    source_dir = write_tables(tmp_path, text_loads=TEXTS)
    initial_df = jobs.incremental_keyed_load(spark, source_dir, target)
    log_df = Sources(spark, source_dir).read("text_loads")
    extra_column_df = log_df.selectExpr(
        "* EXCEPT (batch_no)", "4 AS batch_no", "'en' AS language"
    )
    extra_column_df.write.parquet(f"{tmp_path}/wider")
    with pytest.raises(ColumnMismatch, match="language"):
        jobs.incremental_keyed_load(
            spark, {"text_loads": Files(f"{tmp_path}/wider")}, target
        )
    assert_rows_equal(
        Table(spark, f"{target}/texts").read().drop("load_seq"), initial_df
    )


@pytest.mark.parametrize("batch", [[(2, "a"), (2, "b")], [(None, "a")]])
def test_rejects_model_batch_with_duplicate_or_null_keys(spark, target, batch):
    table = Table(spark, target, ["id"])
    ddl = "id int, text string"
    run_incremental(table, lambda existing_df: create_df(spark, [(1, "kept")], ddl))
    with pytest.raises(ChecksFailed):
        run_incremental(table, lambda existing_df: create_df(spark, batch, ddl))
    run_incremental(
        table,
        lambda existing_df: existing_df.selectExpr(
            "max(id) + 1 AS id", "'next' AS text"
        ),
    )
    assert_rows_equal(table.read(), [(1, "kept"), (2, "next")])


def test_backfill_rewrites_affected_months_and_drops_empty_groups(
    spark, tmp_path, target
):
    jan, feb, mar = (january(1).replace(month=month) for month in (1, 2, 3))
    source_dir = write_tables(
        tmp_path,
        orders=[order("stays", at=jan), order("moves", at=feb)],
        order_loads=[(1, 1, LOADED_AT, *order("moves", at=mar, total=70))],
    )
    jobs.restate_monthly_sales(spark, source_dir, target)
    table = Table(spark, f"{target}/monthly_sales")
    assert_rows_equal(
        table.read(), [("s1", jan.date(), 1, 100), ("s1", mar.date(), 1, 70)]
    )
    assert ["write=00000001" in folder for folder in table.live_folders()] == [
        True,
        False,
    ]


def test_product_and_supply_changes_update_only_affected_rows(spark, tmp_path, target):
    source_dir = write_tables(
        tmp_path,
        customers=[("c1", "Ada")],
        orders=[order(f"o{n}") for n in (1, 2, 3)],
        items=[(f"i{n}", f"o{n}", f"p{n}") for n in (1, 2, 3)],
        products=[(f"p{n}", "tea", None, 10, None) for n in (1, 2, 3, 3)],
        supplies=[(f"p{n}", "leaves", 4, False, f"p{n}") for n in (1, 2, 3)],
    )
    jobs.incremental_price_changes(spark, source_dir, target)
    fact_table = Table(spark, f"{target}/repriced/fct_orders")
    initial_df = fact_table.read()
    renamed_products = [
        (n, 1, LOADED_AT, f"p{n}", "chai", None, 10, None) for n in (1, 3)
    ]
    append_source_file(source_dir, "product_loads", renamed_products)
    append_source_file(
        source_dir, "supply_loads", [(1, 2, LOADED_AT, "p2", "leaves", 5, False, "p2")]
    )
    jobs.incremental_price_changes(spark, source_dir, target)
    assert_rows_equal(
        fact_table.read().exceptAll(initial_df)["order_id", "order_cost"],
        [("o2", 5), ("o3", 4)],
    )
    dim_table = Table(spark, f"{target}/repriced/dim_customers")
    assert (
        dim_table.version == 2 and dim_table.read().first().lifetime_spend_pretax == 30
    )


def test_repricing_shares_source_scans_between_marts(spark, tmp_path, target, passes):
    order_items = [
        ("o1", "p1"),
        ("o2", "p2"),
        ("o3", "p1"),
        ("o3", "p2"),
        ("o3", None),
        (None, "p1"),
    ]
    source_dir = write_tables(
        tmp_path,
        customers=[("c1", "Ada"), ("c1", None), (None, "Bo")],
        orders=[order("o1"), order("o2"), order("o3"), order("o3", None), order(None)],
        items=[(None, *item) for item in order_items],
        products=[(sku, "tea", None, 10, None) for sku in ("p1", "p2", None)],
        supplies=[(sku, "leaves", 4, False, sku) for sku in ("p1", "p2", None)],
    )
    jobs.incremental_price_changes(spark, source_dir, target)
    assert passes["raw_items"] == 1

    fact_table = Table(spark, f"{target}/repriced/fct_orders")
    initial_df = fact_table.read()
    append_source_file(
        source_dir, "product_loads", [(1, 1, LOADED_AT, "p1", "tea", None, None, None)]
    )
    append_source_file(
        source_dir, "supply_loads", [(1, 1, LOADED_AT, "p2", "leaves", 5, False, "p2")]
    )
    passes.clear()
    result_df = jobs.incremental_price_changes(spark, source_dir, target)
    assert (passes["raw_items"], passes["raw_orders"]) == (2, 1)
    assert_matches_sql(
        result_df, read_job_statement(jobs.incremental_price_changes), source_dir
    )
    assert_rows_equal(
        fact_table.read().exceptAll(initial_df).select("order_id"),
        [("o2",), ("o3",), ("o3",)],
    )


def test_single_batch_applies_order_updates_price_changes_and_deletes(
    spark, tmp_path, target
):
    source_dir = write_tables(
        tmp_path,
        customers=[("c1", "Ada"), ("c2", "Bo"), ("c3", "Cy"), ("c4", "Di")],
        orders=[order("o1"), order("o2", "c2"), order(None, "c4")],
        items=[("i1", "o1", "p1"), ("i2", "o2", "p2")],
        products=[(sku, "tea", None, 10, None) for sku in ("p1", "p2")],
        order_loads=[(1, 1, LOADED_AT, *order("o2", "c3"))],
        product_loads=[(1, 1, LOADED_AT, "p1", "tea", None, 12, None)],
        delete_loads=[(1, 1, LOADED_AT, "customers", "c4")],
    )
    tracked_sources = ["customers", "orders", "items", "products"]
    marts = jobs.MaintainedMarts(
        StagedTables(spark, source_dir), target, tracked_sources, deletions=True
    ).catch_up()
    order_customers_df = marts.fact.read()["order_id", "customer_id"]
    assert_rows_equal(order_customers_df, [("o1", "c1"), ("o2", "c3"), (None, None)])
    spend_df = marts.dimension.read()["customer_id", "lifetime_spend_pretax"]
    assert_rows_equal(spend_df, [("c1", 12), ("c2", None), ("c3", 10)])


def test_all_batches_share_one_replica_lookup(spark, tmp_path, target, passes):
    dirty_orders = [order("o2", "c3"), order("o3", None), order(None)]
    dirty_items = [("i3", "o4", "p2"), (None, "o5", "p1")]
    overrides = {
        "orders": TINY_SHOP["orders"] + dirty_orders,
        "items": TINY_SHOP["items"] + dirty_items,
    }
    item_updates = [
        (1, "i3", "o5"),
        (2, "i3", "o3"),
        (3, "i3", None),
        (3, "i12", "o1"),
        (2, None, "o6"),
    ]
    source_dir = write_tables(
        tmp_path,
        **TINY_SHOP | overrides,
        item_loads=[
            (n, batch_no, LOADED_AT, *update, "p1")
            for n, (batch_no, *update) in enumerate(item_updates)
        ],
        order_loads=[
            (1, 2, LOADED_AT, *order("o7", "c2")),
            (2, 3, LOADED_AT, *order(None)),
        ],
    )
    dim_df = jobs.incremental_dim_customers(spark, source_dir, target)
    assert (passes["raw_items"], passes["raw_orders"]) == (3, 2)
    assert_matches_sql(
        dim_df, read_job_statement(jobs.incremental_dim_customers), source_dir
    )

    # This item's previous order is recorded only in the stored load, not in the replica.
    append_source_file(
        source_dir,
        "item_loads",
        [(n, n, LOADED_AT, "i12", f"o{n}", "p1") for n in (6, 7)],
    )
    dim_df = jobs.incremental_dim_customers(spark, source_dir, target)
    assert_matches_sql(
        dim_df, read_job_statement(jobs.incremental_dim_customers), source_dir
    )


def test_large_mart_temporarily_lowers_broadcast_threshold(
    spark, tmp_path, target, monkeypatch
):
    session = spark.newSession()
    session.conf.set(SMALL_INPUT_BYTES.key, 0)
    one_mb_df = session.range(125_000)
    would_broadcast = []

    def record_and_crash(*_):
        would_broadcast.append(fits_broadcast(one_mb_df))
        raise Stopped()

    monkeypatch.setattr(jobs.MaintainedMarts, "_apply", record_and_crash)
    source_dir = write_tables(
        tmp_path, **TINY_SHOP, order_loads=[(1, 1, LOADED_AT, *order("o8"))]
    )
    with pytest.raises(Stopped):
        jobs.incremental_dim_customers(session, source_dir, target)
    assert would_broadcast == [False] and fits_broadcast(one_mb_df)


def test_small_price_history_join_does_not_materialize_or_shuffle_items(
    spark, messy_shop
):
    session = spark.newSession()
    session.conf.set(SMALL_INPUT_BYTES.key, 0)
    prices_df = jobs.item_prices_at_sale(session, messy_shop)
    assert any("raw_items" in file for file in prices_df.inputFiles())
    assert "hashpartitioning(product_id" not in get_physical_plan(prices_df)
    assert_matches_sql(
        prices_df, read_job_statement(jobs.item_prices_at_sale), messy_shop
    )
