import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import collect_list, input_file_name, lit, raise_error

from tests.compare import assert_rows_equal, get_physical_plan
from tests.stops import Stopped, stop_after
from tests.tables import create_df, january
from tillbook.operators.joins import matching
from tillbook.settings import BROADCAST_KEY_BYTES
from tillbook.storage import scratch_folder, scratch_scope
from tillbook.storage.files import Folder
from tillbook.storage.table import ColumnMismatch, Table
from tillbook.streaming.runner import IdempotentSink

DDL = "id int, text string"


@pytest.fixture
def texts(spark):
    return lambda *rows: create_df(spark, rows, DDL)


@pytest.fixture
def table(spark, tmp_path, texts):
    texts_table = Table(spark, str(tmp_path / "texts"), ["id"])
    texts_table.replace(texts((1, "one"), (2, "two"), (2, "twin"), (None, "keyless")))
    return texts_table


def test_upsert_replaces_all_rows_for_matching_keys_only(table, texts):
    table.upsert(texts((2, None), (3, "three")).select("text", "id"))
    table.upsert(texts((3, "again"), (3, "and again")))
    expected = [
        (1, "one"),
        (2, None),
        (3, "again"),
        (3, "and again"),
        (None, "keyless"),
    ]
    assert_rows_equal(table.read(), expected)


def test_reader_opened_by_path_sees_later_writes(spark, table, texts):
    reader = Table(spark, table.path)
    assert reader.read().count() == 4
    table.upsert(texts((2, "new"), (None, "null matches null")))
    assert_rows_equal(
        reader.read(), [(1, "one"), (2, "new"), (None, "null matches null")]
    )


def test_upsert_deletes_replaced_keys_and_allows_reinsert(table, texts):
    table.upsert(texts((2, "new")), replaced=texts((1, ""), (2, ""), (None, "")))
    assert_rows_equal(table.read(), [(2, "new")])
    table.upsert(texts((1, "back")))
    assert_rows_equal(table.read(), [(1, "back"), (2, "new")])


def test_upserted_table_is_readable_as_plain_parquet(spark, table, texts):
    table.upsert(texts((1, "changed")))
    assert not re.search("Join|Exchange|Filter ", get_physical_plan(table.read()))
    assert_rows_equal(spark.read.parquet(*table.live_folders()), table.read())


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path, as_if_large):
    def create_monthly_df(*rows):
        rows = [(key, month and january(9).replace(month=month)) for key, month in rows]
        return create_df(spark, rows, "id int, at timestamp_ntz")

    table = Table(spark, str(tmp_path), ["id"], by_month="at")
    table.replace(create_monthly_df((1, 1), (2, 2), (3, 3), (4, None), (None, 5)))
    folders_before = table.live_folders()
    table.upsert(create_monthly_df((2, None), (None, 4)))
    unchanged_folders = sorted(set(folders_before) & set(table.live_folders()))
    assert [folder[-10:] for folder in unchanged_folders] == [
        "2024-01-01",
        "2024-03-01",
    ]
    expected = create_monthly_df((1, 1), (3, 3), (4, None), (2, None), (None, 4))
    assert_rows_equal(Table(spark, table.path).read(), expected)
    march_df = table.scan().filter("month = '2024-03-01'")
    assert re.search(
        r"PartitionFilters: .*month#\d+ = 2024-03-01", get_physical_plan(march_df)
    )


def test_upsert_skips_key_lookup_in_partitions_with_new_rows(
    spark, tmp_path, as_if_large, monkeypatch
):
    def create_monthly_df(*rows):
        rows = [(key, month and january(9).replace(month=month)) for key, month in rows]
        return create_df(spark, rows, "id int, at timestamp_ntz")

    def matching_spy(df, *args, **kwargs):
        scanned_partitions.append({Path(file).parent.name for file in df.inputFiles()})
        return matching(df, *args, **kwargs)

    scanned_partitions = []
    monkeypatch.setattr("tillbook.storage.table.matching", matching_spy)
    table = Table(spark, str(tmp_path), ["id"], by_month="at")
    table.replace(
        create_monthly_df((1, 1), (1, 2), (2, 2), (3, None), (None, 3), (None, 3))
    )
    table.upsert(create_monthly_df((1, 1), (None, None)))
    assert_rows_equal(
        table.read(), create_monthly_df((1, 1), (2, 2), (3, None), (None, None))
    )
    table.upsert(create_monthly_df((1, 2), (2, None), (3, 1)))
    assert scanned_partitions == [{"month=2024-02-01", "month=2024-03-01"}, set()]
    table.upsert(
        create_monthly_df(), replaced=create_monthly_df((1, None), (None, None))
    )
    assert_rows_equal(table.read(), create_monthly_df((2, None), (3, 1)))


def test_skewed_null_keys_bypass_upsert_shuffle(spark, tmp_path, as_if_large):
    skewed_df = (
        spark.range(3000).selectExpr("if(id % 3 = 0, NULL, id) AS id").repartition(6)
    )
    table = Table(spark, str(tmp_path), ["id"])
    table.replace(skewed_df)
    table.upsert(spark.range(2))
    nulls_per_file = (
        table.read().filter("id IS NULL").groupBy(input_file_name()).count()
    )
    assert (
        max(row["count"] for row in nulls_per_file.collect()) < 500
        and table.read().count() == 3001
    )


def test_replace_does_not_affect_earlier_snapshot(table, texts):
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("id = 1").select("id"))
    assert snapshot_df.count() == 4
    assert_rows_equal(table.read(), [(1,)])


def test_micro_batch_append_is_idempotent(spark, table, texts):
    sink = IdempotentSink(spark, table.path, ["id"])
    sink.append_once(texts((5, "five")), epoch=0)
    sink.append_once(texts((5, "five")), epoch=0)
    assert table.progress == 0
    assert_rows_equal(table.read().filter("id = 5"), [(5, "five")])


def test_failed_writes_leave_table_unchanged(table, texts):
    rows_before = table.read().collect()
    with pytest.raises(Exception, match="made to fail"):
        failing_col = raise_error(lit("made to fail")).cast("string")
        table.upsert(texts((1, "")).repartition(2).withColumn("text", failing_col))
    with stop_after(0), pytest.raises(Stopped):
        table.upsert(texts((1, "written but never committed")))
    assert_rows_equal(table.read(), rows_before)
    table.upsert(texts((1, "third try")))
    assert_rows_equal(table.read().filter("id = 1"), [(1, "third try")])


@pytest.mark.parametrize(
    "columns", [["id"], ["*", "1 AS extra"], ["bigint(id) AS id", "text"]]
)
def test_upsert_rejects_schema_mismatch(table, texts, columns):
    with pytest.raises(ColumnMismatch):
        table.upsert(texts((1, "x")).selectExpr(*columns))
    assert table.version == 1


def test_writer_deletes_only_its_own_superseded_folders(spark, table, texts):
    previous_run_folders = table.live_folders()
    writer = Table(spark, table.path, ["id"])
    for text in ("first", "second"):
        writer.upsert(texts((1, text)), replaced=texts((1, ""), (2, "")))
    assert len(writer.stale_folders()) == 2
    writer.discard_superseded()
    assert writer.stale_folders() == previous_run_folders
    assert_rows_equal(table.read(), [(1, "second"), (None, "keyless")])


def test_registered_view_excludes_replaced_rows(spark, table, texts):
    table.upsert(texts((2, "new")), replaced=texts((2, ""), (None, "")))
    table.register("default.registered_texts")
    assert_rows_equal(spark.table("default.registered_texts"), [(1, "one"), (2, "new")])


def test_unwritten_table_reads_as_empty_only_with_schema(spark, tmp_path):
    table_with_schema = Table(spark, str(tmp_path), schema=DDL)
    assert table_with_schema.read().dtypes == [("id", "int"), ("text", "string")]
    assert table_with_schema.read().isEmpty() and table_with_schema.progress is None
    table_with_schema.register("default.unwritten_texts")
    assert (
        spark.table("default.unwritten_texts").dtypes == table_with_schema.read().dtypes
    )
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_published_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("version", "fírst")
    with pytest.raises(FileExistsError):
        folder.publish_text("version", "second")
    assert folder.read_text("version") == "fírst"


def test_scratch_scope_removes_only_folders_created_inside_it(spark):
    unscoped_dir = Path(urlparse(scratch_folder(spark)).path)
    with scratch_scope():
        scoped_dir = Path(urlparse(scratch_folder(spark)).path)
        assert scoped_dir.is_dir()
    assert unscoped_dir.is_dir() and not scoped_dir.exists()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert unscoped_dir.parent == Path(urlparse(checkpoint_dir).path)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_upsert_preserves_file_layout_until_small_files_trigger_compaction(
    spark, tmp_path, as_if_large, monkeypatch
):
    def create_january_df(start, stop):
        return spark.range(start, stop).selectExpr(
            "id", "timestamp_ntz'2024-01-09' AS at"
        )

    def get_ids_by_file():
        file_ids_df = table.read().groupBy(input_file_name()).agg(collect_list("id"))
        return sorted(sorted(ids) for _, ids in file_ids_df.collect())

    spark.conf.set(BROADCAST_KEY_BYTES.key, 10_000)
    table = Table(spark, str(tmp_path), ["id"], by_month="at")
    table.replace(create_january_df(0, 9001))
    table.upsert(create_january_df(9000, 9002))
    assert get_ids_by_file() == [list(range(9000)), [9000, 9001]]
    monkeypatch.setattr("tillbook.storage.table._SMALL_FILES_PER_MONTH", 1)
    table.upsert(create_january_df(9002, 9003))
    assert get_ids_by_file() == [list(range(9003))]
