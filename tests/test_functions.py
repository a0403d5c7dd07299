from datetime import date, datetime, timedelta

from pyspark.sql.functions import col, lit

from tests.compare import assert_rows_equal
from tests.tables import create_df
from tillbook.functions import dates
from tillbook.functions.names import normalize_name
from tillbook.functions.tags import drop_tagged_columns, tag_columns, get_tagged_columns


def test_calendar_expressions_ignore_daylight_saving(spark):
    new_york_dst_gap = datetime(2024, 3, 10, 2, 30)
    timestamp = dates.clock(new_york_dst_gap)
    result_df = spark.range(1).select(
        timestamp,
        dates.hour_start(timestamp),
        dates.week_start(timestamp),
        dates.month_start(timestamp),
        dates.whole_seconds(dates.clock(datetime(2024, 3, 10, 3, 30)) - timestamp),
    )
    hour = datetime(2024, 3, 10, 2)
    assert_rows_equal(
        result_df, [(new_york_dst_gap, hour, date(2024, 3, 4), date(2024, 3, 1), 3600)]
    )


def test_whole_seconds_truncate_toward_zero(spark):
    intervals = [lit(timedelta(seconds=seconds)) for seconds in (1.9, -0.5, -1.9)]
    assert_rows_equal(
        spark.range(1).select(*map(dates.whole_seconds, intervals)), [(1, 0, -1)]
    )


def test_normalize_name_applies_nfc_lowercases_and_collapses_whitespace(spark):
    # Synthetic names. The first has a combining accent; a no-break space is not ASCII whitespace.
    names = [(" TOME\u0301\t\r\nVandor ",), ("a\u00a0b",), (" ",), (None,)]
    normalized_df = create_df(spark, names, "name string").select(
        normalize_name(col("name"))
    )
    assert_rows_equal(normalized_df, [("tomé vandor",), ("a\u00a0b",), ("",), (None,)])


def test_tags_accumulate_and_persist_after_column_rename(spark):
    df = create_df(spark, [("c1", "Ada")], "id string, name string")
    tagged_df = tag_columns(
        tag_columns(df, {"name": ["pii"]}), {"name": ["text"], "id": ["text"]}
    )
    renamed_df = tagged_df.select("id", col("name").alias("label"))
    assert get_tagged_columns(renamed_df, "text") == ["id", "label"]
    assert drop_tagged_columns(renamed_df, "pii").columns == ["id"]
    assert drop_tagged_columns(renamed_df, "unused").columns == ["id", "label"]
