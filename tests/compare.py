"""Compare a DataFrame with expected rows or with the result of a DuckDB query."""

import math
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tillbook.settings import BROADCAST_KEY_BYTES, HOT_KEY_ROWS, SMALL_INPUT_BYTES

# Force large-data plans on tiny tables: disable small-input optimizations and split hot keys.
LARGE_DATA_SETTINGS = {
    SMALL_INPUT_BYTES.key: 0,
    HOT_KEY_ROWS.key: 3,
    BROADCAST_KEY_BYTES.key: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DECIMAL(38,2)": "decimal(38,2)",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
}


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain("formatted")``."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def _in_order(rows) -> list[tuple]:
    def sort_key(row: tuple):
        non_floats = [value for value in row if not isinstance(value, float)]
        return repr(non_floats), [value for value in row if isinstance(value, float)]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_rows_equal(actual, expected) -> None:
    """Assert that two DataFrames or lists have the same rows, duplicates included, in any order."""
    actual = _in_order(actual)
    expected = _in_order(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(actual: DataFrame, query: str, data_dir: str | Path) -> None:
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(query)
        expected_types = [
            _SPARK_TYPES[str(duckdb_type)] for duckdb_type in expected.types
        ]
        assert actual.dtypes == list(
            zip(expected.columns, expected_types)
        ), f"Columns {actual.dtypes}"
        assert_rows_equal(actual, expected.fetchall())
