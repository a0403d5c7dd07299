from decimal import Decimal

import pytest

from tests.compare import assert_rows_equal
from tests.tables import TINY_SHOP, january, write_tables
from tillbook.models.jobs import marts_from_declared_sources, stg_customers
from tillbook.plans.catalog import deploy_views
from tillbook.quality.jobs import source_row_counts
from tillbook.sources import (
    REPLICA,
    Declared,
    Files,
    SourceError,
    Sources,
    in_catalog,
    in_folder,
)
from tillbook.sources.wholesale import wholesale_sources
from tillbook.streaming.jobs import stream_store_hourly_sales


@pytest.fixture
def altered(spark, tiny_shop, tmp_path):
    """Return a factory for source bindings in which one source has a modified schema."""

    def make_bindings(source: str, *select_exprs: str) -> dict:
        path = str(tmp_path / source)
        Sources(spark, tiny_shop).read(source).selectExpr(*select_exprs).write.parquet(
            path
        )
        return {**in_folder(tiny_shop), source: Files(path)}

    return make_bindings


@pytest.mark.parametrize("file_format", ["orc", "csv", "json"])
def test_non_parquet_formats_support_batch_and_streaming_reads(
    spark, tiny_shop, tmp_path, file_format
):
    bindings = in_folder(tmp_path, file_format)
    orders = Sources(spark, tiny_shop).read("orders")
    reordered_df = orders.select(orders.columns[::-1])
    reordered_df.write.save(bindings["orders"].path, file_format, header=True)
    assert_rows_equal(
        Sources(spark, bindings).read("orders").select(orders.columns),
        TINY_SHOP["orders"],
    )
    assert stream_store_hourly_sales(spark, bindings).count() == len(
        TINY_SHOP["orders"]
    )


def test_sources_resolve_to_catalog_tables(spark, tiny_shop):
    spark.sql("CREATE DATABASE replica")
    for name, df in Sources(spark, tiny_shop).read_all(REPLICA).items():
        df.write.saveAsTable(f"replica.raw_{name}")
    expected = [(name, f"raw_{name}", len(rows)) for name, rows in TINY_SHOP.items()]
    assert_rows_equal(source_row_counts(spark, in_catalog("replica")), expected)
    assert stream_store_hourly_sales(spark, in_catalog("replica")).count() == 7


def test_missing_source_error_includes_source_name(spark, tiny_shop, tmp_path):
    with pytest.raises(SourceError, match="'stores' cannot be read"):
        source_row_counts(
            spark, {**in_folder(tiny_shop), "stores": Files(f"{tmp_path}/nowhere")}
        )
    with pytest.raises(SourceError, match="'orders' cannot be read"):
        Sources(spark, in_catalog("nowhere")).read("orders")
    with pytest.raises(SourceError, match="'refunds' is not declared"):
        Sources(spark, tiny_shop).read("refunds")


def test_schema_error_lists_missing_and_mistyped_columns(spark, altered):
    bindings = altered("items", "id", "1 AS sku")
    expected_error = (
        "'items': column 'order_id' is missing; column 'sku' is int, not string"
    )
    with pytest.raises(SourceError, match=expected_error):
        source_row_counts(spark, bindings)
    with pytest.raises(SourceError, match=expected_error):
        Sources(spark, bindings).stream("items")


def test_staging_ignores_extra_column(spark, altered):
    staged_df = stg_customers(spark, altered("customers", "1 AS extra", "name", "id"))
    assert_rows_equal(staged_df, TINY_SHOP["customers"])


def test_narrower_numeric_type_is_upcast(spark, altered):
    bindings = altered("products", "* EXCEPT (price)", "int(price) AS price")
    assert dict(Sources(spark, bindings).read("products").dtypes)["price"] == "bigint"


def test_csv_round_trip_preserves_quotes_and_line_breaks(spark, sample_data, tmp_path):
    bindings = in_folder(tmp_path, "csv")
    customers = (
        Sources(spark, sample_data / "sf0.1").read("customers").filter("name <> ''")
    )
    assert not customers.filter("contains(name, '\\n')").isEmpty()
    csv_options = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    customers.write.csv(bindings["customers"].path, header=True, **csv_options)
    assert_rows_equal(Sources(spark, bindings).read("customers"), customers)


def test_models_preserve_declared_integer_keys_and_decimal_amounts(spark, tmp_path):
    source_dir = write_tables(
        tmp_path,
        wholesale_customers=[(1, "Ada")],
        wholesale_orders=[(7, 1, january(1), 10.125)],
        wholesale_lines=[(7, 3), (7, 3), (7, 4)],
        wholesale_parts=[(3, 0.1), (4, float("inf"))],
    )
    expected = [
        (1, "Ada", 1, january(1), january(1), Decimal("0.20"), Decimal("30.39"), "new")
    ]
    assert_rows_equal(marts_from_declared_sources(spark, source_dir), expected)
    dtypes = dict(spark.table("fct_orders").dtypes)
    assert (dtypes["order_id"], dtypes["order_total"]) == ("bigint", "decimal(18,2)")
    deploy_views(
        Sources(spark, wholesale_sources(in_folder(source_dir).table)), "wholesale"
    )
    assert_rows_equal(spark.table("wholesale.dim_customers"), expected)


def test_declared_schema_mismatch_error_includes_source_name(spark, tiny_shop):
    declared = Declared(
        in_folder(tiny_shop).table("customer"), {"id": "c_name"}, {"id": "bigint"}
    )
    with pytest.raises(
        SourceError, match="'customers': column 'c_name' is string, not bigint"
    ):
        Sources(spark, {"customers": declared}).read("customers")
