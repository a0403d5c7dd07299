"""Validate sketch estimates and the customer sample against exact counts."""

import math
from bisect import bisect_left, bisect_right
from itertools import combinations

import pytest

from tests.compare import assert_rows_equal, connect_duckdb
from tests.tables import append_source_file, order, write_tables
from tillbook.analytics import jobs
from tillbook.sources import REPLICA, Sources


@pytest.fixture(scope="module")
def many_files(tmp_path_factory):
    """Split orders across files so that several tasks build partial sketches.

    The heavy-hitter customers and the order totals differ by file.
    """
    source_dir = write_tables(tmp_path_factory.mktemp("many"))
    for part in range(8):
        numbers = range(20_000 * part, 20_000 * (part + 1))
        customers = [f"regular{part}"] * 400 * part + [
            str(number) for number in numbers
        ]
        append_source_file(
            source_dir,
            "orders",
            [order("o", c, total=n * n) for c, n in zip(customers, numbers)],
        )
    return source_dir


@pytest.fixture(params=["sample", "many_files", "messy_shop", "empty_shop"])
def folder(request):
    if request.param == "sample":
        return request.getfixturevalue("sample_data") / "sf0.1"
    return request.getfixturevalue(request.param)


def exact(folder, query: str) -> list[tuple]:
    with connect_duckdb(folder) as connection:
        return connection.sql(query).fetchall()


def test_customer_reach_is_within_five_percent(spark, folder):
    expected = exact(
        folder,
        """SELECT store_id, date_trunc('month', ordered_at)::DATE AS month,
                  count(*), count(DISTINCT customer)
           FROM raw_orders WHERE COLUMNS('customer|store_id|ordered_at') IS NOT NULL
           GROUP BY CUBE (store_id, month) HAVING count(*) > 0""",
    )
    estimates = {
        row[:3]: row[3] for row in jobs.approx_customer_reach(spark, folder).collect()
    }
    assert len(estimates) == len(expected)
    for *group, customer_count in expected:
        assert estimates[tuple(group)] == pytest.approx(customer_count, rel=0.05, abs=2)


def test_quantiles_are_within_rank_error_tolerance(spark, folder):
    expected = exact(
        folder,
        """SELECT store_id, date_trunc('month', ordered_at)::DATE, list_sort(list(order_total))
           FROM raw_orders WHERE order_total IS NOT NULL GROUP BY ALL""",
    )
    estimates = {
        row[:2]: row
        for row in jobs.approx_order_total_quantiles(spark, folder).collect()
    }
    assert len(estimates) == len(expected)
    for store, month, totals in expected:
        row, tolerance = estimates[store, month], 0.002 * len(totals) + 1
        assert row.order_rows == len(totals) and row.p50 <= row.p90 <= row.p99
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = bisect_left(totals, value) + 1
            max_rank = bisect_right(totals, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(totals)
                <= max_rank + tolerance
            )


def test_reports_heavy_hitters_and_excludes_infrequent_keys(spark, folder):
    estimates = {
        row[:3]: row for row in jobs.approx_heavy_keys(spark, folder).collect()
    }
    for source, columns in jobs.JOIN_KEYS.items():
        for column in columns:
            query = f"SELECT {column}, count({column}) FROM raw_{source} GROUP BY ALL"
            counts = {
                value: row_count
                for value, row_count in exact(folder, query)
                if row_count
            }
            total = sum(counts.values())
            for value, row_count in counts.items():
                if row := estimates.pop((f"raw_{source}", column, value), None):
                    assert row_count >= 0.005 * total and row.total_rows == total
                    assert abs(row.row_estimate - row_count) <= 0.005 * total
                else:
                    assert row_count < 0.01 * total
    assert not estimates


def assert_overlap_estimates(spark, folder):
    query = """SELECT store_id, list(customer) FROM raw_orders
                   WHERE store_id IS NOT NULL AND customer IS NOT NULL GROUP BY ALL"""
    customers_by_store = {store: set(ids) for store, ids in exact(folder, query)}
    estimates = jobs.approx_store_overlap(spark, folder).collect()
    assert_rows_equal(
        [row[:2] for row in estimates], combinations(sorted(customers_by_store), 2)
    )
    for a, b, intersection_estimate, union_estimate in estimates:
        union_size = len(customers_by_store[a] | customers_by_store[b])
        tolerance = max(0.03 * union_size, 2)
        assert 0 <= intersection_estimate <= union_estimate
        assert abs(union_estimate - union_size) <= tolerance
        assert (
            abs(
                intersection_estimate
                - len(customers_by_store[a] & customers_by_store[b])
            )
            <= tolerance
        )


def test_store_overlap_is_within_three_percent(spark, folder):
    assert_overlap_estimates(spark, folder)


def test_store_overlap_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    id_ranges = {
        "a": range(150_000),
        "b": range(90_000, 200_000),
        "c": range(5),
        "d": range(-9, 0),
    }
    orders = [
        ("o", str(n), None, store, 0, 0, 0)
        for store, ids in id_ranges.items()
        for n in ids
    ]
    assert_overlap_estimates(spark, write_tables(tmp_path, orders=orders))


def test_sample_contains_all_rows_for_ten_percent_of_customers(spark, folder, tmp_path):
    sample_counts = jobs.sample_customer_slice(spark, folder, str(tmp_path)).collect()
    population_counts = exact(
        folder,
        """WITH bought AS (
               SELECT customer FROM (SELECT DISTINCT customer, id FROM raw_orders) o
               JOIN raw_items i ON i.order_id = o.id)
           SELECT id, count(*), (SELECT count(*) FROM raw_orders WHERE customer = c.id),
                  (SELECT count(*) FROM bought WHERE customer = c.id)
           FROM raw_customers c WHERE id IS NOT NULL GROUP BY id""",
    )
    assert (
        abs(len(sample_counts) - 0.1 * len(population_counts))
        <= 1.5 * math.sqrt(len(population_counts)) + 1
    )
    assert set(map(tuple, sample_counts)) <= set(population_counts)
    input_dfs, output_dfs = (
        Sources(spark, path).read_all(REPLICA) for path in (folder, tmp_path)
    )
    assert all(output_dfs[name].dtypes == input_dfs[name].dtypes for name in REPLICA)
    for name in ("products", "stores", "supplies"):
        assert output_dfs[name].count() == input_dfs[name].count()
        assert output_dfs[name].exceptAll(input_dfs[name]).isEmpty()


def test_customer_sampling_is_independent_of_other_rows(spark, tmp_path):
    def get_sampled_ids(name: str, customer_ids) -> set[int]:
        source_dir = write_tables(
            tmp_path / name, customers=[(str(n), None) for n in customer_ids]
        )
        return {
            int(row.customer_id)
            for row in jobs.sample_customer_slice(spark, source_dir).collect()
        }

    baseline_ids = get_sampled_ids("all", range(400))
    assert (
        get_sampled_ids("some", [*range(199, -1, -1)] * 2)
        == {n for n in baseline_ids if n < 200}
        != set()
    )
