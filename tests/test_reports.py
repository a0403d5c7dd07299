"""Test reports against hand-computed results and reconcile totals across jobs."""

from datetime import date, datetime

from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tests.compare import assert_rows_equal
from tests.tables import TINY_SHOP, january, order, write_tables
from tillbook.analytics import jobs as analytics
from tillbook.incremental.jobs import incremental_load_audit
from tillbook.models import jobs as models
from tillbook.storage.table import Table

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))
IN_FEBRUARY = datetime(2024, 2, 10)
IN_MARCH = datetime(2024, 3, 10)


def test_sales_cube_distinguishes_subtotals_from_null_dimensions(spark, tmp_path):
    items = [("i1", "o1", "p1"), ("i2", "o1", "p2"), ("i3", "lost", "p1")]
    data_dir = write_tables(
        tmp_path, products=TINY_SHOP["products"], orders=[order("o1")], items=items
    )
    cube_df = analytics.sales_cube(spark, data_dir)
    assert_rows_equal(
        cube_df.filter("rollup_level IN (0, 3, 5, 7)"),
        [
            (0, "s1", "food", JANUARY, 1, 1000, 1),
            (0, "s1", "drink", JANUARY, 1, 500, 1),
            (0, None, "food", None, 1, 1000, 1),
            (3, "s1", None, None, 2, 1500, 1),
            (3, None, None, None, 1, 1000, 1),
            (5, None, "food", None, 2, 2000, 2),
            (5, None, "drink", None, 1, 500, 1),
            (7, None, None, None, 3, 2500, 2),
        ],
    )
    assert_rows_equal(
        cube_df.groupBy("rollup_level").sum("units"), [(level, 3) for level in range(8)]
    )


def test_cohort_retention_includes_months_without_orders(spark, tmp_path):
    orders = [order("o1", "c1"), order("o2", "c2", total=300), order("o3", None)]
    orders += [
        order("o4", "c1", IN_MARCH, total=-50),
        order("o5", "c3", IN_MARCH, total=None),
    ]
    assert_rows_equal(
        analytics.cohort_retention(spark, write_tables(tmp_path, orders=orders)),
        [
            (JANUARY, 0, 2, 2, 1.0, 400, 200.0),
            (JANUARY, 1, 2, 0, 0.0, 400, 200.0),
            (JANUARY, 2, 2, 1, 0.5, 350, 175.0),
            (MARCH, 0, 1, 1, 1.0, 0, 0.0),
        ],
    )


def test_load_audit_accounts_for_every_row(spark, tmp_path):
    first_batch = [
        order(None),
        order("new", total=1),
        order("new"),
        order("same"),
        order("twin"),
    ]
    second_batch = [order("new"), order("same", total=2), order("twin")]
    loads = [
        (10 * batch_no + offset, batch_no, january(9), *record)
        for batch_no, records in enumerate([first_batch, second_batch], start=1)
        for offset, record in enumerate(records)
    ]
    existing_orders = [order("same"), order("twin"), order("twin")]
    data_dir = write_tables(
        tmp_path, orders=existing_orders, order_loads=[*loads, loads[0]]
    )
    expected = [(1, 6, 1, 1, 1, 1, 1, 1), (2, 3, 0, 0, 0, 0, 1, 2)]
    assert_rows_equal(incremental_load_audit(spark, data_dir), expected)


def test_matched_refund_is_booked_in_original_sale_month(spark, tmp_path):
    refunds = [
        order(refund_id, at=IN_FEBRUARY, total=-10)
        for refund_id in ("r1", "r2", "r3", "r4")
    ]
    receipts = [
        ("r1", "unknown"),
        ("r1", "early"),
        ("r2", "late"),
        ("r3", "r1"),
        ("r4", "early"),
    ]
    data_dir = write_tables(
        tmp_path,
        orders=[order("early"), order("late", at=IN_MARCH), *refunds],
        refund_slips=[
            (n, *slip, None) for n, slip in enumerate([*receipts, ("r4", None)])
        ],
    )
    matches_df = analytics.refund_matches(spark, data_dir, f"{tmp_path}/target")
    assert_rows_equal(
        matches_df.select("refund_id", "status", "booked_month", "month_net_sales"),
        [
            ("r1", "matched", JANUARY, 90),
            ("r2", "before_sale", FEBRUARY, -30),
            ("r3", "no_sale", FEBRUARY, -30),
            ("r4", "no_receipt", FEBRUARY, -30),
        ],
    )
    net_sales_df = Table(spark, f"{tmp_path}/target/net_sales").read()
    assert_rows_equal(net_sales_df, [(JANUARY, 90), (FEBRUARY, -30), (MARCH, 100)])


def test_joined_orders_and_items_reconcile_with_lifetime_spend(spark, messy_shop):
    items_by_customer = models.join_orders_items(spark, messy_shop).groupBy(
        "customer_id"
    )
    summary_df = models.customer_order_summary(spark, messy_shop)
    assert_rows_equal(
        items_by_customer.sum("product_price", "order_total"),
        summary_df.select("customer_id", "lifetime_spend_pretax", "lifetime_spend"),
    )


def test_order_costs_reconcile_with_enriched_items(spark, messy_shop):
    items_by_order = models.int_order_items(spark, messy_shop).groupBy("order_id")
    totals_df = items_by_order.agg(
        count("*"), F.sum("product_price"), F.sum("supply_cost")
    )
    assert_rows_equal(models.order_cost(spark, messy_shop), totals_df)
