"""Test the ML models against holdout actuals and simple baselines."""

from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import to_date

from tests.compare import assert_matches_sql, assert_rows_equal, connect_duckdb
from tests.tables import order, write_tables
from tillbook.analytics.jobs import customer_rfm_scores
from tillbook.learning import customers, demand, jobs, recommendations
from tillbook.models.staging import StagedTables
from tillbook.periods import LAST_FOUR_WEEKS_START, LAST_QUARTER_START, NEW_YEAR

CUSTOMER_FACTS_SQL = """
    SELECT
        customer AS customer_id,
        count(DISTINCT id) FILTER (past) AS past_orders,
        bool_or(NOT past) AS reordered,
        coalesce(sum(order_total) FILTER (past), 0)::BIGINT AS past_spend,
        coalesce(sum(order_total) FILTER (NOT past), 0)::BIGINT AS actual_spend
    FROM (SELECT *, ordered_at < '2024-10-01' AS past FROM raw_orders)
    WHERE customer IS NOT NULL AND ordered_at < '2025-01-01'
    GROUP BY customer
    HAVING bool_or(past)
"""
STORE_FACTS_SQL = """
    WITH daily AS (
        SELECT store_id, ordered_at::DATE AS day, count(DISTINCT id) AS n
        FROM raw_orders WHERE id IS NOT NULL AND store_id IS NOT NULL GROUP BY ALL
    ),
    days AS (
        SELECT store_id, unnest(range(28))::INT AS ahead
        FROM daily WHERE day < '2024-12-04' GROUP BY store_id
    )
    SELECT
        d.store_id, DATE '2024-12-04' + ahead AS order_date,
        coalesce(b.n, 0) AS baseline_orders, coalesce(a.n, 0) AS actual_orders
    FROM days d
    LEFT JOIN daily a ON a.store_id = d.store_id AND a.day = DATE '2024-12-04' + ahead
    LEFT JOIN daily b ON b.store_id = d.store_id AND b.day = DATE '2024-11-27' + ahead % 7
"""
PURCHASES_SQL = """
    SELECT
        customer,
        list(DISTINCT sku) FILTER (ordered_at < '2024-10-01') AS earlier,
        coalesce(list(DISTINCT sku) FILTER (ordered_at >= '2024-10-01'), []) AS later
    FROM raw_items i JOIN raw_orders o ON o.id = i.order_id
    WHERE customer IS NOT NULL AND sku IN (SELECT sku FROM raw_products)
    GROUP BY customer
    HAVING earlier IS NOT NULL
"""


@pytest.fixture(scope="module")
def young_shop(tmp_path_factory):
    """Write an order history that is too short to produce any training examples."""
    orders = [
        order("o1", at=datetime(2024, 9, 30)),
        order("o2", "c2", datetime(2024, 9, 30)),
    ]
    return write_tables(tmp_path_factory.mktemp("young"), orders=orders)


@pytest.fixture(params=["messy_shop", "young_shop", "empty_shop"])
def odd_shop(request):
    return request.getfixturevalue(request.param)


def validate_predictions(
    result_df, prediction_col: str, facts_sql: str, data_dir
) -> pd.DataFrame:
    """Validate the result and return it as a pandas DataFrame.

    Predictions must be finite and non-negative; all other columns must match the reference SQL.
    """
    facts_df = result_df.drop(prediction_col)
    assert_matches_sql(
        facts_df, f"SELECT {', '.join(facts_df.columns)} FROM ({facts_sql})", data_dir
    )
    pdf = result_df.toPandas()
    assert (
        np.isfinite(pdf[prediction_col].to_numpy(float)).all()
        and (pdf[prediction_col] >= 0).all()
    )
    return pdf


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    num_positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / (num_positives * (~labels).sum())


def test_repeat_probability_beats_constant_and_recency_baselines(spark, sample_data):
    data_dir = sample_data / "sf0.1"
    pdf = validate_predictions(
        jobs.repeat_purchase_model(spark, data_dir),
        "probability",
        CUSTOMER_FACTS_SQL,
        data_dir,
    )
    query = """SELECT customer, epoch(max(ordered_at)) FROM raw_orders
                   WHERE ordered_at < '2024-10-01' GROUP BY ALL"""
    last_order_ts = pdf.customer_id.map(
        dict(connect_duckdb(data_dir).sql(query).fetchall())
    )
    assert ((pdf.probability - pdf.reordered) ** 2).mean() < 0.7 * pdf.reordered.var()
    assert roc_auc(pdf.probability, pdf.reordered) > roc_auc(
        last_order_ts, pdf.reordered
    )


def test_spend_forecast_beats_mean_baseline_and_approximates_total(spark, sample_data):
    data_dir = sample_data / "sf0.1"
    forecast_df = jobs.customer_spend_forecast(spark, data_dir)
    pdf = validate_predictions(
        forecast_df, "predicted_spend", CUSTOMER_FACTS_SQL, data_dir
    )
    predicted = pdf.predicted_spend
    actual = pdf.actual_spend
    assert (predicted - actual).abs().mean() < 0.7 * (
        actual.mean() - actual
    ).abs().mean()
    assert predicted.sum() == pytest.approx(actual.sum(), rel=0.15)


def test_demand_forecast_beats_seasonal_naive_baseline(spark, sample_data):
    data_dir = sample_data / "sf0.1"
    forecast_df = jobs.store_demand_forecast(spark, data_dir)
    pdf = validate_predictions(
        forecast_df, "predicted_orders", STORE_FACTS_SQL, data_dir
    )
    errors = (
        pdf[["predicted_orders", "baseline_orders"]]
        .sub(pdf.actual_orders, axis=0)
        .abs()
    )
    assert errors.predicted_orders.mean() < 0.85 * errors.baseline_orders.mean()


def test_demand_forecast_matches_baseline_for_steady_and_closed_stores(spark, tmp_path):
    days = [datetime(2024, 12, 3) - timedelta(days=offset) for offset in range(182)]
    orders = [
        order(f"{day}/{i}", at=day, store=store)
        for store, open_days in (("steady", days), ("closed", days[14:]))
        for day in open_days
        for i in range(10 + 3 * day.weekday())
    ]
    forecast_df = jobs.store_demand_forecast(
        spark, write_tables(tmp_path, orders=orders)
    )
    for row in forecast_df.collect():
        assert row.predicted_orders == pytest.approx(row.baseline_orders, rel=0.05)


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_segments_are_compact_and_converged(spark, sample_data, size):
    segments_df = jobs.customer_segments(spark, sample_data / size)
    rfm_df = segments_df.drop("segment")
    assert_rows_equal(
        rfm_df, customer_rfm_scores(spark, sample_data / size).select(rfm_df.columns)
    )
    pdf = segments_df.toPandas()
    log_features = np.log1p(
        pdf[["recency_days", "frequency", "monetary"]].clip(lower=0).to_numpy(float)
    )
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert set(pdf.segment) == set(range(5))
    centroids = np.array(
        [points[pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (sq_distances.argmin(axis=1) == pdf.segment).mean() >= 0.97
    assert sq_distances[pdf.index, pdf.segment].sum() <= 0.4 * (points**2).sum()


def validate_recommendations(result_df, data_dir) -> tuple[dict, list[tuple]]:
    """Validate the result and return the recommended products per customer and the purchases."""
    purchases = connect_duckdb(data_dir).sql(PURCHASES_SQL).fetchall()
    sold_skus = {sku for _, train_skus, _ in purchases for sku in train_skus}
    recs = {customer: [] for customer, _, _ in purchases}
    for row in sorted(result_df.collect(), key=lambda row: row.list_position):
        recs[row.customer_id].append(row)
    for customer, train_skus, _ in purchases:
        candidates, rows = sold_skus - set(train_skus), recs[customer]
        assert [row.list_position for row in rows] == list(
            range(1, min(5, len(candidates)) + 1)
        )
        assert len({row.product_id for row in rows} & candidates) == len(rows)
        scores = [row.score for row in rows]
        assert np.isfinite(scores).all() and scores == sorted(scores, reverse=True)
    return {
        customer: {row.product_id for row in recs[customer]} for customer in recs
    }, purchases


def test_recommendations_beat_popularity_baseline(spark, sample_data):
    data_dir = sample_data / "sf0.1"
    recs, purchases = validate_recommendations(
        jobs.product_recommendations(spark, data_dir), data_dir
    )
    buyer_counts = Counter(sku for _, train_skus, _ in purchases for sku in train_skus)
    ranked_skus = sorted(buyer_counts, key=lambda sku: (-buyer_counts[sku], sku))
    hits = baseline_hits = 0
    for customer, train_skus, holdout_skus in purchases:
        baseline_recs = [
            sku for sku in ranked_skus[: len(train_skus) + 5] if sku not in train_skus
        ][:5]
        hits += not recs[customer].isdisjoint(holdout_skus)
        baseline_hits += not set(baseline_recs).isdisjoint(holdout_skus)
    assert hits > 1.1 * baseline_hits


def test_blockwise_scoring_returns_same_recommendations(spark, sample_data):
    staged = StagedTables(spark, sample_data / "sf0.001")
    args = staged.orders, staged.items, staged.products, LAST_QUARTER_START
    blockwise_df = recommendations.recommend(*args, max_matrix_cells=20_000)
    validate_recommendations(blockwise_df, sample_data / "sf0.001")
    assert_rows_equal(blockwise_df, recommendations.recommend(*args))


def test_recommendations_require_no_broadcast_or_catalog_size_limit(
    spark, sample_data, monkeypatch
):
    staged = StagedTables(spark, sample_data / "sf0.001")
    args = staged.orders, staged.items, staged.products, LAST_QUARTER_START
    expected_df = recommendations.recommend(*args)
    monkeypatch.delattr(type(spark.sparkContext), "broadcast")
    monkeypatch.setattr(recommendations, "_PURCHASES_PER_SLICE", 500, raising=False)
    assert_rows_equal(
        recommendations.recommend(*args, max_matrix_cells=10), expected_df
    )


@pytest.mark.parametrize(
    "model, cutoff, horizon, estimate",
    [
        (customers.repeat_probability, LAST_QUARTER_START, NEW_YEAR, "probability"),
        (customers.spend_forecast, LAST_QUARTER_START, NEW_YEAR, "predicted_spend"),
        (demand.demand_forecast, LAST_FOUR_WEEKS_START, 28, "predicted_orders"),
    ],
)
def test_forecasts_do_not_leak_future_data(
    spark, sample_data, model, cutoff, horizon, estimate
):
    def predict(input_df) -> list[float]:
        result_df = model(input_df, cutoff, horizon)
        return [
            row[estimate]
            for row in sorted(result_df.collect(), key=lambda row: row[:2])
        ]

    orders_df = StagedTables(spark, sample_data / "sf0.01").orders
    history_df = orders_df.where(to_date("ordered_at") < cutoff)
    assert predict(history_df) == pytest.approx(predict(orders_df), rel=1e-7, abs=1e-9)


def test_all_models_handle_edge_case_datasets(spark, odd_shop):
    for job, prediction_col, facts_sql in (
        (jobs.repeat_purchase_model, "probability", CUSTOMER_FACTS_SQL),
        (jobs.customer_spend_forecast, "predicted_spend", CUSTOMER_FACTS_SQL),
        (jobs.store_demand_forecast, "predicted_orders", STORE_FACTS_SQL),
    ):
        validate_predictions(job(spark, odd_shop), prediction_col, facts_sql, odd_shop)
    validate_recommendations(jobs.product_recommendations(spark, odd_shop), odd_shop)
    assert all(
        row.segment in range(5)
        for row in jobs.customer_segments(spark, odd_shop).collect()
    )
    scores = jobs.order_anomaly_scores(spark, odd_shop).toPandas()
    assert len(scores) == StagedTables(spark, odd_shop).orders.count()
    assert (
        scores.review_rank == scores.anomaly_score.rank(method="min", ascending=False)
    ).all()


def test_injected_anomalies_rank_highest_for_review(spark, tmp_path):
    orders, items = [], []

    def add_order(order_id, customer="c0", hour=12, units=2, subtotal=None, tax=None):
        ordered_at = datetime(2024, 5, 1, hour)
        subtotal = subtotal or 500 * units
        tax = subtotal // 10 if tax is None else tax
        orders.append(
            (order_id, customer, ordered_at, "s1", subtotal, tax, subtotal + tax)
        )
        items.extend((f"{order_id}/{unit}", order_id, "p1") for unit in range(units))

    for i in range(1500):
        add_order(f"o{i}", f"c{i % 49}", hour=11 + i % 4, units=1 + i % 3)
    for i in range(3):
        add_order(f"refund{i}", units=0, subtotal=-1000)
    add_order("at night", hour=3)
    add_order("banquet", units=80)
    add_order("discounted", subtotal=950)
    add_order("untaxed", tax=0)
    data_dir = write_tables(
        tmp_path,
        orders=orders,
        items=items,
        products=[("p1", "toastie", "food", 500, "")],
        stores=[("s1", "North", datetime(2020, 1, 1), 0.1)],
    )
    top_anomalies_df = jobs.order_anomaly_scores(spark, data_dir).where(
        "review_rank <= 4"
    )
    reasons = dict(top_anomalies_df.select("order_id", "main_reason").collect())
    assert reasons.pop("banquet") in ("store_amount", "customer_amount", "basket_size")
    assert reasons == {"at night": "time", "discounted": "list_price", "untaxed": "tax"}
