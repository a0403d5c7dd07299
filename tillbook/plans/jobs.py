"""Project-wide jobs. Each returns a report based on the models it published."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tillbook.functions.dates import month_start
from tillbook.models.items import distinct_order_items
from tillbook.operators.keyed import union_by_name
from tillbook.operators.skew import sampling_once
from tillbook.plans.catalog import deploy_views
from tillbook.plans.impact import change_impact
from tillbook.plans.project import Model, Project
from tillbook.plans.shop import (
    MART_KEYS,
    shop_models,
    with_key_tests,
    with_stored_marts,
)
from tillbook.quality.checks import ChecksFailed, check_sources
from tillbook.sources import SOURCES, Location

# The amount column used to reconcile each materialized mart.
CONTROL_TOTAL_COLUMNS = {
    "int_order_items": "supply_cost",
    "fct_orders": "order_cost",
    "dim_customers": "lifetime_spend",
}


def run_models(
    spark: SparkSession,
    location: Location,
    target: str | None = None,
    as_of: datetime | None = None,
    rebuild: bool = False,
    namespace: str | None = None,
) -> DataFrame:
    """Run the scheduled job: publish all views, update the incremental table, and report sizes.

    If ``namespace`` is given, the nine views are also deployed there to persist across sessions.
    """
    project = Project(spark, location, shop_models(as_of), target)
    project.run(rebuild=rebuild)
    if namespace:
        deploy_views(project.sources, namespace)
    return _sizes(project)


def run_all_models(
    spark: SparkSession, location: Location, target: str | None = None
) -> DataFrame:
    """Initialize a target by running all models twice, to show that reruns don't duplicate rows."""
    project = Project(spark, location, shop_models(), target)
    with sampling_once():
        project.run()
        project.run()
    return _sizes(project)


def _sizes(project: Project) -> DataFrame:
    def get_model_size(model: Model) -> DataFrame:
        df = project.spark.table(model.name)
        return df.select(
            lit(model.name).alias("model_name"),
            lit(model.materialization).alias("materialization"),
            F.count("*").alias("row_count"),
            lit(len(df.columns)).alias("column_count"),
        )

    return union_by_name(map(get_model_size, project.published))


def build_with_test_gate(
    spark: SparkSession, location: Location, target: str | None = None
) -> DataFrame:
    """Test the sources, then build only the models with no failing upstream source.

    The previously published output of a skipped model is left unchanged.
    """
    project = Project(spark, location, shop_models(), target)
    failed_tables = {check.table for check in check_sources(project.sources).failed}
    blockers = {
        model.name: failed_tables
        & {SOURCES[source].table for source in project.sources_of(model.name)}
        for model in project.published
    }
    project.run(*(name for name, tables in blockers.items() if not tables))

    def get_build_status(name: str, tables: set[str]) -> DataFrame:
        df, count = (
            (spark.range(1), lit(None)) if tables else (spark.table(name), F.count("*"))
        )
        return df.select(
            lit(name).alias("model_name"),
            lit("skipped" if tables else "built").alias("status"),
            lit(sorted(tables)).cast("array<string>").alias("blocked_by"),
            count.cast("long").alias("row_count"),
        )

    return union_by_name(
        get_build_status(name, tables) for name, tables in blockers.items()
    )


def model_test_gate(
    spark: SparkSession,
    location: Location,
    severity: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Build the marts with key tests that either warn or block downstream marts on failure.

    If ``severity`` is omitted, builds once with ``warn`` and once with ``error``. If ``strict``,
    a blocking failure raises ``ChecksFailed``.
    """
    results, blocking_models = [], set()
    for level in [severity] if severity else ["warn", "error"]:
        project = Project(spark, location, with_key_tests(shop_models(), level))
        report = project.run(*MART_KEYS)
        blocking_models |= report.blocking
        for name in MART_KEYS:
            for test in project.models[name].tests:
                failures = report.failures.get((name, test))
                failure_status = "warn" if level == "warn" else "fail"
                status = (
                    "skipped"
                    if name in report.skipped
                    else failure_status if failures else "pass"
                )
                results.append((level, name, test.column, test.name, failures, status))
    if strict and blocking_models:
        raise ChecksFailed(f"Failed: the key of {', '.join(sorted(blocking_models))}")
    base_schema = (
        "severity string, model_name string, column_name string, check_name string"
    )
    return spark.createDataFrame(
        results, f"{base_schema}, failures bigint, status string"
    )


def model_change_impact(
    spark: SparkSession,
    location: Location,
    model: str = "int_order_items",
    replacement: Callable[..., DataFrame] = distinct_order_items,
) -> DataFrame:
    """List every mart metric that would change if ``model`` were built by ``replacement``."""
    project = Project(spark, location, shop_models())
    with sampling_once():
        project.run(*MART_KEYS)
        return change_impact(project, model, replacement)


def materialize_marts(
    spark: SparkSession,
    location: Location,
    target: str | None = None,
    as_of: datetime | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Write the three marts as tables and return monthly control totals read back from them.

    If ``namespace`` is given, the tables are also registered there for other sessions to query.
    """
    if namespace and not target:
        raise ValueError("Tables that are named in the catalog need a target")
    project = Project(spark, location, with_stored_marts(shop_models(as_of)), target)
    project.run(*MART_KEYS)
    if namespace:
        for name in MART_KEYS:
            project.table(name).register(f"{namespace}.{name}")

    def compute_control_totals(name: str, amount_col: str) -> DataFrame:
        mart_df = project.table(name).read()
        has_order_date = "ordered_at" in mart_df.columns
        month = month_start("ordered_at") if has_order_date else lit(None).cast("date")
        return mart_df.groupBy(
            lit(name).alias("model_name"), month.alias("order_month")
        ).agg(F.count("*").alias("row_count"), F.sum(amount_col).alias("control_total"))

    return union_by_name(
        compute_control_totals(name, amount_col)
        for name, amount_col in CONTROL_TOTAL_COLUMNS.items()
    )
