"""Preview how a change to one model would affect mart metrics before it is released."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

from tillbook.operators.keyed import union_by_name
from tillbook.plans.project import Project

# The key column and metric columns of each mart to compare.
MART_METRICS = {
    "fct_orders": ("order_id", ["order_cost"]),
    "dim_customers": ("customer_id", ["lifetime_spend_pretax", "lifetime_spend"]),
}


def change_impact(
    project: Project,
    model: str,
    replacement: Callable[..., DataFrame],
    metrics: Mapping[str, tuple[str, Sequence[str]]] = MART_METRICS,
) -> DataFrame:
    """Return one row per mart, key and metric that would differ from the published value."""
    trial_dfs = project.trial(model, replacement)
    diffs = []
    for mart, (key, columns) in metrics.items():
        published_df = project.spark.table(mart)
        diff_df = diff_metrics(
            published_df, trial_dfs.get(mart, published_df), key, columns
        )
        labeled_df = diff_df.select(lit(mart).alias("model_name"), "*")
        diffs.append(labeled_df if mart in trial_dfs else labeled_df.limit(0))
    return union_by_name(diffs)


def diff_metrics(
    before_df: DataFrame, after_df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Compare two builds with an aggregate instead of a join, so duplicate keys don't fan out."""
    sides = {"value_before": before_df, "value_after": after_df}
    combined_df = union_by_name(
        (df.select(key, struct(*columns).alias(side)) for side, df in sides.items()),
        fill_missing=True,
    )
    pairs = [
        struct(
            lit(name).alias("column_name"),
            *(F.max(f"{s}.{name}").alias(s) for s in sides),
        )
        for name in columns
    ]
    return (
        combined_df.groupBy(col(key).alias("row_id"))
        .agg(array(pairs).alias("pairs"))
        .select("row_id", inline("pairs"))
        .filter(~col("value_before").eqNullSafe(col("value_after")))
    )
