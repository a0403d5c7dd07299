"""Fit a Spark ML model on feature expressions and use it to score another DataFrame.

Training data must have a ``label`` column. A short history may yield no training rows, so each
predictor takes a fallback estimate, ``untrained``.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, greatest, lit

# Just enough ridge penalty to keep strongly correlated features from making a fit unstable.
_L2_REG_PARAM = 1e-4


def feature_vector(features: Sequence[Column]) -> Column:
    return array_to_vector(array([feature.cast("double") for feature in features]))


def predict_probability(
    scoring_df: DataFrame,
    training_df: DataFrame,
    features: Sequence[Column],
    untrained: Column,
) -> DataFrame:
    """Fit a logistic regression and add the positive-class probability as ``estimate``."""
    if training_df.isEmpty():
        return scoring_df.withColumn("estimate", untrained)
    vector = feature_vector(features).alias("features")
    assembled = training_df.select(vector, col("label").cast("double"))
    model = LogisticRegression(regParam=_L2_REG_PARAM, family="binomial").fit(assembled)
    scored = model.transform(scoring_df.select("*", vector))
    return scored.select(
        *scoring_df.columns, vector_to_array("probability")[1].alias("estimate")
    )


def predict_amount(
    scoring_df: DataFrame,
    training_df: DataFrame,
    features: Sequence[Column],
    weight: Column,
    untrained: Column,
) -> DataFrame:
    """Fit weighted least squares with no intercept and add ``estimate``, floored at 0."""
    if training_df.filter(col("label") != 0).isEmpty():
        return scoring_df.withColumn("estimate", greatest(untrained, lit(0.0)))
    vector = feature_vector(features).alias("features")
    assembled = training_df.select(
        vector, col("label").cast("double"), weight.alias("weight")
    )
    regression = LinearRegression(
        weightCol="weight", fitIntercept=False, solver="normal"
    )
    scored = regression.fit(assembled).transform(scoring_df.select("*", vector))
    return scored.select(
        *scoring_df.columns, greatest("prediction", lit(0.0)).alias("estimate")
    )
