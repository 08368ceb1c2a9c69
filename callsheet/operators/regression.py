"""Linear models, fitted by Spark ML and applied as plain column expressions."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callsheet.sources.parquet import replace_table
from callsheet.sources.tables import inline_table

INTERCEPT = "(intercept)"
# A small L2 penalty keeps weights finite when features are collinear or perfectly separate the classes.
RIDGE = 1e-4
# Further digits are floating-point noise that depends on task completion order.
WEIGHT_DECIMALS = 6


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one weight per feature column."""

    intercept: float
    weights: Mapping[str, float]

    def score(self) -> Column:
        """Return the predicted value, or the log odds for a logistic model."""
        terms = (
            F.col(feature).cast("double") * weight
            for feature, weight in self.weights.items()
        )
        return sum(terms, F.lit(self.intercept))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a table of ``term`` and ``weight``, overwriting ``path``."""
        terms = [(INTERCEPT, self.intercept), *self.weights.items()]
        replace_table(
            inline_table(spark, terms, "term string, weight double").coalesce(1), path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model."""
        weights = dict(spark.read.parquet(path).collect())
        return cls(weights.pop(INTERCEPT), weights)


def probability(log_odds: Column) -> Column:
    """Convert ``log_odds`` to a probability with the sigmoid function."""
    return 1 / (1 + F.exp(-log_odds))


def fit_least_squares(
    df: DataFrame, features: Sequence[str], label_col: str
) -> LinearModel:
    """Fit a linear regression using the normal equations. If ``df`` is empty, the model predicts 0."""
    if df.isEmpty():
        return LinearModel(0.0, {})
    estimator = LinearRegression(solver="normal", regParam=RIDGE)
    return _to_linear_model(
        estimator.fit(_to_training_data(df, features, label_col)), features
    )


def fit_logistic(
    df: DataFrame, features: Sequence[str], label_col: str, non_negative: bool = False
) -> LinearModel:
    """Fit a logistic regression on a boolean label; use the smoothed base rate if a class is absent."""
    positives, negatives = df.agg(
        F.count_if(label_col), F.count_if(~F.col(label_col))
    ).first()
    if not positives or not negatives:
        return LinearModel(math.log((positives + 1) / (negatives + 1)), {})
    estimator = LogisticRegression(regParam=RIDGE)
    if non_negative:
        estimator.setLowerBoundsOnCoefficients(
            Matrices.dense(1, len(features), [0.0] * len(features))
        )
    return _to_linear_model(
        estimator.fit(_to_training_data(df, features, label_col)), features
    )


def _to_training_data(
    df: DataFrame, features: Sequence[str], label_col: str
) -> DataFrame:
    vector = array_to_vector(
        F.array(*(F.col(feature).cast("double") for feature in features))
    )
    return df.select(
        vector.alias("features"), F.col(label_col).cast("double").alias("label")
    )


def _to_linear_model(model, features: Sequence[str]) -> LinearModel:
    weights = (
        round(float(weight), WEIGHT_DECIMALS) for weight in model.coefficients.toArray()
    )
    return LinearModel(
        round(model.intercept, WEIGHT_DECIMALS),
        dict(zip(features, weights, strict=True)),
    )
