"""Linear models trained with MLlib, saved as human-readable JSON and scored with native column expressions."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routebook.folders import Journal
from routebook.workspace import materialize

_RIDGE_PENALTY = 1e-3
# Further digits only reflect task completion order and would make scores nondeterministic.
_DECIMALS = 6


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per feature column."""

    intercept: float
    weights: dict[str, float]

    def score(self) -> Column:
        """Return the intercept plus the weighted sum of a row's features."""
        return sum(
            (F.col(name) * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )

    def probability(self) -> Column:
        """Convert the score from log odds to a probability."""
        return 1 / (1 + F.exp(-self.score()))

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model as the latest version in ``model_dir``, retaining earlier versions."""
        Journal(spark, model_dir).append(asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> LinearModel:
        """Load the latest model version from ``model_dir``."""
        _, params = Journal(spark, model_dir).latest()
        if params is None:
            raise FileNotFoundError(f"no model is stored in {model_dir}")
        return cls(**params)


def fit_logistic(
    df: DataFrame, label_col: str, feature_cols: Sequence[str]
) -> LinearModel:
    """Fit a logistic regression on a boolean label. Fall back to the smoothed base rate if a class is missing."""
    training_df = _prepare_training_data(df, label_col, feature_cols)
    positives, total = training_df.agg(F.sum("label"), F.count("*")).fillna(0).first()
    if positives in (0, total):
        return LinearModel(math.log((positives + 1) / (total - positives + 1)), {})
    estimator = LogisticRegression(regParam=_RIDGE_PENALTY, tol=1e-5, maxIter=30)
    return _as_linear_model(estimator.fit(training_df), feature_cols)


def fit_linear(
    df: DataFrame, label_col: str, feature_cols: Sequence[str]
) -> LinearModel:
    """Fit a least-squares regression on a numeric label. A constant label gives an intercept-only model."""
    training_df = _prepare_training_data(df, label_col, feature_cols)
    min_label, max_label = (
        training_df.agg(F.min("label"), F.max("label")).fillna(0).first()
    )
    if min_label == max_label:
        return LinearModel(min_label, {})
    estimator = LinearRegression(regParam=_RIDGE_PENALTY, solver="normal")
    return _as_linear_model(estimator.fit(training_df), feature_cols)


def _prepare_training_data(
    df: DataFrame, label_col: str, feature_cols: Sequence[str]
) -> DataFrame:
    """Build labels and feature vectors, materialized because the optimizer makes multiple passes over them."""
    vector = array_to_vector(
        F.array(*(F.col(name).cast("double") for name in feature_cols))
    )
    return materialize(
        df.select(
            F.col(label_col).cast("double").alias("label"), vector.alias("features")
        )
    )


def _as_linear_model(
    model: LogisticRegressionModel | LinearRegressionModel, feature_cols: Sequence[str]
) -> LinearModel:
    weights = {
        name: round(float(weight), _DECIMALS)
        for name, weight in zip(feature_cols, model.coefficients)
    }
    return LinearModel(round(model.intercept, _DECIMALS), weights)
