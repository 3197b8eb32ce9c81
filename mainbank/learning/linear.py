"""Linear and logistic regression models whose predictions are native column expressions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, expr

from mainbank.functions.numbers import weighted_sum

DECIMALS = 7


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one coefficient per feature column."""

    intercept: float
    coefficients: dict[str, float] = field(default_factory=dict)

    def value(self) -> Column:
        return weighted_sum(self.coefficients.items()) + self.intercept

    def probability(self) -> Column:
        return 1 / (1 + exp(-self.value()))


def fit_ridge(
    train_df: DataFrame, feature_cols: Sequence[str], label: Column, penalty: float
) -> LinearModel:
    """Fit least squares with an L2 penalty on standardized features, in one pass over the training data."""
    regression = LinearRegression(solver="normal", regParam=penalty)
    return _to_rounded_model(
        regression.fit(_build_training_set(train_df, feature_cols, label)), feature_cols
    )


def fit_logistic(
    train_df: DataFrame, feature_cols: Sequence[str], label: Column, penalty: float
) -> LinearModel:
    """Fit a logistic regression with an L2 penalty on standardized features."""
    regression = LogisticRegression(regParam=penalty, tol=1e-9)
    return _to_rounded_model(
        regression.fit(_build_training_set(train_df, feature_cols, label)), feature_cols
    )


def fit_unscaled_logistic(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    label: Column,
    penalty: float,
    max_passes: int = 30,
) -> LinearModel:
    """Minimize the mean log loss plus ``penalty / 2`` times the sum of squared coefficients using Newton's method.

    Each iteration computes the gradient and Hessian in one aggregation. It converges in a few iterations regardless
    of feature scale, whereas MLlib's solver is slow to converge on low-variance features.
    """
    terms = ["1", *(f"`{name}`" for name in feature_cols)]
    upper_indices = np.triu_indices(len(terms))
    gradient_sql = ", ".join(f"sum((_p - _y) * {term}) / count(*)" for term in terms)
    hessian_sql = ", ".join(
        f"sum(_p * (1 - _p) * {terms[i]} * {terms[j]}) / count(*)"
        for i, j in zip(*upper_indices)
    )
    penalty_matrix = np.diag([0.0] + [penalty] * len(feature_cols))
    weights = np.zeros(len(terms))
    hessian = np.zeros_like(penalty_matrix)

    def build_model(params: np.ndarray) -> LinearModel:
        return LinearModel(
            float(params[0]), dict(zip(feature_cols, params[1:].tolist()))
        )

    for _ in range(max_passes):
        predictions = train_df.withColumns(
            {"_p": build_model(weights).probability(), "_y": label.cast("double")}
        )
        gradient, hessian_upper = predictions.selectExpr(
            f"array({gradient_sql})", f"array({hessian_sql})"
        ).first()
        hessian[upper_indices] = hessian.T[upper_indices] = hessian_upper
        step = np.linalg.solve(
            hessian + penalty_matrix, gradient + penalty_matrix @ weights
        )
        weights -= step
        if np.abs(step).max() < 1e-4:
            return build_model(weights.round(DECIMALS))
    raise RuntimeError(f"the logistic fit did not converge in {max_passes} passes")


def _build_training_set(
    df: DataFrame, feature_cols: Sequence[str], label: Column
) -> DataFrame:
    features = expr(f"array({', '.join(f'double(`{name}`)' for name in feature_cols)})")
    return df.select(
        array_to_vector(features).alias("features"), label.cast("double").alias("label")
    )


def _to_rounded_model(
    fitted: LinearRegressionModel | LogisticRegressionModel, feature_cols: Sequence[str]
) -> LinearModel:
    coefficients = fitted.coefficients.toArray().round(DECIMALS).tolist()
    return LinearModel(
        round(fitted.intercept, DECIMALS), dict(zip(feature_cols, coefficients))
    )
