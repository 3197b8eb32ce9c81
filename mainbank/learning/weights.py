"""Evaluate the manually set score weights by the predictive power and correlation of the contributions."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from mainbank.learning.linear import fit_unscaled_logistic
from mainbank.operators.combine import create_literal_df
from mainbank.plans.points import CONTRIBUTIONS
from mainbank.workspace import materialize


def calibrate_weights(
    panel: DataFrame, outcome_lines: DataFrame, penalty: float = 0.001
) -> DataFrame:
    """Estimate the change in log odds of a purchase in ``outcome_lines`` per 100 points of each contribution.

    Well-calibrated weights yield six similar coefficients. The result is empty unless the panel contains both
    buyers and non-buyers.
    """
    buyers = (
        outcome_lines.filter("units = 1")
        .selectExpr("customer_id", "true AS buys")
        .distinct()
    )
    train_df = materialize(
        panel.join(buyers, "customer_id", "left").selectExpr(
            "buys IS NOT NULL AS buys",
            *(f"{name} / 100 AS {name}" for name in CONTRIBUTIONS),
        )
    )
    num_examples, num_positives = train_df.selectExpr(
        "count(*)", "count_if(buys)"
    ).first()
    terms = {}
    if 0 < num_positives < num_examples:
        fitted = fit_unscaled_logistic(train_df, CONTRIBUTIONS, col("buys"), penalty)
        terms = {"intercept": fitted.intercept, **fitted.coefficients}
    return create_literal_df(
        panel.sparkSession,
        [
            (term, coefficient, num_examples, num_positives)
            for term, coefficient in terms.items()
        ],
        {
            "term": "string",
            "coefficient": "double",
            "examples": "bigint",
            "positives": "bigint",
        },
    )


def principal_components(panel: DataFrame) -> DataFrame:
    """Return the eigenvectors of the contributions' correlation matrix, ordered by descending eigenvalue.

    Signs are normalized so each vector's largest-magnitude loading is positive. Constant contributions are excluded.
    Customer rows are aggregated in Spark, so the driver only handles a matrix of at most 6x6.
    """
    names, correlation = _correlation_matrix(panel)
    eigenvalues, eigenvectors = np.linalg.eigh(correlation)
    rows = []
    for component, (eigenvalue, vector) in enumerate(
        zip(eigenvalues[::-1], eigenvectors.T[::-1]), start=1
    ):
        loadings = vector * np.sign(vector[np.abs(vector).round(12).argmax()])
        variance_share = max(eigenvalue, 0.0) / eigenvalues.sum()
        rows += [
            (component, name, loading, variance_share)
            for name, loading in zip(names, loadings)
        ]
    schema = {
        "component": "int",
        "contribution": "string",
        "loading": "double",
        "variance_share": "double",
    }
    return create_literal_df(panel.sparkSession, rows, schema)


def _correlation_matrix(panel: DataFrame) -> tuple[list[str], np.ndarray]:
    stats = panel.selectExpr(
        *(f"round(max({name}) - min({name}), 9) AS {name}" for name in CONTRIBUTIONS),
        *(
            f"covar_pop({a}, {b}) AS {a}_{b}"
            for a, b in combinations_with_replacement(CONTRIBUTIONS, 2)
        ),
    ).first()
    names = [name for name in CONTRIBUTIONS if stats[name]]
    covariance = np.zeros((len(names), len(names)))
    for (row, a), (column, b) in combinations_with_replacement(enumerate(names), 2):
        covariance[row, column] = covariance[column, row] = stats[f"{a}_{b}"]
    std_devs = np.sqrt(np.diag(covariance))
    return names, covariance / np.outer(std_devs, std_devs)
