"""Tests for the ML models: holdout accuracy on the test dataset, convergence to exact optima, and degenerate inputs."""

from __future__ import annotations

from collections import defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.clustering import KMeans

from mainbank.definitions import get_statement_sql
from mainbank.learning import queries, segments
from mainbank.learning.linear import fit_unscaled_logistic
from mainbank.learning.risk import predict_downgrade_risk
from mainbank.model import DEFAULT_MODEL, PRODUCTS
from mainbank.plans.points import CONTRIBUTIONS
from mainbank.registry import discover_queries
from tests.support import (
    DECEMBER,
    JANUARY,
    run_sql,
    get_test_data_dir,
    to_sorted_tuples,
)

OCTOBER = date(2023, 10, 1)


@pytest.fixture(scope="module")
def folder():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="module")
def panel(folder):
    return run_reference_sql(folder, "customer_score_panel")


def run_reference_sql(folder, name):
    return run_sql(folder, get_statement_sql(name)).to_pandas()


def run_twice(query, spark, folder):
    first, second = (query(spark, folder).toArrow() for _ in range(2))
    assert to_sorted_tuples(first) == to_sorted_tuples(second)
    return first.to_pandas()


def test_income_imputation_beats_median_baseline_on_holdout(spark, folder, panel):
    result = (
        run_twice(queries.income_imputation, spark, folder)
        .set_index("customer_id")
        .sort_index()
    )
    assert list(result.index) == sorted(panel[panel.period == JANUARY].customer_id)
    incomes = (
        run_reference_sql(folder, "customer_income")
        .dropna()
        .groupby("customer_id")
        .income.max()
        .reindex(result.index)
    )
    assert result.income.dropna().to_dict() == incomes.dropna().to_dict()
    assert list(result.split) == list(
        np.select([incomes.isna(), result.index % 5 == 0], ["missing", "test"], "train")
    )
    assert result.predicted_income.between(150_000, 15_000_000).all()
    log_income = np.log(result.income.astype(float))
    is_holdout = result.split == "test"
    mae = (log_income - np.log(result.predicted_income))[is_holdout].abs().mean()
    assert (
        mae
        <= 0.92
        * (log_income - log_income[result.split == "train"].median())[is_holdout]
        .abs()
        .mean()
    )


def test_downgrade_risk_meets_auc_threshold_without_label_leakage(spark, folder, panel):
    result = (
        queries.tier_downgrade_risk(spark, folder)
        .toPandas()
        .set_index("customer_id")
        .sort_index()
    )
    levels = panel.assign(level=panel.tier.map(DEFAULT_MODEL.tiers.labels.index))
    levels = levels.pivot(index="customer_id", columns="period", values="level")
    levels = levels[levels[DECEMBER] > 0]
    assert (
        result.downgraded.to_dict()
        == (~(levels[JANUARY] >= levels[DECEMBER])).to_dict()
    )
    assert result.risk.between(0, 1).all()
    assert (
        np.greater.outer(
            result.risk[result.downgraded].values,
            result.risk[~result.downgraded].values,
        ).mean()
        >= 0.70
    )
    point_in_time_df = predict_downgrade_risk(
        spark.createDataFrame(panel[panel.period < JANUARY]),
        DECEMBER,
        DEFAULT_MODEL.tiers,
    )
    assert dict(
        to_sorted_tuples(point_in_time_df, "customer_id", "risk")
    ) == pytest.approx(result.risk.to_dict(), abs=1e-9)


def test_segments_are_compact_deterministic_and_numbered_by_size(spark, folder):
    result = (
        run_twice(queries.spend_segments, spark, folder)
        .set_index("customer_id")
        .sort_index()
    )
    lines = run_reference_sql(folder, "window_lines").query("units == 1")
    counts = pd.crosstab(lines.customer_id, lines.category)
    counts = counts[counts.sum(axis=1) >= 5]
    assert result.purchases.to_dict() == counts.sum(axis=1).to_dict()
    profiles = counts.div(counts.sum(axis=1), axis=0)
    centroids = profiles.groupby(result.segment.values).mean()
    distances = ((profiles.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assert list(centroids.index) == [1, 2, 3, 4, 5, 6]
    assert result.groupby("segment").size().is_monotonic_decreasing
    assert result.distance.values == pytest.approx(
        distances[np.arange(len(result)), result.segment - 1], abs=1e-10
    )
    assert (distances.argmin(axis=1) + 1 == result.segment).mean() >= 0.95
    assert (
        result.distance.sum() <= 0.75 * ((profiles - profiles.mean()) ** 2).values.sum()
    )


def test_empty_clusters_are_reseeded_while_distinct_profiles_remain(
    spark, tables, monkeypatch
):
    monkeypatch.setattr(
        segments, "KMeans", lambda **kwargs: KMeans(**{**kwargs, "k": 2})
    )
    codes_by_customer = {
        1: "11111",
        2: "22222",
        3: "1111111111",
        4: "11122",
        5: "33333",
        6: "1234",
    }
    folder = tables(
        category_map=[
            {"category_code": code, "category": f"C{code}"} for code in range(5)
        ],
        debit_txns=[
            {"customer_id": customer_id, "category_code": code}
            for customer_id, codes in codes_by_customer.items()
            for code in codes
        ],
    )
    result = to_sorted_tuples(
        queries.spend_segments(spark, folder), "customer_id", "segment", "distance"
    )
    assert result == [(1, 1, 0), (2, 2, 0), (3, 1, 0), (4, 3, 0), (5, 4, 0)]


@pytest.mark.parametrize("codes", ["1", "111", "1221"])
def test_fewer_profiles_than_segments(spark, tables, codes):
    folder = tables(
        category_map=[{}, {"category_code": 2, "category": "B"}],
        debit_txns=[
            {"customer_id": customer_id, "category_code": code}
            for customer_id, code in enumerate(codes)
        ]
        * 5,
    )
    result = to_sorted_tuples(
        queries.spend_segments(spark, folder), "customer_id", "segment", "distance"
    )
    assert result == [
        (customer_id, int(code), 0) for customer_id, code in enumerate(codes)
    ]


def test_offers_exclude_held_products_and_meet_recall_threshold(spark, folder):
    result = run_twice(queries.next_product_offers, spark, folder)
    holdings = {OCTOBER: defaultdict(set), JANUARY: defaultdict(set)}
    for row in (
        run_reference_sql(folder, "holdings_by_close").dropna().to_dict("records")
    ):
        if row["period"] in holdings:
            holdings[row["period"]][row["customer_id"]] |= {
                product for product in PRODUCTS if row[product] >= 1
            }
    assert set(result.customer_id) <= set(holdings[OCTOBER])
    for customer_id, products in holdings[OCTOBER].items():
        offers = result[result.customer_id == customer_id].sort_values(
            ["propensity", "product"], ascending=[False, True]
        )
        assert list(offers.position) == [1, 2, 3][: len(PRODUCTS) - len(products)]
        assert offers["product"].is_unique and not products & set(offers["product"])
        assert list(offers.taken) == [
            product in holdings[JANUARY][customer_id] for product in offers["product"]
        ]
    acquired_count = sum(
        len(holdings[JANUARY][customer_id] - products)
        for customer_id, products in holdings[OCTOBER].items()
    )
    assert result.taken.sum() >= 0.42 * acquired_count


def test_calibration_matches_newtons_method(spark, folder, panel):
    examples = panel[panel.period == OCTOBER]
    lines = run_reference_sql(folder, "payment_lines")
    labels = examples.customer_id.isin(
        lines[(lines.month == JANUARY) & (lines.units == 1)].customer_id
    ).values
    x = np.column_stack([np.ones(len(labels)), examples[list(CONTRIBUTIONS)] / 100])
    weights = np.zeros(7)
    ridge = np.diag([0] + [0.001] * 6) * len(labels)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        weights -= np.linalg.solve(
            x.T * p * (1 - p) @ x + ridge, x.T @ (p - labels) + ridge @ weights
        )
    result = queries.score_weight_calibration(spark, folder).toArrow()
    expected = dict(zip(("intercept", *CONTRIBUTIONS), weights))
    assert dict(to_sorted_tuples(result, "term", "coefficient")) == pytest.approx(
        expected, abs=0.002
    )
    assert set(to_sorted_tuples(result, "examples", "positives")) == {
        (len(labels), labels.sum())
    }


def test_unscaled_logistic_converges_quickly_with_low_variance_features(spark):
    rng = np.random.default_rng(0)
    examples = pd.DataFrame(
        rng.normal(size=(300, 3)) * [2, 1e-6, 0], columns=["wide", "narrow", "constant"]
    )
    labels = examples.wide + rng.normal(size=300) > -1
    train_df = spark.createDataFrame(examples.assign(label=labels))
    model = fit_unscaled_logistic(
        train_df, list(examples), train_df["label"], penalty=0.001, max_passes=12
    )
    weights = np.array(list(model.coefficients.values()))
    residuals = (
        1 / (1 + np.exp(-examples.values @ weights - model.intercept)) - labels.values
    )
    assert [
        residuals.mean(),
        *(examples.values.T @ residuals / 300 + 0.001 * weights),
    ] == pytest.approx([0] * 4, abs=1e-6)


def test_pca_reconstructs_correlation_matrix(spark, folder, panel):
    result = queries.score_principal_components(spark, folder).toPandas()
    loadings = result.pivot(
        index="component", columns="contribution", values="loading"
    )[list(CONTRIBUTIONS)].values
    variance_shares = result.groupby("component").variance_share.first()
    correlation = panel[panel.period == JANUARY][list(CONTRIBUTIONS)].corr().values
    assert loadings.T @ np.diag(6 * variance_shares) @ loadings == pytest.approx(
        correlation
    )
    assert loadings @ loadings.T == pytest.approx(np.eye(6))
    assert variance_shares.is_monotonic_decreasing
    assert (loadings.max(axis=1) == np.abs(loadings).max(axis=1)).all()


def test_pca_drops_constant_contributions_and_breaks_sign_ties_by_first_loading(
    spark, tables
):
    folder = tables(
        holdings=[{}, {"customer_id": 2, "savings": 1}], market_debt=[{}], own_debt=[{}]
    )
    result = to_sorted_tuples(queries.score_principal_components(spark, folder))
    assert [
        (component, name, loading > 0, round(share, 9))
        for component, name, loading, share in result
    ] == [
        (1, "debt_points", False, 1),
        (1, "product_points", True, 1),
        (2, "debt_points", True, 0),
        (2, "product_points", True, 0),
    ]


@pytest.mark.parametrize(
    ("earner", "predicted"),
    [(5, 150_000), (1, 1_000_000)],
    ids=["nobody trains", "one trains"],
)
def test_imputation_with_zero_or_one_training_row(spark, tables, earner, predicted):
    folder = tables(holdings=[{}, {"customer_id": 5}], income=[{"customer_id": earner}])
    result = queries.income_imputation(spark, folder).toPandas()
    assert list(result.predicted_income) == pytest.approx([predicted] * 2)


@pytest.mark.parametrize("name", discover_queries("learning"))
def test_empty_input_returns_no_rows(spark, tables, name):
    assert discover_queries()[name](spark, tables()).collect() == []
