"""Query entry points that run the ML models against a directory of source tables.

Where supported, pass ``scores`` (a score table's path or catalog name) to read stored scores instead of recomputing.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from mainbank.defaults import FIRST_MONTH, HISTORY_PERIODS, PERIOD
from mainbank.jobs.panels import load_panel
from mainbank.learning import income, offers, risk, segments, weights
from mainbank.model import DEFAULT_MODEL, Model
from mainbank.periods import month_range, month_span, shift_month
from mainbank.plans.holdings import customer_baskets
from mainbank.plans.payments import payment_lines
from mainbank.sources import Sources

HORIZON_MONTHS = 3


def income_imputation(
    spark: SparkSession,
    data_dir: str,
    period: date = PERIOD,
    model: Model = DEFAULT_MODEL,
    scores: str | None = None,
) -> DataFrame:
    """Predict income for every scored customer from their products, debts and spending."""
    return income.impute_income(
        load_panel(spark, data_dir, [period], model, scores), model.income
    )


def tier_downgrade_risk(
    spark: SparkSession,
    data_dir: str,
    periods: Sequence[date] = HISTORY_PERIODS,
    model: Model = DEFAULT_MODEL,
    scores: str | None = None,
) -> DataFrame:
    """Predict tier downgrade risk for the latest month with a known outcome."""
    panel = load_panel(spark, data_dir, periods, model, scores)
    return risk.predict_downgrade_risk(
        panel, shift_month(max(periods), -1), model.tiers
    )


def spend_segments(
    spark: SparkSession,
    data_dir: str,
    period: date = PERIOD,
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Cluster customers into six segments by their purchase categories in the period's window."""
    sources = Sources.from_folder(spark, data_dir).dated(model.calendar.window(period))
    return segments.segment_by_spend(payment_lines(sources, model.payments))


def next_product_offers(
    spark: SparkSession,
    data_dir: str,
    first: date = FIRST_MONTH,
    period: date = PERIOD,
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Backtest each customer's top three offers as of three months before ``period`` against actual uptake."""
    offer_period = shift_month(period, -HORIZON_MONTHS)
    holdings = Sources.from_folder(spark, data_dir)["holdings"]
    baskets = customer_baskets(
        holdings, [*month_range(first, offer_period), period], model
    )
    return offers.backtest_offers(baskets, offer_period, period)


def score_weight_calibration(
    spark: SparkSession,
    data_dir: str,
    period: date = PERIOD,
    model: Model = DEFAULT_MODEL,
    scores: str | None = None,
) -> DataFrame:
    """Estimate how strongly each score contribution, lagged three months, predicts a purchase in ``period``."""
    sources = Sources.from_folder(spark, data_dir)
    panel = load_panel(
        spark, data_dir, [shift_month(period, -HORIZON_MONTHS)], model, scores
    )
    return weights.calibrate_weights(
        panel, payment_lines(sources.dated(month_span(period)), model.payments)
    )


def score_principal_components(
    spark: SparkSession,
    data_dir: str,
    period: date = PERIOD,
    model: Model = DEFAULT_MODEL,
    scores: str | None = None,
) -> DataFrame:
    """Run PCA to measure redundancy among the six score contributions."""
    return weights.principal_components(
        load_panel(spark, data_dir, [period], model, scores)
    )
