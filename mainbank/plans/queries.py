"""Queries that run each step of the scoring pipeline on a directory of source tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from mainbank.defaults import HISTORY_PERIODS, PERIOD
from mainbank.functions.text import as_code
from mainbank.model import DEFAULT_MODEL, Model
from mainbank.plans import (
    accounts,
    debt,
    features,
    holdings,
    income,
    panel,
    payments,
    scenarios,
    scores,
)
from mainbank.sources import Sources


def product_holdings(
    spark: SparkSession,
    data_dir: str,
    period: date = PERIOD,
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Return month-end product flags per customer. These rows define the scored population."""
    return holdings.product_holdings(
        Sources.from_folder(spark, data_dir)["holdings"], [period], model
    )


def market_debt_totals(
    spark: SparkSession,
    data_dir: str,
    period: date = PERIOD,
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Return each customer's total debt across all lenders."""
    return debt.market_debt_totals(
        Sources.from_folder(spark, data_dir)["market_debt"], [period], model
    )


def own_debt_totals(
    spark: SparkSession,
    data_dir: str,
    period: date = PERIOD,
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Return each customer's debt with the bank and its card business."""
    return debt.own_debt_totals(
        Sources.from_folder(spark, data_dir)["own_debt"], [period], model
    )


def share_of_debt(
    spark: SparkSession,
    data_dir: str,
    period: date = PERIOD,
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Return the share of each customer's consumer debt held by this institution."""
    return debt.share_of_debt(
        Sources.from_folder(spark, data_dir), [period], model
    ).drop("period")


def qualifying_account_txns(
    spark: SparkSession, data_dir: str, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Return the account movements that qualify as account usage, across all dates."""
    movements = accounts.filter_qualifying_movements(
        Sources.from_folder(spark, data_dir)["account_txns"], model.accounts
    )
    return movements.select(
        "txn_id",
        "account_no",
        "txn_date",
        as_code("txn_code").cast("int").alias("code"),
        "amount",
    )


def monthly_account_activity(
    spark: SparkSession,
    data_dir: str,
    period: date = PERIOD,
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Aggregate qualifying movements in the scoring window by account holder and month."""
    return accounts.monthly_account_activity(
        _load_movements_with_holders(spark, data_dir, period, model)
    ).drop("period")


def account_usage(
    spark: SparkSession,
    data_dir: str,
    period: date = PERIOD,
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Return each customer's average monthly account movements, ordered by customer."""
    usage = accounts.account_usage(
        _load_movements_with_holders(spark, data_dir, period, model), model.accounts
    )
    return usage.drop("period").orderBy("customer_id")


def debit_spend(
    spark: SparkSession,
    data_dir: str,
    period: date = PERIOD,
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Sum debit-card spend in the scoring window by month, customer and category, net of reversals."""
    return _aggregate_spend(
        payments.debit_lines(
            _load_window_sources(spark, data_dir, period, model), model.payments
        )
    )


def credit_spend(
    spark: SparkSession,
    data_dir: str,
    period: date = PERIOD,
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Sum credit-card spend in the scoring window by month, primary cardholder and category, net of refunds."""
    return _aggregate_spend(
        payments.credit_lines(
            _load_window_sources(spark, data_dir, period, model), model.payments
        )
    )


def wallet_spend(
    spark: SparkSession,
    data_dir: str,
    period: date = PERIOD,
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Sum wallet spend in the scoring window by month, customer and category, net of reversals and voids."""
    return _aggregate_spend(
        payments.wallet_lines(
            _load_window_sources(spark, data_dir, period, model), model.payments
        )
    )


def monthly_payment_breadth(
    spark: SparkSession, data_dir: str, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Return category count, net spend and net payment count per customer and month, for all channels and months."""
    return _compute_monthly_breadth(Sources.from_folder(spark, data_dir), model).drop(
        "net_cents"
    )


def payment_profile(
    spark: SparkSession,
    data_dir: str,
    period: date = PERIOD,
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Return each customer's average category count, spend and payment count per active month."""
    breadth = _compute_monthly_breadth(
        _load_window_sources(spark, data_dir, period, model), model
    )
    return payments.payment_profile(breadth, [period], model).drop("period")


def customer_income(
    spark: SparkSession,
    data_dir: str,
    period: date = PERIOD,
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Return the period's income estimates that fall within the plausible range."""
    return income.customer_income(
        Sources.from_folder(spark, data_dir)["income"], [period], model
    ).drop("period")


def share_of_wallet(
    spark: SparkSession,
    data_dir: str,
    period: date = PERIOD,
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Return the share of each customer's income that is spent through the bank."""
    sources = _load_window_sources(spark, data_dir, period, model)
    profile = payments.payment_profile(
        _compute_monthly_breadth(sources, model), [period], model
    )
    shares = income.share_of_wallet(
        profile,
        income.customer_income(sources["income"], [period], model),
        model.income,
    )
    return shares.select("customer_id", "income", "spend", "wallet_share")


def normalized_activity(
    spark: SparkSession,
    data_dir: str,
    period: date = PERIOD,
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Return the account movement, payment and category features, each min-max scaled to [0, 1]."""
    activity = features.scaled_activity(
        Sources.from_folder(spark, data_dir), [period], model
    )
    return activity.select("customer_id", *features.NORMS)


def customer_features(
    spark: SparkSession,
    data_dir: str,
    period: date = PERIOD,
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Return the full feature set for each scored customer."""
    return features.customer_features(
        Sources.from_checked_folder(spark, data_dir), [period], model
    )


def component_scores(
    spark: SparkSession,
    data_dir: str,
    period: date = PERIOD,
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Return the reporting scores for holdings, debt, account usage and payments."""
    return scores.component_scores(
        Sources.from_checked_folder(spark, data_dir), [period], model
    ).drop("period")


def primacy_score(
    spark: SparkSession,
    data_dir: str,
    period: date = PERIOD,
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Preview the score rows that the period close would produce, without writing them."""
    return scores.primacy_scores(
        Sources.from_checked_folder(spark, data_dir), [period], model
    )


def customer_score_panel(
    spark: SparkSession,
    data_dir: str,
    periods: Sequence[date] = HISTORY_PERIODS,
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Return one score per customer and month, with its six contributions."""
    sources = Sources.from_checked_folder(spark, data_dir)
    return panel.customer_panel(sources, periods, model).select(*panel.SCORE_COLUMNS)


def model_scenarios(
    spark: SparkSession,
    data_dir: str,
    period: date = PERIOD,
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Compare scores under the baseline model and its three standard variants."""
    models = {
        name: model.changed(changes)
        for name, changes in scenarios.STANDARD_CHANGES.items()
    }
    return scenarios.compare_models(
        Sources.from_checked_folder(spark, data_dir), period, models
    )


def _load_window_sources(
    spark: SparkSession, data_dir: str, period: date, model: Model
) -> Sources:
    return Sources.from_folder(spark, data_dir).dated(model.calendar.window(period))


def _load_movements_with_holders(
    spark: SparkSession, data_dir: str, period: date, model: Model
) -> DataFrame:
    sources = _load_window_sources(spark, data_dir, period, model)
    months = accounts.account_months(
        accounts.filter_qualifying_movements(sources["account_txns"], model.accounts)
    )
    return accounts.join_account_holders(months, sources["accounts"], [period], model)


def _aggregate_spend(lines: DataFrame) -> DataFrame:
    return payments.sum_by_category_month(payments.select_net_values(lines)).drop(
        "net_cents"
    )


def _compute_monthly_breadth(sources: Sources, model: Model) -> DataFrame:
    return payments.monthly_breadth(
        payments.select_net_values(payments.payment_lines(sources, model.payments))
    )
