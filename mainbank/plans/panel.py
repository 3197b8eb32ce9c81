"""The customer *panel*: one score per non-null customer and period, broken down into its six contributions.

The published score table has a row for every combination of a customer's conflicting holdings rows and incomes. The
panel keeps the highest score and is the input to the reports and predictive models.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, greatest

from mainbank.functions.baskets import basket_from_flags
from mainbank.functions.numbers import zero_if_null
from mainbank.model import DEFAULT_MODEL, IncomeRules, Model
from mainbank.plans.debt import DEBTS
from mainbank.plans.features import (
    ACTIVITY,
    NORMS,
    join_debt_and_activity,
    scaled_activity,
)
from mainbank.plans.holdings import customer_baskets
from mainbank.plans.income import customer_income, wallet_share
from mainbank.plans.keys import CUSTOMER_PERIOD
from mainbank.plans.points import (
    CONTRIBUTIONS,
    behaviour_points,
    product_points,
    assign_tier,
    total_points,
)
from mainbank.sources import Sources

SCORE_COLUMNS = (*CUSTOMER_PERIOD, *CONTRIBUTIONS, "primacy_score", "tier")
_FEATURES = (*DEBTS, "debt_share", *ACTIVITY, "income", "wallet_share", *NORMS)


def customer_panel(
    sources: Sources,
    periods: Sequence[date],
    model: Model = DEFAULT_MODEL,
    activity_df: DataFrame | None = None,
) -> DataFrame:
    """Build the panel from the sources, reusing the output of ``scaled_activity`` if provided.

    The result has ``SCORE_COLUMNS``, the customer's ``basket`` and the maximum of each feature. Holdings and incomes
    are aggregated separately, so their conflicting rows cause no join fan-out.
    """
    activity_df = (
        scaled_activity(sources, periods, model) if activity_df is None else activity_df
    )
    baskets_df = customer_baskets(sources["holdings"], periods, model)
    incomes_df = _select_candidate_incomes(
        customer_income(sources["income"], periods, model), activity_df, model.income
    )
    df = join_debt_and_activity(baskets_df, activity_df, sources, periods, model).join(
        incomes_df, CUSTOMER_PERIOD, "left"
    )
    shares = [
        wallet_share(name, model.income)
        for name in incomes_df.columns
        if name not in CUSTOMER_PERIOD
    ]
    income_features = {
        "income": zero_if_null("income").cast("double"),
        "wallet_share": greatest(*shares),
    }
    return _with_score(df.withColumns(income_features), model)


def stored_panel(scores_df: DataFrame, model: Model = DEFAULT_MODEL) -> DataFrame:
    """Build the same panel from published score rows, for months that are already closed."""
    features_df = (
        scores_df.filter("customer_id IS NOT NULL")
        .groupBy(*CUSTOMER_PERIOD)
        .agg(
            bit_or(basket_from_flags()).alias("basket"),
            F.max(product_points(model)).alias("product_points"),
            *(F.max(name).alias(name) for name in _FEATURES),
        )
    )
    return _with_score(features_df, model)


def _select_candidate_incomes(
    estimates_df: DataFrame, activity_df: DataFrame, rules: IncomeRules
) -> DataFrame:
    """Select the income estimates that could maximize wallet share, per period and customer.

    The candidates are the maximum, the minimum and a null estimate, which counts as 0. The share can peak between
    these only when overspending is penalized, at the lowest income that is at least the spend.
    """
    bounds_df = estimates_df.groupBy(*CUSTOMER_PERIOD).agg(
        F.max("income").alias("income"),
        F.min("income").alias("lowest_known"),
        F.min(zero_if_null("income")).alias("lowest"),
    )
    if rules.overspend_share >= 1:
        return bounds_df
    covering_df = estimates_df.join(activity_df, CUSTOMER_PERIOD).filter(
        "income >= spend"
    )
    lowest_covering_df = covering_df.groupBy(*CUSTOMER_PERIOD).agg(
        F.min("income").alias("lowest_covering")
    )
    return bounds_df.join(lowest_covering_df, CUSTOMER_PERIOD, "left")


def _with_score(df: DataFrame, model: Model) -> DataFrame:
    return (
        df.withColumns(behaviour_points(model))
        .withColumn("primacy_score", total_points())
        .withColumn("tier", assign_tier("primacy_score", model.tiers))
        .selectExpr(*SCORE_COLUMNS, "basket", *_FEATURES)
    )
