"""Estimated income and share of wallet, the fraction of income that customers spend through the bank."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from mainbank.functions.numbers import MONEY_TYPE, clamp, safe_divide
from mainbank.model import DEFAULT_MODEL, IncomeRules, Model
from mainbank.operators.combine import salted_join, zero_fill
from mainbank.operators.slices import assign_periods
from mainbank.plans.keys import CUSTOMER_PERIOD


def customer_income(
    income_df: DataFrame, periods: Sequence[date], model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Return the income estimates for each period's month, clamped to the plausible range and not deduplicated."""
    clamped_income = clamp(
        col("income"), model.income.lowest, model.income.highest
    ).cast(MONEY_TYPE)
    estimates_df = assign_periods(
        income_df, "month", model.calendar.spans("income", periods)
    )
    return estimates_df.select(*CUSTOMER_PERIOD, clamped_income.alias("income"))


def distinct_incomes(estimates_df: DataFrame) -> DataFrame:
    """Return the distinct income estimates of each non-null customer, treating null income as 0."""
    return zero_fill(
        estimates_df.filter("customer_id IS NOT NULL"), ["income"]
    ).distinct()


def wallet_share(income_col: str, rules: IncomeRules) -> Column:
    """Return ``spend`` divided by ``income_col``, or 0 if there is no income. Net refunds make it negative."""
    share = safe_divide(col("spend"), col(income_col))
    return when(share > 1, float(rules.overspend_share)).otherwise(share)


def share_of_wallet(
    profile_df: DataFrame,
    estimates_df: DataFrame,
    rules: IncomeRules = DEFAULT_MODEL.income,
) -> DataFrame:
    """Compute ``wallet_share`` for every non-null customer with payments or income, one row per distinct income."""
    spend_df = profile_df.filter("customer_id IS NOT NULL").select(
        *CUSTOMER_PERIOD, "spend"
    )
    df = zero_fill(
        salted_join(spend_df, distinct_incomes(estimates_df), CUSTOMER_PERIOD, "full"),
        ["income", "spend"],
    )
    return df.withColumn("wallet_share", wallet_share("income", rules))
