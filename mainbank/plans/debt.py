"""Consumer debt features: debt across all lenders, debt with this institution, and the institution's share."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from mainbank.functions.numbers import (
    MONEY_TOTAL_TYPE,
    clamp,
    zero_if_below,
    safe_divide,
)
from mainbank.model import DEFAULT_MODEL, DebtRules, Model
from mainbank.operators.combine import full_outer_join_all, zero_fill
from mainbank.operators.slices import assign_periods
from mainbank.plans.keys import CUSTOMER_PERIOD
from mainbank.sources import Sources

DEBTS = ("market_debt", "bank_debt", "card_debt")


def sum_market_debt(
    debt_df: DataFrame, keys: Sequence[str], rules: DebtRules
) -> DataFrame:
    """Sum ``market_debt`` per key. Totals below the minimum are zeroed before conversion from thousands to units."""
    total = zero_if_below(F.sum("debt_thousands"), rules.minimum) * rules.market_unit
    return debt_df.groupBy(*keys).agg(total.cast(MONEY_TOTAL_TYPE).alias("market_debt"))


def sum_own_debt(
    debt_df: DataFrame, keys: Sequence[str], rules: DebtRules
) -> DataFrame:
    """Sum direct consumer ``bank_debt`` and ``card_debt`` per key, zeroing each total that is below the minimum."""

    def sum_entity_debt(entity: str) -> Column:
        return zero_if_below(
            F.sum(when(col("entity") == entity, col("amount"))), rules.minimum
        )

    return (
        debt_df.filter(
            (col("debtor_type") == rules.debtor_type)
            & (col("credit_type") == rules.credit_type)
        )
        .groupBy(*keys)
        .agg(
            sum_entity_debt(rules.bank_entity).alias("bank_debt"),
            sum_entity_debt(rules.card_entity).alias("card_debt"),
        )
    )


def market_debt_totals(
    report_df: DataFrame, periods: Sequence[date], model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Sum market debt per period and customer from the lagged report, with no fallback to older reports."""
    debt_df = assign_periods(
        report_df, "month", model.calendar.spans("market_debt", periods)
    )
    return sum_market_debt(debt_df, CUSTOMER_PERIOD, model.debt)


def own_debt_totals(
    report_df: DataFrame, periods: Sequence[date], model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Sum bank and card debt per period and customer from the lagged report."""
    debt_df = assign_periods(
        report_df, "month", model.calendar.spans("own_debt", periods)
    )
    return sum_own_debt(debt_df, CUSTOMER_PERIOD, model.debt)


def debt_features(
    sources: Sources, periods: Sequence[date], model: Model = DEFAULT_MODEL
) -> list[DataFrame]:
    """Return the market debt and own debt totals, each with one row per period and customer."""
    return [
        market_debt_totals(sources["market_debt"], periods, model),
        own_debt_totals(sources["own_debt"], periods, model),
    ]


def own_debt() -> Column:
    """Return the customer's total debt with this institution."""
    return expr("bank_debt + card_debt")


def debt_share() -> Column:
    """Return the ratio of own debt to market debt, clamped to [0, 1], or 0 if there is no market debt."""
    return clamp(safe_divide(own_debt(), col("market_debt")), 0.0, 1.0)


def share_of_debt(
    sources: Sources, periods: Sequence[date], model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Return the three debt totals and ``debt_share`` for every non-null customer in either report."""
    debt_df = full_outer_join_all(
        debt_features(sources, periods, model), CUSTOMER_PERIOD
    ).filter("customer_id IS NOT NULL")
    return zero_fill(debt_df, DEBTS).withColumn("debt_share", debt_share())
