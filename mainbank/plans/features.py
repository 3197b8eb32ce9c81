"""Build the feature table for scored customers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from mainbank.functions.numbers import zero_if_null
from mainbank.model import DEFAULT_MODEL, PRODUCTS, Model
from mainbank.operators.combine import (
    left_join_all,
    full_outer_join_all,
    salted_join,
    zero_fill,
)
from mainbank.operators.scaling import min_max_scale_per_period
from mainbank.periods import Span
from mainbank.plans.accounts import (
    account_months,
    account_usage,
    filter_qualifying_movements,
    join_account_holders,
)
from mainbank.plans.debt import DEBTS, debt_features, debt_share
from mainbank.plans.holdings import product_holdings
from mainbank.plans.income import customer_income, distinct_incomes, wallet_share
from mainbank.plans.keys import CUSTOMER_PERIOD
from mainbank.plans.payments import (
    common_categories,
    monthly_breadth,
    select_net_values,
    payment_lines,
    payment_profile,
)
from mainbank.sources import Sources
from mainbank.workspace import materialize

SCALED_ACTIVITY = ("account_txns", "payment_txns", "categories")
NORMS = tuple(f"{name}_norm" for name in SCALED_ACTIVITY)
ACTIVITY = ("account_txns", "payment_txns", "spend", "categories")
FEATURE_COLUMNS = (
    *CUSTOMER_PERIOD,
    *PRODUCTS,
    *DEBTS,
    "debt_share",
    *ACTIVITY,
    "income",
    "wallet_share",
    *NORMS,
)


class LedgerTotals(NamedTuple):
    """Monthly aggregates of the four ledgers needed for scoring, not yet assigned to periods."""

    account_months: DataFrame
    monthly_breadth: DataFrame


def ledger_totals(
    sources: Sources, windows: Iterable[Span], model: Model = DEFAULT_MODEL
) -> LedgerTotals:
    """Aggregate the ledger rows dated in any of ``windows``. Only this step reads transaction-level data."""
    filtered_sources = sources.dated(*windows)
    payments_df = select_net_values(
        payment_lines(filtered_sources, model.payments)
    ).drop("net_amount")
    return LedgerTotals(
        account_months(
            filter_qualifying_movements(
                filtered_sources["account_txns"], model.accounts
            )
        ).drop("amount"),
        monthly_breadth(payments_df, common_categories(sources, model.payments)),
    )


def activity_features(
    sources: Sources,
    periods: Sequence[date],
    model: Model = DEFAULT_MODEL,
    totals: LedgerTotals | None = None,
) -> list[DataFrame]:
    """Return the account usage and payment profile features, reusing precomputed ``totals`` if provided."""
    totals = totals or ledger_totals(
        sources, model.calendar.windows(periods).values(), model
    )
    holder_activity_df = join_account_holders(
        totals.account_months, sources["accounts"], periods, model
    )
    return [
        account_usage(holder_activity_df, model.accounts).drop("active_months"),
        payment_profile(totals.monthly_breadth, periods, model).drop("active_months"),
    ]


def scaled_activity(
    sources: Sources,
    periods: Sequence[date],
    model: Model = DEFAULT_MODEL,
    totals: LedgerTotals | None = None,
) -> DataFrame:
    """Compute ``ACTIVITY`` and ``NORMS`` for every non-null customer with movements or payments in a period.

    The min and max cover all activity, including unscored customers and rows with a null customer id. They are
    needed before any row can be scaled, so the activity is materialized to avoid scanning the ledgers twice.
    """
    activity_df = materialize(
        full_outer_join_all(
            activity_features(sources, periods, model, totals), CUSTOMER_PERIOD
        )
    )
    return min_max_scale_per_period(activity_df, SCALED_ACTIVITY).filter(
        "customer_id IS NOT NULL"
    )


def join_debt_and_activity(
    customers_df: DataFrame,
    activity_df: DataFrame,
    sources: Sources,
    periods: Sequence[date],
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Enrich ``customers_df`` with debt totals, ``debt_share`` and ``scaled_activity``, filling nulls with 0."""
    joined_df = left_join_all(
        customers_df,
        [*debt_features(sources, periods, model), activity_df],
        CUSTOMER_PERIOD,
    )
    return zero_fill(joined_df, [*DEBTS, *ACTIVITY, *NORMS]).withColumn(
        "debt_share", debt_share()
    )


def customer_features(
    sources: Sources,
    periods: Sequence[date],
    model: Model = DEFAULT_MODEL,
    totals: LedgerTotals | None = None,
) -> DataFrame:
    """Build one row per combination of a customer's distinct holdings rows and incomes, filling nulls with 0."""
    holdings_df = product_holdings(sources["holdings"], periods, model)
    df = join_debt_and_activity(
        holdings_df,
        scaled_activity(sources, periods, model, totals),
        sources,
        periods,
        model,
    )
    incomes_df = distinct_incomes(customer_income(sources["income"], periods, model))
    return (
        salted_join(df, incomes_df, CUSTOMER_PERIOD, "left", probe=True)
        .withColumns(
            {
                "income": zero_if_null("income").cast("double"),
                "wallet_share": wallet_share("income", model.income),
            }
        )
        .selectExpr(*FEATURE_COLUMNS)
    )
