"""Account usage features.

Movements are aggregated per account and month before the join to account holders, so even the busiest account
contributes only a few rows to the join.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, floor, lit

from mainbank.functions.conditions import passes_all
from mainbank.functions.counts import count_distinct_months
from mainbank.functions.dates import month_of, calendar_months_between
from mainbank.functions.numbers import MONEY_TOTAL_TYPE, cap
from mainbank.functions.text import code_in, contains_any, numeric_join_key
from mainbank.model import DEFAULT_MODEL, AccountRules, Model
from mainbank.operators.slices import get_latest_snapshot
from mainbank.plans.keys import CUSTOMER_PERIOD


def movement_join_key() -> Column:
    """Build the account join key for movements. Unparseable numbers get a non-null sentinel that matches no holder.

    Spark adds a null check for a nullable join key and would push it below the movement aggregation, which would
    parse the account number of every input row.
    """
    return coalesce(numeric_join_key("account_no"), lit("unreadable movement")).alias(
        "account"
    )


def holder_join_key() -> Column:
    """Build the account join key for holders. Unparseable numbers get a sentinel that matches no movement."""
    return coalesce(numeric_join_key("account_no"), lit("unreadable holder")).alias(
        "account"
    )


def movement_filters(rules: AccountRules) -> dict[str, Column]:
    """Return the predicates for a qualifying movement: not reversed, has a usage or deposit code, and not salary."""
    return {
        "reversal": col("reversal") == rules.not_reversed,
        "txn_code": code_in("txn_code", [rules.deposit_code, *rules.usage_codes]),
        "description": ~_is_deposit(rules)
        | ~contains_any("description", rules.salary_fragments),
    }


def filter_qualifying_movements(
    account_txns_df: DataFrame, rules: AccountRules
) -> DataFrame:
    """Return the movements that count as account usage. Deposits with a null description are excluded."""
    return account_txns_df.filter(passes_all(movement_filters(rules)))


def filter_salary_deposits(
    account_txns_df: DataFrame, rules: AccountRules
) -> DataFrame:
    """Return the unreversed deposits whose description contains a salary keyword."""
    is_salary = _is_deposit(rules) & contains_any("description", rules.salary_fragments)
    return account_txns_df.filter((col("reversal") == rules.not_reversed) & is_salary)


def account_months(movements_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate ``txn_count``, ``amount`` and any ``extra_aggs`` per raw account number and month."""
    return movements_df.groupBy("account_no", month_of("txn_date").alias("month")).agg(
        count("*").alias("txn_count"), F.sum("amount").alias("amount"), *extra_aggs
    )


def get_account_holders(
    accounts_df: DataFrame, periods: Sequence[date], model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Return holders from the latest accounts snapshot on or before each period's first day, including duplicates."""
    snapshot_df = get_latest_snapshot(
        accounts_df, "load_date", model.calendar.spans("accounts", periods)
    )
    return snapshot_df.filter("account_no IS NOT NULL").select(
        "period", holder_join_key(), "customer_id"
    )


def join_account_holders(
    monthly_df: DataFrame,
    accounts_df: DataFrame,
    periods: Sequence[date],
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Join each ``account_months`` row to the holder rows of every period whose window contains its month.

    An account's movements are attributed in full to each joint holder. Movements without a holder are dropped.
    """
    return (
        monthly_df.withColumn("account", movement_join_key())
        .join(get_account_holders(accounts_df, periods, model), "account")
        .filter(
            calendar_months_between("month", "period").between(
                0, model.calendar.window_months - 1
            )
        )
    )


def monthly_account_activity(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Sum the output of ``join_account_holders`` per period, customer and month, with any ``extra_aggs``."""
    return df.groupBy(*CUSTOMER_PERIOD, "month").agg(
        F.sum("txn_count").alias("txn_count"),
        F.sum("amount").cast(MONEY_TOTAL_TYPE).alias("amount"),
        *extra_aggs,
    )


def account_usage(df: DataFrame, rules: AccountRules) -> DataFrame:
    """Compute ``account_txns`` from ``join_account_holders`` rows: mean count per active month, floored and capped."""
    active_months = count_distinct_months()
    avg_txns = cap(floor(F.sum("txn_count") / active_months), rules.txns_cap).cast(
        "double"
    )
    return df.groupBy(*CUSTOMER_PERIOD).agg(
        active_months.alias("active_months"), avg_txns.alias("account_txns")
    )


def _is_deposit(rules: AccountRules) -> Column:
    # The substring check short-circuits, so most rows skip the cost of parsing the code as a number.
    return col("txn_code").contains(str(rules.deposit_code)) & code_in(
        "txn_code", [rules.deposit_code]
    )
