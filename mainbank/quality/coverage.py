"""Coverage checks for ledger rows, category codes and customers excluded from scoring."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, lit, when

from mainbank.functions.conditions import first_failed_check
from mainbank.functions.dates import in_date_spans
from mainbank.functions.numbers import MONEY_TOTAL_TYPE, zero_if_null
from mainbank.functions.text import as_code, trim_whitespace
from mainbank.model import DEFAULT_MODEL, Model
from mainbank.operators.combine import union_by_name
from mainbank.operators.slices import get_latest_snapshot
from mainbank.periods import month_end
from mainbank.plans import accounts, payments
from mainbank.plans.debt import debt_features
from mainbank.plans.income import customer_income
from mainbank.sources import Sources

USED = "used"


def exclusion_funnel(
    sources: Sources, period: date, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Count rows and sum amounts by ledger and ``outcome``.

    The outcome is ``used``, or the name of the first period-close filter that the row fails.
    """
    in_window = in_date_spans("txn_date", model.calendar.window(period))

    def summarize_outcomes(
        ledger: str, filters: Mapping[str, Column], *keys: Column
    ) -> DataFrame:
        txns = sources[ledger].withColumn(
            "outcome", first_failed_check({"window": in_window, **filters}, USED)
        )
        return _count_and_sum(txns, "outcome", *keys).withColumn("ledger", lit(ledger))

    is_used = col("outcome") == USED
    owned = (
        accounts.get_account_holders(sources["accounts"], [period], model)
        .select("period", "account")
        .distinct()
    )
    account_outcomes = (
        summarize_outcomes(
            "account_txns",
            accounts.movement_filters(model.accounts),
            when(is_used, col("account_no")).alias("account_no"),
        )
        .withColumn("account", accounts.movement_join_key())
        .join(owned, "account", "left")
        .withColumn(
            "outcome",
            when(is_used & isnull("period"), "owner").otherwise(col("outcome")),
        )
    )
    partial_totals = union_by_name(
        [
            account_outcomes,
            summarize_outcomes("debit_txns", payments.debit_filters(model.payments)),
            summarize_outcomes("credit_txns", payments.credit_filters(model.payments)),
            summarize_outcomes("wallet_txns", payments.wallet_filters(model.payments)),
        ]
    )
    return _merge_partial_totals(partial_totals, "ledger", "outcome")


def category_code_coverage(sources: Sources, model: Model = DEFAULT_MODEL) -> DataFrame:
    """Count rows and sum amounts by card channel and category code, with lookup match counts and an override flag.

    ``map_rows`` is the number of lookup rows that the period close matches. A higher ``numeric_map_rows`` means the
    code fails to match only because of its formatting, such as leading zeros.
    """
    raw_totals = union_by_name(
        _count_and_sum(sources[f"{channel}_txns"], "category_code").selectExpr(
            f"'{channel}' AS channel",
            "string(category_code) AS code",
            "row_count",
            "amount",
        )
        for channel in ("debit", "credit")
    )
    code_totals = _merge_partial_totals(
        raw_totals, "channel", trim_whitespace("code").alias("code")
    ).withColumn("category_code", as_code("code"))
    match_counts = (
        sources["category_map"]
        .groupBy("category_code")
        .agg(count("*").alias("matches"))
    )
    is_canonical = col("code") == col("category_code").cast("string")
    is_overridden = col("category_code").isin(
        payments.override_codes(sources["merchants"], model.payments)
    )
    return code_totals.join(match_counts, "category_code", "left").select(
        "channel",
        "code",
        "row_count",
        "amount",
        when(is_canonical, zero_if_null("matches")).otherwise(0).alias("map_rows"),
        zero_if_null("matches").alias("numeric_map_rows"),
        is_overridden.eqNullSafe(True).alias("overridden"),
    )


def unscored_customers(
    sources: Sources, period: date, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Find customers with debt, activity or income who are missing from the month-end holdings snapshot.

    ``last_listed`` is the customer's latest holdings load date up to month end; ``next_listed`` is the first after it.
    """
    windowed = sources.dated(model.calendar.window(period))
    months = accounts.account_months(
        accounts.filter_qualifying_movements(windowed["account_txns"], model.accounts)
    )
    market_debt, own_debt = debt_features(sources, [period], model)
    feature_inputs = {
        "in_market_debt": market_debt,
        "in_own_debt": own_debt,
        "in_account_usage": accounts.join_account_holders(
            months, sources["accounts"], [period], model
        ),
        "in_payments": payments.payment_lines(windowed, model.payments),
        "in_income": customer_income(sources["income"], [period], model),
    }
    scored = get_latest_snapshot(
        sources["holdings"], "load_date", model.calendar.spans("holdings", [period])
    )
    dfs_by_flag = {**feature_inputs, "scored": scored}
    occurrences = union_by_name(
        [
            *(
                df.selectExpr("customer_id", f"{index} AS place")
                for index, df in enumerate(dfs_by_flag.values())
            ),
            sources["holdings"].select("customer_id", "load_date"),
        ]
    )
    loaded_by_month_end = col("load_date") <= month_end(period)
    return (
        occurrences.filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            *(
                expr(f"any(place <=> {index}) AS {name}")
                for index, name in enumerate(dfs_by_flag)
            ),
            F.max(when(loaded_by_month_end, col("load_date"))).alias("last_listed"),
            F.min(when(~loaded_by_month_end, col("load_date"))).alias("next_listed"),
        )
        .filter(f"NOT scored AND ({' OR '.join(feature_inputs)})")
        .drop("scored")
    )


def _count_and_sum(df: DataFrame, *keys: Column | str) -> DataFrame:
    return df.groupBy(*keys).agg(
        count("*").alias("row_count"), F.sum("amount").alias("amount")
    )


def _merge_partial_totals(partial_totals: DataFrame, *keys: Column | str) -> DataFrame:
    return partial_totals.groupBy(*keys).agg(
        F.sum("row_count").alias("row_count"),
        F.sum("amount").cast(MONEY_TOTAL_TYPE).alias("amount"),
    )
