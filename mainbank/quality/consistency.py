"""Consistency checks within and across source tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, when

from mainbank.functions.baskets import PRODUCT_BITS, holds
from mainbank.functions.counts import count_distinct_months
from mainbank.functions.numbers import MONEY_TOTAL_TYPE, zero_if_null
from mainbank.functions.text import is_digits, normalize_digits
from mainbank.model import DEFAULT_MODEL, Model
from mainbank.operators.combine import union_by_name
from mainbank.plans.accounts import (
    account_months,
    filter_salary_deposits,
    join_account_holders,
)
from mainbank.plans.debt import own_debt, sum_market_debt, sum_own_debt
from mainbank.plans.holdings import customer_baskets
from mainbank.plans.keys import CUSTOMER_PERIOD
from mainbank.sources import Sources


def find_key_conflicts(sources: Sources) -> DataFrame:
    """Find duplicate keys that fan out transactions or score rows in joins.

    ``variants`` is 1 for exact duplicates. A higher value indicates conflicting rows or joint account holders.
    """
    accounts = (
        sources["accounts"]
        .filter(is_digits("account_no"))
        .withColumn("account_no", normalize_digits("account_no"))
    )
    return union_by_name(
        [
            _find_duplicate_keys(
                sources["holdings"], "holdings", "customer_id", "load_date"
            ),
            _find_duplicate_keys(sources["income"], "income", "customer_id", "month"),
            _find_duplicate_keys(accounts, "accounts", "account_no", "load_date"),
            _find_duplicate_keys(
                sources["category_map"], "category_map", "category_code"
            ),
        ]
    )


def find_debt_mismatches(sources: Sources, model: Model = DEFAULT_MODEL) -> DataFrame:
    """Find customers and report months where own debt exceeds market debt. The debt share cap masks these cases."""
    keys = ["customer_id", "month"]
    valid_filter = "customer_id IS NOT NULL AND day(month) = 1"
    own_totals = sum_own_debt(
        sources["own_debt"].filter(valid_filter), keys, model.debt
    )
    market_totals = sum_market_debt(
        sources["market_debt"].filter(valid_filter), keys, model.debt
    )
    reason = (
        when(isnull("market_debt"), "missing_in_market")
        .when(col("market_debt") == 0, "market_zero")
        .otherwise("exceeds_market")
    )
    return (
        own_totals.join(market_totals, keys, "left")
        .select(
            *keys,
            own_debt().cast(MONEY_TOTAL_TYPE).alias("own_debt"),
            "market_debt",
            (own_debt() - zero_if_null("market_debt"))
            .cast(MONEY_TOTAL_TYPE)
            .alias("excess"),
            reason.alias("reason"),
        )
        .filter("excess > 0")
    )


def reconcile_payroll_flags(
    sources: Sources, period: date, model: Model = DEFAULT_MODEL, min_months: int = 2
) -> DataFrame:
    """Reconcile each scored customer's payroll flag against the months with a salary deposit in their accounts."""
    deposits = filter_salary_deposits(
        sources.dated(model.calendar.window(period))["account_txns"], model.accounts
    )
    months = account_months(deposits, F.max("txn_date").alias("paid_on"))
    salaries = (
        join_account_holders(months, sources["accounts"], [period], model)
        .groupBy(*CUSTOMER_PERIOD)
        .agg(
            count_distinct_months().alias("salary_months"),
            F.max("paid_on").alias("last_salary_date"),
        )
    )
    is_flagged = col("flagged")
    has_salary = col("salary_months") >= min_months
    status = (
        when(is_flagged & has_salary, "confirmed")
        .when(has_salary, "unflagged_salary")
        .when(is_flagged, "flag_without_salary")
        .otherwise("none")
    )
    return (
        customer_baskets(sources["holdings"], [period], model)
        .join(salaries, CUSTOMER_PERIOD, "left")
        .select(
            "customer_id",
            holds("basket", PRODUCT_BITS["payroll"]).alias("flagged"),
            zero_if_null("salary_months").alias("salary_months"),
            "last_salary_date",
        )
        .withColumn("status", status)
    )


def _find_duplicate_keys(
    df: DataFrame, source: str, key_col: str, date_col: str | None = None
) -> DataFrame:
    keys = [key_col, date_col] if date_col else [key_col]
    variants = (
        df.dropna(subset=keys).groupBy(*df.columns).agg(count("*").alias("copies"))
    )
    return (
        variants.groupBy(*keys)
        .agg(F.sum("copies").alias("row_count"), count("*").alias("variants"))
        .filter("row_count > 1")
        .selectExpr(
            f"'{source}' AS source",
            f"string({key_col}) AS key_text",
            f"date({date_col or 'NULL'}) AS key_date",
            "row_count",
            "variants",
        )
    )
