"""Household reports. A household is a set of customers linked, directly or transitively, by joint accounts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, coalesce, col, count, expr, lit

from mainbank.functions.text import numeric_join_key
from mainbank.model import Tiers
from mainbank.operators.combine import with_group_totals
from mainbank.operators.components import connected_components
from mainbank.operators.slices import get_latest_snapshot
from mainbank.periods import Span
from mainbank.plans.debt import DEBTS, debt_share
from mainbank.plans.points import assign_tier
from mainbank.workspace import materialize


def build_households(accounts: DataFrame, as_of: date) -> DataFrame:
    """Return each holder's household id, member count and account count from the latest snapshot up to ``as_of``."""
    holders = _holders(accounts, as_of)
    customers = holders.groupBy("customer_id").agg(
        expr("count_if(customer_id = first_holder) AS first_held")
    )
    totals = {"members": (F.sum, lit(1)), "household_accounts": (F.sum, "first_held")}
    members = with_group_totals(
        _with_household(customers, holders), ["household_id"], totals, "customer_id"
    )
    return members.select("customer_id", "household_id", *totals)


def household_primacy(
    panel: DataFrame, accounts: DataFrame, period: date, tiers: Tiers
) -> DataFrame:
    """Return the highest score, distinct product count and combined debt share per household with a scored member."""
    members = _with_household(
        panel.filter(col("period") == period), _holders(accounts, period)
    )
    return (
        members.groupBy("household_id")
        .agg(
            count("*").alias("scored_members"),
            F.max("primacy_score").alias("best_score"),
            bit_count(bit_or("basket")).alias("products"),
            *(F.sum(debt).alias(debt) for debt in DEBTS),
        )
        .select(
            "household_id",
            "scored_members",
            "best_score",
            assign_tier("best_score", tiers).alias("best_tier"),
            "products",
            debt_share().alias("debt_share"),
        )
    )


def _holders(accounts: DataFrame, as_of: date) -> DataFrame:
    """Return one row per account and holder, with the account's smallest customer id as ``first_holder``.

    An edge from each holder to ``first_holder`` connects all of them without generating every pair.
    """
    snapshot = get_latest_snapshot(
        accounts, "load_date", {as_of: Span(date.min, as_of)}
    )
    account_holders = (
        snapshot.select(numeric_join_key("account_no").alias("account"), "customer_id")
        .dropna()
        .distinct()
    )
    edges = with_group_totals(
        account_holders,
        ["account"],
        {"first_holder": (F.min, "customer_id")},
        "customer_id",
    )
    return materialize(edges.select("customer_id", "first_holder"))


def _with_household(customers: DataFrame, holders: DataFrame) -> DataFrame:
    """Add ``household_id``: the smallest customer id in the household. Unlinked customers get their own id."""
    components = connected_components(holders, "customer_id", "first_holder").toDF(
        "customer_id", "root"
    )
    return customers.join(components, "customer_id", "left").withColumn(
        "household_id", coalesce("root", "customer_id")
    )
