"""Account ownership history (SCD Type 2) and point-in-time attribution of account activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    isnotnull,
    max_by,
    posexplode,
    sort_array,
)

from mainbank.functions.dates import month_of
from mainbank.functions.numbers import MONEY_TOTAL_TYPE
from mainbank.functions.text import is_digits, normalize_digits
from mainbank.operators.combine import create_literal_df, union_by_name
from mainbank.operators.runs import group_consecutive_runs
from mainbank.plans.accounts import holder_join_key, movement_join_key
from mainbank.workspace import materialize

OWNERSHIP_COLUMNS = {
    "account_number": "string",
    "customer_id": "bigint",
    "valid_from": "date",
    "valid_to": "date",
    "loads": "bigint",
}


def ownership_intervals(accounts: DataFrame) -> DataFrame:
    """Return one row per account, holder and run of consecutive loads. ``valid_to`` is exclusive; null if current."""
    holder_snapshots = (
        accounts.filter(isnotnull("customer_id") & is_digits("account_no"))
        .select(
            normalize_digits("account_no").alias("account_number"),
            "customer_id",
            "load_date",
        )
        .distinct()
        .join(broadcast(_numbered_loads(accounts)), "load_date")
    )
    return (
        group_consecutive_runs(
            holder_snapshots, ["customer_id", "account_number"], col("load_number")
        )
        .agg(
            F.min("load_date").alias("valid_from"),
            max_by("next_load", "load_date").alias("valid_to"),
            count("*").alias("loads"),
        )
        .select(*OWNERSHIP_COLUMNS)
    )


def activity_as_of(movements: DataFrame, accounts: DataFrame) -> DataFrame:
    """Aggregate movements by customer and month, using the holders in the account's latest load as of ``txn_date``.

    Unmatched movements are attributed to a null customer. Holders change rarely and only at a load, so movements are
    pre-aggregated between loads and joined only to the snapshots in which an account's holders change.

    The as-of join sorts each account's activity dates and load dates, so a task sees at most two rows per account and
    calendar day, regardless of transaction volume or number of holders.
    """
    load_calendar = _numbered_loads(accounts)
    holders = materialize(_changed_holder_snapshots(accounts, load_calendar))
    change_dates = (
        holders.select("account", "load_date")
        .distinct()
        .withColumn("day", col("load_date"))
    )
    interval_totals = (
        movements.filter("txn_date IS NOT NULL")
        .join(broadcast(_last_load_in_month(load_calendar)), "txn_date", "left")
        .groupBy(
            movement_join_key(),
            coalesce("last_load", month_of("txn_date")).alias("day"),
        )
        .agg(count("*").alias("txn_count"), F.sum("amount").alias("amount"))
    )
    agg_exprs = [
        F.sum("txn_count").alias("txn_count"),
        F.sum("amount").cast(MONEY_TOTAL_TYPE).alias("amount"),
    ]
    latest_load = F.max("load_date").over(Window.partitionBy("account").orderBy("day"))
    snapshot_key = expr(
        "coalesce(concat(account, '@', string(load_date)), '') AS listing"
    )
    monthly_totals = (
        union_by_name([interval_totals, change_dates])
        .withColumn("load_date", latest_load)
        .filter("txn_count IS NOT NULL")
        .groupBy(snapshot_key, month_of("day").alias("month"))
        .agg(*agg_exprs)
    )
    # A sentinel holder for the empty join key allows an inner join, where Spark can split skew on either side.
    sentinel = create_literal_df(
        accounts.sparkSession,
        [("", None)],
        {"listing": "string", "customer_id": "bigint"},
    )
    attributed = monthly_totals.join(
        holders.select(snapshot_key, "customer_id").union(sentinel), "listing"
    )
    return attributed.groupBy("customer_id", "month").agg(*agg_exprs)


def _changed_holder_snapshots(
    accounts: DataFrame, load_calendar: DataFrame
) -> DataFrame:
    """Return the distinct holders of each ``account``, only for loads where they differ from the previous load.

    An ownership interval starts at a load whose predecessor lacks the holder, and ends at the next load without them.
    Load dates are collected into sets of at most one per calendar day, which reduces the data before the shuffle.
    """
    load_dates = collect_set("load_date")
    next_load_dates = collect_set("next_load")
    intervals = materialize(
        accounts.dropna(subset=["account_no", "customer_id", "load_date"])
        .join(broadcast(load_calendar), "load_date")
        .groupBy(holder_join_key(), "customer_id")
        .agg(
            sort_array(array_except(load_dates, next_load_dates)).alias("valid_from"),
            sort_array(array_except(next_load_dates, load_dates)).alias("valid_to"),
        )
        .selectExpr(
            "account", "customer_id", "inline(arrays_zip(valid_from, valid_to))"
        )
    )
    change_dates = (
        intervals.selectExpr("account", "stack(2, valid_from, valid_to) AS load_date")
        .dropna()
        .distinct()
    )
    return (
        intervals.join(change_dates, "account")
        .filter(
            "valid_from <= load_date AND (valid_to IS NULL OR load_date < valid_to)"
        )
        .select("account", "load_date", "customer_id")
    )


def _last_load_in_month(load_calendar: DataFrame) -> DataFrame:
    """Map each ``txn_date`` to the ``last_load`` on or before it in the same month, if any. At most one row per day."""
    date_range_sql = (
        "sequence(load_date, least(date_sub(next_load, 1), last_day(load_date)))"
    )
    return load_calendar.selectExpr(
        f"explode({date_range_sql}) AS txn_date", "load_date AS last_load"
    )


def _numbered_loads(accounts: DataFrame) -> DataFrame:
    """Return each distinct ``load_date`` with its ``load_number`` and ``next_load``. At most one row per day."""
    dates = (
        accounts.select("load_date")
        .distinct()
        .agg(sort_array(collect_list("load_date")).alias("dates"))
    )
    numbered = dates.select(
        "dates", posexplode("dates").alias("load_number", "load_date")
    )
    return numbered.selectExpr(
        "load_date", "load_number", "get(dates, load_number + 1) AS next_load"
    )
