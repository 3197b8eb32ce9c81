"""Compact ledger summaries: distinct buyer sketches, purchase amount quantiles and heavy-hitter accounts."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    when,
)

from mainbank.functions.text import is_digits, normalize_digits
from mainbank.operators.slices import assign_periods
from mainbank.periods import Span

SKETCH_COLUMNS = {
    "month": "date",
    "category": "string",
    "purchases": "bigint",
    "buyers": "binary",
}


def buyer_sketches(lines_df: DataFrame, precision: int = 14) -> DataFrame:
    """Count purchases and build a HyperLogLog sketch of buyers for each month and category.

    At the default precision, a sketch takes at most 16 kB and has a standard error of 0.8%.
    """
    return (
        lines_df.filter("units = 1")
        .dropna(subset=["customer_id", "category"])
        .groupBy("month", "category")
        .agg(
            count("*").alias("purchases"),
            hll_sketch_agg("customer_id", precision).alias("buyers"),
        )
    )


def category_reach(sketches_df: DataFrame, windows: Mapping[date, Span]) -> DataFrame:
    """Merge ``buyer_sketches`` output into purchases and approximate distinct buyers per category and period window."""
    return (
        assign_periods(sketches_df, "month", windows)
        .groupBy("period", "category")
        .agg(
            F.sum("purchases").alias("purchases"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("customers"),
        )
    )


def ticket_quantiles(lines_df: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate p50, p90 and p99 purchase amounts per channel and category, with rank error at most 1/``accuracy``."""
    quantiles = percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (
        lines_df.filter("units = 1 AND amount IS NOT NULL")
        .groupBy("channel", "category")
        .agg(count("*").alias("purchases"), quantiles.alias("at"))
        .selectExpr(
            "channel",
            "category",
            "purchases",
            "at[0] AS p50",
            "at[1] AS p90",
            "at[2] AS p99",
        )
    )


def find_heavy_hitter_accounts(
    account_txns_df: DataFrame, share_denominator: int = 500
) -> DataFrame:
    """Return accounts with at least 1/``share_denominator`` of all transactions that have a valid account number.

    Counts are exact. Transactions are aggregated first, so each distinct raw account number is parsed only once.
    """
    raw_counts_df = (
        account_txns_df.groupBy("account_no")
        .count()
        .select(
            normalize_digits("account_no").alias("account_number"),
            when(is_digits("account_no"), col("count")).alias("txns"),
        )
    )
    return (
        raw_counts_df.groupBy("account_number")
        .agg(F.sum("txns").alias("txn_estimate"))
        .withColumn("total_txns", raw_counts_df.agg(F.sum("txns")).scalar())
        .filter(f"txn_estimate * {share_denominator} >= total_txns")
    )
