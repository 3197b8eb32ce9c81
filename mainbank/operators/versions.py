"""Deduplicate a ledger containing duplicates and corrections to one row per transaction.

Rows with the same id and ``loaded_at`` are exact duplicates, so aggregating each column independently still yields
one consistent version. Partial aggregation removes large volumes of duplicates before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, to_timestamp_ntz


def get_latest_versions(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the latest loaded row per ``txn_id``, nulls included, with ``extra_aggs`` computed over all its rows."""
    return df.groupBy("txn_id").agg(
        *_build_version_aggregates(df, "max_by"), *extra_aggs
    )


def get_latest_versions_where(df: DataFrame, condition: Column) -> DataFrame:
    """Return the rows of ``get_latest_versions`` that match ``condition``, without deduplicating the whole ledger.

    Only matching rows are read in full. Other rows can only supersede a match, so just their ids and load times are
    needed, and only if they were loaded after the earliest match.
    """
    candidates_df = df.filter(condition)
    min_loaded_at = to_timestamp_ntz(
        lit(candidates_df.selectExpr("string(min(loaded_at))").first()[0])
    )
    others_df = df.filter(
        (col("loaded_at") > min_loaded_at) & ~condition.eqNullSafe(True)
    )
    others_df = others_df.selectExpr(
        "txn_id AS other_id", "loaded_at AS other_loaded_at"
    )
    return get_latest_versions(candidates_df).join(
        others_df, expr("txn_id = other_id AND loaded_at < other_loaded_at"), "anti"
    )


def get_first_versions(df: DataFrame) -> DataFrame:
    """Return the earliest loaded row per ``txn_id``."""
    return df.groupBy("txn_id").agg(*_build_version_aggregates(df, "min_by"))


def _build_version_aggregates(df: DataFrame, agg_func: str) -> list[Column]:
    return [
        expr(f"{agg_func}(`{name}`, loaded_at) AS `{name}`")
        for name in df.columns
        if name != "txn_id"
    ]
