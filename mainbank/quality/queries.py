"""Queries that run the data quality checks on a directory of source tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from mainbank.defaults import FIRST_MONTH, HISTORY_PERIODS, OPEN_PERIOD, PERIOD
from mainbank.model import DEFAULT_MODEL, Model
from mainbank.periods import month_range, shift_month
from mainbank.quality import (
    consistency,
    coverage,
    loads,
    sensitivity,
    timing,
    validation,
)
from mainbank.sources import Sources
from mainbank.workspace import new_scratch_path

WATCHED_PERIODS = month_range(FIRST_MONTH, shift_month(OPEN_PERIOD, 1))


def source_validation(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Validate the schemas, quarantine invalid rows at ``target``, and count valid and invalid rows per source."""
    sources = Sources.from_checked_folder(spark, data_dir)
    return validation.validate_sources(
        sources, target or new_scratch_path(spark, "quarantine"), model
    )


def period_calendar(
    spark: SparkSession, data_dir: str, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Return the period closes that were due on the account ledger's load dates."""
    run_dates = Sources.from_folder(spark, data_dir)["account_txns"].selectExpr(
        "date(loaded_at) AS run_date"
    )
    return timing.due_closes(run_dates, model.calendar)


def close_readiness(
    spark: SparkSession,
    data_dir: str,
    periods: Sequence[date] = WATCHED_PERIODS,
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Check whether each dated source has data in the date range that each period requires."""
    return timing.close_readiness(
        Sources.from_folder(spark, data_dir), periods, model.calendar
    )


def snapshot_load_audit(
    spark: SparkSession,
    data_dir: str,
    max_dropped_share: float = loads.MAX_DROPPED_SHARE,
) -> DataFrame:
    """Count added, dropped and skipped customers per snapshot or report load, and flag loads that look incomplete."""
    return loads.audit_loads(Sources.from_folder(spark, data_dir), max_dropped_share)


def late_arrival_profile(
    spark: SparkSession, data_dir: str, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Profile arrival delays per ledger and count the transactions that arrive after their period close."""
    return timing.profile_late_arrivals(
        Sources.from_folder(spark, data_dir), model.calendar
    )


def ledger_exclusion_funnel(
    spark: SparkSession,
    data_dir: str,
    period: date = PERIOD,
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Summarize all ledger rows by outcome: used by the period close, or excluded by a named rule."""
    return coverage.exclusion_funnel(
        Sources.from_folder(spark, data_dir), period, model
    )


def category_code_coverage(
    spark: SparkSession, data_dir: str, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Report amounts per card category code, showing which codes are unmapped, mapped twice or overridden."""
    return coverage.category_code_coverage(Sources.from_folder(spark, data_dir), model)


def unscored_customers(
    spark: SparkSession,
    data_dir: str,
    period: date = PERIOD,
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Find active customers who are not scored because they are missing from the month-end holdings snapshot."""
    return coverage.unscored_customers(
        Sources.from_folder(spark, data_dir), period, model
    )


def key_conflict_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the snapshots, the income estimates and the category lookup table."""
    return consistency.find_key_conflicts(Sources.from_folder(spark, data_dir))


def debt_report_reconciliation(
    spark: SparkSession, data_dir: str, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Find customers whose debt with this institution exceeds their reported debt across all lenders."""
    return consistency.find_debt_mismatches(Sources.from_folder(spark, data_dir), model)


def salary_deposit_check(
    spark: SparkSession,
    data_dir: str,
    period: date = PERIOD,
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Reconcile payroll flags against observed salary deposits."""
    return consistency.reconcile_payroll_flags(
        Sources.from_folder(spark, data_dir), period, model
    )


def activity_scale_bounds(
    spark: SparkSession,
    data_dir: str,
    periods: Sequence[date] = HISTORY_PERIODS,
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Return each activity feature's min-max scaling bounds and the number of customers at each bound."""
    return sensitivity.scale_bounds(
        Sources.from_folder(spark, data_dir), periods, model
    )


def redelivery_score_impact(
    spark: SparkSession,
    data_dir: str,
    period: date = PERIOD,
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Compare each customer's published score with the score after deduplicating transactions."""
    return sensitivity.redelivery_impact(
        Sources.from_folder(spark, data_dir), period, model
    )
