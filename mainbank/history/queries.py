"""Named queries that build the history tables from a directory of source tables.

Queries that persist a table write it to ``target``, which defaults to a new scratch path in shared storage.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from mainbank.defaults import FIRST_MONTH, OPEN_PERIOD, RUN_DATE
from mainbank.functions.dates import in_date_spans
from mainbank.history.holdings import CurrentHoldings, detect_change_events
from mainbank.history.income import forward_fill_income
from mainbank.history.ledger import CurrentLedger
from mainbank.history.ownership import (
    OWNERSHIP_COLUMNS,
    activity_as_of,
    ownership_intervals,
)
from mainbank.model import DEFAULT_MODEL, Model
from mainbank.periods import Span
from mainbank.plans.accounts import filter_qualifying_movements
from mainbank.sinks import ParquetTable
from mainbank.sources import Sources
from mainbank.workspace import new_scratch_path

# Load date ranges of the holdings batches, in arrival order: January arrived after February.
HOLDINGS_DELIVERIES = (
    Span(date.min, date(2023, 12, 31)),
    Span(date(2024, 2, 1), date.max),
    Span(date(2024, 1, 1), date(2024, 1, 31)),
)
LEDGER_MERGE_DAYS = (date(2024, 1, 4), RUN_DATE)


def holdings_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product open and close events between consecutive snapshots."""
    return detect_change_events(Sources.from_folder(spark, data_dir)["holdings"])


def holdings_current_upsert(
    spark: SparkSession,
    data_dir: str,
    batch_spans: Sequence[Span] = HOLDINGS_DELIVERIES,
    target: str | None = None,
) -> DataFrame:
    """Upsert snapshots into the current holdings table, one range of load dates at a time."""
    holdings = Sources.from_checked_folder(spark, data_dir, ["holdings"])["holdings"]
    current_holdings = CurrentHoldings(
        spark, target or new_scratch_path(spark, "current_holdings")
    )
    for span in batch_spans:
        current_holdings.merge(holdings.filter(in_date_spans("load_date", span)))
    return current_holdings.read()


def account_ownership_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write and return the ownership intervals for each customer and account."""
    table = ParquetTable(
        spark, target or new_scratch_path(spark, "ownership"), OWNERSHIP_COLUMNS
    )
    table.overwrite(
        ownership_intervals(
            Sources.from_checked_folder(spark, data_dir, ["accounts"])["accounts"]
        )
    )
    return table.read()


def account_activity_as_of(
    spark: SparkSession, data_dir: str, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Return monthly account activity, attributed to the account holders as of each transaction date."""
    sources = Sources.from_folder(spark, data_dir)
    return activity_as_of(
        filter_qualifying_movements(sources["account_txns"], model.accounts),
        sources["accounts"],
    )


def ledger_correction_merge(
    spark: SparkSession,
    data_dir: str,
    source: str = "credit_txns",
    cutoff_dates: Sequence[date] = LEDGER_MERGE_DAYS,
    target: str | None = None,
) -> DataFrame:
    """Upsert ledger records incrementally: those loaded before each cutoff date, then the remainder."""
    pending = Sources.from_checked_folder(spark, data_dir, [source])
    ledger = CurrentLedger(
        spark, target or new_scratch_path(spark, "current_ledger"), source
    )
    for cutoff in sorted(cutoff_dates):
        ledger.merge(pending.loaded_before(cutoff)[source])
        pending = pending.loaded_since(cutoff)
    ledger.merge(pending[source])
    return ledger.read()


def income_carry_forward(
    spark: SparkSession,
    data_dir: str,
    first: date = FIRST_MONTH,
    last: date = OPEN_PERIOD,
) -> DataFrame:
    """Return monthly income, forward-filling the latest estimate for up to three months."""
    return forward_fill_income(
        Sources.from_folder(spark, data_dir)["income"], first, last
    )
