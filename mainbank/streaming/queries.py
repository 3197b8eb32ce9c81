"""Entry points that run each streaming job over all available data in a source directory and return its result.

``target`` is the job's checkpoint and output directory. Reuse it to resume, or omit it to start from scratch.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from mainbank.defaults import HISTORY_PERIODS, OPEN_PERIOD, PERIOD, RUN_DATE
from mainbank.model import DEFAULT_MODEL, Model
from mainbank.session import session_for_state
from mainbank.sinks import ScoreTable
from mainbank.sources import Sources
from mainbank.streaming.accounts import AccountActivity, LedgerIngest
from mainbank.streaming.library import LibraryCatalog
from mainbank.streaming.payments import DebitSpells, PaymentProfiles
from mainbank.streaming.reclose import PeriodReclose
from mainbank.streaming.wallet import REVERSAL_SALTS, ApprovalWindows, ReversalPairs
from mainbank.workspace import new_scratch_path


def stream_ledger_ingest(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest and deduplicate account movements, quarantine invalid rows, and summarize the output."""
    job = LedgerIngest(spark, target or new_scratch_path(spark, "ledger_ingest"))
    return job.catch_up(Sources.from_arrivals(spark, data_dir))


def stream_account_activity(
    spark: SparkSession,
    data_dir: str,
    period: date = PERIOD,
    target: str | None = None,
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Incrementally update each holder's monthly account activity from new movements."""
    job = AccountActivity(
        spark, target or new_scratch_path(spark, "account_activity"), period, model
    )
    return job.catch_up(Sources.from_arrivals(spark, data_dir))


def stream_payment_profile(
    spark: SparkSession,
    data_dir: str,
    periods: Sequence[date] = (*HISTORY_PERIODS, OPEN_PERIOD),
    target: str | None = None,
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Incrementally update each period's payment profiles from new card and wallet transactions."""
    job = PaymentProfiles(
        spark, target or new_scratch_path(spark, "payment_profiles"), periods, model
    )
    return job.catch_up(Sources.from_arrivals(session_for_state(spark), data_dir))


def stream_debit_activity_spells(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Sessionize each customer's debit-card purchases into spells that show dormancy and reactivation."""
    job = DebitSpells(spark, target or new_scratch_path(spark, "debit_spells"), model)
    return job.catch_up(Sources.from_arrivals(spark, data_dir))


def stream_wallet_approval_windows(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Compute each merchant's wallet approval rate over a 24-hour sliding window and flag outages."""
    job = ApprovalWindows(
        spark, target or new_scratch_path(spark, "approval_windows"), model
    )
    return job.catch_up(Sources.from_arrivals(session_for_state(spark), data_dir))


def stream_wallet_reversal_pairs(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    model: Model = DEFAULT_MODEL,
    end_of_feed: bool = True,
    salts: int = REVERSAL_SALTS,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Left join wallet reversals and voids to their original purchases.

    By default the feed is treated as complete, so every reversal is emitted. If more messages are expected, disable
    ``end_of_feed``: reversals whose purchase may still arrive then remain in state for a later run.
    """
    job = ReversalPairs(
        spark, target or new_scratch_path(spark, "reversal_pairs"), model, salts=salts
    )
    stream_sources = Sources.from_arrivals(
        session_for_state(spark), data_dir, files_per_batch
    )
    if not end_of_feed:
        return job.catch_up(stream_sources)
    job.salt_only_floods(Sources.from_folder(spark, data_dir))
    return job.close(stream_sources)


def stream_period_reclose(
    spark: SparkSession,
    data_dir: str,
    periods: Sequence[date] = HISTORY_PERIODS[-3:],
    run_date: date = RUN_DATE,
    target: str | None = None,
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Score the periods as of ``run_date``, then rescore them to include the rows loaded since."""
    folder = target or new_scratch_path(spark, "period_reclose")
    job = PeriodReclose(
        spark, folder, ScoreTable.at(spark, f"{folder}/scores"), periods, model
    )
    job.seed(Sources.from_checked_folder(spark, data_dir).loaded_before(run_date))
    return job.catch_up(Sources.from_arrivals(spark, data_dir).loaded_since(run_date))


def stream_library_catalog(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Catalog the query files as they are committed, and audit each directory's headers."""
    job = LibraryCatalog(spark, target or new_scratch_path(spark, "library_catalog"))
    return job.catch_up(Sources.from_arrivals(spark, data_dir))
