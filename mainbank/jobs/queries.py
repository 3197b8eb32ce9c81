"""Run the publishing jobs against a directory of source tables and return the persisted output.

If no ``target`` is given, output is written to a new scratch path in the shared directory.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from mainbank.defaults import HISTORY_PERIODS, RUN_DATE
from mainbank.jobs.close import backfill, close_month
from mainbank.jobs.stored_scores import rerun_close, summarize_history
from mainbank.model import DEFAULT_MODEL, Model
from mainbank.operators.combine import create_literal_df
from mainbank.periods import Span, month_end, shift_month
from mainbank.plans import payments
from mainbank.sinks import ParquetTable, ScoreTable
from mainbank.sinks.score_table import SCORE_TABLE_COLUMNS
from mainbank.sources import Sources
from mainbank.sources.schemas import LOOKUPS, PAYMENT_LEDGERS
from mainbank.workspace import new_scratch_path

FIRST_RUN = shift_month(HISTORY_PERIODS[0], 1)
LAST_RUN = month_end(RUN_DATE)
LAST_QUARTER = Span(date(2023, 10, 1), date(2023, 12, 1))


def monthly_close(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    target: str | None = None,
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Run the monthly close and return the rows written, or an empty DataFrame if no close is due."""
    table = _open_score_table(spark, target)
    period = close_month(
        Sources.from_checked_folder(spark, data_dir), run_date, table, model
    )
    return (
        table.read(period, period)
        if period
        else create_literal_df(spark, [], SCORE_TABLE_COLUMNS)
    )


def score_history_backfill(
    spark: SparkSession,
    data_dir: str,
    first_run: date = FIRST_RUN,
    last_run: date = LAST_RUN,
    target: str | None = None,
    model: Model = DEFAULT_MODEL,
    periods_per_pass: int = 6,
) -> DataFrame:
    """Backfill all periods due within a range of run dates and return their stored rows.

    Rerunning with the same ``target`` and model resumes the backfill, scoring only incomplete periods.
    """
    due_periods = model.calendar.due_periods(first_run, last_run)
    if not due_periods:
        raise ValueError(f"no close is due from {first_run} through {last_run}")
    table = _open_score_table(spark, target)
    sources = Sources.from_checked_folder(spark, data_dir)
    backfill(sources, first_run, last_run, table, model, periods_per_pass)
    return table.read(due_periods[0], due_periods[-1])


def score_history_range_read(
    spark: SparkSession,
    data_dir: str,
    first: date = LAST_QUARTER.first,
    last: date = LAST_QUARTER.last,
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Backfill the score history, then summarize each customer's scores over a range of periods."""
    table = _open_score_table(spark)
    score_history_backfill(spark, data_dir, target=table.location, model=model)
    return summarize_history(table.read(first, last), model)


def late_rows_reclose(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Replay the last two closes as of their run dates, rerun the latest with late-arriving rows, and compare."""
    sources = Sources.from_checked_folder(spark, data_dir)
    table = _open_score_table(spark)
    for close_date in (
        shift_month(run_date, -1).replace(day=model.calendar.close_day),
        run_date,
    ):
        close_month(sources.loaded_before(close_date), close_date, table, model)
    return rerun_close(
        sources,
        run_date,
        table,
        Span(shift_month(run_date, -2), shift_month(run_date, -1)),
        model,
    )


def payment_lines(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Write the signed, categorized lines of all three payment channels, partitioned by month."""
    sources = Sources.from_checked_folder(spark, data_dir, (*PAYMENT_LEDGERS, *LOOKUPS))
    table = ParquetTable(
        spark,
        target or new_scratch_path(spark, "payment_lines"),
        payments.LINE_COLUMNS,
        "month",
    )
    table.overwrite(payments.payment_lines(sources, model.payments))
    return table.read()


def _open_score_table(spark: SparkSession, target: str | None = None) -> ScoreTable:
    return ScoreTable.at(spark, target or new_scratch_path(spark, "scores"))
