"""Monthly close jobs that write to the score table. All are idempotent and safe to rerun after an interruption."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import date

from mainbank.model import DEFAULT_MODEL, Model
from mainbank.plans.scores import primacy_scores
from mainbank.sinks import ScoreTable
from mainbank.sources import Sources

log = logging.getLogger(__name__)


def close_month(
    sources: Sources, run_date: date, table: ScoreTable, model: Model = DEFAULT_MODEL
) -> date | None:
    """Score the month before ``run_date``, overwrite it in ``table`` and return that period.

    Intended to be scheduled daily. On any day other than the model's closing day, it is a no-op and returns None.
    """
    due_periods = model.calendar.due_periods(run_date, run_date)
    if not due_periods:
        log.info("No close is due on %s", run_date)
        return None
    table.replace(primacy_scores(sources, due_periods, model), due_periods)
    log.info("Closed %s in %s", due_periods[0], table.name)
    return due_periods[0]


def close_mapped_month(
    source_map: Mapping[str, str | Mapping],
    run_date: date,
    table: ScoreTable,
    model: Model = DEFAULT_MODEL,
) -> date | None:
    """Run ``close_month`` with each source's table, view or path and column mapping taken from ``source_map``.

    All eleven sources are validated first. If one is unmapped, does not exist or is missing a column, the error names
    it and nothing is written.
    """
    return close_month(
        Sources.from_places(table.spark, source_map).checked(table.spark),
        run_date,
        table,
        model,
    )


def backfill(
    sources: Sources,
    first_run: date,
    last_run: date,
    table: ScoreTable,
    model: Model = DEFAULT_MODEL,
    periods_per_pass: int = 6,
    rebuild: bool = False,
) -> list[date]:
    """Close every period that is due from ``first_run`` through ``last_run``; return those closed by this call.

    Periods in the same pass share one scan of the sources. After each pass they are marked as finished for this model
    version and skipped by later calls, so an interruption loses at most one pass. ``rebuild`` clears the markers first.
    """
    if periods_per_pass < 1:
        raise ValueError("periods_per_pass must be at least 1")
    table.create()
    due_periods = model.calendar.due_periods(first_run, last_run)
    if rebuild:
        table.mark_unfinished(due_periods)
    pending_periods = [
        period for period in due_periods if table.finished_with(period) != model.version
    ]
    for start in range(0, len(pending_periods), periods_per_pass):
        periods = pending_periods[start : start + periods_per_pass]
        table.replace(primacy_scores(sources, periods, model), periods)
        table.mark_finished(periods, model.version)
        log.info("Closed %s to %s in %s", periods[0], periods[-1], table.name)
    return pending_periods
