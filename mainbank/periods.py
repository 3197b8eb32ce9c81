"""Monthly close calendar: maps run dates to scoring periods, and periods to source date ranges.

A *period* is a calendar month, represented by its first day.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta
from typing import NamedTuple


class Span(NamedTuple):
    """A date range, inclusive of both ends."""

    first: date
    last: date

    def holds(self, day: date) -> bool:
        return self.first <= day <= self.last


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping and adjacent spans."""
    merged: list[Span] = []
    for span in sorted(spans):
        if merged and (span.first - merged[-1].last).days <= 1:
            merged[-1] = Span(merged[-1].first, max(merged[-1].last, span.last))
        else:
            merged.append(span)
    return merged


def shift_month(day: date, months: int) -> date:
    """Shift ``day`` by ``months`` and return the first day of the resulting month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, 1)


def month_end(day: date) -> date:
    """Return the last day of the month containing ``day``."""
    return shift_month(day, 1) - timedelta(days=1)


def month_span(day: date) -> Span:
    """Return the date range of the month containing ``day``."""
    return Span(shift_month(day, 0), month_end(day))


def month_range(start: date, end: date) -> tuple[date, ...]:
    """Return the periods from the month of ``start`` through the month of ``end``."""
    num_months = (end.year - start.year) * 12 + end.month - start.month + 1
    return tuple(shift_month(start, offset) for offset in range(num_months))


@dataclass(frozen=True)
class Calendar:
    """Monthly close schedule and lookback windows."""

    close_day: int = 4
    window_months: int = 3
    debt_lag_months: int = 1
    accounts_max_age_days: int = 60

    def __post_init__(self) -> None:
        if not 1 <= self.close_day <= 28:
            raise ValueError("close_day must be a day that every month has")
        if not 1 <= self.window_months <= 60:
            raise ValueError("window_months must be from 1 to 60")

    def due_periods(self, first_run: date, last_run: date) -> list[date]:
        """Return the periods whose close date falls between ``first_run`` and ``last_run``, inclusive."""
        run_span = Span(first_run, last_run)
        close_dates = (
            month.replace(day=self.close_day)
            for month in month_range(first_run, last_run)
        )
        return [shift_month(day, -1) for day in close_dates if run_span.holds(day)]

    def window(self, period: date) -> Span:
        """Return the transaction lookback window for ``period``."""
        return Span(shift_month(period, 1 - self.window_months), month_end(period))

    def span(self, source: str, period: date) -> Span:
        """Return the date range to read from ``source`` for ``period``. Snapshots use only the latest date in it."""
        if period.day != 1:
            raise ValueError(f"a period is the first day of a month, not {period}")
        match source:
            case "holdings":
                return month_span(period)
            case "accounts":
                return Span(period - timedelta(days=self.accounts_max_age_days), period)
            case "market_debt" | "own_debt":
                report_month = shift_month(period, -self.debt_lag_months)
                return Span(report_month, report_month)
            case "income":
                return Span(period, period)
            case "account_txns" | "debit_txns" | "credit_txns" | "wallet_txns":
                return self.window(period)
        raise ValueError(f"{source} is not a dated source")

    def spans(self, source: str, periods: Iterable[date]) -> dict[date, Span]:
        """Map each period to its ``span`` for ``source``."""
        return {period: self.span(source, period) for period in periods}

    def windows(self, periods: Iterable[date]) -> dict[date, Span]:
        """Map each period to its lookback ``window``."""
        return {period: self.window(period) for period in periods}
