"""Date expressions that do not depend on the session's time zone."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, trunc

from mainbank.periods import Span, merge_spans


def in_date_spans(column: str, *spans: Span) -> Column:
    """Return whether the date is in any of ``spans``. Compares the column directly to allow predicate pushdown."""
    return expr(
        " OR ".join(_between_sql(column, span) for span in merge_spans(spans))
        or "false"
    )


def periods_containing(column: str, spans: Mapping[date, Span]) -> Column:
    """Return an array with one element per period: the period if its span contains the date, otherwise null."""
    if not spans:
        raise ValueError("at least one period is needed")
    period_exprs = (
        f"if({_between_sql(column, span)}, DATE '{period}', NULL)"
        for period, span in spans.items()
    )
    return expr(f"array({', '.join(period_exprs)})")


def month_of(column: Column | str) -> Column:
    """Truncate the date to the first day of its month."""
    return trunc(column, "month")


def month_number(column: str) -> Column:
    """Return a sequential month index that increases by one each calendar month."""
    return expr(f"year(`{column}`) * 12 + month(`{column}`)")


def calendar_months_between(start_col: str, end_col: str) -> Column:
    """Return the number of calendar months from ``start_col`` to ``end_col``, ignoring the day of the month."""
    return month_number(end_col) - month_number(start_col)


def start_of_day(day: date) -> Column:
    """Return midnight at the start of ``day`` as a ``timestamp_ntz``."""
    return lit(day).cast("timestamp_ntz")


def _between_sql(column: str, span: Span) -> str:
    return f"(`{column}` >= DATE '{span.first}' AND `{column}` <= DATE '{span.last}')"
