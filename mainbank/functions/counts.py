"""Exact count of distinct months in a time window.

A bitmask with one bit per month makes this a regular aggregate, avoiding the extra shuffle of ``count_distinct``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import bit_count, bit_or, call_function, coalesce, expr, when

from mainbank.functions.dates import calendar_months_between


def count_distinct_months(condition: Column | None = None) -> Column:
    """Count distinct ``month`` values. Each must be at most 63 months before the row's ``period``."""
    offset = calendar_months_between("month", "period")
    mask = bit_or(
        call_function(
            "shiftleft",
            expr("1L"),
            offset if condition is None else when(condition, offset),
        )
    )
    return coalesce(bit_count(mask), expr("0L"))
