"""Date-range filtering and snapshot selection for one or more periods in a single scan."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode

from mainbank.functions.dates import periods_containing, in_date_spans
from mainbank.periods import Span


def assign_periods(
    df: DataFrame, date_col: str, spans: Mapping[date, Span]
) -> DataFrame:
    """Emit each row once per ``period`` whose span contains its date. Rows outside all spans are not read."""
    return (
        df.filter(in_date_spans(date_col, *spans.values()))
        .withColumn("period", explode(periods_containing(date_col, spans)))
        .filter("period IS NOT NULL")
    )


def get_latest_snapshot(
    df: DataFrame, date_col: str, spans: Mapping[date, Span]
) -> DataFrame:
    """Return the latest snapshot within the span of each ``period``, or no rows if the span has no data.

    The snapshot date is chosen for the whole table, never per key. A single date is pushed down as a scan filter.
    Multiple dates are broadcast, one row per period, and prune partitions if the table is partitioned by ``date_col``.
    """
    df = df.filter(in_date_spans(date_col, *spans.values()))
    if len(spans) == 1:
        return assign_periods(
            df.filter(col(date_col) == df.agg(F.max(date_col)).scalar()),
            date_col,
            spans,
        )
    dates_df = assign_periods(df.select(date_col).distinct(), date_col, spans)
    return df.join(
        broadcast(dates_df.groupBy("period").agg(F.max(date_col).alias(date_col))),
        date_col,
    )
