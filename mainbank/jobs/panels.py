"""Load the customer panel used by reports and ML models."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from mainbank.functions.dates import in_date_spans
from mainbank.model import Model
from mainbank.periods import Span
from mainbank.plans.panel import customer_panel, stored_panel
from mainbank.sinks import ScoreTable
from mainbank.sources import Sources


def load_panel(
    spark: SparkSession,
    data_dir: str,
    periods: Sequence[date],
    model: Model,
    score_table: str | None = None,
) -> DataFrame:
    """Load the panel for ``periods`` from ``score_table``, or compute it from the sources if no table is given.

    ``score_table`` is treated as a path if it contains a slash, and as a catalog table name otherwise.
    """
    if score_table is None:
        return customer_panel(
            Sources.from_checked_folder(spark, data_dir), periods, model
        )
    table = ScoreTable.existing(spark, score_table)
    scores = table.read(min(periods), max(periods)).filter(
        in_date_spans("period", *(Span(day, day) for day in periods))
    )
    return stored_panel(scores, model)
