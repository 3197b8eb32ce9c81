"""Gaps-and-islands grouping. Each group is sorted in one task, so pre-aggregate to one row per day or month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, datediff, row_number


def group_consecutive_runs(
    df: DataFrame, keys: Sequence[str], sequence_col: Column
) -> GroupedData:
    """Group rows by ``keys`` and ``run``, where a run has consecutive integer values of ``sequence_col``."""
    run_id = sequence_col - row_number().over(
        Window.partitionBy(*keys).orderBy(sequence_col)
    )
    return df.withColumn("run", run_id).groupBy(*keys, "run")


def group_nearby_intervals(
    df: DataFrame, keys: Sequence[str], start_col: str, end_col: str, max_gap_days: int
) -> GroupedData:
    """Group date intervals by ``keys`` and ``run``. Intervals that overlap or are within ``max_gap_days`` share a run."""
    window = Window.partitionBy(*keys).orderBy(start_col, end_col)
    prev_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        df.withColumn("_starts_run", datediff(start_col, prev_max_end) > max_gap_days)
        .withColumn("run", count_if("_starts_run").over(window))
        .groupBy(*keys, "run")
    )
