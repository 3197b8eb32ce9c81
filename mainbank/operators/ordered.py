"""Running totals and top-N selection for groups that may be too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    row_number,
    spark_partition_id,
)

from mainbank.functions.numbers import zero_if_null
from mainbank.workspace import materialize

SLICE = "_slice"


def running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Add the inclusive cumulative sum ``<value>_so_far`` and the group total ``<value>_total``.

    Rows are split into evenly sized range partitions, numbered in order by the ``SLICE`` column, and each is summed
    in its own task. Only a partition's first and last groups can cross its boundaries, so at most two offset rows
    per partition are broadcast. ``order_by`` must be unique within a group, and keys and values must not be null.
    """
    # Range bounds are sampled, so materialize to give both branches of the plan the same partitioning.
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(SLICE, spark_partition_id())
    )

    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy(SLICE).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        partitioned_df.groupBy(*keys, SLICE)
        .agg(*(F.sum(name).alias(name) for name in values))
        .select(
            *keys,
            SLICE,
            count("*").over(group_window).alias("_slices"),
            *(
                F.sum(name).over(preceding_window).alias(f"_{name}_before")
                for name in values
            ),
            *(
                F.sum(name).over(group_window).alias(f"_{name}_overall")
                for name in values
            ),
        )
        .filter("_slices > 1")
    )

    partition_window = Window.partitionBy(*keys, SLICE).orderBy(*order_by)
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return partitioned_df.join(broadcast(offsets_df), [*keys, SLICE], "left").select(
        *partitioned_df.columns,
        *(
            (F.sum(name).over(running_window) + zero_if_null(f"_{name}_before")).alias(
                f"{name}_so_far"
            )
            for name in values
        ),
        *(
            coalesce(f"_{name}_overall", F.sum(name).over(full_window)).alias(
                f"{name}_total"
            )
            for name in values
        ),
    )


def value_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return exact value counts per group (``rows``), with cumulative ``rows_so_far`` and group-wide ``rows_total``."""
    counts_df = df.groupBy(*keys, value_col).agg(count("*").alias("rows"))
    return running_totals(counts_df, keys, [value_col], ["rows"]).drop(SLICE)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with a 1-based ``position`` column.

    For limits up to ``spark.sql.optimizer.windowGroupLimitThreshold``, each task applies the limit before the
    shuffle, so large groups do not cause skew.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= limit)
