"""Feature scaling based on population-wide statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr


def min_max_scale_per_period(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``<column>_norm``, computed as (value - min) / (max - min) within each ``period``.

    Nulls are excluded from the min and max. Nulls and constant columns scale to 0. The statistics are broadcast as
    one row per period, because a window would send a whole period to a single task. ``df`` is read twice, so
    materialize it if it is expensive to compute.
    """
    stats_df = df.groupBy("period").agg(
        *(expr(f"min(`{name}`) AS `_{name}_low`") for name in columns),
        *(
            expr(f"max(`{name}`) - min(`{name}`) AS `_{name}_range`")
            for name in columns
        ),
    )
    scaled_exprs = (
        f"coalesce(try_divide(`{name}` - `_{name}_low`, `_{name}_range`), 0D) AS `{name}_norm`"
        for name in columns
    )
    return df.join(broadcast(stats_df), "period").selectExpr(
        *(f"`{name}`" for name in df.columns), *scaled_exprs
    )
