"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Long paths shrink geometrically,
the edge count never grows, and both steps are salted to avoid skew from high-degree nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, least

from mainbank.operators.combine import with_group_totals
from mainbank.workspace import materialize


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component."""
    edges_df = df.select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    edges_df = materialize(edges_df.filter("high != low").distinct())
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)))
    return edges_df.toDF("node", "root")


def _symmetrize_edges(df: DataFrame) -> DataFrame:
    return df.selectExpr("stack(2, high, low, low, high) AS (node, neighbour)")


def _is_star_forest(df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes_df = (
        _symmetrize_edges(df)
        .groupBy("node")
        .agg(F.min("neighbour").alias("smallest"), count("*").alias("degree"))
    )
    return nodes_df.filter("smallest < node AND degree > 1").isEmpty()


def _large_star(df: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    with_min_df = with_group_totals(
        _symmetrize_edges(df), ["node"], {"smallest": (F.min, "neighbour")}, "neighbour"
    )
    return (
        with_min_df.filter("neighbour > node")
        .selectExpr("neighbour AS high", "least(node, smallest) AS low")
        .distinct()
    )


def _small_star(df: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the smallest of them."""
    with_min_df = with_group_totals(df, ["high"], {"smallest": (F.min, "low")}, "low")
    return with_min_df.selectExpr(
        "if(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()
