"""Segment customers by their purchase category mix."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    map_keys,
    transform,
    when,
    zeroifnull,
)

from mainbank.operators.combine import create_literal_df
from mainbank.workspace import materialize

_COLUMNS = {
    "customer_id": "bigint",
    "purchases": "bigint",
    "segment": "int",
    "distance": "double",
}
_CUSTOMERS_PER_TASK = 25_000
_DISTANCE_EPSILON = 1e-20


def segment_by_spend(
    lines: DataFrame, num_segments: int = 6, min_purchases: int = 5, seed: int = 1
) -> DataFrame:
    """Run k-means on each customer's share of purchases per category, numbering segments by descending size.

    ``distance`` is the squared distance to the segment centroid. Fewer than ``num_segments`` segments are returned
    only if there are not enough distinct profiles.
    """
    purchase_counts = materialize(
        lines.filter("units = 1")
        .dropna(subset=["customer_id", "category"])
        .groupBy("customer_id", "category")
        .count()
        .groupBy("customer_id")
        .agg(
            F.sum("count").alias("purchases"),
            expr("map_from_entries(collect_list((category, `count`))) AS counts"),
        )
        .filter(col("purchases") >= min_purchases)
    )
    num_customers = purchase_counts.count()
    if not num_customers:
        return create_literal_df(lines.sparkSession, [], _COLUMNS)
    categories = sorted(
        category
        for (category,) in purchase_counts.select(explode(map_keys("counts")))
        .distinct()
        .collect()
    )
    profile = transform(
        lit(categories),
        lambda category: zeroifnull(col("counts")[category]) / col("purchases"),
    )
    # K-means initialization depends on partitioning and row order, so make both deterministic.
    profiles = materialize(
        purchase_counts.select("customer_id", "purchases", profile.alias("profile"))
        .repartition(1 + math.ceil(num_customers / _CUSTOMERS_PER_TASK), "customer_id")
        .sortWithinPartitions("customer_id")
    ).withColumn("features", array_to_vector("profile"))
    # The block solver fails when there are fewer distinct profiles than segments.
    kmeans = KMeans(
        predictionCol="cluster",
        k=num_segments,
        seed=seed,
        maxIter=100,
        tol=1e-3,
        solver="row",
    )
    assignments = kmeans.fit(profiles).transform(profiles)

    # K-means can leave clusters empty. Reseed them one at a time with the profile farthest from its centroid.
    while True:
        clusters = _describe_clusters(assignments, len(categories))
        result = _with_segments(assignments, clusters)
        outliers = result.filter(col("distance") > _DISTANCE_EPSILON).orderBy(
            desc("distance"), "customer_id"
        )
        farthest = outliers.first() if len(clusters) < num_segments else None
        if farthest is None:
            return result.select(*_COLUMNS)
        new_cluster_id = when(
            col("profile") == lit(farthest.profile),
            max(row.cluster for row in clusters) + 1,
        )
        assignments = assignments.withColumn(
            "cluster", new_cluster_id.otherwise(col("cluster"))
        )


def _describe_clusters(assignments: DataFrame, num_features: int) -> list[Row]:
    """Collect each non-empty ``cluster`` and its centroid (``mean``), ordered by descending size."""
    centroid_sql = ", ".join(
        f"round(avg(profile[{index}]), 12)" for index in range(num_features)
    )
    clusters = assignments.groupBy("cluster").agg(
        count("*").alias("size"),
        F.min("customer_id").alias("first_member"),
        expr(f"array({centroid_sql}) AS mean"),
    )
    return sorted(clusters.collect(), key=lambda row: (-row.size, row.first_member))


def _with_segments(assignments: DataFrame, clusters: list[Row]) -> DataFrame:
    segment_lookup = create_literal_df(
        assignments.sparkSession,
        [
            (row.cluster, segment, row.mean)
            for segment, row in enumerate(clusters, start=1)
        ],
        {"cluster": "int", "segment": "int", "mean": "array<double>"},
    )
    squared_distance = expr(
        "aggregate(zip_with(profile, mean, (x, m) -> (x - m) * (x - m)), 0D, (total, d) -> total + d)"
    )
    return assignments.join(broadcast(segment_lookup), "cluster").withColumn(
        "distance", squared_distance
    )
