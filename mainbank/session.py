"""Spark session setup for the library's jobs. The jobs produce the same results on any other session."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import SparkSession

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

RECOMMENDED_SETTINGS = {
    # Optimize skewed joins even if that adds an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Clean up checkpoints that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state grows with the number of customers, so store it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording a call site for every column expression takes longer than building the plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("mainbank").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def session_for_state(spark: SparkSession) -> SparkSession:
    """Return the session to use for reading the input of a stateful stream.

    A stateful stream commits state for every shuffle partition in every batch, and Spark never coalesces small ones.
    A cluster keeps its configured partition count. In local mode, a new session caps it at the core count if needed.
    """
    num_cores = spark.sparkContext.defaultParallelism
    if not is_local(spark) or int(spark.conf.get(_SHUFFLE_PARTITIONS)) <= num_cores:
        return spark
    stream_session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        _SHUFFLE_PARTITIONS: str(num_cores),
    }.items():
        if stream_session.conf.isModifiable(key):
            stream_session.conf.set(key, value)
    return stream_session
