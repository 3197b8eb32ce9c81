"""Materialization of intermediate results to shared storage, so that they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from mainbank.filesystem import SharedPath
from mainbank.session import is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out. It then gets a temporary folder that lasts as long as the process.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir() or ""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or current_dir
        or _get_local_temp_dir(spark)
    )
    if not current_dir.startswith(SharedPath(spark, checkpoint_dir).uri()):
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}_{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to avoid recomputing it across plan branches or loop iterations."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_to_parquet(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``rows`` as Parquet. Intended for the end of a shuffle-heavy phase with a small output.

    The phase's shuffle files are released. Spark also gets accurate size statistics, so a later join broadcasts the
    result if it is small and shuffles it otherwise.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, prefix)
    with releasing_shuffles(spark):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this block, delete each query's shuffle files when it ends rather than when its plan is garbage collected."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def _get_local_temp_dir(spark: SparkSession) -> str:
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every machine of the cluster can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="mainbank-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
