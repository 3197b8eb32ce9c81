"""Path-based Parquet tables with a declared schema. Each table supports only one writer at a time."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from mainbank.filesystem import SharedPath
from mainbank.sources.schemas import cast_to_schema, to_ddl
from mainbank.workspace import materialize

log = logging.getLogger(__name__)

BUCKETS = 8
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def assign_bucket(column: str, num_buckets: int) -> Column:
    """Return a hash bucket for tables with no natural partition key. With more buckets, small updates rewrite less."""
    return pmod(xxhash64(column), lit(num_buckets)).cast("int")


class ParquetTable:
    """A Parquet table that supports full overwrites, appends and partition overwrites."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Mapping[str, str],
        *partition_by: str,
    ) -> None:
        self.spark = spark
        self.path = path
        self.columns = columns
        self._partition_by = partition_by

    def is_new(self) -> bool:
        """Return True if no data has been written yet."""
        return all(
            name.startswith(("_", "."))
            for name in SharedPath(self.spark, self.path).names()
        )

    def read(self) -> DataFrame:
        """Read the table, returning an empty DataFrame before the first write."""
        return self._no_rows() if self.is_new() else self._read(self.path)

    def read_partitions(self, values: Iterable[object]) -> DataFrame:
        """Read the top-level partitions for ``values`` (dates, integers or None) without listing files in the rest."""
        requested_dirs = {
            f"{self._partition_by[0]}={_NULL_PARTITION if value is None else value}"
            for value in values
        }
        existing_dirs = sorted(
            requested_dirs.intersection(SharedPath(self.spark, self.path).names())
        )
        if not existing_dirs:
            return self._no_rows()
        reader = self.spark.read.schema(to_ddl(self.columns)).option(
            "basePath", self.path
        )
        return reader.parquet(
            *(f"{self.path}/{name}" for name in existing_dirs)
        ).selectExpr(*self.columns)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``. Raise ``ValueError`` if the directory contains unrelated data."""
        if not self._holds_only_this_table():
            raise ValueError(
                f"{self.path} holds other data; give a new folder or one that this job wrote"
            )
        self._writer(df, "overwrite").option(
            "partitionOverwriteMode", "static"
        ).parquet(self.path)

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``."""
        self._writer(df, "overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self.path)

    def append(self, df: DataFrame) -> None:
        self._writer(df, "append").parquet(self.path)

    def _holds_only_this_table(self) -> bool:
        allowed_prefixes = (
            "_",
            "part-",
            "spark-staging-",
            *(f"{column}=" for column in self._partition_by),
        )
        if not all(
            name.lstrip(".").startswith(allowed_prefixes)
            for name in SharedPath(self.spark, self.path).names()
        ):
            return False
        return self.is_new() or set(self.spark.read.parquet(self.path).columns) == set(
            self.columns
        )

    def _read(self, path: str) -> DataFrame:
        return (
            self.spark.read.schema(to_ddl(self.columns))
            .parquet(path)
            .selectExpr(*self.columns)
        )

    def _no_rows(self) -> DataFrame:
        null_exprs = (
            f"CAST(NULL AS {data_type}) AS `{name}`"
            for name, data_type in self.columns.items()
        )
        return self.spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")

    def _writer(self, df: DataFrame, mode: str) -> DataFrameWriter:
        return (
            cast_to_schema(df, self.columns)
            .write.mode(mode)
            .partitionBy(*self._partition_by)
        )


class MergeTable(ParquetTable):
    """A table, partitioned by a date or small integer, that is updated by reading and rewriting partitions.

    An interrupted in-place rewrite cannot be retried safely, so the new rows are first written to a staging directory
    and recorded in ``_pending``. The next writer completes any pending rewrite before doing anything else.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Mapping[str, str],
        partition_col: str,
    ) -> None:
        super().__init__(spark, path, columns, partition_col)
        self._partition = partition_col
        self._pending = SharedPath(spark, f"{path}/_pending")
        self._last_batch = SharedPath(spark, f"{path}/_last_batch")

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Replace existing rows that match ``df`` on ``keys`` and insert the rest. Keys must determine the partition."""

        def apply_upsert(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            join_condition = [
                existing_df[key].eqNullSafe(updates_df[key]) for key in keys
            ]
            return existing_df.join(
                updates_df, join_condition, "left_anti"
            ).unionByName(updates_df)

        self.merge(cast_to_schema(df, self.columns), apply_upsert)

    def merge(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> None:
        """Rewrite the partitions present in ``df`` as ``merge_fn(existing_df, df)``. A new table stores ``df`` as is.

        If ``merge_fn`` is not idempotent, pass the stream's ``batch_id``. Batches that were already merged are then
        skipped, and an interrupted first batch is written again.
        """
        self.recover()
        last_batch_id = self._last_batch.read_text()
        is_first_write = self.is_new() if batch_id is None else not last_batch_id
        if is_first_write:
            self.overwrite_partitions(df.hint("rebalance", self._partition))
            self._record(batch_id)
        elif batch_id is None or batch_id > int(last_batch_id):
            df = materialize(df)
            self.rewrite(df, lambda existing_df: merge_fn(existing_df, df), batch_id)

    def rewrite(
        self,
        affected_df: DataFrame,
        transform_fn: Callable[[DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> None:
        """Rewrite the partitions present in ``affected_df`` with ``transform_fn``, whose output must stay in them."""
        self.recover()
        partition_rows = (
            affected_df.select(col(self._partition).cast("string")).distinct().collect()
        )
        partitions = [value for (value,) in partition_rows]
        if not partitions:
            return
        updated_df = transform_fn(self.read_partitions(partitions)).hint(
            "rebalance", self._partition
        )
        with SharedPath.staging_folder(self.spark, f"{self.path}/_staging") as staged:
            self._writer(updated_df, "append").parquet(staged)
            self._pending.write_text(
                json.dumps(
                    {"staged": staged, "partitions": partitions, "batch_id": batch_id}
                )
            )
            self._publish(staged, partitions, batch_id)

    def recover(self) -> None:
        """Complete any pending rewrite left by an interrupted run.

        The staging directory belongs to that run, so its path is logged and the directory is not deleted.
        """
        pending_json = self._pending.read_text()
        # A truncated record means the run stopped before it modified the table.
        if pending_json.endswith("}"):
            pending = json.loads(pending_json)
            self._publish(**pending)
            log.warning(
                "Finished an interrupted merge; %s is no longer needed",
                pending["staged"],
            )

    def _publish(
        self, staged: str, partitions: list[str | None], batch_id: int | None
    ) -> None:
        self.overwrite_partitions(self._read(staged))
        partition_dirs = {
            f"{self._partition}={value or _NULL_PARTITION}" for value in partitions
        }
        for dir_to_clear in partition_dirs - set(
            SharedPath(self.spark, staged).names()
        ):
            self._no_rows().drop(self._partition).write.mode("overwrite").parquet(
                f"{self.path}/{dir_to_clear}"
            )
        self._record(batch_id)
        self._pending.write_text("")

    def _record(self, batch_id: int | None) -> None:
        if batch_id is not None:
            self._last_batch.write_text(str(batch_id))
