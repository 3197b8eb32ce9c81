"""Streaming job that catalogs query files as they are committed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import DataStreamWriter

from mainbank.library.files import directory_of
from mainbank.library.headers import HEADER_COLUMNS, parse_headers
from mainbank.sinks import MergeTable, ParquetTable
from mainbank.sinks.tables import BUCKETS, assign_bucket
from mainbank.sources import Sources
from mainbank.streaming.job import StreamJob

_LATEST_FILE_COLUMNS = ("last_modified", "newest_path", "newest_title")


class LibraryCatalog(StreamJob):
    """Writes each query file's parsed header to ``catalog`` exactly once and maintains an audit row per directory."""

    def __init__(
        self, spark: SparkSession, folder: str, num_buckets: int = BUCKETS
    ) -> None:
        super().__init__(spark, folder)
        self._bucket = assign_bucket("directory", num_buckets)
        catalog_columns = {
            **HEADER_COLUMNS,
            "modified_at": "timestamp_ntz",
            "batch": "bigint",
        }
        audit_columns = {
            "directory": "string",
            "query_files": "bigint",
            "malformed": "bigint",
            "last_modified": "timestamp_ntz",
            "newest_path": "string",
            "newest_title": "string",
            "bucket": "int",
        }
        self.catalog = ParquetTable(
            spark, f"{folder}/catalog", catalog_columns, "batch"
        )
        self._audit = MergeTable(spark, f"{folder}/audit", audit_columns, "bucket")

    def writer(self, stream_sources: Sources) -> DataStreamWriter:
        return (
            parse_headers(stream_sources["library_files"])
            .drop("content")
            .writeStream.foreachBatch(self._add)
        )

    def result(self) -> DataFrame:
        """Return each directory's query file count, malformed file count and most recently modified file."""
        return self._audit.read().drop("bucket")

    def _add(self, headers: DataFrame, batch_id: int) -> None:
        self.catalog.overwrite_partitions(headers.withColumn("batch", lit(batch_id)))
        files = (
            self.catalog.read()
            .filter(col("batch") == batch_id)
            .select(
                directory_of("path").alias("directory"),
                lit(1).alias("query_files"),
                col("malformed").cast("int"),
                col("modified_at").alias("last_modified"),
                col("path").alias("newest_path"),
                col("title").alias("newest_title"),
            )
        )
        self._audit.merge(
            self._summed(files),
            lambda existing, new: self._summed(existing.unionByName(new)),
            batch_id,
        )

    def _summed(self, audit_rows: DataFrame) -> DataFrame:
        return (
            audit_rows.groupBy("directory")
            .agg(
                F.sum("query_files").alias("query_files"),
                F.sum("malformed").alias("malformed"),
                F.max(struct(*_LATEST_FILE_COLUMNS)).alias("newest"),
            )
            .select(
                "directory",
                "query_files",
                "malformed",
                "newest.*",
                self._bucket.alias("bucket"),
            )
        )
