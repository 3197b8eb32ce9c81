"""Maintain a ledger with one current row per transaction from duplicate, late-arriving and corrected records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least

from mainbank.functions.dates import month_of
from mainbank.operators.versions import get_latest_versions
from mainbank.sinks import MergeTable
from mainbank.sources.schemas import COLUMNS
from mainbank.workspace import materialize, materialize_to_parquet


class CurrentLedger:
    """The latest version of each transaction in the ledger ``source``, partitioned by the month of ``txn_date``.

    Merges are idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, path: str, source: str) -> None:
        schema = {
            **COLUMNS[source],
            "first_loaded_at": "timestamp_ntz",
            "month": "date",
        }
        self._table = MergeTable(spark, path, schema, "month")

    def read(self) -> DataFrame:
        return self._table.read().drop("month")

    def known(self, batch: DataFrame) -> DataFrame:
        """Look up the stored month and the first and latest load timestamps for the batch's transaction IDs.

        A correction can move a transaction to another month, so all partitions are searched. The IDs are materialized
        first to give Spark size statistics, so it can filter the scan without a shuffle when the ID set is small.
        """
        batch_ids = materialize_to_parquet(
            batch.select("txn_id").distinct(), "batch_ids"
        )
        min_id, max_id = batch_ids.selectExpr("min(txn_id)", "max(txn_id)").first()
        existing = (
            self._table.read()
            .filter(col("txn_id").between(min_id, max_id))
            .join(batch_ids, "txn_id", "left_semi")
        )
        return existing.selectExpr(
            "txn_id",
            "loaded_at AS known_last",
            "first_loaded_at AS known_first",
            "month AS known_month",
        )

    def merge(self, batch: DataFrame) -> None:
        """Upsert a batch, rewriting only the month partitions with changed rows."""
        self._table.recover()
        incoming = get_latest_versions(
            batch, F.min("loaded_at").alias("first_loaded_at")
        )
        incoming = incoming.withColumn("month", month_of("txn_date"))
        if self._table.is_new():
            self._table.overwrite_partitions(incoming)
            return

        changes = materialize(
            incoming.join(self.known(batch), "txn_id", "left")
            .withColumn(
                "is_newer", expr("known_last IS NULL OR loaded_at > known_last")
            )
            .filter("is_newer OR first_loaded_at < known_first")
            .withColumn("first_loaded_at", least("first_loaded_at", "known_first"))
        )
        incoming_months = changes.filter("is_newer").select("month")
        existing_months = changes.filter("known_last IS NOT NULL").select("known_month")
        self._table.rewrite(
            incoming_months.union(existing_months),
            lambda existing: _upsert_changes(existing, changes),
        )


def _upsert_changes(existing: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert ``changes``: a newer version replaces the existing row; an older one only updates ``first_loaded_at``."""
    retained = (
        existing.join(
            changes.selectExpr("txn_id", "is_newer", "first_loaded_at AS earliest"),
            "txn_id",
            "left",
        )
        .filter("is_newer IS NOT TRUE")
        .withColumn("first_loaded_at", least("first_loaded_at", "earliest"))
    )
    return retained.select(*existing.columns).union(
        changes.filter("is_newer").select(*existing.columns)
    )
