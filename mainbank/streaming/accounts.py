"""Streaming jobs over the account ledger."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    isnotnull,
    lit,
    to_timestamp_ntz,
)
from pyspark.sql.streaming import DataStreamWriter

from mainbank.functions.conditions import first_failed_check
from mainbank.functions.dates import month_of
from mainbank.functions.numbers import MONEY_TOTAL_TYPE
from mainbank.functions.text import is_digits, map_labels
from mainbank.model import DEFAULT_MODEL, Model
from mainbank.operators.combine import union_by_name
from mainbank.plans.accounts import (
    get_account_holders,
    account_months,
    monthly_account_activity,
    movement_join_key,
    filter_qualifying_movements,
)
from mainbank.sinks import BatchTable, ParquetTable
from mainbank.sources import Sources
from mainbank.sources.schemas import COLUMNS
from mainbank.streaming.job import StreamJob

ACCEPTED = "accepted"
QUARANTINE = "quarantine"


class LedgerIngest(StreamJob):
    """Ingests account movements into ``accepted`` by month; rows without a date or valid account go to ``quarantine``.

    Rows are deduplicated against the output tables, so duplicates are dropped however late they arrive, no streaming
    state is needed and replaying a batch is idempotent. A duplicate has the same date as its original, so only the
    batch's month partitions are listed, and Parquet statistics limit the scan to the batch's ``loaded_at`` range.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        columns = {**COLUMNS["account_txns"], "outcome": "string", "month": "date"}
        # Both tables are partitions of one parent table, so a single pass over a batch writes both.
        self._landed = ParquetTable(
            spark, f"{folder}/landed", {**columns, "area": "string"}, "area", "month"
        )
        self.accepted = ParquetTable(
            spark, f"{folder}/landed/area={ACCEPTED}", columns, "month"
        )
        self.quarantine = ParquetTable(
            spark, f"{folder}/landed/area={QUARANTINE}", columns, "month"
        )

    def writer(self, stream_sources: Sources) -> DataStreamWriter:
        return stream_sources["account_txns"].writeStream.foreachBatch(
            lambda batch_df, _: self._land(batch_df)
        )

    def result(self) -> DataFrame:
        """Return the row count, distinct transaction count and total amount per outcome and month."""
        return (
            self._landed.read()
            .groupBy("outcome", "month")
            .agg(
                count("*").alias("deliveries"),
                count_distinct("txn_id").alias("txns"),
                F.sum("amount").alias("amount"),
            )
        )

    def _land(self, batch_df: DataFrame) -> None:
        outcome = first_failed_check(
            {"no_date": isnotnull("txn_date"), "bad_account": is_digits("account_no")},
            ACCEPTED,
        )
        new_rows = batch_df.distinct()
        if not self._landed.is_new():
            new_rows = new_rows.join(
                self._possible_originals(batch_df), ["txn_id", "loaded_at"], "left_anti"
            )
        rows = new_rows.withColumns(
            {"outcome": outcome, "month": month_of("txn_date")}
        ).hint("rebalance", "month")
        self._landed.append(
            rows.withColumn(
                "area", map_labels("outcome", [(ACCEPTED, ACCEPTED)], QUARANTINE)
            )
        )

    def _possible_originals(self, batch_df: DataFrame) -> DataFrame:
        """Return existing rows in the batch's ``loaded_at`` range, from its month partitions and the null partition."""
        min_loaded_at, max_loaded_at, months = batch_df.agg(
            F.min("loaded_at").cast("string"),
            F.max("loaded_at").cast("string"),
            collect_set(month_of("txn_date")),
        ).first()
        in_load_range = col("loaded_at").between(
            to_timestamp_ntz(lit(min_loaded_at)), to_timestamp_ntz(lit(max_loaded_at))
        )
        existing_rows = union_by_name(
            table.read_partitions([*months, None])
            for table in (self.accepted, self.quarantine)
        )
        return existing_rows.filter(in_load_range)


class AccountActivity(StreamJob):
    """Maintains a period's movement totals per account holder and month.

    The period's holders are snapshotted on the first start. Each batch is pre-aggregated by account before the join,
    and only its own totals are written, so a hot account costs one row per batch and late rows are never dropped.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        period: date,
        model: Model = DEFAULT_MODEL,
    ) -> None:
        super().__init__(spark, folder)
        self._period = period
        self._model = model
        columns = {
            "period": "date",
            "customer_id": "bigint",
            "month": "date",
            "txn_count": "bigint",
            "amount": MONEY_TOTAL_TYPE,
            "last_loaded_at": "timestamp_ntz",
        }
        self._totals = BatchTable(
            spark, f"{folder}/activity", columns, _aggregate_activity
        )
        holder_columns = {
            "period": "date",
            "account": "string",
            "customer_id": "bigint",
        }
        self._holders = BatchTable(
            spark, f"{folder}/holders", holder_columns, lambda rows: rows
        )

    def writer(self, stream_sources: Sources) -> DataStreamWriter:
        window_txns = stream_sources.dated(self._model.calendar.window(self._period))[
            "account_txns"
        ]
        if self._holders.is_new():
            self._holders.add(
                get_account_holders(
                    stream_sources["accounts"], [self._period], self._model
                ),
                batch_id=0,
            )
        holders = self._holders.read()

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            monthly_totals = account_months(
                batch_df, F.max("loaded_at").alias("last_loaded_at")
            )
            holder_totals = monthly_totals.withColumn(
                "account", movement_join_key()
            ).join(holders, "account")
            self._totals.add(_aggregate_activity(holder_totals), batch_id)

        movements = filter_qualifying_movements(window_txns, self._model.accounts)
        return movements.select(
            "account_no", "txn_date", "amount", "loaded_at"
        ).writeStream.foreachBatch(process_batch)

    def result(self) -> DataFrame:
        return self._totals.read().drop("period")


def _aggregate_activity(rows: DataFrame) -> DataFrame:
    return monthly_account_activity(
        rows, F.max("last_loaded_at").alias("last_loaded_at")
    )
