"""Streaming jobs over wallet messages, using ``loaded_at`` as the event time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, desc, expr, window
from pyspark.sql.streaming import DataStreamWriter

from mainbank.filesystem import SharedPath
from mainbank.functions.dates import month_of
from mainbank.functions.numbers import MONEY_TYPE
from mainbank.model import DEFAULT_MODEL, Model
from mainbank.sinks import MergeTable, ParquetTable
from mainbank.sources import Sources
from mainbank.streaming.job import StreamJob

_MAX_TIMESTAMP = "TIMESTAMP '9999-01-01 00:00:00Z'"
REVERSAL_SALTS = 4
_HOT_KEY_THRESHOLD = 100
_MAX_HOT_KEYS = 1000


class ApprovalWindows(StreamJob):
    """Maintains each merchant's approval rate over a 24-hour window that slides every six hours, and flags outages.

    The state grows by only four rows per merchant per day, so no watermark is needed and late rows are still counted.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: Model = DEFAULT_MODEL,
        min_attempts: int = 5,
        min_rate: float = 0.75,
    ) -> None:
        super().__init__(spark, folder)
        self._rules = model.payments
        self._alert = (col("attempts") >= min_attempts) & (
            col("approval_rate") < min_rate
        )
        columns = {
            "window_start": "timestamp_ntz",
            "commerce_code": "string",
            "attempts": "bigint",
            "approved": "bigint",
            "approval_rate": "double",
            "alert": "boolean",
            "month": "date",
        }
        self._windows = MergeTable(spark, f"{folder}/windows", columns, "month")

    def writer(self, stream_sources: Sources) -> DataStreamWriter:
        rates = (
            stream_sources["wallet_txns"]
            .filter(col("message_type") == self._rules.wallet_purchase)
            .groupBy(window("loaded_at", "24 hours", "6 hours"), "commerce_code")
            .agg(
                count("*").alias("attempts"),
                count_if(col("response_code") == self._rules.wallet_approved).alias(
                    "approved"
                ),
            )
            .withColumns(
                {
                    "window_start": col("window.start"),
                    "approval_rate": expr("approved / attempts"),
                }
            )
            .withColumns(
                {
                    "alert": self._alert,
                    "month": month_of(col("window_start").cast("date")),
                }
            )
        )
        updates = rates.writeStream.outputMode("update")
        return updates.foreachBatch(
            lambda batch_df, _: self._windows.upsert(
                batch_df, ["window_start", "commerce_code"]
            )
        )

    def result(self) -> DataFrame:
        return self._windows.read().drop("month")


class ReversalPairs(StreamJob):
    """Joins approved reversals and voids to their purchases, which may arrive up to ``max_hours`` earlier or later.

    Messages must arrive in ``loaded_at`` order, within ``watermark_delay``. Matches are emitted immediately. An
    unmatched reversal is emitted once the watermark rules out a match, or when the feed is closed.

    The state holds ``max_hours`` of messages. To mitigate skew, a purchase's reversals are spread over ``salts`` tasks,
    at the cost of replicating each purchase that many times. ``salts`` must not change once the job has started.
    In an open feed any purchase may become a hot key. For a complete feed, ``salt_only_floods`` salts only the hot keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: Model = DEFAULT_MODEL,
        max_hours: int = 720,
        watermark_delay: str = "1 day",
        salts: int = REVERSAL_SALTS,
    ) -> None:
        super().__init__(spark, folder)
        self._rules = model.payments
        self._max_hours = max_hours
        self._lateness = watermark_delay
        self._salts = salts
        self._signals = f"{folder}/signals"
        self._floods = SharedPath(spark, f"{folder}/floods")
        columns = {
            "txn_id": "bigint",
            "loaded_at": "timestamp_ntz",
            "customer_id": "bigint",
            "message_type": "string",
            "purchase_txn_id": "bigint",
            "purchase_loaded_at": "timestamp_ntz",
            "purchase_amount": MONEY_TYPE,
        }
        self._pairs = ParquetTable(spark, f"{folder}/pairs", columns)

    def salt_only_floods(self, static_sources: Sources) -> None:
        """Restrict salting to hot keys, the purchases with the most reversals, given the complete feed as static tables.

        An unsalted purchase has at most 100 reversals or 0.1% of all reversals. The hot key list affects the state
        layout but not the output, so it is persisted with the job, and this is a no-op once the job has started.
        """
        if SharedPath(self.spark, self.folder).names():
            return
        reversals = self._approved(
            static_sources, self._rules.wallet_reversal, self._rules.wallet_void
        )
        reversal_counts = (
            reversals.filter("original_txn_id IS NOT NULL")
            .groupBy("original_txn_id")
            .count()
        )
        hot_keys = (
            reversal_counts.filter(col("count") > _HOT_KEY_THRESHOLD)
            .orderBy(desc("count"))
            .take(_MAX_HOT_KEYS)
        )
        self._floods.write_text(" ".join(str(row.original_txn_id) for row in hot_keys))

    def writer(self, stream_sources: Sources) -> DataStreamWriter:
        SharedPath(self.spark, self._signals).make_folder()
        rules = self._rules
        end_of_feed = self.spark.readStream.text(self._signals).selectExpr(
            f"{_MAX_TIMESTAMP} AS arrived"
        )

        def read_deduplicated(*message_types: str) -> DataFrame:
            # A watermark needs TIMESTAMP_LTZ. The end-of-feed sentinel advances it past all rows and is then filtered out.
            return (
                self._approved(stream_sources, *message_types)
                .withColumn(
                    "arrived", expr("to_timestamp_ltz(concat(string(loaded_at), 'Z'))")
                )
                .unionByName(end_of_feed, allowMissingColumns=True)
                .withWatermark("arrived", self._lateness)
                .filter(f"arrived < {_MAX_TIMESTAMP}")
                .dropDuplicates(["txn_id", "arrived"])
            )

        purchases = read_deduplicated(rules.wallet_purchase).selectExpr(
            "txn_id AS purchase_txn_id",
            "loaded_at AS purchase_loaded_at",
            "amount AS purchase_amount",
            "arrived AS purchase_arrived",
            f"explode(sequence(0L, {self._salts_of('txn_id')} - 1L)) AS purchase_salt",
        )
        # Reversals with a null original_txn_id use their own ID as the join key to avoid null-key skew.
        reversals = read_deduplicated(
            rules.wallet_reversal, rules.wallet_void
        ).selectExpr(
            "txn_id",
            "loaded_at",
            "customer_id",
            "message_type",
            "arrived",
            "original_txn_id IS NOT NULL AS names_purchase",
            "coalesce(original_txn_id, txn_id) AS wanted",
            f"pmod(xxhash64(txn_id), {self._salts_of('original_txn_id')}) AS salt",
        )
        match_interval = f"INTERVAL {self._max_hours} HOURS"
        # The TIMESTAMP_LTZ bounds let Spark evict old state; they are a day wider so that DST changes cannot exclude a match.
        state_interval = f"INTERVAL {self._max_hours + 24} HOURS"
        join_condition = expr(
            "names_purchase AND wanted = purchase_txn_id AND salt = purchase_salt "
            f"AND abs(purchase_loaded_at - loaded_at) <= {match_interval} "
            f"AND purchase_arrived >= arrived - {state_interval} AND purchase_arrived <= arrived + {state_interval}"
        )
        pairs = reversals.join(purchases, join_condition, "left").select(
            *self._pairs.columns
        )
        return pairs.writeStream.format("parquet").option("path", self._pairs.path)

    def result(self) -> DataFrame:
        return self._pairs.read()

    def close(self, stream_sources: Sources) -> DataFrame:
        """Process all available data, then permanently close the feed to flush the remaining unmatched reversals."""
        self.catch_up(stream_sources)
        SharedPath(self.spark, f"{self._signals}/end_of_feed").write_text("closed\n")
        return self.catch_up(stream_sources)

    def _approved(self, sources: Sources, *message_types: str) -> DataFrame:
        approved = sources["wallet_txns"].filter(
            col("response_code") == self._rules.wallet_approved
        )
        return approved.filter(col("message_type").isin(*message_types))

    def _salts_of(self, purchase_id_col: str) -> str:
        """Return a SQL expression for the salt count of the purchase identified by ``purchase_id_col``."""
        if not self._floods.exists():
            return str(self._salts)
        hot_keys_sql = (
            ", ".join(str(int(txn_id)) for txn_id in self._floods.read_text().split())
            or "NULL"
        )
        return f"if({purchase_id_col} IN ({hot_keys_sql}), {self._salts}, 1)"
