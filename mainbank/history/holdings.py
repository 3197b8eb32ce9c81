"""Product open and close events, and each customer's latest known holdings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from mainbank.sinks import MergeTable
from mainbank.sinks.tables import BUCKETS, assign_bucket
from mainbank.sources.schemas import HOLDINGS_FLAGS

_KEYS_NOT_NULL = "customer_id IS NOT NULL AND load_date IS NOT NULL"


def detect_change_events(holdings: DataFrame) -> DataFrame:
    """Return one row per product opened or closed between consecutive observations of a customer.

    Null flags and missing snapshots do not count as observations. The data stays in wide format for the
    per-customer window sort and is unpivoted afterwards, keeping only the changes.
    """
    # Encode each observation as epoch day * 2, plus 1 if the product is held, so a single lag returns both values.
    observations = (
        holdings.filter(_KEYS_NOT_NULL)
        .groupBy("customer_id", "load_date")
        .agg(
            *(
                expr(f"unix_date(load_date) * 2 + int(max({flag}) >= 1) AS {flag}")
                for flag in HOLDINGS_FLAGS
            )
        )
    )
    window_sql = "OVER (PARTITION BY customer_id ORDER BY load_date)"
    wide_changes = observations.selectExpr(
        "*",
        *(
            f"lag({flag}) IGNORE NULLS {window_sql} AS last_{flag}"
            for flag in HOLDINGS_FLAGS
        ),
    ).selectExpr(
        "customer_id",
        "load_date",
        *(
            f"if((({flag} ^ last_{flag}) & 1) = 1, last_{flag}, NULL) AS {flag}"
            for flag in HOLDINGS_FLAGS
        ),
    )
    changes = wide_changes.unpivot(
        ["customer_id", "load_date"], None, "product", "previous"
    )
    return changes.filter("previous IS NOT NULL").selectExpr(
        "customer_id",
        "product",
        "load_date",
        "if((previous & 1) = 1, 'closed', 'opened') AS event",
        "date_from_unix_date(shiftright(previous, 1)) AS previous_load_date",
    )


class CurrentHoldings:
    """A table with one row per customer, containing the product flags from their latest snapshot.

    Merges are idempotent and order-independent: an older snapshot only updates ``first_seen``.
    """

    def __init__(
        self, spark: SparkSession, path: str, num_buckets: int = BUCKETS
    ) -> None:
        date_columns = {"first_seen": "date", "last_seen": "date"}
        schema = {
            "customer_id": "bigint",
            **date_columns,
            **dict.fromkeys(HOLDINGS_FLAGS, "int"),
            "bucket": "int",
        }
        self._table = MergeTable(spark, path, schema, "bucket")
        self._bucket = assign_bucket("customer_id", num_buckets)

    def merge(self, holdings: DataFrame) -> None:
        """Upsert a batch of holdings snapshots."""
        updates = holdings.filter(_KEYS_NOT_NULL).selectExpr(
            "customer_id",
            "load_date AS first_seen",
            "load_date AS last_seen",
            *HOLDINGS_FLAGS,
        )
        self._table.merge(
            self._latest(updates),
            lambda existing, incoming: self._latest(existing.unionByName(incoming)),
        )

    def read(self) -> DataFrame:
        """Return all stored customers; ``is_current`` flags those in the latest snapshot merged so far."""
        latest_load_date = self._table.read().agg(F.max("last_seen")).scalar()
        return (
            self._table.read()
            .drop("bucket")
            .withColumn("is_current", col("last_seen") == latest_load_date)
        )

    def _latest(self, observations: DataFrame) -> DataFrame:
        first_seen = F.min("first_seen").alias("first_seen")
        snapshots = observations.groupBy("customer_id", "last_seen").agg(
            first_seen, *(expr(f"max({flag}) AS {flag}") for flag in HOLDINGS_FLAGS)
        )
        return (
            snapshots.groupBy("customer_id")
            .agg(
                first_seen,
                F.max("last_seen").alias("last_seen"),
                *(
                    expr(f"max_by({flag}, last_seen) AS {flag}")
                    for flag in HOLDINGS_FLAGS
                ),
            )
            .withColumn("bucket", self._bucket)
        )
