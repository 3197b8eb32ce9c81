"""Streaming jobs over each customer's card and wallet payments."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    count,
    isnotnull,
    lit,
    max_by,
    size,
    try_divide,
)
from pyspark.sql.streaming import DataStreamWriter

from mainbank.functions.counts import count_distinct_months
from mainbank.functions.numbers import MONEY_TOTAL_TYPE, cap, to_cents
from mainbank.model import DEFAULT_MODEL, Model
from mainbank.operators.runs import group_nearby_intervals
from mainbank.operators.slices import assign_periods
from mainbank.plans.keys import CUSTOMER_PERIOD
from mainbank.plans.payments import payment_lines
from mainbank.sinks import BatchTable
from mainbank.sources import Sources
from mainbank.streaming.job import StreamJob

_PROFILE_COLUMNS = {
    "active_months": "bigint",
    "categories": "double",
    "spend": "double",
    "payment_txns": "double",
}


class PaymentProfiles(StreamJob):
    """Maintains every customer's payment profile for the given periods.

    The state has one row per period and customer, whose size is bounded by the window's months times the categories.
    There is no watermark, because late rows must still be counted. Each batch writes only the profiles it updated.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        periods: Sequence[date],
        model: Model = DEFAULT_MODEL,
    ) -> None:
        super().__init__(spark, folder)
        self._windows = model.calendar.windows(periods)
        self._rules = model.payments
        columns = {
            "period": "date",
            "customer_id": "bigint",
            **_PROFILE_COLUMNS,
            "batch": "bigint",
        }
        self._profiles = BatchTable(
            spark, f"{folder}/profiles", columns, _get_latest_profiles, "period"
        )

    def writer(self, stream_sources: Sources) -> DataStreamWriter:
        # The monthly mean equals the window total divided by the active months, so one aggregation is enough.
        active_months = count_distinct_months()
        category_month_count = size(
            collect_set(concat(col("month").cast("string"), "category"))
        )
        lines = assign_periods(
            payment_lines(stream_sources, self._rules), "txn_date", self._windows
        )
        profiles = lines.groupBy(*CUSTOMER_PERIOD).agg(
            active_months.alias("active_months"),
            (category_month_count / active_months).alias("categories"),
            (
                try_divide(
                    F.sum(to_cents("amount")),
                    count_distinct_months(isnotnull("amount")),
                )
                / 100
            ).alias("spend"),
            cap(F.sum("units") / active_months, self._rules.txns_cap).alias(
                "payment_txns"
            ),
        )
        return profiles.writeStream.outputMode("update").foreachBatch(self._add)

    def result(self) -> DataFrame:
        return self._profiles.read().drop("batch")

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        self._profiles.add(
            batch_df.withColumn("batch", lit(batch_id)).hint("rebalance", "period"),
            batch_id,
        )


class DebitSpells(StreamJob):
    """Sessionizes each customer's debit-card activity into spells of purchases at most ``max_gap_days`` apart.

    A purchase may arrive arbitrarily late and connect two existing spells, which rules out a watermark and therefore
    session windows. Instead, each batch writes its own spells, and nearby spells are merged on read.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: Model = DEFAULT_MODEL,
        max_gap_days: int = 30,
    ) -> None:
        super().__init__(spark, folder)
        self._purchase = model.payments.debit_purchase
        self._max_gap_days = max_gap_days
        columns = {
            "customer_id": "bigint",
            "first_date": "date",
            "last_date": "date",
            "purchases": "bigint",
            "amount": MONEY_TOTAL_TYPE,
        }
        self._spells = BatchTable(spark, f"{folder}/spells", columns, self._joined)

    def writer(self, stream_sources: Sources) -> DataStreamWriter:
        purchases = stream_sources["debit_txns"].filter(col("step") == self._purchase)
        valid_purchases = purchases.dropna(subset=["customer_id", "txn_date"]).select(
            "customer_id", "txn_date", "amount"
        )
        return valid_purchases.writeStream.foreachBatch(self._add)

    def result(self) -> DataFrame:
        return self._spells.read()

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        daily_totals = batch_df.groupBy(
            "customer_id", col("txn_date").alias("first_date")
        ).agg(
            F.max("txn_date").alias("last_date"),
            count("*").alias("purchases"),
            F.sum("amount").alias("amount"),
        )
        self._spells.add(self._joined(daily_totals), batch_id)

    def _joined(self, spells: DataFrame) -> DataFrame:
        return (
            group_nearby_intervals(
                spells, ["customer_id"], "first_date", "last_date", self._max_gap_days
            )
            .agg(
                F.min("first_date").alias("first_date"),
                F.max("last_date").alias("last_date"),
                F.sum("purchases").alias("purchases"),
                F.sum("amount").cast(MONEY_TOTAL_TYPE).alias("amount"),
            )
            .drop("run")
        )


def _get_latest_profiles(versions: DataFrame) -> DataFrame:
    return versions.groupBy(*CUSTOMER_PERIOD).agg(
        *(max_by(name, "batch").alias(name) for name in (*_PROFILE_COLUMNS, "batch"))
    )
