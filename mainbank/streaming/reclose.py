"""Streaming job that rescores closed periods as late ledger rows arrive."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from mainbank.filesystem import SharedPath
from mainbank.functions.dates import in_date_spans
from mainbank.model import DEFAULT_MODEL, Model
from mainbank.operators.combine import union_by_name
from mainbank.operators.slices import assign_periods
from mainbank.plans.accounts import account_months, filter_qualifying_movements
from mainbank.plans.features import LedgerTotals
from mainbank.plans.payments import (
    sum_by_category_month,
    monthly_breadth,
    select_net_values,
    payment_lines,
)
from mainbank.plans.scores import primacy_scores
from mainbank.sinks import BatchTable, ScoreTable
from mainbank.sources import Sources
from mainbank.streaming.job import StreamJob
from mainbank.workspace import materialize

_KEY_COLUMNS = {
    "month": "date",
    "account_no": "string",
    "customer_id": "bigint",
    "category": "string",
}
_SUM_COLUMNS = {"txn_count": "bigint", "net_count": "bigint", "net_cents": "double"}


class PeriodReclose(StreamJob):
    """Rescores ``periods`` in ``table`` whenever a ledger row that affects them arrives.

    One new row can change a period's minima and maxima, and therefore every score, so the whole period is overwritten.
    To avoid rescanning the ledgers, the monthly totals of the initial load and of each batch are stored by month,
    and only the months in the affected periods' windows are aggregated.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        table: ScoreTable,
        periods: Sequence[date],
        model: Model = DEFAULT_MODEL,
    ) -> None:
        super().__init__(spark, folder)
        self._table = table
        self._windows = model.calendar.windows(periods)
        self._model = model
        self._totals = BatchTable(
            spark,
            f"{folder}/ledger_totals",
            _KEY_COLUMNS | _SUM_COLUMNS,
            _summed,
            "month",
        )

    def seed(self, sources: Sources) -> None:
        """Run the one-time initial load: score all periods from the ledger rows that the stream will not deliver."""
        seed_marker = SharedPath(self.spark, f"{self.folder}/seeded")
        if not seed_marker.exists():
            self._store_totals(*self._counted_rows(sources), number=0)
            self._score(sources, list(self._windows))
            seed_marker.write_text("")

    def writer(self, stream_sources: Sources) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            rows = materialize(batch_df)
            self._store_totals(
                rows.filter("units IS NULL"),
                rows.filter("units IS NOT NULL"),
                number=batch_id + 1,
            )
            affected_periods = (
                assign_periods(rows, "txn_date", self._windows)
                .select("period")
                .distinct()
                .collect()
            )
            if affected_periods:
                self._score(
                    stream_sources, sorted(row.period for row in affected_periods)
                )

        return union_by_name(
            self._counted_rows(stream_sources)
        ).writeStream.foreachBatch(process_batch)

    def result(self) -> DataFrame:
        self._table.create()
        return self._table.read(min(self._windows), max(self._windows))

    def _counted_rows(self, sources: Sources) -> tuple[DataFrame, DataFrame]:
        """Return the qualifying account movements and payment lines in any of the periods' windows."""
        window_sources = sources.dated(*self._windows.values())
        movements = filter_qualifying_movements(
            window_sources["account_txns"], self._model.accounts
        )
        lines = payment_lines(window_sources, self._model.payments)
        return movements.select("account_no", "txn_date", "amount"), lines.drop(
            "channel", "txn_id"
        )

    def _store_totals(
        self, movements: DataFrame, lines: DataFrame, number: int
    ) -> None:
        self._totals.add(
            union_by_name(
                [
                    account_months(movements),
                    sum_by_category_month(select_net_values(lines)),
                ]
            ),
            number,
        )

    def _score(self, sources: Sources, periods: list[date]) -> None:
        monthly_totals = self._totals.read(
            in_date_spans("month", *(self._windows[period] for period in periods))
        )
        account_totals = monthly_totals.filter("txn_count IS NOT NULL").select(
            "account_no", "month", "txn_count"
        )
        totals = LedgerTotals(
            account_totals,
            monthly_breadth(monthly_totals.filter("net_count IS NOT NULL")),
        )
        self._table.replace(
            primacy_scores(sources, periods, self._model, totals), periods
        )


def _summed(totals: DataFrame) -> DataFrame:
    return totals.groupBy(*_KEY_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
    )
