"""The published score history: a catalog table partitioned by period."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from mainbank.filesystem import SharedPath
from mainbank.functions.dates import in_date_spans
from mainbank.functions.numbers import MONEY_TOTAL_TYPE
from mainbank.periods import Span
from mainbank.sources.schemas import cast_to_schema
from mainbank.workspace import materialize

_COLUMN_DEFINITIONS = (
    ("period", "date", "First day of the scored month"),
    (
        "customer_id",
        "bigint",
        "Customer; conflicting holdings rows or incomes give a customer several rows",
    ),
    ("credit_card", "int", "Is the primary holder of a credit card"),
    ("transit_card", "int", "Has a transit card"),
    ("card_autopay", "int", "Has standing payments on the credit card"),
    ("additional_card", "int", "Has an additional credit card"),
    ("sight_account", "int", "Has a sight account"),
    ("mortgage", "int", "Has a mortgage"),
    ("term_deposit", "int", "Has a term deposit"),
    ("savings", "int", "Has a savings account"),
    ("mutual_funds", "int", "Has mutual funds"),
    ("checking", "int", "Has a checking account"),
    ("payroll", "int", "Has a salary paid in"),
    ("account_autopay", "int", "Has at least one standing order on the account"),
    (
        "insurance",
        "int",
        "Has protection, unemployment or credit life insurance; 0 if any of the three is unknown",
    ),
    (
        "market_debt",
        MONEY_TOTAL_TYPE,
        "Consumer debt with all lenders in the lagged report",
    ),
    (
        "bank_debt",
        MONEY_TOTAL_TYPE,
        "Direct consumer debt with the bank in the lagged report",
    ),
    (
        "card_debt",
        MONEY_TOTAL_TYPE,
        "Direct consumer debt with the card business in the lagged report",
    ),
    ("debt_share", "double", "Bank and card debt over market debt, from 0 to 1"),
    (
        "account_txns",
        "double",
        "Account movements per active month of the window, rounded down and capped",
    ),
    (
        "payment_txns",
        "double",
        "Net card and wallet payments per active month of the window, capped",
    ),
    ("spend", "double", "Net card and wallet spend per active month of the window"),
    (
        "categories",
        "double",
        "Different spend categories per active month of the window",
    ),
    (
        "income",
        "double",
        "Estimated monthly income within the plausible range; 0 if unknown",
    ),
    (
        "wallet_share",
        "double",
        "Spend over income, at most 1; negative if refunds exceed purchases",
    ),
    (
        "account_txns_norm",
        "double",
        "account_txns scaled from 0 to 1 among everyone with account movements",
    ),
    (
        "payment_txns_norm",
        "double",
        "payment_txns scaled from 0 to 1 among everyone with payments",
    ),
    (
        "categories_norm",
        "double",
        "categories scaled from 0 to 1 among everyone with payments",
    ),
    ("holdings_score", "double", "Reporting score for the products held"),
    ("debt_score", "double", "Reporting score for the share of debt"),
    ("account_score", "double", "Reporting score for account use"),
    (
        "payments_score",
        "double",
        "Reporting score for the number and breadth of payments",
    ),
    (
        "primacy_score",
        "double",
        "Overall score from products, both shares and the scaled activity",
    ),
    ("tier", "string", "Band of primacy_score"),
)
_TABLE_COMMENT = "How far the bank is the main bank of each customer, by month"

SCORE_TABLE_COLUMNS = {name: data_type for name, data_type, _ in _COLUMN_DEFINITIONS}


class ScoreTable:
    """The score table registered as ``name`` in the catalog, stored at ``location`` or in the default warehouse."""

    def __init__(
        self, spark: SparkSession, name: str, location: str | None = None
    ) -> None:
        self.spark = spark
        self.name = name
        self.location = location

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> ScoreTable:
        """Return the table stored at ``location``, with a catalog name derived from that path."""
        digest = hashlib.sha256(SharedPath(spark, location).uri().encode()).hexdigest()
        return cls(spark, f"primacy_scores_{digest[:16]}", location)

    @classmethod
    def existing(cls, spark: SparkSession, name_or_path: str) -> ScoreTable:
        """Open an existing table. ``name_or_path`` is a path if it contains a slash, otherwise a catalog name."""
        table = (
            cls.at(spark, name_or_path)
            if "/" in name_or_path
            else cls(spark, name_or_path)
        )
        if not (
            SharedPath(spark, name_or_path).names()
            if table.location
            else spark.catalog.tableExists(name_or_path)
        ):
            raise ValueError(f"there is no score table {name_or_path}")
        table.create()
        return table

    def create(self) -> None:
        """Create the table if it is not in the catalog, recovering any partitions already stored at ``location``."""
        if self.spark.catalog.tableExists(self.name):
            return
        table_dir = SharedPath(self.spark, self.location) if self.location else None
        ddl = ", ".join(
            f"{name} {dtype} COMMENT {_quote_sql_string(comment)}"
            for name, dtype, comment in _COLUMN_DEFINITIONS
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({ddl}) "
            "USING parquet PARTITIONED BY (period) "
            f"COMMENT {_quote_sql_string(_TABLE_COMMENT)} {f'LOCATION {_quote_sql_string(table_dir.uri())}' if table_dir else ''}"
        )
        if table_dir and table_dir.names():
            self.spark.catalog.recoverPartitions(self.name)

    def replace(self, scores: DataFrame, periods: Sequence[date]) -> None:
        """Overwrite only the partitions for ``periods`` with ``scores``, clearing any that have no new rows.

        Columns are matched by name. Old rows are removed only once the new ones are complete, so a failed run
        leaves them intact.
        """
        self.create()
        self.mark_unfinished(periods)
        df = cast_to_schema(scores, SCORE_TABLE_COLUMNS).filter(
            in_date_spans("period", *(Span(day, day) for day in periods))
        )
        periods_to_clear = self._partitions() & set(periods)
        if periods_to_clear:
            df = materialize(df)
            periods_to_clear -= {
                row.period for row in df.select("period").distinct().collect()
            }
        self._overwrite("WITH (partitionOverwriteMode = 'dynamic')", df)
        for period in periods_to_clear:
            self._overwrite(
                f"PARTITION (period = DATE '{period}')", df.drop("period").limit(0)
            )

    def read(self, start: date, end: date) -> DataFrame:
        """Read the periods from ``start`` to ``end``, inclusive. Both bounds are required."""
        if not (isinstance(start, date) and isinstance(end, date) and start <= end):
            raise ValueError(
                "reading the score history needs a first and a last period, in that order"
            )
        return (
            self.spark.table(self.name)
            .filter(in_date_spans("period", Span(start, end)))
            .selectExpr(*SCORE_TABLE_COLUMNS)
        )

    def finished_with(self, period: date) -> str:
        """Return the version that ``mark_finished`` recorded for the period's current rows, or an empty string."""
        return self._marker(period).read_text()

    def mark_finished(self, periods: Sequence[date], version: str) -> None:
        """Write ``version`` to each period's completion marker in the table directory. ``replace`` clears it."""
        for period in periods:
            self._marker(period).write_text(version)

    def mark_unfinished(self, periods: Sequence[date]) -> None:
        self.mark_finished(
            [period for period in periods if self.finished_with(period)], ""
        )

    def _marker(self, period: date) -> SharedPath:
        return SharedPath(self.spark, f"{self._folder}/_finished/{period}")

    @cached_property
    def _folder(self) -> str:
        metadata = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").collect()
        return next(row.data_type for row in metadata if row.col_name == "Location")

    def _overwrite(self, partition_clause: str, df: DataFrame) -> None:
        # A streaming micro-batch has its own session, so refresh the table to make the write visible in this one.
        df.sparkSession.sql(
            f"INSERT OVERWRITE {self.name} {partition_clause} BY NAME SELECT * FROM {{rows}}",
            rows=df,
        )
        self.spark.catalog.refreshTable(self.name)

    def _partitions(self) -> set[date]:
        partitions = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return {
            date.fromisoformat(row.partition.removeprefix("period="))
            for row in partitions
        }


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
