"""Source locations and column name mappings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace
from pyspark.sql.types import DateType

from mainbank.functions.dates import in_date_spans
from mainbank.periods import Span, month_range, month_span
from mainbank.sources.schemas import COLUMNS, LEDGERS, SchemaError, to_ddl

TXN_MONTH = "txn_month"


@dataclass(frozen=True)
class SourceLocation:
    """The location of ``source``: either a catalog ``table`` (or view) or a Parquet ``path``.

    ``columns`` maps declared names to stored names where they differ. For a ledger, it may also map ``txn_month`` to a
    partition column containing the month of ``txn_date`` as a date, ``2024-01`` or ``202401``.
    """

    source: str
    table: str | None = None
    path: str | None = None
    columns: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.source not in COLUMNS:
            raise ValueError(f"there is no source {self.source}")
        if bool(self.table) == bool(self.path):
            raise ValueError(f"{self.source}: give either a table or a path")
        if (
            unknown := self.columns.keys()
            - COLUMNS[self.source]
            - ({TXN_MONTH} if self.source in LEDGERS else set())
        ):
            raise ValueError(
                f"{self.source}: there is no declared column {', '.join(sorted(unknown))}"
            )

    @classmethod
    def from_setting(cls, source: str, setting: str | Mapping) -> SourceLocation:
        """Build a location from a field mapping or a string (a path if it contains a slash, otherwise a table name)."""
        if isinstance(setting, str):
            return (
                cls(source, path=setting)
                if "/" in setting
                else cls(source, table=setting)
            )
        if unknown := setting.keys() - {"table", "path", "columns"}:
            raise ValueError(
                f"{source}: there is no setting {', '.join(sorted(unknown))}"
            )
        return cls(source, **setting)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the source and apply the column mapping. Mapped columns replace stored columns of the same name."""
        try:
            df = spark.table(self.table) if self.table else self._read_parquet(spark)
        except AnalysisException as error:
            error_condition = error.getCondition()
            raise SchemaError(
                f"{self.source}: cannot open {self.table or self.path} ({error_condition})"
            ) from error
        if not self.columns:
            return df
        available = {name.lower() for name in df.columns}
        if missing := [
            f"{name} (stored as {src})"
            for name, src in self.columns.items()
            if src.lower() not in available
        ]:
            raise SchemaError(
                f"{self.source}: {'; '.join(f'column {name} is missing' for name in missing)}"
            )
        return df.withColumns(
            {
                name: col(f"`{src.replace('`', '``')}`")
                for name, src in self.columns.items()
            }
        )

    def in_months(self, df: DataFrame, spans: Sequence[Span]) -> DataFrame:
        """Prune month partitions that do not overlap ``spans`` from a DataFrame returned by ``read``."""
        if TXN_MONTH not in self.columns:
            return df
        months = [month for span in spans for month in month_range(*span)]
        if isinstance(df.schema[TXN_MONTH].dataType, DateType):
            return df.filter(in_date_spans(TXN_MONTH, *map(month_span, months)))
        return df.filter(_month_partition_filter([f"{month:%Y%m}" for month in months]))

    def _read_parquet(self, spark: SparkSession) -> DataFrame:
        """Read the Parquet path, treating a directory with no files as an empty table."""
        try:
            df = spark.read.parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            column_types = dict.fromkeys(self.columns, "date") | COLUMNS[self.source]
            fallback_schema = to_ddl(
                {
                    self.columns.get(name, name): dtype
                    for name, dtype in column_types.items()
                }
            )
            return spark.read.schema(fallback_schema).parquet(self.path)
        # Reading timestamps as timestamp_ntz preserves UTC wall-clock time; a cast would use the session time zone.
        if ntz_overrides := {
            column: "timestamp_ntz"
            for column, dtype in df.dtypes
            if dtype == "timestamp"
        }:
            return spark.read.schema(to_ddl(dict(df.dtypes) | ntz_overrides)).parquet(
                self.path
            )
        return df


def _month_partition_filter(months: Sequence[str]) -> Column:
    """Match partitions in ``months``. Unrecognized formats also match, so their rows can be filtered by date."""
    partition_value = replace(col(TXN_MONTH).cast("string"), lit("-"))
    return partition_value.isin(*months) | ~partition_value.rlike(
        r"\A(19|20)[0-9]{2}(0[1-9]|1[0-2])\z"
    )
