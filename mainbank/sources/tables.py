"""Access to source tables by name, independent of their storage location."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import cache

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from mainbank.filesystem import SharedPath
from mainbank.functions.dates import start_of_day, in_date_spans
from mainbank.periods import Span
from mainbank.sources.places import SourceLocation
from mainbank.sources.schemas import LEDGERS, SCORING_SOURCES, enforce_schema


class Sources:
    """Source tables with their declared schemas, looked up by name: ``sources["holdings"]``.

    Tables are opened lazily. The first access raises ``SchemaError`` if the stored and declared schemas are incompatible.
    ``open_months`` may prune a ledger's partitions to those that overlap the given date spans.
    """

    def __init__(
        self,
        open_table: Callable[[str], DataFrame],
        open_months: Callable[[str, Sequence[Span]], DataFrame] | None = None,
    ) -> None:
        self._open = cache(open_table)
        self._open_months = open_months or (lambda name, _: self[name])

    def __getitem__(self, name: str) -> DataFrame:
        return self._open(name)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Sources:
        """Read each source from ``<folder>/<name>.parquet``, which may be a file or a directory."""
        return cls(
            lambda name: enforce_schema(
                SourceLocation(name, path=f"{folder}/{name}.parquet").read(spark), name
            )
        )

    @classmethod
    def from_checked_folder(
        cls, spark: SparkSession, folder: str, names: Iterable[str] = SCORING_SOURCES
    ) -> Sources:
        """Like ``from_folder``, but open and validate ``names`` up front, in parallel."""
        return cls.from_folder(spark, folder).checked(spark, names)

    @classmethod
    def from_places(
        cls,
        spark: SparkSession,
        source_map: Mapping[str, str | Mapping],
        fallback: Sources | None = None,
    ) -> Sources:
        """Read each source from its configured ``SourceLocation``, using ``fallback`` for unmapped sources."""
        locations = {
            name: SourceLocation.from_setting(name, setting)
            for name, setting in source_map.items()
        }
        read_raw = cache(lambda name: locations[name].read(spark))
        fallback = fallback or cls(_raise_unmapped_source)

        def open_months(name: str, spans: Sequence[Span]) -> DataFrame:
            if name in locations:
                return enforce_schema(
                    locations[name].in_months(read_raw(name), spans), name
                )
            return fallback._open_months(name, spans)

        return cls(
            lambda name: (
                enforce_schema(read_raw(name), name)
                if name in locations
                else fallback[name]
            ),
            open_months,
        )

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> Sources:
        """Read each source from the catalog table or view ``<database>.<name>``."""
        return cls(lambda name: enforce_schema(spark.table(f"{database}.{name}"), name))

    @classmethod
    def from_frames(cls, frames: Mapping[str, DataFrame]) -> Sources:
        """Create sources from existing DataFrames, keyed by table name."""
        return cls(lambda name: enforce_schema(frames[name], name))

    @classmethod
    def from_arrivals(
        cls, spark: SparkSession, folder: str, files_per_batch: int | None = None
    ) -> Sources:
        """Read the ledgers and the library as file streams, oldest file first, and the rest as static tables.

        A stream's schema is validated against the files that exist when it is opened.
        """
        static_sources = cls.from_folder(spark, folder)

        def open_stream(name: str) -> DataFrame:
            reader = spark.readStream.schema(static_sources[name].schema)
            if files_per_batch:
                reader = reader.option("maxFilesPerTrigger", files_per_batch)
            path = f"{folder}/{name}.parquet"
            # A file stream accepts a single file only if its path is a glob pattern.
            return reader.parquet(
                f"{folder}/{{{name}}}.parquet"
                if SharedPath(spark, path).is_file()
                else path
            )

        return cls(
            lambda name: (
                open_stream(name)
                if name in (*LEDGERS, "library_files")
                else static_sources[name]
            )
        )

    def checked(
        self, spark: SparkSession, names: Iterable[str] = SCORING_SOURCES
    ) -> Sources:
        """Open and validate ``names`` in parallel, so that a job fails fast on an invalid source."""
        with ThreadPoolExecutor() as pool:
            futures = [
                pool.submit(inheritable_thread_target(spark)(self.__getitem__), name)
                for name in names
            ]
        for future in futures:
            future.result()
        return self

    def replacing(self, overrides: Mapping[str, DataFrame]) -> Sources:
        """Return a copy of these sources with the given tables replaced."""
        return Sources(
            lambda name: overrides[name] if name in overrides else self[name],
            lambda name, spans: (
                overrides[name] if name in overrides else self._open_months(name, spans)
            ),
        )

    def ledgers_where(self, condition: Column) -> Sources:
        """Return a copy of these sources with all four ledgers filtered by ``condition``."""
        return Sources(
            lambda name: (
                self[name].filter(condition) if name in LEDGERS else self[name]
            ),
            lambda name, spans: self._open_months(name, spans).filter(condition),
        )

    def dated(self, *spans: Span) -> Sources:
        """Filter the ledgers to rows whose transaction date falls in any of ``spans``."""
        pruned = Sources(
            lambda name: (
                self._open_months(name, spans) if name in LEDGERS else self[name]
            )
        )
        return pruned.ledgers_where(in_date_spans("txn_date", *spans))

    def loaded_before(self, cutoff_date: date) -> Sources:
        """Filter the ledgers to rows loaded before ``cutoff_date``, giving a point-in-time view."""
        return self.ledgers_where(col("loaded_at") < start_of_day(cutoff_date))

    def loaded_since(self, cutoff_date: date) -> Sources:
        """Filter the ledgers to rows loaded on or after ``cutoff_date``."""
        return self.ledgers_where(col("loaded_at") >= start_of_day(cutoff_date))


def _raise_unmapped_source(source: str) -> DataFrame:
    raise ValueError(f"no place is given for the source {source}")
