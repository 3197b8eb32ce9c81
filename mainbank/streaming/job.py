"""Base class for streaming jobs."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from mainbank.sources import Sources

log = logging.getLogger(__name__)


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and output tables in ``folder``.

    Restarting with the same folder resumes from the checkpoint with exactly-once semantics. ``stream_sources`` may
    come from ``Sources.from_arrivals``, or be any sources in which the same tables are streaming DataFrames.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self, stream_sources: Sources) -> DataStreamWriter:
        """Build the streaming plan and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, stream_sources: Sources, every: str) -> StreamingQuery:
        """Start a long-running query with ``every`` as its trigger interval, such as ``'10 minutes'``."""
        return self._checkpointed(stream_sources).trigger(processingTime=every).start()

    def catch_up(self, stream_sources: Sources) -> DataFrame:
        """Process all available data, stop, and return the result. Log a warning if a watermark dropped any rows."""
        query = self._checkpointed(stream_sources).trigger(availableNow=True).start()
        query.awaitTermination()
        state_operators = [
            operator
            for progress in query.recentProgress
            for operator in progress.stateOperators
        ]
        if dropped_count := sum(
            operator.numRowsDroppedByWatermark for operator in state_operators
        ):
            log.warning(
                "%d rows came too late for the stream in %s and were left out",
                dropped_count,
                self.folder,
            )
        return self.result()

    def _checkpointed(self, stream_sources: Sources) -> DataStreamWriter:
        return self.writer(stream_sources).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
