"""Output sinks: the score history, plain Parquet tables and tables that support merges or micro-batch writes."""

from mainbank.sinks.batches import BatchTable
from mainbank.sinks.score_table import ScoreTable
from mainbank.sinks.tables import MergeTable, ParquetTable

__all__ = ["BatchTable", "MergeTable", "ParquetTable", "ScoreTable"]
