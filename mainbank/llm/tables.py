"""Read the tables in a corpus directory, each stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mainbank.sources import SchemaError

REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text"),
    "labels": ("doc_id", "quality", "toxic"),
    "conversations": ("conv_id", "turn", "role", "text"),
}


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    """Read a table with all its columns. Raises ``SchemaError`` if a required column is missing."""
    df = spark.read.parquet(f"{corpus_dir.rstrip('/')}/{table_name}.parquet")
    actual_columns = {column.lower() for column in df.columns}
    if missing_columns := [
        column
        for column in REQUIRED_COLUMNS[table_name]
        if column not in actual_columns
    ]:
        raise SchemaError(f"{table_name} lacks {', '.join(missing_columns)}")
    return df
