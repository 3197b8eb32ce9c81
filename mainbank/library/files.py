"""Helpers for paths, query files and the directory tree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    left,
    length,
    lit,
    octet_length,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    substring_index,
    when,
)

from mainbank.filesystem import SharedPath
from mainbank.sinks.folders import write_files
from mainbank.sources.folders import list_entries, list_files, read_files
from mainbank.workspace import materialize_to_parquet


def basename(path_col: str) -> Column:
    """Return the part of the path after the last slash."""
    return substring_index(path_col, "/", -1)


def directory_of(path_col: str) -> Column:
    """Return the part of the path before the last slash, or an empty string if there is no slash."""
    return left(path_col, length(path_col) - length(basename(path_col)) - 1)


def parent_directory(directory_col: str) -> Column:
    """Return the parent directory, or null for a top-level directory."""
    return when(col(directory_col).contains("/"), directory_of(directory_col))


def is_query_file() -> Column:
    """Check whether ``path`` has a ``.sql`` extension. Leading dots in a file name are not extension separators."""
    return col("path").endswith(".sql") & col("path").rlike(r"[^/.]\.+sql\z")


def normalize_line_endings(text_col: str) -> Column:
    """Convert CRLF and CR line endings to LF."""
    return replace(replace(text_col, lit("\r\n"), lit("\n")), lit("\r"), lit("\n"))


def explode_ancestors(df: DataFrame) -> DataFrame:
    """Explode each row into one row for its ``directory`` and one for each ancestor directory."""
    levels = explode(sequence(lit(1), size(split("directory", "/"))))
    return (
        df.withColumn("_levels", levels)
        .withColumn("directory", expr("substring_index(directory, '/', _levels)"))
        .filter("directory != ''")
        .drop("_levels")
    )


def summarize_directories(files: DataFrame) -> DataFrame:
    """Compute recursive ``files_below`` and ``queries_below`` counts for each ``directory`` with files under it."""
    direct_counts = files.groupBy(directory_of("path").alias("directory")).agg(
        count("*").alias("files"), count_if(is_query_file()).alias("queries")
    )
    return (
        explode_ancestors(direct_counts)
        .groupBy("directory")
        .agg(
            F.sum("files").alias("files_below"), F.sum("queries").alias("queries_below")
        )
    )


def scan_query_files(spark: SparkSession, root: str) -> DataFrame:
    """Read every query file under ``root`` and return its location, full content and line count."""
    files = read_files(list_files(spark, root).filter(is_query_file()), root)
    content = col("content")
    newline_count = octet_length(content) - octet_length(replace(content, lit("\n")))
    missing_final_newline = (content != "") & ~content.endswith("\n")
    return files.select(
        "path",
        directory_of("path").alias("directory"),
        basename("path").alias("file_name"),
        normalize_line_endings("content").alias("content"),
    ).withColumn("line_count", newline_count + missing_final_newline.cast("bigint"))


def read_library(spark: SparkSession, root: str) -> DataFrame:
    """Load ``root`` as indexer input. Paths are prefixed with the root directory's name so that it is indexed too.

    Non-query files are listed to build the tree but are not opened. Each directory gets a row with a trailing slash
    in its path, so empty directories are included. Files are read once into a snapshot independent of the source.
    """
    root_path = SharedPath(spark, root)
    if not root_path.exists() or root_path.is_file():
        raise ValueError(f"there is no folder {root}")
    entries = list_entries(spark, root)
    non_query_entries = entries.filter(~is_query_file()).withColumn("content", lit(""))
    files = read_files(entries.filter(is_query_file()), root).unionByName(
        non_query_entries
    )
    root_name = root_path.uri().rstrip("/").rpartition("/")[2]
    return materialize_to_parquet(
        files.withColumn("path", concat(lit(f"{root_name}/"), "path")), "library"
    )


def write_indexes(indexes: DataFrame, root: str) -> DataFrame:
    """Write index files into the directories of a library loaded from ``root`` by ``read_library``.

    Returns ``indexes`` with ``content`` read back from the written files.
    """
    index_files = indexes.withColumn("path", regexp_replace("file_path", "^[^/]*/", ""))
    write_files(index_files, root)
    return read_files(index_files.drop("content"), root).select(*indexes.columns)
