"""Catalog and audit queries over the ``library_files`` table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_count

from mainbank.library import audits, markdown
from mainbank.library.dates import audit_dates
from mainbank.library.files import summarize_directories, parent_directory
from mainbank.library.headers import HEADER_COLUMNS, parse_headers
from mainbank.library.indexes import refresh_indexes
from mainbank.library.pages import build_index_pages
from mainbank.sources import Sources
from mainbank.sources.schemas import SCORING_SOURCES
from mainbank.workspace import new_scratch_path


def library_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each query file into its header fields and SQL body."""
    return _load_headers(spark, data_dir).select(*HEADER_COLUMNS)


def library_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the malformed query files in each directory."""
    return audits.audit_headers(_load_headers(spark, data_dir))


def library_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each header's manually entered date with the file's last-modified date."""
    return audit_dates(_load_headers(spark, data_dir))


def library_index_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the link to each query file in its directory's index."""
    return _load_headers(spark, data_dir).select(
        "path",
        markdown.query_label().alias("label"),
        markdown.query_anchor().alias("anchor"),
        markdown.query_link().alias("entry"),
    )


def library_sections(
    spark: SparkSession, data_dir: str, notice: str = markdown.NOTICE
) -> DataFrame:
    """Render each query file as a Markdown section."""
    return _load_headers(spark, data_dir).select(
        "path", "malformed", markdown.query_section(notice).alias("section")
    )


def library_directory_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each directory with its parent, link and recursive file counts."""
    return summarize_directories(_load_files(spark, data_dir)).select(
        "directory",
        parent_directory("directory").alias("parent"),
        regexp_count("directory", lit("/")).alias("depth"),
        markdown.display_name("directory").alias("display_name"),
        markdown.directory_link("directory").alias("link"),
        "files_below",
        "queries_below",
    )


def library_anchor_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find query files whose index anchors collide."""
    return audits.find_anchor_collisions(_load_headers(spark, data_dir))


def library_source_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the query files that reference each scoring source and could break if it changes."""
    return audits.count_source_references(
        _load_headers(spark, data_dir), SCORING_SOURCES
    )


def library_index_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write each directory's index and its publish action to a table."""
    return refresh_indexes(
        _load_files(spark, data_dir), target or new_scratch_path(spark, "index_actions")
    )


def library_index_pages(
    spark: SparkSession, data_dir: str, page_bytes: int = 16_384
) -> DataFrame:
    """Split the indexes into linked pages that are short enough to read in a browser."""
    return build_index_pages(_load_files(spark, data_dir), page_bytes)


def _load_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return Sources.from_folder(spark, data_dir)["library_files"]


def _load_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_headers(_load_files(spark, data_dir))
