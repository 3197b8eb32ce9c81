"""Build, publish and incrementally update one Markdown index per directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    expr,
    format_string,
    isnull,
    lit,
    octet_length,
    raise_error,
    sort_array,
    struct,
    when,
    xxhash64,
)

from mainbank.library import markdown
from mainbank.library.files import (
    summarize_directories,
    directory_of,
    is_query_file,
    basename,
    read_library,
    write_indexes,
)
from mainbank.library.headers import parse_headers
from mainbank.operators.combine import union_by_name
from mainbank.sinks import MergeTable, ParquetTable
from mainbank.sinks.tables import BUCKETS, assign_bucket
from mainbank.workspace import materialize, new_scratch_path, materialize_to_parquet

ACTION_COLUMNS = {"action": "string", "file_path": "string", "content": "string"}
_STORED_COLUMNS = {
    "directory": "string",
    "file_path": "string",
    "content": "string",
    "bucket": "int",
}
_CHILDREN_PER_CHUNK = 4096
# Spark limits a single value to just under 2 GiB.
_MAX_INDEX_BYTES = 2_000_000_000


def build_indexes(
    files: DataFrame, notice: str = markdown.NOTICE, only: DataFrame | None = None
) -> DataFrame:
    """Build the index (``directory``, ``file_path``, ``content``) of every directory, or of those listed in ``only``.

    An index has a heading, links to the direct subdirectories and query files sorted by name, and one section per
    query file, with ``notice`` shown for malformed files. A directory's children are sorted and concatenated in
    parallel chunks, which a single task then combines. An index that exceeds Spark's value size limit raises an
    error; ``pages.build_index_pages`` has no such limit.
    """
    directories = _filter_directories(
        summarize_directories(files).select("directory"), only
    )
    items = build_index_items(files, notice, only).join(
        _chunk_boundaries(files), "directory", "left"
    )
    chunk_id = F.size(F.filter("chunk_starts", lambda start: start <= col("name")))
    chunks = concat_sorted_items(
        union_by_name([items.withColumn("chunk", chunk_id), directories]),
        ["directory", "chunk"],
    )
    return concat_sorted_items(_enforce_size_limit(chunks), ["directory"]).select(
        "directory",
        concat("directory", lit("/README.md")).alias("file_path"),
        concat(markdown.heading("directory"), "link", "section").alias("content"),
    )


def build_index_items(
    files: DataFrame, notice: str = markdown.NOTICE, only: DataFrame | None = None
) -> DataFrame:
    """Return the parent ``directory``, ``name``, ``link`` and ``section`` of each subdirectory and query file."""

    def select_children(rows: DataFrame) -> DataFrame:
        return _filter_directories(
            rows.withColumn("directory", directory_of("path")).filter(
                "directory != ''"
            ),
            only,
        )

    queries = parse_headers(
        select_children(files.select("path", "content"))
    ).withColumns(
        {"link": markdown.query_link(), "section": markdown.query_section(notice)}
    )
    subdirectories = select_children(
        summarize_directories(files).selectExpr("directory AS path")
    ).withColumns({"link": markdown.directory_link("path"), "section": lit("")})
    columns = ("directory", basename("path").alias("name"), "link", "section")
    return union_by_name(rows.select(*columns) for rows in (queries, subdirectories))


def concat_sorted_items(
    items: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Concatenate each group's links and sections in name order, keeping the group's minimum ``name``."""
    sorted_items = sort_array(collect_list(struct("name", "link", "section"))).alias(
        "items"
    )
    groups = items.groupBy(*keys).agg(
        F.min("name").alias("name"), sorted_items, *extra_aggs
    )
    return groups.withColumns(
        {field: array_join(f"items.{field}", "") for field in ("link", "section")}
    ).drop("items")


def index_actions(files: DataFrame, notice: str = markdown.NOTICE) -> DataFrame:
    """Return each index with its publish ``action``: ``update`` if the file already exists, otherwise ``create``."""
    existing = files.filter(col("path").endswith("/README.md")).selectExpr(
        "path AS file_path", "'update' AS action"
    )
    actions = build_indexes(files, notice).join(existing, "file_path", "left")
    return actions.selectExpr(
        "coalesce(action, 'create') AS action", "file_path", "content"
    )


def refresh_indexes(
    files: DataFrame, target: str, notice: str = markdown.NOTICE
) -> DataFrame:
    """Overwrite the table at ``target`` with the result of ``index_actions`` and return it."""
    table = ParquetTable(files.sparkSession, target, ACTION_COLUMNS)
    table.overwrite(index_actions(files, notice))
    return table.read()


def publish_indexes(
    spark: SparkSession,
    root: str,
    target: str | None = None,
    notice: str = markdown.NOTICE,
) -> DataFrame:
    """Write a ``README.md`` to ``root`` and every subdirectory, including empty ones, leaving other files untouched.

    The actions are persisted (at ``target``, if given) before any file is written, and are returned with the content
    read back from the files. This is idempotent: a rerun writes the same bytes, even after an interruption.
    """
    actions = refresh_indexes(
        read_library(spark, root),
        target or new_scratch_path(spark, "index_actions"),
        notice,
    )
    return write_indexes(actions, root)


def apply_library_changes(
    files: DataFrame, upserts: DataFrame, deletes: DataFrame
) -> DataFrame:
    """Return the library after applying ``upserts`` and then ``deletes``, both matched on ``path``."""
    unchanged = files.join(upserts, "path", "left_anti")
    return unchanged.unionByName(upserts).join(deletes, "path", "left_anti")


class IndexStore:
    """A table of library indexes, updated incrementally by rebuilding only those that a change can affect."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        notice: str = markdown.NOTICE,
        buckets: int = BUCKETS,
    ) -> None:
        self._table = MergeTable(spark, path, _STORED_COLUMNS, "bucket")
        self._notice = notice
        self._bucket = assign_bucket("directory", buckets)

    def read(self) -> DataFrame:
        return self._table.read().select("file_path", "content")

    def rebuild(self, files: DataFrame) -> None:
        """Rebuild all indexes and overwrite the table."""
        indexes = build_indexes(files, self._notice).withColumn("bucket", self._bucket)
        self._table.overwrite(indexes)

    def apply(self, files: DataFrame, changed_paths: DataFrame) -> DataFrame:
        """Update the affected indexes, given the updated library and the ``path`` of every written or deleted file.

        Returns the ``file_path`` and ``change`` (``insert``, ``update`` or ``delete``) of each index that changed.
        """
        self._table.recover()
        stored = self._table.read()
        affected = materialize(_affected_directories(files, changed_paths, stored))
        previous = stored.join(affected, "directory", "left_semi").selectExpr(
            "directory", "file_path", "content AS old"
        )
        changes = materialize(
            build_indexes(files, self._notice, only=affected)
            .join(previous, ["directory", "file_path"], "full")
            .filter("content IS DISTINCT FROM old")
            .withColumns(
                {
                    "change": when(isnull("old"), "insert")
                    .when(isnull("content"), "delete")
                    .otherwise("update"),
                    "bucket": self._bucket,
                }
            )
            .drop("old")
        )
        upserts = changes.filter("change != 'delete'").drop("change")
        self._table.rewrite(
            changes,
            lambda rows: rows.join(changes, "file_path", "left_anti").unionByName(
                upserts
            ),
        )
        return changes.select("file_path", "change")


def _filter_directories(rows: DataFrame, only: DataFrame | None) -> DataFrame:
    return rows if only is None else rows.join(only, "directory", "left_semi")


def _chunk_boundaries(files: DataFrame) -> DataFrame:
    """Sample file names to use as each directory's chunk boundaries. Only the paths are read."""
    sampled = files.filter(
        is_query_file() & (xxhash64("path") % _CHILDREN_PER_CHUNK == 0)
    )
    by_directory = sampled.groupBy(directory_of("path").alias("directory"))
    return materialize_to_parquet(
        by_directory.agg(collect_set(basename("path")).alias("chunk_starts")),
        "chunk_starts",
    )


def _enforce_size_limit(chunks: DataFrame) -> DataFrame:
    """Raise an error naming the directory before a task tries to build an index over Spark's value size limit."""
    size = F.sum(octet_length("link") + octet_length("section")).over(
        Window.partitionBy("directory")
    )
    message = format_string(
        "the index of %s is too large for one file; use library_index_pages",
        "directory",
    )
    return chunks.withColumn(
        "name",
        when(size > _MAX_INDEX_BYTES, raise_error(message)).otherwise(col("name")),
    )


def _affected_directories(
    files: DataFrame, changed_paths: DataFrame, stored: DataFrame
) -> DataFrame:
    """Return directories with a changed query file, plus added or removed directories and their parents."""
    presence = union_by_name(
        [
            summarize_directories(changed_paths).selectExpr(
                "directory", "true AS touched"
            ),
            summarize_directories(files).selectExpr("directory", "true AS after"),
            stored.selectExpr("directory", "true AS before"),
        ]
    )
    existence_changed = expr(
        "any(touched) AND any(before) IS DISTINCT FROM any(after) AS came_or_went"
    )
    added_or_removed = (
        presence.groupBy("directory").agg(existence_changed).filter("came_or_went")
    )
    return union_by_name(
        [
            changed_paths.filter(is_query_file()).select(
                directory_of("path").alias("directory")
            ),
            added_or_removed.select(
                explode(array("directory", directory_of("directory"))).alias(
                    "directory"
                )
            ),
        ]
    ).distinct()
