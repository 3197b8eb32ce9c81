"""Recursively list and read whole text files under a directory.

Spark's file sources skip empty files and names starting with ``_`` or ``.``, all of which a repository may contain.
The executors therefore list and read the directory directly through PyArrow filesystems.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, make_valid_utf8

from mainbank.filesystem import SharedPath
from mainbank.operators.combine import union_by_name
from mainbank.sources.schemas import to_ddl
from mainbank.workspace import materialize

_BATCH_BYTES = 32 * 2**20
_BATCH_ENTRIES = 10_000


def list_files(
    spark: SparkSession, root: str, entries_per_task: int = 20_000
) -> DataFrame:
    """List the relative ``path`` of every file under ``root``."""
    return list_entries(spark, root, entries_per_task).filter(
        "path != '' AND NOT endswith(path, '/')"
    )


def list_entries(
    spark: SparkSession, root: str, entries_per_task: int = 20_000
) -> DataFrame:
    """List the relative ``path`` of every entry under ``root``. Directory paths end in a slash; the root's is empty.

    Each task descends until it has listed ``entries_per_task`` entries, then returns its unvisited directories to be
    redistributed in the next stage. A small tree needs one stage, while a large one fans out over several.

    On a mounted filesystem, directory entries are streamed regardless of their number. Symbolic links are skipped
    because they could point outside ``root``.
    """
    uri = SharedPath(spark, root).arrow_uri()

    def walk_dirs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        filesystem, base_path = fs.FileSystem.from_uri(uri)

        def list_children(directory: str) -> Iterator[str]:
            full_path = f"{base_path.rstrip('/')}/{directory}"
            if isinstance(filesystem, fs.LocalFileSystem):
                children = (
                    (c.name, c.is_dir(), c.is_file())
                    for c in os.scandir(full_path)
                    if not c.is_symlink()
                )
            else:
                listing = filesystem.get_file_info(
                    fs.FileSelector(full_path.rstrip("/"))
                )
                children = (
                    (c.base_name, c.type == fs.FileType.Directory, c.is_file)
                    for c in listing
                )
            return (
                directory + name + "/" * is_dir
                for name, is_dir, is_file in children
                if is_dir or is_file
            )

        def iter_entries() -> Iterator[tuple[str, bool]]:
            entry_count = 0
            for start_dir in (
                path for batch in batches for path in batch["path"].to_pylist()
            ):
                pending_dirs = [start_dir]
                while pending_dirs and (
                    pending_dirs[-1] == start_dir or entry_count < entries_per_task
                ):
                    directory = pending_dirs.pop()
                    yield directory, False
                    for child in list_children(directory):
                        entry_count += 1
                        if child.endswith("/") and entry_count < entries_per_task:
                            pending_dirs.append(child)
                        else:
                            yield child, child.endswith("/")
                yield from ((directory, True) for directory in pending_dirs)

        for chunk in batched(iter_entries(), _BATCH_ENTRIES):
            yield pa.record_batch(
                [pa.array(column) for column in zip(*chunk)], ["path", "unopened"]
            )

    dirs_df = spark.range(0, 1, 1, 1).select(lit("").alias("path"))
    entry_dfs = []
    while True:
        listing_df = materialize(
            dirs_df.mapInArrow(walk_dirs, "path string, unopened boolean")
        )
        entry_dfs.append(listing_df.filter("NOT unopened").select("path"))
        unvisited_df = listing_df.filter("unopened").select("path")
        if unvisited_df.isEmpty():
            return union_by_name(entry_dfs)
        dirs_df = unvisited_df.repartition(
            spark.sparkContext.defaultParallelism, "path"
        )


def read_files(paths_df: DataFrame, root: str) -> DataFrame:
    """Add a ``content`` column with the full text of each ``path``. Invalid UTF-8 becomes replacement characters."""
    spark = paths_df.sparkSession
    uri = SharedPath(spark, root).arrow_uri()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        filesystem, base_path = fs.FileSystem.from_uri(uri)
        for batch in batches:
            contents, buffered_bytes = [], 0
            for end, path in enumerate(batch["path"].to_pylist(), 1):
                with filesystem.open_input_stream(
                    f"{base_path}/{path}", compression=None
                ) as file:
                    contents.append(file.readall())
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= _BATCH_BYTES or end == len(batch):
                    yield batch[end - len(contents) : end].append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    repartitioned_df = paths_df.repartition(
        spark.sparkContext.defaultParallelism, "path"
    )
    files_df = repartitioned_df.mapInArrow(
        read_partition, to_ddl({**dict(paths_df.dtypes), "content": "binary"})
    )
    return files_df.withColumn(
        "content", make_valid_utf8(col("content").cast("string"))
    )
