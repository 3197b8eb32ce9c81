"""Write rows as text files, for example to add index files to a checkout of the library."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from mainbank.filesystem import SharedPath


def write_files(files_df: DataFrame, root: str) -> None:
    """Write each row's ``content`` as UTF-8 to its ``path`` under ``root``. Paths must not escape ``root``.

    Files are written on the executors. Task retries are idempotent because they rewrite the same bytes.
    """
    spark = files_df.sparkSession
    root_dir = SharedPath(spark, root)
    root_dir.make_folder()
    uri = root_dir.arrow_uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        filesystem, base_path = fs.FileSystem.from_uri(uri)

        def is_unsafe_path(path: str) -> bool:
            is_symlink = isinstance(filesystem, fs.LocalFileSystem) and os.path.islink(
                f"{base_path}/{path}"
            )
            return is_symlink or ".." in path.split("/")

        for batch in batches:
            paths = batch["path"].to_pylist()
            if unsafe_paths := list(filter(is_unsafe_path, paths)):
                raise ValueError(
                    f"{unsafe_paths[0]} is a link or leads out of the folder"
                )
            for directory in {path.rpartition("/")[0] for path in paths}:
                filesystem.create_dir(f"{base_path}/{directory}")
            for path, content in zip(paths, batch["content"]):
                with filesystem.open_output_stream(
                    f"{base_path}/{path}", compression=None
                ) as file:
                    file.write(content.as_buffer())
            yield batch.select(["path"])

    repartitioned_df = files_df.select("path", "content").repartition(
        spark.sparkContext.defaultParallelism, "path"
    )
    repartitioned_df.mapInArrow(write_partition, "path string").write.format(
        "noop"
    ).mode("append").save()
