"""Storage-agnostic access to small files through Spark's Hadoop FileSystem API."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._system.makeQualified(self._path).toString()

    def arrow_uri(self) -> str:
        """Return an Arrow-compatible URI, for tasks that open files directly."""
        return quote(re.sub("^s3a://", "s3://", self.uri()), safe=":/@")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self.exists() and self._system.getFileStatus(self._path).isFile()

    def names(self) -> list[str]:
        """Return the names of the directory's direct children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._system.listStatus(self._path)
        ]

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def read_text(self) -> str:
        """Return the file's contents, or an empty string if it does not exist."""
        if not self.exists():
            return ""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._system.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    @classmethod
    @contextmanager
    def staging_folder(cls, spark: SparkSession, parent: str) -> Iterator[str]:
        """Create a staging directory under ``parent``. It is deleted on success and kept for recovery on failure."""
        staging_dir = ScratchFolder(spark, parent)
        yield staging_dir.path
        staging_dir.remove()


class ScratchFolder:
    """A new, uniquely named directory under ``parent``. These are the only directories the library deletes."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.name = uuid.uuid4().hex
        self.path = f"{parent}/{self.name}"
        self._folder = SharedPath(spark, self.path)
        self._folder.make_folder()

    def remove(self) -> None:
        self._folder._system.delete(self._folder._path, True)
