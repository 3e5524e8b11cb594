"""File utilities for any storage Spark supports, built on the Hadoop FileSystem API."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Hive-style partition paths: the characters to escape and the placeholder for null or empty values.
_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\[\\\]^{\x7f]""")
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class FileSystem:
    """Wraps the Hadoop file system for ``root``, using the session's credentials and config."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists."""
        return self._system.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._system.mkdirs(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def depth(self, path: str) -> int:
        """Return the depth of a path from the file system root."""
        return self._system.makeQualified(self._path(path)).depth()

    def partition_folder(self, table_path: str, **partition_values: str) -> str:
        """Return a partition's directory path. Values are escaped to prevent path traversal."""
        segments = (
            f"{name}={_escape_partition_value(value or _HIVE_DEFAULT_PARTITION)}"
            for name, value in partition_values.items()
        )
        return "/".join([table_path, *segments])

    def names(self, directory: str) -> list[str]:
        """List a directory's entry names non-recursively. Return an empty list if it is missing."""
        if not self.exists(directory):
            return []
        statuses = self._system.listStatus(self._path(directory))
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        # Fetch the paths as one string to avoid a JVM round trip per entry.
        joined_paths = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
        )
        return [path.rpartition("/")[2] for path in joined_paths.splitlines()]

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    @contextmanager
    def temporary(self, directory: str, prefix: str) -> Iterator[str]:
        """Yield a unique temporary path in ``directory`` and delete it recursively on exit."""
        path = f"{directory}/{prefix}-{uuid.uuid4().hex}"
        try:
            yield path
        finally:
            self._system.delete(self._path(path), True)

    @contextmanager
    def appearing_at(self, target_path: str) -> Iterator[str]:
        """Yield a hidden temporary path and rename it to ``target_path`` if the block succeeds.

        The write is atomic for readers. An existing target is never overwritten.
        """
        with self.temporary(target_path.rpartition("/")[0], "_unfinished") as temp_path:
            yield temp_path
            if self.exists(target_path):
                raise FileExistsError(
                    f"another writer has already written {target_path}"
                )
            if not self._system.rename(self._path(temp_path), self._path(target_path)):
                raise OSError(f"could not rename {temp_path} to {target_path}")


def _escape_partition_value(value: str) -> str:
    return _ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", value)
