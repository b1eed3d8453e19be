"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop file system. ``root`` is its fully qualified URI; other paths are relative to it."""

    def __init__(self, spark: SparkSession, root: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        path = self._new_path(str(root))
        self._system = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.root = self._system.makeQualified(path).toString().rstrip("/")

    def _path(self, relative_path: str):
        return self._new_path(f"{self.root}/{relative_path}")

    def has(self, relative_path: str) -> bool:
        """Return whether a file or directory exists at the given path."""
        return self._system.exists(self._path(relative_path))

    def names(self, relative_path: str) -> list[str]:
        """Return the sorted entry names of a subdirectory, or an empty list if it does not exist."""
        if not self.has(relative_path):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(relative_path))
        )

    def read_text(self, relative_path: str) -> str:
        """Read a small file into a string."""
        stream = self._system.open(self._path(relative_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, relative_path: str, text: str) -> None:
        """Atomically create a small text file, failing if it already exists."""
        target_path = self._path(relative_path)
        temp_path = self._path(f"{relative_path}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(
                f"{self.root}/{relative_path} was written by another job meanwhile"
            )
