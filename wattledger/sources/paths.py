"""Helpers for small files and directories on any file system configured in Spark."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        root = self._path_class(str(path))
        self._files = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._root = self._files.makeQualified(root).toString()

    def path(self, name: str) -> str:
        """Return the fully qualified path, for use with Spark readers and writers."""
        return f"{self._root}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether the file or directory exists."""
        return self._files.exists(self._resolve(name))

    def make(self, name: str) -> None:
        """Create a directory if it does not exist."""
        self._files.mkdirs(self._resolve(name))

    def children(self, name: str) -> list[str]:
        """List the names of a directory's entries."""
        return [
            entry.getPath().getName()
            for entry in self._files.listStatus(self._resolve(name))
        ]

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        with closing(self._files.open(self._resolve(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file. Fails if it exists."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a small file. Fails if it exists."""
        with closing(self._files.create(self._resolve(name), False)) as stream:
            stream.write(content)

    def rename(self, name: str, new_name: str) -> bool:
        """Rename a directory. If the target exists, this fails or moves the source inside it."""
        return self._files.rename(self._resolve(name), self._resolve(new_name))

    def _resolve(self, name: str):
        return self._path_class(self.path(name))
