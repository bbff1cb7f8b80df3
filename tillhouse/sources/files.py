"""Helpers for small text files and directory listings on any file system Spark is configured for."""

import re
import uuid

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


class HadoopFileSystem:
    """A wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def names(self, directory: str, pattern: str = "*") -> list[str]:
        """List the non-hidden names in a directory that match ``pattern``, sorted; empty if it does not exist."""
        entries = self._system.globStatus(
            self._path(f"{escape_glob(directory)}/{pattern}")
        )
        return [
            name
            for entry in entries
            if not (name := entry.getPath().getName()).startswith(".")
        ]

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._system.exists(self._path(path))

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def is_file(self, path: str) -> bool:
        """Return whether an existing path is a file rather than a directory."""
        return self._system.getFileStatus(self._path(path)).isFile()

    def read(self, path: str) -> str:
        """Read a file as text."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, path: str, text: str) -> None:
        """Create a new file atomically by writing a hidden temporary file and renaming it."""
        target = self._path(path)
        temp_path = self._path(target.getParent(), f".draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._system.rename(temp_path, target):
            raise FileExistsError(f"{path} was written by another job")

    def move(self, directory: str, target: str) -> None:
        """Move a directory to ``target``, which must not already exist."""
        self._system.mkdirs(self._path(target).getParent())
        if self.exists(target) or not self._system.rename(
            self._path(directory), self._path(target)
        ):
            raise FileExistsError(f"{directory} could not be moved to {target}")

    def remove(self, directory: str) -> None:
        """Recursively delete a scratch directory created by this run."""
        self._system.delete(self._path(directory), True)

    def remove_at_exit(self, directory: str) -> None:
        """Mark one of this run's scratch directories for deletion on application exit, creating it if needed."""
        self._system.mkdirs(self._path(directory))
        self._system.deleteOnExit(self._path(directory))
