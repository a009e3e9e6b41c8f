"""Metadata operations for any file system supported by the session's Hadoop configuration."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


def join_path(base_path: str, *segments: str) -> str:
    """Append path segments to a path or URI."""
    return "/".join([base_path.rstrip("/"), *segments])


class Location:
    """A file or directory identified by a path or URI."""

    def __init__(self, spark: SparkSession, path: str):
        self._make_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._make_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def child_names(self) -> list[str]:
        """Return the names of this directory's direct children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        ]

    def file_names_below(self, skipped_suffix: str) -> Iterator[str]:
        """Yield file names recursively, skipping files and directories whose names end with ``skipped_suffix``."""
        pending_dirs = [self._path]
        while pending_dirs:
            entries = self._fs.listStatusIterator(pending_dirs.pop())
            while entries.hasNext():
                entry = entries.next()
                if not (name := entry.getPath().getName()).endswith(skipped_suffix):
                    if entry.isDirectory():
                        pending_dirs.append(entry.getPath())
                    else:
                        yield name

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a small text file atomically, so readers never see a partial write."""
        temp_path = self._make_path(self._path.getParent(), f".draft-{uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(self.uri)

    def child_until_exit(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        child = self._new_child(prefix)
        self._fs.deleteOnExit(child)
        return child.toString()

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subdirectory that is deleted when the context exits."""
        child = self._new_child(prefix)
        try:
            yield child.toString()
        finally:
            self._fs.delete(child, True)

    def _new_child(self, prefix: str):
        child = self._fs.makeQualified(
            self._make_path(self._path, f"{prefix}-{uuid4().hex}")
        )
        self._fs.mkdirs(child)
        return child


def require_path_absent(spark: SparkSession, path: str) -> str:
    """Return ``path``, or raise if it exists. Exports never overwrite and should fail before any work starts."""
    if Location(spark, path).exists():
        raise FileExistsError(f"{path} exists already; choose a new output folder")
    return path
