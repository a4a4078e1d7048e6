"""Small metadata files and directory listings on any file system that Spark supports."""

import json
from typing import Any
from urllib.parse import quote
from uuid import uuid4

import pyarrow.fs
from pyspark.sql import SparkSession

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer has already published the same record."""


class Folder:
    """A directory accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(path)
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)

    @property
    def uri(self) -> str:
        """The directory's fully qualified path, including the scheme."""
        return self._path.toString()

    def exists(self, name: str = "") -> bool:
        """Return whether the named entry exists, or the directory itself if no name is given."""
        return self._fs.exists(self._entry(name))

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._fs.mkdirs(self._path)

    def has_entry_like(self, pattern: str) -> bool:
        """Return whether the name of any direct child matches the glob pattern."""
        glob_filter = getattr(self.spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
            pattern
        )
        return len(self._fs.listStatus(self._path, glob_filter)) > 0

    def subfolders(self, name: str = "") -> list[str]:
        """Return the sorted names of the named entry's immediate subdirectories."""
        if not self.exists(name):
            return []
        entries = self._fs.listStatus(self._entry(name))
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def usage(self, name: str) -> tuple[int, int]:
        """Return the file count and total size in bytes under the named entry."""
        summary = self._fs.getContentSummary(self._entry(name))
        return summary.getFileCount(), summary.getLength()

    def read_json(self, name: str) -> Any:
        """Read and parse a JSON file."""
        stream = self._fs.open(self._entry(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def publish_json(self, name: str, content: Any) -> None:
        """Atomically create a JSON file. The file must not already exist."""
        temp_path = self._entry(f"_{name}.{uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if self.exists(name) or not self._fs.rename(temp_path, self._entry(name)):
            raise ConcurrentWriteError(f"{self.uri}/{name} was written by another run")

    def for_arrow(self) -> tuple[pyarrow.fs.FileSystem, str]:
        """Return the directory's Arrow file system and path, which tasks can use without the JVM."""
        uri = self._path.toUri()
        scheme = _ARROW_SCHEME_ALIASES.get(uri.getScheme(), uri.getScheme())
        authority = uri.getRawAuthority() or ""
        return pyarrow.fs.FileSystem.from_uri(
            f"{scheme}://{authority}{quote(uri.getPath())}"
        )

    def _entry(self, name: str):
        return self._new_path(self._path, name) if name else self._path


class OwnedFolder(Folder):
    """A uniquely named directory that only contains data written by this process.

    This is the only kind of `Folder` that supports deletion.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = prefix + uuid4().hex
        super().__init__(spark, f"{parent}/{self.name}")

    def remove(self, name: str = "") -> None:
        """Recursively delete the named entry, or the whole directory if no name is given."""
        self._fs.delete(self._entry(name), True)


class Journal:
    """An append-only log of immutable JSON records, numbered consecutively from 1."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._known = 0

    def last_number(self) -> int:
        """Return the latest record number, or 0. Uses exponential search to avoid listing files."""
        step = 1
        while step:
            if self._folder.exists(self._name(self._known + step)):
                self._known += step
                step *= 2
            else:
                step //= 2
        return self._known

    def read(self, number: int) -> dict[str, Any]:
        """Read the record with the given sequence number."""
        return self._folder.read_json(self._name(number))

    def publish(self, number: int, record: dict[str, Any]) -> None:
        """Append the next record. Fails if another writer has already used its sequence number."""
        self._folder.publish_json(self._name(number), record)

    @staticmethod
    def _name(number: int) -> str:
        return f"{number:010d}.json"
