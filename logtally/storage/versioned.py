"""Versioned Parquet tables with atomic commits and idempotent loads.

Every write goes to a new folder. Once it completes, a manifest listing the table's folders is
committed as the next version. Nothing is overwritten, so a failed write leaves the table
unchanged. Concurrent writers are not supported.
"""

from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date
from itertools import pairwise
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import unix_date
from pyspark.sql.types import StructType

from logtally.sources.literals import empty_frame
from logtally.storage.files import Folder, Journal, OwnedFolder
from logtally.storage.parquet import write_parquet

# Days since 1970-01-01. Not a `date`, because corrupt timestamps can fall outside years 1 to 9999.
Day = int | None

SMALL_FILE_BYTES = 16 * 2**20
VERSIONS_PER_COMPACTION = 32
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class LoadId:
    """Idempotency key for a write. Sequence numbers must increase within each source."""

    source: str
    sequence: int = 0


@dataclass(frozen=True)
class Version:
    """Table snapshot: all data folders, the newly added ones, and the latest load per source."""

    number: int = 0
    folders: list[str] = field(default_factory=list)
    added: list[str] = field(default_factory=list)
    loads: dict[str, int] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def has(self, load: LoadId | None) -> bool:
        """Return whether the load has been committed as of this version."""
        return load is not None and self.loads.get(load.source, -1) >= load.sequence

    def folders_of(self, days: Collection[Day] | None) -> list[str]:
        """Return the folders for the given date partitions, or all folders if `days` is None."""
        return [
            folder for folder in self.folders if days is None or day_of(folder) in days
        ]


def day_number(day: date | str) -> int:
    """Convert a date or ISO date string to days since the Unix epoch."""
    return int(np.datetime64(day, "D").astype(int))


def day_of(folder: str) -> Day:
    """Parse the partition day from a folder path. Return None if null or unpartitioned."""
    value = folder.partition("/")[2].partition("=")[2]
    return None if value in ("", _NULL_PARTITION) else day_number(value)


def _write_prefix(version: int) -> str:
    """Return a Hive-style folder prefix, which lets Spark read multiple writes as one relation."""
    return f"write=v{version:010d}-"


def distinct_days(rows: DataFrame, date_col: Column | str) -> set[Day]:
    """Collect the distinct days. The result is bounded by the date range, not the row count."""
    return {row[0] for row in rows.select(unix_date(date_col)).distinct().collect()}


class VersionedTable:
    """A versioned table at `path`, optionally partitioned by the date column `partition_by`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = partition_by
        self.journal = Journal(spark, f"{path}/versions")
        self._data = Folder(spark, f"{path}/data")
        self._own_writes: dict[str, OwnedFolder] = {}

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "VersionedTable":
        """Open an existing table using the schema of its latest version."""
        journal = Journal(spark, f"{path}/versions")
        number = journal.last_number()
        if not number:
            raise FileNotFoundError(f"there is no table in {path}")
        manifest = journal.read(number)
        return cls(
            spark,
            path,
            StructType.fromJson(manifest["schema"]),
            manifest["partition_by"],
        )

    def create(self) -> None:
        """Create an empty table if it does not already exist."""
        if not self.journal.last_number():
            self._publish(Version(number=1))

    def current(self) -> Version:
        """Return the latest version, or an empty version if nothing has been committed."""
        return self._version(self.journal.last_number())

    def read(self, days: Collection[Day] | None = None) -> DataFrame:
        """Read the current snapshot, optionally only for `days`. Later writes do not affect it."""
        return self.read_folders(self.current().folders_of(days))

    def read_folders(self, folders: Sequence[str]) -> DataFrame:
        """Read the given data folders using the table schema."""
        if not folders:
            return empty_frame(self.spark, self.schema)
        base_path = self._data.uri
        reader = self.spark.read.schema(self.schema).option("basePath", base_path)
        df = reader.parquet(*[f"{base_path}/{folder}" for folder in folders])
        return df.to(self.schema)

    def append(
        self,
        rows: DataFrame,
        load: LoadId | None = None,
        rebalance: bool = True,
        **notes: Any,
    ) -> None:
        """Append rows with `notes` as commit metadata, and periodically compact the table.

        Pass `rebalance=False` to avoid a shuffle when each input partition spans only a few days.
        """
        base = self.current()
        self._change(base, rows, [], load, notes, rebalance)
        if (base.number + 1) % VERSIONS_PER_COMPACTION == 0:
            self.compact()

    def replace(
        self,
        rows: DataFrame,
        load: LoadId | None = None,
        days: Collection[Day] | None = None,
        **notes: Any,
    ) -> None:
        """Overwrite the given date partitions, or the whole table if `days` is None."""
        base = self.current()
        self._change(base, rows, base.folders_of(days), load, notes)

    def upsert(
        self, rows: DataFrame, keys: Sequence[str], load: LoadId | None = None
    ) -> None:
        """Insert rows, replacing all existing rows with matching keys and keeping the rest.

        The input is evaluated more than once. In a partitioned table the key must determine the
        partition, and only partitions present in the input are rewritten.
        """
        base = self.current()
        if base.has(load):
            return
        days = distinct_days(rows, self.partition_by) if self.partition_by else None
        folders = base.folders_of(days)
        target_df = self.read_folders(folders)
        join_cond = [target_df[key].eqNullSafe(rows[key]) for key in keys]
        self._change(
            base,
            target_df.join(rows, join_cond, "anti").unionByName(rows),
            folders,
            load,
        )

    def release(self, folders: Collection[str]) -> None:
        """Remove folders from the table in a metadata-only commit."""
        base = self.current()
        if not set(folders).isdisjoint(base.folders):
            self._change(base, None, folders)

    def compact(self, small_file_bytes: int = SMALL_FILE_BYTES) -> None:
        """Compact small files within each partition, skipping folders of large files."""
        base = self.current()
        small_folders, small_file_counts = [], Counter()
        for folder in base.folders:
            file_count, total_bytes = self._data.usage(folder)
            if total_bytes < file_count * small_file_bytes:
                small_folders.append(folder)
                small_file_counts[day_of(folder)] += file_count
        to_compact = [
            folder for folder in small_folders if small_file_counts[day_of(folder)] > 1
        ]
        if to_compact:
            self._change(
                base, self.read_folders(to_compact).hint("rebalance"), to_compact
            )

    def days_added_by(self, load: LoadId) -> set[Day]:
        """Return the date partitions written by a load, even one committed before a restart."""
        added, version = [], self.current()
        while version.has(load):
            added, version = version.added, self._version(version.number - 1)
        return {day_of(folder) for folder in added}

    def folders_added_since(self, number: int) -> list[str]:
        """Return the folders written by loads after version `number`, excluding compactions."""
        versions = map(self._version, range(number, self.journal.last_number() + 1))
        load_versions = [
            curr for prev, curr in pairwise(versions) if curr.loads != prev.loads
        ]
        return [folder for version in load_versions for folder in version.added]

    def folder_sizes(self) -> list[int]:
        """Return the size in bytes of each folder in the current version."""
        return [self._data.usage(folder)[1] for folder in self.current().folders]

    def vacuum(self) -> None:
        """Delete folders written by this instance that the current version no longer references.

        This can invalidate DataFrames read from older versions. Folders written by an earlier
        process are never deleted; use `unused_folders` to list them.
        """
        for folder in self._own_writes.keys() - set(self.current().folders):
            self._own_writes.pop(folder).remove(folder.partition("/")[2])

    def unused_folders(self) -> list[str]:
        """List unreferenced folders from older versions and failed writes, for external cleanup.

        Writes for the next version are excluded because they may still be in progress.
        """
        version = self.current()
        next_prefix = _write_prefix(version.number + 1)
        folders = [
            write_dir
            for write_dir in self._data.subfolders()
            if write_dir < next_prefix
        ]
        if self.partition_by:
            folders = [
                day_dir
                for write_dir in folders
                for day_dir in self._day_folders(write_dir)
            ]
        base_path = self._data.uri
        return [
            f"{base_path}/{folder}"
            for folder in sorted(set(folders) - set(version.folders))
        ]

    def _change(
        self,
        base: Version,
        rows: DataFrame | None,
        removed: Collection[str],
        load: LoadId | None = None,
        notes: dict[str, Any] | None = None,
        rebalance: bool = True,
    ) -> None:
        if base.has(load):
            return
        added = [] if rows is None else self._write(rows, base.number + 1, rebalance)
        folders = sorted(set(base.folders) - set(removed)) + added
        loads = base.loads | ({load.source: load.sequence} if load else {})
        self._publish(
            Version(base.number + 1, folders, added, loads, notes or base.notes)
        )

    def _write(self, rows: DataFrame, number: int, rebalance: bool) -> list[str]:
        write_dir = OwnedFolder(self.spark, self._data.uri, _write_prefix(number))
        write_parquet(rows.to(self.schema), write_dir.uri, self.partition_by, rebalance)
        folders = (
            self._day_folders(write_dir.name) if self.partition_by else [write_dir.name]
        )
        self._own_writes |= dict.fromkeys(folders, write_dir)
        return folders

    def _day_folders(self, write_dir: str) -> list[str]:
        names = self._data.subfolders(write_dir)
        return [
            f"{write_dir}/{name}"
            for name in names
            if name.startswith(f"{self.partition_by}=")
        ]

    def _version(self, number: int) -> Version:
        return Version(**self.journal.read(number)["version"]) if number else Version()

    def _publish(self, version: Version) -> None:
        metadata = {
            "schema": self.schema.jsonValue(),
            "partition_by": self.partition_by,
        }
        self.journal.publish(version.number, {"version": asdict(version), **metadata})
