"""Ingest each landed CSV file exactly once, then move it to the archive.

A run records each of its stages in a ledger: claim the pending files, write their rows, and archive
them. After an interruption, the next run resumes that batch first. Files are identified by name,
size and modification time, so a name can be reused once it is free; Spark's file stream source
would skip such a file. Log shippers must deliver files atomically.
"""

import logging
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime
from enum import StrEnum
from itertools import islice
from typing import Any
from uuid import uuid4

from pyarrow.fs import FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count_if

from logtally.domains import LogDomain
from logtally.functions.numbers import sum_or_zero
from logtally.sources.csv_logs import is_log_file, parse_lines
from logtally.sources.file_sets import (
    FILE,
    FileSet,
    TaskFolder,
    flat_map_files,
    lines_with_text,
    list_files,
)
from logtally.sources.literals import literal_frame
from logtally.storage.files import Folder, Journal
from logtally.storage.scratch import materialize, scratch_scope
from logtally.storage.versioned import LoadId

log = logging.getLogger(__name__)

_CLAIMED_FILE_DDL = f"{FILE}, archive_name STRING"
_MAX_REPORTED_FAILURES = 100


class Stage(StrEnum):
    """The processing stage of a batch. A batch with no rows is skipped and not recorded."""

    SKIPPED = "skipped"
    CLAIMED = "claimed"
    WRITTEN = "written"
    ARCHIVED = "archived"


@dataclass(frozen=True)
class Batch:
    """A ledger record of the files ingested by one run, with their total `size` in bytes.

    `unreadable` is a capped list of the files that could not be read and were left for a later run.
    """

    ledger_id: str
    number: int
    run_time_iso: str
    stage: str
    file_count: int
    manifest: str = ""
    size: int = 0
    unreadable: list[str] = field(default_factory=list)
    notes: dict[str, Any] = field(default_factory=dict)

    @property
    def run_time(self) -> datetime:
        """The time the batch was claimed, preserved across restarts."""
        return datetime.fromisoformat(self.run_time_iso)

    @property
    def load(self) -> LoadId:
        """The load ID that tables use as this batch's idempotency key."""
        return LoadId(self.ledger_id, self.number)


BatchWriter = Callable[[DataFrame, Batch], dict[str, Any] | None]


class LandingZone:
    """Manages the raw directory, archive and batch ledger of one log domain."""

    def __init__(
        self,
        spark: SparkSession,
        domain: LogDomain,
        raw: str,
        archive: str,
        ledger: str,
    ):
        self.spark = spark
        self.domain = domain
        self.raw = Folder(spark, raw)
        self.archive_folder = Folder(spark, archive)
        self._manifests = Folder(spark, f"{ledger}/files")
        self._journal = Journal(spark, f"{ledger}/batches")
        self._seen = 0

    def unfinished(self) -> Batch | None:
        """Return the incomplete batch of an interrupted run, if any."""
        last_batch = self._last_batch()
        return last_batch if last_batch and last_batch.stage != Stage.ARCHIVED else None

    def claim(self, run_time: datetime) -> Batch:
        """Claim the pending files as the next batch. If none has data rows, they stay unclaimed.

        The directory is listed only once; later stages read the file list from the batch's manifest.
        """
        last_batch = self._last_batch()
        if last_batch and last_batch.stage != Stage.ARCHIVED:
            raise RuntimeError(
                "the last batch must be finished before another is claimed"
            )
        number = last_batch.number + 1 if last_batch else 1
        manifest = f"{number:06d}-{uuid4().hex}"
        is_readable = col("failure").isNull()
        with scratch_scope(self.spark):
            pending = materialize(
                self._inspected(manifest),
                readable=count_if(is_readable),
                size=sum_or_zero("size"),
                has_rows=bool_or("has_rows"),
            )
            all_readable = pending.observed["readable"] == pending.count
            batch = Batch(
                ledger_id=last_batch.ledger_id if last_batch else uuid4().hex,
                number=number,
                run_time_iso=run_time.isoformat(),
                stage=Stage.SKIPPED,
                file_count=pending.observed["readable"],
                manifest=manifest,
                size=pending.observed["size"],
                unreadable=(
                    []
                    if all_readable
                    else self._warn_of(pending.rows.filter(~is_readable))
                ),
            )
            if not pending.observed["has_rows"]:
                return batch
            pending.rows.filter(is_readable).write.parquet(self._manifest_path(batch))
        return self.record(batch, Stage.CLAIMED)

    def record(self, batch: Batch, stage: Stage, **notes: Any) -> Batch:
        """Commit the batch's stage to the ledger. Fails if a concurrent run committed first."""
        batch = replace(batch, stage=stage, notes=batch.notes | notes)
        self._journal.publish(self._seen + 1, asdict(batch))
        self._seen += 1
        return batch

    def files(self, batch: Batch) -> DataFrame:
        """Read the batch's manifest: `name`, `size`, `modified_ns` and `archive_name` per file."""
        if batch.stage == Stage.SKIPPED:
            return literal_frame(self.spark, [], _CLAIMED_FILE_DDL)
        return self.spark.read.schema(_CLAIMED_FILE_DDL).parquet(
            self._manifest_path(batch)
        )

    def claimed(self, batch: Batch) -> FileSet:
        """Return the batch's files as a `FileSet` in the raw directory."""
        return FileSet(self.raw, self.files(batch), batch.file_count, batch.size)

    def rows(self, batch: Batch) -> DataFrame:
        """Parse a claimed batch into typed rows with a `source_file` column."""
        lines_df = self.claimed(batch).lines().filter("is_data")
        return parse_lines(lines_df, self.domain, col("name").alias("source_file"))

    def archive(self, batch: Batch) -> Batch:
        """Move only the files in the batch's manifest to the archive.

        A missing file is treated as already moved. A modified file is treated as a new delivery
        with the same name and is left for the next run.
        """
        self.claimed(batch).move_to(self.archive_folder, "archive_name")
        return self.record(batch, Stage.ARCHIVED)

    def move_to_archive(self, files_df: DataFrame) -> None:
        """Archive the files in `files_df`, a subset of the manifest returned by `files`."""
        FileSet.of(self.raw, files_df).move_to(self.archive_folder, "archive_name")

    def _last_batch(self) -> Batch | None:
        self._seen = self._journal.last_number()
        return Batch(**self._journal.read(self._seen)) if self._seen else None

    def _manifest_path(self, batch: Batch) -> str:
        return f"{self._manifests.uri}/{batch.manifest}"

    def _inspected(self, fallback_dir: str) -> DataFrame:
        """List the pending files with a `has_rows` flag, or the read error in `failure`.

        `archive_name` is the original name, placed under `fallback_dir` on a name collision. Targets
        are assigned before any file is moved, so an interrupted move can be retried safely.
        """
        raw = TaskFolder.of(self.raw)
        archive = TaskFolder.of(self.archive_folder)

        def inspect_file(file: dict[str, Any]) -> Iterator[dict[str, Any]]:
            name = file["name"]
            try:
                with raw.open(name) as stream:
                    file["has_rows"] = (
                        len(list(islice(lines_with_text(stream), 2))) == 2
                    )
            except OSError as error:
                file["failure"] = str(error)
            is_available = (
                archive.filesystem.get_file_info(archive.path(name)).type
                == FileType.NotFound
            )
            yield file | {
                "archive_name": name if is_available else f"{fallback_dir}/{name}"
            }

        pending_df = list_files(self.raw).filter(is_log_file(col("name")))
        files_df = pending_df.repartition(
            self.spark.sparkContext.defaultParallelism, "name"
        )
        return flat_map_files(
            files_df,
            inspect_file,
            f"{_CLAIMED_FILE_DDL}, has_rows BOOLEAN, failure STRING",
        )

    def _warn_of(self, unreadable_df: DataFrame) -> list[str]:
        reported_files = unreadable_df.orderBy("name").take(_MAX_REPORTED_FAILURES)
        for file in reported_files:
            log.warning(
                "%s: cannot read %s: %s", self.domain.name, file.name, file.failure
            )
        return [file.name for file in reported_files]


def ingest_once(
    zone: LandingZone, writer: BatchWriter, run_time: datetime
) -> list[Batch]:
    """Resume any interrupted batch, then ingest the pending files as a new batch.

    `writer` stores a batch's rows and may return metadata for the ledger. After an interruption it
    is retried with the same batch, so it must be idempotent; use `Batch.load` as the idempotency
    key. The last batch returned belongs to the current run.
    """
    interrupted = zone.unfinished()
    resumed = [finish_batch(zone, interrupted, writer)] if interrupted else []
    return [*resumed, finish_batch(zone, zone.claim(run_time), writer)]


def finish_batch(zone: LandingZone, batch: Batch, writer: BatchWriter) -> Batch:
    """Run the remaining stages of a batch."""
    label = f"{zone.domain.name} batch {batch.number}"
    log.info("%s: %s, with %d files", label, batch.stage, batch.file_count)
    if batch.stage == Stage.CLAIMED:
        batch = zone.record(
            batch, Stage.WRITTEN, **(writer(zone.rows(batch), batch) or {})
        )
        log.info("%s: written %s", label, batch.notes)
    if batch.stage == Stage.WRITTEN:
        batch = zone.archive(batch)
        log.info("%s: archived to %s", label, zone.archive_folder.uri)
    return batch
