"""Erase data subjects from archived CSV files, which retain raw IPs after the logs are cleaned.

A run first persists a plan of the byte ranges to delete, which contains no log text. Tasks then
copy each affected file without those ranges and replace the original, so a file is never left
partially rewritten. Nothing else may write to the archive during a run.
"""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from logtally.domains import LogDomain
from logtally.functions.csv_fields import parse_csv_lines
from logtally.functions.numbers import sum_or_zero
from logtally.operators.joins import lookup_join
from logtally.privacy.subjects import IncompleteErasureError
from logtally.sources.file_sets import (
    FILE,
    RANGE_BYTES,
    FileSet,
    TaskFolder,
    list_files,
)
from logtally.storage.files import Folder
from logtally.storage.scratch import Materialized, materialize, scratch_scope
from logtally.storage.versioned import LoadId, VersionedTable

_RUNS_FOLDER = "erasure"
_DRAFT_SUFFIX = ".erasure-draft"
# Rows with a position are lines to delete. The null-position row counts the file's other lines.
_PLAN_DDL = f"{FILE}, position BIGINT, length BIGINT, subject BIGINT, lines BIGINT"
_RECEIPTS_DDL = (
    "run INT, name STRING, lines_before BIGINT, lines_erased BIGINT, lines_after BIGINT, "
    "subjects_erased BIGINT, new_sha256 STRING"
)


class ArchiveErasure:
    """Erase data subjects from all files in `archive`, read as plain text regardless of name.

    `receipts` has one row per run and file. Files with no erased lines are not rewritten and have
    a null `new_sha256`. `state_dir` must be outside the archive.
    """

    def __init__(
        self, spark: SparkSession, domain: LogDomain, archive: str, state_dir: str
    ):
        self.domain = domain
        self.archive = Folder(spark, archive)
        if f"{Folder(spark, state_dir).uri}/".startswith(f"{self.archive.uri}/"):
            raise ValueError("the state of an erasure must not lie in the archive")
        self.plan = VersionedTable(spark, f"{state_dir}/plan", _PLAN_DDL)
        self.receipts = VersionedTable(spark, f"{state_dir}/receipts", _RECEIPTS_DDL)

    def run(self, addresses: DataFrame) -> DataFrame:
        """Delete every line whose IP field exactly matches one of the distinct `address` values.

        The plan of an interrupted run is executed first. Returns the receipts of both runs.
        """
        first_run_id = self.receipts.current().loads.get(_RUNS_FOLDER, 0) + 1
        run_id = first_run_id
        with scratch_scope(addresses.sparkSession):
            if self.plan.current().has(LoadId(_RUNS_FOLDER, first_run_id)):
                self._carry_out(first_run_id)
                run_id += 1
            subjects = materialize(
                addresses.withColumn("subject", monotonically_increasing_id())
            )
            self.plan.replace(self._planned(subjects), LoadId(_RUNS_FOLDER, run_id))
            self._carry_out(run_id)
            receipts = self.receipts.read().filter(col("run") >= first_run_id)
            self._verify(subjects, receipts)
        return receipts

    def rewrite(self, ranges: DataFrame) -> DataFrame:
        """Delete planned byte ranges and return each rewritten file's `name` and `new_sha256`."""
        folder = TaskFolder.of(self.archive)

        def rewrite_files(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (row for batch in batches for row in batch.to_pylist())
            for file, file_ranges in groupby(rows, lambda row: row["file"]):
                if _remove_line_ranges(folder, file, file_ranges):
                    with folder.open(file["name"]) as stream:
                        digest = hashlib.file_digest(stream, "sha256").hexdigest()
                    yield pa.record_batch(
                        {"name": [file["name"]], "new_sha256": [digest]}
                    )

        # Task cost depends on file size rather than row count, so partitions must not be coalesced.
        by_file = ranges.repartition(
            ranges.sparkSession.sparkContext.defaultParallelism, "name"
        )
        sorted_ranges = by_file.sortWithinPartitions("name", "position").select(
            struct("name", "size", "modified_ns").alias("file"), "position", "length"
        )
        rewritten_files = sorted_ranges.mapInArrow(
            rewrite_files, "name STRING, new_sha256 STRING"
        )
        return materialize(rewritten_files).rows

    def _files(self) -> DataFrame:
        is_temp_file = col("name").endswith(_DRAFT_SUFFIX)
        return list_files(self.archive, recursive=True).filter(~is_temp_file)

    def _lines_with_subjects(
        self, files: FileSet, subjects: Materialized, how: str
    ) -> DataFrame:
        parsed = parse_csv_lines(files.lines(), self.domain.schema.names)
        lines = parsed.selectExpr(
            "name", "position", "length", f"{self.domain.address} AS address"
        )
        return lookup_join(lines, subjects, ["address"], how)

    def _planned(self, subjects: Materialized) -> DataFrame:
        files = FileSet.of(self.archive, self._files())
        is_match = col("subject").isNotNull()
        range_cols = [
            when(is_match, col(name)).alias(name) for name in ("position", "length")
        ]
        lines = self._lines_with_subjects(files, subjects, "left")
        line_counts = lines.groupBy("name", "subject", *range_cols).agg(
            count("*").alias("lines")
        )
        return line_counts.join(files.files, "name", "right")

    def _carry_out(self, run_id: int) -> None:
        plan = self.plan.read()
        rewritten_files = self.rewrite(plan.filter(col("position").isNotNull()))
        counts = plan.groupBy("name").agg(
            sum_or_zero("lines").alias("lines_before"),
            count("position").alias("lines_erased"),
            (sum_or_zero("lines") - count("position")).alias("lines_after"),
            count_distinct("subject").alias("subjects_erased"),
        )
        is_complete = (col("lines_erased") == 0) | col("new_sha256").isNotNull()
        receipts = counts.join(rewritten_files, "name", "left").filter(is_complete)
        self.receipts.append(
            receipts.withColumn("run", lit(run_id)), LoadId(_RUNS_FOLDER, run_id)
        )

    def _verify(self, subjects: Materialized, receipts: DataFrame) -> None:
        """Rescan for remaining subjects, skipping files where the latest plan found no matches."""
        latest_run_id = self.plan.current().loads[_RUNS_FOLDER]
        unchanged = receipts.filter(
            (col("run") == latest_run_id) & (col("lines_erased") == 0)
        )
        to_verify = FileSet.of(
            self.archive, self._files().join(unchanged, "name", "anti")
        )
        if to_verify.count and (
            match := self._lines_with_subjects(to_verify, subjects, "semi").first()
        ):
            raise IncompleteErasureError(
                f"{match.name} still holds an address to erase"
            )


def _remove_line_ranges(
    folder: TaskFolder, file: dict[str, Any], ranges: Iterable[dict[str, Any]]
) -> bool:
    """Delete byte ranges. Return False if the file is neither as planned nor already rewritten."""
    path = folder.path(file["name"])
    if not folder.holds(file):
        expected_size = file["size"] - sum(
            byte_range["length"] for byte_range in ranges
        )
        return folder.filesystem.get_file_info(path).size == expected_size

    temp_path = path + _DRAFT_SUFFIX
    with (
        folder.open(file["name"]) as source,
        folder.filesystem.open_output_stream(temp_path, compression=None) as target,
    ):

        def copy_until(end: int) -> None:
            while chunk := source.read(min(end - source.tell(), RANGE_BYTES)):
                target.write(chunk)

        for byte_range in ranges:
            copy_until(byte_range["position"])
            source.seek(byte_range["position"] + byte_range["length"])
        copy_until(file["size"])
    folder.filesystem.move(temp_path, path)
    return True
