"""Distributed operations on an explicit set of files listed in a DataFrame.

Spark's built-in readers load whatever a directory contains at listing time, skip names starting
with `_` or `.`, and do not expose line offsets. Jobs that claim, move or rewrite files need a fixed
listing, hidden files and offsets, so they distribute a file list to the tasks instead.
"""

import hashlib
import io
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    explode,
    least,
    lit,
    make_valid_utf8,
    sequence,
    sha2,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logtally.functions.numbers import sum_or_zero
from logtally.sources.literals import literal_frame
from logtally.storage.files import Folder
from logtally.storage.scratch import materialize

FILE = "name STRING, size BIGINT, modified_ns BIGINT"
RANGE_BYTES = 32 * 2**20

_FILES_PER_TASK = 500
_BYTES_PER_TASK = 256 * 2**20
_LINE_DDL = (
    "name STRING, position BIGINT, length BIGINT, is_data BOOLEAN, line_text BINARY"
)


@dataclass(frozen=True)
class TaskFolder:
    """A serializable directory handle for executors. Files are described by `FILE` rows."""

    filesystem: FileSystem
    root: str

    @classmethod
    def of(cls, folder: Folder) -> "TaskFolder":
        """Convert a driver-side `Folder` into a handle that can be sent to tasks."""
        return cls(*folder.for_arrow())

    def path(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.root}/{name}"

    def holds(self, file: dict[str, Any]) -> bool:
        """Return whether the listed file still exists with the same size and modification time."""
        info = self.filesystem.get_file_info(self.path(file["name"]))
        return (info.size, info.mtime_ns) == (file["size"], file["modified_ns"])

    def open(self, name: str) -> io.BufferedReader:
        """Open a file as raw bytes, without inferring compression from its extension."""
        return io.BufferedReader(self.filesystem.open_input_file(self.path(name)))


def list_files(folder: Folder, recursive: bool = False) -> DataFrame:
    """List a directory's files by relative path. The listing reruns in a task on every read."""
    if not folder.exists():
        return literal_frame(folder.spark, [], FILE)
    task_folder = TaskFolder.of(folder)

    def list_entries(_: dict[str, Any]) -> Iterator[dict[str, Any]]:
        selector = FileSelector(
            task_folder.root, allow_not_found=True, recursive=recursive
        )
        for entry in task_folder.filesystem.get_file_info(selector):
            if entry.is_file:
                name = entry.path.removeprefix(task_folder.path(""))
                yield {"name": name, "size": entry.size, "modified_ns": entry.mtime_ns}

    return flat_map_files(folder.spark.range(0, 1, 1, 1), list_entries, FILE)


def flat_map_files(
    files_df: DataFrame,
    func: Callable[[dict[str, Any]], Iterable[dict[str, Any]]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each file's metadata row and flatten the output. Yielded rows should be small."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for file in _rows(batches):
            for row in func(file):
                buffer.append(row)
                if len(buffer) == _FILES_PER_TASK:
                    yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                    buffer = []
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return files_df.mapInArrow(map_partition, schema)


def lines_with_text(
    stream: io.BufferedReader, blank_chars: str = " "
) -> Iterator[tuple[int, bytes]]:
    """Yield each line's byte offset and text, skipping lines that contain only `blank_chars`."""
    offset = 0
    for line in stream:
        text = line.removesuffix(b"\n").removesuffix(b"\r")
        if text.strip(blank_chars.encode()):
            yield offset, text
        offset += len(line)


@dataclass(frozen=True)
class FileSet:
    """A materialized listing of `count` files with a total of `size` bytes.

    Files that were removed or modified after the listing are skipped.
    """

    folder: Folder
    files: DataFrame
    count: int
    size: int

    @classmethod
    def of(cls, folder: Folder, files_df: DataFrame) -> "FileSet":
        """Materialize a listing so that all downstream steps see the same files."""
        listing = materialize(files_df, size=sum_or_zero("size"))
        return cls(folder, listing.rows, listing.count, listing.observed["size"])

    @property
    def tasks(self) -> int:
        """The number of tasks needed to use the cores and limit the files and bytes per task."""
        parallelism = self.folder.spark.sparkContext.defaultParallelism
        estimated_splits = self.count + self.size // RANGE_BYTES
        min_tasks = max(self.count // _FILES_PER_TASK, self.size // _BYTES_PER_TASK) + 1
        return max(min(parallelism, estimated_splits), min_tasks)

    def lines(self, blank_chars: str = " ") -> DataFrame:
        """Return one row per line: file `name`, `position` and `length` in bytes, and `line_text`.

        Lines are split on line feeds, and a trailing carriage return is stripped from the text.
        `is_data` is false for blank lines (only `blank_chars`) and the header (the first non-blank
        line). Large files are split into byte ranges and read in parallel.
        """
        task_folder = TaskFolder.of(self.folder)

        def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in filter(task_folder.holds, _rows(batches)):
                with task_folder.open(part["name"]) as stream:
                    yield _read_lines_in_range(stream, part, blank_chars)

        return _decode_utf8_column(
            self._ranges().mapInArrow(read_ranges, _LINE_DDL), "line_text"
        )

    def headers(self) -> DataFrame:
        """Return each file's `name` and first non-blank line as `header`, omitting blank files."""
        task_folder = TaskFolder.of(self.folder)

        def read_header(file: dict[str, Any]) -> Iterator[dict[str, Any]]:
            if task_folder.holds(file):
                with task_folder.open(file["name"]) as stream:
                    if first_line := next(lines_with_text(stream), None):
                        yield {"name": file["name"], "header": first_line[1]}

        df = self.files.repartition(self.tasks)
        return _decode_utf8_column(
            flat_map_files(df, read_header, "name STRING, header BINARY"), "header"
        )

    def digests(self) -> DataFrame:
        """Return each non-empty file's `name` and content `digest`, ignoring a final line feed."""
        task_folder = TaskFolder.of(self.folder)

        def hash_range(part: dict[str, Any]) -> Iterator[dict[str, Any]]:
            if task_folder.holds(part):
                with task_folder.open(part["name"]) as stream:
                    stream.seek(part["start"])
                    data = stream.read(part["end"] - part["start"])
                data = data.removesuffix(b"\n") if part["end"] == part["size"] else data
                yield part | {
                    "digest": hashlib.sha256(data).hexdigest() if data else ""
                }

        digests_df = flat_map_files(
            self._ranges(), hash_range, "name STRING, start BIGINT, digest STRING"
        )
        ordered_digests = sort_array(collect_list(struct("start", "digest")))["digest"]
        return digests_df.groupBy("name").agg(
            sha2(array_join(ordered_digests, ""), 256).alias("digest")
        )

    def move_to(self, destination: Folder, target_name_col: str) -> None:
        """Move each file to `destination` under the name in `target_name_col`. Safe to retry."""
        source = TaskFolder.of(self.folder)
        target = TaskFolder.of(destination)
        created_dirs = set()

        def move_file(file: dict[str, Any]) -> list:
            if source.holds(file):
                path = target.path(file[target_name_col])
                if (parent := path.rpartition("/")[0]) not in created_dirs:
                    source.filesystem.create_dir(parent)
                    created_dirs.add(parent)
                source.filesystem.move(source.path(file["name"]), path)
            return []

        if self.count:
            moves_df = flat_map_files(
                self.files.repartition(self.tasks), move_file, "name STRING"
            )
            moves_df.write.format("noop").mode("append").save()

    def _ranges(self) -> DataFrame:
        start_offsets = sequence(lit(0), col("size") - 1, lit(RANGE_BYTES))
        return (
            self.files.where(col("size") > 0)
            .select(
                "name", "size", "modified_ns", explode(start_offsets).alias("start")
            )
            .withColumn("end", least(col("start") + RANGE_BYTES, "size"))
            .repartition(self.tasks)
        )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
    return (row for batch in batches for row in batch.to_pylist())


def _decode_utf8_column(rows: DataFrame, name: str) -> DataFrame:
    return rows.withColumn(name, make_valid_utf8(col(name).cast("string")))


def _read_lines_in_range(
    stream: io.BufferedReader, part: dict[str, Any], blank_chars: str
) -> pa.RecordBatch:
    """Read the lines that start within a byte range. The last line may extend past the range."""
    header_offset, _ = next(lines_with_text(stream, blank_chars), (part["size"], None))
    stream.seek(max(part["start"] - 1, 0))
    if part["start"]:
        stream.readline()
    base_offset = stream.tell()
    data = stream.read(max(part["end"] - base_offset, 0))
    if data and not data.endswith(b"\n"):
        data += stream.readline()

    byte_values = np.frombuffer(data, np.uint8)
    starts = np.flatnonzero(np.append(True, byte_values == ord("\n"))[:-1])
    lengths = np.diff(starts, append=len(byte_values))
    ends = starts + lengths
    for line_break in b"\n\r":
        ends -= (ends > starts) & (byte_values[ends - 1] == line_break)

    # Line contents and line terminators alternate in the buffer, so take every other value.
    offsets = np.append(np.column_stack([starts, ends]), len(byte_values)).astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    lines = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)[::2]
    has_text = (
        pc.binary_length(
            pc.ascii_ltrim(lines.view(pa.string()), blank_chars)
        ).to_numpy()
        > 0
    )
    return pa.record_batch(
        {
            "name": pa.repeat(part["name"], len(starts)),
            "position": base_offset + starts,
            "length": lengths,
            "is_data": has_text & (base_offset + starts > header_offset),
            "line_text": lines,
        }
    )
