"""Batch and streaming readers that parse the CSV files in a raw directory into typed rows.

All `*.csv` files at the top level of the directory are read. Blank lines (no character above
U+0020) and each file's header (its first non-blank line) are skipped. Every other line produces one
row, regardless of length: fields are mapped by position, missing or malformed fields become null,
and extra fields are ignored. A carriage return is stripped only at the end of a line.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    left,
    length,
    lit,
    replace,
    sha2,
    substring_index,
    url_decode,
    url_encode,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from logtally import schemas
from logtally.domains import LogDomain
from logtally.functions.csv_fields import try_cast_field, parse_csv_lines
from logtally.sources.file_sets import FileSet, list_files
from logtally.sources.literals import empty_frame
from logtally.sources.tables import file_stream
from logtally.storage.files import Folder

# A line never contains a line feed, so using it as delimiter and quote reads each line as one field.
# The CSV reader then only skips blank lines and headers, and its column limit cannot fail a read.
_WHOLE_LINE_OPTIONS = {"header": "true", "lineSep": "\n", "sep": "\n", "quote": "\n"}
# List the directory as a single path, because Spark would look up each glob match individually.
# Recursive lookup disables partition discovery for subdirectories such as `day=1`;
# nested files are then pruned before any of them is opened.
_FILE_FILTER_OPTIONS = {"pathGlobFilter": "[^_]*.csv", "recursiveFileLookup": "true"}
_BLANK_CHARS = "".join(map(chr, range(ord(" ") + 1)))
_MAX_CLAIMED_NAME_LENGTH = 200


def is_log_file(relative_path: Column) -> Column:
    """Return whether a path relative to the raw directory is a top-level CSV file."""
    return relative_path.endswith(".csv") & ~relative_path.contains("/")


def parse_lines(
    lines_df: DataFrame, domain: LogDomain, *extra_cols: Column | str
) -> DataFrame:
    """Parse `line_text` into the domain's typed columns, followed by `extra_cols`."""
    typed_cols = [
        try_cast_field(col(f.name), f.dataType).alias(f.name) for f in domain.schema
    ]
    return parse_csv_lines(lines_df, domain.schema.names).select(
        *typed_cols, *extra_cols
    )


def scan_logs(spark: SparkSession, raw_dir: str, domain: LogDomain) -> DataFrame:
    """Read all log files in `raw_dir`. Return no rows if the directory is missing or empty."""
    return scan_logs_by_file(spark, raw_dir, domain).drop("source_file")


def scan_logs_by_file(
    spark: SparkSession, raw_dir: str, domain: LogDomain
) -> DataFrame:
    """Read logs like `scan_logs`, adding the file name as `source_file`."""
    raw = Folder(spark, raw_dir)
    if not raw.exists():
        return empty_frame(
            spark, StructType([*domain.schema, schemas.DELIVERY["source_file"]])
        )
    reader = spark.read.schema(_line_schema(domain)).options(
        **_WHOLE_LINE_OPTIONS, **_FILE_FILTER_OPTIONS
    )
    path = col("_metadata.file_path")
    is_direct_child = (
        substring_index(path, "/", raw.uri.rstrip("/").count("/") + 2) == path
    )
    visible_df = reader.csv(raw_dir).filter(is_direct_child)
    lines_df = visible_df.select(_line_text(domain), _file_name().alias("name"))

    # Spark's readers skip hidden files (names starting with '_' or '.'), so read them separately.
    if raw.has_entry_like("[_.]*csv"):
        is_hidden_log = is_log_file(col("name")) & col("name").rlike("^[_.]")
        hidden = FileSet.of(raw, list_files(raw).filter(is_hidden_log))
        lines_df = lines_df.union(
            hidden.lines(_BLANK_CHARS).filter("is_data").select(*lines_df.columns)
        )
    return parse_lines(lines_df, domain, col("name").alias("source_file"))


def stream_logs(
    spark: SparkSession,
    raw_dir: str,
    domain: LogDomain,
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Read the log files as a stream, adding `source_file` and `landed_at`.

    The stream covers the currently pending files and any that `claim_pending_files` claims later.
    """
    claimed_dir = claim_pending_files(spark, raw_dir)
    reader = file_stream(spark, _line_schema(domain), max_batch_bytes).options(
        **_WHOLE_LINE_OPTIONS
    )
    lines_df = reader.csv(claimed_dir).select(
        _line_text(domain),
        url_decode(substring_index(_file_name(), "~", -1)).alias("source_file"),
        col("_metadata.file_modification_time").alias("landed_at"),
    )
    return parse_lines(lines_df, domain, "source_file", "landed_at")


def claim_pending_files(spark: SparkSession, raw_dir: str) -> str:
    """Move pending log files to the streaming input subdirectory and return its path.

    A file stream tracks files by path and would skip a new file that reuses a name, so each file
    gets a unique name built from its modification time, size and original name.
    """
    raw = Folder(spark, raw_dir)
    claimed = Folder(spark, f"{raw_dir}/taken")
    claimed.create()
    encoded = url_encode("name")
    name = when(length(encoded) <= _MAX_CLAIMED_NAME_LENGTH, encoded).otherwise(
        sha2("name", 256)
    )
    pending_df = list_files(raw).filter(is_log_file(col("name")))
    renames_df = pending_df.withColumn(
        "taken_as", concat_ws("~", "modified_ns", "size", name)
    )
    FileSet.of(raw, renames_df).move_to(claimed, "taken_as")
    return claimed.uri


def _line_schema(domain: LogDomain) -> StructType:
    """Build a schema with one column named after the header, so Spark only warns on a mismatch."""
    return StructType([StructField(domain.header, StringType())])


def _line_text(domain: LogDomain) -> Column:
    line = col(f"`{domain.header}`")
    trimmed = left(line, length(line) - 1)
    return when(line.endswith("\r"), trimmed).otherwise(line).alias("line_text")


def _file_name() -> Column:
    """Return the decoded file name. Spark percent-encodes names but leaves plus signs unescaped."""
    return url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
