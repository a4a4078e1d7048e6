"""Detect redelivered files and deduplicate redelivered rows to prevent double-counting."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat_ws,
    count,
    count_if,
    min_by,
    row_number,
    struct,
    xxhash64,
)

from logtally.domains import REQUEST
from logtally.functions.csv_fields import is_blank
from logtally.functions.hashing import hex_slice_to_long, row_fingerprint, sha256_hex
from logtally.functions.numbers import floor_div
from logtally.operators.joins import lookup_join, with_group_values
from logtally.quality.deliveries import is_log_delivery
from logtally.storage.scratch import materialize

_LINES_PER_BLOCK = 16_384
_HIGH_DUPLICATE_THRESHOLD = 100_000
_LANES, _HEX_DIGITS_PER_LANE = 4, 15


def redelivered_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Find line-for-line duplicates of an earlier log file in the same domain, regardless of name.

    A cheap order-independent checksum rules out nearly all files without shuffling their lines.
    Only the remaining candidates are sorted and compared by SHA-256. Skips files without data rows.
    """
    checksums = lines.groupBy("file_id").agg(
        count("*").alias("line_count"),
        count_if(~is_blank("line_text")).alias("lines_with_text"),
        bit_xor(xxhash64("line_text")).alias("checksum"),
    )
    files_with_data = checksums.filter(col("lines_with_text") > 1)
    log_files = materialize(
        files.filter(is_log_delivery()).join(files_with_data, "file_id")
    ).rows
    match_keys = ["log_domain", "line_count", "checksum"]
    with_counts = with_group_values(log_files, match_keys, count("*").alias("alike"))
    candidates = materialize(with_counts.filter(col("alike") > 1))

    digests = _content_digests(lookup_join(lines, candidates, ["file_id"], "semi"))
    with_digests = materialize(candidates.rows.join(digests, "file_id")).rows
    original_file_id = min_by("file_id", struct("landed_at", "file_id")).alias(
        "original_file_id"
    )
    with_original = with_group_values(
        with_digests, [*match_keys, "digest"], original_file_id
    )
    return with_original.filter(col("file_id") != col("original_file_id")).select(
        "file_id", "log_domain", "object_key", "original_file_id", "line_count"
    )


def _content_digests(lines: DataFrame) -> DataFrame:
    """Compute an order-sensitive digest per file by summing hashes of line position and text.

    Line numbers may have gaps, so positions are recomputed per block. Using blocks, and a sum
    instead of a chained hash, lets many tasks process a large file in parallel.
    """
    with_block = lines.withColumn("block", floor_div(col("line_no"), _LINES_PER_BLOCK))
    running_count = F.sum("count").over(Window.partitionBy("file_id").orderBy("block"))
    offsets = (
        with_block.groupBy("file_id", "block")
        .count()
        .select("file_id", "block", (running_count - col("count")).alias("offset"))
    )
    position_in_block = row_number().over(
        Window.partitionBy("file_id", "block").orderBy("line_no")
    )
    line_hash = sha256_hex(
        concat_ws(":", col("offset") + position_in_block, "line_text")
    )
    hashed = with_block.join(offsets, ["file_id", "block"]).withColumn(
        "hash", line_hash
    )
    lane_sums = [
        F.sum(
            hex_slice_to_long("hash", start + 1, _HEX_DIGITS_PER_LANE).cast(
                "decimal(38, 0)"
            )
        )
        for start in range(0, _LANES * _HEX_DIGITS_PER_LANE, _HEX_DIGITS_PER_LANE)
    ]
    return hashed.groupBy("file_id").agg(concat_ws(":", *lane_sums).alias("digest"))


def drop_redelivered_requests(logs: DataFrame) -> DataFrame:
    """Deduplicate requests on all seven log fields, keeping the rows from the earliest delivery.

    Duplicates within that delivery are kept, because a client can repeat a request within a second.

    The log is read twice. The first pass shuffles only fingerprints, and finds those that span
    deliveries or are very frequent. If these are too many to broadcast, the second pass shuffles
    the log.
    """
    delivery = struct("landed_at", "source_file")
    fingerprinted = logs.withColumn("fingerprint", row_fingerprint(REQUEST.schema))
    duplicates = (
        fingerprinted.groupBy("fingerprint")
        .agg(
            F.min(delivery).alias("earliest"),
            F.max(delivery).alias("latest"),
            count("*").alias("repeats"),
        )
        .filter(
            (col("earliest") != col("latest"))
            | (col("repeats") >= _HIGH_DUPLICATE_THRESHOLD)
        )
        .drop("latest")
    )
    joined = lookup_join(
        fingerprinted, duplicates, ["fingerprint"], "left", rows_per_key="repeats"
    )
    earliest = col("earliest")
    return joined.filter(earliest.isNull() | (delivery == earliest)).select(
        *logs.columns
    )
