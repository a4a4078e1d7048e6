"""Shared helpers for reading corpus tables and building document keys."""

from collections.abc import Callable
from contextvars import copy_context

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    shiftleft,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from logtally.operators.rows import has_rows
from logtally.storage.parquet import write_parquet
from logtally.storage.scratch import (
    Materialized,
    materialize,
    scratch_path,
    scratch_scope,
)

DOCUMENT_KEY = "STRUCT<id: BIGINT, version: BIGINT>"

_MAX_DOC_ID = 2**63 - 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of `<name>.parquet` from a data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table, repartitioning it if parallelism would be too low.

    Spark cannot split a Parquet row group, and processing a text costs far more than reading it.
    A table that would use under a quarter of the cores is first repartitioned and checkpointed.
    """
    docs = read_table(spark, data_dir, "documents")
    cores = spark.sparkContext.defaultParallelism
    # No data columns are selected, so this reads only the Parquet footers.
    nonempty_partitions = docs.select(spark_partition_id()).distinct().count()
    return (
        checkpoint_rows(docs.repartition(cores))
        if 0 < nonempty_partitions < cores / 4
        else docs
    )


def sanitize_text(name: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return coalesce(make_valid_utf8(col(name).cast("string")), lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select the `doc_id` and sanitized `text` of each row."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )


def document_key(include_text_hash: bool = True) -> Column:
    """Build a composite key from the id and a text hash, to handle duplicate or null ids.

    Keys sort by id, with nulls last. Only duplicate rows share a key. If ids are known to be
    unique, disable `include_text_hash` to use a hash of 0, which is free to compute and shuffle.
    """
    text_hash = xxhash64(sanitize_text()) if include_text_hash else lit(0)
    # The lowest bit distinguishes a null id from the maximum id, which has the same sort value.
    version = shiftleft(text_hash, 1) + col("doc_id").isNull().cast("long")
    return struct(_sortable_id().alias("id"), version.alias("version"))


def has_duplicate_ids(docs: DataFrame) -> bool:
    """Return whether any `doc_id`, including null, occurs more than once."""
    return has_rows(docs.groupBy(_sortable_id()).count().filter("count > 1"))


def _sortable_id() -> Column:
    return coalesce(col("doc_id").cast("long"), lit(_MAX_DOC_ID))


def select_keyed_texts(docs: DataFrame, include_text_hash: bool = True) -> DataFrame:
    """Select the `document` key and sanitized `text` of each row."""
    return docs.select(
        document_key(include_text_hash).alias("document"), sanitize_text().alias("text")
    )


def doc_id_from_key(key: Column) -> Column:
    """Extract the original `doc_id` from a document key."""
    return when(key["version"] % 2 == 0, key["id"])


def nest_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest each row in a `row` struct so helper columns can be added without name collisions."""
    helper_columns = [column.alias(name) for name, column in columns.items()]
    return df.select(struct("*").alias("row"), *helper_columns)


def unnest_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the `row` struct from `nest_rows`, adding or replacing the given columns."""
    row = col("row")
    for name, column in columns.items():
        row = row.withField(name, column)
    return df.select(row.alias("row")).select("row.*")


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage so it is computed once and survives executor loss."""
    return write_parquet(df, scratch_path(df.sparkSession, "rows"))


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> Materialized:
    """Materialize the result of `compute` and release its intermediate tables."""
    outer_context = copy_context()
    with scratch_scope(spark):
        return outer_context.run(materialize, compute())
