"""Intermediate results, stored in the shared checkpoint directory to survive executor loss."""

import atexit
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from dataclasses import dataclass, replace
from typing import Any
from uuid import uuid4

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StructType,
    TimestampType,
)

from logtally.storage.files import OwnedFolder
from logtally.storage.parquet import write_parquet

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BYTES_PER_FIELD = 16
_FIXED_WIDTH = (BooleanType, DateType, NumericType, TimestampType)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be set except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="logtally-"))
    return sc.getCheckpointDir()


class _ScratchFolder(OwnedFolder):
    def __init__(self, spark: SparkSession):
        super().__init__(spark, shared_folder(spark), "logtally-")

    def remove(self, name: str = "") -> None:
        """Delete on a best-effort basis, so errors such as a stopped JVM don't fail a finished job."""
        with suppress(Py4JError, ConnectionError):
            super().remove(name)


_process_folders: dict[str, _ScratchFolder] = {}
_scope_folder: ContextVar[_ScratchFolder | None] = ContextVar(
    "scope_folder", default=None
)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path, valid until the active `scratch_scope` (or the process) exits."""
    return (
        f"{(_scope_folder.get() or _process_folder(spark)).uri}/{prefix}-{uuid4().hex}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete a block's intermediate results on exit, so they don't accumulate in long-running jobs."""
    folder = _ScratchFolder(spark)
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable eager shuffle file cleanup for a block that materializes every step.

    Shuffle files would otherwise accumulate until garbage collection. The setting applies to the
    whole session during the block; at worst, it prevents another query from reusing a shuffle.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def _process_folder(spark: SparkSession) -> _ScratchFolder:
    parent = shared_folder(spark)
    if parent not in _process_folders:
        _process_folders[parent] = _ScratchFolder(spark)
        atexit.register(_process_folders[parent].remove)
    return _process_folders[parent]


@dataclass(frozen=True)
class Materialized:
    """A materialized DataFrame and the metrics observed while writing it."""

    rows: DataFrame
    count: int
    bytes: int
    observed: dict[str, Any]

    def narrowed(self, rows: DataFrame) -> "Materialized":
        """Return a copy for a filter or projection of these rows; its metrics become upper bounds."""
        return replace(self, rows=rows)


def materialize(rows: DataFrame, **aggregates: Column) -> Materialized:
    """Compute `rows` once and truncate its lineage, observing `aggregates` during the write.

    Uses Parquet rather than an RDD checkpoint, so that readers can prune columns and the optimizer
    has accurate size statistics when planning the next step.
    """
    observation = Observation()
    metrics = [
        expr("count(*) AS _count"),
        expr(f"sum({_row_size_sql(rows.schema)}) AS _bytes"),
    ]
    metrics += [aggregate.alias(name) for name, aggregate in aggregates.items()]
    path = scratch_path(rows.sparkSession, "rows")
    materialized_df = write_parquet(rows.observe(observation, *metrics), path)
    observed = observation.get
    return Materialized(
        materialized_df, observed.pop("_count"), observed.pop("_bytes") or 0, observed
    )


def _row_size_sql(schema: StructType) -> str:
    """Build SQL that estimates a row's in-memory size, which compressed file sizes would understate."""
    terms = [str(_BYTES_PER_FIELD * len(schema))]
    for field in schema:
        if not isinstance(field.dataType, _FIXED_WIDTH):
            terms.append(f"coalesce(octet_length(CAST(`{field.name}` AS STRING)), 0)")
    return " + ".join(terms)
