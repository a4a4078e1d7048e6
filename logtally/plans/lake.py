"""Load landed files into raw, clean and metrics lake layers, with row count reconciliation."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    min_by,
    struct,
    when,
)
from pyspark.sql.types import StructType

from logtally.domains import REQUEST, LogDomain
from logtally.functions.times import utc_date
from logtally.operators import metrics
from logtally.operators.joins import lookup_join
from logtally.operators.privacy import pseudonymize
from logtally.quality.validation import validate_lines
from logtally.sources.landing import Batch, LandingZone, ingest_once
from logtally.storage.scratch import materialize, scratch_scope
from logtally.storage.versioned import VersionedTable

_FILES_SCHEMA = (
    "batch INT, name STRING, archive_name STRING, digest STRING, is_duplicate BOOLEAN"
)
_LINEAGE_SCHEMA = "source_file STRING, position BIGINT, log_date DATE"
_ROW_OUTCOMES = ("duplicate", "quarantined", "clean")
_LEDGER_SCHEMA = (
    "log_date DATE, raw_rows BIGINT, duplicate_rows BIGINT, quarantined_rows BIGINT, "
    "clean_rows BIGINT, metric_rows BIGINT, unique_visitors BIGINT"
)


class LogLake:
    """Data lake layers for one domain, stored in `folder` and loaded from files in `landing`.

    Loaded files move unchanged to `<folder>/raw`. Rows of a file identical to an earlier one count
    as duplicates. Other rows go to `quarantine` with a failure reason, or to `clean`, typed and
    pseudonymized; both tables record the source file and byte offset. `metrics` aggregates the
    clean rows by day and key, and `ledger` holds the daily row counts for each outcome.
    """

    def __init__(
        self, spark: SparkSession, domain: LogDomain, landing: str, folder: str
    ):
        self.domain = domain
        self.zone = LandingZone(
            spark, domain, landing, f"{folder}/raw", f"{folder}/loads"
        )
        non_sensitive = StructType(
            [f for f in domain.schema if f.name not in domain.sensitive]
        )
        clean_ddl = (
            f"{non_sensitive.toDDL()}, {domain.address_hash} STRING, {_LINEAGE_SCHEMA}"
        )
        quarantine_ddl = f"reason STRING, line_text STRING, {_LINEAGE_SCHEMA}"
        metrics_schema = StructType(
            [f for f in domain.metrics_schema if f.name != "processed_at"]
        )
        self.files = VersionedTable(spark, f"{folder}/files", _FILES_SCHEMA)
        self.clean = VersionedTable(spark, f"{folder}/clean", clean_ddl, "log_date")
        self.quarantine = VersionedTable(spark, f"{folder}/quarantine", quarantine_ddl)
        self.metrics = VersionedTable(
            spark,
            f"{folder}/metrics",
            f"log_date DATE, {metrics_schema.toDDL()}",
            "log_date",
        )
        self.ledger = VersionedTable(spark, f"{folder}/ledger", _LEDGER_SCHEMA)

    def load(self, run_time: datetime | None = None) -> list[Batch]:
        """Ingest pending files and recompute the affected days. An interruption loses no data."""
        load_time = metrics.run_time_or_now(run_time)
        with scratch_scope(self.zone.spark):
            return ingest_once(
                self.zone, lambda _, batch: self._write(batch), load_time
            )

    def _write(self, batch: Batch) -> None:
        self.files.append(self._judged_files(batch), batch.load)
        batch_rows = materialize(self._judged_rows(batch)).rows
        self.quarantine.append(
            batch_rows.filter(col("fate") == "quarantined"), batch.load
        )
        self.clean.append(batch_rows.filter(col("fate") == "clean"), batch.load)
        affected_days = self.clean.days_added_by(batch.load)
        affected_rows = self.clean.read(affected_days)
        grouped = affected_rows.groupBy("log_date", self.domain.key)
        self.metrics.replace(grouped.agg(*self._measures()), batch.load, affected_days)
        self.ledger.replace(
            self._restated_ledger(batch_rows, affected_rows), batch.load
        )

    def _judged_files(self, batch: Batch) -> DataFrame:
        """Flag duplicate files by content hash, treating the first to land as the original."""
        claimed = self.zone.claimed(batch)
        hashed_files = materialize(claimed.files.join(claimed.digests(), "name")).rows
        originals = (
            hashed_files.groupBy("digest")
            .agg(min_by("name", struct("modified_ns", "name")).alias("name"))
            .join(self.files.read().filter(~col("is_duplicate")), "digest", "anti")
            .select("name", lit(False).alias("is_duplicate"))
        )
        flagged_files = hashed_files.join(originals, "name", "left").fillna(
            {"is_duplicate": True}
        )
        return flagged_files.withColumn("batch", lit(batch.number))

    def _judged_rows(self, batch: Batch) -> DataFrame:
        files = self.files.read().filter(col("batch") == batch.number)
        lineage = files.select(
            "name", "is_duplicate", col("archive_name").alias("source_file")
        )
        lines = lookup_join(
            self.zone.claimed(batch).lines().filter("is_data"), lineage, ["name"]
        )
        outcome = (
            when(col("is_duplicate"), "duplicate")
            .when(col("reason").isNotNull(), "quarantined")
            .otherwise("clean")
        )
        return pseudonymize(
            validate_lines(lines, self.domain), self.domain
        ).withColumns(
            {
                "fate": outcome,
                "log_date": utc_date(self.domain.time),
                "line_text": when(outcome == "quarantined", col("line_text")),
            }
        )

    def _measures(self) -> list[Column]:
        if self.domain is REQUEST:
            return metrics.audit_metrics(self.domain.address_hash)
        return [metrics.total_accesses()]

    def _restated_ledger(
        self, batch_rows: DataFrame, affected_rows: DataFrame
    ) -> DataFrame:
        """Merge ledger counts: sum row counts and take the max of distinct counts, which only grow."""
        counts = {"raw_rows": count("*")}
        counts |= {
            f"{name}_rows": count_if(col("fate") == name) for name in _ROW_OUTCOMES
        }
        distinct = {
            "metric_rows": self.domain.key,
            "unique_visitors": self.domain.address_hash,
        }
        row_counts = batch_rows.groupBy("log_date").agg(
            *[expr.alias(name) for name, expr in counts.items()]
        )
        distinct_counts = affected_rows.groupBy("log_date").agg(
            *[count_distinct(column).alias(name) for name, column in distinct.items()]
        )
        return (
            self.ledger.read()
            .unionByName(row_counts, allowMissingColumns=True)
            .unionByName(distinct_counts, allowMissingColumns=True)
            .groupBy("log_date")
            .agg(
                *metrics.sum_columns(*counts),
                *[F.max(name).alias(name) for name in distinct],
            )
            .fillna(0)
        )
