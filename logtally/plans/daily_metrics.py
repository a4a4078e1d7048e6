"""Audit metrics per URI and request date, recomputed for late-arriving data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from logtally.functions.hashing import sha256_bytes
from logtally.functions.times import utc_date
from logtally.operators.joins import lookup_join
from logtally.operators.metrics import (
    PARTIAL_TOTALS_DDL,
    audit_of_partials,
    partial_totals,
)
from logtally.schemas import DAILY_URI_METRICS
from logtally.storage.scratch import materialize, scratch_scope
from logtally.storage.versioned import Day, LoadId, VersionedTable, day_of

_KEYS = ["log_date", "uri"]
_PARTIALS_SCHEMA = f"log_date DATE, uri STRING, visitor BINARY, {PARTIAL_TOTALS_DDL}"


class DailyUriMetrics:
    """An incremental daily metrics table that always matches a full audit of all loaded data.

    Distinct visitor counts are not additive across loads, so a companion table stores partial
    aggregates per day, URI and hashed visitor. A load rewrites only the affected date partitions,
    and within them re-aggregates only the affected URIs.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.partials = VersionedTable(
            spark, f"{folder}/partials", _PARTIALS_SCHEMA, "log_date"
        )
        self.metrics = VersionedTable(
            spark, f"{folder}/metrics", DAILY_URI_METRICS, "log_date"
        )

    def load(self, logs: DataFrame, load: LoadId) -> None:
        """Load request logs idempotently. Retrying an interrupted load completes it."""
        by_visitor = logs.groupBy(
            utc_date("request_ts").alias("log_date"), "uri", "client_ip"
        )
        partials = by_visitor.agg(*partial_totals())
        self.partials.append(
            partials.withColumn("visitor", sha256_bytes("client_ip")), load
        )
        if not self.metrics.current().has(load):
            with scratch_scope(logs.sparkSession):
                self._restate(load)

    def _restate(self, load: LoadId) -> None:
        """Update the metrics from new partial aggregates, including those of interrupted loads."""
        partials_snapshot = self.partials.current()
        metrics_snapshot = self.metrics.current()
        new_folders = self.partials.folders_added_since(
            metrics_snapshot.notes.get("partials_version", 0)
        )
        days = {day_of(folder) for folder in new_folders}
        existing_days = days & {day_of(folder) for folder in metrics_snapshot.folders}
        metrics_df = audit_of_partials(
            self.partials.read(days - existing_days), _KEYS, "visitor"
        )
        if existing_days:
            late_partials = self.partials.read_folders(
                [f for f in new_folders if day_of(f) in existing_days]
            )
            metrics_df = metrics_df.unionByName(
                self._with_late_totals(late_partials, existing_days)
            )
        self.metrics.replace(
            metrics_df, load, days, partials_version=partials_snapshot.number
        )

    def _with_late_totals(self, late_partials: DataFrame, days: set[Day]) -> DataFrame:
        """Return the stored metrics for `days`, recomputing the keys found in `late_partials`."""
        # Hashing makes the join key null-safe. A collision only recomputes an unchanged key.
        key_hash = xxhash64(*_KEYS).alias("key")
        affected_keys = materialize(late_partials.select(key_hash).distinct())

        def join_affected_keys(table: VersionedTable, how: str) -> DataFrame:
            return lookup_join(
                table.read(days).select("*", key_hash), affected_keys, ["key"], how
            ).drop("key")

        recomputed = audit_of_partials(
            join_affected_keys(self.partials, "semi"), _KEYS, "visitor"
        )
        return join_affected_keys(self.metrics, "anti").unionByName(recomputed)
