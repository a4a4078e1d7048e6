"""The keyed table that holds a domain's latest audit metrics."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from logtally.domains import LogDomain
from logtally.functions.numbers import sum_or_zero
from logtally.storage.external import ExternalTable
from logtally.storage.scratch import materialize
from logtally.storage.versioned import LoadId, VersionedTable


@dataclass(frozen=True)
class MetricsBatch:
    """A materialized batch of metrics with its input row counts and key count."""

    metrics: DataFrame
    rows_read: int
    rows_rejected: int
    keys: int


@dataclass(frozen=True)
class MetricsStore:
    """A keyed metrics table, plus a rejects table for rows with a null key.

    Each stored row reflects the last batch that contained its key. It is not a running total,
    because distinct counts and means are not additive; use `plans.running_totals` for that.
    """

    domain: LogDomain
    table: VersionedTable | ExternalTable
    rejects: VersionedTable

    @classmethod
    def in_folder(
        cls, spark: SparkSession, domain: LogDomain, folder: str
    ) -> "MetricsStore":
        """Return a store backed by two Parquet tables, `metrics` and `rejects`, in `folder`."""
        table = VersionedTable(spark, f"{folder}/metrics", domain.metrics_schema)
        return cls(
            domain,
            table,
            VersionedTable(spark, f"{folder}/rejects", domain.metrics_schema),
        )

    def upsert(self, metrics: DataFrame, load_id: LoadId | None = None) -> MetricsBatch:
        """Compute and write one batch of audit metrics."""
        batch = self.compute(metrics)
        self.write(batch, load_id)
        return batch

    def compute(self, metrics: DataFrame) -> MetricsBatch:
        """Materialize the metrics so that counting and writing them do not rescan the log."""
        key = col(self.domain.key)
        materialized = materialize(
            metrics,
            rows_read=sum_or_zero("total_accesses"),
            rows_rejected=sum_or_zero(when(key.isNull(), col("total_accesses"))),
            keys=count(key),
        )
        return MetricsBatch(materialized.rows, **materialized.observed)

    def count_stored_keys(self, batch: MetricsBatch) -> tuple[int, int]:
        """Count the stored keys the batch would replace and leave unchanged, in a single pass."""
        incoming = batch.metrics.select(self.domain.key, lit(True).alias("replaced"))
        stored = self.table.read().join(incoming, self.domain.key, "left")
        replaced_count, total_count = stored.agg(count("replaced"), count("*")).first()
        return replaced_count, total_count - replaced_count

    def write(self, batch: MetricsBatch, load_id: LoadId | None = None) -> None:
        """Upsert a batch. An empty batch or a repeated load is a no-op."""
        key = col(self.domain.key)
        if batch.rows_rejected:
            self.rejects.append(batch.metrics.filter(key.isNull()), load_id)
        if batch.keys:
            self.table.upsert(
                batch.metrics.filter(key.isNotNull()), [self.domain.key], load_id
            )


def diff_uri_metrics(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the upsert action for each URI, with its stored and incoming metrics.

    `action` is 'inserted', 'replaced', 'kept', or 'rejected' for the batch's null URI.
    """

    def select_labeled_metrics(metrics: DataFrame, label: str) -> DataFrame:
        return metrics.select(
            "uri",
            lit(True).alias(f"in_{label}"),
            col("total_accesses").alias(f"{label}_accesses"),
            col("error_count").alias(f"{label}_errors"),
        )

    action = (
        when(col("uri").isNull(), "rejected")
        .when(col("in_batch").isNull(), "kept")
        .when(col("in_old").isNull(), "inserted")
        .otherwise("replaced")
    )
    new_accesses = when(action == "kept", col("old_accesses")).when(
        action != "rejected", col("batch_accesses")
    )
    metric_cols = ["old_accesses", "old_errors", "batch_accesses", "batch_errors"]
    joined = select_labeled_metrics(stored, "old").join(
        select_labeled_metrics(batch, "batch"), "uri", "full"
    )
    return joined.select(
        "uri", action.alias("action"), *metric_cols, new_accesses.alias("new_accesses")
    )
