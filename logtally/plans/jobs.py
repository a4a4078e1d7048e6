"""End-to-end audit jobs: read pending CSV files, audit them, upsert the metrics, archive."""

import logging
from collections.abc import Iterable
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from logtally.domains import DOMAINS
from logtally.operators.metrics import run_time_or_now
from logtally.plans.audits import AUDITS
from logtally.plans.metrics_store import MetricsStore
from logtally.plans.settings import JobSettings
from logtally.sources.landing import Batch, LandingZone, Stage, ingest_once
from logtally.sources.literals import literal_frame
from logtally.storage.external import (
    REPLACING_SOURCES,
    CatalogTable,
    ConnectorTable,
    ExternalTable,
)
from logtally.storage.scratch import scratch_scope
from logtally.storage.versioned import VersionedTable

log = logging.getLogger(__name__)

_REPORT_SCHEMA = (
    "log_domain STRING, outcome STRING, files_found BIGINT, rows_read BIGINT, "
    "rows_rejected BIGINT, keys_inserted BIGINT, keys_replaced BIGINT, keys_kept BIGINT"
)


@dataclass(frozen=True)
class RunReport:
    """Read and write counts for one batch. The three key counts sum to the table's new row count.

    `unreadable` lists files that could not be opened and are still pending.
    """

    log_domain: str
    outcome: str
    files_found: int
    rows_read: int = 0
    rows_rejected: int = 0
    keys_inserted: int = 0
    keys_replaced: int = 0
    keys_kept: int = 0
    unreadable: tuple[str, ...] = ()


class AuditJob:
    """Audit job for one domain. Safe to restart at any point: each file is counted exactly once."""

    def __init__(self, spark: SparkSession, settings: JobSettings):
        self.domain = domain = DOMAINS[settings.domain]
        rejects = VersionedTable(
            spark, f"{settings.state}/rejects", domain.metrics_schema
        )
        self.store = MetricsStore(domain, _open_metrics_table(spark, settings), rejects)
        ledger_path = f"{settings.state}/ledger"
        self.zone = LandingZone(
            spark, domain, settings.raw, settings.archive, ledger_path
        )

    def run(self, run_time: datetime | None = None) -> list[RunReport]:
        """Resume any interrupted batch, then audit all pending files as one batch.

        Returns one report per batch. Nothing is written or archived if there are no data rows.
        """
        log.info("%s: making sure that the metrics table exists", self.domain.name)
        self.store.table.create()
        batches = ingest_once(self.zone, self._write, run_time_or_now(run_time))
        return [self._report(batch) for batch in batches]

    def _write(self, logs: DataFrame, batch: Batch) -> dict[str, dict[str, int]]:
        log.info("%s: pseudonymizing, aggregating and upserting", self.domain.name)
        with scratch_scope(logs.sparkSession):
            metrics_batch = self.store.compute(
                AUDITS[self.domain.name](logs, batch.run_time)
            )
            if "counts" not in batch.notes:
                replaced_count, unchanged_count = self.store.count_stored_keys(
                    metrics_batch
                )
                counts = {
                    "rows_read": metrics_batch.rows_read,
                    "rows_rejected": metrics_batch.rows_rejected,
                    "keys_inserted": metrics_batch.keys - replaced_count,
                    "keys_replaced": replaced_count,
                    "keys_kept": unchanged_count,
                }
                # Record the counts first, because a restart may find the table already written.
                batch = self.zone.record(batch, Stage.CLAIMED, counts=counts)
            self.store.write(metrics_batch, batch.load)
        return batch.notes

    def _report(self, batch: Batch) -> RunReport:
        if batch.stage == Stage.SKIPPED:
            outcome = "skipped"
            counts = {"keys_kept": self.store.table.read().count()}
        else:
            outcome, counts = "written", batch.notes["counts"]
        domain_name = self.domain.name
        unreadable = tuple(batch.unreadable)
        return RunReport(
            domain_name, outcome, batch.file_count, **counts, unreadable=unreadable
        )


def _open_metrics_table(
    spark: SparkSession, settings: JobSettings
) -> VersionedTable | ExternalTable:
    domain = DOMAINS[settings.domain]
    source = settings.connector or settings.provider
    if not source:
        return VersionedTable(spark, settings.table, domain.metrics_schema)
    table_args = (spark, domain.metrics_schema, domain.key, source)
    replaces_by_key = settings.replaces_by_key or source in REPLACING_SOURCES
    if settings.provider:
        return CatalogTable(
            *table_args, settings.options, replaces_by_key, settings.table
        )
    keyspace_option = {"keyspace": settings.keyspace} if settings.keyspace else {}
    options = {**keyspace_option, "table": settings.table, **settings.options}
    return ConnectorTable(*table_args, options, replaces_by_key)


def run_audits(
    spark: SparkSession, jobs: Iterable[JobSettings], run_time: datetime | None = None
) -> DataFrame:
    """Run each domain's job with a shared run time and return the reports as a DataFrame."""
    run_time = run_time_or_now(run_time)
    reports = [
        report
        for settings in jobs
        for report in AuditJob(spark, settings).run(run_time)
    ]
    return literal_frame(spark, [asdict(report) for report in reports], _REPORT_SCHEMA)
