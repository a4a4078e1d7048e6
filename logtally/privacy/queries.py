"""Queries that run the privacy jobs on a data folder's tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from logtally.domains import ECOMMERCE, REQUEST
from logtally.operators.events import union_events
from logtally.privacy import disclosure, masking, pseudonyms, retention, subjects
from logtally.sources.increments import iter_increments
from logtally.sources.tables import both_logs, ecommerce_logs, read_table, request_logs
from logtally.storage.scratch import scratch_path

PURGE_DAY = date(2025, 3, 31)
# This secret is public and only suitable for demos. The CLI requires you to supply your own.
EXAMPLE_SECRET = "example-only-secret"


def subject_access_export(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Export and return all log rows for data subjects who submitted an access request."""
    export = subjects.export_subject_rows(
        union_events(*both_logs(spark, data_dir)),
        read_table(spark, data_dir, "subject_requests"),
        store or scratch_path(spark, "export"),
    )
    return export.select(
        "request_id",
        "log_domain",
        "event_ts",
        "source_file",
        "uri",
        "membership",
        "sales",
    )


def subject_erasure(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Write both logs without the subjects who requested erasure and return a per-file report."""
    folder = store or scratch_path(spark, "erased")
    addresses = subjects.addresses_to_erase(
        read_table(spark, data_dir, "subject_requests")
    )
    request_report, ecommerce_report = [
        subjects.erase_subjects(
            logs, domain, addresses, f"{folder}/{domain.name}_logs.parquet"
        )
        for logs, domain in zip(both_logs(spark, data_dir), (REQUEST, ECOMMERCE))
    ]
    return request_report.union(ecommerce_report)


def retention_purge(
    spark: SparkSession,
    data_dir: str,
    today: date = PURGE_DAY,
    keep_days: int = retention.KEEP_DAYS,
    store: str | None = None,
) -> DataFrame:
    """Store the request log, apply the retention period and summarize the remaining data by day."""
    retained_log = retention.RetainedLog(
        spark, store or scratch_path(spark, "retained")
    )
    for increment in iter_increments(request_logs(spark, data_dir), store):
        retained_log.load(increment.rows, increment.load())
    retained_log.purge(today, keep_days)
    return retained_log.contents()


def keyed_daily_pseudonyms(
    spark: SparkSession, data_dir: str, secret: str = EXAMPLE_SECRET
) -> DataFrame:
    """Count rows per visitor and day in both logs, using a keyed pseudonym that rotates daily."""
    events = union_events(*both_logs(spark, data_dir))
    return pseudonyms.rows_per_daily_pseudonym(events, secret.encode())


def masked_prefix_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by network prefix: /24 for IPv4 and /48 for IPv6."""
    return masking.traffic_by_masked_prefix(request_logs(spark, data_dir))


def redact_uri_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accesses per URI, with email addresses, tokens and client IPs redacted."""
    return masking.traffic_by_redacted_uri(request_logs(spark, data_dir))


def reidentification_risk(
    spark: SparkSession, data_dir: str, min_visitors: int = disclosure.MIN_VISITORS
) -> DataFrame:
    """Group visitors by age band, gender, country and tier, flagging groups that are too small."""
    return disclosure.reidentification_risk(
        ecommerce_logs(spark, data_dir), min_visitors
    )


def private_membership_counts(
    spark: SparkSession, data_dir: str, epsilon: float = disclosure.EPSILON
) -> DataFrame:
    """Count visitors per membership tier with differential privacy."""
    return disclosure.private_tier_counts(ecommerce_logs(spark, data_dir), epsilon)
