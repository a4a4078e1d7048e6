"""Data quality reports on the tables in a data directory."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from logtally.domains import ECOMMERCE, REQUEST
from logtally.operators.events import union_events
from logtally.operators.privacy import pseudonymize_in_place
from logtally.quality import (
    cleaning,
    headers,
    profile,
    redelivery,
    timeliness,
    validation,
)
from logtally.sources.tables import (
    both_logs,
    ecommerce_logs,
    landed_files,
    request_logs,
)
from logtally.storage.scratch import scratch_path


def quarantine_malformed_lines(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Split landed lines into accepted and quarantined rows, and return the quarantined ones."""
    folder = store or scratch_path(spark, "validated")
    return validation.quarantine_lines(*landed_files(spark, data_dir), folder).drop(
        "line_text"
    )


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each landed file's header with the expected header."""
    return headers.validate_headers(*landed_files(spark, data_dir))


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landed files that duplicate the content of an earlier file."""
    return redelivery.redelivered_files(*landed_files(spark, data_dir))


def dedupe_redelivered_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pseudonymized request log, deduplicated across deliveries."""
    deduplicated = redelivery.drop_redelivered_requests(request_logs(spark, data_dir))
    return pseudonymize_in_place(deduplicated, REQUEST)


def clean_ecommerce_logs(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Split the e-commerce log into valid and quarantined rows; count both per normalized tier."""
    folder = store or scratch_path(spark, "cleaned")
    return cleaning.clean_accesses(ecommerce_logs(spark, data_dir), folder)


def log_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, distinct values, padding and length for every column of both logs."""
    requests, ecommerce = both_logs(spark, data_dir)
    request_profile = profile.profile_columns(requests, REQUEST)
    return request_profile.union(profile.profile_columns(ecommerce, ECOMMERCE))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the delay between event time and arrival time per log and day."""
    return timeliness.landing_delays(union_events(*both_logs(spark, data_dir)))


def log_coverage_gaps(
    spark: SparkSession, data_dir: str, max_gap: timedelta = timeliness.MAX_EVENT_GAP
) -> DataFrame:
    """Find intervals longer than `max_gap` in which a log has no events."""
    return timeliness.coverage_gaps(union_events(*both_logs(spark, data_dir)), max_gap)
