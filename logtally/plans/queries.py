"""Queries that run the audits and their individual steps on a data folder's archived logs."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from logtally.domains import ECOMMERCE, REQUEST, LogDomain
from logtally.functions.times import epoch_day_to_timestamp, utc_week_start
from logtally.operators import metrics, privacy
from logtally.plans import audits, history
from logtally.plans.daily_metrics import DailyUriMetrics
from logtally.plans.metrics_store import MetricsStore, diff_uri_metrics
from logtally.plans.running_totals import RunningUriTotals
from logtally.sources.increments import iter_increments
from logtally.sources.tables import ecommerce_logs, read_table, request_logs
from logtally.storage.parquet import write_parquet
from logtally.storage.scratch import scratch_path
from logtally.storage.versioned import LoadId, distinct_days

# Archive audits default to a fixed run time so that their results are comparable.
RUN_TIME = datetime(2025, 4, 10, tzinfo=UTC)
SECOND_LOAD_START = datetime(2025, 3, 24, tzinfo=UTC)


def request_audit(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Compute accesses, distinct visitors, mean response size, successes and errors per URI."""
    return audits.request_audit(request_logs(spark, data_dir), run_time)


def ecommerce_audit(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Audit e-commerce accesses per membership tier."""
    return audits.ecommerce_audit(ecommerce_logs(spark, data_dir), run_time)


def classify_status_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit's classification of each status code, per HTTP method."""
    return audits.status_outcomes(request_logs(spark, data_dir))


def pseudonymize_request_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request logs with each IP address replaced by its hash."""
    return privacy.pseudonymize(
        request_logs(spark, data_dir).to(REQUEST.schema), REQUEST
    )


def pseudonymize_ecommerce_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the e-commerce logs with IPs hashed and language and payment method dropped."""
    return privacy.pseudonymize(
        ecommerce_logs(spark, data_dir).to(ECOMMERCE.schema), ECOMMERCE
    )


def pseudonymize_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each IP in the request log to its hash, for users authorized to resolve pseudonyms."""
    addresses = request_logs(spark, data_dir).select(REQUEST.address).distinct()
    return privacy.pseudonymize_ip(addresses, REQUEST.address, REQUEST.address_hash)


def drop_sensitive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop IP, language and payment method from the e-commerce logs without adding a pseudonym."""
    return privacy.drop_sensitive_columns(
        ecommerce_logs(spark, data_dir), ECOMMERCE.sensitive
    )


def flag_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each request as a success, an error or neither."""
    logs = request_logs(spark, data_dir)
    return metrics.flag_status(
        logs.select("request_ts", "method", "uri", "status_code")
    )


def add_processed_at(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Count accesses per URI and add the run time to every row as `processed_at`."""
    return metrics.with_processed_at(accesses_by_uri(spark, data_dir), run_time)


def accesses_by_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count e-commerce accesses per membership tier."""
    return (
        ecommerce_logs(spark, data_dir)
        .groupBy("membership")
        .agg(metrics.total_accesses())
    )


def accesses_by_uri(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per URI."""
    return _aggregate_by_uri(spark, data_dir, metrics.total_accesses())


def unique_visitors_by_uri(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distinct visitor count per URI."""
    return _aggregate_by_uri(
        spark, data_dir, metrics.unique_visitors(REQUEST.address_hash)
    )


def avg_response_size_by_uri(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean response size per URI."""
    return _aggregate_by_uri(spark, data_dir, metrics.avg_response_size())


def success_count_by_uri(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests with status 200 per URI."""
    return _aggregate_by_uri(spark, data_dir, metrics.success_count())


def error_count_by_uri(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests with status 400 or higher per URI."""
    return _aggregate_by_uri(spark, data_dir, metrics.error_count())


def upsert_uri_metrics(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    store: str | None = None,
) -> DataFrame:
    """Upsert the archive audit into a copy of the stored URI metrics and return the result."""
    target = _copy_metrics_store(
        read_table(spark, data_dir, "stored_uri_metrics"), REQUEST, store
    )
    target.upsert(request_audit(spark, data_dir, run_time))
    return target.table.read()


def upsert_membership_metrics(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    store: str | None = None,
) -> DataFrame:
    """Upsert the archive audit into a copy of the stored tier metrics and return the result."""
    target = _copy_metrics_store(
        read_table(spark, data_dir, "stored_membership_metrics"), ECOMMERCE, store
    )
    target.upsert(ecommerce_audit(spark, data_dir, run_time))
    return target.table.read()


def upsert_uri_changes(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    store: str | None = None,
) -> DataFrame:
    """Upsert the archive audit into a copy of the stored metrics and return the action per key."""
    target = _copy_metrics_store(
        read_table(spark, data_dir, "stored_uri_metrics"), REQUEST, store
    )
    stored = target.table.read()
    batch = target.upsert(request_audit(spark, data_dir, run_time))
    return diff_uri_metrics(stored, batch.metrics)


def daily_uri_metrics(
    spark: SparkSession,
    data_dir: str,
    second_load_from: datetime = SECOND_LOAD_START,
    store: str | None = None,
) -> DataFrame:
    """Store audit metrics per day and URI in two loads, the second recomputing affected days."""
    daily = DailyUriMetrics(spark, store or scratch_path(spark, "daily"))
    in_first_load = col("landed_at") < lit(second_load_from)
    for increment in iter_increments(request_logs(spark, data_dir), store):
        daily.load(increment.rows.filter(in_first_load), increment.load(1))
        daily.load(increment.rows.filter(~in_first_load), increment.load(2))
    return daily.metrics.read()


def cumulative_uri_metrics(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Load running totals per URI one week at a time. A later run completes a partial week."""
    totals = RunningUriTotals(spark, store or scratch_path(spark, "running"))
    landed_at = col("landed_at")
    for increment in iter_increments(request_logs(spark, data_dir), store):
        week_starts = distinct_days(increment.rows, utc_week_start(landed_at)) - {None}
        for part, week_start in enumerate(sorted(week_starts)):
            in_week = (landed_at >= epoch_day_to_timestamp(week_start)) & (
                landed_at < epoch_day_to_timestamp(week_start + 7)
            )
            totals.load(
                increment.rows.filter(in_week),
                increment.load(part),
                not_before=week_start,
            )
    return totals.read()


def uri_metrics_history(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Write a history table of every URI metrics version that daily runs would have produced."""
    versions = history.uri_metrics_history(request_logs(spark, data_dir))
    return write_parquet(versions, store or scratch_path(spark, "history"))


def _aggregate_by_uri(spark: SparkSession, data_dir: str, measure: Column) -> DataFrame:
    return (
        privacy.pseudonymize(request_logs(spark, data_dir), REQUEST)
        .groupBy("uri")
        .agg(measure)
    )


def _copy_metrics_store(
    stored: DataFrame, domain: LogDomain, folder: str | None
) -> MetricsStore:
    spark = stored.sparkSession
    target = MetricsStore.in_folder(
        spark, domain, folder or scratch_path(spark, "metrics")
    )
    target.table.replace(stored, LoadId("copy"))
    return target
