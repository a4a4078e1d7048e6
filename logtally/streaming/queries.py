"""Entry points that backfill the streaming jobs from archived logs in a data directory."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from logtally.sources.tables import both_logs, ecommerce_logs, request_logs
from logtally.storage.files import Folder
from logtally.storage.scratch import scratch_path
from logtally.streaming.counters import ErrorRateStream
from logtally.streaming.distinct_requests import DistinctRequestsStream
from logtally.streaming.error_streaks import MIN_ERRORS, ErrorStreaksStream
from logtally.streaming.errors_before_purchase import (
    LOOK_BACK,
    ErrorsBeforePurchaseStream,
)
from logtally.streaming.late_rows import ALLOWED_LATENESS, LateRowRouter
from logtally.streaming.replay import DEFAULT_NUM_BATCHES, replay
from logtally.streaming.request_audit import RequestAuditStream
from logtally.streaming.shop_visits import VISIT_GAP, ShopVisitsStream

_LOG_BYTES_PER_STATE_PARTITION = 256 * 2**20


def stream_request_audit(
    spark: SparkSession,
    data_dir: str,
    batches: int = DEFAULT_NUM_BATCHES,
    store: str | None = None,
) -> DataFrame:
    """Compute the per-URI request audit as running totals over a stream."""
    _, log_bytes = Folder(spark, data_dir).usage("request_logs.parquet")
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        log_bytes // _LOG_BYTES_PER_STATE_PARTITION,
    )
    job = RequestAuditStream(
        spark, store or scratch_path(spark, "audit"), num_partitions
    )
    return replay(job, request_logs(spark, data_dir), batches=batches)


def stream_error_rate_windows(
    spark: SparkSession,
    data_dir: str,
    batches: int = DEFAULT_NUM_BATCHES,
    store: str | None = None,
) -> DataFrame:
    """Aggregate traffic, errors and bytes over sliding 15-minute windows."""
    job = ErrorRateStream(spark, store or scratch_path(spark, "error-rate"))
    columns = ["request_ts", "status_code", "response_size_bytes", "landed_at"]
    return replay(job, request_logs(spark, data_dir).select(*columns), batches=batches)


def stream_dedupe_requests(
    spark: SparkSession,
    data_dir: str,
    batches: int = DEFAULT_NUM_BATCHES,
    store: str | None = None,
) -> DataFrame:
    """Deduplicate and pseudonymize the request stream."""
    job = DistinctRequestsStream(spark, store or scratch_path(spark, "distinct"))
    return replay(job, request_logs(spark, data_dir), batches=batches)


def stream_late_row_routing(
    spark: SparkSession,
    data_dir: str,
    allowed_delay: timedelta = ALLOWED_LATENESS,
    batches: int = DEFAULT_NUM_BATCHES,
    store: str | None = None,
) -> DataFrame:
    """Count on-time and late requests per hour, routing late rows to a side output."""
    job = LateRowRouter(spark, store or scratch_path(spark, "late-rows"), allowed_delay)
    return replay(job, request_logs(spark, data_dir), batches=batches)


def stream_shop_visits(
    spark: SparkSession,
    data_dir: str,
    gap: timedelta = VISIT_GAP,
    batches: int = DEFAULT_NUM_BATCHES,
    store: str | None = None,
) -> DataFrame:
    """Sessionize the shop stream into visits per visitor."""
    job = ShopVisitsStream(spark, store or scratch_path(spark, "visits"), gap)
    shop_logs = ecommerce_logs(spark, data_dir).select(
        "accessed_date", "ip", "sales", "landed_at"
    )
    return replay(job, shop_logs, batches=batches)


def stream_errors_before_purchase(
    spark: SparkSession,
    data_dir: str,
    look_back: timedelta = LOOK_BACK,
    batches: int = DEFAULT_NUM_BATCHES,
    store: str | None = None,
) -> DataFrame:
    """Find purchases made shortly after the visitor received an error, using both log streams."""
    job = ErrorsBeforePurchaseStream(
        spark, store or scratch_path(spark, "purchases"), look_back
    )
    requests, shop_logs = both_logs(spark, data_dir)
    return replay(
        job,
        requests.select("request_ts", "client_ip", "status_code", "landed_at"),
        shop_logs.select("accessed_date", "ip", "sales", "landed_at"),
        batches=batches,
    )


def stream_error_streaks(
    spark: SparkSession,
    data_dir: str,
    min_errors: int = MIN_ERRORS,
    batches: int = DEFAULT_NUM_BATCHES,
    store: str | None = None,
) -> DataFrame:
    """Detect streaks of consecutive errors per URI in the request stream."""
    job = ErrorStreaksStream(spark, store or scratch_path(spark, "streaks"), min_errors)
    requests = request_logs(spark, data_dir).select(
        "request_ts", "uri", "status_code", "landed_at"
    )
    return replay(job, requests, batches=batches)
