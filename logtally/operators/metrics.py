"""Audit metrics for request logs, computed directly or from additive partial aggregates."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    try_divide,
    when,
)

from logtally.functions.numbers import sum_or_zero
from logtally.functions.status import is_error, is_success

PARTIAL_TOTALS = (
    "total_accesses",
    "size_sum",
    "size_count",
    "success_count",
    "error_count",
)
PARTIAL_TOTALS_DDL = (
    "total_accesses BIGINT, size_sum DOUBLE, size_count BIGINT, success_count BIGINT, "
    "error_count BIGINT"
)


def total_accesses() -> Column:
    """Count all rows, including duplicate and malformed ones."""
    return count("*").alias("total_accesses")


def unique_visitors(visitor_col: str) -> Column:
    """Count distinct IP addresses exactly. A null address counts as an access but not a visitor.

    Spark first shuffles by group and visitor, which distributes a skewed group across the cluster.
    """
    return count_distinct(visitor_col).alias("unique_visitors")


def avg_response_size() -> Column:
    """Average the non-null response sizes, returning null if there are none."""
    return avg("response_size_bytes").alias("avg_response_size")


def success_count() -> Column:
    """Count rows with status 200."""
    return count_if(is_success()).alias("success_count")


def error_count() -> Column:
    """Count rows with status 400 or above."""
    return count_if(is_error()).alias("error_count")


def total_bytes() -> Column:
    """Sum the non-null response sizes."""
    return sum_or_zero("response_size_bytes").alias("total_bytes")


def audit_metrics(visitor_col: str) -> list[Column]:
    """Return aggregate expressions for the five request audit metrics."""
    return [
        total_accesses(),
        unique_visitors(visitor_col),
        avg_response_size(),
        success_count(),
        error_count(),
    ]


def partial_totals() -> list[Column]:
    """Return aggregates that are additive across loads, with the mean kept as a sum and count."""
    return [
        total_accesses(),
        sum_or_zero(col("response_size_bytes").cast("double")).alias("size_sum"),
        count("response_size_bytes").alias("size_count"),
        success_count(),
        error_count(),
    ]


def sum_columns(*names: str) -> list[Column]:
    """Sum each of the given columns, preserving its name."""
    return [F.sum(name).alias(name) for name in names]


def finalize_metrics() -> list[Column | str]:
    """Derive the five audit metrics from summed partial aggregates and `unique_visitors`."""
    mean = try_divide("size_sum", "size_count").alias("avg_response_size")
    return ["total_accesses", "unique_visitors", mean, "success_count", "error_count"]


def audit_of_partials(
    partials: DataFrame, keys: list[str], visitor_col: str
) -> DataFrame:
    """Compute the five audit metrics per key from per-visitor partial aggregates."""
    totals = partials.groupBy(*keys).agg(
        *sum_columns(*PARTIAL_TOTALS), unique_visitors(visitor_col)
    )
    return totals.select(*keys, *finalize_metrics())


def aggregate_traffic_by_ip(logs: DataFrame) -> DataFrame:
    """Count accesses and errors per `client_ip`, so expensive per-IP work runs only once."""
    return logs.groupBy("client_ip").agg(total_accesses(), error_count())


def ip_traffic_aggregates() -> list[Column]:
    """Return access, distinct visitor and error aggregates for `aggregate_traffic_by_ip` output."""
    accesses, errors = sum_columns("total_accesses", "error_count")
    return [accesses, count("client_ip").alias("unique_visitors"), errors]


def flag_status(logs: DataFrame) -> DataFrame:
    """Add `is_success` and `is_error` as 0/1 flags. Both are 0 for a null status."""
    return logs.withColumns(
        {
            "is_success": when(is_success(), 1).otherwise(0),
            "is_error": when(is_error(), 1).otherwise(0),
        }
    )


def run_time_or_now(run_time: datetime | None) -> datetime:
    """Return `run_time`, defaulting to the current time. Naive datetimes are treated as UTC."""
    run_time = run_time or datetime.now(UTC)
    return run_time if run_time.tzinfo else run_time.replace(tzinfo=UTC)


def with_processed_at(df: DataFrame, run_time: datetime | None = None) -> DataFrame:
    """Add the run time as a `processed_at` literal, so every output has the same timestamp."""
    return df.withColumn("processed_at", lit(run_time_or_now(run_time)))
