"""Top URIs by error count, and error rate spike detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    row_number,
    session_window,
    when,
)

from logtally.functions.status import is_error
from logtally.functions.times import DAY, HOUR, time_bucket_start, utc_date
from logtally.operators import metrics
from logtally.operators.rows import filter_not_null
from logtally.operators.sequences import with_trailing

TOP_URIS = 10
MIN_ERRORS = 5
SPIKE_FACTOR = 3


def top_error_uris(logs: DataFrame, top_n: int = TOP_URIS) -> DataFrame:
    """Return each day's top URIs by error count, with their share of that day's errors.

    Spark keeps only each task's `top_n` rows per day before the shuffle, which avoids sorting a
    full day of data.
    """
    dated = filter_not_null(logs, "request_ts", "uri").withColumn(
        "log_date", utc_date("request_ts")
    )
    per_uri = dated.groupBy("log_date", "uri").agg(
        metrics.total_accesses(),
        metrics.error_count(),
        count_distinct(when(is_error(), col("client_ip"))).alias("affected_visitors"),
    )
    rank_window = Window.partitionBy("log_date").orderBy(desc("error_count"), "uri")
    top_uris = (
        per_uri.filter(col("error_count") > 0)
        .withColumn("error_rank", row_number().over(rank_window))
        .filter(col("error_rank") <= top_n)
    )
    per_day = (
        dated.filter(is_error()).groupBy("log_date").agg(count("*").alias("day_errors"))
    )
    return top_uris.join(per_day, "log_date").select(
        "log_date",
        "error_rank",
        *per_uri.drop("log_date").columns,
        (col("error_count") / col("day_errors")).alias("error_share"),
    )


def error_incidents(
    logs: DataFrame, min_errors: int = MIN_ERRORS, factor: int = SPIKE_FACTOR
) -> DataFrame:
    """Detect hourly error rate spikes and merge consecutive ones into incidents.

    An hour is a spike if it has at least `min_errors` errors and its error rate is at least
    `factor` times that of the preceding 24 hours. That baseline must contain at least one request.
    """
    hourly_counts = (
        filter_not_null(logs, "request_ts")
        .groupBy(time_bucket_start("request_ts", HOUR).alias("hour"))
        .agg(metrics.total_accesses(), metrics.error_count())
    )
    with_baseline = with_trailing(
        hourly_counts,
        keys=[],
        at="hour",
        width=DAY,
        closed="left",
        usual_accesses=(F.sum, "total_accesses"),
        usual_errors=(F.sum, "error_count"),
    )
    # Cross-multiply to compare the rates exactly. Use decimals, as the products can overflow a long.
    errors, accesses, baseline_errors, baseline_accesses = (
        col(name).cast("decimal(18, 0)")
        for name in ("error_count", "total_accesses", "usual_errors", "usual_accesses")
    )
    is_spike = (
        (errors >= min_errors)
        & (baseline_accesses > 0)
        & (errors * baseline_accesses >= baseline_errors * accesses * factor)
    )
    error_rate = col("error_count") / col("total_accesses")
    incidents = (
        with_baseline.filter(is_spike)
        .groupBy(session_window("hour", "1 hour").alias("incident"))
        .agg(
            *metrics.sum_columns("total_accesses", "error_count"),
            F.max(error_rate).alias("peak_error_rate"),
        )
    )
    return incidents.select(
        col("incident.start").alias("incident_start"),
        col("incident.end").alias("incident_end"),
        "total_accesses",
        "error_count",
        "peak_error_rate",
    )
