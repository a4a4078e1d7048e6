"""Measure arrival delays and detect coverage gaps. Both jobs take the output of `union_events`."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lag

from logtally.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    to_micros,
    micros_between,
    time_bucket_index,
    utc_date,
)
from logtally.operators.rows import filter_not_null

MAX_EVENT_GAP = 30 * MINUTE


def landing_delays(events: DataFrame) -> DataFrame:
    """Count early and late arrivals per log and day, to help choose how long a run should wait."""
    delay = micros_between("event_ts", "landed_at")
    return events.groupBy("log_domain", utc_date("event_ts").alias("log_date")).agg(
        count("*").alias("row_count"),
        count_if(delay < 0).alias("early_rows"),
        count_if(delay > to_micros(2 * HOUR)).alias("over_two_hours"),
        count_if(delay > to_micros(DAY)).alias("over_one_day"),
        (F.max(delay) / to_micros(SECOND)).alias("max_delay_secs"),
    )


def coverage_gaps(events: DataFrame, max_gap: timedelta = MAX_EVENT_GAP) -> DataFrame:
    """Find consecutive event timestamps in each log that are more than `max_gap` apart.

    No such gap fits inside a time bucket of that width, so only each bucket's first and last
    timestamps are sorted: a few thousand rows per month, regardless of log size.
    """
    buckets = (
        filter_not_null(events, "event_ts")
        .groupBy("log_domain", time_bucket_index("event_ts", max_gap).alias("slot"))
        .agg(F.min("event_ts").alias("gap_end"), F.max("event_ts").alias("last_ts"))
    )
    gap_start = lag("last_ts").over(Window.partitionBy("log_domain").orderBy("slot"))
    gap_micros = micros_between("gap_start", "gap_end")
    return (
        buckets.select("log_domain", gap_start.alias("gap_start"), "gap_end")
        .filter(gap_micros > to_micros(max_gap))
        .withColumn("gap_secs", gap_micros / to_micros(SECOND))
    )
