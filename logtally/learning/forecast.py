"""Hourly volume forecasting per log domain, for capacity planning."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    lit,
    median,
    min_by,
    percentile,
    pmod,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from logtally.domains import DOMAINS
from logtally.functions.times import (
    DAY,
    HOUR,
    add_interval,
    time_bucket_start,
    utc_date,
    utc_hour,
    utc_weekday,
)
from logtally.storage.scratch import materialize

HISTORY_DAYS = 21
HORIZON_DAYS = 7

# Candidate weights for the two adjacent hours when estimating an hour's typical volume.
_SMOOTHING_LEVELS = [0, 1, 2]
_CENTRE_WEIGHT = 2


def forecast_volume(
    events_df: DataFrame,
    start: datetime,
    history_days: int = HISTORY_DAYS,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Return `forecast_rows` and `actual_rows` per log domain and hour, beginning at `start`.

    The forecast is the typical hour-of-day volume multiplied by a day-of-week factor. Both are
    quantile-based, so past outages and traffic spikes do not carry over into the forecast.
    The smoothing level for adjacent hours is selected per domain by backtesting on the last third
    of the history, so no data at or after `start` leaks into the model.

    Only the hourly aggregation scans the logs; all later steps work on one row per hour.
    """
    if start.timestamp() % HOUR.total_seconds():
        raise ValueError("the forecast must start on a full hour of UTC")
    hourly_df = _hourly_counts(
        events_df, start - history_days * DAY, history_days + horizon_days
    )
    hourly_df = hourly_df.withColumns(
        {"hour": utc_hour("hour_start"), "weekday": utc_weekday("hour_start")}
    )
    is_history = col("hour_start") < lit(start)
    history_df = hourly_df.filter(is_history)
    is_validation = col("hour_start") >= lit(start - history_days // 3 * DAY)
    best_smoothing_df = (
        _forecast_per_smoothing(
            history_df.filter(~is_validation), history_df.filter(is_validation)
        )
        .groupBy("log_domain", "smoothing")
        .agg(F.sum(F.abs(col("forecast_rows") - col("actual_rows"))).alias("error"))
        .groupBy("log_domain")
        .agg(min_by("smoothing", struct("error", "smoothing")).alias("best"))
    )
    return (
        _forecast_per_smoothing(history_df, hourly_df.filter(~is_history))
        .join(best_smoothing_df, "log_domain", "left")
        .filter(col("smoothing") == zeroifnull("best"))
        .select("log_domain", "hour_start", "actual_rows", "forecast_rows")
    )


def _forecast_per_smoothing(history_df: DataFrame, horizon_df: DataFrame) -> DataFrame:
    """Compute `forecast_rows` for each hour in `horizon_df` at every `smoothing` level."""
    return (
        horizon_df.join(_hourly_profile(history_df), ["log_domain", "hour"])
        .join(_weekday_factors(history_df), ["log_domain", "weekday"], "left")
        .fillna({"weekday_factor": 1.0})
        .withColumn("forecast_rows", col("typical_rows") * col("weekday_factor"))
    )


def _hourly_counts(events_df: DataFrame, start: datetime, num_days: int) -> DataFrame:
    """Count rows per log domain and hour, filling missing hours with 0."""
    event_ts = col("event_ts")
    counts_df = (
        events_df.filter(
            (event_ts >= lit(start)) & (event_ts < lit(start + num_days * DAY))
        )
        .groupBy("log_domain", time_bucket_start(event_ts, HOUR).alias("hour_start"))
        .agg(count("*").alias("actual_rows"))
    )
    calendar_df = events_df.sparkSession.range(
        0, num_days * 24, numPartitions=1
    ).select(
        explode(lit(list(DOMAINS))).alias("log_domain"),
        add_interval(lit(start), HOUR, col("id")).alias("hour_start"),
    )
    return materialize(
        calendar_df.join(counts_df, ["log_domain", "hour_start"], "left").fillna(0)
    ).rows


def _hourly_profile(history_df: DataFrame) -> DataFrame:
    """Compute each hour's trimean: robust to outliers like a median, smoother on small counts."""
    quartiles = percentile("actual_rows", [0.25, 0.5, 0.75], col("weight"))
    trimean = (quartiles[0] + 2 * quartiles[1] + quartiles[2]) / 4
    hour = pmod(col("hour") + col("offset"), lit(24)).alias("hour")
    weight = when(col("offset") == 0, _CENTRE_WEIGHT).otherwise(col("smoothing"))
    return (
        history_df.withColumn("smoothing", explode(lit(_SMOOTHING_LEVELS)))
        .withColumn("offset", explode(lit([-1, 0, 1])))
        .withColumn("weight", weight)
        .groupBy("log_domain", "smoothing", hour)
        .agg(trimean.alias("typical_rows"))
    )


def _weekday_factors(history_df: DataFrame) -> DataFrame:
    """Compute weekday volume relative to the median day, shrunk toward 1 for short histories."""
    daily_df = history_df.groupBy("log_domain", "weekday", utc_date("hour_start")).agg(
        avg("actual_rows").alias("level")
    )
    median_level = median("level").over(Window.partitionBy("log_domain"))
    num_weeks = count("ratio")
    return (
        daily_df.withColumn("ratio", try_divide("level", median_level))
        .groupBy("log_domain", "weekday")
        .agg(
            ((num_weeks * median("ratio") + 1) / (num_weeks + 1)).alias(
                "weekday_factor"
            )
        )
    )
