"""Rolling active visitor counts and cohort retention.

Both jobs first deduplicate to one row per visitor and day or week, keeping window partitions small.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    sequence,
    when,
)

from logtally.functions.numbers import floor_div, sum_or_zero
from logtally.functions.times import utc_date, utc_week_start
from logtally.operators.rows import filter_not_null

TRAILING_DAYS = (1, 7, 28)


def _active_periods(logs: DataFrame, period: Column) -> DataFrame:
    return (
        filter_not_null(logs, "client_ip", "request_ts")
        .select("client_ip", period)
        .distinct()
    )


def weekly_retention(logs: DataFrame) -> DataFrame:
    """Compute weekly retention, grouping visitors into cohorts by the week they were first seen."""
    active_weeks = _active_periods(logs, utc_week_start("request_ts").alias("week"))
    weeks_later = floor_div(datediff("week", "cohort_week"), 7).cast("int")
    cohorts = (
        active_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("client_ip"))
        )
        .groupBy("cohort_week", weeks_later.alias("weeks_later"))
        .agg(count("*").alias("active_visitors"))
    )
    # Every visitor is active in their first week, so the maximum count is the cohort size.
    cohort_size = F.max("active_visitors").over(Window.partitionBy("cohort_week"))
    with_size = cohorts.select(
        "cohort_week",
        "weeks_later",
        cohort_size.alias("cohort_size"),
        "active_visitors",
    )
    return with_size.withColumn(
        "retention", col("active_visitors") / col("cohort_size")
    )


def rolling_visitors(
    logs: DataFrame, window_days: Sequence[int] = TRAILING_DAYS
) -> DataFrame:
    """Count new visitors and exact distinct visitors per trailing window for each day with traffic.

    A visitor is counted once per window, through their last active day in it. Each active day thus
    contributes to the following days until the visitor's next one, so a histogram of the gaps
    between active days is sufficient. Only that small histogram is exploded, not the visitor rows.
    """
    max_days = max(window_days)
    visitor_window = Window.partitionBy("client_ip").orderBy("day")
    gap_days = least(datediff(lead("day").over(visitor_window), "day"), lit(max_days))
    gap_histogram = (
        _active_periods(logs, utc_date("request_ts").alias("day"))
        .withColumns(
            {"until_next": gap_days, "is_new": lag("day").over(visitor_window).isNull()}
        )
        .groupBy("day", "until_next", "is_new")
        .agg(count("*").alias("visitors"))
    )
    days_since_active = col("age")

    def count_visitors(condition: Column) -> Column:
        return sum_or_zero(when(condition, col("visitors")))

    return (
        gap_histogram.withColumn(
            "age", explode(sequence(lit(0), col("until_next") - 1))
        )
        .groupBy(date_add("day", days_since_active).alias("log_date"))
        .agg(
            bool_or(days_since_active == 0).alias("has_traffic"),
            count_visitors((days_since_active == 0) & col("is_new")).alias(
                "new_visitors"
            ),
            *[
                count_visitors(days_since_active < n).alias(f"visitors_{n}d")
                for n in window_days
            ],
        )
        .filter("has_traffic")
        .drop("has_traffic")
    )
