"""Unsupervised anomaly detection that ranks visitor-days for security review.

The model is one histogram per measure. A visitor-day's surprisal for a measure is -log10 of the
fraction of visitor-days at or above its value, and its score is the sum over all measures (based on
Li et al., "ECOD", 2022). Only the upper tail counts, and scores can be broken down by measure.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    create_map,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    struct,
    when,
)

from logtally.domains import REQUEST
from logtally.functions.times import MINUTE, time_bucket_index, utc_date, utc_hour
from logtally.functions.uris import extract_uri_path
from logtally.learning.behaviour import behaviour_counts, named
from logtally.operators.joins import lookup_join
from logtally.operators.metrics import sum_columns
from logtally.operators.privacy import pseudonymize_in_place
from logtally.operators.rows import filter_not_null

MEASURES = (
    "requests",
    "requests_per_minute",
    "pages",
    "active_hours",
    "errors",
    "missing",
    "refused",
    "rare_methods",
)

_BINS_PER_DOUBLING = 4
_LAST_BIN = 40 * _BINS_PER_DOUBLING
_BUCKETS_PER_SCORE_POINT = 1000


def aggregate_visitor_days(logs_df: DataFrame) -> DataFrame:
    """Compute exact measures per pseudonymized visitor and UTC date.

    Requests are pre-aggregated by hour, with a bitmask of active minutes, and separately by page.
    Both reduce skew from high-volume visitors. There are nearly as many (visitor, date, page) rows
    as requests, so those rows contain only the key columns.
    """
    count_exprs = behaviour_counts()
    day_keys = ["client_ip", "log_date"]
    minute = pmod(time_bucket_index("request_ts", MINUTE), lit(60)).cast("int")
    minute_bit = call_function("shiftleft", lit(1).cast("long"), minute)
    valid_df = filter_not_null(logs_df, "client_ip", "request_ts")
    dated_df = valid_df.withColumn("log_date", utc_date("request_ts"))
    hourly_df = dated_df.groupBy(*day_keys, utc_hour("request_ts").alias("hour")).agg(
        *named(count_exprs), bit_count(bit_or(minute_bit)).alias("active_minutes")
    )
    pages_df = dated_df.select(
        *day_keys, extract_uri_path("uri").alias("page")
    ).distinct()
    daily_df = (
        hourly_df.unionByName(pages_df, allowMissingColumns=True)
        .groupBy(*day_keys)
        .agg(
            *sum_columns(*count_exprs, "active_minutes"),
            F.count("page").alias("pages"),
            F.count("hour").alias("active_hours"),
        )
        .withColumn("requests_per_minute", col("requests") / col("active_minutes"))
    )
    return pseudonymize_in_place(
        daily_df.select("client_ip", "log_date", *MEASURES), REQUEST
    )


def fit_baseline_histograms(daily_df: DataFrame) -> DataFrame:
    """Fit a fixed-size model by counting the `days` in each `bin` of each `measure`."""
    bins = create_map(
        *[expr for name in MEASURES for expr in (lit(name), _bin_index(name))]
    )
    binned_df = daily_df.select(explode(bins).alias("measure", "bin"))
    return binned_df.groupBy("measure", "bin").agg(F.count("*").alias("days"))


def score_visitor_days(daily_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Add `anomaly_score` and `main_reason`, the measure that contributes most to the score."""
    histograms = {name: [0] * (_LAST_BIN + 1) for name in MEASURES}
    for measure, bin_index, count in model_df.select(
        "measure", "bin", "days"
    ).collect():
        histograms[measure][bin_index] = count
    surprisals = {
        name: _surprisal_by_bin(histograms[name])[_bin_index(name)] for name in MEASURES
    }
    score = sum(surprisals.values())
    top_contributor = greatest(
        *[
            struct(surprisal.alias("by"), lit(name).alias("name"))
            for name, surprisal in surprisals.items()
        ]
    )
    return daily_df.withColumns(
        {
            "anomaly_score": score,
            "main_reason": when(score > 0, top_contributor["name"]),
        }
    )


def rank_visitor_days(scored_df: DataFrame) -> DataFrame:
    """Add `anomaly_rank`, where 1 is the most anomalous visitor-day and ties share a rank.

    Distinct scores are ranked in parallel within narrow score buckets. Only the per-bucket totals
    need a global sort, and the number of buckets is bounded by the maximum possible score.
    """

    def count_preceding_days(window: WindowSpec) -> Column:
        return F.sum("count").over(window) - col("count")

    score_bucket = floor(col("anomaly_score") * _BUCKETS_PER_SCORE_POINT).alias("range")
    score_counts_df = (
        scored_df.groupBy("anomaly_score").count().select("*", score_bucket)
    )
    buckets_df = score_counts_df.groupBy("range").agg(*sum_columns("count"))
    offsets_df = buckets_df.select(
        "range", count_preceding_days(Window.orderBy(desc("range"))).alias("offset")
    )
    offset_in_bucket = count_preceding_days(
        Window.partitionBy("range").orderBy(desc("anomaly_score"))
    )
    ranks_df = score_counts_df.join(offsets_df, "range").select(
        "anomaly_score", (col("offset") + offset_in_bucket + 1).alias("anomaly_rank")
    )
    return lookup_join(scored_df, ranks_df, ["anomaly_score"]).select(
        "client_ip_hash",
        "log_date",
        "anomaly_rank",
        "anomaly_score",
        "main_reason",
        *MEASURES,
    )


def _bin_index(measure: str) -> Column:
    index = floor(_BINS_PER_DOUBLING * log2(1 + col(measure)))
    return least(index, lit(_LAST_BIN)).cast("int")


def _surprisal_by_bin(histogram: list[int]) -> Column:
    """Compute each bin's surprisal. A pseudocount in the top bin keeps it finite for empty bins."""
    tail_counts = np.cumsum(histogram[::-1])[::-1] + 1
    return lit(np.log10(tail_counts[0] / tail_counts))
