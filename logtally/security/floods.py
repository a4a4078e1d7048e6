"""Detect visitors with excessive request volume, in a sliding window or across the whole log."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, inline, min_by, struct, when

from logtally.domains import REQUEST
from logtally.functions.times import MINUTE, time_bucket_index
from logtally.operators.joins import lookup_join
from logtally.operators.privacy import pseudonymize_in_place
from logtally.operators.rows import find_heavy_hitters, filter_not_null
from logtally.operators.sequences import with_trailing

RATE_LIMIT = 20
MIN_SUPPORT = 0.005
ERROR = 0.001


def request_bursts(
    logs: DataFrame, limit: int = RATE_LIMIT, window: timedelta = MINUTE
) -> DataFrame:
    """Find visitors with more than `limit` requests in any sliding window, and report their peak.

    A request's load is the visitor's request count in the window ending at that request. A window
    overlaps two fixed time buckets of the same width, so only visitors with more than half the
    limit in some bucket can exceed it. A count filters out all other visitors before sorting.
    """
    requests = filter_not_null(logs, "client_ip", "request_ts").select(
        "client_ip", "request_ts"
    )
    candidates = (
        requests.groupBy("client_ip", time_bucket_index("request_ts", window))
        .count()
        .groupBy("client_ip")
        .agg(F.max("count").alias("busiest_slot"))
        .filter(2 * col("busiest_slot") > limit)
    )
    counts_by_timestamp = (
        lookup_join(requests, candidates, ["client_ip"], "semi")
        .groupBy("client_ip", "request_ts")
        .agg(count("*").alias("requests"))
    )
    rolling_counts = with_trailing(
        counts_by_timestamp,
        ["client_ip"],
        "request_ts",
        window,
        "right",
        load=(F.sum, "requests"),
    )
    over_limit = when(col("load") > limit, col("requests"))
    visitor_stats = rolling_counts.groupBy("client_ip").agg(
        F.max("load").alias("peak_load"),
        min_by("request_ts", struct(-col("load"), "request_ts")).alias("peak_at"),
        F.sum(over_limit).alias("requests_over_limit"),
        F.sum("requests").alias("total_requests"),
    )
    return pseudonymize_in_place(
        visitor_stats.filter(col("peak_load") > limit), REQUEST
    )


def heavy_hitters(
    logs: DataFrame, support: float = MIN_SUPPORT, error: float = ERROR
) -> DataFrame:
    """Find visitors whose share of the requests with a non-null IP address is at least `support`.

    To avoid counting every address, a first pass builds a Misra-Gries summary with at most
    1 / (support - error) candidates and no false negatives. A second pass counts only those
    candidates, so the counts are exact and `error` is only the summary's safety margin.
    """
    if not 0 < error < support <= 1:
        raise ValueError("error and support must satisfy 0 < error < support <= 1")
    requests = filter_not_null(logs, "client_ip")
    candidates = find_heavy_hitters(requests, col("client_ip"), support - error)
    candidate_ip = when(col("client_ip").isin(candidates), col("client_ip")).alias(
        "client_ip"
    )
    counts = requests.groupBy(candidate_ip).agg(count("*").alias("approx_requests"))
    with_total = counts.agg(
        collect_list(struct("client_ip", "approx_requests")).alias("candidates"),
        F.sum("approx_requests").alias("total_requests"),
    ).select(inline("candidates"), "total_requests")
    is_heavy_hitter = col("approx_requests") / col("total_requests") >= support
    return pseudonymize_in_place(
        filter_not_null(with_total, "client_ip").filter(is_heavy_hitter), REQUEST
    )
