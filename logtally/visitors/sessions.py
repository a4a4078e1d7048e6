"""Sessionization of visitor requests by inactivity gap."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, struct

from logtally.domains import REQUEST
from logtally.functions.times import MINUTE, time_bucket_index
from logtally.operators import metrics
from logtally.operators.privacy import pseudonymize_in_place
from logtally.operators.rows import filter_not_null
from logtally.operators.sequences import with_chain_start
from logtally.storage.scratch import Materialized, materialize

SESSION_GAP = 30 * MINUTE

_FEWEST_ROWS_PER_TASK = 50_000
_BUSY_SHARE_OF_TASK = 0.1
_FEWEST_BUSY_REQUESTS = 1000


def visitor_sessions(logs: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return one row per session. A session ends after inactivity longer than `gap`.

    The log is scanned once. Most visitors' requests are then shuffled once and sessionized in time
    order. Only hot keys, which would cause skew, use the costlier path that spreads them over tasks.
    """
    columns = ["client_ip", "request_ts", "uri", "status_code"]
    valid_requests = filter_not_null(logs, "client_ip", "request_ts").select(*columns)
    # Sorting enables data skipping when reading the hot keys, and improves shuffle compression.
    requests = materialize(valid_requests.sortWithinPartitions("client_ip"))
    shuffle_partitions = int(logs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_keys = _find_hot_visitors(requests, shuffle_partitions)
    is_hot_key = col("client_ip").isin(hot_keys)

    # AQE sizes partitions by compressed bytes, which would give a task too many rows to sort.
    num_partitions = min(
        requests.count // _FEWEST_ROWS_PER_TASK + 1, shuffle_partitions
    )
    non_skewed_requests = requests.rows.filter(~is_hot_key).repartition(
        num_partitions, "client_ip"
    )
    sessions = _sessionize_by_sorting(non_skewed_requests, gap)
    if hot_keys:
        sessions = sessions.unionByName(
            _sessionize_by_time_buckets(requests.rows.filter(is_hot_key), gap)
        )
    return pseudonymize_in_place(sessions, REQUEST)


def _find_hot_visitors(requests: Materialized, num_partitions: int) -> list[str]:
    """Return the IP addresses whose request count exceeds the hot key threshold.

    The threshold is at least a tenth of the average partition's row count, so fewer than
    `10 * num_partitions` addresses are collected.
    """
    threshold = max(
        _BUSY_SHARE_OF_TASK * requests.count / num_partitions, _FEWEST_BUSY_REQUESTS
    )
    hot_keys = (
        requests.rows.groupBy("client_ip").count().filter(col("count") > threshold)
    )
    return [row.client_ip for row in hot_keys.collect()]


def _sessionize_by_sorting(requests: DataFrame, gap: timedelta) -> DataFrame:
    """Sessionize requests in time order, with no extra shuffle if partitioned by `client_ip`."""
    ts_col = "request_ts"
    visit = struct("request_ts", "uri")
    sessionized = with_chain_start(
        requests, "session_start", ["client_ip"], ts_col, ts_col, gap
    )
    return sessionized.groupBy("client_ip", "session_start").agg(
        F.max(ts_col).alias("session_end"),
        count("*").alias("requests"),
        count_distinct("uri").alias("distinct_uris"),
        metrics.error_count(),
        F.min(visit)["uri"].alias("entry_uri"),
        F.max(visit)["uri"].alias("exit_uri"),
    )


def _sessionize_by_time_buckets(requests: DataFrame, gap: timedelta) -> DataFrame:
    """Sessionize hot keys without skew, with the same result as `_sessionize_by_sorting`.

    A visitor's requests in one time bucket of width `gap` always share a session, so they are
    pre-aggregated per visitor, bucket and URI. Sessions are derived from each bucket's first and
    last timestamps and keyed by their first bucket. Raw requests are never sorted per visitor, so
    even a gateway with a single session lasting weeks is distributed across tasks.
    """
    bucket_keys = ["client_ip", "slot"]
    bucket_uris = materialize(
        requests.groupBy(
            "client_ip", time_bucket_index("request_ts", gap).alias("slot"), "uri"
        ).agg(
            F.min("request_ts").alias("first_ts"),
            F.max("request_ts").alias("last_ts"),
            count("*").alias("requests"),
            metrics.error_count(),
        )
    ).rows
    ts_bounds = [F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")]
    buckets = with_chain_start(
        bucket_uris.groupBy(*bucket_keys).agg(*ts_bounds),
        "session_start",
        ["client_ip"],
        "first_ts",
        "last_ts",
        gap,
    )
    continuation_buckets = buckets.filter(
        col("session_start") < col("first_ts")
    ).select(*bucket_keys, time_bucket_index("session_start", gap).alias("first_slot"))
    session_uris = (
        bucket_uris.join(continuation_buckets, bucket_keys, "left")
        .groupBy("client_ip", coalesce("first_slot", "slot").alias("session"), "uri")
        .agg(*ts_bounds, *metrics.sum_columns("requests", "error_count"))
    )
    sessions = session_uris.groupBy("client_ip", "session").agg(
        F.min("first_ts").alias("session_start"),
        F.max("last_ts").alias("session_end"),
        F.sum("requests").alias("requests"),
        count("uri").alias("distinct_uris"),
        F.sum("error_count").alias("error_count"),
        F.min(struct("first_ts", "uri"))["uri"].alias("entry_uri"),
        F.max(struct("last_ts", "uri"))["uri"].alias("exit_uri"),
    )
    return sessions.drop("session")
