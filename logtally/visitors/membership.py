"""Membership tier history, and request audit metrics by tier."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    struct,
    timestamp_micros,
    when,
)

from logtally.functions.hashing import sha256_hex
from logtally.functions.times import HOUR, time_bucket_index, time_bucket_start
from logtally.operators import metrics
from logtally.operators.rows import filter_not_null
from logtally.operators.sequences import (
    merge_boundary_runs,
    find_runs_within_slices,
    with_max_before,
)


def _tier_observations(ecommerce: DataFrame) -> DataFrame:
    """Return one tier per IP address and timestamp, taking the maximum value on conflict."""
    return (
        filter_not_null(ecommerce, "ip", "accessed_date", "membership")
        .groupBy("ip", col("accessed_date").alias("at"))
        .agg(F.max("membership").alias("state"), count("*").alias("weight"))
    )


def membership_periods(ecommerce: DataFrame) -> DataFrame:
    """Build each visitor's tier history (SCD Type 2). The current period has a null `valid_to`."""
    observations = _tier_observations(ecommerce).withColumn(
        "hour", time_bucket_index("at", HOUR)
    )
    return merge_boundary_runs(
        find_runs_within_slices(observations, ["ip"], "hour"), ["ip"]
    ).select(
        sha256_hex("ip").alias("ip_hash"),
        col("first_at").alias("valid_from"),
        col("next_at").alias("valid_to"),
        col("state").alias("membership"),
        col("weight").alias("accesses"),
    )


def request_audit_by_tier(requests: DataFrame, ecommerce: DataFrame) -> DataFrame:
    """Compute request audit metrics by the visitor's last known tier at request time.

    The as-of join has no lookback limit. It unions both logs and forward-fills the tier, so each
    request matches at most one e-commerce row. Requests without a known tier form the null group.
    """
    # Requests with a null IP or timestamp get a sentinel timestamp that sorts before every tier
    # observation, so they match none.
    request_ts = when(col("client_ip").isNotNull(), col("request_ts"))
    requests = requests.withColumn(
        "at", coalesce(request_ts, timestamp_micros(lit(-(2**62))))
    )
    request_totals = requests.groupBy("client_ip", "at").agg(*metrics.partial_totals())
    active_hours = requests.select(
        "client_ip", time_bucket_start("at", HOUR).alias("at")
    ).distinct()
    observations = _tier_observations(ecommerce).select(
        col("ip").alias("client_ip"), "at", struct("at", "state").alias("sighting")
    )
    timeline = with_max_before(
        request_totals.unionByName(observations, allowMissingColumns=True),
        name="last_sighting",
        value=col("sighting"),
        keys=["client_ip"],
        at="at",
        ties=[col("total_accesses").asc_nulls_first()],
        slice_width=HOUR,
        outline=active_hours.unionByName(observations, allowMissingColumns=True),
    )
    tier = col("last_sighting.state")
    with_tier = filter_not_null(timeline, "total_accesses").withColumn(
        "membership", tier
    )
    return metrics.audit_of_partials(with_tier, ["membership"], "client_ip")
