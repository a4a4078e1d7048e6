"""Approximate distinct visitor counts using mergeable, bounded-size HyperLogLog (HLL) sketches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    create_map,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    trunc,
    when,
    xxhash64,
)

from logtally.functions.times import utc_date
from logtally.operators import metrics
from logtally.operators.rows import filter_not_null
from logtally.storage.versioned import LoadId, VersionedTable

# 2^14 registers give a standard error of 0.8% in at most 16 KB. Small sets use far less space.
_LOG2_REGISTERS = 14
_SKETCHES_DDL = "log_domain STRING, log_date DATE, accesses BIGINT, visitors BINARY"


def visitor_sketch(ip_column: str) -> Column:
    """Aggregate non-null IP addresses into an HLL sketch.

    Values are hashed first because `hll_sketch_agg` ignores empty strings.
    """
    hashed = when(col(ip_column).isNotNull(), xxhash64(ip_column))
    return hll_sketch_agg(hashed, _LOG2_REGISTERS)


def approx_request_audit(logs: DataFrame) -> DataFrame:
    """Compute request audit metrics with approximate visitor counts, in a single shuffle by URI."""
    estimate = least(
        hll_sketch_estimate(visitor_sketch("client_ip")), count("client_ip")
    )
    return logs.groupBy("uri").agg(
        metrics.total_accesses(),
        estimate.alias("approx_visitors"),
        metrics.avg_response_size(),
        metrics.success_count(),
        metrics.error_count(),
    )


class VisitorSketches:
    """Stores one visitor sketch per log and day, so that rollups need not rescan the logs."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, _SKETCHES_DDL)

    def load(self, events: DataFrame, load: LoadId) -> None:
        """Merge rows from `union_events` into the stored daily sketches."""
        new_sketches = (
            filter_not_null(events, "event_ts", "address")
            .groupBy("log_domain", utc_date("event_ts").alias("log_date"))
            .agg(
                count("*").alias("accesses"),
                visitor_sketch("address").alias("visitors"),
            )
        )
        by_day = new_sketches.unionByName(self.table.read()).groupBy(
            "log_domain", "log_date"
        )
        merged = by_day.agg(
            *metrics.sum_columns("accesses"),
            hll_union_agg("visitors").alias("visitors")
        )
        self.table.replace(merged, load)

    def rollup(self) -> DataFrame:
        """Roll up accesses and estimated visitors by day, week and overall, per log and 'both'."""
        day = col("log_date")
        periods = create_map(
            *(lit("day"), day),
            *(lit("week"), trunc(day, "week")),
            lit("all"),
            lit(None)
        )
        estimate = least(
            hll_sketch_estimate(hll_union_agg("visitors")), F.sum("accesses")
        )
        return (
            self.table.read()
            .withColumn("log_domain", explode(array("log_domain", lit("both"))))
            .select("*", explode(periods).alias("grain", "period_start"))
            .groupBy("log_domain", "grain", "period_start")
            .agg(*metrics.sum_columns("accesses"), estimate.alias("approx_visitors"))
        )
