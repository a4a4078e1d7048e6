"""Audit query plans that aggregate log rows into per-key metrics."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unhex

from logtally.domains import ECOMMERCE, REQUEST
from logtally.operators import metrics
from logtally.operators.privacy import pseudonymize


def request_audit(logs: DataFrame, at: datetime | None = None) -> DataFrame:
    """Compute accesses, distinct visitors, mean response size, successes and errors per URI.

    URIs are compared verbatim, including the query string, and null URIs form their own group.
    IP addresses are hashed before the first shuffle, so no raw address reaches an executor's disk.
    The hashes make up most of the shuffle data, so they are shuffled as binary rather than hex.
    """
    visits = pseudonymize(logs, REQUEST).withColumn(
        "visitor", unhex(REQUEST.address_hash)
    )
    by_uri = visits.groupBy(REQUEST.key).agg(*metrics.audit_metrics("visitor"))
    return metrics.with_processed_at(by_uri, at)


def ecommerce_audit(logs: DataFrame, at: datetime | None = None) -> DataFrame:
    """Count accesses per raw membership tier value. Null tiers form their own group."""
    by_tier = pseudonymize(logs, ECOMMERCE).groupBy(ECOMMERCE.key)
    return metrics.with_processed_at(by_tier.agg(metrics.total_accesses()), at)


AUDITS = {REQUEST.name: request_audit, ECOMMERCE.name: ecommerce_audit}


def status_outcomes(logs: DataFrame) -> DataFrame:
    """Classify each method and status pair, and compute its share of the method's traffic.

    This shows how much traffic the audit counts as neither success nor error.
    """
    counts = logs.groupBy("method", "status_code").agg(count("*").alias("accesses"))
    method_total = F.sum("accesses").over(Window.partitionBy("method"))
    share = (col("accesses") / method_total).alias("method_share")
    flagged = metrics.flag_status(counts)
    return flagged.select(
        "method", "status_code", "is_success", "is_error", "accesses", share
    )
