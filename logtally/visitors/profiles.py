"""Visitor profiles built from both logs, and visitor-level sampling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from logtally.domains import ECOMMERCE, REQUEST
from logtally.functions.hashing import in_hash_sample, sha256_hex
from logtally.functions.numbers import positive_amount_or_null
from logtally.functions.status import is_error
from logtally.operators.privacy import pseudonymize
from logtally.operators.rows import filter_not_null

SAMPLE_RATE = 1 / 16


def visitor_profiles(requests: DataFrame, ecommerce: DataFrame) -> DataFrame:
    """Summarize activity, spending and latest tier for every IP address in either log.

    Each log is aggregated to one row per IP address first, so the join is one-to-one.
    """
    request_stats = (
        filter_not_null(requests, "client_ip")
        .groupBy(col("client_ip").alias("ip"))
        .agg(
            count("*").alias("requests"),
            count_if(is_error()).alias("request_errors"),
            F.min("request_ts").alias("first_request"),
            F.max("request_ts").alias("last_request"),
        )
    )
    has_tier = col("accessed_date").isNotNull() & col("membership").isNotNull()
    ecommerce_stats = (
        filter_not_null(ecommerce, "ip")
        .groupBy("ip")
        .agg(
            count("*").alias("shop_accesses"),
            F.sum(positive_amount_or_null("sales")).alias("total_sales"),
            F.min("accessed_date").alias("first_access"),
            F.max("accessed_date").alias("last_access"),
            F.max(when(has_tier, struct("accessed_date", "membership"))).alias(
                "last_tier"
            ),
        )
    )
    seen_in = (
        when(col("shop_accesses").isNull(), REQUEST.name)
        .when(col("requests").isNull(), ECOMMERCE.name)
        .otherwise("both")
    )
    metric_columns = ("requests", "request_errors", "shop_accesses", "total_sales")
    return request_stats.join(ecommerce_stats, "ip", "full").select(
        sha256_hex("ip").alias("ip_hash"),
        seen_in.alias("seen_in"),
        *[zeroifnull(name).alias(name) for name in metric_columns],
        least("first_request", "first_access").alias("first_seen"),
        greatest("last_request", "last_access").alias("last_seen"),
        col("last_tier.membership").alias("last_membership"),
    )


def sample_visitors(logs: DataFrame, rate: float = SAMPLE_RATE) -> DataFrame:
    """Sample a fraction of visitors with all their requests, keeping sessions and funnels intact.

    Sampling is based on the IP address hash, so it is deterministic across runs and inputs.
    `weight` scales counts back up to the full log.
    """
    if not 0 < rate <= 1:
        raise ValueError("the rate must be above 0 and at most 1")
    hashed = pseudonymize(
        filter_not_null(logs, "client_ip").to(REQUEST.schema), REQUEST
    )
    other_columns = hashed.drop("client_ip_hash").columns
    sampled = hashed.filter(in_hash_sample("client_ip_hash", rate))
    return sampled.select(
        "client_ip_hash", *other_columns, lit(1 / rate).alias("weight")
    )
