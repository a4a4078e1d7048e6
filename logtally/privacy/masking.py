"""Traffic reports keyed by masked IP addresses and redacted URIs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, trim, when

from logtally.functions.addresses import mask_ip_address
from logtally.functions.numbers import sum_or_zero
from logtally.functions.uris import redacted
from logtally.operators import metrics
from logtally.operators.rows import filter_not_null


def traffic_by_masked_prefix(logs: DataFrame) -> DataFrame:
    """Aggregate traffic by /24 or /48 prefix, hiding the visitor but keeping the source network.

    Requests are aggregated by IP first, so each address is parsed only once.
    """
    prefix = mask_ip_address(trim("client_ip")).alias("prefix")
    return (
        metrics.aggregate_traffic_by_ip(logs)
        .groupBy(prefix)
        .agg(*metrics.ip_traffic_aggregates())
    )


def traffic_by_redacted_uri(logs: DataFrame) -> DataFrame:
    """Count total accesses, redacted accesses and distinct original URIs per `safe_uri`.

    Redaction keeps email addresses and tokens in query strings out of the metrics table's keys.
    """
    uri_counts = (
        filter_not_null(logs, "uri").groupBy("uri").agg(metrics.total_accesses())
    )
    redacted_accesses = when(col("uri") != col("safe_uri"), col("total_accesses"))
    return (
        uri_counts.withColumn("safe_uri", redacted(col("uri")))
        .groupBy("safe_uri")
        .agg(
            *metrics.sum_columns("total_accesses"),
            sum_or_zero(redacted_accesses).alias("redacted_accesses"),
            count("*").alias("original_uris"),
        )
    )
