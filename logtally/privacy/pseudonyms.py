"""Keyed pseudonyms that resist enumeration and cannot be linked across days."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, count_if, lit

from logtally.domains import DOMAINS
from logtally.functions.hashing import hmac_sha256_hex
from logtally.functions.times import utc_date
from logtally.operators.rows import filter_not_null


def daily_pseudonym(secret: bytes, day: Column, address: Column) -> Column:
    """Return the HMAC-SHA-256 of 'yyyy-MM-dd|address'."""
    return hmac_sha256_hex(secret, concat(day.cast("string"), lit("|"), address))


def rows_per_daily_pseudonym(events: DataFrame, secret: bytes) -> DataFrame:
    """Count each log's rows per day and visitor pseudonym, given the output of `union_events`.

    Rows are aggregated first, so the HMAC is computed once per visitor and day.
    """
    counts = [
        count_if(col("log_domain") == name).alias(f"{name}_rows") for name in DOMAINS
    ]
    visitor_days = (
        filter_not_null(events, "event_ts", "address")
        .groupBy(utc_date("event_ts").alias("log_date"), "address")
        .agg(*counts)
    )
    pseudonym = daily_pseudonym(secret, col("log_date"), col("address"))
    return visitor_days.withColumn("address", pseudonym).withColumnRenamed(
        "address", "pseudonym"
    )
