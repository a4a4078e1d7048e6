"""A unified event view of the request and e-commerce logs, for jobs that treat them alike."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from logtally.domains import ECOMMERCE, REQUEST, LogDomain


def to_events(logs: DataFrame, domain: LogDomain) -> DataFrame:
    """Rename the timestamp and IP columns to `event_ts` and `address`, and add `log_domain`."""
    renamed = logs.withColumnsRenamed(
        {domain.time: "event_ts", domain.address: "address"}
    )
    return renamed.withColumn("log_domain", lit(domain.name))


def union_events(request_logs: DataFrame, ecommerce_logs: DataFrame) -> DataFrame:
    """Union the events of both logs, filling columns missing from either with nulls."""
    return to_events(request_logs, REQUEST).unionByName(
        to_events(ecommerce_logs, ECOMMERCE), allowMissingColumns=True
    )
