"""Request audit metrics grouped by route, user agent and path prefix."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    btrim,
    call_function,
    col,
    concat,
    count_distinct,
    explode,
    lit,
    regexp_replace,
    sequence,
    split,
    when,
)

from logtally.functions.agents import agent_family, device_class
from logtally.functions.text import normalize_text
from logtally.functions.uris import extract_uri_path, route_of
from logtally.operators import metrics


def metrics_by_route(logs: DataFrame) -> DataFrame:
    """Compute audit metrics per route, normalizing IDs, query strings and spelling variants."""
    return logs.groupBy(route_of("uri").alias("route")).agg(
        *metrics.audit_metrics("client_ip"),
        count_distinct("uri").alias("distinct_uris"),
    )


def metrics_by_user_agent(logs: DataFrame) -> DataFrame:
    """Compute audit metrics per user agent family and device class, as reported by the client."""
    agent = col("agent")
    return (
        logs.withColumn("agent", normalize_text("user_agent"))
        .groupBy(
            agent_family(agent).alias("family"), device_class(agent).alias("device")
        )
        .agg(*metrics.audit_metrics("client_ip"))
    )


def traffic_by_path_prefix(logs: DataFrame) -> DataFrame:
    """Roll up traffic by path prefix: '/a//b/' counts under '/', '/a' and '/a/b'.

    URIs without a leading slash are excluded. Requests are pre-aggregated per path and visitor
    before being exploded into their prefixes.
    """
    slash = lit("/")
    path = btrim(regexp_replace(extract_uri_path("uri"), "//+", "/"), slash)
    path_visitor_totals = (
        logs.filter(col("uri").startswith("/"))
        .groupBy(path.alias("path"), "client_ip")
        .agg(metrics.total_accesses(), metrics.error_count(), metrics.total_bytes())
    )
    max_depth = when(col("path") == "", 0).otherwise(array_size(split("path", "/")))
    prefix = call_function("substring_index", col("path"), slash, col("depth"))
    return (
        path_visitor_totals.withColumn("depth", explode(sequence(lit(0), max_depth)))
        .groupBy(concat(slash, prefix).alias("prefix"), "depth")
        .agg(
            *metrics.sum_columns("total_accesses"),
            metrics.unique_visitors("client_ip"),
            *metrics.sum_columns("error_count", "total_bytes"),
        )
    )
