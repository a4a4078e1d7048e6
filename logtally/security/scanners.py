"""Detect scanners that probe for nonexistent pages, individually or as part of a campaign."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    row_number,
    sort_array,
    struct,
    when,
)

from logtally.domains import REQUEST
from logtally.functions.status import is_not_found, is_success
from logtally.functions.times import utc_date
from logtally.operators.graphs import connected_components
from logtally.operators.joins import lookup_join, with_group_values
from logtally.operators.privacy import pseudonymize, pseudonymize_in_place
from logtally.operators.rows import filter_not_null
from logtally.storage.scratch import materialize

MIN_MISSING_URIS = 10
MIN_PROBERS = 2
MAX_PROBERS = 10

_MAX_EXAMPLES = 3


def scanner_suspects(
    logs: DataFrame, min_missing_uris: int = MIN_MISSING_URIS
) -> DataFrame:
    """Find (visitor, day) pairs with many distinct 404 URIs and a 404 rate of at least 50%.

    `first_probes` lists the first three 404 URIs requested.
    """
    group_keys = ["client_ip", "log_date"]
    requests = filter_not_null(logs, "client_ip", "request_ts", "uri")
    requests = requests.withColumn("log_date", utc_date("request_ts"))
    daily_stats = requests.groupBy(*group_keys).agg(
        count("*").alias("total_requests"),
        count_if(is_not_found()).alias("missing_requests"),
        count_distinct(when(is_not_found(), col("uri"))).alias("missing_uris"),
    )
    has_high_404_rate = 2 * col("missing_requests") >= col("total_requests")
    suspects = daily_stats.filter(
        (col("missing_uris") >= min_missing_uris) & has_high_404_rate
    )

    # Spark applies the rank limit per task before the shuffle, avoiding skew from heavy scanners.
    examples = (
        requests.filter(is_not_found())
        .groupBy(*group_keys, "uri")
        .agg(F.min("request_ts").alias("probed_at"))
        .withColumn(
            "rank",
            row_number().over(
                Window.partitionBy(*group_keys).orderBy("probed_at", "uri")
            ),
        )
        .filter(col("rank") <= _MAX_EXAMPLES)
        .groupBy(*group_keys)
        .agg(
            sort_array(collect_list(struct("rank", "uri")))["uri"].alias("first_probes")
        )
    )
    return pseudonymize_in_place(suspects.join(examples, group_keys), REQUEST)


def rare_probes(logs: DataFrame, min_probers: int, max_probers: int) -> DataFrame:
    """Return distinct (`uri`, `client_ip_hash`) for URIs with 404s for few visitors and no 200s."""
    responses = filter_not_null(logs, "uri").filter(is_success() | is_not_found())
    prober_ip = when(is_not_found(), col("client_ip"))
    rare_uris = (
        responses.groupBy("uri")
        .agg(
            count_distinct(prober_ip).alias("probers"),
            bool_or(is_success()).alias("exists"),
        )
        .filter(~col("exists") & col("probers").between(min_probers, max_probers))
        .select("uri")
    )
    not_found = (
        filter_not_null(responses, "client_ip")
        .filter(is_not_found())
        .select("uri", "client_ip")
    )
    return pseudonymize(
        lookup_join(not_found, rare_uris, ["uri"], "semi").distinct(), REQUEST
    )


def scanner_campaigns(
    logs: DataFrame, min_probers: int = MIN_PROBERS, max_probers: int = MAX_PROBERS
) -> DataFrame:
    """Group visitors connected by shared rare probes, which suggest a common wordlist.

    Each visitor is linked to the minimum IP hash per URI, giving the same connected components as
    linking all pairs. Each component is a campaign, identified by its minimum hash.
    """
    ip_hash = col("client_ip_hash")
    probes = materialize(rare_probes(logs, min_probers, max_probers)).rows
    min_ip_hash = F.min(ip_hash).over(Window.partitionBy("uri"))
    edges = probes.select(ip_hash.alias("source"), min_ip_hash.alias("target"))
    members = connected_components(edges).toDF("client_ip_hash", "campaign_id")
    with_size = with_group_values(
        members, ["campaign_id"], count("*").alias("campaign_size")
    )
    probe_counts = probes.groupBy(ip_hash).agg(count("*").alias("rare_probes"))
    return with_size.join(probe_counts, "client_ip_hash")
