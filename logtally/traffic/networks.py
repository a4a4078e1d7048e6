"""Attribute requests to CIDR blocks. The lookup needs raw IP addresses, before pseudonymization."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode_outer,
    lit,
    max_by,
    struct,
    substring_index,
    when,
)

from logtally.functions.addresses import (
    cidr_prefix_length,
    ipv4_to_long,
    network_prefix_bits,
)
from logtally.operators import metrics
from logtally.operators.joins import lookup_join
from logtally.operators.rows import filter_not_null
from logtally.storage.scratch import materialize

_CIDR_KEY_COLUMNS = ["length", "bits"]


def traffic_by_network(logs: DataFrame, networks: DataFrame) -> DataFrame:
    """Aggregate traffic by the most specific matching CIDR block, breaking ties by lowest ID.

    Requests with a missing, invalid, IPv6 or unmatched address are grouped under a null network.

    The longest-prefix match is an equi-join, not a range join: each distinct address gets one join
    key per prefix length in use, so at most 33.
    """
    cidr_blocks = materialize(
        _parse_cidr_blocks(networks), lengths=collect_set("length")
    )
    prefix_lengths = lit(sorted(cidr_blocks.observed["lengths"])).cast("array<int>")
    traffic_by_ip = metrics.aggregate_traffic_by_ip(logs)
    candidates = (
        traffic_by_ip.withColumn("number", ipv4_to_long(col("client_ip")))
        .withColumn(
            "length", explode_outer(when(col("number").isNotNull(), prefix_lengths))
        )
        .withColumn("bits", network_prefix_bits(col("number"), col("length")))
    )
    matched_length = when(col("network").isNotNull(), col("length"))
    return (
        lookup_join(candidates, cidr_blocks, _CIDR_KEY_COLUMNS, "left")
        .groupBy(*traffic_by_ip.columns)
        .agg(max_by("network", matched_length).alias("network"))
        .groupBy("network.network_id", "network.provider", "network.country")
        .agg(*metrics.ip_traffic_aggregates())
    )


def _parse_cidr_blocks(networks: DataFrame) -> DataFrame:
    """Parse CIDR blocks into join keys, keeping one `network` per valid block."""
    cidr = col("cidr")
    bits = network_prefix_bits(
        ipv4_to_long(substring_index(cidr, "/", 1)), col("length")
    )
    parsed = networks.withColumn("length", cidr_prefix_length(cidr)).withColumn(
        "bits", bits
    )
    network = F.min(struct("network_id", "provider", "country")).alias("network")
    return filter_not_null(parsed, "length").groupBy(*_CIDR_KEY_COLUMNS).agg(network)
