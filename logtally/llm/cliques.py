"""Link a group of near-duplicates with one comparison per member instead of one per pair.

A group's *consensus set* C holds the shingles found in most members of a small sample. If two sets
are missing a and a' of its shingles and have b and b' extra ones, their similarity is at least

    (|C| - a - a') / (|C| + b + b'),

which lies between (|C| - 2a) / (|C| + 2b) and the same ratio for a' and b'. Members whose own ratio
meets the threshold are therefore all linked to each other and form a *clique*. This holds for any
C, so the choice of groups and consensus sets affects only performance, never the result.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, struct, xxhash64

from logtally.llm.corpus import checkpoint_rows
from logtally.llm.minhash import ShingleSimilarity
from logtally.llm.tasks import map_groups, map_rows
from logtally.operators.joins import lookup_join, with_group_values

_CONSENSUS_SAMPLE_SIZE = 9


def assign_candidate_groups(buckets: DataFrame) -> DataFrame:
    """Assign each `node` a group id (`crowd`), given each `bucket`'s members and size (`nodes`).

    Near-duplicates share one large bucket per band, but each misses a few of them. To still agree
    on a group id, each node uses the largest bucket of any node it shares a bucket with.
    """
    node_max = buckets.groupBy("node").agg(
        F.max(struct("nodes", "bucket")).alias("largest")
    )
    bucket_max = (
        buckets.join(node_max, "node")
        .groupBy("bucket")
        .agg(F.max("largest").alias("largest"))
    )
    with_bucket_max = lookup_join(buckets, bucket_max, ["bucket"])
    return with_bucket_max.groupBy("node").agg(
        F.max("largest")["bucket"].alias("crowd")
    )


def find_clique_links(members: DataFrame, similarity: ShingleSimilarity) -> DataFrame:
    """Return each clique `node` with its linked row count (`links`) and the minimum node (`root`).

    `members` must have `crowd`, `node`, `copies` and `text` columns, and is read twice. Members too
    dissimilar to their consensus set are dropped.
    """

    def build_consensus(group_key: tuple, sample: list[tuple]) -> Iterator[tuple]:
        sampled_shingles = np.concatenate(
            [similarity.shingle_hashes(text) for (text,) in sample]
        )
        shingles, counts = np.unique(sampled_shingles, return_counts=True)
        yield *group_key, shingles[2 * counts > len(sample)].tobytes()

    def filter_member(consensus: bytes, text: str, *member: int) -> Iterator[tuple]:
        shingles = similarity.shingle_hashes(text)
        if (
            similarity_lower_bound(np.frombuffer(consensus, np.uint64), shingles)
            >= similarity.threshold
        ):
            yield member

    sample_window = Window.partitionBy("crowd").orderBy(xxhash64("text"))
    sample = members.withColumn("lot", row_number().over(sample_window)).filter(
        col("lot") <= _CONSENSUS_SAMPLE_SIZE
    )
    consensus_sets = map_groups(
        sample.select("crowd", "text"),
        ["crowd"],
        build_consensus,
        "crowd BIGINT, centre BINARY",
    )
    with_consensus = lookup_join(members, consensus_sets, ["crowd"])
    candidates = with_consensus.select("centre", "text", "crowd", "node", "copies")
    clique_members = checkpoint_rows(
        map_rows(candidates, filter_member, "crowd BIGINT, node BIGINT, copies BIGINT")
    )
    clique_aggs = F.sum("copies").alias("rows"), F.min("node").alias("root")
    return with_group_values(clique_members, ["crowd"], *clique_aggs).select(
        "node", (col("rows") - col("copies")).alias("links"), "root"
    )


def similarity_lower_bound(consensus: np.ndarray, shingles: np.ndarray) -> float:
    """Compute a set's similarity bound. Two sets are at least as similar as their smaller bound."""
    common = len(np.intersect1d(consensus, shingles, assume_unique=True))
    missing = len(consensus) - common
    extra = len(shingles) - common
    return (len(consensus) - 2 * missing) / (len(consensus) + 2 * extra)
