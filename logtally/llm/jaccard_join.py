"""Near-duplicate detection and removal using a Jaccard similarity self-join on word shingles.

1. Documents with identical shingle sets collapse into one *node*, so exact duplicates are never
   compared.
2. Nodes that match on a MinHash band share a bucket. In hot buckets, `cliques` proves that most
   near duplicates are mutually similar, leaving only their pairs with nodes outside the clique.
3. Each bucket is split into blocks. Each pair of blocks is a bounded-size *tile* for one task.
4. A tile handles the pairs whose first matching band is its own, and prunes them with BayesLSH.
5. Texts are joined only for nodes in the remaining pairs, which are verified on exact shingle sets.
6. A tile emits link counts and a spanning forest instead of its pairs. The connected components of
   the forests are the clusters.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from logtally.llm.cliques import find_clique_links, assign_candidate_groups
from logtally.llm.corpus import (
    DOCUMENT_KEY,
    nest_rows,
    document_key,
    doc_id_from_key,
    select_keyed_texts,
    checkpoint_rows,
    materialize_result,
    unnest_rows,
)
from logtally.llm.minhash import SIGNATURE_VALUE, ShingleSimilarity
from logtally.llm.tasks import map_groups, map_rows
from logtally.operators.graphs import connected_components
from logtally.operators.joins import lookup_join
from logtally.sources.literals import empty_frame
from logtally.storage.scratch import Materialized, materialize

_TILE_KEYS = ["band", "bucket", "low_block", "high_block"]
_LINKS_SCHEMA = "node BIGINT, links BIGINT, root BIGINT"
# Below this bucket size, comparing all pairs is cheaper than searching for a clique.
_HOT_BUCKET_NODES = 128
# Each node counts as at least this many shingles, which bounds a tile's pair count and text size.
_MIN_NODE_WEIGHT = 500


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: ShingleSimilarity = ShingleSimilarity(),
    block_shingles: int = 300_000,
) -> DataFrame:
    """Cluster near-duplicate documents, returning `doc_id`, `class_id` and `n_links` for each row.

    `n_links` is the number of other rows similar to the row, including exact duplicates. A cluster
    is a connected component of the similarity graph, and `class_id` is its minimum `doc_id`. Null,
    empty and blank texts are duplicates of each other. Every row is treated as a document, even if
    its id is null or duplicated, and other columns are ignored. A task holds about twice
    `block_shingles` shingles, or two documents.
    """
    members = _assign_clusters(docs, similarity, block_shingles)
    return members.select(
        doc_id_from_key(col("document")).alias("doc_id"),
        doc_id_from_key(col("first")).alias("class_id"),
        "n_links",
    )


def deduplicate_by_similarity(
    docs: DataFrame,
    similarity: ShingleSimilarity = ShingleSimilarity(),
    block_shingles: int = 300_000,
) -> DataFrame:
    """Keep one row with the minimum `doc_id` from each cluster, preserving all columns.

    See `cluster_near_duplicates` for how clusters are defined.
    """
    members = _assign_clusters(docs, similarity, block_shingles).filter(
        col("n_links") > 0
    )
    is_first = (col("document") == col("first")).alias("is_first")
    duplicate_keys = materialize(
        members.groupBy("document", is_first)
        .count()
        .filter("NOT is_first OR count > 1"),
        repeated_first=bool_or("is_first"),
    )
    keyed_docs = nest_rows(docs, document=document_key())
    deduplicated = lookup_join(keyed_docs, duplicate_keys, ["document"], "anti")
    if duplicate_keys.observed["repeated_first"]:
        canonical_keys = duplicate_keys.narrowed(duplicate_keys.rows.filter("is_first"))
        canonical_docs = lookup_join(keyed_docs, canonical_keys, ["document"], "semi")
        deduplicated = deduplicated.unionByName(
            canonical_docs.dropDuplicates(["document"])
        )
    return unnest_rows(deduplicated)


def _assign_clusters(
    docs: DataFrame, similarity: ShingleSimilarity, block_shingles: int
) -> DataFrame:
    """Return each row's `document` key, its cluster's minimum key (`first`) and its `n_links`."""

    def sketch_document(document: dict, text: str) -> Iterator[tuple]:
        yield document, *similarity.sketch(text)

    def compute_assignments() -> DataFrame:
        schema = (
            f"document {DOCUMENT_KEY}, digest BINARY, size BIGINT, signature BINARY"
        )
        sketches = checkpoint_rows(
            map_rows(select_keyed_texts(docs), sketch_document, schema)
        )
        nodes = checkpoint_rows(
            sketches.groupBy("digest")
            .agg(
                F.min("document").alias("document"),
                count("*").alias("copies"),
                first("size").alias("size"),
                first("signature").alias("signature"),
            )
            .withColumn("node", monotonically_increasing_id())
        )
        buckets = _find_colliding_buckets(nodes, similarity)
        cliques = _find_cliques(buckets, nodes, docs, similarity)
        candidates = _prune_tiles(
            _assign_tiles(buckets.rows, cliques, nodes, block_shingles), similarity
        )
        links = _verify_candidates(candidates, nodes, docs, similarity).unionByName(
            cliques
        )
        clusters = _build_clusters(nodes, links)
        doc_digests = sketches.select("document", "digest")
        return lookup_join(doc_digests, clusters, ["digest"], "left").select(
            "document",
            coalesce("first", "document").alias("first"),
            zeroifnull("n_links").alias("n_links"),
        )

    return materialize_result(docs.sparkSession, compute_assignments).rows


def _find_colliding_buckets(
    nodes: DataFrame, similarity: ShingleSimilarity
) -> Materialized:
    """Return a row per `node` and `band` whose `bucket` has multiple nodes, counted in `nodes`.

    Buckets are counted by hash alone, so signatures are only shuffled for nodes that collide.
    """
    band_bytes = similarity.band_values * SIGNATURE_VALUE.itemsize
    band_slice = substring("signature", col("band") * band_bytes + 1, band_bytes)
    banded = nodes.withColumn(
        "band", explode(lit(list(range(similarity.bands))))
    ).select("band", xxhash64("band", band_slice).alias("bucket"), "node")
    bucket_sizes = (
        banded.groupBy("bucket").agg(count("*").alias("nodes")).filter("nodes > 1")
    )
    collisions = lookup_join(banded, bucket_sizes, ["bucket"], rows_per_key="nodes")
    return materialize(collisions, largest=zeroifnull(F.max("nodes")))


def _find_cliques(
    buckets: Materialized,
    nodes: DataFrame,
    docs: DataFrame,
    similarity: ShingleSimilarity,
) -> DataFrame:
    """Return the links within the cliques of hot buckets, in the same schema as tile links."""
    if buckets.observed["largest"] < _HOT_BUCKET_NODES:
        return empty_frame(docs.sparkSession, StructType.fromDDL(_LINKS_SCHEMA))
    hot_nodes = assign_candidate_groups(
        buckets.rows.filter(col("nodes") >= _HOT_BUCKET_NODES)
    )
    return checkpoint_rows(
        find_clique_links(
            checkpoint_rows(_join_texts(hot_nodes, nodes, docs)), similarity
        )
    )


def _join_texts(df: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Add the `copies` and `text` columns to `df`, which must be unique on `node`."""
    keyed_nodes = df.join(nodes.select("node", "document", "copies"), "node")
    return lookup_join(
        select_keyed_texts(docs), keyed_nodes, ["document"]
    ).dropDuplicates(["node"])


def _assign_tiles(
    buckets: DataFrame, cliques: DataFrame, nodes: DataFrame, block_shingles: int
) -> DataFrame:
    """Return one row per tile and `node`, with the node's `block`, `clique` and `signature`.

    A bucket's last blocks are reserved for its highest-weight (`settled`) clique, and no tile pairs
    two of those blocks. A node outside all cliques is treated as a singleton clique.
    """
    # A node has one row per band, so group first to join its signature and clique only once.
    by_node = checkpoint_rows(
        buckets.groupBy("node")
        .agg(collect_list(struct("band", "bucket")).alias("places"))
        .join(nodes.select("node", "size", "signature"), "node")
        .join(cliques.select("node", col("root").alias("clique")), "node", "left")
    )
    bucket_members = by_node.select(
        "node", "size", "signature", "clique", inline("places")
    )
    weight = least(greatest("size", lit(_MIN_NODE_WEIGHT)), lit(block_shingles))
    heaviest_clique = F.max(when(col("clique").isNotNull(), struct("weight", "clique")))
    settled_weight = zeroifnull(heaviest_clique["weight"])
    bucket_layouts = (
        bucket_members.groupBy("bucket", "clique")
        .agg(F.sum(weight).alias("weight"))
        .groupBy("bucket")
        .agg(
            heaviest_clique["clique"].alias("settled"),
            ceil(settled_weight / block_shingles).alias("settled_blocks"),
            ceil((F.sum("weight") - settled_weight) / block_shingles).alias(
                "open_blocks"
            ),
        )
        .filter("open_blocks > 0")
    )
    is_settled = col("clique") == col("settled")
    salt = xxhash64("node")
    n_open = col("open_blocks")
    n_settled = col("settled_blocks")
    block = when(is_settled, n_open + pmod(salt, n_settled)).otherwise(
        pmod(salt, n_open)
    )
    n_paired_blocks = when(is_settled, n_open).otherwise(n_open + n_settled)
    return (
        lookup_join(bucket_members, bucket_layouts, ["bucket"])
        .withColumn("block", block)
        .withColumn("other", explode(sequence(lit(0), n_paired_blocks - 1)))
        .withColumn("low_block", least("block", "other"))
        .withColumn("high_block", greatest("block", "other"))
        .select(
            *_TILE_KEYS,
            "node",
            "block",
            coalesce("clique", "node").alias("clique"),
            "signature",
        )
    )


@dataclass(frozen=True)
class _Tile:
    band: int
    bucket: int
    low_block: int
    high_block: int

    def candidate_pairs(
        self,
        blocks: tuple[int, ...],
        cliques: tuple[int, ...],
        signatures: tuple[bytes, ...],
        similarity: ShingleSimilarity,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return index pairs that pass pruning and are not covered by a clique or another tile."""
        values = np.frombuffer(b"".join(signatures), SIGNATURE_VALUE).reshape(
            len(blocks), -1
        )
        sides = (
            np.arange(len(blocks))
            if self.low_block == self.high_block
            else np.array(blocks)
        )
        pair_mask = (sides[:, None] < sides) & np.not_equal.outer(cliques, cliques)
        band_bytes = similarity.band_values * SIGNATURE_VALUE.itemsize
        for i in range(0, self.band * band_bytes, band_bytes):
            seen: dict[bytes, int] = {}
            codes = np.array(
                [seen.setdefault(s[i : i + band_bytes], len(seen)) for s in signatures]
            )
            if len(seen) < len(codes):
                pair_mask &= codes[:, None] != codes
                if not pair_mask.any():
                    break
        return similarity.plausible_pairs(values, *pair_mask.nonzero())


def _prune_tiles(tiles: DataFrame, similarity: ShingleSimilarity) -> DataFrame:
    """Keep only the tile rows that belong to at least one candidate pair."""

    def prune_tile(tile_key: tuple, members: list[tuple]) -> Iterator[tuple]:
        _, blocks, cliques, signatures = zip(*members)
        left, right = _Tile(*tile_key).candidate_pairs(
            blocks, cliques, signatures, similarity
        )
        for i in {*left.tolist(), *right.tolist()}:
            yield *tile_key, *members[i]

    return checkpoint_rows(
        map_groups(tiles, _TILE_KEYS, prune_tile, tiles.schema.toDDL())
    )


def _verify_candidates(
    candidates: DataFrame,
    nodes: DataFrame,
    docs: DataFrame,
    similarity: ShingleSimilarity,
) -> DataFrame:
    """Verify candidate pairs using exact Jaccard similarity.

    Returns one row per tile and linked `node`, with its number of similar rows (`links`) and its
    `root` in the tile's spanning forest.
    """

    def verify_tile(tile_key: tuple, members: list[tuple]) -> Iterator[tuple]:
        node_ids, blocks, cliques, signatures, copies, texts = zip(*sorted(members))
        pairs = _Tile(*tile_key).candidate_pairs(
            blocks, cliques, signatures, similarity
        )
        left, right = _filter_similar_pairs(texts, *pairs, similarity)
        sources = np.concatenate([left, right])
        targets = np.concatenate([right, left])
        link_counts = np.bincount(sources, np.array(copies)[targets])
        roots = _find_component_roots(len(node_ids), sources, targets)
        for i in link_counts.nonzero()[0]:
            yield node_ids[i], int(link_counts[i]), node_ids[roots[i]]

    texts = _join_texts(candidates.select("node").distinct(), nodes, docs)
    tile_rows = candidates.join(texts, "node").select(
        *candidates.columns, "copies", "text"
    )
    return checkpoint_rows(
        map_groups(tile_rows, _TILE_KEYS, verify_tile, _LINKS_SCHEMA)
    )


def _filter_similar_pairs(
    texts: tuple[str, ...],
    left: np.ndarray,
    right: np.ndarray,
    similarity: ShingleSimilarity,
) -> tuple[np.ndarray, np.ndarray]:
    """Keep pairs whose exact Jaccard similarity meets the threshold. `left` must be sorted."""
    sets = similarity.shingle_sets(texts)
    sizes = np.array([len(shingles) for shingles in sets])
    overlap = np.zeros(len(left), np.int64)
    is_present = np.zeros(max(shingles[-1] for shingles in sets) + 1, bool)
    bounds = np.searchsorted(left, np.arange(len(sets) + 1))
    for shingles, start, end in zip(sets, bounds, bounds[1:]):
        if start < end:
            candidates = right[start:end]
            is_present[shingles] = True
            is_shared = is_present[
                np.concatenate([sets[i] for i in candidates.tolist()])
            ]
            offsets = np.cumsum(sizes[candidates]) - sizes[candidates]
            overlap[start:end] = np.add.reduceat(is_shared, offsets, dtype=np.int64)
            is_present[shingles] = False
    is_similar = (
        overlap / (sizes[left] + sizes[right] - overlap) >= similarity.threshold
    )
    return left[is_similar], right[is_similar]


def _find_component_roots(
    n_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the minimum index in each node's component. Edges must be given in both directions."""
    roots = np.arange(n_nodes)
    while (roots[sources] != roots[targets]).any():
        np.minimum.at(roots, sources, roots[targets])
        roots = roots[roots]
    return roots


def _build_clusters(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return `digest`, `first` and `n_links` for each node that has duplicates or links.

    `first` is the minimum document key in the node's cluster.
    """
    edges = links.select(col("node").alias("source"), col("root").alias("target"))
    linked = checkpoint_rows(
        nodes.join(
            links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .withColumn("n_links", col("copies") - 1 + zeroifnull("links"))
        .filter("n_links > 0")
        .join(connected_components(edges), "node", "left")
        .select(
            "digest",
            "document",
            "n_links",
            coalesce("component", "node").alias("component"),
        )
    )
    canonical_keys = linked.groupBy("component").agg(F.min("document").alias("first"))
    return lookup_join(linked, canonical_keys, ["component"]).select(
        "digest", "first", "n_links"
    )
