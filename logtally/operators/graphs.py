"""Graph algorithms on edge tables with the columns `source` and `target`.

Each runs iterative joins and checkpoints the results to the shared scratch folder, so query plans
stay short and a lost executor costs one step. All are designed for skewed graphs, where high-degree
nodes account for a large share of the edges.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from logtally.functions.numbers import floor_div
from logtally.operators.joins import lookup_join, with_group_values
from logtally.storage.scratch import Materialized, materialize

LINKS_PER_SHARD = 100_000

_HUB_NODE_ID = -1
_CHECKPOINT_INTERVAL = 5
_PRUNING_INTERVAL = 6


def page_rank(
    nodes: DataFrame, edges: DataFrame, steps: int, damping: float
) -> DataFrame:
    """Compute the PageRank `score` of every `node` after `steps` iterations from uniform scores.

    `nodes` must be distinct and include all edge endpoints; its other columns are preserved.
    `edges` must have a `weight` and one row per pair. A dangling node (one with no outgoing edges)
    distributes its score evenly across all nodes.
    """
    out_stats = edges.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("out_weight"), count("*").alias("out_degree")
    )
    indexed_nodes = materialize(
        nodes.join(out_stats, "node", "left").withColumns(
            {
                "id": monotonically_increasing_id(),
                "shards": floor_div(zeroifnull("out_degree"), LINKS_PER_SHARD) + 1,
            }
        )
    )
    transitions = materialize(_build_transition_weights(indexed_nodes, edges)).rows

    def sum_by_target(df: DataFrame, amount: Column | str) -> DataFrame:
        target_keys = [col("target").alias("id"), col("target_shards").alias("shards")]
        return df.groupBy(*target_keys).agg(F.sum(amount).alias("score"))

    from_hub = col("id") == _HUB_NODE_ID
    contribution = col("share") * (
        damping * col("score") + when(from_hub, 1 - damping).otherwise(0)
    )
    shard = explode(sequence(lit(0), col("shards") - 1)).alias("shard")
    scores = sum_by_target(transitions.filter(from_hub), "share")
    for step in range(1, steps + 1):
        sharded_scores = scores.select("id", "score", shard)
        scores = sum_by_target(
            transitions.join(sharded_scores, ["id", "shard"]), contribution
        )
        if step % _CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores).rows
    return indexed_nodes.rows.join(scores, "id").select(*nodes.columns, "score")


def _build_transition_weights(
    indexed_nodes: Materialized, edges: DataFrame
) -> DataFrame:
    """Compute the transition probability (`share`) from each `id` to each `target`.

    A virtual hub node holds the total score of the dangling nodes, because every contribution to a
    dangling node is also sent to the hub. The hub links to all nodes uniformly, so an iteration is
    a single join with no global sum. The edges of nodes with a high out-degree are sharded.
    """
    sources = indexed_nodes.rows.select(
        col("node").alias("source"), "id", "shards", "out_weight"
    )
    targets = indexed_nodes.rows.select(
        col("node").alias("target"),
        col("id").alias("target_id"),
        col("shards").alias("target_shards"),
        col("out_weight").isNull().alias("is_dead_end"),
    )
    indexed_edges = lookup_join(edges, indexed_nodes.narrowed(sources), ["source"])
    indexed_edges = lookup_join(
        indexed_edges, indexed_nodes.narrowed(targets), ["target"]
    )
    hub_shards = indexed_nodes.count // LINKS_PER_SHARD + 1
    edges_from_hub = targets.withColumns(
        {
            "id": lit(_HUB_NODE_ID),
            "shards": lit(hub_shards),
            "share": lit(1 / max(indexed_nodes.count, 1)),
        }
    )
    transitions = (
        indexed_edges.withColumn("share", col("weight") / col("out_weight"))
        .unionByName(edges_from_hub, allowMissingColumns=True)
        .withColumn("shard", pmod(xxhash64("target_id"), col("shards")))
    )
    edges_to_hub = (
        transitions.filter(col("is_dead_end") | (col("id") == _HUB_NODE_ID))
        .groupBy("id", "shard")
        .agg(F.sum(col("share") * col("is_dead_end").cast("int")).alias("share"))
        .withColumns({"target": lit(_HUB_NODE_ID), "target_shards": lit(hub_shards)})
    )
    target = col("target_id").alias("target")
    return transitions.select(
        "id", "shard", "share", target, "target_shards"
    ).unionByName(edges_to_hub)


def breadth_first_search(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each `node` reachable from `start_nodes` with its `depth` and smallest parent (`via`).

    There is no depth limit. Edges into visited nodes are pruned every few levels, so a long chain,
    such as an endlessly paginated listing, does not repeatedly scan the full edge table.
    """
    null_parent = lit(None).cast(start_nodes.schema["node"].dataType).alias("via")
    frontier = materialize(
        start_nodes.select("node", null_parent, lit(0).alias("depth"))
    )
    checkpoints = []
    recent_nodes = frontier.rows
    depth = 0
    while frontier.count:
        depth += 1
        if depth % _PRUNING_INTERVAL == 0:
            visited = materialize(recent_nodes)
            targets = visited.narrowed(visited.rows.select(col("node").alias("target")))
            edges = materialize(lookup_join(edges, targets, ["target"], "anti")).rows
            checkpoints = [*checkpoints, visited.rows]
            recent_nodes = visited.rows.limit(0)
        sources = frontier.narrowed(frontier.rows.select(col("node").alias("source")))
        frontier = materialize(
            lookup_join(edges, sources, ["source"], "semi")
            .groupBy(col("target").alias("node"))
            .agg(F.min("source").alias("via"))
            .join(recent_nodes, "node", "anti")
            .withColumn("depth", lit(depth))
        )
        recent_nodes = recent_nodes.unionByName(frontier.rows)
    return reduce(DataFrame.unionByName, checkpoints, recent_nodes)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated `node` with the smallest node in its `component`.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until each component is a star around its smallest node. The edge
    count never grows, and a chain takes a logarithmic number of iterations. Self-loops are ignored.
    """
    links = edges.filter(col("source") != col("target")).select(
        greatest("source", "target").alias("high"),
        least("source", "target").alias("low"),
    )
    links = materialize(links.distinct()).rows
    changed = True
    while changed:
        updated = materialize(_small_star(_large_star(links)), moved=bool_or("moved"))
        links = updated.rows
        changed = updated.observed["moved"]
    members = links.select(col("high").alias("node"), col("low").alias("component"))
    roots = links.select(
        col("low").alias("node"), col("low").alias("component")
    ).distinct()
    return members.unionByName(roots)


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = edges.groupBy(col("high").alias("low")).agg(
        F.min("low").alias("least")
    )
    return lookup_join(edges, min_neighbours, ["low"], "left").select(
        "high",
        coalesce("least", "low").alias("low"),
        col("least").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    is_relinked = col("low") != col("least")
    high = when(is_relinked, col("low")).otherwise(col("high"))
    return (
        with_group_values(edges, ["high"], F.min("low").alias("least"))
        .groupBy(high.alias("high"), col("least").alias("low"))
        .agg(bool_or(is_relinked | col("moved")).alias("moved"))
    )
