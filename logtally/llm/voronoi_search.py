"""Exact top-k search as a Voronoi kNN join, based on Lu et al., VLDB 2012.

Queries and candidates are assigned to their nearest pivot on the sphere of `vectors.VectorSpace`.
Each pivot's summary holds its row counts, its maximum query distance, and the distances of its
k + 1 nearest candidates. From these alone, the triangle inequality gives a search radius around
each pivot that contains all results for its queries. Neighbouring pivots are grouped, a candidate
is replicated only to groups whose search radii cover it, and each group computes its top-k locally.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from logtally.llm.corpus import checkpoint_rows
from logtally.llm.tasks import map_batches
from logtally.llm.vectors import Search

_SAMPLES_PER_PIVOT = 16
_KMEANS_ITERATIONS = 4
_POINTS_PER_STEP = 1024
# Distances come from differences of squares, so their rounding errors are about 1e-8 each.
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True, eq=False)
class RoutingPlan:
    """Each pivot's `group` and the search radius (`reach`) that contains its queries' results.

    `slices` is the number of slices each group's candidates are split into to bound slice size.
    """

    pivots: np.ndarray
    reach: np.ndarray
    group: np.ndarray
    slices: np.ndarray


def exact_top_k(
    embeddings: DataFrame,
    is_query: Column,
    k: int,
    max_pivots: int = 2048,
    group_queries: int = 1024,
    slice_candidates: int = 8192,
) -> DataFrame:
    """For each row matching `is_query`, return the k other rows with the largest inner product.

    The output columns are `query_id`, `rank` (1-based), `vec_id` and `score`. Ties go to the
    smaller id, and a query gets all other rows if there are fewer than k. Pivots are fitted to a
    sample of at most 16 rows per pivot; they affect performance but never the result.

    Rows with a null id, a null vector, or a null or non-finite component are excluded. Zero and
    empty vectors always score 0. Duplicate ids are deduplicated, keeping the minimum vector. Short
    vectors are zero-padded, other columns are ignored, and the result is empty without queries.
    """
    search = Search.prepare(embeddings, is_query, k)
    if not search.n_queries:
        return search.no_matches()
    pivots = _choose_pivots(search, min(isqrt(search.n_candidates), max_pivots))
    queries = checkpoint_rows(_assign_to_pivots(search, pivots, as_queries=True))
    routing = _plan_routes(search, queries, pivots, group_queries, slice_candidates)

    n_slices = lit(routing.slices)[col("group")]
    cell = col("slice") * len(routing.slices) + col("group")
    routed_queries = queries.withColumn(
        "group", lit(routing.group)[col("pivot")]
    ).withColumn("slice", explode(sequence(lit(0), n_slices - 1)))
    routed_candidates = _replicated(search, routing).withColumn(
        "slice", pmod(xxhash64("vec_id"), n_slices)
    )
    return search.solve_cells(
        routed_queries.withColumn("cell", cell),
        routed_candidates.withColumn("cell", cell),
    )


def _distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared = (
        (points**2).sum(axis=1)[:, None]
        + (pivots**2).sum(axis=1)
        - 2 * points @ pivots.T
    )
    return np.sqrt(np.maximum(squared, 0))


def _nearest_pivots(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    offsets = range(0, len(points), _POINTS_PER_STEP)
    chunks = [
        _distances(points[i : i + _POINTS_PER_STEP], pivots).argmin(axis=1)
        for i in offsets
    ]
    return np.concatenate(chunks)


def _choose_pivots(search: Search, n_pivots: int) -> np.ndarray:
    """Sample candidates as pivots, then run a few k-means iterations to make the cells compact."""
    sample = search.sample_points(n_pivots * _SAMPLES_PER_PIVOT)
    pivots = sample[:n_pivots]
    for _ in range(_KMEANS_ITERATIONS):
        nearest = _nearest_pivots(sample, pivots)
        pivots = np.array(
            [sample[nearest == pivot].mean(axis=0) for pivot in np.unique(nearest)]
        )
    return pivots


def _assign_to_pivots(
    search: Search, pivots: np.ndarray, as_queries: bool
) -> DataFrame:
    """Return the queries or candidates with their nearest `pivot` and their `distance` to it."""
    space = search.space
    df = search.queries if as_queries else search.candidates

    def assign_batch(batch: pa.RecordBatch) -> Iterator[list]:
        points = space.on_sphere(batch, as_queries)
        nearest = _nearest_pivots(points, pivots)
        yield [
            *batch.columns,
            nearest,
            np.linalg.norm(points - pivots[nearest], axis=1),
        ]

    return map_batches(
        df, assign_batch, f"{df.schema.toDDL()}, pivot BIGINT, distance DOUBLE"
    )


def _plan_routes(
    search: Search,
    queries: DataFrame,
    pivots: np.ndarray,
    group_queries: int,
    slice_size: int,
) -> RoutingPlan:
    """Compute search radii and groups from summaries whose size depends only on pivots and k."""
    candidates = checkpoint_rows(
        _assign_to_pivots(search, pivots, as_queries=False).select("pivot", "distance")
    )
    n_queries, query_radius = _cell_counts_and_radii(queries, len(pivots))
    n_candidates, candidate_radius = _cell_counts_and_radii(candidates, len(pivots))
    distance_rank = row_number().over(Window.partitionBy("pivot").orderBy("distance"))
    nearest = (
        candidates.withColumn("n", distance_rank)
        .filter(col("n") <= search.k + 1)
        .toArrow()
    )
    pivot_ids = nearest["pivot"].to_numpy()
    distances = nearest["distance"].to_numpy()

    # At least k + 1 candidates (or all, if fewer) lie within `knn_radius` of a pivot. A query at
    # distance r from the pivot therefore has k neighbours within r + knn_radius, and its results
    # lie within 2 * r + knn_radius of the pivot.
    pivot_distances = _distances(pivots, pivots)
    kth = min(search.k, len(distances) - 1)
    knn_radius = np.array(
        [np.partition(row[pivot_ids] + distances, kth)[kth] for row in pivot_distances]
    )
    search_radius = np.where(
        n_queries > 0, 2 * query_radius + knn_radius + _ROUNDING_TOLERANCE, -1
    )

    group_ids = _group_pivots(pivot_distances, n_queries, group_queries)
    in_range = (pivot_distances - candidate_radius <= search_radius[:, None]) & (
        n_queries > 0
    )[:, None]
    max_candidates = [
        n_candidates[in_range[group_ids == g].any(axis=0)].sum()
        for g in range(group_ids.max() + 1)
    ]
    return RoutingPlan(
        pivots, search_radius, group_ids, -(-np.array(max_candidates) // slice_size)
    )


def _cell_counts_and_radii(
    assigned: DataFrame, n_pivots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row count and maximum distance for each pivot."""
    counts = np.zeros(n_pivots, np.int64)
    radii = np.zeros(n_pivots)
    for pivot, *summary in (
        assigned.groupBy("pivot").agg(count("*"), F.max("distance")).collect()
    ):
        counts[pivot], radii[pivot] = summary
    return counts, radii


def _group_pivots(
    pivot_distances: np.ndarray, n_queries: np.ndarray, group_queries: int
) -> np.ndarray:
    """Greedily group pivots and return each pivot's group id.

    Each group is seeded with the unassigned pivot that has the most queries. The nearest unassigned
    pivots are then added until the group has at least `group_queries` queries or none remain.
    """
    group_ids = np.zeros(len(pivot_distances), np.int64)
    unassigned = n_queries.nonzero()[0]
    group_id = 0
    while len(unassigned):
        centre = unassigned[n_queries[unassigned].argmax()]
        unassigned = unassigned[
            np.argsort(pivot_distances[centre, unassigned], kind="stable")
        ]
        group_size = (
            np.searchsorted(np.cumsum(n_queries[unassigned]), group_queries) + 1
        )
        group_ids[unassigned[:group_size]] = group_id
        unassigned = unassigned[group_size:]
        group_id = group_id + 1
    return group_ids


def _replicated(search: Search, routing: RoutingPlan) -> DataFrame:
    """Replicate each candidate to every `group` with a pivot whose search radius covers it."""
    space = search.space

    def assign_groups(batch: pa.RecordBatch) -> Iterator[list]:
        for start in range(0, len(batch), _POINTS_PER_STEP):
            chunk = batch.slice(start, _POINTS_PER_STEP)
            in_range = (
                _distances(space.on_sphere(chunk, False), routing.pivots)
                <= routing.reach
            )
            row_indices, pivot_ids = in_range.nonzero()
            group_mask = np.zeros((len(chunk), len(routing.slices)), bool)
            group_mask[row_indices, routing.group[pivot_ids]] = True
            offsets = np.append(0, group_mask.sum(axis=1).cumsum()).astype(np.int32)
            yield [
                *chunk.columns,
                pa.ListArray.from_arrays(offsets, group_mask.nonzero()[1]),
            ]

    schema = f"{search.candidates.schema.toDDL()}, groups ARRAY<BIGINT>"
    with_groups = map_batches(search.candidates, assign_groups, schema)
    return with_groups.select("vec_id", "embedding", explode("groups").alias("group"))
