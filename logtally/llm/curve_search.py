"""Approximate nearest neighbour search using shifted Hilbert curves.

Each curve projects the vectors onto a few random directions, shifts them on a grid and sorts them
by Hilbert key. Nearby vectors tend to be close in that order, and neighbours separated on one curve
are often close on another. Each query is scored exactly against a window around its key on every
curve, and the results are merged.

The window size depends on the data, so it is calibrated: a sample of the queries is answered by
brute force, and the smallest window that reaches the target recall is used. Clustered embeddings
need narrow windows; for unclustered ones the windows cover most of the table.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    exists,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    spark_partition_id,
    xxhash64,
)

from logtally.llm.corpus import checkpoint_rows
from logtally.llm.hilbert import hilbert_keys
from logtally.llm.tasks import map_batches
from logtally.llm.vectors import Search
from logtally.sources.literals import literal_frame

_AXES, _BITS = 30, 2
_MAX_SHIFT = 0.25
_SMALLEST_CELL, _LARGEST_CELL = 64, 8192


@dataclass(frozen=True)
class NeighbourSearchResult:
    """The ranked `matches`, the `window` radius, and its recall on the sampled queries.

    Scoring covers every cell that overlaps a window, so the recall is a lower bound for the sample.
    """

    matches: DataFrame
    window: int
    sampled_recall: float


@dataclass(frozen=True, eq=False)
class Curve:
    """A Hilbert ordering defined by a grid shift and a projection to unit sample variance."""

    centre: np.ndarray
    projection: np.ndarray
    shift: np.ndarray

    @classmethod
    def draw(cls, sample: np.ndarray, rng: np.random.Generator) -> "Curve":
        """Create a random curve with its grid fitted to the sampled points."""
        num_axes = min(_AXES, sample.shape[1])
        directions = np.linalg.qr(rng.normal(size=(sample.shape[1], num_axes)))[0]
        stddevs = np.maximum((sample @ directions).std(axis=0), 1e-9)
        shift = rng.uniform(-_MAX_SHIFT, _MAX_SHIFT, num_axes)
        return cls(sample.mean(axis=0), directions / stddevs, shift)

    def keys(self, points: np.ndarray) -> np.ndarray:
        """Compute the Hilbert key of each point."""
        normalized = (
            np.tanh((points - self.centre) @ self.projection + self.shift) + 1
        ) / 2
        return hilbert_keys(np.minimum(normalized * 2**_BITS, 2**_BITS - 1), _BITS)


def find_approximate_neighbours(
    embeddings: DataFrame,
    is_query: Column,
    k: int,
    target_recall: float = 0.93,
    curves: int = 16,
    vector_sample_size: int = 4096,
    query_sample_size: int = 256,
    seed: int = 0,
) -> NeighbourSearchResult:
    """Find the approximate top k other rows by inner product for each row matching `is_query`.

    Matches have a `query_id`, one-based `rank`, `vec_id` and exact `score`. Ties go to the smaller
    id, and a query gets all other rows if there are fewer than k. Every row is indexed on every
    curve. Sampling is used only to fit the grids (`vector_sample_size` rows) and to calibrate the
    window (`query_sample_size` queries).

    Rows are excluded if their id or vector is null, or the vector is zero or has a null or
    non-finite component. Ids are deduplicated, keeping the minimum vector. Short vectors are
    zero-padded, other columns are ignored, and the result is empty if there are no queries.
    """
    nonzero = embeddings.filter(exists("embedding", lambda component: component != 0))
    search = Search.prepare(nonzero, is_query, k)
    if not search.n_queries:
        return NeighbourSearchResult(search.no_matches(), 0, 1.0)

    sample = search.sample_points(vector_sample_size)
    rng = np.random.default_rng(seed)
    positions = _compute_curve_positions(
        search, [Curve.draw(sample, rng) for _ in range(curves)]
    )

    distances = _curve_distances(
        positions, search.scan_all(search.sample_queries(query_sample_size))
    )
    window = max(int(np.quantile(distances, target_recall, method="higher")), k + 1)
    matches = search.solve_cells(*_assign_cells(search, positions, window))
    return NeighbourSearchResult(matches, window, float(np.mean(distances <= window)))


def _compute_curve_positions(search: Search, curves: list[Curve]) -> DataFrame:
    """Compute `place`, the number of preceding candidates, per `curve` and query or candidate.

    Keys are range-partitioned and sorted, salted with a hash of the id to avoid skew on equal keys.
    Running counts are computed per partition, and only the partition totals are collected.
    """
    space = search.space

    def compute_keys(df: DataFrame, is_query: bool) -> DataFrame:
        def compute_batch_keys(batch: pa.RecordBatch) -> Iterator[list]:
            points = space.on_sphere(batch, is_query)
            for index, curve in enumerate(curves):
                yield [
                    np.full(len(points), index, np.int32),
                    curve.keys(points),
                    batch["vec_id"],
                ]

        keys = map_batches(
            df, compute_batch_keys, "curve INT, key BIGINT, vec_id BIGINT"
        )
        return keys.withColumn("is_query", lit(is_query))

    def count_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            counts = ~batch["is_query"].to_numpy(zero_copy_only=False)
            yield batch.append_column(
                "before", pa.array(total + np.cumsum(counts) - counts)
            )
            total += counts.sum()

    sort_keys = ["curve", "key", xxhash64("vec_id", "curve")]
    entries = checkpoint_rows(
        compute_keys(search.queries, True).unionByName(
            compute_keys(search.candidates, False)
        )
    )
    ordered = entries.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys, "is_query"
    )
    with_partition_id = ordered.drop("key").withColumn("part", spark_partition_id())
    schema = "curve INT, vec_id BIGINT, is_query BOOLEAN, part INT, before BIGINT"
    running_counts = checkpoint_rows(
        with_partition_id.mapInArrow(count_candidates, schema)
    )
    totals = running_counts.groupBy("part").agg(count_if(~col("is_query")))
    partition_ids, sizes = zip(*sorted(totals.collect()))
    offset_rows = [
        {"part": part, "start": start}
        for part, start in zip(partition_ids, accumulate(sizes, initial=0))
    ]
    offsets = literal_frame(entries.sparkSession, offset_rows, "part INT, start BIGINT")
    position = (
        col("start") + col("before") - col("curve").cast("long") * search.n_candidates
    )
    return running_counts.join(broadcast(offsets), "part").select(
        "curve", "vec_id", "is_query", position.alias("place")
    )


def _curve_distances(positions: DataFrame, true_matches: DataFrame) -> np.ndarray:
    """Collect each true match's minimum distance across curves. `true_matches` must be small."""
    pairs = checkpoint_rows(true_matches.select("query_id", "vec_id"))
    query_positions = positions.filter("is_query").selectExpr(
        "vec_id AS query_id", "curve", "place AS origin"
    )
    pairs_with_origin = query_positions.join(broadcast(pairs), "query_id")
    min_distances = (
        positions.filter(~col("is_query"))
        .join(broadcast(pairs_with_origin), ["vec_id", "curve"])
        .groupBy("query_id", "vec_id")
        .agg(F.min(F.abs(col("place") - col("origin"))).alias("distance"))
    )
    return np.array([row.distance for row in min_distances.collect()] or [0])


def _assign_cells(
    search: Search, positions: DataFrame, window: int
) -> tuple[DataFrame, DataFrame]:
    """Assign queries to every `cell` their windows overlap, and candidates to their own cells."""
    size = min(max(window, _SMALLEST_CELL), _LARGEST_CELL)
    last_position = search.n_candidates - 1

    def get_cell_id(position: Column) -> Column:
        clamped = least(greatest(position, lit(0)), lit(last_position))
        return col("curve").cast("long") * (last_position // size + 1) + floor(
            clamped / size
        )

    def explode_cells(
        df: DataFrame, row_positions: DataFrame, radius: int
    ) -> DataFrame:
        cell_ids = sequence(
            get_cell_id(col("place") - radius), get_cell_id(col("place") + radius)
        )
        return row_positions.select("vec_id", explode(cell_ids).alias("cell")).join(
            df, "vec_id"
        )

    return (
        explode_cells(search.queries, positions.filter("is_query"), window),
        explode_cells(search.candidates, positions.filter(~col("is_query")), 0),
    )
