"""Shared vector search utilities: input cleaning, exact block scoring and result merging.

Similarity is the inner product. Integer vectors use 64-bit integer arithmetic, which must not
overflow; all other vectors use double precision.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    dense_rank,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)
from pyspark.sql.types import FloatType, IntegralType

from logtally.llm.tasks import map_batches
from logtally.operators.joins import lookup_join
from logtally.sources.literals import literal_frame
from logtally.storage.scratch import materialize

_SCORES_PER_STEP = 2**21
_QUERIES_PER_LANE = 4096
_EXTRA_SAMPLES = 50
# Conservative bound on matrix multiplication rounding error, which can vary between rows.
_ROUNDING_TOLERANCE = 1e-12


def is_finite_vector(vector: Column) -> Column:
    """Return whether a vector is non-null and has no null, NaN or infinite components."""

    def is_finite(component: Column) -> Column:
        return coalesce(F.abs(component.cast("double")) < float("inf"), lit(False))

    return vector.isNotNull() & forall(vector, is_finite)


@dataclass(frozen=True)
class VectorSpace:
    """Vector metadata and the reduction from maximum inner product to nearest-neighbour search.

    Candidates are divided by the maximum norm and mapped onto the unit sphere by adding a
    dimension. Queries are normalised and set to zero in that dimension. The nearest neighbour on
    the sphere then has the largest inner product (Neyshabur and Srebro, 2015).
    """

    dimensions: int
    greatest_norm: float
    is_integral: bool

    @property
    def match_schema(self) -> str:
        """The DDL schema of a scored query-candidate pair."""
        return f"query_id BIGINT, vec_id BIGINT, score {'BIGINT' if self.is_integral else 'DOUBLE'}"

    def matrix(self, rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        """Convert the `embedding` column to a matrix, zero-padding shorter vectors."""
        vectors = pa.table(rows)["embedding"].combine_chunks()
        matrix = np.zeros(
            (len(vectors), self.dimensions), np.int64 if self.is_integral else float
        )
        has_value = (
            np.arange(self.dimensions) < vectors.value_lengths().to_numpy()[:, None]
        )
        matrix[has_value] = vectors.flatten().to_numpy()
        return matrix

    def on_sphere(
        self, rows: pa.Table | pa.RecordBatch, as_queries: bool
    ) -> np.ndarray:
        """Map embeddings onto the unit sphere.

        A zero query stays at the origin, equidistant from all candidates.
        """
        vectors = self.matrix(rows).astype(float)
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        if as_queries:
            return np.hstack(
                [vectors / np.where(norms > 0, norms, 1), np.zeros_like(norms)]
            )
        scale = self.greatest_norm or 1
        return np.hstack(
            [vectors / scale, np.sqrt(np.maximum(1 - (norms / scale) ** 2, 0))]
        )


@dataclass(frozen=True)
class Search:
    """A top-k vector search over materialized `queries` and `candidates`."""

    space: VectorSpace
    k: int
    queries: DataFrame
    candidates: DataFrame
    n_queries: int
    n_candidates: int

    @classmethod
    def prepare(cls, embeddings_df: DataFrame, is_query: Column, k: int) -> "Search":
        """Build a search from the rows with a non-null ID and a finite vector.

        Rows are deduplicated by ID, keeping the minimum vector. Among identical vectors, only the
        k + 1 smallest IDs become candidates. Ties are broken by ascending ID, so the rest can never
        be in any query's top k.
        """
        if k < 1:
            raise ValueError("a search needs a positive k")
        element_type = embeddings_df.schema["embedding"].dataType.elementType
        is_integral = isinstance(element_type, IntegralType)
        sql_type = (
            "bigint"
            if is_integral
            else "float" if element_type == FloatType() else "double"
        )
        squared_norm = aggregate(
            "embedding", lit(0.0), lambda total, x: total + F.pow(x, 2)
        )
        vectors = materialize(
            embeddings_df.filter(
                col("vec_id").isNotNull() & is_finite_vector(col("embedding"))
            )
            .groupBy(col("vec_id").cast("long").alias("vec_id"))
            .agg(
                F.min(col("embedding").cast(f"array<{sql_type}>")).alias("embedding"),
                bool_or(is_query).alias("is_query"),
            ),
            dimensions=F.max(F.size("embedding")),
            squares=F.max(squared_norm),
            queries=count_if("is_query"),
        )
        duplicate_window = Window.partitionBy(
            xxhash64("embedding"), "embedding"
        ).orderBy("vec_id")
        candidates = materialize(
            vectors.rows.withColumn("copy", row_number().over(duplicate_window))
            .filter(col("copy") <= k + 1)
            .select("vec_id", "embedding")
        )
        stats = vectors.observed
        space = VectorSpace(
            stats["dimensions"] or 1, (stats["squares"] or 0) ** 0.5, is_integral
        )
        queries = vectors.rows.filter("is_query").select("vec_id", "embedding")
        return cls(
            space, k, queries, candidates.rows, stats["queries"], candidates.count
        )

    def sample_queries(self, size: int) -> pa.Table:
        """Sample up to `size` queries."""
        return _sample_by_hash(self.queries, self.n_queries, size)

    def sample_points(self, size: int) -> np.ndarray:
        """Sample up to `size` candidates and map them onto the unit sphere."""
        sample = _sample_by_hash(self.candidates, self.n_candidates, size)
        return self.space.on_sphere(sample, as_queries=False)

    def no_matches(self) -> DataFrame:
        """Return the empty result for a search with no queries."""
        return self.ranked(
            literal_frame(self.queries.sparkSession, [], self.space.match_schema)
        )

    def scan_all(self, queries: pa.Table) -> DataFrame:
        """Return ranked matches for a small set of queries by brute force over all candidates."""
        space, k = self.space, self.k

        def score_batch(candidates: pa.RecordBatch) -> Iterator[list]:
            yield list(find_top_k_matches(space, queries, candidates, k).values())

        return self.ranked(
            map_batches(self.candidates, score_batch, space.match_schema)
        )

    def solve_cells(self, queries: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return ranked matches between queries and candidates in the same `cell`.

        The caller must bound the number of candidates per cell. Skewed cells are salted with a
        `lane` key: their queries are split across lanes and their candidates replicated to each.
        """
        space, k = self.space, self.k

        def score_group(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
            return pa.table(find_top_k_matches(space, query_table, candidate_table, k))

        required_lanes = ceil(count("*") / _QUERIES_PER_LANE).alias("lanes")
        skewed_cells = materialize(
            queries.groupBy("cell").agg(required_lanes).filter("lanes > 1")
        )
        num_lanes = coalesce("lanes", lit(1))

        def group_with_salt(rows: DataFrame, salt: Column):
            salted_df = lookup_join(rows, skewed_cells, ["cell"], "left").withColumn(
                "lane", salt
            )
            # Re-alias to avoid ambiguous columns when both cogroup sides come from the same table.
            aliased = [
                col(name).alias(name)
                for name in ("cell", "lane", "vec_id", "embedding")
            ]
            return salted_df.select(*aliased).groupBy("cell", "lane")

        query_groups = group_with_salt(
            queries, pmod(xxhash64("vec_id", "cell"), num_lanes)
        )
        candidate_groups = group_with_salt(
            candidates, explode(sequence(lit(0), num_lanes - 1))
        )
        return self.ranked(
            query_groups.cogroup(candidate_groups).applyInArrow(
                score_group, space.match_schema
            )
        )

    def ranked(self, matches_df: DataFrame) -> DataFrame:
        """Return each query's top k matches with their `rank`, dropping duplicate pairs."""
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        return (
            matches_df.withColumn("rank", dense_rank().over(rank_window))
            .filter(col("rank") <= self.k)
            .select("query_id", "rank", "vec_id", "score")
            .distinct()
        )


def _sample_by_hash(rows: DataFrame, total: int, size: int) -> pa.Table:
    """Deterministically sample up to `size` rows with the smallest ID hashes."""
    id_hash = pmod(xxhash64("vec_id"), lit(2**62))
    # Pre-filter so that each task does not send `size` rows to the final merge.
    filtered_df = rows.filter(
        id_hash / 2**62 < (2 * size + _EXTRA_SAMPLES) / max(total, 1)
    )
    return filtered_df.orderBy(id_hash, "vec_id").limit(size).toArrow()


def find_top_k_matches(
    space: VectorSpace, queries: pa.Table, candidates: pa.Table | pa.RecordBatch, k: int
) -> dict[str, np.ndarray]:
    """Return each query's top k candidates as column arrays, excluding self-matches.

    A matrix multiplication selects a shortlist, which is then rescored pair by pair so that scores
    are identical across tasks and equal vectors tie.
    """
    query_ids = queries["vec_id"].to_numpy()
    candidate_ids = candidates["vec_id"].to_numpy()
    query_matrix = space.matrix(queries)
    candidate_matrix = space.matrix(candidates)
    matches = [(query_ids[:0], candidate_ids[:0], np.empty(0, candidate_matrix.dtype))]
    if len(candidate_ids):
        transposed = candidate_matrix.T.astype(float)
        tolerance = (
            _ROUNDING_TOLERANCE
            * space.greatest_norm
            * np.linalg.norm(query_matrix, axis=1)
        )
        kth = max(len(candidate_ids) - k - 1, 0)
        batch_size = max(_SCORES_PER_STEP // len(candidate_ids), 1)
        for start in range(0, len(query_matrix), batch_size):
            approx_scores = query_matrix[start : start + batch_size] @ transposed
            cutoffs = (
                np.partition(approx_scores, kth, axis=1)[:, kth]
                - tolerance[start : start + batch_size]
            )
            for i, is_shortlisted in enumerate(
                approx_scores >= cutoffs[:, None], start
            ):
                shortlist = is_shortlisted.nonzero()[0]
                shortlist = shortlist[candidate_ids[shortlist] != query_ids[i]]
                scores = (candidate_matrix[shortlist] * query_matrix[i]).sum(axis=1)
                top_k = np.lexsort((candidate_ids[shortlist], -scores))[:k]
                matches.append(
                    (
                        np.full(len(top_k), query_ids[i]),
                        candidate_ids[shortlist[top_k]],
                        scores[top_k],
                    )
                )
    return dict(
        zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*matches)))
    )
