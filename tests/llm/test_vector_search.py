from itertools import product

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from logtally.llm import vectors, voronoi_search
from logtally.llm.curve_search import find_approximate_neighbours
from logtally.llm.hilbert import hilbert_keys
from logtally.llm.queries import (
    QUANTIZED_TOP_MATCHES_SQL,
    nearest_neighbours,
    quantized_top_matches,
)
from logtally.llm.voronoi_search import exact_top_k
from logtally.sources.literals import literal_frame
from tests.comparison import assert_same_table
from tests.llm.corpora import with_colliding_columns

EVERY_FIFTH_ID_FILTER = "vec_id % 5 = 0"
VALID_VECTORS = {
    0: [1, 2],
    1: [1, 2],
    2: [1, 2],
    3: [-3, 0.5],
    5: [4, 0],
    6: [0, 1],
    7: [100, -100],
}
EDGE_CASE_ROWS = [
    *[(vec_id, vector) for vec_id, vector in VALID_VECTORS.items() if vec_id != 5],
    (5, [4]),
    (6, [0, 1]),
    (6, [9, 9]),
    (None, [5, 5]),
    (10, None),
    (15, [1, None]),
    (20, [float("nan"), 1]),
    (25, [float("-inf"), 1]),
    (30, [0, 0]),
    (31, []),
]


def embeddings(spark, rows):
    records = [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in rows]
    df = literal_frame(spark, records, "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    return with_colliding_columns(df.coalesce(2))


def brute_force_knn(vectors_by_id, k, every=5):
    ids = np.array(list(vectors_by_id))
    matrix = np.array(list(vectors_by_id.values()), float)
    matches = []
    for query_id in sorted(vec_id for vec_id in vectors_by_id if vec_id % every == 0):
        scores = (matrix * np.array(vectors_by_id[query_id], float)).sum(axis=1)
        top_indices = [
            i for i in np.lexsort((ids, -scores))[: k + 1] if ids[i] != query_id
        ][:k]
        matches += [
            (query_id, rank, ids[i], scores[i]) for rank, i in enumerate(top_indices, 1)
        ]
    return matches


def generate_clustered_vectors(count):
    """Generate synthetic unit vectors in 30 tight clusters; a third of them are identical."""
    rng = np.random.default_rng(0)
    points = rng.normal(size=(30, 16))[rng.integers(0, 30, count)]
    points += rng.normal(0, 0.05, points.shape)
    points[::3] = points[0]
    return dict(enumerate((points / np.linalg.norm(points, axis=1)[:, None]).tolist()))


def recall(actual, expected):
    match_sets = [
        {(row[0], row[2], row[3]) for row in rows} for rows in (actual, expected)
    ]
    return len(match_sets[0] & match_sets[1]) / len(match_sets[1])


@pytest.mark.parametrize(("axes", "bits"), [(1, 3), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert set(np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1)) == {1}


def test_small_window_achieves_high_recall_on_clustered_vectors(spark):
    vectors_by_id = generate_clustered_vectors(3000)
    df = embeddings(spark, vectors_by_id.items())
    result = find_approximate_neighbours(df, expr(EVERY_FIFTH_ID_FILTER), 10, curves=4)
    assert result.window < 60 and result.sampled_recall >= 0.93
    assert recall(result.matches.collect(), brute_force_knn(vectors_by_id, 10)) >= 0.95


def test_pruning_reduces_replication_and_keeps_results_exact(spark, monkeypatch):
    replication_ratios = []
    original_replicated = voronoi_search._replicated

    def spy_replicated(search, routing):
        unpruned_count = search.n_candidates * len(routing.slices)
        replication_ratios.append(
            original_replicated(search, routing).count() / unpruned_count
        )
        return original_replicated(search, routing)

    monkeypatch.setattr(voronoi_search, "_replicated", spy_replicated)
    monkeypatch.setattr(vectors, "_QUERIES_PER_LANE", 50)
    vectors_by_id = generate_clustered_vectors(3000)
    df = embeddings(spark, vectors_by_id.items())
    matches_df = exact_top_k(
        df, expr(EVERY_FIFTH_ID_FILTER), 4, group_queries=20, slice_candidates=500
    )
    assert sorted(matches_df.collect()) == brute_force_knn(vectors_by_id, 4)
    assert replication_ratios[0] < 0.5


def test_exact_top_k_handles_widely_varying_norms(spark, without_broadcasts):
    rng = np.random.default_rng(1)
    points = rng.integers(-3, 4, (600, 3)) * rng.integers(1, 9, (600, 1))
    vectors_by_id = dict(enumerate(points.tolist()))
    matches_df = exact_top_k(
        embeddings(spark, vectors_by_id.items()),
        expr(EVERY_FIFTH_ID_FILTER),
        3,
        group_queries=5,
    )
    assert sorted(matches_df.collect()) == brute_force_knn(vectors_by_id, 3)


def test_search_handles_edge_case_vectors_as_documented(spark):
    df = embeddings(spark, EDGE_CASE_ROWS)
    is_query = expr(EVERY_FIFTH_ID_FILTER)
    matches_df = find_approximate_neighbours(df, is_query, 20, curves=2).matches
    assert sorted(matches_df.collect()) == brute_force_knn(VALID_VECTORS, 20)
    vectors_with_zeros = VALID_VECTORS | {30: [0, 0], 31: [0, 0]}
    assert sorted(exact_top_k(df, is_query, 20).collect()) == brute_force_knn(
        vectors_with_zeros, 20
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_matches_without_queries_or_candidates(spark, rows):
    df = embeddings(spark, rows)
    is_query = expr(EVERY_FIFTH_ID_FILTER)
    assert (
        find_approximate_neighbours(df, is_query, 3, curves=2).matches.collect() == []
    )
    assert exact_top_k(df, is_query, 3).collect() == []


def test_sample_nearest_neighbours_meet_recall_threshold(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet").to_pydict()
    expected = brute_force_knn(
        dict(zip(table["vec_id"], table["embedding"])), 20, every=20
    )
    actual = sorted(nearest_neighbours(spark, sample_dir).collect())
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert recall(actual, expected) >= 0.93


def test_sample_quantized_top_matches_equal_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = pa.table(connection.sql(QUANTIZED_TOP_MATCHES_SQL))
    assert_same_table(quantized_top_matches(spark, sample_dir), expected)
