import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from logtally.llm.cliques import similarity_lower_bound
from logtally.llm.jaccard_join import deduplicate_by_similarity, cluster_near_duplicates
from logtally.llm.minhash import SIGNATURE_VALUE, ShingleSimilarity
from logtally.llm.queries import near_duplicate_classes
from logtally.llm.words import split_words
from tests.llm.corpora import (
    collect_rows,
    documents,
    edge_case_rows,
    generate_text,
    with_colliding_columns,
    generate_words,
)


def brute_force_classes(rows):
    """Yield each row's ID, cluster ID and degree by comparing all pairs that share a shingle."""
    shingle_sets = []
    for _, text in rows:
        words = (text or "").lower().split()
        shingle_sets.append(
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        )
    inverted_index = defaultdict(set)
    for i, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            inverted_index[shingle].add(i)
    neighbours = []
    for query_set in shingle_sets:
        overlaps = Counter(j for shingle in query_set for j in inverted_index[shingle])
        neighbours.append(
            {
                j
                for j, n in overlaps.items()
                if 5 * n >= 4 * (len(query_set) + len(shingle_sets[j]) - n)
            }
        )
    for i, (doc_id, _) in enumerate(rows):
        component = {i}
        while (
            expanded := set().union(*[neighbours[member] for member in component])
        ) != component:
            component = expanded
        ids = [rows[member][0] for member in component if rows[member][0] is not None]
        yield doc_id, min(ids, default=None), len(neighbours[i]) - 1


def apply_random_edits(words, num_edits, seed):
    rng, edited = random.Random(seed), list(words)
    for i in rng.sample(range(len(edited)), num_edits):
        edited[i] = f"edit{seed}"
    return " ".join(edited)


def make_near_duplicate_rows():
    """Build a large near-threshold cluster, exact duplicates, a chain and pairs at Jaccard 4/5."""
    base = generate_words(150, 5)
    chain_words = generate_words(260, 6)
    unique_words = [f"w{i}" for i in range(55)]
    return [
        *[(100 + n, apply_random_edits(base, n % 4, n)) for n in range(60)],
        *[
            (200 + n, "Same  few\nwords" if n % 2 else "same few words")
            for n in range(40)
        ],
        *[(300 - n, " ".join(chain_words[8 * n : 8 * n + 100])) for n in range(20)],
        *[(400 + size, " ".join(unique_words[:size])) for size in (44, 54, 55)],
        *edge_case_rows(),
    ]


def test_pruning_threshold_is_where_posterior_crosses_tolerance():
    similarity = ShingleSimilarity()
    grid = np.linspace(0, 1, 200_001)

    def compute_posterior(matches, num_hashes):
        density = grid**matches * (1 - grid) ** (num_hashes - matches)
        return density[grid >= 0.8].sum() / density.sum()

    for num_hashes in (32, 96, 200):
        threshold = similarity.fewest_matches(num_hashes)
        assert (
            compute_posterior(threshold - 1, num_hashes)
            < similarity.tolerance
            <= compute_posterior(threshold, num_hashes)
        )


def test_minhash_estimates_jaccard_and_prunes_only_dissimilar_pairs():
    similarity, texts = ShingleSimilarity(), []
    for group in range(300):
        words = [f"{group}.{i}" for i in range(104)]
        texts += [" ".join(words[:size]) for size in (104, 84, 44)]
    signatures = np.array(
        [np.frombuffer(similarity.sketch(t)[2], SIGNATURE_VALUE) for t in texts]
    )
    base_indices = np.arange(0, len(texts), 3)
    match_rates = (signatures[base_indices] == signatures[base_indices + 1]).mean(
        axis=1
    )
    assert match_rates.mean() == pytest.approx(0.8, abs=0.01)
    assert match_rates.std() == pytest.approx(
        (0.8 * 0.2 / signatures.shape[1]) ** 0.5, rel=0.15
    )
    assert (
        len(similarity.plausible_pairs(signatures, base_indices, base_indices + 1)[0])
        == 300
    )
    assert (
        len(similarity.plausible_pairs(signatures, base_indices, base_indices + 2)[0])
        == 0
    )


def test_small_blocks_and_shuffle_joins_find_each_edge_once(spark, without_broadcasts):
    docs = with_colliding_columns(documents(spark, make_near_duplicate_rows()))
    clusters = cluster_near_duplicates(docs, block_shingles=4000)
    assert collect_rows(clusters) == Counter(
        brute_force_classes(make_near_duplicate_rows())
    )


@given(st.lists(st.sets(st.integers(0, 59), max_size=12), min_size=2, max_size=2))
def test_pairwise_similarity_meets_lower_bound_from_centre(diffs):
    centre = set(range(40))
    left, right = variants = [centre ^ diff for diff in diffs]
    lower_bound = min(
        similarity_lower_bound(np.array([*centre]), np.array([*variant]))
        for variant in variants
    )
    assert len(left & right) / len(left | right) >= lower_bound


def test_edges_of_clique_members_and_non_members_match_brute_force(
    spark, without_broadcasts
):
    # Two overlapping clusters, each with members near and far from its centre, plus duplicates.
    words = generate_words(175, 7)
    bases = words[:150], words[25:]
    rows = [
        (n, apply_random_edits(bases[n % 2], 1 if n % 7 else 2 + n % 3, n))
        for n in range(560)
    ]
    rows += [
        *rows[:20],
        (None, rows[3][1]),
        (900, " ".join(words[12:162])),
        *edge_case_rows(),
    ]
    clusters = cluster_near_duplicates(documents(spark, rows), block_shingles=20_000)
    assert collect_rows(clusters) == Counter(brute_force_classes(rows))


def test_clique_members_are_compared_only_with_non_members(spark):
    comparison_count = spark.sparkContext.accumulator(0)

    class CountingSimilarity(ShingleSimilarity):
        def plausible_pairs(self, signatures, left, right):
            comparison_count.add(len(left))
            return super().plausible_pairs(signatures, left, right)

    base, clique_size = generate_words(200, 8), 3000
    rows = [(n, apply_random_edits(base, 1, n)) for n in range(clique_size)] + [
        (clique_size, " ".join(base[:175]))
    ]
    clusters = cluster_near_duplicates(documents(spark, rows), CountingSimilarity())
    assert collect_rows(clusters) == Counter(
        (doc_id, 0, clique_size) for doc_id, _ in rows
    )
    # Each pair is compared twice: once during pruning and once during verification.
    assert comparison_count.value == 2 * clique_size


def test_deduplication_keeps_one_row_per_cluster_with_all_columns(spark):
    text = generate_text(200, 1)
    other_text = generate_text(200, 2)
    expected = [(1, text), (1, other_text), (4, None), (None, "alone")]
    duplicates = [
        (1, text),
        (2, f"{text} more"),
        (None, other_text),
        (5, ""),
        (None, "alone"),
    ]
    docs = with_colliding_columns(documents(spark, duplicates + expected))
    assert collect_rows(deduplicate_by_similarity(docs)) == collect_rows(
        with_colliding_columns(documents(spark, expected))
    )


def test_long_texts_are_compared_without_truncation(spark):
    # Both halves are longer than a block, and the third text differs only in its second half.
    prefix, suffix, other_suffix = (generate_text(200_000, seed) for seed in (1, 2, 3))
    texts = [
        f"{prefix} {suffix}",
        f"{prefix} changed {suffix}",
        f"{prefix} {other_suffix}",
    ]
    clusters = cluster_near_duplicates(documents(spark, enumerate(texts)))
    assert sorted(clusters.collect()) == [(0, 0, 1), (1, 0, 1), (2, 2, 0)]
    assert list(split_words(texts[0])) == texts[0].split()


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


def test_sample_clusters_match_brute_force(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    expected = Counter(brute_force_classes(list(zip(docs["doc_id"], docs["text"]))))
    assert collect_rows(near_duplicate_classes(spark, sample_dir)) == expected
