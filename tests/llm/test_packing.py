import zlib
from collections import Counter, defaultdict
from itertools import accumulate, permutations
from unittest import mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from logtally.llm import packing as packing_module
from logtally.llm.bin_packing import best_fit_decreasing, bin_count_lower_bound
from logtally.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from logtally.llm.queries import packed_sequences
from logtally.llm.vocabularies import JsonTokenizer, vocabulary_path
from logtally.sources.literals import literal_frame
from logtally.storage.scratch import materialize
from tests.llm.corpora import (
    COLLIDING_COLUMN_NAMES,
    documents,
    edge_case_rows,
    with_colliding_columns,
)

FILE = vocabulary_path("word_bpe_49k.json")
REFERENCE_TOKENIZER = Tokenizer.from_file(str(FILE))


def expected_pieces(rows, capacity):
    for doc_id, text in rows:
        ids = np.array(
            [*REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids, 1],
            "<u4",
        )
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece = ids[start : start + capacity]
            yield doc_id, piece_index, start, len(piece), piece.tobytes()


def make_lengths_df(spark, lengths):
    return literal_frame(
        spark, [{"length": length} for length in lengths], "length BIGINT"
    )


def validate_and_count_sequences(packed_rows, capacity):
    sequences = defaultdict(list)
    for row in packed_rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert offsets == (0, *accumulate(lengths[:-1]))
        assert sum(lengths) <= capacity
    return len(sequences)


def optimal_bin_count(sizes, capacity):
    def count_next_fit_bins(ordered_sizes):
        num_bins, remaining = 0, 0
        for size in ordered_sizes:
            num_bins, remaining = (
                (num_bins, remaining - size)
                if size <= remaining
                else (num_bins + 1, capacity - size)
            )
        return num_bins

    return min(map(count_next_fit_bins, permutations(sizes)))


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(1, 12), min_size=1, max_size=6), st.integers(12, 15))
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(sizes, capacity):
    bins = best_fit_decreasing(np.array(sizes), capacity)
    lower_bound = bin_count_lower_bound(np.bincount(sizes, minlength=capacity + 1))
    assert np.bincount(bins, sizes).max() <= capacity
    assert (
        sum(sizes) / capacity
        <= lower_bound
        <= optimal_bin_count(sizes, capacity)
        <= bins.max() + 1
    )


def test_best_fit_selects_fullest_bin_with_enough_capacity():
    assert best_fit_decreasing(np.array([12, 9, 9, 2]), 20).tolist() == [0, 1, 1, 1]


@pytest.mark.parametrize(("size", "bins"), [(51, 60), (34, 30), (26, 20), (25, 15)])
def test_lower_bound_accounts_for_unusable_capacity(size, bins):
    assert bin_count_lower_bound(np.bincount([size] * 60, minlength=101)) == bins


def test_repacking_across_small_partitions_reduces_sequence_count(spark, monkeypatch):
    passes = []

    def materialize_spy(df, **aggregates):
        passes.append(materialize(df, **aggregates))
        return passes[-1]

    monkeypatch.setattr(packing_module, "materialize", materialize_spy)
    lengths = np.random.default_rng(0).integers(1, 45, 600).tolist()
    pieces = with_colliding_columns(make_lengths_df(spark, lengths))
    packing = pack_pieces(pieces, 100, partition_pieces=40)
    packed_rows = packing.pieces.collect()
    assert packing.pieces.columns == [
        "length",
        *COLLIDING_COLUMN_NAMES,
        "sequence_id",
        "offset",
    ]
    assert sorted(row.length for row in packed_rows) == sorted(lengths)
    assert (
        validate_and_count_sequences(packed_rows, 100)
        == packing.sequences
        <= packing.lower_bound + 1
    )
    assert packing.sequences < passes[0].observed["sequences"]


def test_sequences_preserve_token_ids_of_edge_case_rows(spark):
    docs = with_colliding_columns(documents(spark, edge_case_rows()))
    packed_pieces = pack_pieces(
        tokenize_and_split(docs, JsonTokenizer.from_file(FILE), 64, 1), 64
    ).pieces
    actual = Counter(
        (
            doc_id,
            piece_index,
            64 * piece_index,
            length,
            sequence.ids[4 * offset : 4 * (offset + length)],
        )
        for sequence in assemble_sequences(packed_pieces).collect()
        for offset, length, doc_id, piece_index in sequence.pieces
    )
    assert actual == Counter(expected_pieces(edge_case_rows(), 64))


def test_empty_input_returns_no_sequences(spark):
    packing = pack_pieces(make_lengths_df(spark, []), 10)
    assert (packing.pieces.collect(), packing.sequences, packing.lower_bound) == (
        [],
        0,
        0,
    )


def test_rejects_invalid_piece_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(make_lengths_df(spark, [None, 0, 10, 11]), 10)


def test_sample_packs_into_minimum_number_of_sequences(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    pieces = expected_pieces(zip(docs["doc_id"], docs["text"]), 4096)
    packed_rows = packed_sequences(spark, sample_dir).collect()
    assert sorted(row[:5] for row in packed_rows) == sorted(
        (*p[:4], zlib.crc32(p[4])) for p in pieces
    )
    assert validate_and_count_sequences(packed_rows, 4096) == -(
        -sum(row.length for row in packed_rows) // 4096
    )


@pytest.mark.parametrize(
    "path", [FILE, vocabulary_path("byte_bpe_50k.json")], ids=["word", "byte"]
)
def test_plain_words_use_merge_only_path_and_match_reference_ids(path):
    reference = Tokenizer.from_file(str(path))
    tokenizer = JsonTokenizer.from_file(path)
    letters = [
        chr(code) for code in [*range(128), *range(192, 256)] if chr(code).isalpha()
    ]
    plain_texts = [f"{letter} Qz{letter} {letter}{letter}qZ" for letter in letters]
    mixed_texts = [
        f"a{chr(code)}s\nQz{chr(code)}<|endoftext|>x" for code in range(0x180)
    ]
    with mock.patch.object(tokenizer._memo, "tokenizer", wraps=reference) as spy:
        actual = tokenizer.encode_all(pa.array(plain_texts))
    assert not any(call.args[0] for call in spy.encode_batch_fast.call_args_list)
    actual += tokenizer.encode_all(pa.array(mixed_texts))
    expected = [
        reference.encode(text, add_special_tokens=False).ids
        for text in plain_texts + mixed_texts
    ]
    assert [ids.tolist() for ids in actual] == expected
