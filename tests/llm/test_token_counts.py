import json
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from logtally.llm import token_counts
from logtally.llm.queries import document_token_counts
from logtally.llm.token_counts import count_tokens
from logtally.llm.vocabularies import JsonTokenizer, vocabulary_path
from tests.llm.corpora import (
    collect_rows,
    documents,
    edge_case_rows,
    generate_text,
    with_colliding_columns,
)

TOKENIZER_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
REFERENCE_TOKENIZERS = {
    name: Tokenizer.from_file(str(vocabulary_path(name))) for name in TOKENIZER_FILES
}
TOKENIZER_CONTENTS = {
    name: JsonTokenizer.from_file(vocabulary_path(name)).content
    for name in TOKENIZER_FILES
}
FRAGMENTS = [
    *" \n\t'.,!1aΣ日é\u0301\u00a0\u0085\u2003\u3000\x1c😀",
    "ll",
    "The",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join)


def expected_token_ids(name, text):
    return REFERENCE_TOKENIZERS[name].encode(text or "", add_special_tokens=False).ids


def expected_counts(name, rows):
    return Counter(
        (doc_id, len((text or "").encode()), len(expected_token_ids(name, text)))
        for doc_id, text in rows
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=300, deadline=None, database=None)
@given(texts=st.lists(TEXTS, min_size=2, max_size=5))
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    actual = JsonTokenizer(TOKENIZER_CONTENTS[name]).encode_all(
        pa.array(texts).slice(1)
    )
    assert [ids.tolist() for ids in actual] == [
        expected_token_ids(name, text) for text in texts[1:]
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_chunked_token_counts_are_exact_for_edge_case_rows(spark, name):
    rows = [
        *edge_case_rows(),
        (60, "a<|endoftext|>" * 60),
        (61, "b <|endoftext|>c,d" * 50),
    ]
    docs_df = with_colliding_columns(documents(spark, rows))
    counts_df = count_tokens(
        docs_df, JsonTokenizer(TOKENIZER_CONTENTS[name]), chunk_chars=50, overlap=24
    )
    assert collect_rows(counts_df) == expected_counts(name, rows)


def test_retokenizes_only_misaligned_span(spark, monkeypatch):
    rows = [(1, f"{generate_text(400, 1)} {'z' * 300} {generate_text(400, 2)}")]
    passes = []
    original_spread_chunks = token_counts.spread_chunks

    def spy_spread_chunks(texts, chunk_chars, overlap):
        passes.append((overlap, sum(len(row.text) for row in texts.collect())))
        return original_spread_chunks(texts, chunk_chars, overlap)

    monkeypatch.setattr(token_counts, "spread_chunks", spy_spread_chunks)
    tokenizer = JsonTokenizer(TOKENIZER_CONTENTS[TOKENIZER_FILES[0]])
    counts_df = count_tokens(
        documents(spark, rows), tokenizer, chunk_chars=100, overlap=30
    )
    assert collect_rows(counts_df) == expected_counts(TOKENIZER_FILES[0], rows)
    assert [overlap for overlap, _ in passes] == [30, 240]
    assert 300 <= passes[1][1] < 600


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_computes_offsets_only_at_chunk_edges(name, monkeypatch):
    text = generate_text(2000, 1)
    tokenizer = JsonTokenizer(TOKENIZER_CONTENTS[name])
    encoded_lengths = []
    expected = tokenizer.token_ends(text)
    original_token_ends = JsonTokenizer.token_ends

    def spy_token_ends(self, segment):
        encoded_lengths.append(len(segment))
        return original_token_ends(self, segment)

    def filter_edge_offsets(ends):
        return [
            (index, end)
            for index, end in enumerate(ends)
            if not 100 < end < len(text) - 100
        ]

    monkeypatch.setattr(JsonTokenizer, "token_ends", spy_token_ends)
    (actual,) = tokenizer.edge_token_ends([text], 100)
    assert filter_edge_offsets(actual) == filter_edge_offsets(expected)
    assert sum(encoded_lengths) < 400


def test_count_tokens_handles_empty_input(spark):
    assert (
        count_tokens(
            documents(spark, []), JsonTokenizer(TOKENIZER_CONTENTS[TOKENIZER_FILES[0]])
        ).collect()
        == []
    )


def test_rejects_tokenizer_without_stable_split_boundaries(tmp_path):
    config = json.loads(TOKENIZER_CONTENTS[TOKENIZER_FILES[0]])
    config["pre_tokenizer"]["use_regex"] = False
    (tmp_path / "unsplit.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="neither"):
        JsonTokenizer.from_file(tmp_path / "unsplit.json")


def test_sample_token_counts_match_reference_tokenizer(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    counts = expected_counts(TOKENIZER_FILES[0], zip(docs["doc_id"], docs["text"]))
    expected = Counter((*row, row[2] > 512) for row in counts.elements())
    assert collect_rows(document_token_counts(spark, sample_dir)) == expected
