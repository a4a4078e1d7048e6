import base64
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from logtally.llm.byte_bpe import TreeCodec, decode_token_ids, encode_documents
from logtally.llm.queries import bpe_round_trip
from logtally.llm.vocabularies import BYTE_PATTERN, RankVocabulary, vocabulary_path
from tests.llm.corpora import (
    collect_rows,
    documents,
    edge_case_rows,
    generate_text,
    with_colliding_columns,
)

VOCABULARY = RankVocabulary.from_file(vocabulary_path("byte_bpe_multi_50k.tiktoken"))
RANKS = [line.split() for line in VOCABULARY.content.splitlines()]
REFERENCE_TOKENIZER = tiktoken.Encoding(
    "whole texts",
    pat_str=BYTE_PATTERN,
    mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in RANKS},
    special_tokens={},
)
FRAGMENTS = [*" \n\t'.,!1a日、é\u00a0\x1c😀", "  ", "ll", "re", "s", "the", "23", "ing"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)


def make_codec(leaf_size):
    return TreeCodec(RankVocabulary(VOCABULARY.content), leaf_size)


def expected_token_bytes(text):
    return np.array(REFERENCE_TOKENIZER.encode_ordinary(text or ""), "<u4").tobytes()


@settings(max_examples=500, deadline=None, database=None)
@given(TEXTS, TEXTS, TEXTS)
def test_join_is_associative_and_matches_full_text_encoding(first, second, third):
    join = TreeCodec(VOCABULARY).join
    a, b, c = map(VOCABULARY.encode, (first, second, third))
    expected = REFERENCE_TOKENIZER.encode_ordinary(first + second + third)
    assert join(join(a, b), c) == join(a, join(b, c)) == expected


def test_join_reencodes_only_boundary_words(monkeypatch):
    left = VOCABULARY.encode(generate_text(500, 1) + " un")
    right = VOCABULARY.encode("do " + generate_text(500, 2))
    encode_calls = []
    monkeypatch.setattr(
        RankVocabulary, "encode", lambda _, text: encode_calls.append(text) or []
    )
    TreeCodec(VOCABULARY).join(left, right)
    assert encode_calls == [" undo"]


def test_round_trips_match_exceeding_regex_engine_limit():
    text = " " * 1_200_000 + "x"
    codec = make_codec(400_000)
    assert codec.decode(np.array(codec.encode(text))) == text.encode()


def test_multi_shuffle_tree_round_trips_edge_case_rows(spark):
    docs = with_colliding_columns(documents(spark, edge_case_rows()))
    encoded = encode_documents(docs, make_codec(7), chunk_chars=100, fan_in=4)
    result = encoded.withColumn("bytes", decode_token_ids(col("ids"), make_codec(5)))
    assert collect_rows(result) == Counter(
        (i, expected_token_bytes(t), (t or "").encode()) for i, t in edge_case_rows()
    )


def test_invalid_utf8_is_encoded_as_replacement_character(spark):
    # The bytes are intentionally invalid UTF-8.
    docs = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert encode_documents(docs, make_codec(8)).first().ids == expected_token_bytes(
        "a\ufffdb"
    )


def test_empty_input_returns_no_rows(spark):
    assert encode_documents(documents(spark, []), make_codec(8)).collect() == []


def test_sample_digests_match_reference_tokenizer(spark, sample_dir):
    expected = Counter()
    for doc in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        token_bytes = expected_token_bytes(doc["text"])
        digests = [
            sha256(content).hexdigest()
            for content in (token_bytes, doc["text"].encode())
        ]
        expected[doc["doc_id"], len(token_bytes) // 4, *digests] += 1
    assert collect_rows(bpe_round_trip(spark, sample_dir)) == expected
