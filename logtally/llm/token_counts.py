"""Exact token counts for texts of any length, computed by aligning overlapping chunks.

Tokenization is unreliable near chunk edges, where context is missing. Adjacent chunks realign at an
*anchor*: a safe split point in their overlap that is a token boundary in both. Each chunk counts
the tokens between the anchors it shares with the previous and next chunks.
"""

from bisect import bisect_right
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    bool_or,
    coalesce,
    col,
    count,
    expr,
    lag,
    lead,
    length,
    lit,
    map_keys,
    octet_length,
    try_element_at,
)

from logtally.llm.chunks import one_row_per_copy, spread_chunks
from logtally.llm.corpus import (
    DOCUMENT_KEY,
    document_key,
    doc_id_from_key,
    select_texts,
)
from logtally.llm.tasks import map_batches
from logtally.llm.vocabularies import SAFE_SPLIT_PATTERN, JsonTokenizer
from logtally.operators.joins import lookup_join
from logtally.storage.scratch import materialize

_OVERLAP_GROWTH_FACTOR = 8
_SPAN_KEYS = ["document", "n_bytes", "origin", "copies"]
_ANCHORED_CHUNK_SCHEMA = (
    f"document {DOCUMENT_KEY}, n_bytes BIGINT, origin BIGINT, copies BIGINT, chunk INT, "
    "head MAP<BIGINT, BIGINT>, tail MAP<BIGINT, BIGINT>"
)


def count_tokens(
    docs_df: DataFrame,
    tokenizer: JsonTokenizer,
    chunk_chars: int = 16_384,
    overlap: int = 128,
) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` for each input row.

    Texts longer than `chunk_chars` characters are chunked and distributed across tasks. If two
    adjacent chunks share no anchor, the span between the nearest valid anchors is retried with a
    larger overlap until it aligns or fits in a single chunk.

    Null and empty texts have zero bytes and zero tokens. Each input row produces one output row,
    even if its ID is null or duplicated. Other columns are ignored.
    """
    if not 0 < 2 * overlap <= chunk_chars:
        raise ValueError("the overlap must be positive and at most half a chunk")

    def count_unchunked(batch: pa.RecordBatch) -> Iterator[list]:
        counts = [len(ids) for ids in tokenizer.encode_all(batch["text"])]
        yield [batch["doc_id"], batch["n_bytes"], counts]

    texts = select_texts(docs_df).withColumn(
        "n_bytes", octet_length("text").cast("long")
    )
    is_long = length("text") > chunk_chars
    long_texts_df = texts.filter(is_long).select(
        document_key().alias("document"), "n_bytes", "text"
    )
    chunked_counts_df = (
        _count_aligned_spans(long_texts_df, tokenizer, chunk_chars, overlap)
        .groupBy("document", "n_bytes", "copies")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .transform(one_row_per_copy)
        .select(doc_id_from_key(col("document")).alias("doc_id"), "n_bytes", "n_tokens")
    )
    schema = "doc_id BIGINT, n_bytes BIGINT, n_tokens BIGINT"
    return map_batches(texts.filter(~is_long), count_unchunked, schema).unionByName(
        chunked_counts_df
    )


def _count_aligned_spans(
    texts: DataFrame, tokenizer: JsonTokenizer, chunk_chars: int, overlap: int
) -> DataFrame:
    """Return non-overlapping spans that fully cover each text, with `n_tokens` per span."""
    is_unaligned = col("n_tokens").isNull()
    pending_df = texts.withColumn("origin", lit(0).cast("long"))
    aligned_dfs = []
    while True:
        chunks_df = _find_chunk_anchors(pending_df, tokenizer, chunk_chars, overlap)
        spans = materialize(
            _merge_chunks_at_anchors(chunks_df), failed=bool_or(is_unaligned)
        )
        aligned_dfs.append(spans.rows.filter(~is_unaligned))
        if not spans.observed["failed"]:
            return reduce(DataFrame.unionByName, aligned_dfs)
        unaligned_df = spans.rows.filter(is_unaligned).select(
            "document", "start", "end"
        )
        pending_df = lookup_join(
            texts, spans.narrowed(unaligned_df), ["document"]
        ).select(
            "document",
            "n_bytes",
            col("start").alias("origin"),
            expr("substring(text, int(start) + 1, int(end - start)) AS text"),
        )
        overlap *= _OVERLAP_GROWTH_FACTOR
        chunk_chars = max(chunk_chars, 4 * overlap)


def _find_chunk_anchors(
    spans_df: DataFrame, tokenizer: JsonTokenizer, chunk_chars: int, overlap: int
) -> DataFrame:
    """Map each chunk's candidate `head` and `tail` anchors to its token count before them."""

    def find_edge_anchors(
        ends: list[int], text: str, chunk_idx: int, num_chunks: int, offset: int
    ) -> tuple:
        # Stay clear of the chunk edges, where a truncated added token looks like ordinary text.
        radius = max(overlap - tokenizer.longest_added_token, 0)

        def find_anchors(boundary: int) -> list[tuple[int, int]]:
            splits = SAFE_SPLIT_PATTERN.finditer(
                text, boundary - offset - radius, boundary - offset + radius
            )
            candidates = [
                (split.start(), bisect_right(ends, split.start())) for split in splits
            ]
            return [
                (offset + pos, n) for pos, n in candidates if n and ends[n - 1] == pos
            ]

        is_last = chunk_idx == num_chunks - 1
        head = find_anchors(chunk_idx * chunk_chars) if chunk_idx else [(0, 0)]
        tail = (
            [(offset + len(text), len(ends))]
            if is_last
            else find_anchors((chunk_idx + 1) * chunk_chars)
        )
        return head, tail

    def process_batch(batch: pa.RecordBatch) -> Iterator[list]:
        texts, *metadata = (
            batch[name].to_pylist() for name in ("text", "chunk", "chunks", "offset")
        )
        ends = tokenizer.edge_token_ends(texts, 2 * overlap)
        heads, tails = zip(*map(find_edge_anchors, ends, texts, *metadata))
        yield [*batch.select([*_SPAN_KEYS, "chunk"]).columns, list(heads), list(tails)]

    return map_batches(
        spread_chunks(spans_df, chunk_chars, overlap),
        process_batch,
        _ANCHORED_CHUNK_SCHEMA,
    )


def _merge_chunks_at_anchors(chunks_df: DataFrame) -> DataFrame:
    """Return the spans between shared anchors. `n_tokens` is null for multi-chunk spans."""
    chunk_window = Window.partitionBy(*_SPAN_KEYS).orderBy("chunk")

    def first_shared_anchor(anchor_col: str, adjacent_anchors: Column) -> Column:
        other_anchors = coalesce(adjacent_anchors.over(chunk_window), anchor_col)
        return array_min(array_intersect(map_keys(anchor_col), map_keys(other_anchors)))

    token_count = try_element_at("tail", "end") - try_element_at("head", "start")
    anchored_df = chunks_df.withColumns(
        {
            "start": first_shared_anchor("head", lag("tail")),
            "end": first_shared_anchor("tail", lead("head")),
        }
    )
    return (
        anchored_df.withColumn("stretch", count("start").over(chunk_window))
        .groupBy(*_SPAN_KEYS, "stretch")
        .agg(
            (col("origin") + F.min("start")).alias("start"),
            (col("origin") + F.max("end")).alias("end"),
            F.sum(token_count).alias("n_tokens"),
        )
    )
