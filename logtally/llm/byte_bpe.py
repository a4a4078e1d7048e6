"""Byte-level BPE encoding and decoding as a tree reduction.

Encodings form a monoid: merging two gives the encoding of their concatenated texts, and the empty
encoding is the identity. A text can therefore be split anywhere, even within a word, and its chunks
can be encoded by different tasks and merged associatively.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, length, octet_length

from logtally.llm.chunks import one_row_per_copy, spread_chunks
from logtally.llm.corpus import (
    DOCUMENT_KEY,
    doc_id_from_key,
    select_keyed_texts,
    select_texts,
)
from logtally.llm.tasks import make_column_udf, map_groups, map_rows
from logtally.llm.vocabularies import SAFE_SPLIT_PATTERN, TOKEN_ID, RankVocabulary
from logtally.storage.scratch import materialize

_INITIAL_WINDOW = 8
_NODE_SCHEMA = f"document {DOCUMENT_KEY}, copies BIGINT, node INT, ids BINARY"


@dataclass(frozen=True)
class TreeCodec:
    """Tree-based encoder and decoder for a single task. A leaf has at most `leaf_size` items."""

    vocabulary: RankVocabulary
    leaf_size: int = 2048

    def encode(self, text: str) -> list[int]:
        """Recursively encode both halves of a text and merge the results."""
        if len(text) <= self.leaf_size:
            return self.vocabulary.encode(text)
        middle = len(text) // 2
        return self.join(self.encode(text[:middle]), self.encode(text[middle:]))

    def decode(self, ids: np.ndarray) -> bytes:
        """Recursively decode both halves of the token ids and concatenate the results."""
        if len(ids) <= self.leaf_size:
            return self.vocabulary.decode(ids.tolist())
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """Merge two encodings into the encoding of their concatenated texts.

        Only tokens between the nearest safe split points on either side of the boundary can
        change, so only those are re-encoded.
        """
        left_end = len(left) - self._unsettled(left, at_end=True)
        right_start = self._unsettled(right, at_end=False)
        boundary_text = self.vocabulary.decode(
            left[left_end:] + right[:right_start]
        ).decode()
        return (
            left[:left_end]
            + self.vocabulary.encode(boundary_text)
            + right[right_start:]
        )

    def join_all(self, parts: Sequence[list[int]]) -> list[int]:
        """Merge one or more encodings in order using a balanced tree reduction."""
        if len(parts) == 1:
            return parts[0]
        middle = len(parts) // 2
        return self.join(self.join_all(parts[:middle]), self.join_all(parts[middle:]))

    def _unsettled(self, ids: list[int], at_end: bool) -> int:
        """Count tokens from one end to the nearest safe split point, or all if there is none.

        The search window at that end doubles until it contains a split point.
        """
        width = _INITIAL_WINDOW
        while True:
            window = ids[-width:] if at_end else ids[:width]
            # The window's inner edge may split a multi-byte character, which is then dropped.
            text = self.vocabulary.decode(window).decode(errors="ignore")
            if split_points := [
                match.start() for match in SAFE_SPLIT_PATTERN.finditer(text)
            ]:
                edge_text = (
                    text[split_points[-1] :] if at_end else text[: split_points[0]]
                )
                edge_tokens = reversed(window) if at_end else window
                offsets = accumulate(
                    len(self.vocabulary.decode([token])) for token in edge_tokens
                )
                return bisect_left(list(offsets), len(edge_text.encode())) + 1
            if width >= len(ids):
                return len(ids)
            width *= 2


def encode_documents(
    docs: DataFrame, codec: TreeCodec, chunk_chars: int = 32_768, fan_in: int = 32
) -> DataFrame:
    """Return each row's `doc_id` and token `ids`, packed as little-endian unsigned 32-bit integers.

    A text of up to `chunk_chars` characters is encoded by the task that reads it. Longer texts are
    split into chunks that other tasks encode, and each higher tree level is a shuffle that merges
    `fan_in` adjacent nodes. Null and empty texts have no tokens. Each input row produces one output
    row, even if its id is null or duplicated. Other columns are ignored.
    """
    if fan_in < 2:
        raise ValueError("a level must join at least two neighbours")

    def encode_row(*values) -> Iterator[tuple]:
        yield *values[:-1], _pack_token_ids(codec.encode(values[-1]))

    def merge_children(parent: tuple, children: list[tuple]) -> Iterator[tuple]:
        parts = [np.frombuffer(ids, TOKEN_ID).tolist() for _, ids in sorted(children)]
        yield *parent, _pack_token_ids(codec.join_all(parts))

    texts = select_texts(docs)
    is_long = length("text") > chunk_chars
    long_texts = select_keyed_texts(texts.filter(is_long))
    chunks = spread_chunks(long_texts, chunk_chars).select(
        "document", "copies", "chunk", "text"
    )
    leaves = materialize(map_rows(chunks, encode_row, _NODE_SCHEMA), last=F.max("node"))

    nodes = leaves.rows
    last_node = leaves.observed["last"]
    while last_node:
        children = nodes.withColumn("parent", floor(col("node") / fan_in))
        nodes = map_groups(
            children, ["document", "copies", "parent"], merge_children, _NODE_SCHEMA
        )
        last_node //= fan_in
    roots = one_row_per_copy(nodes).select(
        doc_id_from_key(col("document")).alias("doc_id"), "ids"
    )
    return map_rows(
        texts.filter(~is_long), encode_row, "doc_id BIGINT, ids BINARY"
    ).unionByName(roots)


def decode_token_ids(ids: Column, codec: TreeCodec) -> Column:
    """Decode packed token ids to bytes, preserving nulls. An unknown id raises an error."""

    def decode(packed: bytes | None) -> bytes | None:
        return None if packed is None else codec.decode(np.frombuffer(packed, TOKEN_ID))

    return make_column_udf(decode, "BINARY")(ids)


def token_count(ids: Column) -> Column:
    """Return the number of packed token ids."""
    return (octet_length(ids) / TOKEN_ID.itemsize).cast("long")


def _pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, TOKEN_ID).tobytes()
