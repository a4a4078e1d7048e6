"""Word tokenization and n-gram hashing. Words are split on whitespace and lowercased."""

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# An odd 64-bit multiplier with well-mixed bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HALF_HASH_BITS = np.uint64(32)
_BLOCK_CHARS = 2**20
_MAX_BATCH_BYTES = 16 * 2**20
_WORD_END = re.compile(r"\s|\Z")


def iter_text_blocks(text: str) -> Iterator[str]:
    """Yield blocks split on word boundaries, so a large text is never tokenized all at once."""
    start = 0
    while start < len(text):
        end = _WORD_END.search(text, start + _BLOCK_CHARS).start()
        yield text[start:end]
        start = end


def split_words(text: str) -> Iterator[str]:
    """Iterate over the lowercased words of a text, in order."""
    return chain.from_iterable(
        block.lower().split() for block in iter_text_blocks(text)
    )


def hash_words(text: str) -> np.ndarray:
    """Return a 64-bit hash of each word. Hashes are deterministic across processes."""
    return np.fromiter(
        map(xxh3_64_intdigest, map(str.encode, split_words(text))), np.uint64
    )


def hash_words_batch(texts: pa.Array) -> list[np.ndarray]:
    """Compute `hash_words` for each text.

    Each distinct word is hashed only once, unless the batch exceeds `_MAX_BATCH_BYTES`.
    """
    if texts.nbytes > _MAX_BATCH_BYTES:
        return [hash_words(text) for text in texts.to_pylist()]
    tokens = pc.utf8_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    vocabulary = pa.ListArray.from_arrays(
        [0, len(encoded.dictionary)], encoded.dictionary
    )
    joined = pc.binary_join(vocabulary, pa.scalar(" ", texts.type))[0].as_py()
    hashes = np.fromiter(
        map(xxh3_64_intdigest, joined.lower().encode().split(b" ")), np.uint64
    )
    codes = encoded.indices.to_numpy()
    # Leading or trailing whitespace produces an empty token.
    empty_indices = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
    ends = tokens.offsets.to_numpy()[1:]
    return np.split(
        hashes[np.delete(codes, empty_indices)], ends - empty_indices.searchsorted(ends)
    )[:-1]


def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Return a 64-bit hash of each n-gram in order, or an empty array for fewer than `n` words."""
    count = max(len(word_hashes) - n + 1, 0)
    ngram_hashes = np.zeros(count, np.uint64)
    for offset in range(n):
        ngram_hashes += word_hashes[offset : offset + count]
        ngram_hashes *= _HASH_MULTIPLIER
    return ngram_hashes ^ (ngram_hashes >> _HALF_HASH_BITS)
