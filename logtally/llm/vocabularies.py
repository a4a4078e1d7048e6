"""Tokenizer loading, and text splitting that preserves tokenization.

BPE never merges across matches of the split pattern. The patterns here use no lookbehind and only
look ahead after whitespace. A *safe split point* lies between two characters that can never be in
the same match, where the first is not whitespace. Tokenizing each side separately gives the same
tokens as tokenizing the whole text, regardless of context.

Files are read once on the driver and serialized with the tasks, so executors need no local copy.
"""

import base64
import json
import os
import re
import string
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
import tokenizers

# Token IDs are stored as binary in this dtype, which training data loaders can map directly.
TOKEN_ID = np.dtype("<u4")

# Split patterns for byte-level vocabularies and for those with end-of-word markers.
BYTE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"""

# Only lists characters whose class is stable across Unicode versions.
SAFE_SPLIT_PATTERN = re.compile(
    r"(?<=\S)(?=[ \t\r\n])"
    r"|(?<=[A-Za-z])(?=[!-@\[-`{-~])"
    r"|(?<=[0-9])(?=[!-/:-~])"
    r"|(?<=[ぁ-ん一-龥])(?=[、。，])"
)

_SPLIT_PRESERVING_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_SPLIT_BEFORE_WHITESPACE = re.compile(r"(?<=\S)(?=[ \t\r\n])")
# Letters that normalisation leaves unchanged, apart from context-independent lowercasing.
_LATIN_LETTERS = "[A-Za-zÀ-ÖØ-öø-ÿ]+"
# Byte-level vocabularies represent bytes as Latin-1, except these, which map to U+0100 onwards.
_REMAPPED_BYTES = {
    byte: 256 + i for i, byte in enumerate([*range(33), *range(127, 161), 173])
}
_BRACKETED_TOKEN = re.compile(r"<[^<>\s,.]*>")
# tiktoken's regex engine overflows its stack on a match of about a million characters.
_MAX_SAFE_MATCH_LENGTH = 100_000
_MAX_CACHE_BYTES = 64 * 2**20
_WORDS_PER_CALL = 2000


def vocabulary_path(filename: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in `directory`, which defaults to `TOKENIZER_DIR`."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError("name the folder of the tokenizer files, or set TOKENIZER_DIR")
    return Path(directory, filename)


@dataclass(frozen=True)
class RankVocabulary:
    """A byte-level BPE vocabulary from a `.tiktoken` rank file, with no special tokens."""

    content: bytes

    @classmethod
    def from_file(cls, path: str | Path) -> "RankVocabulary":
        """Read a file with one base64 token and its rank per line."""
        return cls(Path(path).read_bytes())

    def encode(self, text: str) -> list[int]:
        """Return the token IDs of a text, encoding each split pattern match independently."""
        split_encoding, unsplit_encoding = self._encodings
        if len(text) <= _MAX_SAFE_MATCH_LENGTH:
            return split_encoding.encode_ordinary(text)
        matches = regex.findall(BYTE_PATTERN, text)
        return [
            token
            for match in matches
            for token in unsplit_encoding.encode_ordinary(match)
        ]

    def decode(self, ids: list[int]) -> bytes:
        """Decode token IDs to bytes. The result may start or end mid-character."""
        return self._encodings[0].decode_bytes(ids)

    @cached_property
    def _encodings(self) -> tuple[tiktoken.Encoding, ...]:
        return _load_ranks(self.content)


@lru_cache(maxsize=2)
def _load_ranks(content: bytes) -> tuple[tiktoken.Encoding, ...]:
    lines = [line.split() for line in content.splitlines() if line.strip()]
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tuple(
        tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        for pattern in (BYTE_PATTERN, r"(?s).+")
    )


@dataclass(frozen=True)
class JsonTokenizer:
    """A tokenizer from a `tokenizers` JSON file. Never adds special tokens, pads or truncates."""

    content: str

    @classmethod
    def from_file(cls, path: str | Path) -> "JsonTokenizer":
        """Load a tokenizer file, rejecting pipelines not known to preserve safe split points."""
        content = Path(path).read_text(encoding="utf-8")
        if not _preserves_safe_splits(json.loads(content)):
            raise ValueError(
                f"{path} is neither a byte-level nor a word-end BPE tokenizer"
            )
        return cls(content)

    def token_ends(self, text: str) -> list[int]:
        """Return the exclusive end offset of each token, in characters."""
        encoding = self._memo.tokenizer.encode(text, add_special_tokens=False)
        return [end for _, end in encoding.offsets]

    def edge_token_ends(self, texts: list[str], edge_chars: int) -> Iterator[list[int]]:
        """Yield the `token_ends` of each text, exact within `edge_chars` characters of either end.

        Tokens in the middle are only counted, which is much faster, and all get the same offset.
        """

        def find_middle(text: str) -> slice:
            first = _SPLIT_BEFORE_WHITESPACE.search(text, edge_chars)
            last = _SPLIT_BEFORE_WHITESPACE.search(
                text,
                max(len(text) - 2 * edge_chars, edge_chars),
                len(text) - edge_chars,
            )
            return slice(first.start(), last.start()) if last else slice(0, 0)

        middle_slices = [find_middle(text) for text in texts]
        middle_ids = self.encode_all(
            pa.array(map(str.__getitem__, texts, middle_slices), pa.large_string())
        )
        for text, middle, ids in zip(texts, middle_slices, middle_ids):
            tail_ends = [
                middle.stop + end for end in self.token_ends(text[middle.stop :])
            ]
            yield self.token_ends(text[: middle.start]) + [middle.stop] * len(
                ids
            ) + tail_ends

    def encode_all(self, texts: pa.Array) -> list[np.ndarray]:
        """Return token IDs per text, splitting at safe split points and encoding each word once."""
        words, text_starts = _split_into_words(texts, self._memo.is_mark)
        dict_encoded = words.dictionary_encode()
        packed_ids = self._memo.look_up(dict_encoded.dictionary).cast(pa.large_binary())
        offsets, data = _get_arrow_buffers(packed_ids.take(dict_encoded.indices))
        return np.split(
            data.view(TOKEN_ID), offsets[text_starts[1:-1]] // TOKEN_ID.itemsize
        )

    @cached_property
    def longest_added_token(self) -> int:
        """The length of the longest added token, in characters."""
        added_tokens = self._memo.tokenizer.get_added_tokens_decoder().values()
        return max((len(token.content) for token in added_tokens), default=0)

    @cached_property
    def _memo(self) -> "_WordMemo":
        return _load_tokenizer(self.content)


class _WordMemo:
    """A size-bounded cache of packed token IDs by word, local to each worker process."""

    def __init__(self, tokenizer: tokenizers.Tokenizer, config: dict):
        self.tokenizer = tokenizer
        self._words = self._ids = pa.array([], pa.binary())
        added_token_chars = "".join(
            token["content"] for token in config["added_tokens"]
        )
        delimiters = set(string.punctuation + string.digits) - set(added_token_chars)
        self.is_mark = np.array([chr(byte) in delimiters for byte in range(256)])
        *self._splits, byte_level = _steps(config, "pre_tokenizer", "pretokenizers")
        self._adds_space = byte_level["add_prefix_space"]
        self._lowers = {"type": "Lowercase"} in _steps(
            config, "normalizer", "normalizers"
        )

    def look_up(self, words: pa.Array) -> pa.Array:
        """Return packed token IDs for distinct `words`, encoding and caching any misses."""
        # Build the hash table from the requested words, which are far fewer than the cached ones.
        request_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(request_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[request_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))

        new_words = words.take(misses)
        batches = [
            new_words.slice(i, _WORDS_PER_CALL)
            for i in range(0, len(new_words), _WORDS_PER_CALL)
        ]
        ids = pa.concat_arrays([self._ids, *map(self._encode, batches)])
        self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        # Evict the newer half of the cache, since frequent words tend to be seen early.
        while self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        return ids.take(cache_indices)

    def _encode(self, words: pa.Array) -> pa.Array:
        texts = words.cast(pa.string())
        pattern = (
            f"^[ \n]?{_LATIN_LETTERS}$" if self._splits else f"^ ?{_LATIN_LETTERS}$"
        )
        use_fast_path = np.array(pc.match_substring_regex(texts, pattern)) & (
            not self._adds_space
        )
        fallback_texts = texts.filter(~use_fast_path).to_pylist()
        encodings = self.tokenizer.encode_batch_fast(
            fallback_texts, add_special_tokens=False
        )
        id_iterators = (encoding.ids for encoding in encodings), self._merged(
            texts.filter(use_fast_path)
        )
        packed_ids = [
            _pack_token_ids(next(id_iterators[is_fast]))
            for is_fast in use_fast_path.tolist()
        ]
        return pa.array(packed_ids, pa.binary())

    def _merged(self, words: pa.Array) -> Iterator[list[int]]:
        """Encode Latin-letter words directly with BPE, as each is a single split pattern match."""
        if self._splits:
            words = pc.ascii_ltrim_whitespace(words)
        joined = ",".join((pc.utf8_lower(words) if self._lowers else words).to_pylist())
        byte_level_words = (
            joined.encode().decode("latin-1").translate(_REMAPPED_BYTES).split(",")
        )
        for tokens in map(self.tokenizer.model.tokenize, byte_level_words):
            yield [token.id for token in tokens]


@lru_cache(maxsize=1)
def _load_tokenizer(content: str) -> _WordMemo:
    # Spark already runs one worker per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_str(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return _WordMemo(tokenizer, json.loads(content))


def _pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _steps(config: dict, section: str, sequence_key: str) -> list[dict]:
    return (
        config[section].get(sequence_key, [config[section]])
        if config.get(section)
        else []
    )


def _preserves_safe_splits(config: dict) -> bool:
    normalizers = _steps(config, "normalizer", "normalizers")
    match _steps(config, "pre_tokenizer", "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False} as step]:
            is_supported_split = step.get("use_regex", True)
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel"},
        ]:
            is_supported_split = pattern == WORD_PATTERN
        case _:
            is_supported_split = False
    return (
        is_supported_split
        and not config["model"].get("dropout")
        and all(step in _SPLIT_PRESERVING_NORMALIZERS for step in normalizers)
        and all(
            _BRACKETED_TOKEN.fullmatch(token["content"])
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in config["added_tokens"]
        )
    )


def _get_arrow_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets (rebased to 0) and data bytes of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def _split_into_words(
    texts: pa.Array, is_delimiter: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split UTF-8 texts into words; return the words and the index of each text's first word.

    Uses only the most common safe split points: before a space or line feed that follows
    non-whitespace, and between an ASCII letter and a byte flagged in `is_delimiter`. All non-ASCII
    whitespace starts with the byte C2, E1, E2 or E3.
    """
    offsets, data = _get_arrow_buffers(texts)
    is_split = np.zeros(len(data) + 1, bool)
    is_split[offsets] = True

    space_indices = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    prev1, prev2, prev3 = (
        data.take(space_indices - lag, mode="clip") for lag in (1, 2, 3)
    )
    is_split[
        space_indices[
            (prev1 > ord(" ")) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
        ]
    ] = True

    delimiter_indices = np.flatnonzero(
        np.frombuffer(data.tobytes().translate(is_delimiter.tobytes()), bool)
    )
    prev_lower = data.take(delimiter_indices - 1, mode="clip") | 0x20
    is_split[delimiter_indices[(prev_lower >= ord("a")) & (prev_lower <= ord("z"))]] = (
        True
    )

    split_offsets = np.flatnonzero(is_split).astype(np.int32)
    buffers = [None, pa.py_buffer(split_offsets), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.binary(), len(split_offsets) - 1, buffers)
    return words, np.searchsorted(split_offsets, offsets)
