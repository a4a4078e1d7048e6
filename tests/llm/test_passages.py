import tracemalloc
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import settings
from hypothesis import strategies as st
from logtally.llm.words import hash_words, hash_words_batch
from tests.llm.corpora import EDGE_CASE_TEXTS


def run(prefix, num_words):
    """Generate a sequence of unique synthetic words with the given prefix."""
    return [f"{prefix}{i}" for i in range(num_words)]


def chain_score(chain):
    score = sum(anchor.length - 2 for anchor in chain)
    for previous, current in pairwise(chain):
        gaps = [current[side] - previous[side] - previous.length + 2 for side in (0, 1)]
        score -= sum(gaps) / 2 if min(gaps) >= 0 else np.inf
    return score


def test_batch_word_hashes_match_per_text_hashes():
    spaces = [chr(code) for code in range(0x3001) if chr(code).isspace()]
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        f"ΟΣ{space}Σ\u200bb{space}" for space in spaces
    ]
    batch_hashes = hash_words_batch(pa.array(["skipped", *texts]).slice(1))
    assert [hashes.tolist() for hashes in batch_hashes] == [
        hash_words(t).tolist() for t in texts
    ]


SYMBOL_SEQUENCES = st.lists(st.integers(1, 3), min_size=1, max_size=9)


def make_shared_core_batch(contexts, occurrences_per_doc):
    ids, positions = np.divmod(np.arange(len(contexts)), occurrences_per_doc)
    return pa.record_batch(
        {
            "core": np.zeros_like(ids),
            "id": ids,
            "version": np.zeros_like(ids),
            "position": positions.astype(np.int32),
            "is_open": np.ones(len(ids), bool),
            "context": [context.tobytes() for context in contexts],
            "split": np.full(len(ids), 23, np.int32),
        }
    )


REPEATED_SYMBOL_SEQUENCES = st.lists(
    st.tuples(st.integers(1, 4), st.sampled_from([1, 1, 2, 4, 9])), max_size=16
).map(
    lambda runs: np.array(
        [symbol for symbol, length in runs for _ in range(length)], np.uint32
    )
)
