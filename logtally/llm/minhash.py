"""MinHash signatures of word shingles, and Bayesian pruning of candidate pairs.

Pruning uses BayesLSH-Lite from Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for
Fast Similarity Search" (2012).
"""

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, count, pairwise
from math import ceil, exp, lgamma, log

import numpy as np
from xxhash import xxh3_128_digest, xxh32_intdigest

from logtally.llm.words import hash_ngrams, split_words, hash_words

SIGNATURE_VALUE = np.dtype("<u2")

_VALUES_PER_STEP = 32
_SHINGLES_PER_BLOCK = 512


@dataclass(frozen=True)
class ShingleSimilarity:
    """Links two texts when the Jaccard similarity of their shingle sets is at least `threshold`.

    A shingle is an n-gram of `shingle_words` words, and a shorter text is a single shingle.
    `tolerance` bounds the probability that a pair at the threshold shares no band, which determines
    the number of bands. It is also the posterior probability below which a candidate is pruned.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    tolerance: float = 2e-7
    band_values: int = 5

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.tolerance < 1):
            raise ValueError("the threshold and the tolerance must lie between 0 and 1")

    @cached_property
    def bands(self) -> int:
        """The number of bands in a signature."""
        return ceil(log(self.tolerance) / log(1 - self.threshold**self.band_values))

    def shingle_sets(self, texts: Iterable[str]) -> list[np.ndarray]:
        """Encode each text's distinct shingles as small, collision-free integer ids.

        Nothing is hashed. Words are dictionary-encoded, and each n-gram's id is derived from the
        ids of its prefix and its last word. A text with no words has a single empty shingle.
        """
        vocab: dict[str, int] = defaultdict(count(1).__next__)
        size, padded = self.shingle_words, []
        for text in texts:
            ids = np.fromiter(map(vocab.__getitem__, split_words(text)), np.int64)
            padded.append(
                ids if len(ids) >= size else np.pad(ids, (0, size - len(ids)))
            )
        ngrams = words = np.concatenate(padded)
        for i in range(1, size):
            ngrams = np.unique(
                ngrams[:-1] * (len(vocab) + 1) + words[i:], return_inverse=True
            )[1]
        bounds = pairwise(accumulate(map(len, padded), initial=0))
        return [_sorted_unique(ngrams[start : end - size + 1]) for start, end in bounds]

    def shingle_hashes(self, text: str) -> np.ndarray:
        """Return the sorted 64-bit hashes of a text's distinct shingles (always at least one)."""
        word_hashes = hash_words(text)
        return _sorted_unique(
            hash_ngrams(word_hashes, min(self.shingle_words, len(word_hashes)))
        )

    def sketch(self, text: str) -> tuple[bytes, int, bytes]:
        """Return the 128-bit digest, size and MinHash signature of a text's shingle set."""
        hashes = self.shingle_hashes(text)
        odd_hashes = hashes.astype(np.uint32)[:, None] | np.uint32(1)
        min_hashes = self._permutations * odd_hashes[0]
        for start in range(0, len(odd_hashes), _SHINGLES_PER_BLOCK):
            permuted = (
                odd_hashes[start : start + _SHINGLES_PER_BLOCK] * self._permutations
            )
            np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
        # Truncation can only add false positives, which cost a comparison but never lose a link.
        signature = (min_hashes >> np.uint32(1)).astype(SIGNATURE_VALUE)
        return xxh3_128_digest(hashes.tobytes()), len(hashes), signature.tobytes()

    def plausible_pairs(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compare signatures incrementally, pruning pairs unlikely to meet the threshold."""
        matches = np.zeros(len(left), np.int64)
        for start, end, min_matches in self._steps:
            if not len(left):
                break
            values = signatures[:, start:end]
            matches += (values[left] == values[right]).sum(axis=1)
            is_plausible = matches >= min_matches
            left = left[is_plausible]
            right = right[is_plausible]
            matches = matches[is_plausible]
        return left, right

    def fewest_matches(self, n_values: int) -> int:
        """Return the minimum matches among `n_values` for a link's posterior to reach `tolerance`.

        Under a uniform prior, m matches out of n give the similarity a Beta(m + 1, n - m + 1)
        posterior. Its mass above the threshold t equals P(Binomial(n + 1, t) <= m).
        """
        trials, p = n_values + 1, self.threshold

        def binomial_pmf(k: int) -> float:
            log_coefficient = (
                lgamma(trials + 1) - lgamma(k + 1) - lgamma(trials - k + 1)
            )
            return exp(log_coefficient + k * log(p) + (trials - k) * log(1 - p))

        return sum(
            cdf < self.tolerance
            for cdf in accumulate(map(binomial_pmf, range(n_values)))
        )

    @cached_property
    def _steps(self) -> list[tuple[int, int, int]]:
        length = self.bands * self.band_values
        starts = range(0, length, _VALUES_PER_STEP)
        ends = [*starts[1:], length]
        return [
            (start, end, self.fewest_matches(end)) for start, end in zip(starts, ends)
        ]

    @cached_property
    def _permutations(self) -> np.ndarray:
        """Odd multipliers, each of which permutes the odd 32-bit integers."""
        seeds = range(self.bands * self.band_values)
        return np.array([xxh32_intdigest(b"", seed) | 1 for seed in seeds], np.uint32)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])]
