"""Word shingling, Jaccard similarity and MinHash keys for tensored LSH tables. Runs on executors."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import xxhash

# Number of shingles hashed per chunk, so a very long text needs little memory beyond its tokens.
CHUNK_SIZE = 2048


class SimilarityConfig:
    """Defines two texts as similar if the Jaccard similarity of their shingle sets is at least ``threshold``.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words yields a single shingle, and a text with no words yields none.
    """

    def __init__(self, shingle_words: int = 5, threshold: float = 0.8):
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must lie above 0 and at most at 1."
            )
        self.shingle_words = shingle_words
        self.threshold = Fraction(threshold).limit_denominator(1_000_000)

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        return set(zip(*self._shifted(text.lower().split())))

    def hashes(self, text: bytes) -> np.ndarray:
        """Return the sorted, deduplicated 64-bit hashes of the text's shingles."""
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        if not len(word_hashes):
            return word_hashes
        sorted_hashes = np.sort(combine_hashes(self._shifted(word_hashes)))
        return sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]

    def alike(self, left_text: bytes, right_text: bytes) -> bool:
        left_shingles = self.shingles(left_text)
        right_shingles = self.shingles(right_text)
        return self.reached(
            len(left_shingles & right_shingles),
            len(left_shingles) + len(right_shingles),
        )

    def reached(self, intersection_size, summed_sizes):
        """Check whether Jaccard similarity meets the threshold, using integer arithmetic. Accepts scalars or arrays."""
        return (
            intersection_size * self.threshold.denominator
            >= (summed_sizes - intersection_size) * self.threshold.numerator
        )

    def _shifted(self, words) -> Iterator:
        width = min(self.shingle_words, len(words))
        return (
            words[offset : len(words) - width + offset + 1] for offset in range(width)
        )


class TensoredTables:
    """Tensored LSH tables: ``side`` left and ``side`` right half keys, with one table per (left, right) pair.

    A half key combines ``half_hashes`` MinHash values, so ``side ** 2`` tables need ``2 * side`` half
    keys instead of ``2 * side ** 2``; see Christiani, "Fast Locality-Sensitive Hashing Frameworks for
    Approximate Near Neighbor Search" (2019). ``side`` is the smallest value for which two sets exactly at
    the threshold collide in no table with probability at most ``miss_rate`` (the false negative rate).
    """

    def __init__(self, threshold: float, miss_rate: float, half_hashes: int):
        if not 0 < miss_rate < 1:
            raise ValueError(
                f"The miss rate must lie between 0 and 1, unlike {miss_rate}."
            )
        mismatch_prob = 1 - threshold**half_hashes
        self.side = next(
            n_keys
            for n_keys in itertools.count(1)
            if 1 - (1 - mismatch_prob**n_keys) ** 2 <= miss_rate
        )
        self.half_hashes = half_hashes
        # Multiplying by an odd number permutes the 64-bit values.
        self._multipliers = splitmix64_mix(
            np.arange(1, 2 * self.side * half_hashes + 1, dtype=np.uint64)
        ) | np.uint64(1)

    def half_keys(self, hashes: np.ndarray) -> np.ndarray:
        """Return the left half keys followed by the right half keys. ``hashes`` must be non-empty."""
        chunks = (
            hashes[start : start + CHUNK_SIZE]
            for start in range(0, len(hashes), CHUNK_SIZE)
        )
        signature = np.min(
            [
                np.multiply.outer(self._multipliers, chunk).min(axis=1)
                for chunk in chunks
            ],
            axis=0,
        )
        return combine_hashes(iter(signature.reshape(self.half_hashes, -1)))


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a permutation of 64-bit values in which each input bit affects all output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def combine_hashes(hash_arrays: Iterator[np.ndarray]) -> np.ndarray:
    """Combine equal-length hash arrays element-wise. The result depends on the order of the arrays."""
    combined = next(hash_arrays)
    for hashes in hash_arrays:
        combined = combined * np.uint64(0x9E3779B97F4A7C15) + hashes
    return splitmix64_mix(combined)
