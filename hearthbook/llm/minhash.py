"""Shingling, MinHash signatures, LSH band keys, and the signature and exact Jaccard checks for candidate pairs."""

import math
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from hearthbook.llm.batches import slice_by_weight, lengths_to_offsets
from hearthbook.llm.words import (
    WHITESPACE_TRANSLATION,
    extend_hash,
    ngram_hashes,
    expand_offsets,
    mark_run_starts,
    split_words,
)

# Apply all hash functions to one batch of shingles at a time so that the batch stays in the CPU cache.
_SHINGLES_PER_BATCH = 32_768


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH for finding documents whose shingle sets have a Jaccard similarity of at least `percent` / 100.

    The number of bands and the signature check are derived so that each has a false negative rate of at most
    `miss_rate` for a pair exactly at the threshold. The rate falls steeply for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    band_rows: int = 6
    miss_rate: float = 1e-7
    seed: int = 1

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.band_rows) < 1
            or not 0 < self.percent < 100
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(f"Out of range: {self}")

    @property
    def bands(self) -> int:
        return math.ceil(
            math.log(self.miss_rate)
            / math.log1p(-((self.percent / 100) ** self.band_rows))
        )

    @property
    def hashes(self) -> int:
        return self.bands * self.band_rows

    @property
    def min_agreement(self) -> int:
        """Minimum number of matching signature values: a low quantile of the binomial distribution at the threshold."""
        n, p = self.hashes, self.percent / 100
        log_pmf = (
            math.log(math.comb(n, k)) + k * math.log(p) + (n - k) * math.log1p(-p)
            for k in range(n + 1)
        )
        return sum(cdf <= self.miss_rate for cdf in accumulate(map(math.exp, log_pmf)))

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes.

        A non-blank text with fewer than `shingle_words` words is a single shingle.
        """
        words = split_words(texts, WHITESPACE_TRANSLATION)
        _, positions = expand_offsets(words.offsets)
        *_, hashes_by_end_word = ngram_hashes(
            words.vocabulary_hashes()[words.ids], positions, self.shingle_words
        )
        sets = []
        for start, end in pairwise(words.offsets.tolist()):
            first = max(start, min(start + self.shingle_words, end) - 1)
            shingles = np.sort(hashes_by_end_word[first:end].view(np.int64))
            sets.append(shingles[mark_run_starts(shingles)])
        return sets

    def minima(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one MinHash signature row per set, using multiply-add-shift hashing. Empty sets get all zeros."""
        multipliers, increments = np.random.default_rng(self.seed).integers(
            2**64, size=(2, self.hashes), dtype=np.uint64
        )
        sizes = np.array([len(shingles) for shingles in sets], np.int64)
        non_empty = np.flatnonzero(sizes)
        minima = np.zeros((self.hashes, len(sets)), np.uint64)
        for batch_slice in slice_by_weight(sizes[non_empty], _SHINGLES_PER_BATCH):
            rows = non_empty[batch_slice]
            keys = np.concatenate([sets[row] for row in rows]).view(
                np.uint64
            ) >> np.uint64(32)
            starts = lengths_to_offsets(sizes[rows])[:-1]
            values = np.empty_like(keys)
            for hash_minima, multiplier, increment in zip(
                minima, multipliers, increments
            ):
                np.multiply(keys, multiplier, out=values)
                values += increment
                hash_minima[rows] = np.minimum.reduceat(values, starts)
        return minima.T >> np.uint64(32)

    def band_keys(self, minima: np.ndarray) -> np.ndarray:
        """Return one row per set, with one LSH bucket key per band. The band index is hashed into the key."""
        keys = np.arange(self.bands, dtype=np.uint64)
        for row in range(self.band_rows):
            keys = extend_hash(keys, minima[:, row :: self.band_rows])
        return keys.astype(np.int64)

    def are_alike(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check if the exact Jaccard similarity of two non-empty sets from `shingle_sets` meets the threshold."""
        overlap = int(
            np.count_nonzero(right.take(right.searchsorted(left), mode="clip") == left)
        )
        return 100 * overlap >= self.percent * (len(left) + len(right) - overlap)
