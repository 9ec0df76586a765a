"""Assign the sources' blocks to shards as a global shuffle would, without performing that shuffle.

Each node covers a range of shards and holds the number of draws from each source assigned to it. Its left child gets a
multivariate hypergeometric sample of those draws, and its right child gets the rest. Each node has its own random
stream, so any task can split any node, in any order and any number of times.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

from hearthbook.llm.batches import lengths_to_offsets
from hearthbook.llm.words import extend_hash, expand_offsets

_FEISTEL_ROUNDS = 6


def sample_multivariate_hypergeometric(
    counts: np.ndarray, sample_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Draw exactly `sample_size` items without replacement and return the count per category, for any population size.

    NumPy's sampler is limited to a billion items. Here each item is selected independently with the same probability.
    If too many are selected, sampling continues among them; otherwise the remainder is drawn from the unselected items.
    All items are treated alike, so every subset is equally likely.
    """
    sampled = np.zeros_like(counts)
    while sample_size:
        selected = rng.binomial(counts, sample_size / counts.sum())
        if selected.sum() > sample_size:
            counts = selected
        else:
            sampled = sampled + selected
            counts = counts - selected
            sample_size = sample_size - int(selected.sum())
    return sampled


def permute_indices(
    indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through its key's permutation of `range(size)`. Indices beyond that range are unchanged.

    A Feistel network permutes the next even power of two, and is reapplied until the result is in range (cycle walking).
    """
    permuted = indices.astype(np.uint64)
    limits = sizes.astype(np.uint64)
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    active = np.flatnonzero(indices < sizes)
    while len(active):
        bits = half_bits[active]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = permuted[active] >> bits
        right = permuted[active] & mask
        for round_index in range(_FEISTEL_ROUNDS):
            left, right = (
                right,
                left
                ^ extend_hash(extend_hash(keys[active], right), np.uint64(round_index))
                & mask,
            )
        permuted[active] = left << bits | right
        active = active[permuted[active] >= limits[active]]
    return permuted.astype(np.int64)


@dataclass(frozen=True)
class Node:
    """An assignment of the draws `[firsts, firsts + counts)` from `sources` to the shards `[first_shard, end_shard)`.

    Sources are divided into groups of bounded size, with one node per group. The nodes of all groups hold the same
    `group_counts` and split them identically; each then splits its own group's share among its sources.
    """

    first_shard: int
    end_shard: int
    group: int
    group_counts: np.ndarray
    sources: np.ndarray
    firsts: np.ndarray
    counts: np.ndarray

    def _random(self, seed: int, stream: int = 0) -> np.random.Generator:
        return np.random.default_rng([seed, self.first_shard, self.end_shard, stream])

    def halves(self, seed: int) -> tuple["Node", "Node"]:
        """Split the draws between two children in proportion to their shards, so shard sizes differ by at most one."""
        middle = (self.first_shard + self.end_shard) // 2
        left_size = (
            int(self.group_counts.sum())
            * (middle - self.first_shard)
            // (self.end_shard - self.first_shard)
        )
        left_group_counts = sample_multivariate_hypergeometric(
            self.group_counts, left_size, self._random(seed)
        )
        left_counts = sample_multivariate_hypergeometric(
            self.counts,
            int(left_group_counts[self.group]),
            self._random(seed, self.group + 1),
        )
        remainder = replace(
            self,
            group_counts=self.group_counts - left_group_counts,
            counts=self.counts - left_counts,
        )
        return (
            replace(
                self,
                end_shard=middle,
                group_counts=left_group_counts,
                counts=left_counts,
            ),
            replace(remainder, first_shard=middle, firsts=self.firsts + left_counts),
        )

    def descendants(self, levels: int, seed: int) -> Iterator["Node"]:
        """Yield the nodes `levels` down, and any single-shard leaves above them, dropping sources with no draws."""
        if not (has_draws := self.counts > 0).any():
            return
        node = replace(
            self,
            sources=self.sources[has_draws],
            firsts=self.firsts[has_draws],
            counts=self.counts[has_draws],
        )
        if levels == 0 or node.end_shard - node.first_shard == 1:
            yield node
        else:
            for child in node.halves(seed):
                yield from child.descendants(levels - 1, seed)

    def shuffled_draws(self, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the source, draw index and position within the shard for each draw of a single-shard node."""
        source_indices, draw_offsets = expand_offsets(lengths_to_offsets(self.counts))
        start, end = lengths_to_offsets(self.group_counts)[self.group : self.group + 2]
        positions = self._random(seed).permutation(self.group_counts.sum())[start:end]
        return (
            self.sources[source_indices],
            self.firsts[source_indices] + draw_offsets,
            positions,
        )
