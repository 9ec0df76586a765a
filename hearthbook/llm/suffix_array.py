"""A word-level suffix array over one shard of documents, with vectorised phrase search."""

import numpy as np

from hearthbook.llm.words import mark_run_starts

_SYMBOLS_PER_STEP = 1 << 21


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order. The last symbol must be unique.

    Uses prefix doubling. Each round sorts only the suffixes that are still tied, by the rank of their first
    `depth` symbols and then by the rank of the next `depth`.
    """
    size = len(symbols)
    order = np.arange(size)
    ranks = np.zeros(size, np.int64)
    slots = np.arange(size)
    suffixes = np.arange(size)
    keys = symbols
    depth = 1
    while len(slots):
        key_order = np.argsort(keys)
        suffixes = suffixes[key_order]
        is_group_start = mark_run_starts(keys[key_order])
        order[slots] = suffixes
        ranks[suffixes] = np.maximum.accumulate(slots * is_group_start)
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = ranks[suffixes] * size + ranks[suffixes + depth]
        depth *= 2
    return order


class SuffixArray:
    """A suffix array over non-negative `symbols`. `order` holds the suffix start positions in lexicographic order."""

    def __init__(self, symbols: np.ndarray, order: np.ndarray | None = None) -> None:
        self.symbols = symbols
        self.order = build_suffix_array(symbols) if order is None else order

    def _bisect(
        self, low: np.ndarray, high: np.ndarray, depth: int, targets: np.ndarray
    ) -> np.ndarray:
        """Binary search each range of `order` for the first suffix whose symbol at `depth` is at least the target."""
        low, high = low.copy(), high.copy()
        active = np.arange(len(low))
        while len(active := active[low[active] < high[active]]):
            middle = (low[active] + high[active]) // 2
            is_below = self.symbols[self.order[middle] + depth] < targets[active]
            low[active] = np.where(is_below, middle + 1, low[active])
            high[active] = np.where(is_below, high[active], middle)
        return low

    def ranges(
        self, query: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each phrase `query[start : start + length]`, the range of `order` whose suffixes begin with it.

        The ranges are narrowed one symbol at a time, and most are empty after two or three.
        """
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), len(self.order))
        for depth in range(lengths.max(initial=0)):
            active = np.flatnonzero((low < high) & (depth < lengths))
            targets = query[starts[active] + depth]
            low[active] = self._bisect(low[active], high[active], depth, targets)
            high[active] = self._bisect(low[active], high[active], depth, targets + 1)
        return low, high

    def shared_lengths(
        self, positions: np.ndarray, query: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Return the longest common prefix length of each pair `symbols[position:]` and `query[start:]`.

        The query must end in a symbol that does not occur in the shard.
        """
        lengths = np.zeros(len(positions), np.int64)
        active = np.arange(len(positions))
        chunk_size = 16
        while len(active):
            offsets = lengths[active, None] + np.arange(
                min(chunk_size, _SYMBOLS_PER_STEP // len(active) + 1)
            )
            shard_symbols = self.symbols.take(
                positions[active, None] + offsets, mode="clip"
            )
            mismatches = shard_symbols != query.take(
                starts[active, None] + offsets, mode="clip"
            )
            has_mismatch = mismatches.any(axis=1)
            lengths[active] += np.where(
                has_mismatch, mismatches.argmax(axis=1), offsets.shape[1]
            )
            active = active[~has_mismatch]
            chunk_size = 2 * chunk_size
        return lengths

    def ranks(
        self, query: np.ndarray, starts: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Return the insertion point in `order` of each full query suffix, searching between `low` and `high`."""
        low, high = low.copy(), high.copy()
        active = np.arange(len(low))
        while len(active := active[low[active] < high[active]]):
            middle = (low[active] + high[active]) // 2
            prefix_lengths = self.shared_lengths(
                self.order[middle], query, starts[active]
            )
            is_below = (
                self.symbols[self.order[middle] + prefix_lengths]
                < query[starts[active] + prefix_lengths]
            )
            low[active] = np.where(is_below, middle + 1, low[active])
            high[active] = np.where(is_below, high[active], middle)
        return low
