"""Find the benchmark text that a shard of documents quotes, by searching the shard's suffix array for a block of items.

The occurrences of each distinct n-gram are enumerated only once, however many items repeat it. This keeps the work and
the output small even when both sides repeat one word a million times.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hearthbook.llm.batches import slice_by_weight, to_list_array, lengths_to_offsets
from hearthbook.llm.suffix_array import SuffixArray
from hearthbook.llm.words import (
    PUNCTUATION_TRANSLATION,
    TokenizedTexts,
    expand_offsets,
    mark_run_starts,
    split_words,
)

_PAIRS_PER_BATCH = 1 << 19
_NO_WORD_ID = -1


def _append_terminators(
    ids: np.ndarray, offsets: np.ndarray, terminators: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Insert a terminator after each text, and return the new ids and the adjusted text offsets."""
    return np.insert(ids, offsets[1:], terminators), offsets + np.arange(len(offsets))


def _expand_ranges(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ranges `[low, high)` into parallel arrays of range indices and values."""
    range_indices, positions = expand_offsets(lengths_to_offsets(high - low))
    return range_indices, low[range_indices] + positions


def _select_longest_matches(matches: np.ndarray) -> np.ndarray:
    """Keep the longest match per text and item. Each column is (text, item, length, shard position, query position)."""
    text, item, length, shard_pos, query_pos = matches
    sorted_matches = matches[:, np.lexsort((shard_pos, query_pos, -length, item, text))]
    return sorted_matches[:, mark_run_starts(*sorted_matches[:2])]


@dataclass(frozen=True)
class Shard:
    """Indexed texts. Text `i` is `index.symbols[offsets[i] : offsets[i + 1]]`: its word ids, then a terminator."""

    vocabulary: pa.Array
    offsets: np.ndarray
    index: SuffixArray

    @classmethod
    def of(cls, texts: pa.Array) -> "Shard":
        words = split_words(texts, PUNCTUATION_TRANSLATION)
        symbols, offsets = _append_terminators(
            words.ids, words.offsets, len(words.vocabulary) + np.arange(len(texts))
        )
        return cls(words.vocabulary, offsets, SuffixArray(symbols))

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def by_text(
        self, positions: np.ndarray, **fields: np.ndarray | pa.Array
    ) -> pa.ListArray:
        """Group entries into one list per text, adding a text-relative `start`. `positions` must be ascending."""
        starts = positions - self.offsets[self.text_at(positions)]
        entries = pa.StructArray.from_arrays(
            [starts, *fields.values()], ["start", *fields]
        )
        return to_list_array(np.searchsorted(positions, self.offsets), entries)


class BenchmarkNgramMatches:
    """The benchmark n-grams that occur in a shard. An n-gram is `window_words` words, or all of a shorter item."""

    def __init__(self, shard: Shard, items: TokenizedTexts, window_words: int) -> None:
        shard_word_ids = (
            pc.index_in(items.vocabulary, shard.vocabulary)
            .fill_null(_NO_WORD_ID)
            .to_numpy()
        )
        self._shard, (self._query, item_offsets) = shard, _append_terminators(
            shard_word_ids[items.ids], items.offsets, _NO_WORD_ID
        )
        self._item_at, self._place_at = expand_offsets(item_offsets)
        item_lengths = np.diff(items.offsets)[self._item_at]
        widths = np.clip(item_lengths, 1, window_words)
        starts = np.flatnonzero(self._place_at + widths <= item_lengths)
        low, high = shard.index.ranges(self._query, starts, widths[starts])
        self._starts = starts[low < high]
        matched_ranges = np.stack([low, high, widths[starts]])[:, low < high]
        (self._low, self._high, self._widths), ngram_ids = np.unique(
            matched_ranges, axis=1, return_inverse=True
        )
        self._window_of = ngram_ids.ravel()

    def passages(self) -> pa.ListArray:
        """Return, per text, the `start` and `length` of each span of words covered by matching n-grams."""
        ngram_ids, ranks = _expand_ranges(self._low, self._high)
        starts = self._shard.index.order[ranks]
        size = self._shard.offsets[-1]
        coverage_deltas = np.bincount(starts, minlength=size) - np.bincount(
            starts + self._widths[ngram_ids], minlength=size
        )
        boundaries = np.flatnonzero(
            np.diff(np.cumsum(coverage_deltas) > 0, prepend=False)
        )
        return self._shard.by_text(
            boundaries[::2], length=boundaries[1::2] - boundaries[::2]
        )

    def longest_matches(self, item_ids: pa.Array) -> pa.ListArray:
        """Return, per text, one longest match for each quoted item: `start`, `length`, `item_id` and `item_start`.

        Among a text's suffixes, the one with the longest common prefix with an item's suffix is adjacent to it in
        sorted order, so only the two neighbours need checking.
        """
        shard = self._shard
        index = self._shard.index
        query = self._query
        ngram_ids, ranks = _expand_ranges(self._low, self._high)
        text_ids = shard.text_at(index.order[ranks])
        sort_order = np.lexsort((text_ids, ngram_ids))
        ngram_ids, text_ids, ranks = (
            ngram_ids[sort_order],
            text_ids[sort_order],
            ranks[sort_order],
        )
        # A group is the run of ranks for one (n-gram, text) pair.
        is_group_start = mark_run_starts(ngram_ids, text_ids)
        group_offsets = np.flatnonzero(np.append(is_group_start, True))
        search_keys = (np.cumsum(is_group_start) - 1) * (len(index.order) + 1) + ranks
        first_group, end_group = (
            np.searchsorted(ngram_ids[is_group_start], self._window_of, side)
            for side in ("left", "right")
        )
        query_ranks = index.ranks(
            query,
            self._starts,
            self._low[self._window_of],
            self._high[self._window_of] - 1,
        )

        candidates = [np.zeros((5, 0), np.int64)]
        for batch in slice_by_weight(end_group - first_group, _PAIRS_PER_BATCH):
            suffix, group = _expand_ranges(first_group[batch], end_group[batch])
            successor = np.searchsorted(
                search_keys, group * (len(index.order) + 1) + query_ranks[batch][suffix]
            )
            neighbours = np.clip(
                [successor - 1, successor],
                group_offsets[group],
                group_offsets[group + 1] - 1,
            ).ravel()
            shard_pos = index.order[ranks[neighbours]]
            query_pos = np.tile(self._starts[batch][suffix], 2)
            # A match that can be extended to the left is not the longest.
            is_left_maximal = index.symbols[shard_pos - 1] != query[query_pos - 1]
            shard_pos = shard_pos[is_left_maximal]
            query_pos = query_pos[is_left_maximal]
            lengths = index.shared_lengths(shard_pos, query, query_pos)
            matches = np.stack(
                [
                    shard.text_at(shard_pos),
                    self._item_at[query_pos],
                    lengths,
                    shard_pos,
                    query_pos,
                ]
            )
            candidates.append(_select_longest_matches(matches))
        longest = _select_longest_matches(np.hstack(candidates))
        _, item, length, shard_pos, query_pos = longest[:, np.argsort(longest[3])]
        return shard.by_text(
            shard_pos,
            length=length,
            item_id=item_ids.take(item),
            item_start=self._place_at[query_pos],
        )
