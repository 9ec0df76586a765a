"""Byte-level BPE encoding and decoding with a pretrained vocabulary. Both run in a single pass without a shuffle.

Merges are applied once per distinct word in a batch, and are vectorized across all of the batch's short words.
"""

import heapq
import json
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hearthbook.llm.batches import (
    SLICE_BYTES,
    slice_by_weight,
    to_list_array,
    map_text_batches,
    matrix_to_list_array,
    lengths_to_offsets,
)
from hearthbook.llm.bpe_words import character_kinds, pretokenize
from hearthbook.llm.tables import select_document_texts

# Scanning the rank array is quadratic in a word's length, so longer words keep their ranks in a heap.
SHORT_WORD_BYTES = 128

_NO_MERGE = 1 << 30
# Sentinel that terminates every row of symbols and never merges.
_END_OF_WORD = -1
_ID_LIST_TYPE = pa.list_(pa.int32())


def _pack_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return to_list_array(lists.offsets.to_numpy()[offsets], lists.values)


def _delete_cell_per_row(matrix: np.ndarray, column_indices: np.ndarray) -> np.ndarray:
    """Return the matrix with the cell at the given column index removed from each row."""
    height, width = matrix.shape
    return matrix[np.arange(width) != column_indices[:, None]].reshape(
        height, width - 1
    )


def _build_byte_decoder() -> dict[str, int]:
    """Map vocabulary characters to bytes. Printable Latin-1 bytes represent themselves; the rest use U+0100 onward."""
    printable_bytes = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    fallback_code_points = count(0x100)
    return {
        chr(byte if byte in printable_bytes else next(fallback_code_points)): byte
        for byte in range(256)
    }


def _find_unsupported_features(config: dict) -> list[str]:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    features = {
        "another model than BPE": model.get("type", "BPE") != "BPE",
        "a normalizer": config["normalizer"],
        "another split than ByteLevel's": pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True),
        "add_prefix_space": pre_tokenizer.get("add_prefix_space"),
        **{option: model.get(option) for option in model_options},
        **{
            option: any(token[option] for token in config["added_tokens"])
            for option in ("single_word", "lstrip", "rstrip")
        },
    }
    return [name for name, is_used in features.items() if is_used]


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary, with tokens indexed by id and merges indexed by rank.

    `pair_keys` and `key_ranks` duplicate `pair_ranks` as arrays sorted by key, for vectorized lookups.
    """

    tokens: pa.BinaryArray
    byte_ids: np.ndarray
    pair_ranks: dict[tuple[int, int], int]
    pair_keys: np.ndarray
    key_ranks: np.ndarray
    merged_ids: np.ndarray
    special_ids: dict[str, int]
    character_kinds: np.ndarray

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a vocabulary from a `tokenizers` JSON file. Executors do not need access to the file."""
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        if unsupported := _find_unsupported_features(config):
            raise ValueError(
                f"{path} is no plain byte-level BPE tokenizer: it uses {', '.join(unsupported)}."
            )
        token_to_id = config["model"]["vocab"]
        byte_decoder = _build_byte_decoder()
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {
            index: bytes(map(byte_decoder.get, token))
            for token, index in token_to_id.items()
            if token not in special_ids
        }
        id_to_bytes |= {index: token.encode() for token, index in special_ids.items()}
        pair_ranks = dict(
            sorted(
                ((token_to_id[left], token_to_id[right]), rank)
                for rank, (left, right) in enumerate(merges)
            )
        )
        return cls(
            tokens=pa.array(
                [id_to_bytes.get(index, b"") for index in range(max(id_to_bytes) + 1)],
                pa.binary(),
            ),
            byte_ids=np.array(
                [token_to_id[character] for character in byte_decoder], np.int32
            ),
            pair_ranks=pair_ranks,
            pair_keys=_pack_pair_keys(*np.transpose(list(pair_ranks))),
            key_ranks=np.array(list(pair_ranks.values()), np.int32),
            merged_ids=np.array(
                [token_to_id[left + right] for left, right in merges], np.int32
            ),
            special_ids=special_ids,
            character_kinds=character_kinds(),
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = _pack_pair_keys(left, right)
        encoded_keys = pa.array(keys.ravel()).dictionary_encode()
        distinct_keys = encoded_keys.dictionary.to_numpy()
        positions = self.pair_keys[:-1].searchsorted(distinct_keys)
        ranks = np.where(
            self.pair_keys[positions] == distinct_keys,
            self.key_ranks[positions],
            _NO_MERGE,
        )
        return ranks[encoded_keys.indices.to_numpy()].reshape(keys.shape)

    def _merge_once(
        self, symbols: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the leftmost lowest-ranked pair in each row, and recompute the ranks of the two adjacent pairs."""
        rows = np.arange(len(symbols))
        positions = ranks.argmin(axis=1)
        merged = self.merged_ids[ranks[rows, positions]]
        symbols = _delete_cell_per_row(symbols, positions)
        ranks = _delete_cell_per_row(ranks, positions)
        symbols[rows, positions] = merged
        for left in (positions - 1, positions):
            ranks[rows, left] = self._ranks(
                symbols[rows, left], symbols[rows, left + 1]
            )
        return symbols, ranks

    def merge_short(self, words: pa.Array) -> pa.ListArray:
        """Apply vectorized BPE merges and return the token ids of each word. Words must not be empty.

        Each word has a row in `symbols` and a row in `ranks`, which holds the merge rank of each symbol with the next.
        Every iteration removes one column, so a word is added when the width equals its length, and removed when it
        has no merges left.
        """
        lengths = pc.binary_length(words).to_numpy()
        starts = lengths_to_offsets(lengths)
        byte_ids = self.byte_ids[
            np.frombuffer(b"".join(words.to_numpy(zero_copy_only=False)), np.uint8)
        ]
        max_length = lengths.max(initial=1)
        active = np.empty(0, int)
        symbols = np.empty((0, max_length + 1), np.int32)
        ranks = np.empty((0, max_length), np.int32)
        finished, tokens = [], []
        for width in range(max_length, 0, -1):
            new_indices = np.flatnonzero(lengths == width)
            new_symbols = np.insert(
                byte_ids[starts[new_indices, None] + np.arange(width)],
                width,
                _END_OF_WORD,
                axis=1,
            )
            active = np.concatenate([active, new_indices])
            symbols = np.concatenate([symbols, new_symbols])
            ranks = np.concatenate(
                [ranks, self._ranks(new_symbols[:, :-1], new_symbols[:, 1:])]
            )
            can_merge = ranks.min(axis=1) < _NO_MERGE
            finished.append(active[~can_merge])
            tokens.append(matrix_to_list_array(symbols[~can_merge, :-1]))
            active, (symbols, ranks) = active[can_merge], self._merge_once(
                symbols[can_merge], ranks[can_merge]
            )
        return pa.concat_arrays(tokens).take(np.argsort(np.concatenate(finished)))

    def merge_long(self, word: bytes) -> list[int]:
        """Apply merges in the same order as `merge_short`, in O(n log n) time. Deleted symbols are set to None."""
        get_rank = self.pair_ranks.get
        symbols = [None, *self.byte_ids[np.frombuffer(word, np.uint8)].tolist(), None]
        prev_pos = array("q", range(-1, len(symbols) - 1))
        next_pos = array("q", range(1, len(symbols) + 1))
        heap = [
            (rank, pos)
            for pos, pair in enumerate(pairwise(symbols))
            if (rank := get_rank(pair)) is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_rank((symbols[pos], symbols[next_pos[pos]])) != rank:
                continue
            symbols[pos], symbols[next_pos[pos]] = self.merged_ids.item(rank), None
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for left in (prev_pos[pos], pos):
                if (
                    rank := get_rank((symbols[left], symbols[next_pos[left]]))
                ) is not None:
                    heapq.heappush(heap, (rank, left))
        return [symbol for symbol in symbols if symbol is not None]

    def _encode_plain(self, texts: list[str]) -> pa.ListArray:
        words = pretokenize(texts, self.character_kinds)
        encoded_words = words.values.dictionary_encode()
        is_long = (
            pc.binary_length(encoded_words.dictionary).to_numpy() > SHORT_WORD_BYTES
        )
        short_tokens = self.merge_short(encoded_words.dictionary.filter(~is_long))
        long_tokens = pa.array(
            map(self.merge_long, encoded_words.dictionary.filter(is_long).to_pylist()),
            _ID_LIST_TYPE,
        )
        positions = (
            np.where(
                is_long, len(short_tokens) + np.cumsum(is_long), np.cumsum(~is_long)
            )
            - 1
        )
        tokens_per_word = pa.concat_arrays([short_tokens, long_tokens]).take(
            positions[encoded_words.indices.to_numpy()]
        )
        return _concat_lists(tokens_per_word, words.offsets.to_numpy())

    def encode(self, texts: list[str], match_specials: bool = True) -> pa.ListArray:
        """Encode each text as token ids. If `match_specials` is false, special tokens are treated as ordinary text."""
        if not (match_specials and self.special_ids):
            return self._encode_plain(texts)
        special_pattern = re.compile(
            f"({'|'.join(map(re.escape, sorted(self.special_ids, key=len, reverse=True)))})"
        )
        split_texts = list(map(special_pattern.split, texts))
        pieces = [piece for text_pieces in split_texts for piece in text_pieces]
        special_token_ids = [
            [self.special_ids[piece]] if piece in self.special_ids else None
            for piece in pieces
        ]
        ids = pc.coalesce(
            pa.array(special_token_ids, _ID_LIST_TYPE), self._encode_plain(pieces)
        )
        return _concat_lists(ids, lengths_to_offsets(list(map(len, split_texts))))

    def decode(self, token_ids: pa.ListArray) -> list[str]:
        """Decode each list of token ids to text. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(self.tokens)))
        offsets = lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
        joined = pc.binary_join(
            to_list_array(offsets, self.tokens.take(valid_ids).fill_null(b"")), b""
        )
        return [text.decode(errors="replace") for text in joined.to_pylist()]


def encode_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    match_specials: bool = True,
    round_trip: bool = False,
) -> DataFrame:
    """Encode each (doc_id, text) row as (doc_id, token_ids), without adding or truncating tokens.

    A null text has no tokens, and null or duplicate ids pass through. With `round_trip`, the token ids are decoded
    into a `decoded` column in the same pass, so callers can verify that encoding is lossless. Empty input returns no
    rows.
    """

    def encode_batch(texts: pa.Array) -> list:
        token_ids = vocabulary.encode(texts.to_pylist(), match_specials)
        return [token_ids, vocabulary.decode(token_ids)] if round_trip else [token_ids]

    schema = (
        "token_ids array<int>, decoded string" if round_trip else "token_ids array<int>"
    )
    return map_text_batches(select_document_texts(documents), encode_batch, schema)


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each (doc_id, token_ids) row to (doc_id, text), keeping special tokens. A null list gives empty text."""

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            id_bytes = 4 * batch["token_ids"].value_lengths().fill_null(0).to_numpy()
            for row_slice in slice_by_weight(id_bytes, SLICE_BYTES):
                doc_ids, token_ids = batch[row_slice].columns
                yield pa.record_batch(
                    {"doc_id": doc_ids, "text": vocabulary.decode(token_ids)}
                )

    typed = encoded.select(
        col("doc_id").cast("bigint"), col("token_ids").cast("array<int>")
    )
    return typed.mapInArrow(decode_partition, "doc_id bigint, text string")
