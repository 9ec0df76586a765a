"""Vectorised word tokenisation and n-gram hashing for batches of texts, using NumPy arrays."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from hearthbook.llm.batches import lengths_to_offsets

# An odd multiplier with good bit mixing: 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _build_translation_table(separators: bytes) -> bytes:
    """Build a byte translation table that lower-cases A-Z and maps the separators to spaces."""
    return bytes(
        ord(" ") if byte in separators else byte for byte in range(256)
    ).lower()


WHITESPACE_TRANSLATION = _build_translation_table(b" \t\n\v\f\r")
PUNCTUATION_TRANSLATION = _build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts. Text `i` consists of the words `vocabulary[ids[offsets[i] : offsets[i + 1]]]`."""

    ids: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary word. Unlike word ids, hashes are stable across tasks."""
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )


def split_words(texts: pa.Array, translation_table: bytes) -> TokenizedTexts:
    """Split texts into words using one of the translation tables above. `texts` must not contain nulls."""
    text_bytes = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    normalized = pa.array(
        [text.translate(translation_table) for text in text_bytes], pa.large_binary()
    )
    tokens = pc.ascii_split_whitespace(normalized.view(pa.large_string()))
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    encoded = tokens.values.filter(is_word).dictionary_encode()
    return TokenizedTexts(
        encoded.indices.to_numpy(),
        lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
        encoded.dictionary,
    )


def count_words(texts: pa.Array, translation_table: bytes) -> np.ndarray:
    """Count the words that `split_words` would find in each text."""
    mask_table = bytes(
        byte if byte == ord(" ") else ord("w") for byte in translation_table
    )
    text_bytes = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        ((b" " + text).translate(mask_table).count(b" w") for text in text_bytes),
        np.int64,
        len(text_bytes),
    )


def expand_offsets(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment index and position within that segment, given the segment offsets."""
    segment_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    return segment_ids, np.arange(offsets[-1]) - offsets[segment_ids]


def extend_hash(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the updated sequence hashes after appending one value to each sequence."""
    mixed = (hashes * _HASH_MULTIPLIER + values) * _HASH_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(32))


def ngram_hashes(
    word_hashes: np.ndarray, positions: np.ndarray, order: int
) -> Iterator[np.ndarray]:
    """For n from 1 to `order`, yield the hashes of the n-grams ending at each word, truncated at the start of a text."""
    hashes = np.zeros_like(word_hashes)
    text_starts = np.flatnonzero(positions == 0)
    for _ in range(order):
        prefix_hashes = np.roll(hashes, 1)
        prefix_hashes[text_starts] = 0
        hashes = extend_hash(prefix_hashes, word_hashes)
        yield hashes


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first row and every row that differs from the previous row in any column."""
    starts = np.ones(len(columns[0]), bool)
    starts[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return starts
