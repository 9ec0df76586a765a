"""Vectorized pre-tokenization for byte-level BPE. Texts are split into words, and merges never cross word boundaries.

A word is a run of letters, of digits or of other visible characters, with an optional leading space; or an English
contraction; or a run of whitespace, whose last character is split off if more text follows.
"""

import sys

import numpy as np
import pyarrow as pa
import regex

from hearthbook.llm.batches import to_list_array, lengths_to_offsets

CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
# Letters and digits added after Unicode 16. The `tokenizers` library still treats them as punctuation.
NEWER_UNICODE_RANGES = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""

_OTHER, _LETTER, _DIGIT, _SPACE = range(4)


def character_kinds() -> np.ndarray:
    """Build a lookup table that classifies every code point as letter, digit, whitespace or other."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    characters = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    kinds = np.full(len(code_points), _OTHER, np.uint8)
    newer_ranges = regex.sub(
        r"\s*(\w+)\s*",
        lambda hex_match: chr(int(hex_match[1], 16)),
        NEWER_UNICODE_RANGES,
    )
    for kind, pattern in {
        _LETTER: r"\p{L}+",
        _DIGIT: r"\p{N}+",
        _SPACE: r"\s+",
        _OTHER: f"[{newer_ranges}]+",
    }.items():
        for match in regex.finditer(pattern, characters):
            kinds[match.start() : match.end()] = kind
    return kinds


def _mark_word_starts(
    first_bytes: np.ndarray, kinds: np.ndarray, is_text_start: np.ndarray
) -> np.ndarray:
    """Return a mask of the characters that start a word. The last character must be a sentinel marked as a text start."""
    is_last_space = (kinds[:-1] == _SPACE) & (kinds[1:] != _SPACE) & ~is_text_start[1:]
    is_prefix_space = is_last_space & (first_bytes[:-1] == ord(" "))
    is_word_start = is_text_start.copy()
    is_word_start[:-1] |= is_last_space
    is_word_start[1:] |= (kinds[1:] != kinds[:-1]) & ~is_prefix_space

    apostrophes = np.flatnonzero(is_word_start & (first_bytes == ord("'")))
    for contraction in CONTRACTIONS:
        matches = apostrophes
        for offset in range(1, len(contraction)):
            matches = matches[
                (first_bytes[matches + offset] == ord(contraction[offset]))
                & ~is_text_start[matches + offset]
            ]
        is_word_start[matches + 1], is_word_start[matches + len(contraction)] = (
            False,
            True,
        )
    return is_word_start


def pretokenize(texts: list[str], kind_lookup: np.ndarray) -> pa.ListArray:
    """Split each text losslessly into UTF-8 encoded words. `kind_lookup` is the table from `character_kinds`."""
    encoded = [text.encode() for text in texts]
    # A trailing sentinel byte starts an extra word outside any text, which marks the end of the last real word.
    utf8_bytes = np.frombuffer(b"".join([*encoded, b"."]), np.uint8)
    text_offsets = lengths_to_offsets(list(map(len, encoded)))
    is_char_start = (utf8_bytes & 0xC0) != 0x80
    is_boundary = np.zeros(len(utf8_bytes), bool)
    is_boundary[text_offsets] = True

    first_bytes = utf8_bytes[is_char_start]
    non_ascii_chars = utf8_bytes[utf8_bytes >= 0x80].tobytes().decode()
    kinds = kind_lookup[first_bytes]
    kinds[first_bytes >= 0x80] = kind_lookup[
        np.frombuffer(non_ascii_chars.encode("utf-32-le"), "<u4")
    ]
    is_boundary[is_char_start] = _mark_word_starts(
        first_bytes, kinds, is_boundary[is_char_start]
    )

    word_offsets = np.flatnonzero(is_boundary)
    words = pa.Array.from_buffers(
        pa.large_binary(),
        len(word_offsets) - 1,
        [None, pa.py_buffer(word_offsets), pa.py_buffer(utf8_bytes)],
    )
    return to_list_array(np.searchsorted(word_offsets, text_offsets), words)
