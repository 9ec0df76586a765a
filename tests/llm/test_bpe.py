import os
from dataclasses import replace
from hashlib import sha256
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthbook.llm.bpe import (
    SHORT_WORD_BYTES,
    Vocabulary,
    decode_documents,
    encode_documents,
)
from hearthbook.llm.bpe_words import pretokenize
from hearthbook.llm.queries import token_round_trip
from hearthbook.toolkit.frames import create_local_df
from tests.llm.texts import ODD_TEXTS, documents, generate_prose
from tests.support import assert_same_rows

FRAGMENTS = st.sampled_from(
    [
        " ",
        "  ",
        "\n",
        "'s",
        "'LL",
        "aaa",
        "the",
        "12",
        "<|endoftext|>",
        "<|",
        "\x1c",
        "\xa0",
    ]
)
ASSIGNED_CHARACTERS = st.characters(exclude_categories=["Cs", "Cn"])
TEXTS = st.lists(FRAGMENTS | ASSIGNED_CHARACTERS, max_size=30).map("".join)


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(st.lists(TEXTS, max_size=5))
def test_encode_matches_library_for_arbitrary_texts(
    vocabulary, library_tokenizer, texts
):
    expected = [
        library_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert vocabulary.encode(texts).to_pylist() == expected
    words = [text.encode() for text in texts if text]
    assert vocabulary.merge_short(pa.array(words, pa.binary())).to_pylist() == list(
        map(vocabulary.merge_long, words)
    )


def assert_split_matches_library(texts, vocabulary, library_tokenizer):
    library_split = library_tokenizer.pre_tokenizer.pre_tokenize_str
    for text, words in zip(
        texts, pretokenize(texts, vocabulary.character_kinds).to_pylist(), strict=True
    ):
        assert words == [
            text[start:end].encode() for _, (start, end) in library_split(text)
        ]


def test_pretokenize_matches_library_for_every_code_point(
    vocabulary, library_tokenizer
):
    for block_start in range(0, 0x110000, 0x800):
        if block_start != 0xD800:
            text = "".join(
                f"a{chr(code_point)}1"
                for code_point in range(block_start, block_start + 0x800)
            )
            assert_split_matches_library([text], vocabulary, library_tokenizer)


def test_pretokenize_matches_library_for_short_character_sequences(
    vocabulary, library_tokenizer
):
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product(" \n　'slé1?", repeat=length)
    ]
    assert_split_matches_library(texts, vocabulary, library_tokenizer)


def test_encodes_contractions_new_unicode_letters_and_boundary_length_words(
    vocabulary, library_tokenizer
):
    texts = [
        "it's don't we're I've I'm we'll he'd",
        "we'r",
        "e",
        "the \U000323b0's sign",
    ]
    texts += [("aab" * 50)[: SHORT_WORD_BYTES + delta] for delta in (1, -1, 2, 0)]
    assert vocabulary.encode(texts).to_pylist() == [
        library_tokenizer.encode(text).ids for text in texts
    ]


def test_special_tokens_can_be_encoded_as_text_and_contain_spaces(
    vocabulary, library_tokenizer
):
    as_special, as_text = (
        vocabulary.encode(["<|endoftext|>"], match_specials)[0]
        for match_specials in (True, False)
    )
    assert len(as_special) == 1 < len(as_text)
    encoded = replace(vocabulary, special_ids={"<new page>": 50_256}).encode(
        ["one two<new page>"]
    )
    assert encoded.to_pylist() == [[*library_tokenizer.encode("one two").ids, 50_256]]


def test_edge_case_rows_round_trip(spark, vocabulary, library_tokenizer):
    rows = [
        *enumerate([*ODD_TEXTS, generate_prose(1, 9_000).replace(" ", "")]),
        (3, "one"),
        (None, "a<|endoftext|> b"),
    ]
    encoded_df = encode_documents(documents(spark, rows), vocabulary)
    assert_same_rows(
        encoded_df,
        [(doc_id, library_tokenizer.encode(text or "").ids) for doc_id, text in rows],
    )
    assert_same_rows(
        decode_documents(encoded_df, vocabulary),
        [(doc_id, text or "") for doc_id, text in rows],
    )
    assert decode_documents(
        encode_documents(documents(spark, []), vocabulary), vocabulary
    ).isEmpty()


def test_decode_handles_truncated_utf8_and_invalid_ids(
    spark, vocabulary, library_tokenizer
):
    truncated_ids = library_tokenizer.encode("a😀").ids[:-1]
    rows = [(1, truncated_ids), (2, None), (3, [None, -1, 64, 10**6])]
    decoded_df = decode_documents(
        create_local_df(spark, rows, "doc_id bigint, token_ids array<int>"), vocabulary
    )
    assert_same_rows(
        decoded_df, [(1, library_tokenizer.decode(truncated_ids)), (2, ""), (3, "a")]
    )


def test_load_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="end_of_word_suffix"):
        Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_sample_digests_match_library(
    spark, sample_dir, sample_texts, library_tokenizer
):
    def build_expected_row(doc_id, text):
        ids = library_tokenizer.encode(text, add_special_tokens=False).ids
        return (
            doc_id,
            len(ids),
            *(
                sha256(part.encode()).hexdigest()
                for part in (",".join(map(str, ids)), text)
            ),
        )

    assert_same_rows(
        token_round_trip(spark, sample_dir),
        [build_expected_row(*row) for row in sample_texts.items()],
    )
