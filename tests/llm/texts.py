"""Synthetic documents and text helpers for the tests."""

import random
import re
import string

from pyspark.sql.functions import lit

from hearthbook.toolkit.frames import create_local_df

FUNCTION_WORDS = "the of and to a in is that".split()
LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "row",
    "kept",
    "verdict",
    "spans",
    "matches",
    "node",
    "digest",
    "score",
    "block",
    "a.b",
)

ODD_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two WORDS",
    "É é İ ß no-break space\x1cfile\x85next",
    "nul\0byte 😀 emoji 中文字符 ́",
    "line\nline\n\n\nline\r\n line\n",
    "x" * 70_000,
    "echo " * 30_000,
]


def generate_prose(seed, length=120):
    """Generate sentence-like text of random words mixed with function words."""
    rng = random.Random(seed)

    def generate_word():
        random_word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
        return rng.choice(FUNCTION_WORDS) if rng.random() < 0.3 else random_word

    return " ".join(generate_word() for _ in range(length))


def edited(text, seed, n_edits):
    """Return the text with `n_edits` of its words replaced by random ones."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = "".join(rng.choices(string.ascii_lowercase, k=7))
    return " ".join(words)


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text):
    return split_on_whitespace((text or "").translate(LOWER_ASCII))


def documents(spark, rows):
    """Create a multi-partition DataFrame of (doc_id, text) rows, with extra columns to expose name collisions."""
    df = create_local_df(spark, rows, "doc_id bigint, text string").repartition(3)
    return df.select("*", *[lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES])
