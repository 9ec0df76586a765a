"""Counts and ratios for text quality filtering, implemented as built-in column expressions."""

from collections.abc import Callable, Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from hearthbook.llm.tables import coalesce_to_empty

WHITESPACE_CHARS = r"\x20\x09-\x0D"
SYMBOLS = "#*$%&|<>"
REPEAT_NGRAM_SIZE = 8

# The most frequent function words of English, German, French and Spanish, one language per line.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on with as be by at this are from have not or an
    der die das und in den von zu mit sich des auf für ist im dem nicht ein eine als auch es
    de la le et les des en un une du que est pour qui dans par sur au pas avec il ne ce
    de la que el en y a los del se las por un para con no una su al es lo como
    """.split())

# Maps each ratio to its (numerator, denominator) counts.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "non_letter_ratio": ("n_non_letters", "word_chars"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "echo_ratio": ("n_echoes", "n_words"),
    "repeat_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once however often `body` references it.

    An intermediate column does not guarantee this: predicate pushdown inlines its expression at every reference,
    and inside an array function that makes the work quadratic in the length of the text.
    """
    return transform(array(value), body)[0]


def _count_words_in_repeated_ngrams(ngrams: Column) -> Column:
    """Count the words covered by repeated n-grams, which are found by sorting and comparing neighbours."""

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def has_duplicate(entry: Column, index: Column) -> Column:
            return entry["window"].isin(
                get(sorted_ngrams, index - 1)["window"],
                get(sorted_ngrams, index + 1)["window"],
            )

        return sort_array(F.filter(sorted_ngrams, has_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_NGRAM_SIZE)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    indexed_ngrams = transform(
        ngrams, lambda ngram, start: struct(ngram.alias("window"), start.alias("start"))
    )
    return bind_once(
        bind_once(sort_array(indexed_ngrams), find_repeated_starts), count_covered_words
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated n-grams.

    Equal n-grams have equal fingerprints, so only the few texts with duplicate fingerprints need the exact count.
    """
    starts = sequence(lit(0), size(words) - REPEAT_NGRAM_SIZE)

    def compute_fingerprints(hashes: Column) -> Column:
        offsets = range(0, REPEAT_NGRAM_SIZE, 2)
        return transform(
            starts,
            lambda start: xxhash64(*[hashes[start + offset] for offset in offsets]),
        )

    def build_ngram(start: Column) -> Column:
        return concat_ws(
            " ", *[words[start + offset] for offset in range(REPEAT_NGRAM_SIZE)]
        )

    n_distinct = size(
        array_distinct(
            bind_once(transform(words, lambda word: F.hash(word)), compute_fingerprints)
        )
    )
    return (
        when(size(words) <= REPEAT_NGRAM_SIZE, 0)
        .when(n_distinct > size(words) - REPEAT_NGRAM_SIZE, 0)
        .otherwise(_count_words_in_repeated_ngrams(transform(starts, build_ngram)))
    )


def compute_text_counts(
    text: Column, stop_words: Collection[str] = STOP_WORDS
) -> Column:
    """Return a struct of counts over the whole text, all 0 if it is null or empty. Words are split on ASCII whitespace.

    - `n_words`, `word_chars`: the number of words and of code points in them.
    - `n_non_letters`, `n_capitals`, `n_symbols`: counts among those code points; the symbols are `SYMBOLS`.
    - `n_stop_words`: stop words in lower, title or upper case.
    - `n_echoes`: words that equal the previous word.
    - `n_repeat_words`: words in any occurrence of an n-gram of `REPEAT_NGRAM_SIZE` words that appears at least twice.
    - `n_lines`, `n_dup_lines`: non-blank lines, and those of them that duplicate an earlier line.
    """
    text = coalesce_to_empty(text)
    stop_word_variants = sorted(
        {
            to_case(word)
            for word in stop_words
            for to_case in (str.lower, str.title, str.upper)
        }
    )

    def build_counts(parts: Column) -> Column:
        words = parts["words"]
        lines = parts["lines"]
        residual_chars = parts["marks"]
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_non_letters": length(
                regexp_replace(residual_chars, r"[\p{L}\p{M}]+", "")
            ),
            "n_capitals": length(regexp_replace(residual_chars, r"\P{Lu}+", "")),
            "n_symbols": length(regexp_replace(residual_chars, f"[^{SYMBOLS}]+", "")),
            "n_stop_words": size(
                F.filter(words, lambda word: word.isin(stop_word_variants))
            ),
            "n_echoes": size(
                F.filter(words, lambda word, index: word == get(words, index - 1))
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
        }
        return struct(
            *[count.cast("bigint").alias(name) for name, count in counts.items()]
        )

    all_words = array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
    )
    # Strip a-z and whitespace first, so the character class counts only scan the small remainder.
    all_residual_chars = regexp_replace(text, f"[a-z{WHITESPACE_CHARS}]+", "")
    return bind_once(
        struct(
            all_words.alias("words"),
            non_blank_lines.alias("lines"),
            all_residual_chars.alias("marks"),
        ),
        build_counts,
    )


def statistic(counts: Column, name: str) -> Column:
    """Return the named count from `compute_text_counts`, or one of `RATIOS`. A ratio is 0 if its denominator is 0."""
    if name not in RATIOS:
        return counts[name]
    numerator, denominator = RATIOS[name]
    return coalesce(try_divide(counts[numerator], counts[denominator]), lit(0.0))
