"""Rule-based quality filtering: a table of thresholds compiled into a single projection of built-in expressions.

There is no shuffle and no Python UDF, so the cost is a single scan regardless of data skew.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, size, when

from hearthbook.llm.text_statistics import (
    STOP_WORDS,
    bind_once,
    statistic,
    compute_text_counts,
)


@dataclass(frozen=True)
class Threshold:
    """The inclusive range allowed for a count or ratio from `text_statistics`."""

    name: str
    statistic: str
    lowest: float = 0
    highest: float = float("inf")


# A text that fails these rules is unusable regardless of language or genre.
BASE_THRESHOLDS = (
    Threshold("too_short", "n_words", lowest=20),
    Threshold("repeated_passages", "repeat_ratio", highest=0.3),
)
PROSE_THRESHOLDS = (
    *BASE_THRESHOLDS,
    Threshold("odd_word_length", "mean_word_length", lowest=3, highest=10),
    Threshold("few_letters", "non_letter_ratio", highest=0.5),
    Threshold("shouting", "capital_ratio", highest=0.5),
    Threshold("many_symbols", "symbol_ratio", highest=0.1),
    Threshold("few_stop_words", "stop_word_ratio", lowest=0.02),
    Threshold("stuttering", "echo_ratio", highest=0.3),
    Threshold("repeated_lines", "dup_line_ratio", highest=0.5),
    Threshold("short_lines", "words_per_line", lowest=3),
)


def compile_rules(
    text: Column, thresholds: Sequence[Threshold], stop_words: Collection[str]
) -> Column:
    """Build a struct of the text's counts, the names of its `failed_rules` in `thresholds` order, and a `kept` flag."""

    def evaluate(counts: Column) -> Column:
        failures = [
            when(
                ~statistic(counts, rule.statistic).between(rule.lowest, rule.highest),
                rule.name,
            )
            for rule in thresholds
        ]
        failed_rules = array_compact(array(*failures).cast("array<string>"))
        return counts.withField("failed_rules", failed_rules).withField(
            "kept", size(failed_rules) == 0
        )

    return bind_once(compute_text_counts(text, stop_words), evaluate)


def evaluate_quality_rules(
    documents: DataFrame,
    thresholds: Sequence[Threshold] = PROSE_THRESHOLDS,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return `doc_id`, the counts from `compute_text_counts`, `failed_rules` and `kept` for each (doc_id, text) row.

    Rows are evaluated independently, so duplicate rows and null ids pass through. A null text has no words.
    Texts are never truncated, and empty input returns no rows.
    The default stop words cover English, German, French and Spanish; pass `stop_words` for other languages.
    """
    result = compile_rules(col("text"), thresholds, stop_words)
    return documents.select("doc_id", result.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def drop_low_quality(
    documents: DataFrame,
    thresholds: Sequence[Threshold] = PROSE_THRESHOLDS,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Filter to the rows that `evaluate_quality_rules` marks as `kept`, preserving all columns."""
    return documents.filter(compile_rules(col("text"), thresholds, stop_words)["kept"])
