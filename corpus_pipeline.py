"""Corpus preprocessing pipeline: quality filtering, deduplication, decontamination, PII redaction and tokenization.

Each stage takes (spark, docs, sf_dir), where `docs` is the previous stage's output and `sf_dir` is the data
directory. All stages except the last preserve the input columns. Every stage processes the full text without
truncation and returns no rows for empty input.

Usage: `spark-submit corpus_pipeline.py <data directory> <new output directory> [stop word ...]`.
"""

import sys
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from hearthbook.llm.bpe import encode_documents
from hearthbook.llm.decontamination import drop_contaminated
from hearthbook.llm.near_duplicates import drop_near_duplicates
from hearthbook.llm.personal_data import redact_personal_data
from hearthbook.llm.quality_rules import drop_low_quality
from hearthbook.llm.queries import load_default_vocabulary
from hearthbook.llm.tables import read_table
from hearthbook.llm.text_statistics import STOP_WORDS
from hearthbook.session import build_session
from hearthbook.toolkit.scratch import materialize, tidy_scratch


def filter_quality(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty texts. Duplicates are all kept or dropped."""
    return drop_low_quality(docs, stop_words=stop_words)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate cluster (80% similarity on five-word shingles).

    Rows with no words or a null ID never match other rows and are always kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with any item in the `benchmark` table.

    Null texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars` if present.

    All rows are preserved, including duplicates. Null texts remain null.
    """
    redacted_df = redact_personal_data(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn("n_chars", length("text").cast("bigint"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `token_ids` and `n_tokens` for every row, including duplicates. Null texts have no tokens."""
    return encode_documents(docs, load_default_vocabulary()).withColumn(
        "n_tokens", size("token_ids").cast("bigint")
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact),
    ("bpe_encoding", tokenize),
]


@tidy_scratch
def run(
    spark: SparkSession, sf_dir: str, stop_words: Collection[str] = STOP_WORDS
) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet in the shared directory.

    `stop_words` is used to detect natural-language text. The default covers English, German, French and Spanish.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        stage_kwargs = {"stop_words": stop_words} if stage is filter_quality else {}
        docs = materialize(stage(spark, docs, sf_dir, **stage_kwargs))
    return docs


if __name__ == "__main__":
    if len(sys.argv) < 3:
        sys.exit(__doc__)
    run(build_session(), sys.argv[1], sys.argv[3:] or STOP_WORDS).write.parquet(
        sys.argv[2]
    )
