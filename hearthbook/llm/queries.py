"""Queries that apply each operator to a full table in a data directory and return a compact per-row report.

Long outputs, such as token ids and spans, are reported as SHA-256 digests so that two runs can be compared cheaply.
"""

import os
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from hearthbook.llm.bpe import Vocabulary, encode_documents
from hearthbook.llm.chat_windows import digest_windows, format_conversations
from hearthbook.llm.conversation_repair import repair_conversations, summarize_repairs
from hearthbook.llm.decontamination import find_contamination
from hearthbook.llm.identifiers import KINDS
from hearthbook.llm.lexical_search import index_documents, search
from hearthbook.llm.minhash import MinHash
from hearthbook.llm.mixing import mix_sources, count_sampled_words
from hearthbook.llm.near_duplicates import find_near_duplicates
from hearthbook.llm.ngram_scores import score_documents
from hearthbook.llm.personal_data import find_personal_data
from hearthbook.llm.quality_classifier import score_quality
from hearthbook.llm.quality_rules import BASE_THRESHOLDS, evaluate_quality_rules
from hearthbook.llm.tables import read_table
from hearthbook.llm.url_filter import ALLOW, BLOCK, judge_urls
from hearthbook.llm.warc import index_captures, read_archives, write_archives
from hearthbook.rules import DEFAULT_AS_OF
from hearthbook.sources.versions import new_version
from hearthbook.toolkit.frames import create_local_df
from hearthbook.toolkit.scratch import resolve_output_folder, tidy_scratch

TOKENIZER_FILE = "byte_bpe_50k.json"
NEAR_DUPLICATE_MINHASH = MinHash(shingle_words=3, percent=85)
NUM_FOLDS = 5
MIN_QUALITY_SCORE = 0.3
# Assigned cyclically to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)
# (host, path, verdict)
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def load_default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load `TOKENIZER_FILE` from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    return Vocabulary.load(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def _hash_array(values: Column) -> Column:
    return sha2(array_join(values.cast("array<string>"), ","), 256)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the one kept from that group."""
    groups = find_near_duplicates(
        read_table(spark, data_dir, "documents"), NEAR_DUPLICATE_MINHASH
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted quality. Labels for a fifth of the ids are `held_out` for evaluation."""
    is_held_out = crc32(col("doc_id").cast("string")) % NUM_FOLDS == 0
    training_labels = read_table(spark, data_dir, "labels").filter(~is_held_out)
    scores = score_quality(read_table(spark, data_dir, "documents"), training_labels)
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int")
    return scores.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of the token ids and the decoded text."""
    documents = read_table(spark, data_dir, "documents")
    return encode_documents(
        documents, load_default_vocabulary(tokenizer_dir), round_trip=True
    ).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        _hash_array(col("token_ids")).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model built from all other documents."""
    return score_documents(read_table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's personal data spans as `kind:start:end`, with counts and a digest of the validated seeds."""

    def format_spans(spans: Column) -> Column:
        return transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )

    def count_seeds(kind: str) -> Column:
        return (
            size(F.filter(seeds, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    seeds = F.filter("spans", lambda span: span["is_seed"])
    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_seeds, KINDS),
        _hash_array(format_spans(seeds)).alias("base_sha256"),
        array_join(format_spans(col("spans")), ",").alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by `URL_RULES`, falling back to its host's position in the link graph."""
    rules = create_local_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return judge_urls(read_table(spark, data_dir, "pages"), rules)


def chat_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of the content recoverable from each conversation's training windows."""
    conversations = read_table(spark, data_dir, "conversations")
    return digest_windows(
        format_conversations(conversations, load_default_vocabulary(tokenizer_dir))
    )


def conversation_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's errors and the minimum-cost edits that repair it."""
    return summarize_repairs(
        repair_conversations(read_table(spark, data_dir, "conversations"))
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many of each document's words overlap with the benchmark, and how many benchmark items they match."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        _hash_array(col("item_ids")).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )


def archive_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Write the pages as deduplicated web archives for `as_of`, then read them back and return their index.

    A rerun publishes a new version of that day's archives.
    """
    with new_version(
        spark, f"{resolve_output_folder(spark, output_dir)}/archives/{as_of}"
    ) as version_dir:
        write_archives(
            read_table(spark, data_dir, "pages"),
            version_dir,
            datetime.combine(as_of, time()),
        )
    return index_captures(read_archives(spark, version_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main counts, whether it fails a base rule, and whether it passes all prose rules."""
    base_failed = arrays_overlap(
        "failed_rules", lit([rule.name for rule in BASE_THRESHOLDS])
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    results = evaluate_quality_rules(read_table(spark, data_dir, "documents"))
    return results.select(
        "doc_id", *count_columns, base_failed.alias("base_failed"), "kept", failed_rules
    )


@tidy_scratch
def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents for each benchmark item, ranked by lexical search."""
    return search(
        index_documents(read_table(spark, data_dir, "documents")),
        read_table(spark, data_dir, "benchmark"),
    )


@tidy_scratch
def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a corpus-sized mix with sources weighted by `SOURCE_WEIGHTS`."""
    return count_sampled_words(
        mix_sources(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    )
