"""Detect and redact personal data (PII) using bootstrapped contextual extraction.

Well-formed email addresses, IP addresses, card numbers and phone numbers are the seeds. Each identifier-like value in
the corpus, seed or not, is an *instance*, and is linked to the *patterns* it occurs in: its shape and its neighbouring
words. Confidence is propagated through this bipartite graph. A pattern is scored by the share of its instances that
are labelled, and high-confidence patterns label their unlabelled instances, which support more patterns in the next round.

The texts are scanned once. The rounds use only the graph, which stores hashes rather than raw values.
"""

from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from hearthbook.llm.batches import map_text_batches
from hearthbook.llm.identifiers import KINDS, PREFILTER_PATTERN, find_mentions
from hearthbook.llm.tables import document_key, select_keyed_texts, coalesce_to_empty
from hearthbook.toolkit.joins import join_lookup
from hearthbook.toolkit.scratch import materialize, materialize_all, tidy_scratch

_MENTIONS_TYPE = (
    "array<struct<start: int, end: int, value: string, patterns: array<string>, "
    "seed_kind: string, ruled_out: array<string>>>"
)
_SPANS_TYPE = "array<struct<start: int, end: int, kind: string, is_seed: boolean, confidence: double>>"


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings that control how far bootstrapping generalises from the seeds.

    A pattern's precision for a kind is the summed confidence of its instances of that kind, divided by its total
    instance count plus `doubt`, a smoothing term that discounts patterns with little support. Its confidence is
    (precision - prior) / (1 - prior), where the prior is the kind's share of all instances, so an uninformative word
    like "the" gets no confidence. Patterns below `min_confidence` are ignored. `rounds` limits semantic drift.
    """

    rounds: int = 3
    min_confidence: float = 0.75
    doubt: int = 2


def _extract_mentions(documents: DataFrame) -> DataFrame:
    """Return each row's `key` and `mentions`, with values and patterns replaced by their hashes."""

    def scan(texts: pa.Array) -> list:
        # `texts` is a slice of a batch, and Arrow's `if_else` corrupts sliced strings. `filter` respects the offset.
        candidate_mask = pc.match_substring_regex(texts, PREFILTER_PATTERN)
        mentions = map(find_mentions, texts.filter(candidate_mask).to_pylist())
        return [
            [
                next(mentions) if is_candidate else []
                for is_candidate in candidate_mask.to_pylist()
            ]
        ]

    def hash_mention(mention: Column) -> Column:
        patterns = transform(mention["patterns"], lambda pattern: xxhash64(pattern))
        instance = xxhash64(mention["value"])
        return (
            mention.withField("instance", instance)
            .withField("patterns", patterns)
            .dropFields("value")
        )

    scanned = map_text_batches(
        select_keyed_texts(documents), scan, f"mentions {_MENTIONS_TYPE}"
    )
    return scanned.withColumn("mentions", transform("mentions", hash_mention))


def _select_confident_patterns(
    labelled_edges: DataFrame, priors: dict[str, float], bootstrap: BootstrapConfig
) -> DataFrame:
    """Return (pattern, vote) for confident patterns. The vote is the confidence and kind assigned to their instances."""

    def build_vote(kind: str) -> Column:
        # Sum as decimals so that the result does not depend on row order.
        support = F.sum(
            when(col("kind") == kind, col("confidence"))
            .otherwise(0)
            .cast("decimal(8,7)")
        )
        precision = support.cast("double") / (count("*") + bootstrap.doubt)
        confidence = (precision - priors[kind]) / (1 - priors[kind])
        return struct(confidence.alias("confidence"), lit(kind).alias("kind"))

    scored = labelled_edges.groupBy("pattern").agg(
        greatest(*map(build_vote, KINDS)).alias("vote")
    )
    return scored.filter(col("vote.confidence") >= bootstrap.min_confidence)


def _bootstrap_instances(mentions: DataFrame, bootstrap: BootstrapConfig) -> DataFrame:
    """Return (instance, kind, confidence) for the seeds, which have confidence 1, and all discovered instances."""
    edges, instances = materialize_all(
        mentions.select("instance", "ruled_out", explode("patterns").alias("pattern"))
        .groupBy("instance", "pattern")
        .agg(F.max("ruled_out").alias("ruled_out")),
        mentions.groupBy("instance").agg(F.min("seed_kind").alias("kind")),
    )
    counts_by_kind = dict(instances.groupBy("kind").count().collect())
    priors = {
        kind: counts_by_kind.get(kind, 0) / (sum(counts_by_kind.values()) + 1)
        for kind in KINDS
    }
    known_instances = instances.filter(col("kind").isNotNull()).withColumn(
        "confidence", lit(1.0)
    )
    for _ in range(bootstrap.rounds):
        labelled_edges = join_lookup(edges, known_instances, ["instance"])
        unlabelled_edges = labelled_edges.filter(col("kind").isNull())
        is_allowed_kind = ~array_contains("ruled_out", col("vote.kind"))
        votes = join_lookup(
            unlabelled_edges,
            _select_confident_patterns(labelled_edges, priors, bootstrap),
            ["pattern"],
            "inner",
            is_allowed_kind,
        )
        best_votes = votes.groupBy("instance").agg(F.max("vote").alias("vote"))
        new_instances = materialize(best_votes.select("instance", "vote.*"))
        if new_instances.isEmpty():
            break
        known_instances = known_instances.unionByName(new_instances)
    return known_instances


def _collect_spans_by_key(scanned: DataFrame, bootstrap: BootstrapConfig) -> DataFrame:
    """Return (key, spans) for texts with at least one span."""
    mentions = scanned.select("key", inline("mentions"))
    matched_mentions = join_lookup(
        mentions, _bootstrap_instances(mentions, bootstrap), ["instance"], "inner"
    )
    rank = array_position(lit(list(KINDS)), col("kind")).alias("rank")
    span = struct(
        "start",
        rank,
        "end",
        "kind",
        col("seed_kind").isNotNull().alias("is_seed"),
        "confidence",
    )
    sorted_spans = transform(
        sort_array(collect_set(span)),
        lambda ranked_span: ranked_span.dropFields("rank"),
    )
    return materialize(matched_mentions.groupBy("key").agg(sorted_spans.alias("spans")))


@tidy_scratch
def find_personal_data(
    documents: DataFrame, bootstrap: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return `doc_id` and personal data `spans` per (doc_id, text) row, with spans sorted by start, then `KINDS` order.

    A span has a `start` and exclusive `end` in code points, a `kind`, `is_seed` and `confidence`. Every seed is
    reported, and seeds of different kinds may overlap. A value identified anywhere in the corpus is reported wherever
    it appears as a token. A null text has no spans. Null and duplicate ids pass through. Each value counts once, so
    duplicates do not raise a pattern's confidence. Texts are never truncated, and empty input returns no rows.
    """
    scanned = materialize(_extract_mentions(documents))
    with_spans = scanned.select("key").join(
        _collect_spans_by_key(scanned, bootstrap), "key", "left"
    )
    return with_spans.select(
        "key.doc_id", coalesce("spans", array().cast(_SPANS_TYPE)).alias("spans")
    )


def _redact(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += text[cursor : span["start"]], f"[{span['kind'].upper()}]"
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])


@tidy_scratch
def redact_personal_data(
    documents: DataFrame, bootstrap: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Replace each `find_personal_data` span in `text` with a placeholder like `[EMAIL]`, keeping all rows and columns.

    Overlapping spans are merged into one placeholder. Texts without spans, including nulls, are unchanged. Only texts
    with a digit or `@` can contain an identifier, so all others are neither shuffled nor sent to Python.
    """

    @arrow_udf("string")
    def redact_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), spans.to_pylist())
        return pa.array(
            [
                _redact(text, text_spans) if text_spans else None
                for text, text_spans in rows
            ],
            pa.string(),
        )

    is_candidate = coalesce_to_empty("text").rlike(PREFILTER_PATTERN)
    candidates = documents.filter(is_candidate)
    spans_by_key = _collect_spans_by_key(
        materialize(_extract_mentions(candidates)), bootstrap
    )
    with_spans = candidates.select(
        document_key(candidates).alias("key"), struct("*").alias("row")
    ).join(spans_by_key, "key", "left")
    text_to_redact = when(col("spans").isNotNull(), col("row.text"))
    redacted_text = coalesce(redact_udf(text_to_redact, "spans"), "row.text")
    redacted = with_spans.select(
        col("row").withField("text", redacted_text).alias("row")
    ).select("row.*")
    return redacted.union(documents.filter(~is_candidate))
