"""Predict categories for new transactions from previously categorised ones.

The model is a decision list (Yarowsky, 1994). Each feature value, such as a payee or a word in its name, yields
a rule that predicts the most frequent category for that value, and the matching rule with the highest confidence
is applied. The rules are stored as DataFrames, so the model scales with the number of payees.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    lit,
    log1p,
    signum,
    split,
    struct,
)

from hearthbook.functions.text import payee
from hearthbook.models.evaluation import ModelResult, accuracy
from hearthbook.operators.transactions import in_year
from hearthbook.rules import UNMAPPED
from hearthbook.toolkit.frames import first_per_key
from hearthbook.toolkit.joins import join_lookup
from hearthbook.toolkit.scratch import materialize, materialize_all

# Pseudo-count of counter-examples per rule, so that a feature value seen once does not get full confidence.
_CONFIDENCE_SMOOTHING = 1.0
_HOUSEHOLD_PAYEE_KEY = ["household_id", "payee"]
_PAYEE_KEY = ["payee", "direction"]
_SIZE_KEY = ["direction", "size"]


def _add_features(transactions: DataFrame) -> DataFrame:
    """Add `payee`, `direction` (the sign of the amount) and `size` (log-scale amount buckets about 40% apart)."""
    amount = coalesce(col("amount").cast("double"), lit(0.0))
    return transactions.withColumns(
        {
            "payee": coalesce(payee("description"), lit("")),
            "direction": signum(amount).cast("int"),
            "size": floor(log1p(F.abs(amount)) * 3),
        }
    )


def _explode_phrases(payees: DataFrame) -> DataFrame:
    """Explode each row into one row per `phrase`: the full payee name and each word in it."""
    return payees.withColumn(
        "phrase", explode(array_union(array("payee"), split("payee", " ")))
    )


def _derive_rules(counts: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Build a `rule` struct of (confidence, most frequent category) for each value of `feature_cols`."""
    category_counts = counts.groupBy(*feature_cols, "category").agg(
        F.sum("count").alias("votes")
    )
    top_categories = first_per_key(
        category_counts,
        feature_cols,
        struct(-col("votes"), "category"),
        cast=F.sum("votes"),
    )
    confidence = (col("votes") / (col("cast") + _CONFIDENCE_SMOOTHING)).alias(
        "confidence"
    )
    return top_categories.select(
        *feature_cols, struct(confidence, "category").alias("rule")
    )


def predict_transaction_categories(tagged: DataFrame, year: int) -> ModelResult:
    """Train on the mapped transactions before `year` and predict a category for each transaction in that year.

    Phrases are scored once per distinct payee, which avoids exploding transactions by word.
    """
    features = _add_features(in_year(tagged)).withColumn(
        "is_mapped", col("txn_type") != UNMAPPED
    )
    train_df = features.filter((col("year") < year) & col("is_mapped"))
    model_cols = ["household_id", "payee", "direction", "size", "category"]
    counts, scoring_df = materialize_all(
        train_df.groupingSets(
            [["household_id", *_PAYEE_KEY, "category"], [*_SIZE_KEY, "category"]],
            *model_cols
        ).count(),
        features.filter(col("year") == year).select(
            *model_cols, "line_no", "is_mapped"
        ),
    )
    payee_counts = counts.dropna(subset="payee")
    size_counts = counts.dropna(subset="size")
    phrase_key = ["phrase", "direction"]
    phrase_rules = _derive_rules(_explode_phrases(payee_counts), phrase_key)
    phrase_matches = join_lookup(
        _explode_phrases(scoring_df.select(*_PAYEE_KEY).distinct()),
        phrase_rules,
        phrase_key,
    )
    matched = (
        scoring_df.transform(
            join_lookup,
            _derive_rules(payee_counts, _HOUSEHOLD_PAYEE_KEY).withColumnRenamed(
                "rule", "own"
            ),
            _HOUSEHOLD_PAYEE_KEY,
        )
        .transform(
            join_lookup,
            phrase_matches.groupBy(*_PAYEE_KEY).agg(F.max("rule").alias("shared")),
            _PAYEE_KEY,
        )
        .transform(
            join_lookup,
            _derive_rules(size_counts, _SIZE_KEY).withColumnRenamed("rule", "sized"),
            _SIZE_KEY,
        )
        .withColumn("rule", greatest("own", "shared", "sized"))
    )
    prior, majority_label = _derive_rules(size_counts, []).first().rule
    predictions = materialize(
        matched.select(
            "household_id",
            "line_no",
            "category",
            coalesce("rule.category", lit(majority_label)).alias("predicted_category"),
            coalesce("rule.confidence", lit(prior)).alias("confidence"),
            "is_mapped",
        )
    )
    metrics = accuracy(
        predictions.filter("is_mapped"),
        "category",
        "predicted_category",
        majority_label,
    )
    return ModelResult(predictions.drop("is_mapped"), metrics)
