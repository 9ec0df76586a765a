"""Suggest a budget line for an unbudgeted category, based on other households' aliases.

Each alias is an instance of an association rule: a household that has a given category and a given label on its sheet
maps the category to that label. All rules have this form, so they are counted directly, with no minimum support.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    lower,
    min_by,
    sqrt,
    struct,
    when,
)

from hearthbook.models.evaluation import (
    HOLDOUT_PERIOD,
    SUGGEST,
    TEST,
    TRAIN,
    ModelResult,
    accuracy,
)
from hearthbook.rules import DEFAULT_BUDGET_LINE
from hearthbook.toolkit.frames import first_per_key
from hearthbook.toolkit.joins import join_lookup
from hearthbook.toolkit.scratch import materialize, materialize_all

_SHEET_KEY = ["household_id", "txn_type"]
_CATEGORY_KEY = ["txn_type", "category"]
_EXAMPLE_KEY = [*_SHEET_KEY, "category"]
_RULE_KEY = [*_CATEGORY_KEY, "label"]


def _build_examples(resolved_df: DataFrame) -> DataFrame:
    is_held_out = col("household_id") % HOLDOUT_PERIOD == 0
    split = (
        when(col("matched_by") != "alias", SUGGEST)
        .when(is_held_out, TEST)
        .otherwise(TRAIN)
    )
    return (
        resolved_df.filter(col("matched_by") != "name")
        .select(*_EXAMPLE_KEY, "budget_line", split.alias("split"))
        .distinct()
    )


def _match_candidate_rules(
    examples_df: DataFrame, rules_df: DataFrame, labels_df: DataFrame
) -> DataFrame:
    """Join each example to every rule for its category whose label appears on its sheet.

    A category can have many rules and a sheet many labels, so each example joins the smaller set first to limit fan-out.
    """
    with_counts_df = materialize(
        examples_df.transform(
            join_lookup,
            rules_df.groupBy(*_CATEGORY_KEY).agg(count("*").alias("rules")),
            _CATEGORY_KEY,
            "inner",
        ).transform(
            join_lookup,
            labels_df.groupBy(*_SHEET_KEY).agg(count("*").alias("labels")),
            _SHEET_KEY,
            "inner",
        )
    )
    has_fewer_rules = col("rules") <= col("labels")
    by_rule_df = join_lookup(
        with_counts_df.filter(has_fewer_rules), rules_df, _CATEGORY_KEY, "inner"
    )
    by_label_df = join_lookup(
        with_counts_df.filter(~has_fewer_rules), labels_df, _SHEET_KEY, "inner"
    )
    rule_matches_df = join_lookup(
        by_rule_df, labels_df, [*_SHEET_KEY, "label"], "inner"
    )
    return rule_matches_df.unionByName(
        join_lookup(by_label_df, rules_df, _RULE_KEY, "inner")
    )


def _wilson_lower_bound(proportion: Column, trials: Column, z: float = 1.96) -> Column:
    """Return the lower bound of the Wilson score interval, which ranks 90 out of 100 above 1 out of 1."""
    z2_over_n = z * z / trials
    return (
        proportion
        + z2_over_n / 2
        - sqrt(z2_over_n * (proportion * (1 - proportion) + z2_over_n / 4))
    ) / (1 + z2_over_n)


def suggest_budget_aliases(
    resolved_df: DataFrame, budget_lines_df: DataFrame, min_confidence: float = 0.25
) -> ModelResult:
    """Return a `suggested_line` from the household's own sheet, or null, for each category with no line of the same name.

    A rule's `support` is the number of training aliases that match it. Its `confidence` is their proportion of the
    category's training aliases whose sheet has the label. Among the rules that reach `min_confidence`, the one with the
    highest Wilson lower bound is selected. The aliases of one in `HOLDOUT_PERIOD` households are held out for evaluation.
    """
    first_line = min_by("budget_line", "row_no").alias("suggested_line")
    sheet_labels_df = budget_lines_df.groupBy(
        *_SHEET_KEY, lower("budget_line").alias("label")
    ).agg(first_line)
    examples_df, labels_df = materialize_all(
        _build_examples(resolved_df), sheet_labels_df
    )
    is_training = col("split") == TRAIN
    train_by_rule = examples_df.filter(is_training).groupBy(
        *_CATEGORY_KEY, lower("budget_line").alias("label")
    )
    candidates_df = materialize(
        _match_candidate_rules(
            examples_df,
            materialize(train_by_rule.agg(count("*").alias("support"))),
            labels_df,
        )
    )

    antecedent_counts_df = (
        candidates_df.filter(is_training)
        .groupBy(*_RULE_KEY)
        .agg(count("*").alias("chances"))
    )
    scored_df = join_lookup(candidates_df, antecedent_counts_df, _RULE_KEY).withColumn(
        "confidence", col("support") / col("chances")
    )
    sort_key = struct(-_wilson_lower_bound(col("confidence"), col("chances")), "label")
    best_rules_df = first_per_key(
        scored_df.filter(col("confidence") >= min_confidence), _EXAMPLE_KEY, sort_key
    )
    suggestions_df = materialize(
        examples_df.join(
            best_rules_df.select(
                *_EXAMPLE_KEY, "suggested_line", "support", "confidence"
            ),
            _EXAMPLE_KEY,
            "left",
        )
    )

    prediction = coalesce(lower("suggested_line"), lit("")).alias("guess")
    test_df = suggestions_df.filter(col("split") == TEST).select(
        lower("budget_line").alias("label"), prediction
    )
    return ModelResult(
        suggestions_df, accuracy(test_df, "label", "guess", DEFAULT_BUDGET_LINE.lower())
    )
