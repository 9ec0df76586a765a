"""Evaluate a model on held-out data against a naive baseline."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, desc, lit

TRAIN = "train"
TEST = "test"
SUGGEST = "suggest"
# One in this many labelled examples is held out.
HOLDOUT_PERIOD = 5


class ModelResult(NamedTuple):
    """A model's predictions and a single-row evaluation with its `metric`, `held_out` count, `score` and `baseline` score."""

    predictions: DataFrame
    quality: DataFrame


def get_majority_label(examples_df: DataFrame, label_col: str) -> str | None:
    """Return the most frequent label (the smallest on a tie), or None if there are no examples."""
    top_row = (
        examples_df.groupBy(label_col).count().orderBy(desc("count"), label_col).first()
    )
    return top_row[label_col] if top_row else None


def accuracy(
    test_df: DataFrame, label_col: str, prediction_col: str, baseline_label: str | None
) -> DataFrame:
    """Compute the accuracy of the predictions and of a baseline that always predicts `baseline_label`."""
    return test_df.agg(
        lit("accuracy").alias("metric"),
        count("*").alias("held_out"),
        avg((col(label_col) == col(prediction_col)).cast("double")).alias("score"),
        avg((col(label_col) == lit(baseline_label)).cast("double")).alias("baseline"),
    )
