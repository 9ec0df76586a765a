"""Classify a category as Expense, Income or Transfer from its transaction patterns, without using its name."""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    count,
    dayofmonth,
    get,
    lit,
    log1p,
    signum,
    stddev_pop,
    try_divide,
    weekday,
    when,
)

from hearthbook.models.evaluation import (
    HOLDOUT_PERIOD,
    SUGGEST,
    TEST,
    TRAIN,
    ModelResult,
    accuracy,
    get_majority_label,
)
from hearthbook.operators.transactions import in_year
from hearthbook.rules import EXPENSE, INCOME, TRANSFER, UNMAPPED
from hearthbook.toolkit.scratch import materialize

_TXN_TYPES = [EXPENSE, INCOME, TRANSFER]
# Declare all classes, even those absent from the data. A binary random forest captures the SparkSession in its task
# closures, and a session cannot be serialised once any of its jobs has used `observe`.
_LABEL_METADATA = {"ml_attr": {"type": "nominal", "vals": _TXN_TYPES}}


def _category_features() -> Column:
    """Build an aggregate feature array: cash flow direction, net-to-gross ratio, size, round amounts, count and timing."""
    amount = col("amount").cast("double")
    log_amount = log1p(F.abs(amount))
    features = [
        avg(signum(amount)),
        try_divide(F.sum("amount"), F.sum(F.abs("amount"))),
        avg(log_amount),
        stddev_pop(log_amount),
        F.max(log_amount),
        avg((amount % 1 == 0).cast("double")),
        avg((amount % 50 == 0).cast("double")),
        log1p(count("*")),
        avg(dayofmonth("txn_date")),
        stddev_pop(dayofmonth("txn_date")),
        avg((weekday("txn_date") >= 5).cast("double")),
    ]
    # Round to remove floating-point differences caused by summation order.
    return array(
        *[
            F.round(coalesce(feature.cast("double"), lit(0.0)), 6)
            for feature in features
        ]
    )


def predict_category_types(tagged_df: DataFrame) -> ModelResult:
    """Fit a random forest on the mapped categories of the training households and predict every category's type."""
    split = (
        when(col("txn_type") == UNMAPPED, SUGGEST)
        .when(col("household_id") % HOLDOUT_PERIOD == 0, TEST)
        .otherwise(TRAIN)
    )
    features_df = materialize(
        in_year(tagged_df, *_TXN_TYPES, UNMAPPED)
        .groupBy("household_id", "category", "txn_type")
        .agg(split.alias("split"), _category_features().alias("behaviour"))
    ).withColumn("features", array_to_vector("behaviour"))
    label = array_position(lit(_TXN_TYPES), col("txn_type")).cast("double") - 1
    train_df = features_df.filter(col("split") == TRAIN).select(
        "*", label.alias("label", metadata=_LABEL_METADATA)
    )

    majority_label = get_majority_label(train_df, "txn_type")
    if majority_label is None:
        classified_df = features_df.withColumn("prediction", lit(None))
    else:
        classifier = RandomForestClassifier(
            numTrees=15, maxDepth=7, featureSubsetStrategy="0.5", seed=1
        )
        # Bootstrap sampling depends on row position, so use a deterministic order that is independent of category names.
        sort_cols = ("household_id", "behaviour", "label")
        sorted_train_df = train_df.repartition(*sort_cols).sortWithinPartitions(
            *sort_cols
        )
        classified_df = classifier.fit(sorted_train_df).transform(features_df)
    predicted_type = get(lit(_TXN_TYPES), col("prediction").cast("int")).alias(
        "predicted_type"
    )
    predictions_df = materialize(
        classified_df.select(
            "household_id", "category", "txn_type", "split", predicted_type
        )
    )
    test_df = predictions_df.filter(col("split") == TEST)
    return ModelResult(
        predictions_df, accuracy(test_df, "txn_type", "predicted_type", majority_label)
    )
