"""Evaluate the categoriser with k-fold cross-validation and walk-forward backtesting.

Word counts are computed once per fold or period. Each model sums the counts of its training folds or periods.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, greatest, isnotnull, lit

from txlens.functions.draws import DEFAULT_SEED
from txlens.functions.labels import is_labelled
from txlens.functions.months import truncate_to_month, format_month
from txlens.models.naive_bayes import WordCounts
from txlens.operators.examples import as_examples, class_names, labelled_examples
from txlens.operators.metrics import label_f1_scores
from txlens.operators.partitioning import ensure_min_parallelism
from txlens.operators.splits import assign_folds
from txlens.plans.training import predict_labels
from txlens.session import run_concurrently
from txlens.sources.stored import VersionedTable
from txlens.sources.tables import TRANSACTIONS, Source, read_descriptions


def cross_validate(
    spark: SparkSession,
    source: Source,
    folder: str,
    folds: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate out-of-fold predictions for every labelled row.

    Writes predictions to ``folder/fold_predictions`` and per-fold metrics to ``folder/fold_metrics``.
    """
    labelled = labelled_examples(read_descriptions(spark, source))
    examples = assign_folds(labelled, folds, seed)
    word_counts = WordCounts.of(
        ensure_min_parallelism(examples), class_names(labelled), by=["fold"]
    )

    def predict_fold(fold: int) -> DataFrame:
        is_held_out = col("fold") == fold
        return predict_labels(
            word_counts.where(~is_held_out).model(), examples.where(is_held_out)
        )

    predictions = reduce(
        DataFrame.unionByName, run_concurrently(spark, predict_fold, range(folds))
    )
    return _store_with_scores(predictions, f"{folder}/fold", "fold")


def forward_test(
    spark: SparkSession, source: Source, folder: str, months: int = 3
) -> DataFrame:
    """Predict each of the latest ``months`` with a model trained on all earlier rows.

    Writes predictions to ``folder/month_predictions`` and per-month metrics to
    ``folder/month_metrics``. A month with no earlier data gets null predictions. The result is empty
    if no row has both a date and a label.
    """
    transactions = TRANSACTIONS.read(
        spark, source, ("tx_id", "tx_date", "rule_based_label", "description")
    )
    examples = as_examples(
        transactions.where(is_labelled() & isnotnull("tx_date")), truncate_to_month()
    )
    latest_months = [
        month
        for (month,) in examples.select("month")
        .distinct()
        .orderBy(desc("month"))
        .take(months + 1)
    ]
    if not latest_months:
        empty_df = examples.select(
            "tx_id",
            format_month(),
            "label_string",
            expr("string(NULL) AS predicted_label"),
        )
        return _store_with_scores(empty_df, f"{folder}/month", "timebucket")
    labels = sorted(class_names(examples))
    # Group all months before the first test month into a single period.
    first_period = lit(min(latest_months))
    examples_with_period = examples.withColumn(
        "period", greatest("month", first_period)
    )
    word_counts = WordCounts.of(
        ensure_min_parallelism(examples_with_period), labels, by=["period"]
    )

    def predict_month(month: date) -> DataFrame:
        test_df = examples.where(col("month") == month).select(
            "tx_id", format_month(), "label_string", "text"
        )
        if month == latest_months[-1]:
            return test_df.drop("text").withColumn(
                "predicted_label", expr("string(NULL)")
            )
        return predict_labels(
            word_counts.where(col("period") < month).model(), test_df
        ).drop("score")

    predictions = reduce(
        DataFrame.unionByName,
        run_concurrently(spark, predict_month, latest_months[:months]),
    )
    return _store_with_scores(predictions, f"{folder}/month", "timebucket")


def _store_with_scores(
    predictions: DataFrame, path_prefix: str, group_col: str
) -> DataFrame:
    spark = predictions.sparkSession
    saved_predictions = VersionedTable(spark, f"{path_prefix}_predictions").replace(
        predictions
    )
    VersionedTable(spark, f"{path_prefix}_metrics").replace(
        label_f1_scores(saved_predictions, [group_col])
    )
    return saved_predictions
