"""Evaluate training runs using the test set logits stored after each epoch."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    expr,
    least,
    lit,
    max_by,
    row_number,
)

from txlens.functions import logits
from txlens.functions.draws import DEFAULT_SEED
from txlens.operators.examples import decode_labels
from txlens.operators.metrics import (
    DEFAULT_METRICS,
    Metric,
    class_counts,
    confusion_counts,
    f1_scores,
    measure,
    with_prediction_columns,
)
from txlens.operators.partitioning import broadcast_if_small
from txlens.sources.scratch import materialise

EPOCH_KEYS = ("run_id", "epoch")
TEST_ROW_KEYS = (*EPOCH_KEYS, "tx_id")


def get_valid_predictions(eval_logits: DataFrame) -> DataFrame:
    """Return test rows with finite logits and an in-range ``label_id``, with prediction columns added."""
    valid_df = eval_logits.where(logits.is_valid_logits()).where(
        "label_id >= 0 AND label_id < size(logits)"
    )
    return with_prediction_columns(
        valid_df.select(*TEST_ROW_KEYS, "label_id", "logits")
    )


def get_distinct_predictions(eval_logits: DataFrame) -> DataFrame:
    """Deduplicate the output of ``get_valid_predictions`` by run, epoch and transaction.

    Prediction columns are computed before deduplication, so only the columns the caller selects are
    shuffled, rather than the logit arrays.
    """
    return get_valid_predictions(eval_logits).dropDuplicates(TEST_ROW_KEYS)


def epoch_f1(eval_logits: DataFrame) -> DataFrame:
    """Compute the number of test ``examples`` and the weighted ``f1`` per run and epoch."""
    return f1_scores(get_distinct_predictions(eval_logits), EPOCH_KEYS)


def epoch_metrics(
    eval_logits: DataFrame,
    metrics: Mapping[str, Metric] = DEFAULT_METRICS,
    without: Sequence[str] = (),
) -> DataFrame:
    """Compute ``metrics`` (weighted F1 by default) per run and epoch over ``get_distinct_predictions``.

    With multiple metrics, the predictions are materialised once, excluding the unused columns in ``without``.
    """
    df = get_distinct_predictions(eval_logits)
    return measure(
        materialise(df.drop(*without)) if len(metrics) > 1 else df, EPOCH_KEYS, metrics
    )


def confusion_matrix(eval_logits: DataFrame, run_labels: DataFrame) -> DataFrame:
    """Return each epoch's non-zero confusion matrix cells, with label names and their share of the true class."""
    true_class_window = Window.partitionBy(*EPOCH_KEYS, "label_id")
    return (
        confusion_counts(get_distinct_predictions(eval_logits), EPOCH_KEYS)
        .withColumn(
            "row_share", col("examples") / F.sum("examples").over(true_class_window)
        )
        .transform(decode_labels, run_labels)
        .transform(decode_labels, run_labels, "predicted_id", "predicted_label")
        .select(
            *EPOCH_KEYS,
            "label_id",
            "predicted_id",
            "label_string",
            "predicted_label",
            "examples",
            "row_share",
        )
    )


def class_scores(eval_logits: DataFrame, run_labels: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 per run, epoch and class. A zero denominator gives a score of 0."""
    class_stats = class_counts(
        confusion_counts(get_distinct_predictions(eval_logits), EPOCH_KEYS), EPOCH_KEYS
    )
    return decode_labels(class_stats, run_labels).selectExpr(
        *EPOCH_KEYS,
        "label_id",
        "label_string",
        "true_rows",
        "predicted_rows",
        "correct_rows",
        "coalesce(try_divide(correct_rows, predicted_rows), 0D) AS precision_score",
        "coalesce(try_divide(correct_rows, true_rows), 0D) AS recall_score",
        "f1",
    )


def best_epoch(eval_logits: DataFrame) -> DataFrame:
    """Return each run's best and last epoch. F1 is compared to nine decimals, and ties go to the earliest epoch."""
    ranking_key = expr("struct(round(f1, 9), -bigint(epoch))")
    return (
        epoch_f1(eval_logits)
        .groupBy("run_id")
        .agg(
            count("*").alias("epochs"),
            max_by("epoch", ranking_key).alias("best_epoch"),
            max_by("f1", ranking_key).alias("best_f1"),
            F.max("epoch").alias("last_epoch"),
            max_by("f1", "epoch").alias("last_f1"),
        )
    )


def score_calibration(eval_logits: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compute mean score and accuracy per equal-width score bin. The two match for a well-calibrated model."""
    score_bin = least(logits.score_band(num_bins), lit(num_bins - 1)).alias("band")
    return (
        get_distinct_predictions(eval_logits)
        .groupBy(*EPOCH_KEYS, score_bin)
        .agg(
            count("*").alias("examples"),
            avg("score").alias("mean_score"),
            expr("avg(int(label_id = predicted_id)) AS accuracy"),
        )
    )


def confident_errors(
    eval_logits: DataFrame,
    run_labels: DataFrame,
    transactions: DataFrame,
    top_n: int = 50,
) -> DataFrame:
    """Return the ``top_n`` errors of each run's last epoch, ranked by predicted minus true class logit.

    Every epoch is limited to ``top_n`` rows first, so selecting the last epoch is cheap. The resulting ids
    then filter the transactions, which are scanned but not shuffled.
    """
    rank_window = Window.partitionBy(*EPOCH_KEYS).orderBy(desc("gap"), "tx_id")
    errors = (
        get_distinct_predictions(eval_logits)
        .withColumn("row_no", row_number().over(rank_window))
        .where(col("row_no") <= top_n)
        .transform(_filter_last_epoch)
        .where("gap > 0")
        .select("run_id", "row_no", "tx_id", "label_id", "predicted_id", "gap")
        .transform(materialise)
    )
    error_transactions = transactions.join(
        broadcast_if_small(errors.select("tx_id")), "tx_id", "left_semi"
    )
    return (
        errors.join(
            error_transactions.selectExpr("tx_id", "description AS text"),
            "tx_id",
            "left",
        )
        .transform(decode_labels, run_labels)
        .transform(decode_labels, run_labels, "predicted_id", "predicted_label")
        .select(
            "run_id",
            "row_no",
            "tx_id",
            "text",
            "label_string",
            "predicted_label",
            "gap",
        )
    )


def f1_confidence_interval(
    eval_logits: DataFrame,
    confidence: float = 0.95,
    num_resamples: int = 4000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute a bootstrap confidence interval for the weighted F1 of each run's last epoch.

    Sampling n rows with replacement is equivalent to a multinomial draw over the confusion matrix cells.
    Spark therefore counts the cells once, and the resampling cost is independent of the row count.
    """

    def bootstrap_interval(cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values(["label_id", "predicted_id"])
        counts = cells["examples"].to_numpy()
        rng = np.random.default_rng(
            [seed % 2**64, int(cells["run_id"].iloc[0]) % 2**64]
        )
        resampled = rng.multinomial(counts.sum(), counts / counts.sum(), num_resamples)
        observed, *bootstrap_scores = _f1_from_counts(
            cells, np.vstack([counts, resampled])
        )
        low, high = np.quantile(
            bootstrap_scores, [(1 - confidence) / 2, (1 + confidence) / 2]
        )
        return (
            cells[list(EPOCH_KEYS)]
            .head(1)
            .assign(examples=counts.sum(), f1=observed, f1_low=low, f1_high=high)
        )

    schema = "run_id bigint, epoch int, examples bigint, f1 double, f1_low double, f1_high double"
    last_epoch_cells = _filter_last_epoch(
        confusion_counts(get_distinct_predictions(eval_logits), EPOCH_KEYS)
    )
    return last_epoch_cells.groupBy("run_id").applyInPandas(bootstrap_interval, schema)


def _f1_from_counts(cells: pd.DataFrame, counts: np.ndarray) -> np.ndarray:
    """Compute weighted F1 for each row of ``counts``, whose columns correspond to the confusion matrix ``cells``."""
    weighted_sum = np.zeros(len(counts))
    for label_id in cells["label_id"].unique():
        is_true, is_predicted = (
            cells[column].to_numpy() == label_id
            for column in ("label_id", "predicted_id")
        )
        support = counts[:, is_true].sum(axis=1)
        num_predicted = counts[:, is_predicted].sum(axis=1)
        true_positives = counts[:, is_true & is_predicted].sum(axis=1)
        weighted_sum += support * (
            2 * true_positives / np.maximum(support + num_predicted, 1)
        )
    return weighted_sum / counts.sum(axis=1)


def _filter_last_epoch(summary: DataFrame) -> DataFrame:
    """Filter to each run's last epoch. Intended for tables with only a few rows per epoch."""
    with_last_epoch = summary.withColumn(
        "last_epoch", F.max("epoch").over(Window.partitionBy("run_id"))
    )
    return with_last_epoch.where("epoch = last_epoch").drop("last_epoch")
