"""Derive category suggestions from stored scoring logits and measure their reliability.

Logit arrays are reduced to a class index or score before any shuffle, and label names are joined afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    inline,
    lit,
    max_by,
    try_divide,
    when,
)

from txlens.functions import logits
from txlens.functions.labels import is_unlabelled
from txlens.operators.decisions import get_effective_decisions, with_decided_label
from txlens.operators.examples import decode_labels

THRESHOLDS_PCT = (0, 50, 60, 70, 80, 90, 95, 99)


def decode_top_class(scoring_logits: DataFrame, run_labels: DataFrame) -> DataFrame:
    """Return the top class id, label and probability per transaction and run, or nulls for invalid logits."""
    top_classes = scoring_logits.withColumn(
        "logits", when(logits.is_valid_logits(), col("logits"))
    ).select(
        "tx_id",
        "run_id",
        logits.argmax().alias("label_id"),
        logits.max_probability().alias("score"),
    )
    decoded = decode_labels(top_classes.dropDuplicates(["tx_id", "run_id"]), run_labels)
    return decoded.select("tx_id", "run_id", "label_id", "label_string", "score")


def get_latest_outputs(scoring_logits: DataFrame) -> DataFrame:
    """Return each transaction's latest valid ``logits`` with their ``label_id``, ``score`` and ``margin``.

    Column pruning means Spark computes and shuffles only the columns the caller selects.
    """
    derived_cols = {
        "label_id": logits.argmax(),
        "score": logits.max_probability(),
        "margin": logits.top_two_margin(),
    }
    return (
        scoring_logits.where(logits.is_valid_logits())
        .withColumns(derived_cols)
        .groupBy("tx_id")
        .agg(
            F.max("run_id").alias("run_id"),
            *(max_by(name, "run_id").alias(name) for name in ("logits", *derived_cols)),
        )
    )


def get_latest_suggestions(
    scoring_logits: DataFrame, run_labels: DataFrame
) -> DataFrame:
    """Return ``(tx_id, suggested_label, score, margin)`` for transactions whose latest top class maps to a label."""
    decoded = decode_labels(
        get_latest_outputs(scoring_logits), run_labels, name="suggested_label"
    )
    return decoded.where("suggested_label IS NOT NULL").select(
        "tx_id", "suggested_label", "score", "margin"
    )


def suggestion_changes(scoring_logits: DataFrame, run_labels: DataFrame) -> DataFrame:
    """Count transactions per label transition between the last two scoring runs."""
    latest_runs = (
        scoring_logits.select("run_id").distinct().orderBy(desc("run_id")).take(2)
    )
    new_run_id, old_run_id = (
        [row.run_id for row in latest_runs] if len(latest_runs) == 2 else (None, None)
    )
    is_old_run = col("run_id") == lit(old_run_id)
    is_new_run = col("run_id") == lit(new_run_id)
    tx_count = col("transactions")
    return (
        scoring_logits.where((is_old_run | is_new_run) & logits.is_valid_logits())
        .groupBy("tx_id")
        .agg(
            F.max(when(is_old_run, logits.argmax())).alias("old_id"),
            F.max(when(is_new_run, logits.argmax())).alias("new_id"),
        )
        .where("old_id IS NOT NULL AND new_id IS NOT NULL")
        .transform(
            decode_labels,
            run_labels.where(is_old_run).drop("run_id"),
            "old_id",
            "old_label",
        )
        .transform(
            decode_labels,
            run_labels.where(is_new_run).drop("run_id"),
            "new_id",
            "new_label",
        )
        .groupBy("old_label", "new_label")
        .agg(count("*").alias("transactions"))
        .withColumn(
            "old_share",
            tx_count / F.sum(tx_count).over(Window.partitionBy("old_label")),
        )
    )


def suggestion_agreement(
    transactions: DataFrame,
    decisions: DataFrame,
    scoring_logits: DataFrame,
    run_labels: DataFrame,
) -> DataFrame:
    """Compute the agreement rate between suggestions and review decisions per run and decided label."""
    unlabelled = transactions.where(is_unlabelled()).select("tx_id")
    reviewed = with_decided_label(
        unlabelled, get_effective_decisions(transactions, decisions), "inner"
    )
    return (
        scoring_logits.where(logits.is_valid_logits())
        .select("tx_id", "run_id", logits.argmax().alias("label_id"))
        .distinct()
        .join(reviewed, "tx_id")
        .transform(decode_labels, run_labels, name="suggested_label")
        .groupBy("run_id", col("decided_label").alias("label_string"))
        .agg(
            expr("count(*) AS reviewed"),
            expr("count_if(suggested_label = decided_label) AS agreed"),
        )
        .withColumn("agreement", expr("agreed / reviewed"))
    )


def auto_accept_thresholds(
    transactions: DataFrame,
    decisions: DataFrame,
    suggestions: DataFrame,
    thresholds_pct: Sequence[int] = THRESHOLDS_PCT,
) -> DataFrame:
    """Report how many ``pending`` rows each score threshold would auto-accept, and the reviewer agreement rate."""
    unlabelled = transactions.where(is_unlabelled()).select("tx_id")
    counts_by_percent = (
        with_decided_label(
            unlabelled.join(suggestions, "tx_id"),
            get_effective_decisions(transactions, decisions),
        )
        .groupBy(logits.score_band(100).alias("percent"))
        .agg(
            expr("count_if(decided_label IS NULL) AS pending"),
            expr("count(decided_label) AS reviewed"),
            expr("count_if(decided_label = suggested_label) AS agreed"),
        )
    )

    def build_threshold_expr(threshold: int) -> str:
        totals = ", ".join(
            f"coalesce(sum({name}) FILTER (WHERE percent >= {threshold:d}), 0) AS {name}"
            for name in ("pending", "reviewed", "agreed")
        )
        return f"struct({threshold:d} AS threshold_pct, {totals})"

    # A global aggregate always returns one row, so thresholds with no matching rows are still included.
    stats = counts_by_percent.selectExpr(
        f"array({', '.join(map(build_threshold_expr, thresholds_pct))}) AS levels"
    )
    return stats.select(inline("levels")).withColumn(
        "agreement", try_divide("agreed", "reviewed")
    )
