"""Audit review decisions and reconstruct each transaction's label history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lag, lead, lit, row_number

from txlens.functions.labels import UNLABELLED, is_unlabelled
from txlens.operators.decisions import AllowedLabels
from txlens.operators.ordering import sort_into_slices
from txlens.operators.partitioning import SkewJoinSalter


def audit_decisions(transactions: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return each distinct decision with its occurrence count (``copies``) and outcome (``status``)."""
    flagged = AllowedLabels.of(transactions).mark(decisions)
    decision_counts = flagged.groupBy(
        "tx_id", "decision_seq", "label_string", "valid"
    ).count()
    tx_state = (
        flagged.where("valid")
        .groupBy("tx_id")
        .agg(F.max("decision_seq").alias("standing_seq"))
        .join(
            transactions.select(
                "tx_id", is_unlabelled().eqNullSafe(True).alias("unlabelled")
            ),
            "tx_id",
        )
    )
    status_expr = """
        CASE WHEN NOT valid THEN 'bad_label'
             WHEN unlabelled IS NULL THEN 'unknown_transaction'
             WHEN NOT unlabelled THEN 'not_unlabelled'
             WHEN decision_seq < standing_seq THEN 'superseded'
             ELSE 'applied' END AS status"""
    salter = SkewJoinSalter(decisions, "tx_id")
    df = salter.scatter(decision_counts, ["decision_seq"]).join(
        salter.replicate(tx_state), ["tx_id", "salt"], "left"
    )
    return df.selectExpr(
        "tx_id", "decision_seq", "label_string", "count AS copies", status_expr
    )


def label_history(transactions: DataFrame, decisions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 label history of reviewed transactions, with versions valid from ``from_seq`` to ``to_seq``.

    A version is a run of consecutive decisions with the same label. A transaction may have too many decisions
    for one task, so runs are detected within slices of the sorted decisions and merged across slice boundaries.
    """
    accepted = (
        AllowedLabels.of(transactions)
        .accepted(decisions)
        .select("tx_id", "decision_seq", "label_string")
    )
    runs = _runs_within_slices(
        sort_into_slices(accepted.distinct(), ["tx_id", "decision_seq"])
    )
    boundaries = _slice_boundaries(runs).join(
        transactions.where(is_unlabelled()), "tx_id", "left_semi"
    )
    return (
        runs.join(boundaries, ["tx_id", "slice"])
        .where("run_no > continued")
        .select(
            "tx_id",
            expr("int(versions_before + run_no - continued) AS version_no"),
            "label_string",
            coalesce("previous_label", "label_before", lit(UNLABELLED)).alias(
                "previous_label"
            ),
            "from_seq",
            coalesce("to_seq", "next_version_seq").alias("to_seq"),
        )
    )


def labels_as_of(history: DataFrame, decision_seq: int) -> DataFrame:
    """Return a point-in-time snapshot of ``label_history`` immediately after the given decision."""
    validity_filter = f"from_seq <= {decision_seq:d} AND (to_seq IS NULL OR to_seq > {decision_seq:d})"
    return history.where(validity_filter).select("tx_id", "label_string")


def _runs_within_slices(decisions: DataFrame) -> DataFrame:
    slice_window = Window.partitionBy("tx_id", "slice").orderBy("decision_seq")
    return (
        decisions.withColumn("previous_label", lag("label_string").over(slice_window))
        .where("previous_label IS DISTINCT FROM label_string")
        .select(
            "tx_id",
            "slice",
            "label_string",
            "previous_label",
            row_number().over(slice_window).alias("run_no"),
            col("decision_seq").alias("from_seq"),
            lead("decision_seq").over(slice_window).alias("to_seq"),
        )
    )


def _slice_boundaries(runs: DataFrame) -> DataFrame:
    """Compute the metadata needed to merge a transaction's runs across slices.

    ``continued`` is 1 if the slice's first run continues the last run of the previous slice.
    """
    tx_window = Window.partitionBy("tx_id").orderBy("slice")
    following_window = (
        Window.partitionBy("tx_id")
        .orderBy(desc("slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    num_new_versions = expr("runs - continued")
    return (
        runs.groupBy("tx_id", "slice")
        .agg(
            expr("count(*) AS runs"),
            expr("min_by(label_string, run_no) AS first_label"),
            expr("max_by(label_string, run_no) AS last_label"),
            expr("min(from_seq) AS first_run_seq"),
            expr("min(to_seq) AS second_run_seq"),
        )
        .withColumn("label_before", lag("last_label").over(tx_window))
        .withColumn("continued", expr("int(label_before <=> first_label)"))
        .select(
            "tx_id",
            "slice",
            "label_before",
            "continued",
            (F.sum(num_new_versions).over(tx_window) - num_new_versions).alias(
                "versions_before"
            ),
            F.min(expr("if(continued = 1, second_run_seq, first_run_seq)"))
            .over(following_window)
            .alias("next_version_seq"),
        )
    )
