"""Validate and deduplicate review decisions, and apply them to transactions.

A decision is a review event that assigns a category to an unlabelled transaction. Decisions can be duplicated,
arrive out of order or be revised, and are ordered only by ``decision_seq``. A valid decision must use a
training label, and an invalid decision never overrides an earlier valid one.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, max_by, when

from txlens.functions.labels import UNLABELLED, is_labelled, is_unlabelled
from txlens.operators.examples import UnknownLabelError

MAX_INLINE_LABELS = 1000


class AllowedLabels:
    """The set of labels that decisions are validated against."""

    def __init__(self, labels: DataFrame):
        self.labels = labels.select("label_string").distinct()

    @classmethod
    def of(cls, transactions: DataFrame) -> AllowedLabels:
        """Build the allowed labels from the rule-based categories in ``transactions``."""
        return cls(
            transactions.where(is_labelled()).selectExpr(
                "rule_based_label AS label_string"
            )
        )

    def mark(self, decisions: DataFrame) -> DataFrame:
        """Add a ``valid`` flag. Small label sets use ``isin`` for predicate pushdown; larger ones use a join."""
        if len(self._listed) <= MAX_INLINE_LABELS:
            is_valid = isnotnull("label_string") & col("label_string").isin(
                self._listed
            )
            return decisions.withColumn("valid", is_valid)
        joined = decisions.join(
            self.labels.withColumn("valid", lit(True)), "label_string", "left"
        )
        return joined.select(*decisions.columns, isnotnull("valid").alias("valid"))

    def accepted(self, decisions: DataFrame) -> DataFrame:
        """Return all valid decisions, including duplicates and revisions."""
        return self.mark(decisions).where("valid").drop("valid")

    def standing(self, decisions: DataFrame) -> DataFrame:
        """Return the effective (latest valid) decision for each transaction that has one."""
        return latest_per_transaction(self.accepted(decisions))

    def rejected(self, decisions: DataFrame) -> DataFrame:
        """Return the distinct invalid decisions with a rejection ``reason``."""
        label = col("label_string")
        reason = when(label.isNull(), "no_label").when(
            label == UNLABELLED, "not_a_category"
        )
        invalid = self.mark(decisions).where("NOT valid").drop("valid")
        return invalid.distinct().withColumn(
            "reason", reason.otherwise("unknown_label")
        )

    def require_valid(self, decisions: DataFrame) -> None:
        """Raise ``UnknownLabelError`` for the first invalid decision found, if any."""
        invalid = self.mark(decisions).where("NOT valid").first()
        if invalid:
            raise UnknownLabelError(
                f"decision {invalid.decision_seq} on transaction {invalid.tx_id} "
                f"chose {invalid.label_string!r}, which is no training label"
            )

    @cached_property
    def _listed(self) -> list[str]:
        return [label for (label,) in self.labels.take(MAX_INLINE_LABELS + 1)]


def latest_per_transaction(decisions: DataFrame) -> DataFrame:
    """Return the row with the highest ``decision_seq`` per transaction. Hot keys are reduced map-side."""
    value_columns = [name for name in decisions.columns if name != "tx_id"]
    return decisions.groupBy("tx_id").agg(
        *(max_by(name, "decision_seq").alias(name) for name in value_columns)
    )


def get_effective_decisions(transactions: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the latest valid decision per transaction, allowing any category found in ``transactions``."""
    return AllowedLabels.of(transactions).standing(decisions)


def with_decided_label(
    rows: DataFrame, effective_decisions: DataFrame, how: str = "left"
) -> DataFrame:
    """Add the effective decision's label as ``decided_label``."""
    return rows.join(
        effective_decisions.selectExpr("tx_id", "label_string AS decided_label"),
        "tx_id",
        how,
    )


def pending(rows: DataFrame, effective_decisions: DataFrame) -> DataFrame:
    """Return the rows that have no decision yet."""
    return rows.join(effective_decisions, "tx_id", "left_anti")


def apply_decisions(examples: DataFrame, effective_decisions: DataFrame) -> DataFrame:
    """Apply decided labels to unlabelled examples, and add ``decision_seq`` and ``reviewed``.

    Undecided rows keep their label. All other columns, including any suggestion, are unchanged.
    """
    decided_labels = effective_decisions.selectExpr(
        "tx_id", "label_string AS decided_label", "decision_seq"
    )
    updates = {
        "label_string": coalesce("decided_label", "label_string"),
        "reviewed": isnotnull("decision_seq"),
    }
    joined = examples.drop("decision_seq", "reviewed").join(
        decided_labels, "tx_id", "left"
    )
    return joined.withColumns(updates).drop("decided_label")


def relabelled(reviewed: DataFrame) -> DataFrame:
    """Filter the output of ``apply_decisions`` to rows that were labelled in review."""
    return reviewed.where("reviewed").select(
        "tx_id", "label_string", "text", "decision_seq"
    )


def join_decided_labels(
    transactions: DataFrame, effective_decisions: DataFrame
) -> DataFrame:
    """Return all transactions, with ``decided_label`` set on unlabelled rows that have a decision.

    Only unlabelled rows are joined, so the others are never shuffled.
    """
    passthrough = transactions.where(~is_unlabelled().eqNullSafe(True))
    joined = with_decided_label(
        transactions.where(is_unlabelled()), effective_decisions
    )
    return passthrough.unionByName(joined, allowMissingColumns=True)


def merge_labels(transactions: DataFrame, effective_decisions: DataFrame) -> DataFrame:
    """Merge decided labels into ``rule_based_label`` and flag the updated rows as ``reviewed``.

    Flags set by an earlier merge are preserved.
    """
    is_reviewed = isnotnull("decided_label")
    if "reviewed" in transactions.columns:
        is_reviewed |= col("reviewed")
    updates = {
        "rule_based_label": coalesce("decided_label", "rule_based_label"),
        "reviewed": is_reviewed,
    }
    return (
        join_decided_labels(transactions, effective_decisions)
        .withColumns(updates)
        .drop("decided_label")
    )
