"""Review queues, backlog reports and label suggestions for unlabelled transactions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, expr, isnotnull, row_number

from txlens.functions.labels import is_labelled, is_unlabelled
from txlens.functions.money import spend_measures
from txlens.functions.text import is_blank, text_key
from txlens.functions.wordpiece import WordPiece
from txlens.operators.decisions import (
    AllowedLabels,
    pending,
    get_effective_decisions,
    with_decided_label,
)
from txlens.operators.examples import unlabelled_examples
from txlens.operators.lookups import filter_by_batch_ids
from txlens.operators.ordering import number_rows
from txlens.operators.partitioning import SkewJoinSalter, broadcast_if_small

RANGE_GROWTH_FACTOR = 32


def review_queue(
    undecided: DataFrame, wordpiece: WordPiece | None = None, also: Sequence[str] = ()
) -> DataFrame:
    """Assign a ``queue_no`` to undecided ``(tx_id, text, suggested_label)`` rows in ``tx_id`` order.

    If ``wordpiece`` is given, add each text's subword tokens as ``pieces``. ``also`` lists extra columns to keep.
    """
    queue = number_rows(
        undecided.select("tx_id", "text", "suggested_label", *also),
        ["tx_id"],
        "queue_no",
    )
    return queue.withColumn("pieces", wordpiece.pieces()) if wordpiece else queue


def next_to_review(
    queue: DataFrame, accepted: DataFrame, count: int = 1, after: int = 0
) -> DataFrame:
    """Return the first ``count`` rows past queue position ``after`` that have no ``accepted`` decision.

    Only a ``queue_no`` range and its decisions are read. The range expands until it contains enough pending
    rows or the queue is exhausted.
    """
    decided_ids = accepted.select("tx_id").distinct()
    range_size = count
    while True:
        range_size *= RANGE_GROWTH_FACTOR
        candidates = queue.where(col("queue_no").between(after + 1, after + range_size))
        next_rows = (
            pending(candidates, filter_by_batch_ids(decided_ids, candidates))
            .orderBy("queue_no")
            .limit(count)
        )
        collected = next_rows.toArrow()
        if collected.num_rows == count or candidates.count() < range_size:
            return queue.sparkSession.createDataFrame(collected, next_rows.schema)


def build_uncertainty_queue(
    transactions: DataFrame,
    decisions: DataFrame,
    suggestions: DataFrame,
    per_label: int = 25,
) -> DataFrame:
    """Return the pending rows with the smallest margin between their top two classes, per suggested label."""
    rank_window = Window.partitionBy("suggested_label").orderBy("margin", "tx_id")
    return (
        pending(
            unlabelled_examples(transactions),
            get_effective_decisions(transactions, decisions),
        )
        .join(suggestions.where("margin IS NOT NULL"), "tx_id")
        .select(
            "suggested_label",
            row_number().over(rank_window).alias("queue_no"),
            "tx_id",
            "text",
            "margin",
        )
        .where(col("queue_no") <= per_label)
    )


def backlog_by_description(transactions: DataFrame, decisions: DataFrame) -> DataFrame:
    """Group pending rows by normalised description, ranked largest first, with a cumulative share.

    Groups of equal size are adjacent, so the running total is derived from the row number and a lookup table
    of distinct group sizes. That table has fewer than sqrt(2n) rows for n pending rows.
    """
    groups = (
        pending(
            transactions.where(is_unlabelled()),
            get_effective_decisions(transactions, decisions),
        )
        .groupBy(text_key("description").alias("text_key"))
        .agg(*spend_measures(), F.min("tx_id").alias("first_tx_id"))
        .transform(number_rows, [desc("transactions"), asc("first_tx_id")])
    )
    group_sizes = (
        groups.groupBy("transactions")
        .agg(expr("min(row_no) AS first_row_no"), expr("sum(transactions) AS covered"))
        .selectExpr(
            "transactions",
            "first_row_no",
            "sum(covered) OVER (ORDER BY transactions DESC) - covered AS covered_before",
            "sum(covered) OVER () AS all_pending",
        )
    )
    return groups.join(broadcast_if_small(group_sizes), "transactions").selectExpr(
        "text_key",
        "transactions",
        "amount",
        "first_tx_id",
        "row_no",
        "(covered_before + transactions * (row_no - first_row_no + 1)) / all_pending AS running_share",
    )


def backlog_by_day(transactions: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return daily counts of unlabelled rows that ``arrived``, were ``cleared`` and remain in the ``backlog``.

    A row is cleared by its first valid decision. If ``decided_at`` precedes arrival, for example because of
    clock skew, the arrival date is used instead.
    """
    first_decisions = (
        AllowedLabels.of(transactions)
        .accepted(decisions)
        .groupBy("tx_id")
        .agg(expr("date(min(decided_at)) AS decided_on"), expr("true AS decided"))
    )
    events_expr = """inline(array(
        struct(arrived_on AS backlog_date, true AS arrival),
        struct(if(decided, greatest(arrived_on, decided_on), NULL) AS backlog_date, false AS arrival)))"""
    return (
        transactions.where(is_unlabelled() & isnotnull("loaded_at"))
        .selectExpr("tx_id", "date(loaded_at) AS arrived_on")
        .join(first_decisions, "tx_id", "left")
        .selectExpr(events_expr)
        .where("backlog_date IS NOT NULL")
        .groupBy("backlog_date")
        .agg(
            expr("count_if(arrival) AS arrived"),
            expr("count_if(NOT arrival) AS cleared"),
        )
        .withColumn(
            "backlog", expr("sum(arrived - cleared) OVER (ORDER BY backlog_date)")
        )
    )


def suggest_from_same_description(
    transactions: DataFrame, decisions: DataFrame
) -> DataFrame:
    """Suggest the most frequent rule-based or reviewed label for each pending row's exact description.

    Votes are aggregated per description before the join, and hot descriptions are salted to reduce skew.
    """
    with_description = transactions.where(~is_blank("description"))
    unlabelled = with_description.where(is_unlabelled()).select("tx_id", "description")
    with_decisions = with_decided_label(
        unlabelled, get_effective_decisions(transactions, decisions)
    )
    rule_labels = with_description.where(is_labelled()).selectExpr(
        "description", "rule_based_label AS label"
    )
    review_labels = with_decisions.where("decided_label IS NOT NULL").selectExpr(
        "description", "decided_label AS label"
    )

    salter = SkewJoinSalter(unlabelled, "description")
    vote_counts = (
        salter.replicate(
            rule_labels.unionByName(review_labels)
            .groupBy("description", "label")
            .count()
        )
        .groupBy("description", "salt")
        .agg(
            expr("min_by(label, struct(-count, label)) AS suggested_label"),
            expr("max(count) AS votes"),
            expr("sum(count) AS all_votes"),
        )
    )
    undecided = salter.scatter(with_decisions.where("decided_label IS NULL"), ["tx_id"])
    matched = undecided.join(vote_counts, ["description", "salt"])
    return matched.select("tx_id", "suggested_label", "votes", "all_votes")
