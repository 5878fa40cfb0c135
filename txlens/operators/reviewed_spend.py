"""Spend reports that incorporate review decisions and model suggestions.

Only unlabelled rows are joined with decisions or suggestions. Rule-labelled rows are aggregated directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, expr, isnull

from txlens.functions.labels import REPORT_CATEGORIES, is_labelled, is_unlabelled
from txlens.functions.logits import each_probability
from txlens.functions.money import spend_measures, total_amount
from txlens.functions.months import truncate_to_month
from txlens.operators.decisions import (
    join_decided_labels,
    get_effective_decisions,
    with_decided_label,
)
from txlens.operators.examples import decode_labels
from txlens.operators.spend import Categories, name_months
from txlens.operators.suggestions import get_latest_outputs


def reviewed_monthly_spend(
    transactions: DataFrame,
    decisions: DataFrame,
    categories: Categories = REPORT_CATEGORIES,
) -> DataFrame:
    """Build the monthly spend report with review decisions applied, alongside the rule-only totals."""
    is_rule_labelled = isnull("decided_label")
    return name_months(
        join_decided_labels(
            transactions, get_effective_decisions(transactions, decisions)
        )
        .withColumn("category", coalesce("decided_label", "rule_based_label"))
        .where(col("category").isin(*categories))
        .groupBy(truncate_to_month(), "category")
        .agg(
            *spend_measures(),
            total_amount(is_rule_labelled).alias("amount_before"),
            count_if(is_rule_labelled).alias("transactions_before"),
        )
    )


def label_coverage(transactions: DataFrame, decisions: DataFrame) -> DataFrame:
    """Compute monthly label coverage: transaction counts by label source, plus the pending count and amount."""
    is_pending = is_unlabelled() & isnull("decided_label")
    return name_months(
        join_decided_labels(
            transactions, get_effective_decisions(transactions, decisions)
        )
        .groupBy(truncate_to_month())
        .agg(
            count("*").alias("transactions"),
            count_if(is_labelled()).alias("by_rule"),
            count("decided_label").alias("by_review"),
            count_if(is_pending).alias("pending"),
            count_if(isnull("rule_based_label")).alias("no_label"),
            total_amount(is_pending).alias("pending_amount"),
        )
        .withColumn("coverage", expr("(by_rule + by_review) / transactions"))
    )


def spend_by_label_source(
    transactions: DataFrame, decisions: DataFrame, suggestions: DataFrame
) -> DataFrame:
    """Aggregate spend in all categories by ``label_source``, with precedence 'rule', 'review', 'model', 'none'."""
    df = transactions.select("tx_id", "rule_based_label", truncate_to_month(), "amount")
    rule_labelled = df.where(is_labelled()).selectExpr(
        "month", "amount", "rule_based_label AS category", "'rule' AS label_source"
    )
    not_rule_labelled = (
        with_decided_label(
            df.where(is_unlabelled()), get_effective_decisions(transactions, decisions)
        )
        .join(suggestions, "tx_id", "left")
        .selectExpr(
            "month",
            "amount",
            "coalesce(decided_label, suggested_label, rule_based_label) AS category",
            """CASE WHEN decided_label IS NOT NULL THEN 'review'
                    WHEN suggested_label IS NOT NULL THEN 'model'
                    ELSE 'none' END AS label_source""",
        )
    )
    grouped = rule_labelled.unionByName(not_rule_labelled).groupBy(
        "month", "category", "label_source"
    )
    return name_months(grouped.agg(*spend_measures()))


def expected_unlabelled_spend(
    transactions: DataFrame, scoring_logits: DataFrame, run_labels: DataFrame
) -> DataFrame:
    """Allocate monthly unlabelled spend across categories using the latest model's probabilities.

    Spend allocated to a label id with no label name is dropped, not redistributed.
    """
    return name_months(
        transactions.where(is_unlabelled())
        .select(
            "tx_id", truncate_to_month(), expr("coalesce(double(amount), 0D) AS amount")
        )
        .join(get_latest_outputs(scoring_logits), "tx_id")
        .transform(each_probability, "month", "run_id", "amount")
        .groupBy("month", "run_id", "label_id")
        .agg(
            expr("sum(probability) AS share"),
            expr("sum(probability * amount) AS amount"),
        )
        .transform(decode_labels, run_labels, name="category")
        .where("category IS NOT NULL")
        .groupBy("month", "category")
        .agg(
            expr("sum(share) AS expected_transactions"),
            expr("sum(amount) AS expected_amount"),
        )
    )
