"""Data quality checks for the transactions table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, isnull, when

from txlens.functions.labels import REPORT_CATEGORIES, UNLABELLED
from txlens.functions.text import is_blank


class IdentityError(ValueError):
    """Raised when ``tx_id`` is null or not unique, or when rows were unexpectedly lost or added."""


def count_identified_rows(df: DataFrame) -> int:
    """Return the row count, raising ``IdentityError`` if any ``tx_id`` is null or duplicated."""
    summary = (
        df.groupBy("tx_id")
        .count()
        .selectExpr(
            "coalesce(sum(count), 0) AS total",
            "sum(count) FILTER (WHERE tx_id IS NULL) AS without_id",
            "min(tx_id) FILTER (WHERE count > 1) AS repeated_id",
        )
        .first()
    )
    if summary.without_id:
        raise IdentityError(f"tx_id is null in {summary.without_id} rows")
    if summary.repeated_id is not None:
        raise IdentityError(f"tx_id '{summary.repeated_id}' comes more than once")
    return summary.total


def find_quality_issues(
    transactions: DataFrame, categories: Sequence[str] = REPORT_CATEGORIES
) -> DataFrame:
    """Return one ``(tx_id, problem)`` row per issue that would make a job silently drop or misinterpret a row."""
    label = col("rule_based_label")
    expected_labels = [UNLABELLED, *categories]
    # Java's (?i) only ignores case for ASCII letters, so accents and other scripts still make a label distinct.
    near_miss_pattern = (
        r"(?i)\A *(?:" + "|".join(rf"\Q{name}\E" for name in expected_labels) + r") *\z"
    )
    checks = {
        "no_date": isnull("tx_date"),
        "no_amount": isnull("amount"),
        "no_label": isnull(label),
        "no_text": isnull("description") | is_blank("description"),
        "blank_label": is_blank("rule_based_label"),
        "near_miss_label": ~label.isin(expected_labels)
        & label.rlike(near_miss_pattern),
    }
    issues = array(*(when(condition, name) for name, condition in checks.items()))
    return transactions.select("tx_id", explode(issues).alias("problem")).where(
        "problem IS NOT NULL"
    )
