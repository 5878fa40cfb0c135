"""Validate the transactions table before downstream jobs use it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from txlens.operators.quality import count_identified_rows, find_quality_issues
from txlens.sources.stored import VersionedTable
from txlens.sources.tables import TRANSACTIONS, Source

CHECKED_COLUMNS = ("tx_id", "tx_date", "description", "amount", "rule_based_label")


def check_transactions(spark: SparkSession, source: Source, folder: str) -> DataFrame:
    """Store the rows with a problem as ``folder/flagged``, and their numbers as ``folder/problem_counts``.

    A wrong column, or a ``tx_id`` that is null or repeated, fails the job: nothing else can work then.
    """
    transactions = TRANSACTIONS.read(spark, source, CHECKED_COLUMNS)
    count_identified_rows(transactions)
    flagged = VersionedTable(spark, f"{folder}/flagged").replace(
        find_quality_issues(transactions)
    )
    issue_counts = flagged.groupBy("problem").agg(count("*").alias("transactions"))
    VersionedTable(spark, f"{folder}/problem_counts").replace(issue_counts)
    return flagged
