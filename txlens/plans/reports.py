"""Spend report jobs: on-demand reports, per-account exports and incremental updates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from txlens.functions.labels import REPORT_CATEGORIES
from txlens.functions.money import spend_measures, total_amount
from txlens.operators import spend
from txlens.operators.partitioning import count_scan_partitions
from txlens.operators.spend import Categories
from txlens.session import shuffle_partitions
from txlens.sources.exported import Export
from txlens.sources.stored import VersionedTable
from txlens.sources.tables import TRANSACTIONS, Source

REPORT_COLUMNS = ("tx_date", "amount", "rule_based_label")


def spend_report(
    spark: SparkSession, source: Source, categories: Categories = REPORT_CATEGORIES
) -> DataFrame:
    """Return the signed total and transaction count per month and category, newest month first."""
    return spend.monthly_spend(
        TRANSACTIONS.read(spark, source, REPORT_COLUMNS), categories
    )


def export_spend_chart(
    spark: SparkSession,
    source: Source,
    path: str,
    categories: Categories = REPORT_CATEGORIES,
) -> DataFrame:
    """Export the spend chart as plain Parquet: one row per category, with its monthly ``points``, newest first.

    Categories and months with no transactions are omitted. A rerun overwrites the export.
    """
    series = spend.category_series(
        TRANSACTIONS.read(spark, source, REPORT_COLUMNS), categories
    )
    return Export(spark, path).replace(series, notes={"categories": sorted(categories)})


def store_account_reports(
    spark: SparkSession,
    source: Source,
    path: str,
    categories: Categories = REPORT_CATEGORIES,
) -> DataFrame:
    """Export every account's spend report as plain Parquet, overwriting the previous export.

    Accounts are hash-partitioned into buckets and sorted within each. This lets ``read_account_report``
    read a single file and avoids a partition directory for each of millions of accounts.
    """
    transactions = TRANSACTIONS.read(spark, source, (*REPORT_COLUMNS, "account_id"))
    num_buckets = min(shuffle_partitions(spark), count_scan_partitions(transactions))
    reports = (
        spend.account_monthly_spend(transactions, categories, num_buckets)
        .withColumn("bucket", _account_bucket(col("account_id"), num_buckets))
        .sortWithinPartitions("bucket", "account_id", "row_no")
    )
    return (
        Export(spark, path)
        .replace(reports, ["bucket"], {"buckets": num_buckets})
        .drop("bucket")
    )


def read_account_report(
    spark: SparkSession, path: str, account_id: int | None
) -> DataFrame:
    """Read one account's exported report. Pass None for transactions with a null ``account_id``."""
    table = Export(spark, path)
    account = lit(account_id).cast("bigint")
    reports = table.read()
    in_bucket = col("bucket") == _account_bucket(account, table.notes()["buckets"])
    return (
        reports.where(in_bucket & col("account_id").eqNullSafe(account))
        .drop("bucket")
        .orderBy("row_no")
    )


def apply_spend_increment(
    spark: SparkSession,
    source: Source,
    path: str,
    name: str,
    categories: Categories = REPORT_CATEGORIES,
) -> DataFrame:
    """Merge a batch of new transactions into the stored spend report and return the updated report.

    Earlier transactions are not reread, and late-arriving rows count towards their transaction month. The batch
    ``name`` is committed atomically with the totals, so reruns and retries after a failure are idempotent.
    """
    table = VersionedTable(spark, path)
    metadata = table.notes() or {"categories": sorted(categories), "increments": []}
    if metadata["categories"] != sorted(categories):
        raise ValueError(
            f"the stored report covers other categories: {metadata['categories']}"
        )
    if name in metadata["increments"]:
        return table.read()

    increment = spend.select_report_rows(
        TRANSACTIONS.read(spark, source, (*REPORT_COLUMNS, "loaded_at")), categories
    )
    totals = spend.name_months(
        increment.groupBy("month", "category").agg(
            *spend_measures(), F.max("loaded_at").alias("last_loaded_at")
        )
    )
    if metadata["increments"]:
        totals = (
            totals.unionByName(table.read())
            .groupBy("timebucket", "category")
            .agg(
                total_amount().alias("amount"),
                F.sum("transactions").alias("transactions"),
                F.max("last_loaded_at").alias("last_loaded_at"),
            )
        )
    return table.replace(
        totals, notes={**metadata, "increments": [*metadata["increments"], name]}
    )


def _account_bucket(account_id: Column, num_buckets: int) -> Column:
    """Return the account's bucket. It matches Spark's hash partitioning, so the report needs no extra shuffle."""
    return pmod(F.hash(account_id), num_buckets)
