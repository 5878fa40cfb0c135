"""The monthly spend report and related aggregations.

Each report aggregates first, so map-side partial aggregation absorbs skew in month, category or account.
Window functions run afterwards, on at most one row per month and category.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    collect_list,
    count_if,
    date_add,
    desc,
    desc_nulls_last,
    expr,
    lit,
    row_number,
    sort_array,
    struct,
    to_date,
    year,
)

from txlens.functions.labels import REPORT_CATEGORIES
from txlens.functions.money import TOTAL_TYPE, spend_measures, total_amount
from txlens.functions.months import truncate_to_month, format_month

Categories = Sequence[str]


def select_report_rows(
    transactions: DataFrame, categories: Categories = REPORT_CATEGORIES
) -> DataFrame:
    """Filter transactions to the given categories and add ``month`` and ``category`` columns."""
    label = col("rule_based_label")
    return transactions.where(label.isin(*categories)).withColumns(
        {"month": truncate_to_month(), "category": label}
    )


def name_months(groups: DataFrame) -> DataFrame:
    """Replace the ``month`` column with a formatted ``timebucket`` string."""
    return groups.select(
        *(format_month() if name == "month" else name for name in groups.columns)
    )


def monthly_totals(
    transactions: DataFrame, categories: Categories = REPORT_CATEGORIES
) -> DataFrame:
    """Aggregate the signed ``amount`` and the number of ``transactions`` by ``month`` and ``category``."""
    return (
        select_report_rows(transactions, categories)
        .groupBy("month", "category")
        .agg(*spend_measures())
    )


def monthly_spend(
    transactions: DataFrame, categories: Categories = REPORT_CATEGORIES
) -> DataFrame:
    """Build the spend report with row numbers, sorted by month descending with null dates last."""
    report = name_months(monthly_totals(transactions, categories))
    return report.withColumn("row_no", _report_row_no()).orderBy("row_no")


def account_monthly_spend(
    transactions: DataFrame,
    categories: Categories = REPORT_CATEGORIES,
    num_partitions: int | None = None,
) -> DataFrame:
    """Build a spend report per account, optionally hash-partitioned by account. Null accounts share one report."""
    grouped = select_report_rows(transactions, categories).groupBy(
        "account_id", "month", "category"
    )
    totals = name_months(grouped.agg(*spend_measures()))
    if num_partitions:
        totals = totals.repartition(num_partitions, "account_id")
    return totals.withColumn("row_no", _report_row_no("account_id"))


def category_series(
    transactions: DataFrame, categories: Categories = REPORT_CATEGORIES
) -> DataFrame:
    """Build a chart series per category: ``points`` of (timebucket, amount), newest first."""
    points = sort_array(collect_list(struct(format_month(), "amount")), asc=False)
    return (
        monthly_totals(transactions, categories)
        .groupBy("category")
        .agg(points.alias("points"))
    )


def spend_trend(
    transactions: DataFrame, categories: Categories = REPORT_CATEGORIES
) -> DataFrame:
    """Return monthly spend with previous-month, previous-year and year-to-date amounts, excluding null dates.

    The windows use range frames over calendar months, so a missing month yields null rather than an older value.
    """
    month_index = expr("year(month) * 12 + month(month)")
    category_window = Window.partitionBy("category").orderBy(month_index)
    ytd_window = Window.partitionBy("category", year("month")).orderBy(month_index)
    return monthly_totals(transactions.where("tx_date IS NOT NULL"), categories).select(
        format_month(),
        "category",
        "amount",
        F.max("amount")
        .over(category_window.rangeBetween(-1, -1))
        .alias("previous_month_amount"),
        F.max("amount")
        .over(category_window.rangeBetween(-12, -12))
        .alias("previous_year_amount"),
        F.sum("amount").over(ytd_window).cast(TOTAL_TYPE).alias("year_to_date_amount"),
    )


def top_descriptions(
    transactions: DataFrame, categories: Categories = REPORT_CATEGORIES, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` descriptions by absolute total amount for each month and category.

    Spark applies the limit before and after the shuffle, so no task ranks all of a month's descriptions.
    """
    rank_window = Window.partitionBy("month", "category").orderBy(
        F.abs("amount").desc_nulls_last(), "text"
    )
    return (
        select_report_rows(transactions.where("description IS NOT NULL"), categories)
        .groupBy("month", "category", col("description").alias("text"))
        .agg(*spend_measures())
        .withColumn("row_no", row_number().over(rank_window))
        .where(col("row_no") <= top_n)
        .select(format_month(), "category", "row_no", "text", "amount", "transactions")
    )


def late_spend_restatement(
    transactions: DataFrame,
    categories: Categories = REPORT_CATEGORIES,
    closing_days: int = 7,
) -> DataFrame:
    """Split each month's spend into the amount known at close and the late-arriving amount.

    A month closes ``closing_days`` after it ends. Rows with a null ``loaded_at`` are treated as on time.
    """
    close_date = date_add(add_months("month", 1), closing_days)
    is_late = col("late")
    return name_months(
        select_report_rows(transactions.where("tx_date IS NOT NULL"), categories)
        .withColumn("late", coalesce(to_date("loaded_at") >= close_date, lit(False)))
        .groupBy("month", "category")
        .agg(
            *spend_measures(),
            total_amount(~is_late).alias("amount_at_close"),
            total_amount(is_late).alias("late_amount"),
            count_if(is_late).alias("late_transactions"),
        )
    )


def _report_row_no(*partition_cols: str) -> Column:
    window = Window.partitionBy(*partition_cols).orderBy(
        desc_nulls_last("timebucket"), desc("category")
    )
    return row_number().over(window).cast("bigint")
