"""Spend reports."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from txlens.operators import estimates, reviewed_spend, spend
from txlens.operators.suggestions import get_latest_suggestions
from txlens.plans import reports
from txlens.queries.views import (
    REPORT_ROWS_CTE,
    REVIEWED_CTE,
    SCORED_CTE,
    SPEND_AGGREGATES,
)
from txlens.sources.scratch import new_work_folder
from txlens.sources.tables import DECISIONS, RUN_LABELS, SCORING_LOGITS, TRANSACTIONS

CHART_CATEGORIES = ("Groceries", "Health/Pharmacy", "Income", "Other", "Travel")


def monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the signed total and transaction count per month for five everyday spending categories."""
    return reports.spend_report(spark, TRANSACTIONS.path_in(data_dir))


MONTHLY_SPEND_SQL = f"""
WITH {REPORT_ROWS_CTE}
SELECT timebucket, category, {SPEND_AGGREGATES},
       row_number() OVER (ORDER BY timebucket DESC NULLS LAST, category DESC) AS row_no
FROM report_rows GROUP BY timebucket, category
"""


def category_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one spend chart series per category, with months and totals as comma-separated strings."""
    return spend.category_series(TRANSACTIONS.load(spark, data_dir)).selectExpr(
        "category",
        "bigint(size(points)) AS points",
        "array_join(points.timebucket, ',', 'null') AS timebuckets",
        "array_join(CAST(points.amount AS array<string>), ',', 'null') AS amounts",
    )


CATEGORY_SERIES_SQL = f"""
WITH {REPORT_ROWS_CTE}, totals AS (SELECT timebucket, category, {SPEND_AGGREGATES} FROM report_rows GROUP BY ALL)
SELECT category, count(*) AS points,
       string_agg(coalesce(timebucket, 'null'), ',' ORDER BY timebucket DESC NULLS LAST) AS timebuckets,
       string_agg(coalesce(amount::VARCHAR, 'null'), ',' ORDER BY timebucket DESC NULLS LAST) AS amounts
FROM totals GROUP BY category
"""


def export_spend_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a five-category spend chart from a temporary view in the catalog and read back its data points."""
    view_name = f"{TRANSACTIONS.name}_{uuid4().hex}"
    spark.read.parquet(TRANSACTIONS.path_in(data_dir)).createTempView(view_name)
    try:
        series = reports.export_spend_chart(
            spark, view_name, new_work_folder(spark, "chart"), CHART_CATEGORIES
        )
    finally:
        spark.catalog.dropTempView(view_name)
    points = series.selectExpr("category", "posexplode(points) AS (place, point)")
    return points.selectExpr("category", "place + 1 AS point_no", "point.*")


EXPORT_SPEND_CHART_SQL = f"""
WITH totals AS (
    SELECT rule_based_label AS category, strftime(tx_date, '%Y-%m') AS timebucket, {SPEND_AGGREGATES}
    FROM bank_transactions WHERE rule_based_label IN {CHART_CATEGORIES} GROUP BY ALL)
SELECT category, (row_number() OVER (PARTITION BY category ORDER BY timebucket DESC NULLS LAST))::INTEGER AS point_no,
       timebucket, amount
FROM totals
"""


def account_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return per-account spend reports, stored so that a dashboard can read a single account's rows."""
    output_path = new_work_folder(spark, "account-reports")
    return reports.store_account_reports(
        spark, TRANSACTIONS.path_in(data_dir), output_path
    )


ACCOUNT_MONTHLY_SPEND_SQL = f"""
WITH {REPORT_ROWS_CTE}
SELECT account_id, timebucket, category, {SPEND_AGGREGATES},
       row_number() OVER (PARTITION BY account_id ORDER BY timebucket DESC NULLS LAST, category DESC) AS row_no
FROM report_rows GROUP BY account_id, timebucket, category
"""


def spend_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly spend with previous-month, previous-year and year-to-date amounts."""
    return spend.spend_trend(TRANSACTIONS.load(spark, data_dir))


SPEND_TREND_SQL = f"""
WITH {REPORT_ROWS_CTE},
totals AS (
    SELECT timebucket, date_trunc('month', tx_date) AS starts, category, {SPEND_AGGREGATES}
    FROM report_rows WHERE tx_date IS NOT NULL GROUP BY ALL)
SELECT t.timebucket, t.category, t.amount, m.amount AS previous_month_amount, y.amount AS previous_year_amount,
       (sum(t.amount) OVER (PARTITION BY t.category, year(t.starts) ORDER BY t.starts))::DECIMAL(28,2)
           AS year_to_date_amount
FROM totals t
LEFT JOIN totals m ON m.category = t.category AND m.starts = t.starts - INTERVAL 1 MONTH
LEFT JOIN totals y ON y.category = t.category AND y.starts = t.starts - INTERVAL 1 YEAR
"""


def top_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five descriptions by absolute total amount for each month and category."""
    return spend.top_descriptions(TRANSACTIONS.load(spark, data_dir))


TOP_DESCRIPTIONS_SQL = f"""
WITH {REPORT_ROWS_CTE},
totals AS (
    SELECT timebucket, category, description AS text, {SPEND_AGGREGATES}
    FROM report_rows WHERE description IS NOT NULL GROUP BY ALL)
SELECT timebucket, category,
       (row_number() OVER (PARTITION BY timebucket, category
                           ORDER BY abs(amount) DESC NULLS LAST, text))::INTEGER AS row_no,
       text, amount, transactions
FROM totals QUALIFY row_no <= 5
"""


def late_spend_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in each month's spend caused by late-arriving transactions after month-end close."""
    return spend.late_spend_restatement(TRANSACTIONS.load(spark, data_dir))


LATE_SPEND_RESTATEMENT_SQL = f"""
WITH {REPORT_ROWS_CTE},
dated AS (
    SELECT *, (loaded_at >= date_trunc('month', tx_date) + INTERVAL 1 MONTH + INTERVAL 7 DAY) IS TRUE AS late
    FROM report_rows WHERE tx_date IS NOT NULL)
SELECT timebucket, category, {SPEND_AGGREGATES},
       (sum(amount) FILTER (NOT late))::DECIMAL(28,2) AS amount_at_close,
       (sum(amount) FILTER (late))::DECIMAL(28,2) AS late_amount,
       count(*) FILTER (late) AS late_transactions
FROM dated GROUP BY timebucket, category
"""


def reviewed_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spend report before and after applying review decisions."""
    transactions = TRANSACTIONS.load(spark, data_dir)
    decisions = DECISIONS.load(spark, data_dir)
    return reviewed_spend.reviewed_monthly_spend(transactions, decisions)


REVIEWED_MONTHLY_SPEND_SQL = f"""
WITH {REVIEWED_CTE},
merged AS (
    SELECT t.*, decided_label, coalesce(decided_label, t.rule_based_label) AS category
    FROM bank_transactions t LEFT JOIN unlabelled USING (tx_id))
SELECT strftime(tx_date, '%Y-%m') AS timebucket, category, {SPEND_AGGREGATES},
       (sum(amount) FILTER (decided_label IS NULL))::DECIMAL(28,2) AS amount_before,
       count(*) FILTER (decided_label IS NULL) AS transactions_before
FROM merged WHERE category IN ('Groceries', 'Takeaway/Fastfood', 'Cafe', 'Fuel', 'Health/Pharmacy')
GROUP BY timebucket, category
"""


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly counts of categorised transactions and the total amount still pending review."""
    return reviewed_spend.label_coverage(
        TRANSACTIONS.load(spark, data_dir), DECISIONS.load(spark, data_dir)
    )


LABEL_COVERAGE_SQL = f"""
WITH {REVIEWED_CTE},
merged AS (
    SELECT t.*, decided_label, t.rule_based_label = 'Other' AND decided_label IS NULL AS waiting
    FROM bank_transactions t LEFT JOIN unlabelled USING (tx_id))
SELECT strftime(tx_date, '%Y-%m') AS timebucket, count(*) AS transactions,
       count(*) FILTER (rule_based_label <> 'Other') AS by_rule, count(decided_label) AS by_review,
       count(*) FILTER (waiting) AS pending, count(*) FILTER (rule_based_label IS NULL) AS no_label,
       (sum(amount) FILTER (waiting))::DECIMAL(28,2) AS pending_amount,
       (by_rule + by_review) / transactions AS coverage
FROM merged GROUP BY timebucket
"""


def spend_by_label_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a provisional spend report for all categories, split by label source (rule, review or model)."""
    transactions = TRANSACTIONS.load(spark, data_dir)
    decisions = DECISIONS.load(spark, data_dir)
    suggestions = get_latest_suggestions(
        SCORING_LOGITS.load(spark, data_dir), RUN_LABELS.load(spark, data_dir)
    )
    return reviewed_spend.spend_by_label_source(transactions, decisions, suggestions)


SPEND_BY_LABEL_SOURCE_SQL = f"""
WITH {REVIEWED_CTE}, {SCORED_CTE}
SELECT strftime(tx_date, '%Y-%m') AS timebucket,
       coalesce(nullif(rule_based_label, 'Other'), label_string, suggested_label, 'Other') AS category,
       CASE WHEN rule_based_label <> 'Other' THEN 'rule' WHEN label_string IS NOT NULL THEN 'review'
            WHEN suggested_label IS NOT NULL THEN 'model' ELSE 'none' END AS label_source,
       {SPEND_AGGREGATES}
FROM bank_transactions LEFT JOIN standing USING (tx_id) LEFT JOIN newest USING (tx_id)
WHERE rule_based_label IS NOT NULL GROUP BY ALL
"""


def expected_unlabelled_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unlabelled spend per month and category, weighting amounts by predicted class probability."""
    return reviewed_spend.expected_unlabelled_spend(
        TRANSACTIONS.load(spark, data_dir),
        SCORING_LOGITS.load(spark, data_dir),
        RUN_LABELS.load(spark, data_dir),
    )


EXPECTED_UNLABELLED_SPEND_SQL = f"""
WITH {SCORED_CTE},
shares AS (
    SELECT tx_id, run_id, unnest(range(len(logits))) AS label_id,
           exp(unnest(logits) - list_max(logits)) * score AS probability
    FROM newest)
SELECT strftime(tx_date, '%Y-%m') AS timebucket, label_string AS category,
       sum(probability) AS expected_transactions,
       sum(probability * coalesce(amount, 0)::DOUBLE) AS expected_amount
FROM bank_transactions JOIN shares USING (tx_id) JOIN run_labels USING (run_id, label_id)
WHERE rule_based_label = 'Other' GROUP BY ALL
"""


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct account and description counts per month and category, and per category overall."""
    return estimates.approx_distinct_counts(TRANSACTIONS.load(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate transaction amount quantiles for each month and category."""
    return estimates.approx_amount_quantiles(TRANSACTIONS.load(spark, data_dir))


def sampled_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the spend report from a 10% random sample of the transactions."""
    return estimates.sampled_monthly_spend(TRANSACTIONS.load(spark, data_dir))
