"""Streaming queries. Each runs until all input files are processed, then returns its stored output."""

from pyspark.sql import DataFrame, SparkSession

from txlens.models import naive_bayes
from txlens.models.categoriser import unpack_classification
from txlens.operators.examples import class_names, labelled_examples
from txlens.operators.partitioning import ensure_min_parallelism
from txlens.queries.views import (
    EVALUATED_CTE,
    REPORT_ROWS_CTE,
    REVIEWED_CTE,
    SPEND_AGGREGATES,
)
from txlens.sources.scratch import new_work_folder
from txlens.sources.stored import VersionedTable
from txlens.sources.tables import DECISIONS, EVAL_LOGITS, TRANSACTIONS
from txlens.streaming import examples, monitors, reviews


def stream_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the spend report incrementally as transactions arrive."""
    work_dir = new_work_folder(spark, "stream-spend")
    monitors.stream_monthly_spend(
        spark, TRANSACTIONS.path_in(data_dir), work_dir
    ).awaitTermination()
    return VersionedTable(spark, f"{work_dir}/report").read()


STREAM_MONTHLY_SPEND_SQL = f"WITH {REPORT_ROWS_CTE} SELECT timebucket, category, {SPEND_AGGREGATES} FROM report_rows GROUP BY ALL"


def stream_unlabelled_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of unlabelled transactions over seven-day sliding windows."""
    work_dir = new_work_folder(spark, "stream-rate")
    monitors.stream_unlabelled_rate(
        spark, TRANSACTIONS.path_in(data_dir), work_dir
    ).awaitTermination()
    return VersionedTable(spark, f"{work_dir}/windows").read()


STREAM_UNLABELLED_RATE_SQL = """
SELECT window_start, count(*) AS transactions, count(*) FILTER (rule_based_label = 'Other') AS unlabelled,
       unlabelled / transactions AS unlabelled_share
FROM (SELECT rule_based_label, tx_date::DATE - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start
      FROM bank_transactions WHERE tx_date IS NOT NULL)
GROUP BY window_start
"""


def stream_weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the weighted F1 per run and epoch as evaluation logits arrive."""
    work_dir = new_work_folder(spark, "stream-f1")
    monitors.stream_weighted_f1(
        spark, EVAL_LOGITS.path_in(data_dir), work_dir
    ).awaitTermination()
    return VersionedTable(spark, f"{work_dir}/metrics").read()


STREAM_WEIGHTED_F1_SQL = f"WITH {EVALUATED_CTE} SELECT * FROM epochs"


def stream_route_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each transaction to the training, review or null-label output and return it with its route."""
    work_dir = new_work_folder(spark, "stream-routes")
    examples.stream_route_examples(
        spark, TRANSACTIONS.path_in(data_dir), work_dir
    ).awaitTermination()
    return examples.read_routed_examples(spark, work_dir).select(
        "tx_id", "route", "label_string", "text"
    )


STREAM_ROUTE_EXAMPLES_SQL = """
SELECT tx_id,
       CASE WHEN rule_based_label IS NULL THEN 'no_label' WHEN rule_based_label = 'Other' THEN 'unlabelled'
            ELSE 'labelled' END AS route,
       rule_based_label AS label_string, description AS text
FROM bank_transactions
"""


def stream_suggest_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a categoriser on the labelled rows, save it, then suggest a category for each row as it arrives."""
    work_dir = new_work_folder(spark, "stream-suggest")
    labelled = labelled_examples(TRANSACTIONS.load(spark, data_dir))
    naive_bayes.fit(ensure_min_parallelism(labelled), class_names(labelled)).save(
        f"{work_dir}/model"
    )
    transactions_path = TRANSACTIONS.path_in(data_dir)
    examples.stream_suggest_categories(
        spark, f"{work_dir}/model", transactions_path, work_dir
    ).awaitTermination()
    return unpack_classification(
        VersionedTable(spark, f"{work_dir}/suggestions").read()
    ).drop("label_string")


def stream_apply_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the current label of each reviewed transaction as decisions arrive."""
    work_dir = new_work_folder(spark, "stream-decisions")
    transactions_path = TRANSACTIONS.path_in(data_dir)
    decisions_path = DECISIONS.path_in(data_dir)
    reviews.stream_apply_decisions(
        spark, transactions_path, decisions_path, work_dir
    ).awaitTermination()
    return reviews.current_labels(spark, work_dir).read()


STREAM_APPLY_DECISIONS_SQL = f"""
WITH {REVIEWED_CTE}
SELECT tx_id, decided_label AS label_string, decision_seq, decided_at
FROM unlabelled WHERE decided_label IS NOT NULL
"""


def stream_reviewed_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update monthly totals from two streams, recategorising amounts when a decision arrives or is revised."""
    work_dir = new_work_folder(spark, "stream-reviewed")
    transactions_path = TRANSACTIONS.path_in(data_dir)
    decisions_path = DECISIONS.path_in(data_dir)
    reviews.stream_reviewed_spend(
        spark, transactions_path, transactions_path, decisions_path, work_dir
    ).awaitTermination()
    return VersionedTable(spark, f"{work_dir}/totals").read().drop("amounts")


STREAM_REVIEWED_SPEND_SQL = f"""
WITH {REVIEWED_CTE}
SELECT strftime(tx_date, '%Y-%m') AS timebucket,
       if(rule_based_label = 'Other', coalesce(label_string, 'Other'), rule_based_label) AS category, {SPEND_AGGREGATES}
FROM bank_transactions LEFT JOIN standing USING (tx_id) WHERE rule_based_label IS NOT NULL GROUP BY ALL
"""
