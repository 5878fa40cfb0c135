"""Queries that evaluate stored training and scoring runs."""

from pyspark.sql import DataFrame, SparkSession

from txlens.operators import evaluation, metrics, suggestions
from txlens.queries.views import EVALUATED_CTE, REVIEWED_CTE, SCORED_CTE
from txlens.sources.tables import (
    DECISIONS,
    EVAL_LOGITS,
    RUN_LABELS,
    SCORING_LOGITS,
    TRANSACTIONS,
)


def weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weighted F1 for each training run and epoch."""
    return evaluation.epoch_f1(EVAL_LOGITS.load(spark, data_dir))


WEIGHTED_F1_SQL = f"WITH {EVALUATED_CTE} SELECT * FROM epochs"


def custom_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, macro F1 and loss for each run and epoch using the custom metric interface."""
    metric_fns = {
        "accuracy": metrics.accuracy,
        "macro_f1": metrics.macro_f1,
        "loss": metrics.mean_loss,
    }
    eval_logits = EVAL_LOGITS.load(spark, data_dir)
    return evaluation.epoch_metrics(
        eval_logits, metric_fns, without=("tx_id", "logits", "score", "gap")
    )


CUSTOM_METRICS_SQL = f"""
WITH {EVALUATED_CTE}
SELECT run_id, epoch, 'accuracy' AS metric, avg((label_id = predicted_id)::INTEGER) AS metric_value
FROM evaluated GROUP BY run_id, epoch
UNION ALL SELECT run_id, epoch, 'macro_f1', avg(f1) FROM classes GROUP BY run_id, epoch
UNION ALL SELECT run_id, epoch, 'loss', avg(gap - ln(score)) FROM evaluated GROUP BY run_id, epoch
"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each run and epoch."""
    return evaluation.confusion_matrix(
        EVAL_LOGITS.load(spark, data_dir), RUN_LABELS.load(spark, data_dir)
    )


CONFUSION_MATRIX_SQL = f"""
WITH {EVALUATED_CTE},
cells AS (SELECT run_id, epoch, label_id, predicted_id, count(*) AS examples FROM evaluated GROUP BY ALL)
SELECT c.run_id, epoch, c.label_id, predicted_id, t.label_string, p.label_string AS predicted_label, examples,
       examples / sum(examples) OVER (PARTITION BY c.run_id, epoch, c.label_id) AS row_share
FROM cells c
LEFT JOIN run_labels t ON t.run_id = c.run_id AND t.label_id = c.label_id
LEFT JOIN run_labels p ON p.run_id = c.run_id AND p.label_id = c.predicted_id
"""


def class_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall and F1 for each run and epoch."""
    return evaluation.class_scores(
        EVAL_LOGITS.load(spark, data_dir), RUN_LABELS.load(spark, data_dir)
    )


CLASS_SCORES_SQL = f"""
WITH {EVALUATED_CTE}
SELECT run_id, epoch, label_id, label_string, true_rows, predicted_rows, correct_rows,
       correct_rows / greatest(predicted_rows, 1) AS precision_score,
       correct_rows / greatest(true_rows, 1) AS recall_score, f1
FROM classes LEFT JOIN run_labels USING (run_id, label_id)
"""


def best_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's best epoch by weighted F1, alongside its final epoch."""
    return evaluation.best_epoch(EVAL_LOGITS.load(spark, data_dir))


BEST_EPOCH_SQL = f"""
WITH {EVALUATED_CTE}
SELECT run_id, count(*) AS epochs,
       first(epoch ORDER BY round(f1, 9) DESC, epoch) AS best_epoch,
       first(f1 ORDER BY round(f1, 9) DESC, epoch) AS best_f1,
       max(epoch) AS last_epoch, first(f1 ORDER BY epoch DESC) AS last_f1
FROM epochs GROUP BY run_id
"""


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean score with accuracy across ten score bins, for each run and epoch."""
    return evaluation.score_calibration(EVAL_LOGITS.load(spark, data_dir))


SCORE_CALIBRATION_SQL = f"""
WITH {EVALUATED_CTE}
SELECT run_id, epoch, least(floor(score::DECIMAL(12,9) * 10), 9)::INTEGER AS band, count(*) AS examples,
       avg(score) AS mean_score, avg((label_id = predicted_id)::INTEGER) AS accuracy
FROM evaluated GROUP BY ALL
"""


def confident_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's 50 test transactions where the model most confidently disagrees with the rule-based label."""
    return evaluation.confident_errors(
        EVAL_LOGITS.load(spark, data_dir),
        RUN_LABELS.load(spark, data_dir),
        TRANSACTIONS.load(spark, data_dir),
    )


CONFIDENT_ERRORS_SQL = f"""
WITH {EVALUATED_CTE},
final AS (SELECT * FROM evaluated QUALIFY epoch = max(epoch) OVER (PARTITION BY run_id))
SELECT e.run_id, (row_number() OVER (PARTITION BY e.run_id ORDER BY gap DESC, tx_id))::INTEGER AS row_no,
       tx_id, description AS text, t.label_string, p.label_string AS predicted_label, gap
FROM final e LEFT JOIN bank_transactions USING (tx_id)
LEFT JOIN run_labels t ON t.run_id = e.run_id AND t.label_id = e.label_id
LEFT JOIN run_labels p ON p.run_id = e.run_id AND p.label_id = e.predicted_id
WHERE gap > 0 QUALIFY row_no <= 50
"""


def f1_confidence_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% confidence interval for each run's final weighted F1, to separate real differences from noise."""
    return evaluation.f1_confidence_interval(EVAL_LOGITS.load(spark, data_dir))


def decode_top_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each row of stored scoring logits into the top class id, label and probability."""
    return suggestions.decode_top_class(
        SCORING_LOGITS.load(spark, data_dir), RUN_LABELS.load(spark, data_dir)
    )


DECODE_TOP_CLASS_SQL = f"""
WITH {SCORED_CTE}
SELECT tx_id, run_id, label_id, suggested_label AS label_string, score
FROM (SELECT DISTINCT tx_id, run_id FROM scoring_logits) LEFT JOIN scored USING (tx_id, run_id)
"""


def suggestion_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between suggested labels from the previous scoring run to the latest."""
    scoring_logits = SCORING_LOGITS.load(spark, data_dir)
    run_labels = RUN_LABELS.load(spark, data_dir)
    return suggestions.suggestion_changes(scoring_logits, run_labels)


SUGGESTION_CHANGES_SQL = f"""
WITH {SCORED_CTE},
runs AS (SELECT run_id, row_number() OVER (ORDER BY run_id DESC) AS age FROM scoring_logits GROUP BY run_id),
aged AS (SELECT * FROM scored JOIN runs USING (run_id))
SELECT o.suggested_label AS old_label, n.suggested_label AS new_label, count(*) AS transactions,
       count(*) / sum(count(*)) OVER (PARTITION BY o.suggested_label) AS old_share
FROM aged o JOIN aged n USING (tx_id) WHERE o.age = 2 AND n.age = 1
GROUP BY o.suggested_label, n.suggested_label
"""


def suggestion_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the agreement rate between suggestions and reviewer decisions, per scoring run and category."""
    return suggestions.suggestion_agreement(
        TRANSACTIONS.load(spark, data_dir),
        DECISIONS.load(spark, data_dir),
        SCORING_LOGITS.load(spark, data_dir),
        RUN_LABELS.load(spark, data_dir),
    )


SUGGESTION_AGREEMENT_SQL = f"""
WITH {REVIEWED_CTE}, {SCORED_CTE}
SELECT run_id, decided_label AS label_string, count(*) AS reviewed,
       count(*) FILTER (suggested_label = decided_label) AS agreed, agreed / reviewed AS agreement
FROM scored JOIN unlabelled USING (tx_id) WHERE decided_label IS NOT NULL GROUP BY run_id, decided_label
"""


def auto_accept_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each score threshold, report how many pending rows would be auto-accepted and the reviewer agreement rate."""
    transactions = TRANSACTIONS.load(spark, data_dir)
    decisions = DECISIONS.load(spark, data_dir)
    scoring_logits = SCORING_LOGITS.load(spark, data_dir)
    run_labels = RUN_LABELS.load(spark, data_dir)
    latest_suggestions = suggestions.get_latest_suggestions(scoring_logits, run_labels)
    return suggestions.auto_accept_thresholds(
        transactions, decisions, latest_suggestions
    )


AUTO_ACCEPT_THRESHOLDS_SQL = f"""
WITH {REVIEWED_CTE}, {SCORED_CTE},
suggested AS (SELECT * FROM unlabelled JOIN newest USING (tx_id) WHERE suggested_label IS NOT NULL)
SELECT threshold_pct, count(tx_id) - count(decided_label) AS pending, count(decided_label) AS reviewed,
       count(*) FILTER (decided_label = suggested_label) AS agreed, agreed / nullif(reviewed, 0) AS agreement
FROM (SELECT unnest([0, 50, 60, 70, 80, 90, 95, 99]) AS threshold_pct)
LEFT JOIN suggested ON score::DECIMAL(13,9) * 100 >= threshold_pct
GROUP BY threshold_pct
"""
