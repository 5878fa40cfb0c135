"""Queries for reviewing unlabelled transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws

from txlens.operators import backlog, decisions, history, rules
from txlens.operators.examples import labelled_examples, unlabelled_examples
from txlens.operators.suggestions import get_latest_suggestions
from txlens.plans import publishing, review
from txlens.queries.views import (
    REVIEWED_CTE,
    SCORED_CTE,
    SPEND_AGGREGATES,
    TEXT_KEY_EXPR,
    WORDS_EXPR,
)
from txlens.sources.scratch import new_work_folder
from txlens.sources.tables import (
    DECISIONS,
    RUN_LABELS,
    SCORING_LOGITS,
    TRANSACTIONS,
    VOCABULARY,
)


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions pending review, in table order, with a suggested label and readable tokens."""
    tables = (TRANSACTIONS, DECISIONS, SCORING_LOGITS, RUN_LABELS, VOCABULARY)
    table_paths = [table.path_in(data_dir) for table in tables]
    queue = review.build_review_queue(
        spark, *table_paths, new_work_folder(spark, "queue")
    )
    tokens = concat_ws(" ", "pieces").alias("tokens")
    return queue.select("tx_id", "queue_no", "text", "suggested_label", tokens)


def uncertain_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 lowest-margin pending rows per suggested category; reviewing these helps the model most."""
    suggestions = get_latest_suggestions(
        SCORING_LOGITS.load(spark, data_dir), RUN_LABELS.load(spark, data_dir)
    )
    return backlog.build_uncertainty_queue(
        *_load_transactions_and_decisions(spark, data_dir), suggestions
    )


UNCERTAIN_REVIEW_QUEUE_SQL = f"""
WITH {REVIEWED_CTE}, {SCORED_CTE},
calls AS (
    SELECT *, list_sort(logits)[-1] - list_sort(logits)[-2] AS margin FROM unlabelled JOIN newest USING (tx_id)
    WHERE decided_label IS NULL AND suggested_label IS NOT NULL AND len(logits) > 1)
SELECT suggested_label,
       (row_number() OVER (PARTITION BY suggested_label ORDER BY margin, tx_id))::INTEGER AS queue_no,
       tx_id, description AS text, margin
FROM calls QUALIFY queue_no <= 25
"""


def reviewed_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every originally unlabelled row with its review decision applied, if it has one."""
    return review.apply_reviews(
        spark,
        TRANSACTIONS.path_in(data_dir),
        DECISIONS.path_in(data_dir),
        new_work_folder(spark, "review"),
    )


REVIEWED_EXAMPLES_SQL = f"""
WITH {REVIEWED_CTE}
SELECT tx_id, coalesce(decided_label, 'Other') AS label_string, description AS text, decision_seq,
       decided_label IS NOT NULL AS reviewed
FROM unlabelled
"""


def relabelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unlabelled transactions that were assigned a category during review."""
    return decisions.relabelled(reviewed_examples(spark, data_dir))


RELABELLED_ROWS_SQL = f"""
WITH {REVIEWED_CTE}
SELECT tx_id, decided_label AS label_string, description AS text, decision_seq
FROM unlabelled WHERE decided_label IS NOT NULL
"""


def publish_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the transactions table with reviewed labels merged in."""
    return publishing.publish_labels(
        spark,
        TRANSACTIONS.path_in(data_dir),
        DECISIONS.path_in(data_dir),
        new_work_folder(spark, "publish"),
    )


PUBLISH_LABELS_SQL = f"""
WITH {REVIEWED_CTE}
SELECT t.* REPLACE (coalesce(decided_label, t.rule_based_label) AS rule_based_label),
       decided_label IS NOT NULL AS reviewed
FROM bank_transactions t LEFT JOIN unlabelled USING (tx_id)
"""


def decision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of every decision: applied, superseded, or the reason it was rejected."""
    return history.audit_decisions(*_load_transactions_and_decisions(spark, data_dir))


DECISION_AUDIT_SQL = f"""
WITH {REVIEWED_CTE},
clicks AS (SELECT tx_id, decision_seq, label_string, count(*) AS copies FROM review_decisions GROUP BY ALL)
SELECT c.*,
       CASE WHEN v.tx_id IS NULL THEN 'bad_label' WHEN t.tx_id IS NULL THEN 'unknown_transaction'
            WHEN t.rule_based_label IS DISTINCT FROM 'Other' THEN 'not_unlabelled'
            WHEN s.tx_id IS NULL THEN 'superseded' ELSE 'applied' END AS status
FROM clicks c
LEFT JOIN valid v ON v.tx_id = c.tx_id AND v.decision_seq = c.decision_seq
LEFT JOIN standing s ON s.tx_id = c.tx_id AND s.decision_seq = c.decision_seq
LEFT JOIN bank_transactions t ON t.tx_id = c.tx_id
"""


def label_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of category changes for each reviewed transaction."""
    return history.label_history(*_load_transactions_and_decisions(spark, data_dir))


LABEL_HISTORY_SQL = f"""
WITH {REVIEWED_CTE},
changes AS (
    SELECT *, lag(label_string, 1, 'Other') OVER (PARTITION BY tx_id ORDER BY decision_seq) AS previous_label
    FROM valid WHERE tx_id IN (SELECT tx_id FROM unlabelled) QUALIFY previous_label <> label_string)
SELECT tx_id, (row_number() OVER versions)::INTEGER AS version_no, label_string, previous_label,
       decision_seq AS from_seq, lead(decision_seq) OVER versions AS to_seq
FROM changes WINDOW versions AS (PARTITION BY tx_id ORDER BY decision_seq)
"""


def review_backlog_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of unlabelled rows loaded, cleared by review and still pending."""
    return backlog.backlog_by_day(*_load_transactions_and_decisions(spark, data_dir))


REVIEW_BACKLOG_BY_DAY_SQL = f"""
WITH {REVIEWED_CTE},
arrivals AS (SELECT tx_id, loaded_at::DATE AS arrived_on FROM unlabelled WHERE loaded_at IS NOT NULL),
moves AS (
    SELECT arrived_on AS backlog_date, 1 AS change FROM arrivals
    UNION ALL
    SELECT greatest(arrived_on, coalesce(min(decided_at)::DATE, arrived_on)), -1
    FROM arrivals JOIN valid USING (tx_id) GROUP BY tx_id, arrived_on)
SELECT backlog_date, count(*) FILTER (change = 1) AS arrived, count(*) FILTER (change = -1) AS cleared,
       (sum(sum(change)) OVER (ORDER BY backlog_date))::BIGINT AS backlog
FROM moves GROUP BY backlog_date
"""


def backlog_by_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the backlog by description, largest group first, since a few descriptions account for most of it."""
    return backlog.backlog_by_description(
        *_load_transactions_and_decisions(spark, data_dir)
    )


BACKLOG_BY_DESCRIPTION_SQL = f"""
WITH {REVIEWED_CTE},
texts AS (
    SELECT {TEXT_KEY_EXPR} AS text_key, {SPEND_AGGREGATES}, min(tx_id) AS first_tx_id
    FROM unlabelled WHERE decided_label IS NULL GROUP BY text_key)
SELECT text_key, transactions, amount, first_tx_id, row_number() OVER largest AS row_no,
       sum(transactions) OVER largest / sum(transactions) OVER () AS running_share
FROM texts WINDOW largest AS (ORDER BY transactions DESC, first_tx_id)
"""


def suggest_from_same_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest labels for pending rows from labelled rows with an identical description."""
    return backlog.suggest_from_same_description(
        *_load_transactions_and_decisions(spark, data_dir)
    )


SUGGEST_FROM_SAME_DESCRIPTION_SQL = f"""
WITH {REVIEWED_CTE},
voters AS (
    SELECT description, rule_based_label AS suggested_label
    FROM bank_transactions WHERE rule_based_label <> 'Other'
    UNION ALL SELECT description, decided_label FROM unlabelled WHERE decided_label IS NOT NULL),
tallies AS (SELECT *, count(*) AS votes FROM voters WHERE trim(description, ' ') <> '' GROUP BY ALL),
winners AS (
    SELECT *, (sum(votes) OVER (PARTITION BY description))::BIGINT AS all_votes FROM tallies
    QUALIFY row_number() OVER (PARTITION BY description ORDER BY votes DESC, suggested_label) = 1)
SELECT tx_id, suggested_label, votes, all_votes
FROM unlabelled JOIN winners USING (description) WHERE decided_label IS NULL
"""


def propose_label_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive candidate keyword rules from review decisions, with the number of pending rows each would label."""
    return rules.propose_label_rules(*_load_transactions_and_decisions(spark, data_dir))


PROPOSE_LABEL_RULES_SQL = f"""
WITH {REVIEWED_CTE},
held AS (SELECT unnest(list_distinct({WORDS_EXPR})) AS word, decided_label FROM unlabelled),
totals AS (
    SELECT word, count(decided_label) AS reviewed, count(*) - reviewed AS pending FROM held GROUP BY word),
votes AS (SELECT word, decided_label AS label_string, count(decided_label) AS agreeing FROM held GROUP BY 1, 2)
SELECT word, label_string, reviewed, agreeing, pending FROM votes JOIN totals USING (word)
WHERE reviewed >= 5 AND agreeing * 10 >= reviewed * 9 AND pending >= 1
"""


def apply_label_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the proposed keyword rules, returning the label and keyword for each matching pending row."""
    transactions, decision_log = _load_transactions_and_decisions(spark, data_dir)
    proposed_rules = rules.propose_label_rules(transactions, decision_log)
    pending = decisions.pending(
        unlabelled_examples(transactions),
        decisions.get_effective_decisions(transactions, decision_log),
    )
    return rules.apply_label_rules(pending, proposed_rules)


APPLY_LABEL_RULES_SQL = f"""
WITH {REVIEWED_CTE},
held AS (SELECT tx_id, unnest(list_distinct({WORDS_EXPR})) AS word FROM unlabelled WHERE decided_label IS NULL)
SELECT tx_id, label_string AS suggested_label, word,
       count(DISTINCT label_string) OVER (PARTITION BY tx_id) > 1 AS contested
FROM held JOIN ({PROPOSE_LABEL_RULES_SQL}) USING (word)
QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY agreeing DESC, word) = 1
"""


def conflicting_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find descriptions with conflicting rule-based labels, which add noise to both reports and training data."""
    return rules.find_conflicting_labels(
        labelled_examples(TRANSACTIONS.load(spark, data_dir))
    )


CONFLICTING_LABELS_SQL = f"""
WITH uses AS (
    SELECT {TEXT_KEY_EXPR} AS text_key, rule_based_label AS label, count(*) AS n
    FROM bank_transactions WHERE rule_based_label <> 'Other' GROUP BY ALL)
SELECT text_key, count(*) AS labels, sum(n)::BIGINT AS transactions,
       first(label ORDER BY n DESC, label) AS usual_label, (sum(n) - max(n))::BIGINT AS deviating
FROM uses WHERE text_key <> '' GROUP BY text_key HAVING labels > 1
"""


def approx_frequent_unlabelled_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words that occur in at least 1% of unlabelled transactions, to identify gaps in rule coverage."""
    return rules.find_frequent_words(
        unlabelled_examples(TRANSACTIONS.load(spark, data_dir))
    )


APPROX_FREQUENT_UNLABELLED_WORDS_SQL = f"""
WITH unlabelled AS (SELECT description FROM bank_transactions WHERE rule_based_label = 'Other')
SELECT word, count(*) AS transactions FROM (SELECT unnest(list_distinct({WORDS_EXPR})) AS word FROM unlabelled)
GROUP BY word HAVING transactions * 100 >= (SELECT count(*) FROM unlabelled)
"""


def _load_transactions_and_decisions(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return TRANSACTIONS.load(spark, data_dir), DECISIONS.load(spark, data_dir)
