"""DuckDB CTEs and expressions shared by the SQL versions of the queries."""

REPORT_ROWS_CTE = """report_rows AS (
    SELECT *, strftime(tx_date, '%Y-%m') AS timebucket, rule_based_label AS category
    FROM bank_transactions
    WHERE rule_based_label IN ('Groceries', 'Takeaway/Fastfood', 'Cafe', 'Fuel', 'Health/Pharmacy'))"""

SPEND_AGGREGATES = "sum(amount)::DECIMAL(28,2) AS amount, count(*) AS transactions"

WORDS_EXPR = r"regexp_extract_all(lower(coalesce(description, '')), '[\p{L}\p{N}]+')"
TEXT_KEY_EXPR = (
    r"trim(regexp_replace(lower(coalesce(description, '')), '\PL+', ' ', 'g'), ' ')"
)

# Unlabelled transactions with the label and sequence number of their latest valid decision.
REVIEWED_CTE = """valid AS (
    SELECT DISTINCT * FROM review_decisions
    WHERE label_string <> 'Other' AND label_string IN (SELECT rule_based_label FROM bank_transactions)),
standing AS (
    SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY decision_seq DESC) = 1),
unlabelled AS (
    SELECT t.*, s.label_string AS decided_label, s.decision_seq, s.decided_at
    FROM bank_transactions t LEFT JOIN standing s USING (tx_id)
    WHERE rule_based_label = 'Other')"""

_VALID_LOGITS_EXPR = (
    "len(logits) > 0 AND len(list_filter(logits, lambda x: isfinite(x))) = len(logits)"
)
_ARGMAX_EXPR = "(list_position(logits, list_max(logits)) - 1)::INTEGER"
_TOP_PROBABILITY_EXPR = (
    "1 / list_sum(list_transform(logits, lambda x: exp(x - list_max(logits))))"
)

# Valid scoring rows with their predicted class, and the latest such row for each transaction.
SCORED_CTE = f"""scored AS (
    SELECT s.*, r.label_string AS suggested_label
    FROM (SELECT DISTINCT *, {_ARGMAX_EXPR} AS label_id, {_TOP_PROBABILITY_EXPR} AS score
          FROM scoring_logits WHERE {_VALID_LOGITS_EXPR}) s
    LEFT JOIN run_labels r USING (run_id, label_id)),
newest AS (
    SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY run_id DESC) = 1)"""

# Valid evaluation rows, per-class counts, and weighted F1 per epoch.
EVALUATED_CTE = f"""evaluated AS (
    SELECT DISTINCT *, {_ARGMAX_EXPR} AS predicted_id, {_TOP_PROBABILITY_EXPR} AS score,
           list_max(logits) - logits[label_id + 1] AS gap
    FROM eval_logits WHERE {_VALID_LOGITS_EXPR} AND label_id >= 0 AND label_id < len(logits)),
classes AS (
    SELECT run_id, epoch, label_id, coalesce(t.n, 0) AS true_rows, coalesce(p.n, 0) AS predicted_rows,
           coalesce(t.hits, 0) AS correct_rows, 2 * correct_rows / (true_rows + predicted_rows) AS f1
    FROM (SELECT run_id, epoch, label_id, count(*) AS n, count(*) FILTER (label_id = predicted_id) AS hits
          FROM evaluated GROUP BY ALL) t
    FULL JOIN (SELECT run_id, epoch, predicted_id AS label_id, count(*) AS n FROM evaluated GROUP BY 1, 2, 3) p
    USING (run_id, epoch, label_id)),
epochs AS (
    SELECT run_id, epoch, sum(true_rows)::BIGINT AS examples, sum(true_rows * f1) / sum(true_rows) AS f1
    FROM classes GROUP BY ALL)"""
