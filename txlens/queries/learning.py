"""Queries for training and applying transaction categorisers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, posexplode

from txlens.functions import text
from txlens.models import naive_bayes, semi_supervised, softmax
from txlens.models.categoriser import label_for_id, unpack_classification
from txlens.operators.examples import (
    class_names,
    labelled_examples,
    unlabelled_examples,
)
from txlens.operators.identity import copy_number
from txlens.operators.partitioning import ensure_min_parallelism
from txlens.plans import backtests, labelling, runs, training, transformers
from txlens.queries.views import WORDS_EXPR
from txlens.sources.scratch import new_work_folder
from txlens.sources.tables import (
    DECISIONS,
    PRETRAINED_MODELS,
    RUN_LABELS,
    TRANSACTIONS,
    VOCABULARY,
)


def train_categoriser(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 90% of the labelled rows, save the model, and return predictions for all labelled rows."""
    work_dir = new_work_folder(spark, "train")
    return training.train_categoriser(
        spark, TRANSACTIONS.path_in(data_dir), work_dir
    ).predictions()


def record_training_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record a new categoriser's raw outputs as a run and return precision, recall and F1 per category."""
    work_dir = new_work_folder(spark, "run")
    return runs.record_run(
        spark, TRANSACTIONS.path_in(data_dir), work_dir, f"{work_dir}/runs", run_id=1
    )


def training_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weighted F1 on the test set after each of five epochs."""
    return training.training_curve(
        spark, TRANSACTIONS.path_in(data_dir), new_work_folder(spark, "curve")
    )


def tune_weight_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weighted F1 on the test set for four weight decay values, flagging the selected one."""
    return training.tune_weight_decay(
        spark, TRANSACTIONS.path_in(data_dir), new_work_folder(spark, "tune")
    )


def cross_validate_categoriser(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an out-of-fold prediction for every labelled row using five-fold cross-validation."""
    return backtests.cross_validate(
        spark, TRANSACTIONS.path_in(data_dir), new_work_folder(spark, "folds")
    )


def forward_test_categoriser(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions for each of the latest three months from a model trained on earlier data."""
    return backtests.forward_test(
        spark, TRANSACTIONS.path_in(data_dir), new_work_folder(spark, "forward")
    )


def retrain_with_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reviewed row's prediction before and after retraining with the reviewed labels."""
    return training.retrain_with_reviews(
        spark,
        TRANSACTIONS.path_in(data_dir),
        DECISIONS.path_in(data_dir),
        new_work_folder(spark, "retrain"),
    )


def suggest_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a suggested category and its probability for every unlabelled transaction."""
    work_dir = new_work_folder(spark, "suggest")
    return unpack_classification(
        labelling.suggest_categories(
            spark, f"{work_dir}/model", TRANSACTIONS.path_in(data_dir), work_dir
        )
    )


def assisted_labelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full labelling workflow and return each unlabelled transaction's suggested and reviewed labels."""
    reviewed = labelling.assisted_labelling(
        spark,
        TRANSACTIONS.path_in(data_dir),
        DECISIONS.path_in(data_dir),
        new_work_folder(spark, "labelling"),
    )
    return unpack_classification(reviewed).select(
        "tx_id", "label_string", "reviewed", "suggested_label", "score"
    )


def start_review_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a review queue from labels and descriptions only, with new IDs, tokens and a new model's suggestions."""
    queue = labelling.start_review_session(
        spark,
        TRANSACTIONS.path_in(data_dir),
        VOCABULARY.path_in(data_dir),
        new_work_folder(spark, "session"),
    )
    tokens = array_join("pieces", " ").alias("tokens")
    return queue.select(
        "tx_id", "queue_no", "text", copy_number(), tokens, "suggested_label", "score"
    )


def score_with_pretrained_categoriser(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a label and probability for every unlabelled transaction with the pretrained transformer."""
    table_paths = (
        table.path_in(data_dir) for table in (TRANSACTIONS, VOCABULARY, RUN_LABELS)
    )
    model_bytes = _load_model_file(spark, data_dir, "classifier")
    work_dir = new_work_folder(spark, "transformer")
    return unpack_classification(
        transformers.score_with_transformer(spark, model_bytes, *table_paths, work_dir)
    )


def train_encoder_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classification head on the frozen pretrained encoder and score every unlabelled transaction."""
    table_paths = (table.path_in(data_dir) for table in (TRANSACTIONS, VOCABULARY))
    model_bytes = _load_model_file(spark, data_dir, "encoder")
    work_dir = new_work_folder(spark, "head")
    return unpack_classification(
        transformers.train_encoder_head(spark, model_bytes, *table_paths, work_dir)
    )


def _load_model_file(spark: SparkSession, data_dir: str, kind: str) -> bytes:
    matches = PRETRAINED_MODELS.load(spark, data_dir).where(col("kind") == kind).take(2)
    if len(matches) != 1:
        raise ValueError(f"{PRETRAINED_MODELS.name} must hold exactly one {kind}")
    return matches[0].model_file


def cluster_unlabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every unlabelled transaction to one of at most 50 topics."""
    work_dir = new_work_folder(spark, "clusters")
    return labelling.cluster_unlabelled(spark, TRANSACTIONS.path_in(data_dir), work_dir)


def softmax_regression_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return converged softmax regression weights per category and word; an empty word denotes the intercept."""
    labelled = labelled_examples(TRANSACTIONS.load(spark, data_dir))
    train_set = softmax.TrainingSet.of(
        ensure_min_parallelism(labelled),
        class_names(labelled),
        text.words,
        min_word_rows=5,
    )
    model = softmax.fit_to_convergence(train_set, weight_decay=0.01)
    weights = model.weights.table.select(
        "word", posexplode("vector").alias("label_id", "weight")
    )
    return weights.select(
        label_for_id("label_id", model.labels).alias("label_string"), "word", "weight"
    )


def naive_bayes_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit multinomial naive Bayes on all labelled rows and return its weights as a readable table."""
    return naive_bayes.build_weights_table(
        ensure_min_parallelism(labelled_examples(TRANSACTIONS.load(spark, data_dir)))
    )


_BAGS_CTE = f"""training_0 AS (
    SELECT tx_id, rule_based_label AS label, {WORDS_EXPR} AS words
    FROM bank_transactions WHERE rule_based_label <> 'Other'),
open_0 AS (SELECT tx_id, {WORDS_EXPR} AS words FROM bank_transactions WHERE rule_based_label = 'Other')"""

# Fit naive Bayes on training_<n> and predict the most likely class for each unlabelled row in open_<n>.
_NAIVE_BAYES_CTE = """
counts_{n} AS (
    SELECT label, word, count(*) AS occurrences FROM (SELECT label, unnest(words) AS word FROM training_{n})
    GROUP BY ALL),
classes_{n} AS (
    SELECT label, count(*) + 1 AS smoothed_rows,
           sum(len(words)) + (SELECT count(DISTINCT word) FROM counts_{n}) AS divisor
    FROM training_{n} GROUP BY label),
evidence_{n} AS (
    SELECT tx_id, label, sum(ln((coalesce(occurrences, 0) + 1) / divisor)) AS evidence
    FROM (SELECT tx_id, unnest(words) AS word FROM open_{n}) JOIN classes_{n} ON true
    LEFT JOIN counts_{n} USING (label, word)
    WHERE word IN (SELECT word FROM counts_{n}) GROUP BY ALL),
merits_{n} AS (
    SELECT tx_id, label, ln(smoothed_rows) + coalesce(evidence, 0) AS merit,
           merit - max(merit) OVER (PARTITION BY tx_id) AS behind
    FROM open_{n} JOIN classes_{n} ON true LEFT JOIN evidence_{n} USING (tx_id, label)),
best_{n} AS (
    SELECT tx_id, min(label) FILTER (behind >= -1e-9) AS label, 1 / sum(exp(behind)) AS score
    FROM merits_{n} GROUP BY tx_id)"""

NAIVE_BAYES_WEIGHTS_SQL = f"""
WITH {_BAGS_CTE}, {_NAIVE_BAYES_CTE.format(n=0)}
SELECT label AS label_string, word, occurrences, ln((occurrences + 1) / divisor) AS log_prob,
       ln(1 / divisor) AS unseen_log_prob,
       ln(smoothed_rows / (SELECT sum(smoothed_rows) FROM classes_0)) AS log_prior
FROM counts_0 JOIN classes_0 USING (label)
"""


def naive_bayes_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic baseline suggestion for every unlabelled transaction."""
    return naive_bayes.baseline_suggestions(
        *_load_labelled_and_unlabelled(spark, data_dir)
    )


NAIVE_BAYES_SUGGESTIONS_SQL = f"""
WITH {_BAGS_CTE}, {_NAIVE_BAYES_CTE.format(n=0)}
SELECT tx_id, label AS suggested_label, score FROM open_0 LEFT JOIN best_0 USING (tx_id)
"""


def self_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label merchants not covered by any rule by self-training on high-confidence pseudo-labels."""
    return semi_supervised.self_training(
        *_load_labelled_and_unlabelled(spark, data_dir)
    )


_PSEUDO_LABEL_CTE = """,
adopted_{next} AS (SELECT *, {next} AS adopted_round FROM best_{n} WHERE score >= 0.95),
training_{next} AS (
    FROM training_{n} UNION ALL SELECT tx_id, label, words FROM adopted_{next} JOIN open_{n} USING (tx_id)),
open_{next} AS (FROM open_{n} ANTI JOIN adopted_{next} USING (tx_id))"""

SELF_TRAINING_SQL = f"""
WITH {_BAGS_CTE}, {",".join((_NAIVE_BAYES_CTE + _PSEUDO_LABEL_CTE).format(n=n, next=n + 1) for n in range(3))}
SELECT tx_id, label AS suggested_label, adopted_round, score
FROM open_0 LEFT JOIN (FROM adopted_1 UNION ALL FROM adopted_2 UNION ALL FROM adopted_3) USING (tx_id)
"""


def propagate_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate categories from labelled to unlabelled transactions through shared words."""
    return semi_supervised.propagate_labels(
        *_load_labelled_and_unlabelled(spark, data_dir)
    )


_PROPAGATION_CTE = """
words_{next} AS (
    SELECT word, label, sum(share) / any_value(holders) AS share
    FROM edges JOIN (FROM rows_{n} UNION ALL SELECT tx_id, label, 1 FROM training_0) USING (tx_id) GROUP BY 1, 2),
rows_{next} AS (
    SELECT tx_id, label, sum(share) / any_value(length) AS share
    FROM edges SEMI JOIN open_0 USING (tx_id) JOIN words_{next} USING (word) GROUP BY 1, 2)"""

PROPAGATE_LABELS_SQL = f"""
WITH {_BAGS_CTE},
edges AS (
    SELECT *, count(*) OVER (PARTITION BY word) AS holders, count(*) OVER (PARTITION BY tx_id) AS length
    FROM (SELECT tx_id, unnest(list_distinct(words)) AS word
          FROM (FROM open_0 UNION ALL SELECT tx_id, words FROM training_0))),
rows_0 AS (SELECT tx_id, label, 0::DOUBLE AS share FROM training_0 WHERE false),
{",".join(_PROPAGATION_CTE.format(n=n, next=n + 1) for n in range(5))},
shares AS (SELECT tx_id, label, share / sum(share) OVER (PARTITION BY tx_id) AS share FROM rows_5),
leading_shares AS (FROM shares QUALIFY share >= max(share) OVER (PARTITION BY tx_id) - 1e-9)
SELECT tx_id, min(label) AS suggested_label, max(share) AS score
FROM open_0 LEFT JOIN leading_shares USING (tx_id) GROUP BY tx_id
"""


def _load_labelled_and_unlabelled(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    transactions = ensure_min_parallelism(TRANSACTIONS.load(spark, data_dir))
    return labelled_examples(transactions), unlabelled_examples(transactions)
