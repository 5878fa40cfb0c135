"""Queries that validate transactions and prepare training data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, size

from txlens.functions.text import text_lengths
from txlens.functions.wordpiece import WordPiece
from txlens.operators import batches, examples, ordering, tokens
from txlens.operators.partitioning import ensure_min_parallelism
from txlens.plans import datasets, snapshots, validation
from txlens.sources.scratch import new_work_folder
from txlens.sources.tables import RUN_LABELS, TRANSACTIONS, VOCABULARY


def check_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows that reporting, training or review would silently drop or misinterpret, with the reason."""
    return validation.check_transactions(
        spark, TRANSACTIONS.path_in(data_dir), new_work_folder(spark, "check")
    )


CHECK_TRANSACTIONS_SQL = """
WITH expected AS (
    SELECT unnest(['Other', 'Groceries', 'Takeaway/Fastfood', 'Cafe', 'Fuel', 'Health/Pharmacy']) AS name)
SELECT tx_id, 'no_date' AS problem FROM bank_transactions WHERE tx_date IS NULL
UNION ALL SELECT tx_id, 'no_amount' FROM bank_transactions WHERE amount IS NULL
UNION ALL SELECT tx_id, 'no_label' FROM bank_transactions WHERE rule_based_label IS NULL
UNION ALL SELECT tx_id, 'no_text' FROM bank_transactions WHERE trim(coalesce(description, ''), ' ') = ''
UNION ALL SELECT tx_id, 'blank_label' FROM bank_transactions WHERE trim(rule_based_label, ' ') = ''
UNION ALL SELECT tx_id, 'near_miss_label' FROM bank_transactions
WHERE rule_based_label NOT IN (SELECT name FROM expected)
  AND translate(trim(rule_based_label, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
      IN (SELECT lower(name) FROM expected)
"""


def labelled_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labelled snapshot, then read it back as a subsequent run would."""
    source = TRANSACTIONS.path_in(data_dir)
    folder = new_work_folder(spark, "snapshot")
    snapshots.labelled_snapshot(spark, source, folder)
    return snapshots.labelled_snapshot(spark, source, folder)


LABELLED_SNAPSHOT_SQL = """
SELECT tx_id, rule_based_label AS label_string, description AS text
FROM bank_transactions WHERE rule_based_label <> 'Other'
"""


def unlabelled_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the unlabelled snapshot, then read it back as a subsequent run would."""
    source = TRANSACTIONS.path_in(data_dir)
    folder = new_work_folder(spark, "snapshot")
    snapshots.unlabelled_snapshot(spark, source, folder)
    return snapshots.unlabelled_snapshot(spark, source, folder)


UNLABELLED_SNAPSHOT_SQL = """
SELECT tx_id, rule_based_label AS label_string, description AS text
FROM bank_transactions WHERE rule_based_label = 'Other'
"""


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each class in the labelled rows with its example count, indexed in order of first appearance."""
    return examples.label_index(
        examples.labelled_examples(TRANSACTIONS.load(spark, data_dir))
    )


LABEL_INDEX_SQL = """
SELECT rule_based_label AS label_string, (row_number() OVER (ORDER BY min(tx_id)) - 1)::INTEGER AS label_id,
       min(tx_id) AS first_tx_id, count(*) AS examples, count(*) OVER () AS classes
FROM bank_transactions WHERE rule_based_label <> 'Other' GROUP BY rule_based_label
"""


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the current labels with the latest saved model's label ids. Unknown labels get a null id."""
    encoded = datasets.encode_for_newest_model(
        spark,
        TRANSACTIONS.path_in(data_dir),
        RUN_LABELS.path_in(data_dir),
        new_work_folder(spark, "encode"),
    )
    return encoded.drop("text")


ENCODE_LABELS_SQL = """
WITH dictionary AS (
    SELECT label_string, min(label_id) AS label_id FROM run_labels
    WHERE run_id = (SELECT max(run_id) FROM run_labels) GROUP BY label_string)
SELECT tx_id, rule_based_label AS label_string, label_id
FROM bank_transactions LEFT JOIN dictionary ON rule_based_label = dictionary.label_string
WHERE rule_based_label <> 'Other'
"""


def shuffle_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the labelled examples in a reproducible random order."""
    return ordering.shuffle_rows(
        examples.labelled_examples(TRANSACTIONS.load(spark, data_dir))
    )


def export_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the labelled examples into 90% train and 10% test, and write them out by split."""
    return datasets.export_splits(
        spark, TRANSACTIONS.path_in(data_dir), new_work_folder(spark, "splits")
    )


def map_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add character and word counts to every example using a Python batch function."""
    all_examples = examples.as_examples(TRANSACTIONS.load(spark, data_dir))
    return batches.map_batches(
        all_examples, text_lengths, "n_chars int, n_words int", reads=["text"]
    )


MAP_BATCHES_SQL = """
SELECT tx_id, rule_based_label AS label_string, description AS text,
       coalesce(length(description), 0)::INTEGER AS n_chars,
       coalesce(len(regexp_extract_all(description, '[^ ]+')), 0)::INTEGER AS n_words
FROM bank_transactions
"""


def tokenize_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize every description into readable subword tokens and model input ids."""
    return tokens.tokenize(
        _load_all_examples(spark, data_dir), _wordpiece(spark, data_dir)
    ).select(
        "tx_id",
        _join_with_spaces("pieces").alias("tokens"),
        size("pieces").alias("n_pieces"),
        _join_with_spaces("input_ids").alias("input_ids"),
        "truncated",
    )


def pad_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unlabelled rows in batches of 1,000, each padded to its longest sequence, with attention masks."""
    unlabelled = examples.unlabelled_examples(TRANSACTIONS.load(spark, data_dir)).drop(
        "label_string"
    )
    return tokens.pad_batches(unlabelled, _wordpiece(spark, data_dir)).select(
        "tx_id",
        "batch_no",
        "width",
        _join_with_spaces("input_ids").alias("input_ids"),
        _join_with_spaces("attention_mask").alias("attention_mask"),
    )


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much text per label is out of vocabulary or truncated at the maximum sequence length."""
    return tokens.vocabulary_coverage(
        _load_all_examples(spark, data_dir), _wordpiece(spark, data_dir)
    )


def model_ready_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training dataset and return it with padding stripped from the token ids."""
    dataset = datasets.model_ready_dataset(
        spark,
        TRANSACTIONS.path_in(data_dir),
        VOCABULARY.path_in(data_dir),
        new_work_folder(spark, "dataset"),
    )
    return dataset.withColumn(
        "n_tokens", expr("size(array_remove(attention_mask, 0Y))")
    ).select(
        "tx_id",
        "label_string",
        "label_id",
        "split",
        _join_with_spaces("slice(input_ids, 1, n_tokens)").alias("token_ids"),
        "n_tokens",
        size("input_ids").alias("width"),
    )


def _load_all_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_parallelism(
        examples.as_examples(TRANSACTIONS.load(spark, data_dir))
    )


def _wordpiece(spark: SparkSession, data_dir: str) -> WordPiece:
    return WordPiece.from_table(VOCABULARY.load(spark, data_dir))


def _join_with_spaces(array_expr: str) -> Column:
    return expr(f"concat_ws(' ', CAST({array_expr} AS array<string>))")
