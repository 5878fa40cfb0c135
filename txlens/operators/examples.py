"""Build text classification examples and encode their labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from txlens.functions.labels import is_labelled, is_unlabelled
from txlens.operators.partitioning import broadcast_if_small

MAX_CLASSES = 10_000


class UnknownLabelError(ValueError):
    """Raised when a row's label is missing from the label dictionary or the training data."""


def as_examples(transactions: DataFrame, *extra_columns: Column) -> DataFrame:
    """Project transactions to ``(tx_id, label_string, text)`` plus any ``extra_columns``."""
    renamed_columns = expr("rule_based_label AS label_string"), expr(
        "description AS text"
    )
    return transactions.select("tx_id", *renamed_columns, *extra_columns)


def labelled_examples(transactions: DataFrame) -> DataFrame:
    """Return all labelled examples for training, including categories excluded from the spend report."""
    return as_examples(transactions.where(is_labelled()))


def unlabelled_examples(transactions: DataFrame) -> DataFrame:
    """Return the unlabelled examples for scoring and review."""
    return as_examples(transactions.where(is_unlabelled()))


def label_index(examples: DataFrame) -> DataFrame:
    """Index labels from 0 in order of first appearance, with each class's size and the number of classes."""
    first_tx_id = F.min("tx_id").alias("first_tx_id")
    class_size = count("*").alias("examples")
    return (
        examples.groupBy("label_string")
        .agg(first_tx_id, class_size)
        .selectExpr(
            "label_string",
            "row_number() OVER (ORDER BY first_tx_id) - 1 AS label_id",
            "first_tx_id",
            "examples",
            "count(*) OVER () AS classes",
        )
    )


def class_names(examples: DataFrame) -> list[str]:
    """Return the distinct labels in code point order, for a model with one output per class."""
    return _listed(examples.select("label_string").distinct().orderBy("label_string"))


def indexed_class_names(examples: DataFrame) -> list[str]:
    """Return the distinct labels in the order assigned by ``label_index``."""
    return _listed(label_index(examples).orderBy("label_id"))


def get_latest_label_dictionary(run_labels: DataFrame) -> DataFrame:
    """Return the ``(label_id, label_string)`` entries saved with the latest training run."""
    latest_run_id = run_labels.agg(F.max("run_id")).scalar()
    return run_labels.where(col("run_id") == latest_run_id).select(
        "label_id", "label_string"
    )


def encode_labels(
    examples: DataFrame, dictionary: DataFrame, strict: bool = False
) -> DataFrame:
    """Add ``label_id`` from the dictionary, using the smallest id if a label has duplicate entries.

    Unknown labels map to null, or are reported in an ``UnknownLabelError`` if ``strict`` is set.
    """
    label_ids = dictionary.groupBy("label_string").agg(
        F.min("label_id").alias("label_id")
    )
    joined = examples.join(broadcast_if_small(label_ids), "label_string", "left")
    if strict:
        unknown_labels = (
            joined.where("label_id IS NULL").select("label_string").distinct().take(20)
        )
        if unknown_labels:
            raise UnknownLabelError(
                f"the dictionary lacks the labels {[label for (label,) in unknown_labels]}"
            )
    return joined.select(*examples.columns, "label_id")


def decode_labels(
    rows: DataFrame,
    dictionary: DataFrame,
    label_id: str = "label_id",
    name: str = "label_string",
) -> DataFrame:
    """Look up the label for the ``label_id`` column and add it as ``name``. Unknown ids map to null.

    If the dictionary has a ``run_id`` column, label ids are scoped to each run.
    """
    run_keys = ["run_id"] if "run_id" in dictionary.columns else []
    lookup = dictionary.selectExpr(
        *run_keys, f"label_id AS {label_id}", f"label_string AS {name}"
    )
    return rows.join(broadcast_if_small(lookup), [*run_keys, label_id], "left").select(
        *rows.columns, name
    )


def _listed(classes: DataFrame) -> list[str]:
    label_rows = classes.take(MAX_CLASSES + 1)
    if len(label_rows) > MAX_CLASSES:
        raise ValueError(
            f"more than {MAX_CLASSES} distinct labels: the label column holds no categories"
        )
    return [row.label_string for row in label_rows]
