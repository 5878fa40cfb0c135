"""Training data for models outside Spark: splits, class numbers and token ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txlens.functions.draws import DEFAULT_SEED
from txlens.functions.wordpiece import MAX_LENGTH, WordPiece
from txlens.operators.examples import (
    encode_labels,
    label_index,
    labelled_examples,
    get_latest_label_dictionary,
)
from txlens.operators.splits import TEST_SHARE, train_test_split
from txlens.operators.tokens import pad_to_multiple
from txlens.plans.snapshots import labelled_snapshot
from txlens.sources.exported import Export
from txlens.sources.stored import VersionedTable
from txlens.sources.tables import RUN_LABELS, VOCABULARY, Source, read_descriptions


def export_splits(
    spark: SparkSession,
    source: Source,
    path: str,
    test_share: float = TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Export the labelled examples as plain Parquet, in ``path/split=train`` and ``path/split=test``.

    A rerun replaces both, and the folder never holds the train rows of one draw with the test rows of another.
    """
    examples = labelled_examples(read_descriptions(spark, source))
    split = train_test_split(examples, test_share, seed)
    return Export(spark, path).replace(
        split, ["split"], {"test_share": test_share, "seed": seed}
    )


def model_ready_dataset(
    spark: SparkSession,
    source: Source,
    vocabulary: Source,
    folder: str,
    max_length: int = MAX_LENGTH,
    test_share: float = TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Export a transformer's training input as ``folder/dataset``, with ``folder/label_index`` beside it.

    Each labelled example gets its ``split``, ``label_id``, padded ``input_ids`` and ``attention_mask``.
    """
    wordpiece = WordPiece.from_table(VOCABULARY.read(spark, vocabulary), max_length)
    examples = labelled_snapshot(spark, source, folder)
    split = train_test_split(examples, test_share, seed)
    index = VersionedTable(spark, f"{folder}/label_index").replace(
        label_index(examples)
    )
    dataset = pad_to_multiple(encode_labels(split, index), wordpiece)
    notes = {"test_share": test_share, "seed": seed, "max_length": max_length}
    return Export(spark, f"{folder}/dataset").replace(dataset, ["split"], notes)


def encode_for_newest_model(
    spark: SparkSession,
    source: Source,
    run_labels: Source,
    folder: str,
    strict: bool = False,
) -> DataFrame:
    """Encode today's labels with the newest saved dictionary, and set aside the rows it cannot encode.

    Those go to ``folder/unknown_labels`` and keep a null ``label_id``. With ``strict`` they fail the job.
    """
    examples = labelled_examples(read_descriptions(spark, source))
    encoded = encode_labels(
        examples,
        get_latest_label_dictionary(RUN_LABELS.read(spark, run_labels)),
        strict,
    )
    VersionedTable(spark, f"{folder}/unknown_labels").replace(
        encoded.where("label_id IS NULL").drop("label_id")
    )
    return encoded
