"""Categorise transactions with a user-supplied pretrained transformer in ONNX format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from txlens.functions import logits
from txlens.functions.draws import DEFAULT_SEED
from txlens.models.categoriser import unpack_classification
from txlens.models.head import WEIGHT_DECAY, ClassificationHead
from txlens.models.pretrained import ModelFile, OnnxTransformer
from txlens.operators.examples import decode_labels, get_latest_label_dictionary
from txlens.operators.metrics import label_f1_scores
from txlens.operators.partitioning import colocate_by_text
from txlens.operators.splits import TEST, TEST_SHARE, TRAIN, in_split
from txlens.plans.holdout import Holdout
from txlens.plans.snapshots import unlabelled_snapshot
from txlens.sources.stored import VersionedTable
from txlens.sources.tables import RUN_LABELS, VOCABULARY, Source


def score_with_transformer(
    spark: SparkSession,
    model: ModelFile,
    source: Source,
    vocabulary: Source,
    run_labels: Source,
    folder: str,
) -> DataFrame:
    """Classify the unlabelled snapshot with a fine-tuned model and write it to ``folder/transformer_scored``.

    Label ids are decoded using the latest run in ``run_labels``. A model that doesn't output exactly one logit
    per label is rejected before any transactions are read.
    """
    classifier = OnnxTransformer(spark, model, VOCABULARY.read(spark, vocabulary))
    label_dictionary = get_latest_label_dictionary(RUN_LABELS.read(spark, run_labels))
    classifier.require_logits(label_dictionary.count())
    examples = unlabelled_snapshot(spark, source, folder)
    top_class_columns = {"label_id": logits.argmax(), "score": logits.max_probability()}
    decoded = decode_labels(
        classifier.run(examples, "logits").withColumns(top_class_columns),
        label_dictionary,
        name="label",
    )
    scored = decoded.select(
        *examples.columns, struct("label", "score").alias("classification")
    )
    return VersionedTable(spark, f"{folder}/transformer_scored").replace(
        scored, notes={"model": classifier.digest}
    )


def train_encoder_head(
    spark: SparkSession,
    model: ModelFile,
    source: Source,
    vocabulary: Source,
    folder: str,
    weight_decay: float = WEIGHT_DECAY,
    seed: int = DEFAULT_SEED,
    test_share: float = TEST_SHARE,
) -> DataFrame:
    """Fit a classification head on a pretrained encoder, then use both to classify the unlabelled snapshot.

    The encoder is frozen, so the labelled texts are embedded once and stored in ``folder/embeddings``.
    The head is saved to ``folder/head``, its test weighted F1 to ``folder/head_metrics`` and the returned
    rows to ``folder/head_scored``. A rerun with the same settings reuses completed outputs.
    """
    encoder = OnnxTransformer(spark, model, VOCABULARY.read(spark, vocabulary))
    holdout = Holdout(spark, source, folder, test_share, seed)
    embedding_settings = {"encoder": encoder.digest, **holdout.settings}

    def embed(examples: DataFrame) -> DataFrame:
        return encoder.run(colocate_by_text(examples), "embedding")

    embeddings = VersionedTable(spark, f"{folder}/embeddings").build_once(
        lambda: embed(holdout.rows).drop("text"), ["split"], embedding_settings
    )
    settings = {**embedding_settings, "weight_decay": weight_decay}
    head_path = f"{folder}/head"
    if VersionedTable(spark, head_path).notes() != settings:
        ClassificationHead.fit(
            embeddings.where(in_split(TRAIN)), holdout.labels, weight_decay
        ).save(spark, head_path, settings)
    head = ClassificationHead.load(spark, head_path)
    test_predictions = unpack_classification(
        head.classify(embeddings.where(in_split(TEST))), "predicted_label"
    )
    VersionedTable(spark, f"{folder}/head_metrics").build_once(
        lambda: label_f1_scores(test_predictions), notes=settings
    )
    return VersionedTable(spark, f"{folder}/head_scored").build_once(
        lambda: head.classify(embed(unlabelled_snapshot(spark, source, folder))),
        notes=settings,
    )
