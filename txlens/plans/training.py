"""Categoriser training jobs: single fit, per-epoch training, hyperparameter tuning and retraining after review."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from txlens.functions.draws import DEFAULT_SEED
from txlens.models import naive_bayes, softmax
from txlens.models.categoriser import Categoriser, unpack_classification
from txlens.operators.decisions import get_effective_decisions, with_decided_label
from txlens.operators.examples import (
    class_names,
    labelled_examples,
    unlabelled_examples,
)
from txlens.operators.metrics import DEFAULT_METRICS, Metric, label_f1_scores
from txlens.operators.partitioning import ensure_min_parallelism
from txlens.operators.splits import TEST, TEST_SHARE, TRAIN, in_split, train_test_split
from txlens.plans.holdout import TrainingCurve, Holdout
from txlens.session import run_concurrently
from txlens.sources.scratch import materialise
from txlens.sources.stored import VersionedTable
from txlens.sources.tables import Source, read_decisions, read_descriptions

MODEL_FAMILIES = {"naive-bayes": naive_bayes.fit, "softmax": softmax.fit}
DEFAULT_MODEL_FAMILY = "naive-bayes"
WEIGHT_DECAYS = (0.0001, 0.001, 0.01, 0.1)


@dataclass(frozen=True)
class TrainingResult:
    """A saved model with its test metrics (``examples`` and ``f1``), holdout split and test predictions."""

    model: Categoriser
    metrics: DataFrame
    holdout: Holdout
    test_predictions: DataFrame

    def predictions(self) -> DataFrame:
        """Return the saved model's predictions for all labelled rows, reusing the stored test predictions."""
        return predict_labels(self.model, self.holdout.train).unionByName(
            self.test_predictions
        )


def predict_labels(model: Categoriser, examples: DataFrame) -> DataFrame:
    """Add ``predicted_label`` and ``score`` to the examples and drop ``text``."""
    return unpack_classification(model.classify(examples), "predicted_label").drop(
        "text"
    )


def train_categoriser(
    spark: SparkSession,
    source: Source,
    folder: str,
    seed: int = DEFAULT_SEED,
    test_share: float = TEST_SHARE,
    model_path: str | None = None,
    family: str = DEFAULT_MODEL_FAMILY,
) -> TrainingResult:
    """Train on the labelled snapshot, save the model, and write its test metrics to ``folder/metrics``.

    ``family`` is 'naive-bayes' (a single pass over the text) or 'softmax' (better-calibrated scores).
    The model is saved to ``model_path``, by default ``folder/model``. An existing model trained on the same
    snapshot and settings is reused. Test predictions are written to ``folder/test_predictions``.
    """
    if family not in MODEL_FAMILIES:
        raise ValueError(
            f"family must be one of {list(MODEL_FAMILIES)}, got {family!r}"
        )
    holdout = Holdout(spark, source, folder, test_share, seed)
    model_path = model_path or f"{folder}/model"
    settings = {**holdout.settings, "family": family}
    if VersionedTable(spark, model_path).notes().get("trained_with") == settings:
        model = Categoriser.load(spark, model_path)
    else:
        model = MODEL_FAMILIES[family](holdout.train, holdout.labels).save(
            model_path, {"trained_with": settings}
        )
    metadata = {"model": model.origin}
    test_predictions = VersionedTable(spark, f"{folder}/test_predictions").build_once(
        lambda: predict_labels(model, holdout.test), notes=metadata
    )
    metrics = VersionedTable(spark, f"{folder}/metrics").build_once(
        lambda: label_f1_scores(test_predictions), notes=metadata
    )
    return TrainingResult(model, metrics, holdout, test_predictions)


def training_curve(
    spark: SparkSession,
    source: Source,
    folder: str,
    epochs: int = softmax.EPOCHS,
    weight_decay: float = softmax.WEIGHT_DECAY,
    seed: int = DEFAULT_SEED,
    test_share: float = TEST_SHARE,
    *,
    metrics: Mapping[str, Metric] = DEFAULT_METRICS,
) -> DataFrame:
    """Train softmax regression and return the weighted F1 on the test set after each epoch.

    Pass ``metrics`` to compute custom metrics. A rerun resumes from the last completed epoch's checkpoint.
    """
    holdout = Holdout(spark, source, folder, test_share, seed)
    curve = TrainingCurve(
        spark, folder, holdout, {"weight_decay": weight_decay}, metrics
    )
    if curve.finished < epochs:
        train_set = softmax.TrainingSet.of(holdout.train, holdout.labels)
        test_set = materialise(holdout.test)
        checkpoint_path = curve.model_path(curve.finished)
        model = (
            Categoriser.load(spark, checkpoint_path)
            if curve.finished
            else softmax.initialise_model(train_set)
        )
        for epoch in range(curve.finished + 1, epochs + 1):
            model = softmax.run_epoch(model, train_set, weight_decay).model.save(
                curve.model_path(epoch)
            )
            curve.record(epoch, model.with_logits(test_set))
    return curve.read()


def tune_weight_decay(
    spark: SparkSession,
    source: Source,
    folder: str,
    weight_decays: Sequence[float] = WEIGHT_DECAYS,
    seed: int = DEFAULT_SEED,
    test_share: float = TEST_SHARE,
) -> DataFrame:
    """Fit to convergence on the full vocabulary for each weight decay, and save the best model to ``folder/model``.

    Trials run concurrently on the same split. Their test predictions are written to
    ``folder/trial-<n>`` and their metrics to ``folder/trials``. Ties are broken by lowest trial number.
    """
    holdout = Holdout(spark, source, folder, test_share, seed)
    train_set = softmax.TrainingSet.of(holdout.train, holdout.labels)
    test_set = materialise(holdout.test.drop("split"))
    decays_by_trial = dict(enumerate(weight_decays, start=1))

    def run_trial(trial: int) -> tuple[Categoriser, float]:
        model = softmax.fit_to_convergence(train_set, decays_by_trial[trial])
        predictions = VersionedTable(spark, f"{folder}/trial-{trial}").replace(
            predict_labels(model, test_set)
        )
        return model, label_f1_scores(predictions).first().f1

    results = dict(
        zip(decays_by_trial, run_concurrently(spark, run_trial, decays_by_trial))
    )
    best_trial = max(results, key=lambda trial: results[trial][1])
    settings = {**holdout.settings, "weight_decay": decays_by_trial[best_trial]}
    results[best_trial][0].save(f"{folder}/model", {"trained_with": settings})
    trial_rows = [
        {
            "trial": trial,
            "weight_decay": float(decays_by_trial[trial]),
            **holdout.sizes,
            "f1": f1,
            "chosen": trial == best_trial,
        }
        for trial, (_, f1) in results.items()
    ]
    trials = spark.createDataFrame(pa.Table.from_pylist(trial_rows)).withColumn(
        "trial", expr("int(trial)")
    )
    return VersionedTable(spark, f"{folder}/trials").replace(trials.coalesce(1))


def retrain_with_reviews(
    spark: SparkSession,
    source: Source,
    decisions: Source,
    folder: str,
    seed: int = DEFAULT_SEED,
    test_share: float = TEST_SHARE,
) -> DataFrame:
    """Train models with and without reviewed rows, and compare them on held-out reviewed rows.

    Writes the models to ``folder/old_model`` and ``folder/new_model``, their predictions for every reviewed row
    to ``folder/comparison``, and their test metrics to ``folder/comparison_metrics``.
    """
    transactions = read_descriptions(spark, source)
    effective_decisions = get_effective_decisions(
        transactions, read_decisions(spark, decisions)
    )
    with_decisions = with_decided_label(
        unlabelled_examples(transactions), effective_decisions, "inner"
    )
    reviewed = materialise(
        with_decisions.selectExpr("tx_id", "decided_label AS label_string", "text")
    )
    reviewed = train_test_split(reviewed, test_share, seed)

    labelled = labelled_examples(transactions)
    word_counts = naive_bayes.WordCounts.of(
        ensure_min_parallelism(labelled), class_names(labelled)
    )
    old_model = word_counts.model().save(f"{folder}/old_model")
    new_model = (
        word_counts.plus(reviewed.where(in_split(TRAIN)))
        .model()
        .save(f"{folder}/new_model")
    )

    predictions = unpack_classification(
        new_model.classify(
            unpack_classification(old_model.classify(reviewed), "old_label")
        ),
        "new_label",
    )
    comparison = VersionedTable(spark, f"{folder}/comparison").replace(
        predictions.drop("text", "score")
    )
    predictions_by_model = comparison.where(in_split(TEST)).selectExpr(
        "label_string",
        "stack(2, 'old', old_label, 'new', new_label) AS (model, predicted_label)",
    )
    VersionedTable(spark, f"{folder}/comparison_metrics").replace(
        label_f1_scores(predictions_by_model, ["model"])
    )
    return comparison
