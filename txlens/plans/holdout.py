"""The holdout split shared by training jobs, and checkpointing for epoch-based training."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from txlens.models.categoriser import label_for_id, with_label_ids
from txlens.operators.examples import indexed_class_names
from txlens.operators.metrics import (
    DEFAULT_METRICS,
    Metric,
    measure,
    with_prediction_columns,
)
from txlens.operators.splits import (
    TEST,
    TRAIN,
    count_test_rows,
    in_split,
    compute_split_boundaries,
    train_test_split,
)
from txlens.plans.snapshots import labelled_snapshot, labelled_table
from txlens.sources.files import HadoopPath
from txlens.sources.stored import Metadata, VersionedTable
from txlens.sources.tables import Source


class Holdout:
    """A working directory's labelled snapshot, with its label index and train/test split.

    Properties are evaluated lazily, so a job whose results are already saved computes none of them. The
    label index and split boundaries are cached in ``folder/holdout`` for later jobs on the same snapshot.
    ``settings`` holds every input that determines the split.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        folder: str,
        test_share: float,
        seed: int,
    ):
        self._examples = labelled_snapshot(spark, source, folder)
        # Version directory names are unique, so a model from another working directory never matches this snapshot.
        snapshot_dirs = list(labelled_table(spark, folder).version().folders)
        self.settings = {
            "snapshot": snapshot_dirs,
            "test_share": test_share,
            "seed": seed,
        }
        self._facts = HadoopPath(spark, f"{folder}/holdout") / snapshot_dirs[-1]

    @cached_property
    def labels(self) -> list[str]:
        """Class names, indexed before splitting so that classes found only in the test set also get an id."""
        return self._remembered("labels", lambda: indexed_class_names(self._examples))

    @cached_property
    def rows(self) -> DataFrame:
        """All examples, with a ``split`` column."""
        test_share = self.settings["test_share"]
        seed = self.settings["seed"]
        boundaries = self._remembered(
            f"cuts-{test_share}-{seed}",
            lambda: compute_split_boundaries(self._examples, test_share, seed),
        )
        return train_test_split(self._examples, test_share, seed, boundaries)

    @cached_property
    def sizes(self) -> dict[str, int]:
        """Row counts per split, keyed by ``train_rows`` and ``test_rows``."""
        total_count = self._examples.count()
        test_count = count_test_rows(total_count, self.settings["test_share"])
        return {"train_rows": total_count - test_count, "test_rows": test_count}

    @property
    def train(self) -> DataFrame:
        """The training set."""
        return self.rows.where(in_split(TRAIN))

    @property
    def test(self) -> DataFrame:
        """The test set, held out for evaluation."""
        return self.rows.where(in_split(TEST))

    def _remembered(self, name: str, compute: Callable[[], list]) -> list:
        cache_file = self._facts / f"{name}.json"
        if not cache_file.exists():
            cache_file.create(json.dumps(compute()).encode())
        return json.loads(cache_file.read())


class TrainingCurve:
    """Track per-epoch checkpoints and evaluation metrics.

    ``folder/epoch-<n>`` holds each epoch's model and test predictions, and ``folder/curve`` holds its scores,
    with one column per entry in ``metrics``. An epoch is complete once its scores are written, so an
    interrupted job repeats only the incomplete epoch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        holdout: Holdout,
        settings: Metadata,
        metrics: Mapping[str, Metric] = DEFAULT_METRICS,
    ):
        self._folder = folder
        self._holdout = holdout
        self._metrics = metrics
        self._table = VersionedTable(spark, f"{folder}/curve")
        self._settings = {**holdout.settings, **settings, "metrics": list(metrics)}
        progress = self._table.notes()
        if progress and progress["trained_with"] != self._settings:
            raise ValueError(
                f"{folder} holds epochs trained with other settings: {progress['trained_with']}"
            )
        self.finished: int = progress.get("epochs", 0)

    def model_path(self, epoch: int) -> str:
        """Return the epoch's checkpoint path. Save the model there before calling ``record``."""
        return f"{self._folder}/epoch-{epoch}/model"

    def record(self, epoch: int, outputs: DataFrame) -> None:
        """Write predictions and metrics from the test set ``logits``, and mark the epoch complete."""
        labels = self._holdout.labels
        encoded_predictions = with_prediction_columns(
            with_label_ids(outputs.select("tx_id", "label_string", "logits"), labels)
        )
        predictions = VersionedTable(
            outputs.sparkSession, f"{self._folder}/epoch-{epoch}/predictions"
        ).replace(
            encoded_predictions.withColumn(
                "predicted_label", label_for_id("predicted_id", labels)
            )
        )
        scores = measure(predictions, (), self._metrics).select(
            lit(epoch).alias("epoch"),
            *(
                lit(size).cast("bigint").alias(name)
                for name, size in self._holdout.sizes.items()
            ),
            *(
                F.max(when(col("metric") == name, col("metric_value"))).alias(name)
                for name in self._metrics
            ),
        )
        self._table.append(scores, {"trained_with": self._settings, "epochs": epoch})
        self.finished = epoch

    def read(self) -> DataFrame:
        """Return one row of metrics per completed epoch, ordered by epoch."""
        return self._table.read().orderBy("epoch")
