"""Persist a categoriser's logits for later evaluation and comparison across runs."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from txlens.functions.draws import DEFAULT_SEED
from txlens.models.categoriser import with_label_ids
from txlens.operators.evaluation import class_scores
from txlens.operators.splits import TEST_SHARE
from txlens.plans.snapshots import unlabelled_snapshot
from txlens.plans.training import DEFAULT_MODEL_FAMILY, train_categoriser
from txlens.sources.stored import Metadata, VersionedTable
from txlens.sources.tables import (
    EVAL_LOGITS,
    RUN_LABELS,
    SCORING_LOGITS,
    Source,
    TableSpec,
)


def record_run(
    spark: SparkSession,
    source: Source,
    folder: str,
    runs: str,
    run_id: int,
    family: str = DEFAULT_MODEL_FAMILY,
    seed: int = DEFAULT_SEED,
    test_share: float = TEST_SHARE,
) -> DataFrame:
    """Train a categoriser in ``folder``, append its outputs to the run tables, and return per-class metrics.

    The ``runs`` folder contains ``run_labels``, ``eval_logits`` (test rows) and ``scoring_logits`` (unlabelled
    rows), which feed the evaluation reports and review queues. Newer runs must have a higher ``run_id``.
    Appends are idempotent per table and run, so retrying after an interruption writes only what is missing.
    """
    training_result = train_categoriser(
        spark, source, folder, seed, test_share, family=family
    )
    model = training_result.model

    def build_label_dictionary() -> DataFrame:
        label_ids = pa.array(range(len(model.labels)), pa.int32())
        return spark.createDataFrame(
            pa.table({"label_id": label_ids, "label_string": model.labels})
        ).coalesce(1)

    def build_eval_logits() -> DataFrame:
        return model.with_logits(
            with_label_ids(training_result.holdout.test, model.labels)
        ).withColumn("epoch", lit(1))

    def build_scoring_logits() -> DataFrame:
        return model.with_logits(unlabelled_snapshot(spark, source, folder))

    # Write the label dictionary first so readers never see logits they cannot decode.
    run_labels, eval_logits, _ = (
        _append_run_if_absent(
            VersionedTable(spark, spec.path_in(runs)),
            spec,
            run_id,
            model.origin,
            build_rows,
        )
        for spec, build_rows in (
            (RUN_LABELS, build_label_dictionary),
            (EVAL_LOGITS, build_eval_logits),
            (SCORING_LOGITS, build_scoring_logits),
        )
    )
    return class_scores(eval_logits.where(col("run_id") == run_id), run_labels)


def _append_run_if_absent(
    table: VersionedTable,
    spec: TableSpec,
    run_id: int,
    model_origin: Metadata,
    build_rows: Callable[[], DataFrame],
) -> DataFrame:
    """Append a run's rows if absent and return the table. The table metadata maps each run to its model."""
    if table.holds_other_files():
        raise ValueError(
            f"{table.location.uri} holds a table that was not written by this job"
        )
    models_by_run = table.notes().get("models", {})
    if str(run_id) not in models_by_run:
        run_rows = (
            build_rows()
            .withColumn("run_id", lit(run_id).cast("bigint"))
            .select(*spec.columns)
        )
        table.append(run_rows, {"models": {**models_by_run, str(run_id): model_origin}})
    elif models_by_run[str(run_id)] != model_origin:
        raise ValueError(
            f"run {run_id} was recorded from another model: {models_by_run[str(run_id)]}"
        )
    return table.read()
