"""Test recording the model runs used by evaluation reports and the review queue."""

import pytest

from tests.support import (
    Stop,
    assert_same_rows,
    inject_failure_before_commit,
    stored,
    write_rows,
)
from txlens.models.categoriser import unpack_classification
from txlens.operators import evaluation, suggestions
from txlens.plans import labelling
from txlens.plans.runs import record_run
from txlens.sources.tables import EVAL_LOGITS, RUN_LABELS, SCORING_LOGITS, TRANSACTIONS


def test_recorded_logits_reproduce_model_metrics_and_suggestions(
    spark, awkward_dir, folder, monkeypatch
):
    source = TRANSACTIONS.path_in(awkward_dir)
    runs_dir = f"{folder}/runs"
    record_run(spark, source, folder, runs_dir, run_id=1, seed=1)
    inject_failure_before_commit(monkeypatch, "scoring_logits.parquet")
    with pytest.raises(Stop):
        record_run(spark, source, folder, runs_dir, run_id=2, seed=2)
    class_metrics = record_run(
        spark, source, folder, runs_dir, run_id=2, seed=2
    ).collect()

    run_labels, eval_logits, scoring_logits = (
        table.load(spark, runs_dir)
        for table in (RUN_LABELS, EVAL_LOGITS, SCORING_LOGITS)
    )
    num_examples, f1 = stored(spark, f"{folder}/metrics").first()
    assert (
        sum(row.true_rows for row in class_metrics) == num_examples
        and eval_logits.count() == 2 * num_examples
    )
    assert_same_rows(
        evaluation.epoch_f1(eval_logits).where("run_id = 2").collect(),
        [(2, 1, num_examples, f1)],
    )
    suggested = unpack_classification(
        labelling.suggest_categories(spark, f"{folder}/model", source, folder)
    )
    assert_same_rows(
        suggestions.get_latest_suggestions(scoring_logits, run_labels)
        .drop("margin")
        .collect(),
        suggested.select("tx_id", "suggested_label", "score").collect(),
    )
    with pytest.raises(ValueError, match="run 1 was recorded from another model"):
        record_run(spark, source, folder, runs_dir, run_id=1, seed=2)


def test_record_run_does_not_shadow_externally_written_table(
    spark, awkward_dir, tmp_path, folder
):
    write_rows(
        RUN_LABELS, f"{RUN_LABELS.path_in(tmp_path)}/part-0.parquet", [(1, 0, "Cafe")]
    )
    with pytest.raises(ValueError, match="not written by this job"):
        record_run(
            spark, TRANSACTIONS.path_in(awkward_dir), folder, str(tmp_path), run_id=2
        )
    assert RUN_LABELS.load(spark, str(tmp_path)).collect() == [(1, 0, "Cafe")]
