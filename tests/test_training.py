"""Tests for training jobs: held-out accuracy, saved artifacts and failure recovery."""

from collections import Counter

import pytest

from tests.support import (
    Stop,
    assert_same_rows,
    create_df,
    select,
    inject_failure_before_commit,
    stored,
    make_transaction,
    weighted_f1,
)
from txlens.models.categoriser import Categoriser
from txlens.operators import metrics
from txlens.plans import backtests, training
from txlens.queries.datasets import LABEL_INDEX_SQL, LABELLED_SNAPSHOT_SQL
from txlens.queries.review import RELABELLED_ROWS_SQL
from txlens.sources.stored import VersionedTable
from txlens.sources.tables import TRANSACTIONS


def compute_f1(rows, prediction_col="predicted_label"):
    return weighted_f1((row.label_string, row[prediction_col]) for row in rows)


def ids_and_labels(rows):
    return sorted(row[:2] for row in rows)


@pytest.mark.parametrize("family", training.MODEL_FAMILIES)
def test_trained_model_is_accurate_and_saved_with_label_index_and_metrics(
    spark, medium_dir, folder, family
):
    training_run = training.train_categoriser(
        spark, TRANSACTIONS.path_in(medium_dir), folder, family=family
    )
    rows = training_run.predictions().collect()
    test_rows = [row for row in rows if row.split == "test"]
    assert ids_and_labels(rows) == ids_and_labels(
        select(medium_dir, LABELLED_SNAPSHOT_SQL)
    )
    assert len(test_rows) == -(-len(rows) // 10) and compute_f1(test_rows) >= 0.9
    assert all(1 / len(training_run.model.labels) <= row.score <= 1 for row in rows)
    assert_same_rows(
        stored(spark, f"{folder}/metrics").collect(),
        [(len(test_rows), compute_f1(test_rows))],
    )
    label_index = dict(row[:2] for row in select(medium_dir, LABEL_INDEX_SQL))
    assert (
        VersionedTable(spark, f"{folder}/model").notes()["label_index"] == label_index
    )


def test_saved_model_is_reused_only_for_same_seed(spark, awkward_dir, folder):
    runs = [
        training.train_categoriser(
            spark, TRANSACTIONS.path_in(awkward_dir), folder, seed
        )
        for seed in (1, 1, 2)
    ]
    assert [run.model.origin["version"] for run in runs] == [1, 1, 2]
    assert VersionedTable(spark, f"{folder}/metrics").version().number == 2


def test_model_trained_on_different_snapshot_is_not_reused(spark, tmp_path):
    for label in ("Cafe", "Fuel"):
        source = create_df(
            spark,
            TRANSACTIONS,
            [make_transaction("t1", label), make_transaction("t2", label)],
        )
        training_run = training.train_categoriser(
            spark, source, f"{tmp_path}/{label}", model_path=f"{tmp_path}/model"
        )
        assert training_run.model.labels == [label]


def test_training_curve_reports_custom_metrics(spark, small_dir, folder):
    metric_fns = {"loss": metrics.mean_loss, "accuracy": metrics.accuracy}
    epoch_1, epoch_2 = training.training_curve(
        spark, TRANSACTIONS.path_in(small_dir), folder, 2, metrics=metric_fns
    ).collect()
    assert list(epoch_1.asDict()) == [
        "epoch",
        "train_rows",
        "test_rows",
        "loss",
        "accuracy",
    ]
    predictions = stored(spark, f"{folder}/epoch-2/predictions").collect()
    num_correct = sum(row.predicted_label == row.label_string for row in predictions)
    assert epoch_2.loss < epoch_1.loss and epoch_2.accuracy == pytest.approx(
        num_correct / epoch_2.test_rows
    )


def test_training_curve_resumes_from_completed_epochs_after_failure(
    spark, small_dir, folder, monkeypatch
):
    source = TRANSACTIONS.path_in(small_dir)
    inject_failure_before_commit(monkeypatch, "curve", after=2)
    with pytest.raises(Stop):
        training.training_curve(spark, source, folder)
    assert sorted(row.epoch for row in stored(spark, f"{folder}/curve").collect()) == [
        1,
        2,
    ]

    curve = training.training_curve(spark, source, folder).collect()
    assert [row.epoch for row in curve] == [1, 2, 3, 4, 5]
    assert curve[0].f1 < curve[2].f1 and curve[4].f1 >= 0.85
    assert [
        VersionedTable(spark, f"{folder}/epoch-{n}/model").version().number
        for n in (1, 2)
    ] == [1, 1]
    for row in curve:
        predictions = stored(spark, f"{folder}/epoch-{row.epoch}/predictions").collect()
        assert (row.test_rows, row.f1) == (
            len(predictions),
            pytest.approx(compute_f1(predictions)),
        )
        assert row.test_rows == -(-(row.train_rows + row.test_rows) // 10)
    with pytest.raises(ValueError, match="other settings"):
        training.training_curve(spark, source, folder, seed=1)


def test_tuning_saves_model_from_best_trial(spark, small_dir, folder):
    trials = sorted(
        training.tune_weight_decay(
            spark, TRANSACTIONS.path_in(small_dir), folder
        ).collect()
    )
    assert [row[:2] for row in trials] == [(1, 0.0001), (2, 0.001), (3, 0.01), (4, 0.1)]
    best_trial = max(trials, key=lambda row: row.f1)
    assert [row for row in trials if row.chosen] == [
        best_trial
    ] and best_trial.f1 >= 0.85
    for row in trials:
        assert row.f1 == pytest.approx(
            compute_f1(stored(spark, f"{folder}/trial-{row.trial}").collect())
        )
    best_predictions = stored(spark, f"{folder}/trial-{best_trial.trial}")
    test_df = stored(spark, f"{folder}/labelled").join(
        best_predictions, "tx_id", "left_semi"
    )
    saved_model = Categoriser.load(spark, f"{folder}/model")
    assert_same_rows(
        training.predict_labels(saved_model, test_df).collect(),
        best_predictions.collect(),
    )


def test_cross_validation_covers_every_row_and_scores_each_fold(
    spark, small_dir, folder
):
    rows = backtests.cross_validate(
        spark, TRANSACTIONS.path_in(small_dir), folder
    ).collect()
    assert ids_and_labels(rows) == ids_and_labels(
        select(small_dir, LABELLED_SNAPSHOT_SQL)
    )
    fold_sizes = Counter(row.fold for row in rows)
    assert (
        max(fold_sizes.values()) - min(fold_sizes.values()) <= 1
        and compute_f1(rows) >= 0.85
    )
    expected_metrics = [
        (fold, fold_sizes[fold], compute_f1(row for row in rows if row.fold == fold))
        for fold in range(5)
    ]
    assert_same_rows(
        stored(spark, f"{folder}/fold_metrics").collect(), expected_metrics
    )


def test_cross_validation_does_not_leak_held_out_rows(spark, folder):
    unique_labels_df = create_df(
        spark, TRANSACTIONS, [make_transaction(name, name, name) for name in "abcdef"]
    )
    rows = backtests.cross_validate(spark, unique_labels_df, folder, folds=2).collect()
    fold_by_label = {row.label_string: row.fold for row in rows}
    assert all(
        fold_by_label[row.predicted_label] != row.fold
        and row.score == pytest.approx(1 / 3)
        for row in rows
    )


def test_forward_test_is_accurate_on_latest_three_months(spark, small_dir, folder):
    rows = backtests.forward_test(
        spark, TRANSACTIONS.path_in(small_dir), folder
    ).collect()
    latest_months_sql = """
        SELECT tx_id, strftime(tx_date, '%Y-%m') AS timebucket, rule_based_label FROM bank_transactions
        WHERE rule_based_label <> 'Other' AND tx_date IS NOT NULL
        QUALIFY dense_rank() OVER (ORDER BY timebucket DESC) <= 3"""
    assert_same_rows([row[:3] for row in rows], select(small_dir, latest_months_sql))
    assert compute_f1(rows) >= 0.8
    assert stored(spark, f"{folder}/month_metrics").count() == 3


def test_forward_test_trains_only_on_earlier_months(spark, folder):
    transactions = [
        make_transaction("t1", "Cafe", "corner", date="2022-01-31 23:59:59.999999"),
        make_transaction("t2", "Fuel", "corner", date="2022-02-01"),
        make_transaction("t3", "Fuel", "corner", date="2022-02-02"),
        make_transaction("t4", "Cafe", None, date="2022-06-01"),
        make_transaction("t5", "Utilities", "corner", date=None),
    ]
    rows = backtests.forward_test(
        spark, create_df(spark, TRANSACTIONS, transactions), folder
    ).collect()
    assert {row.tx_id: row.predicted_label for row in rows} == {
        "t1": None,
        "t2": "Cafe",
        "t3": "Cafe",
        "t4": "Fuel",
    }


def test_retraining_with_reviews_improves_accuracy_and_retains_old_model(
    spark, medium_dir, folder
):
    decisions_path = f"{medium_dir}/review_decisions.parquet"
    rows = training.retrain_with_reviews(
        spark, TRANSACTIONS.path_in(medium_dir), decisions_path, folder
    ).collect()
    assert ids_and_labels(rows) == ids_and_labels(
        select(medium_dir, RELABELLED_ROWS_SQL)
    )
    test_rows = [row for row in rows if row.split == "test"]
    old_correct, new_correct = (
        sum(row[name] == row.label_string for row in test_rows)
        for name in ("old_label", "new_label")
    )
    assert (
        len(test_rows) == -(-len(rows) // 10)
        and new_correct > old_correct
        and new_correct >= 0.75 * len(test_rows)
    )
    expected_metrics = [
        (name, len(test_rows), compute_f1(test_rows, f"{name}_label"))
        for name in ("old", "new")
    ]
    assert_same_rows(
        stored(spark, f"{folder}/comparison_metrics").collect(), expected_metrics
    )
    old_model, new_model = (
        Categoriser.load(spark, f"{folder}/{name}_model") for name in ("old", "new")
    )
    assert (
        old_model.labels == new_model.labels
        and old_model.weights.table.count() < new_model.weights.table.count()
    )


def test_forward_test_without_dated_labelled_rows_returns_empty_df_with_schema(
    spark, folder
):
    rows = [make_transaction("t1", "Cafe", date=None), make_transaction("t2", "Other")]
    result = backtests.forward_test(spark, create_df(spark, TRANSACTIONS, rows), folder)
    assert result.dtypes == [
        (name, "string")
        for name in ("tx_id", "timebucket", "label_string", "predicted_label")
    ]
    assert result.isEmpty()
