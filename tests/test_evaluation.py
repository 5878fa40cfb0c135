"""Tests for logit expressions, metrics and the bootstrap confidence interval."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.support import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    select,
    weighted_f1,
)
from txlens.functions import logits
from txlens.operators import evaluation, suggestions
from txlens.queries import evaluation as queries
from txlens.queries.views import EVALUATED_CTE
from txlens.sources.tables import (
    DECISIONS,
    EVAL_LOGITS,
    RUN_LABELS,
    SCORING_LOGITS,
    TRANSACTIONS,
)

# (true class, logits, expected prediction, expected probability). Expected values were computed by hand.
CASES = [
    (0, [2.0, 0.0, 0.0, 0.0], 0, 0.711235),
    (0, [1000.0, 1000.0, 0.0, 0.0], 0, 0.5),
    (0, [1.0, 3.0, 3.0, 0.0], 1, 0.457640),
    (1, [-3.0, -1.0, -3.0, -3.0], 1, 0.711235),
    (1, [0.0, 0.0, 0.0, 2.0], 3, 0.711235),
    (2, [0.0, 0.0, 0.0, 0.0], 0, 0.25),
]


@pytest.fixture
def outputs(spark):
    return create_df(
        spark, EVAL_LOGITS, [(f"t{i}", 1, 1, *case[:2]) for i, case in enumerate(CASES)]
    )


def test_predictions_use_first_max_logit_without_overflow(outputs):
    predictions_df = evaluation.get_distinct_predictions(outputs).select(
        "label_id", "logits", "predicted_id", "score"
    )
    assert_same_rows(predictions_df.collect(), CASES, tolerance=1e-5)


def test_softmax_matches_numpy_for_any_array_length(spark):
    lengths = [1, 2, logits.MAX_CODEGEN_CLASSES, logits.MAX_CODEGEN_CLASSES + 1, 300]
    arrays = {
        length: np.random.default_rng(length).normal(5000, 2, length)
        for length in lengths
    }
    df = create_df(
        spark,
        "length int, logits array<double>",
        [(n, list(values)) for n, values in arrays.items()],
    )
    expected = [
        (length, label_id, probability)
        for length, values in arrays.items()
        for label_id, probability in enumerate(
            np.exp(values - np.logaddexp.reduce(values))
        )
    ]
    assert_same_rows(logits.each_probability(df, "length").collect(), expected)


def test_argmax_treats_only_values_within_tolerance_as_ties(spark):
    cases = [
        ([1 - 1e-10, 1.0], 0),
        ([1 - 1e-8, 1.0], 1),
        ([0.0, 1.0, 1.0], 1),
        ([1.0], 0),
        (None, None),
    ]
    df = create_df(spark, "logits array<double>", [case[:1] for case in cases])
    assert_same_rows(
        df.select("logits", logits.argmax(tolerance=1e-9)).collect(), cases
    )


def test_weighted_f1_is_the_default_metric(outputs):
    assert_same_rows(evaluation.epoch_metrics(outputs).collect(), [(1, 1, "f1", 0.5)])


def test_custom_metric_can_use_labels_and_logits(outputs):
    def max_true_logit(predictions_df, group_keys):
        return predictions_df.groupBy(*group_keys).agg(
            expr("max(logits[label_id]) AS metric_value")
        )

    assert evaluation.epoch_metrics(outputs, {"peak": max_true_logit}).collect() == [
        (1, 1, "peak", 1000.0)
    ]


def test_logits_are_reduced_before_shuffle(spark, small_dir):
    for query in (queries.weighted_f1, queries.auto_accept_thresholds):
        plan = get_physical_plan(query(spark, small_dir))
        assert "first(logits" not in plan and "max_by(logits" not in plan


def test_confidence_interval_matches_row_level_bootstrap(spark, awkward_dir):
    final_epoch_sql = f"""
        WITH {EVALUATED_CTE}
        SELECT run_id, epoch, list([label_id, predicted_id] ORDER BY tx_id) FROM evaluated GROUP BY run_id, epoch
        QUALIFY epoch = max(epoch) OVER (PARTITION BY run_id)"""
    pairs_by_run = {row[:2]: row[2] for row in select(awkward_dir, final_epoch_sql)}
    intervals = queries.f1_confidence_interval(spark, awkward_dir).collect()
    assert {row[:2] for row in intervals} == pairs_by_run.keys()
    for row in intervals:
        pairs, rng = pairs_by_run[row[:2]], random.Random(0)
        scores = [weighted_f1(rng.choices(pairs, k=len(pairs))) for _ in range(3000)]
        low, high = np.quantile(scores, [0.025, 0.975])
        assert (row.examples, row.f1) == (len(pairs), pytest.approx(weighted_f1(pairs)))
        assert (row.f1_low, row.f1_high) == pytest.approx(
            (low, high), abs=(high - low) / 10
        )
    recomputed_df = evaluation.f1_confidence_interval(
        EVAL_LOGITS.load(spark, awkward_dir).repartition(3)
    )
    assert sorted(recomputed_df.collect()) == sorted(intervals)


def test_single_scoring_run_has_no_suggestion_changes(spark):
    logits_df = create_df(spark, SCORING_LOGITS, [("t1", 1, [1.0])])
    labels_df = create_df(spark, RUN_LABELS, [(1, 0, "Cafe")])
    assert suggestions.suggestion_changes(logits_df, labels_df).collect() == []


def test_all_thresholds_are_reported_for_empty_input(spark):
    empty_dfs = [
        create_df(spark, table, [])
        for table in (TRANSACTIONS, DECISIONS, SCORING_LOGITS, RUN_LABELS)
    ]
    result_df = suggestions.auto_accept_thresholds(
        *empty_dfs[:2], suggestions.get_latest_suggestions(*empty_dfs[2:])
    )
    assert result_df.collect() == [
        (threshold, 0, 0, 0, None) for threshold in suggestions.THRESHOLDS_PCT
    ]
