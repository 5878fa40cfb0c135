"""Tests for category suggestions and the end-to-end labelling workflow."""

from pathlib import Path

import pytest

from tests.support import (
    Stop,
    assert_same_rows,
    make_decision,
    create_df,
    select,
    inject_failure_before_commit,
    stored,
    make_transaction,
)
from txlens.models import naive_bayes
from txlens.plans import labelling, review
from txlens.queries import learning, streams
from txlens.queries.datasets import UNLABELLED_SNAPSHOT_SQL
from txlens.queries.review import RELABELLED_ROWS_SQL, REVIEWED_EXAMPLES_SQL
from txlens.sources.stored import VersionedTable
from txlens.sources.tables import DECISIONS, EXAMPLES, TRANSACTIONS, SchemaError

EARLY_STAGES = ("labelled", "unlabelled", "model", "metrics", "scored")
REVIEW_STAGES = ("reviewed", "queue", "choices", "relabelled", "rejected_decisions")


def get_stage_versions(spark, work_dir, stages):
    return {
        VersionedTable(spark, f"{work_dir}/{stage}").version().number
        for stage in stages
    }


def test_suggestions_mostly_match_held_out_decisions(spark, medium_dir):
    rows = learning.suggest_categories(spark, medium_dir).collect()
    assert_same_rows(
        [row[:3] for row in rows], select(medium_dir, UNLABELLED_SNAPSHOT_SQL)
    )
    latest_sql = "SELECT tx_id, arg_max_null(label_string, decision_seq) FROM review_decisions GROUP BY tx_id"
    reviewed_labels = dict(select(medium_dir, latest_sql))
    matches = [
        row.suggested_label == reviewed_labels[row.tx_id]
        for row in rows
        if row.tx_id in reviewed_labels
    ]
    assert sum(matches) >= 0.75 * len(matches)


def test_streaming_suggestions_mostly_match_held_out_decisions(spark, medium_dir):
    suggestions = dict(
        streams.stream_suggest_categories(spark, medium_dir)
        .select("tx_id", "suggested_label")
        .collect()
    )
    latest_sql = "SELECT tx_id, arg_max_null(label_string, decision_seq) FROM review_decisions GROUP BY tx_id"
    matches = [
        suggestions[tx_id] == label
        for tx_id, label in select(medium_dir, latest_sql)
        if tx_id in suggestions
    ]
    assert sum(matches) >= 0.7 * len(matches)


def test_saved_model_is_used_without_retraining(spark, tmp_path, folder):
    model_path = str(tmp_path / "model")
    naive_bayes.fit(create_df(spark, EXAMPLES, [("t1", "Pets", "vet")]), ["Pets"]).save(
        model_path
    )
    source_df = create_df(
        spark,
        TRANSACTIONS,
        [make_transaction("t1", "Cafe"), make_transaction("t2", "Other", None)],
    )
    scored_df = labelling.suggest_categories(spark, model_path, source_df, folder)
    assert scored_df.collect() == [("t2", "Other", None, ("Pets", 1.0))]
    assert (
        dict(scored_df.dtypes)["classification"] == "struct<label:string,score:double>"
    )
    assert not Path(folder, "labelled").exists()


def test_workflow_validates_input_schemas_before_writing(spark, awkward_dir, folder):
    decisions_df = DECISIONS.load(spark, awkward_dir).drop("decision_seq")
    with pytest.raises(SchemaError, match="decision_seq"):
        labelling.assisted_labelling(
            spark, TRANSACTIONS.path_in(awkward_dir), decisions_df, folder
        )
    assert not Path(folder).exists()


def test_workflow_resumes_after_failure_and_applies_new_decisions(
    spark, awkward_dir, folder, monkeypatch
):
    source_path = TRANSACTIONS.path_in(awkward_dir)
    decisions_df = DECISIONS.load(spark, awkward_dir)
    inject_failure_before_commit(monkeypatch, "scored")
    with pytest.raises(Stop):
        labelling.assisted_labelling(spark, source_path, decisions_df, folder)
    for _ in range(2):
        reviewed_df = labelling.assisted_labelling(
            spark, source_path, decisions_df, folder
        )
    assert get_stage_versions(spark, folder, EARLY_STAGES + REVIEW_STAGES) == {1}

    expected = select(awkward_dir, REVIEWED_EXAMPLES_SQL)
    assert_same_rows(reviewed_df.drop("classification").collect(), expected)
    suggestions_df = stored(spark, f"{folder}/scored").select("tx_id", "classification")
    assert_same_rows(
        reviewed_df.select("tx_id", "classification").collect(),
        suggestions_df.collect(),
    )
    assert_same_rows(
        stored(spark, f"{folder}/relabelled").collect(),
        select(awkward_dir, RELABELLED_ROWS_SQL),
    )
    rejected_rows = stored(spark, f"{folder}/rejected_decisions").collect()
    assert {row.label_string for row in rejected_rows} == {None, "Other", "Dining"}
    pending_ids = sorted(row[0] for row in expected if not row[4])
    assert [
        row.tx_id
        for row in stored(spark, f"{folder}/queue").orderBy("queue_no").collect()
    ] == pending_ids

    updated_decisions_df = decisions_df.union(
        create_df(spark, DECISIONS, [make_decision(pending_ids[0], "Fuel", 10**6)])
    )
    labelling.assisted_labelling(spark, source_path, updated_decisions_df, folder)
    assert (
        get_stage_versions(spark, folder, EARLY_STAGES),
        get_stage_versions(spark, folder, ["reviewed", "queue"]),
    ) == ({1}, {2})
    assert (
        review.resume_review(spark, updated_decisions_df, folder).first().tx_id
        == pending_ids[1]
    )
