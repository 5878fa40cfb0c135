"""Test applying, auditing and publishing review decisions."""

from pathlib import Path

import pytest

from tests.support import (
    Stop,
    assert_matches_sql,
    assert_same_rows,
    make_decision,
    create_df,
    inject_failure_before_commit,
    stored,
    make_transaction,
    write_rows,
)
from txlens.operators import backlog, decisions, partitioning
from txlens.operators.examples import UnknownLabelError, unlabelled_examples
from txlens.operators.history import label_history, labels_as_of
from txlens.operators.quality import IdentityError
from txlens.plans import review as jobs
from txlens.plans.publishing import publish_labels
from txlens.queries import review
from txlens.sources.stored import VersionedTable
from txlens.sources.tables import (
    DECISIONS,
    RUN_LABELS,
    SCORING_LOGITS,
    TRANSACTIONS,
    VOCABULARY,
)

ROWS = [
    make_transaction("t1", "Cafe"),
    make_transaction("t2", "Fuel"),
    make_transaction("t3", None),
    make_transaction("t4", "Other", "fuel cafe"),
    make_transaction("t5", "Other", "fuel cafe"),
    make_transaction("t6", "Other", None),
]
VALID_DECISIONS = [
    make_decision("t4", "Fuel", 2),
    make_decision("t4", "Cafe", 1),
    make_decision("t1", "Fuel", 3),
    make_decision("t3", "Fuel", 4),
    make_decision("t99", "Cafe", 5),
]
INVALID_DECISIONS = [
    make_decision("t4", "Dining", 6),
    make_decision("t5", "Other", 7),
    make_decision("t5", None, 8),
]


@pytest.fixture
def source(tmp_path):
    write_rows(
        TRANSACTIONS, tmp_path / "lake" / "transactions" / "part-0.parquet", ROWS
    )
    return str(tmp_path / "lake" / "transactions")


@pytest.fixture
def clicks(spark):
    return create_df(spark, DECISIONS, (VALID_DECISIONS + INVALID_DECISIONS) * 2)


def test_latest_valid_decision_updates_only_matching_row(spark, source, clicks, folder):
    assert sorted(jobs.apply_reviews(spark, source, clicks, folder).collect()) == [
        ("t4", "Fuel", "fuel cafe", 2, True),
        ("t5", "Other", "fuel cafe", None, False),
        ("t6", "Other", None, None, False),
    ]
    rejected = stored(spark, f"{folder}/rejected_decisions").select(
        "decision_seq", "reason"
    )
    assert sorted(rejected.collect()) == [
        (6, "unknown_label"),
        (7, "not_a_category"),
        (8, "no_label"),
    ]


def test_apply_decisions_is_idempotent(spark, clicks):
    transactions = create_df(spark, TRANSACTIONS, ROWS)
    effective_decisions = decisions.get_effective_decisions(transactions, clicks)
    applied = decisions.apply_decisions(
        unlabelled_examples(transactions), effective_decisions
    )
    assert applied.count() == 3
    assert_same_rows(
        decisions.apply_decisions(applied, effective_decisions).collect(),
        applied.collect(),
    )


def test_strict_mode_error_identifies_rejected_decision(spark, source, folder):
    with pytest.raises(UnknownLabelError, match="t4 chose 'Dining'"):
        jobs.apply_reviews(
            spark,
            source,
            create_df(spark, DECISIONS, VALID_DECISIONS + INVALID_DECISIONS[:1]),
            folder,
            strict=True,
        )


def test_queue_resumes_at_first_unreviewed_row(spark, source, awkward_dir, folder):
    input_paths = [
        table.path_in(awkward_dir) for table in (SCORING_LOGITS, RUN_LABELS, VOCABULARY)
    ]
    jobs.build_review_queue(
        spark, source, create_df(spark, DECISIONS, []), *input_paths, folder
    )
    assert sorted(stored(spark, f"{folder}/choices").collect()) == [
        ("Cafe",),
        ("Fuel",),
    ]
    pending = jobs.resume_review(
        spark,
        create_df(spark, DECISIONS, VALID_DECISIONS + INVALID_DECISIONS),
        folder,
        count=1,
    )
    assert pending.select("tx_id", "queue_no", "pieces").collect() == [
        ("t5", 2, ["fuel", "cafe"])
    ]


def test_review_workflow_accepts_suggestions_and_revises_decisions(
    spark, source, awkward_dir, tmp_path, folder
):
    decisions_path = str(tmp_path / "decisions")
    logits = create_df(spark, SCORING_LOGITS, [("t4", 1, [1.0])])
    run_labels = create_df(spark, RUN_LABELS, [(1, 0, "Cafe")])
    assert jobs.start_review(spark, decisions_path).isEmpty()
    jobs.build_review_queue(
        spark,
        source,
        decisions_path,
        logits,
        run_labels,
        VOCABULARY.path_in(awkward_dir),
        folder,
    )

    assert jobs.record_decisions(spark, decisions_path, folder, ["t4"]).first()[:3] == (
        "t4",
        "Cafe",
        1,
    )
    assert jobs.resume_review(spark, decisions_path, folder).first().tx_id == "t5"
    jobs.record_decisions(spark, decisions_path, folder, ["t5", "t4"], "Fuel")
    with pytest.raises(ValueError, match=r"no suggestion for \['t6'\]"):
        jobs.record_decisions(spark, decisions_path, folder, ["t4", "t6"])
    with pytest.raises(UnknownLabelError, match="'Other'"):
        jobs.record_decisions(spark, decisions_path, folder, ["t6"], "Other")

    assert jobs.start_review(spark, decisions_path).count() == 3
    reviewed = jobs.apply_reviews(spark, source, decisions_path, folder).select(
        "tx_id", "label_string", "decision_seq"
    )
    assert sorted(reviewed.collect()) == [
        ("t4", "Fuel", 3),
        ("t5", "Fuel", 2),
        ("t6", "Other", None),
    ]


def store_queue(spark, folder, prefix, size):
    queue = spark.range(1, size + 1).selectExpr(
        f"format_string('{prefix}%03d', id) AS tx_id", "id AS queue_no"
    )
    VersionedTable(spark, f"{folder}/queue").replace(queue.coalesce(1))
    VersionedTable(spark, f"{folder}/choices").replace(
        spark.sql("SELECT 'Cafe' AS label_string")
    )


def test_review_resumes_from_last_offset_until_queue_is_rebuilt(
    spark, tmp_path, folder, monkeypatch
):
    decisions_path = str(tmp_path / "decisions")
    offsets = []
    original_next_to_review = backlog.next_to_review

    def spy_next_to_review(*args, after):
        offsets.append(after)
        return original_next_to_review(*args, after)

    def get_pending_ids(count):
        return [
            row.tx_id
            for row in jobs.resume_review(
                spark, decisions_path, folder, count
            ).collect()
        ]

    monkeypatch.setattr(backlog, "next_to_review", spy_next_to_review)
    store_queue(spark, folder, "a", 100)
    decision_rows = [
        make_decision(f"a{n:03d}", "Other" if n in (70, 99) else "Cafe", n)
        for n in range(1, 101)
    ]
    create_df(spark, DECISIONS, decision_rows).write.parquet(decisions_path)
    assert get_pending_ids(1) == ["a070"]
    assert get_pending_ids(3) == ["a070", "a099"]
    jobs.record_decisions(spark, decisions_path, folder, ["a070", "a099"], "Cafe")
    assert get_pending_ids(3) == []
    store_queue(spark, folder, "b", 2)
    assert get_pending_ids(3) == ["b001", "b002"]
    assert offsets == [0, 69, 69, 0]


def test_decision_sequence_continues_after_external_appends(spark, tmp_path, folder):
    decisions_path = str(tmp_path / "decisions")
    store_queue(spark, folder, "a", 2)
    jobs.start_review(spark, decisions_path)

    def record_decision():
        return (
            jobs.record_decisions(spark, decisions_path, folder, ["a001"], "Cafe")
            .first()
            .decision_seq
        )

    assert [record_decision(), record_decision()] == [1, 2]
    create_df(spark, DECISIONS, [make_decision("a002", "Cafe", 40)]).write.mode(
        "append"
    ).parquet(decisions_path)
    assert record_decision() == 41


def test_record_decisions_rejects_single_file_path(spark, awkward_dir, folder):
    with pytest.raises(ValueError, match="folder of Parquet files"):
        jobs.record_decisions(
            spark, DECISIONS.path_in(awkward_dir), folder, ["t4"], "Cafe"
        )


def test_publish_is_idempotent(spark, source, clicks, folder):
    published = publish_labels(spark, source, clicks, folder).collect()
    relabelled = make_transaction("t4", "Fuel", "fuel cafe")
    assert_same_rows(
        published,
        [(*relabelled, True) if row[0] == "t4" else (*row, False) for row in ROWS],
    )
    assert stored(spark, f"{folder}/rejected_decisions").count() == len(
        INVALID_DECISIONS
    )
    republished = publish_labels(
        spark, f"{folder}/transactions", clicks, f"{folder}-again"
    )
    assert_same_rows(republished.collect(), published)


def test_publish_rejects_target_overlapping_source(spark, source, clicks):
    spark.read.parquet(source).createOrReplaceTempView("lake_transactions")
    paths_before = set(Path(source).parent.rglob("*"))
    for source_ref, target in [
        (source, Path(source).parent),
        (source, source),
        ("lake_transactions", source),
    ]:
        with pytest.raises(ValueError, match="over the source"):
            publish_labels(spark, source_ref, clicks, str(target))
    assert set(Path(source).parent.rglob("*")) == paths_before


def test_interrupted_or_invalid_publish_keeps_previous_version(
    spark, source, clicks, folder, monkeypatch
):
    previous = publish_labels(
        spark, source, create_df(spark, DECISIONS, []), folder
    ).collect()
    with pytest.raises(IdentityError):
        publish_labels(
            spark, create_df(spark, TRANSACTIONS, ROWS + ROWS[:1]), clicks, folder
        )
    inject_failure_before_commit(monkeypatch, "transactions")
    with pytest.raises(Stop):
        publish_labels(spark, source, clicks, folder)
    assert_same_rows(stored(spark, f"{folder}/transactions").collect(), previous)
    assert publish_labels(spark, source, clicks, folder).where("reviewed").count() == 1


@pytest.mark.parametrize("slices", ["8", "64"])
def test_history_matches_sql_when_hot_key_spans_partitions(
    spark, awkward_dir, settings, slices
):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    settings("spark.sql.shuffle.partitions", slices)
    assert_matches_sql(
        review.label_history(spark, awkward_dir), awkward_dir, review.LABEL_HISTORY_SQL
    )


def test_history_supports_point_in_time_lookups(spark, clicks):
    history = label_history(create_df(spark, TRANSACTIONS, ROWS), clicks)
    snapshots = [labels_as_of(history, sequence).collect() for sequence in (0, 1, 2)]
    assert snapshots == [[], [("t4", "Cafe")], [("t4", "Fuel")]]


@pytest.mark.parametrize(
    "query, sql",
    [
        pytest.param(review.decision_audit, review.DECISION_AUDIT_SQL, id="audit"),
        pytest.param(
            review.suggest_from_same_description,
            review.SUGGEST_FROM_SAME_DESCRIPTION_SQL,
            id="votes",
        ),
        pytest.param(
            review.apply_label_rules, review.APPLY_LABEL_RULES_SQL, id="rules"
        ),
    ],
)
def test_query_matches_sql_with_salted_keys_and_joined_labels(
    spark, awkward_dir, monkeypatch, settings, query, sql
):
    monkeypatch.setattr(partitioning, "HOT_KEY_SAMPLE", 1.0)
    monkeypatch.setattr(partitioning, "MIN_HOT_KEY_ROWS", 3)
    monkeypatch.setattr(partitioning, "PARTS_PER_PARTITION", 16)
    monkeypatch.setattr(decisions, "MAX_INLINE_LABELS", 2)
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert_matches_sql(query(spark, awkward_dir), awkward_dir, sql)


def test_salting_splits_hot_key_into_small_buckets(spark):
    skewed_df = spark.range(900_000).selectExpr(
        "id", "if(id % 3 = 0, 'hot', string(id)) AS key"
    )
    salted = partitioning.SkewJoinSalter(skewed_df, "key").scatter(skewed_df, ["id"])
    sizes = dict(salted.where("key = 'hot'").groupBy("salt").count().collect())
    assert sum(sizes.values()) == 300_000 and max(sizes.values()) < 40_000
    assert salted.where("key != 'hot' AND salt != 0").isEmpty()
