"""Tests for snapshots, exports, label encoding, batch functions and validation."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from tests.support import (
    Stop,
    assert_same_rows,
    make_decision,
    create_df,
    select,
    inject_failure_before_commit,
    stored,
    make_transaction,
    write_rows,
)
from txlens.operators import examples, partitioning
from txlens.operators.batches import map_batches
from txlens.operators.quality import IdentityError
from txlens.plans import datasets, snapshots, training, validation
from txlens.queries.datasets import LABELLED_SNAPSHOT_SQL
from txlens.sources.files import HadoopPath
from txlens.sources.tables import DECISIONS, RUN_LABELS, TRANSACTIONS, SchemaError

ROWS = [
    make_transaction("t1", "Groceries", None),
    make_transaction("t2", "Cafe", "CAFÉ #12"),
    make_transaction("t3", "other", "corner shop"),
    make_transaction("t4", None, "mystery"),
    make_transaction("t5", "Other", "fuel cafe"),
]


@pytest.fixture
def source(tmp_path):
    return write_rows(TRANSACTIONS, tmp_path / "source.parquet", ROWS)


def test_labelled_unlabelled_and_null_subsets_cover_each_row_once(spark, awkward_dir):
    transactions = TRANSACTIONS.load(spark, awkward_dir)
    null_label_df = examples.as_examples(transactions).where("label_string IS NULL")
    subsets = [
        examples.labelled_examples(transactions),
        examples.unlabelled_examples(transactions),
        null_label_df,
    ]
    assert_same_rows(
        [row for df in subsets for row in df.collect()],
        examples.as_examples(transactions).collect(),
    )


def test_labels_are_indexed_by_first_appearance(spark):
    index_df = examples.label_index(
        examples.labelled_examples(create_df(spark, TRANSACTIONS, ROWS[::-1]))
    )
    assert index_df.collect() == [
        ("Groceries", 0, "t1", 1, 3),
        ("Cafe", 1, "t2", 1, 3),
        ("other", 2, "t3", 1, 3),
    ]


@pytest.mark.parametrize(
    "extract, ids",
    [
        (snapshots.labelled_snapshot, ["t1", "t2", "t3"]),
        (snapshots.unlabelled_snapshot, ["t5"]),
    ],
)
def test_committed_snapshot_is_reused_without_reading_source(
    spark, source, folder, extract, ids
):
    initial_rows = extract(spark, source, folder).collect()
    assert sorted(row.tx_id for row in initial_rows) == ids
    assert_same_rows(
        extract(spark.newSession(), "/no/such/source", folder).collect(), initial_rows
    )


def test_empty_or_uncommitted_snapshot_is_rebuilt(spark, source, folder, monkeypatch):
    Path(folder, "labelled").mkdir(parents=True)
    inject_failure_before_commit(monkeypatch, "labelled")
    with pytest.raises(Stop):
        snapshots.labelled_snapshot(
            spark, create_df(spark, TRANSACTIONS, ROWS[:1]), folder
        )
    assert snapshots.labelled_snapshot(spark, source, folder).count() == 3


def test_snapshot_validates_source_schema(spark, folder):
    with pytest.raises(SchemaError, match="description"):
        snapshots.labelled_snapshot(
            spark, create_df(spark, TRANSACTIONS, ROWS).drop("description"), folder
        )


def test_refresh_upserts_new_rows_and_revised_decisions(
    spark, source, folder, monkeypatch
):
    def refresh(*decisions):
        return snapshots.refresh_labelled_snapshot(
            spark, source, create_df(spark, DECISIONS, decisions), folder
        ).collect()

    snapshots.labelled_snapshot(spark, create_df(spark, TRANSACTIONS, ROWS[:2]), folder)
    rule_labelled_rows = [
        ("t1", "Groceries", None, "kept"),
        ("t2", "Cafe", "CAFÉ #12", "kept"),
        ("t3", "other", "corner shop", "loaded"),
    ]
    initial = make_decision("t5", "Cafe", 1)
    revised = make_decision("t5", "Groceries", 2)
    for _ in range(2):
        assert_same_rows(
            refresh(initial),
            [*rule_labelled_rows, ("t5", "Cafe", "fuel cafe", "reviewed")],
        )

    inject_failure_before_commit(monkeypatch, "labelled")
    with pytest.raises(Stop):
        refresh(initial, revised)
    assert ("t5", "Cafe", "fuel cafe") in snapshots.labelled_snapshot(
        spark, source, folder
    ).collect()
    assert_same_rows(
        refresh(initial, revised),
        [*rule_labelled_rows, ("t5", "Groceries", "fuel cafe", "reviewed")],
    )


def test_refresh_writes_only_changed_rows_and_is_noop_without_changes(
    spark, source, folder
):
    def refresh(*decisions):
        snapshots.refresh_labelled_snapshot(
            spark, source, create_df(spark, DECISIONS, decisions), folder
        )
        return snapshots.labelled_table(spark, folder).data_paths()

    model = training.train_categoriser(spark, source, folder).model
    training.training_curve(spark, source, folder, epochs=1)
    (initial_path,) = refresh()
    assert (
        training.train_categoriser(spark, source, folder).model.origin == model.origin
    )
    assert training.training_curve(spark, source, folder, epochs=2).count() == 2
    for label in ("Cafe", "Groceries"):
        base_path, delta_path = refresh(make_decision("t5", label, 1))
        assert (base_path, spark.read.parquet(delta_path).collect()) == (
            initial_path,
            [("t5", label, "fuel cafe", "reviewed")],
        )


def test_export_contains_each_row_once_after_reruns_and_failures(
    spark, awkward_dir, folder, monkeypatch
):
    def export(**options):
        return datasets.export_splits(
            spark, TRANSACTIONS.path_in(awkward_dir), folder, **options
        )

    def make_failing_move(max_moves, original_move=HadoopPath.move_to):
        remaining_moves = iter(range(max_moves))

        def failing_move(location, target):
            if next(remaining_moves, None) is None:
                raise Stop
            original_move(location, target)

        return failing_move

    export(test_share=0.5)
    for max_moves in (2, 2):
        with monkeypatch.context() as patch, pytest.raises(Stop):
            patch.setattr(HadoopPath, "move_to", make_failing_move(max_moves))
            export(seed=1)
        assert not Path(folder, "_SUCCESS").exists()
    exported_rows = export(seed=2).collect()
    labelled_rows = select(awkward_dir, LABELLED_SNAPSHOT_SQL)
    assert_same_rows([row[:3] for row in exported_rows], labelled_rows)
    assert_same_rows(spark.read.parquet(folder).collect(), exported_rows)
    assert_same_rows(
        [row.values() for row in pq.read_table(folder).to_pylist()], exported_rows
    )
    assert spark.read.parquet(f"{folder}/split=test").count() == -(
        -len(labelled_rows) // 10
    )


def test_export_refuses_to_overwrite_unrelated_files(spark, source, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError, match="no earlier export"):
        datasets.export_splits(spark, source, str(tmp_path))


@pytest.mark.parametrize("broadcast_rows", [partitioning.BROADCAST_ROWS, 1])
def test_label_encoding_round_trips(spark, awkward_dir, monkeypatch, broadcast_rows):
    monkeypatch.setattr(partitioning, "BROADCAST_ROWS", broadcast_rows)
    labelled_df = examples.labelled_examples(TRANSACTIONS.load(spark, awkward_dir))
    index_df = examples.label_index(labelled_df)
    encoded_df = examples.encode_labels(labelled_df, index_df, strict=True).drop(
        "label_string"
    )
    assert_same_rows(
        examples.decode_labels(encoded_df, index_df)
        .select(labelled_df.columns)
        .collect(),
        labelled_df.collect(),
    )


def test_unknown_labels_are_quarantined_or_fail_in_strict_mode(spark, source, folder):
    labels_df = create_df(
        spark, RUN_LABELS, [(1, 0, "other"), (2, 0, "Cafe"), (2, 1, "Groceries")]
    )
    encoded_df = datasets.encode_for_newest_model(spark, source, labels_df, folder)
    assert dict(encoded_df.select("tx_id", "label_id").collect()) == {
        "t1": 1,
        "t2": 0,
        "t3": None,
    }
    assert stored(spark, f"{folder}/unknown_labels").collect() == [
        ("t3", "other", "corner shop")
    ]
    with pytest.raises(examples.UnknownLabelError, match="'other'"):
        datasets.encode_for_newest_model(spark, source, labels_df, folder, strict=True)


def test_batch_function_receives_lists_and_cannot_mutate_input(spark, settings):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "2")

    def build_pairs(batch):
        pairs = [
            [repr(number), text] for number, text in zip(batch["number"], batch["text"])
        ]
        batch["text"].clear()
        return {"pair": pairs}

    rows = [(2**62 + 1, "a"), (None, "b"), (3, None)]
    mapped_df = map_batches(
        create_df(spark, "number bigint, text string", rows).coalesce(1),
        build_pairs,
        "pair array<string>",
    )
    assert_same_rows(
        mapped_df.collect(),
        [(number, text, [repr(number), text]) for number, text in rows],
    )


@pytest.mark.parametrize(
    "result, message",
    [
        ({"extra": []}, "0 values of 'extra' for 1 rows"),
        ({"wrong": [1]}, "returned .'wrong'"),
        (None, "NoneType"),
    ],
)
def test_invalid_batch_function_output_raises_descriptive_error(spark, result, message):
    with pytest.raises(PythonException, match=message):
        map_batches(
            spark.range(0, 1, 1, 1), lambda batch: result, "extra int"
        ).collect()


def test_map_batches_rejects_column_name_collision(spark):
    with pytest.raises(ValueError, match="already have"):
        map_batches(spark.range(1), dict, "ID int")


def test_validation_writes_flagged_rows_and_problem_counts(spark, source, folder):
    flagged_rows = validation.check_transactions(spark, source, folder).collect()
    assert_same_rows(
        flagged_rows, [("t1", "no_text"), ("t3", "near_miss_label"), ("t4", "no_label")]
    )
    assert dict(stored(spark, f"{folder}/problem_counts").collect()) == Counter(
        row.problem for row in flagged_rows
    )


@pytest.mark.parametrize(
    "tx_id, message", [(None, "null in 1 rows"), ("t2", "'t2' comes more than once")]
)
def test_validation_rejects_null_or_duplicate_ids(spark, folder, tx_id, message):
    with pytest.raises(IdentityError, match=message):
        validation.check_transactions(
            spark,
            create_df(spark, TRANSACTIONS, [*ROWS, make_transaction(tx_id, "Cafe")]),
            folder,
        )
