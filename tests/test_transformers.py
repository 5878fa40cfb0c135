"""Tests for jobs that run a user-supplied pretrained transformer."""

import numpy as np
import onnxruntime
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    reference_wordpiece,
    select,
    stored,
)
from txlens.models import pretrained
from txlens.models.categoriser import unpack_classification
from txlens.models.head import ClassificationHead
from txlens.plans import transformers
from txlens.queries import learning
from txlens.queries.datasets import UNLABELLED_SNAPSHOT_SQL
from txlens.queries.review import RELABELLED_ROWS_SQL
from txlens.sources.stored import VersionedTable
from txlens.sources.tables import (
    EXAMPLES,
    PRETRAINED_MODELS,
    RUN_LABELS,
    TRANSACTIONS,
    VOCABULARY,
)


@pytest.fixture(scope="module")
def models(small_dir):
    return {
        row["kind"]: row["model_file"]
        for row in pq.read_table(PRETRAINED_MODELS.path_in(small_dir)).to_pylist()
    }


def test_padded_batch_inference_matches_single_row_inference(spark, small_dir, models):
    session = onnxruntime.InferenceSession(models["classifier"])
    vocab = dict(
        select(
            small_dir,
            "SELECT token, rank() OVER (ORDER BY token_id) - 1 FROM wordpiece_vocab",
        )
    )
    latest_labels_sql = "SELECT label_id, label_string FROM run_labels QUALIFY run_id = max(run_id) OVER ()"
    labels_by_id = dict(select(small_dir, latest_labels_sql))

    def classify(text):
        ids = np.array(
            [
                [
                    vocab[piece]
                    for piece in [
                        "[CLS]",
                        *reference_wordpiece(text, vocab)[:510],
                        "[SEP]",
                    ]
                ]
            ]
        )
        exp_logits = np.exp(
            session.run(None, {"input_ids": ids, "attention_mask": np.ones_like(ids)})[
                0
            ][0].astype(float)
        )
        return labels_by_id[exp_logits.argmax()], exp_logits.max() / exp_logits.sum()

    expected = [
        (*row, *classify(row[2])) for row in select(small_dir, UNLABELLED_SNAPSHOT_SQL)
    ]
    assert_same_rows(
        learning.score_with_pretrained_categoriser(spark, small_dir).collect(),
        expected,
        tolerance=1e-4,
    )


@pytest.mark.parametrize("kind, classes", [("encoder", 32), ("classifier", 3)])
def test_rejects_model_with_wrong_output_shape(
    spark, small_dir, models, folder, kind, classes
):
    run_labels = create_df(
        spark, RUN_LABELS, [(1, label_id, str(label_id)) for label_id in range(classes)]
    )
    vocabulary_path = VOCABULARY.path_in(small_dir)
    with pytest.raises(
        ValueError, match=f"expected a classifier with {classes} logits"
    ):
        transformers.score_with_transformer(
            spark, models[kind], "/unread", vocabulary_path, run_labels, folder
        )


def test_head_on_frozen_encoder_suggests_labels_and_is_reused(
    spark, small_dir, models, tmp_path, folder
):
    (tmp_path / "encoder.onnx").write_bytes(models["encoder"])
    input_paths = (
        str(tmp_path / "encoder.onnx"),
        TRANSACTIONS.path_in(small_dir),
        VOCABULARY.path_in(small_dir),
    )
    for _ in range(2):
        scored = transformers.train_encoder_head(spark, *input_paths, folder)
    assert {
        VersionedTable(spark, f"{folder}/{name}").version().number
        for name in ("embeddings", "head")
    } == {1}
    suggested_labels = dict(
        unpack_classification(scored).select("tx_id", "suggested_label").collect()
    )
    matches = [
        suggested_labels[tx_id] == label
        for tx_id, label, *_ in select(small_dir, RELABELLED_ROWS_SQL)
    ]
    assert stored(spark, f"{folder}/head_metrics").first().f1 >= 0.6 and sum(
        matches
    ) >= 0.5 * len(matches)


def test_head_preserves_label_ids_when_classes_have_no_examples(spark):
    df = create_df(
        spark,
        "label_string string, embedding array<float>",
        [("b", [1.0, 0.0]), ("b", [0.0, 1.0])],
    )
    assert {
        row.classification
        for row in ClassificationHead.fit(df, ["a", "b", "c"]).classify(df).collect()
    } == {("b", 1.0)}


def test_long_texts_run_in_smaller_batches(monkeypatch):
    def count_tokens(_, input_ids, attention_mask):
        batch_shapes.append(input_ids.shape)
        return attention_mask.sum(axis=1, keepdims=True)

    batch_shapes, lengths = [], [512, 5, 200] * 70
    monkeypatch.setattr(pretrained, "_run", count_tokens)
    outputs = pretrained.run_length_bucketed(
        None, pa.array([[1] * length for length in lengths]), 0, 64
    )
    assert outputs.ravel().tolist() == lengths and batch_shapes[0] == (64, 5)
    assert (
        max(batch_size * seq_length**2 for batch_size, seq_length in batch_shapes)
        == 512**2
    )


def test_tokenization_truncation_and_scoring_share_one_python_worker(
    spark, small_dir, models
):
    classifier = pretrained.OnnxTransformer(
        spark, models["classifier"], VOCABULARY.load(spark, small_dir)
    )
    texts = [None, "", "a " * 509, "a " * 510, "a " * 510 + "cafe " * 90]
    scored = classifier.run(
        create_df(
            spark, EXAMPLES, [(f"u{n}", "Other", t) for n, t in enumerate(texts)]
        ),
        "logits",
    )
    assert get_physical_plan(scored).count("ArrowEvalPython") == 1
    null, empty, under_limit, at_limit, over_limit = (
        row.logits for row in sorted(scored.collect())
    )
    assert null == empty and under_limit != at_limit == over_limit
