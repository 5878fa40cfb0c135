"""Test shuffle and checkpoint sizes per softmax regression step when all tasks share the same words."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

from tests.support import create_df
from tests.test_lost_work import simulate_shuffle_loss
from txlens.functions import text
from txlens.models import lbfgs, softmax, word_blocks, word_vectors
from txlens.sources.tables import EXAMPLES

LABELS = list("ABCDEFGHIJKL")
STORES, ROWS, BLOCKS = 400, 8000, 8
WEIGHT_BYTES = 8 * len(LABELS) * (2 * STORES + 1)


@pytest.fixture
def data(spark, monkeypatch, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(word_blocks, "BLOCK_ENTRIES", 3 * ROWS / BLOCKS)
    # Synthetic transaction descriptions: any card may be used in any store.
    samples = np.random.default_rng(0).integers(
        [len(LABELS), STORES, STORES], size=(ROWS, 3)
    )
    rows = [
        (f"t{n}", LABELS[label], f"store{store} card{card}")
        for n, (label, store, card) in enumerate(samples)
    ]
    return softmax.TrainingSet.of(create_df(spark, EXAMPLES, rows), LABELS, text.words)


def take_step(point):
    step_coeffs, gradient_coeffs, _ = lbfgs._direction(
        *np.split(point.products, [len(point.products) // 2])
    )
    return point.moved(step_coeffs, gradient_coeffs)


def fit_weights(optimiser, data, monkeypatch):
    monkeypatch.setattr(lbfgs, "minimise", lambda point, **_: optimiser(point))
    return np.array(
        [
            vector
            for _, vector in sorted(
                softmax.fit_to_convergence(data).weights.table.collect()
            )
        ]
    )


def measure_step_bytes(data, monkeypatch, folders, pattern):
    def list_files():
        return {path for folder in folders for path in Path(folder).glob(pattern)}

    def measure_step(point):
        files_before = list_files()
        point = take_step(point)
        sizes.extend(path.stat().st_size for path in list_files() - files_before)
        return point

    sizes = []
    fit_weights(measure_step, data, monkeypatch)
    return sum(sizes)


@pytest.mark.parametrize(
    "limit", [word_vectors.BROADCAST_BYTES, 8 * WEIGHT_BYTES], ids=["array", "blocks"]
)
def test_step_does_not_shuffle_shared_words_once_per_task(
    spark, data, monkeypatch, limit
):
    monkeypatch.setattr(word_vectors, "BROADCAST_BYTES", limit)
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )
    assert (
        measure_step_bytes(data, monkeypatch, local_dirs, "*/shuffle_*.data")
        < 3 * WEIGHT_BYTES
    )


def test_step_checkpoints_only_weights(spark, data, monkeypatch):
    monkeypatch.setattr(word_vectors, "BROADCAST_BYTES", WEIGHT_BYTES)
    checkpoint_dir = urlparse(spark.sparkContext.getCheckpointDir()).path
    assert (
        0
        < measure_step_bytes(data, monkeypatch, [checkpoint_dir], "rdd-*/part-*")
        < 1.5 * WEIGHT_BYTES
    )


def test_block_weights_match_array_weights_with_shared_words_multiple_pools_and_shuffle_loss(
    spark, data, monkeypatch
):
    def take_steps_with_shuffle_loss(point):
        point = take_step(point)
        point.figures.unpersist(blocking=True)
        simulate_shuffle_loss(spark)
        return take_step(point)

    monkeypatch.setattr(
        word_blocks, "COMMON_SHARE", WEIGHT_BYTES / 2 / word_vectors.BROADCAST_BYTES
    )
    array_weights = fit_weights(
        lambda point: take_step(take_step(point)), data, monkeypatch
    )
    monkeypatch.setattr(word_vectors, "BROADCAST_BYTES", WEIGHT_BYTES)
    monkeypatch.setattr(word_blocks, "POOLED_BLOCKS", 3)
    assert fit_weights(
        take_steps_with_shuffle_loss, data, monkeypatch
    ) == pytest.approx(array_weights)
