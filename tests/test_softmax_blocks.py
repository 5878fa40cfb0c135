"""Test softmax regression with a weight matrix too large for a single process."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

from tests.support import create_df
from txlens.models import lbfgs, softmax, word_blocks, word_vectors
from txlens.sources.tables import EXAMPLES

LABELS = ["Cafe", "Fuel", "Rent"]
# Synthetic transaction descriptions.
ROWS = [
    (f"t{n}", LABELS[n % 7 % 3], f"card shop{'abcdefg'[n % 7]} town{'xyz'[n % 3]}")
    for n in range(40)
]


def test_block_weights_match_array_weights_and_checkpoints_are_bounded_by_history_size(
    spark, monkeypatch
):
    def fit_weights():
        rows = softmax.fit_to_convergence(data, tolerance=0.3).weights.table.collect()
        return np.array([vector for _, vector in sorted(rows)])

    def spy_direction(*products):
        checkpoints.append(
            set(Path(urlparse(spark.sparkContext.getCheckpointDir()).path).iterdir())
        )
        return original_direction(*products)

    data = softmax.TrainingSet.of(
        create_df(spark, EXAMPLES, [*ROWS, ("blank", "Cafe", None)]), LABELS
    )
    monkeypatch.setattr(lbfgs, "MEMORY", 1)
    monkeypatch.setattr(lbfgs, "PATIENCE", 3)
    array_weights = fit_weights()
    original_direction = lbfgs._direction
    checkpoints = []
    monkeypatch.setattr(lbfgs, "_direction", spy_direction)
    monkeypatch.setattr(word_vectors, "BROADCAST_BYTES", 300)
    monkeypatch.setattr(word_blocks, "BLOCK_BYTES", 60)
    assert fit_weights() == pytest.approx(array_weights)
    assert (
        len(checkpoints) >= 5
        and max(len(paths - checkpoints[0]) for paths in checkpoints)
        <= lbfgs.MEMORY + 2
    )
