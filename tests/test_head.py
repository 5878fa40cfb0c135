"""Tests for deduplicating texts for encoder inference and training instances for the classification head."""

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression

from tests.support import create_df
from txlens.models import head
from txlens.operators import partitioning
from txlens.sources.tables import EXAMPLES


def test_duplicate_texts_are_colocated_and_skewed_text_is_split(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "TEXTS_PER_TASK", 125)
    rows = [
        (f"t{n}", "Other", None if n % 2 else f"shop {n % 100}") for n in range(1000)
    ]
    partitions = (
        partitioning.colocate_by_text(create_df(spark, EXAMPLES, rows))
        .rdd.glom()
        .collect()
    )
    assert (
        sorted(row for part in partitions for row in part) == sorted(rows)
        and max(map(len, partitions)) <= 250
    )
    assert (
        sum(
            row.text != next_row.text
            for part in partitions
            for row, next_row in zip(part, part[1:])
        )
        <= 50
    )


def test_merging_duplicate_instances_preserves_fitted_weights(spark, monkeypatch):
    def fit_spy(estimator, instances_df):
        instance_counts.append(instances_df.count())
        return original_fit(estimator, instances_df)

    embedding_expr = "array(float(id % 7), float(id % 3)) AS embedding"
    df = spark.range(0, 420_000, 1, 2).selectExpr(
        "if(id % 7 + id % 5 > 4, 'a', 'b') AS label_string", embedding_expr
    )
    original_fit = LogisticRegression.fit
    instance_counts = []
    monkeypatch.setattr(LogisticRegression, "fit", fit_spy)
    merged_weights = head.ClassificationHead.fit(df, ["a", "b"]).weights
    assert instance_counts[0] < 120_000
    monkeypatch.setattr(head, "INSTANCE_SHARE", 0)
    assert merged_weights == pytest.approx(
        head.ClassificationHead.fit(df, ["a", "b"]).weights, abs=1e-4
    )
    assert instance_counts[1] == 420_000 and np.abs(merged_weights).max() > 0.1
