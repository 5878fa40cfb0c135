"""Test label propagation across multiple row blocks."""

from tests.support import assert_matches_sql, create_df, get_physical_plan
from txlens.models import semi_supervised, word_blocks, word_vectors
from txlens.queries import learning
from txlens.sources.tables import EXAMPLES


def test_rows_are_not_reshuffled_when_vocabulary_exceeds_broadcast_limit(
    spark, small_dir, monkeypatch
):
    monkeypatch.setattr(word_vectors, "BROADCAST_BYTES", 2000)
    monkeypatch.setattr(word_blocks, "BLOCK_ENTRIES", 1500)
    monkeypatch.setattr(word_blocks, "SLICE_ROWS", 100)
    suggested = learning.propagate_labels(spark, small_dir)
    assert "Exchange" not in get_physical_plan(suggested)
    assert_matches_sql(suggested, small_dir, learning.PROPAGATE_LABELS_SQL)


def test_rows_without_shared_words_get_null_suggestions(spark):
    labelled = create_df(spark, EXAMPLES, [("t1", "Cafe", "tea")])
    for rows in ([], [("u1", "Other", "fuel"), ("u1", "Other", None)]):
        suggested = semi_supervised.propagate_labels(
            labelled, create_df(spark, EXAMPLES, rows), iterations=2
        )
        assert suggested.collect() == [("u1", None, None)] * len(rows)
