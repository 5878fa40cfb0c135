"""Tests for co-partitioning rows with their words, which determines the shuffle volume of each training pass."""

from tests.support import create_df
from txlens.functions import text
from txlens.models import softmax, word_blocks
from txlens.sources.tables import EXAMPLES


def collect_block_rows(spark, texts, min_word_rows):
    examples = create_df(
        spark,
        EXAMPLES,
        [(f"t{n}", "Cafe", description) for n, description in enumerate(texts)],
    )
    return (
        softmax.TrainingSet.of(examples, ["Cafe"], text.words, min_word_rows)
        .blocks()
        .rows.collect()
    )


def test_only_common_words_are_fetched_from_other_blocks(spark, monkeypatch):
    monkeypatch.setattr(word_blocks, "BLOCK_ENTRIES", 200)
    # Synthetic descriptions: five rows per shop, each with a unique receipt number.
    blocks = collect_block_rows(
        spark, [f"card shop{n % 40} {n}" for n in range(200)], min_word_rows=5
    )
    assert (
        len(blocks) == 4
        and sum(sum(block.table["copies"].to_pylist()) for block in blocks) == 200
    )
    for block_id, block in enumerate(blocks):
        assert sum(
            len(indices)
            for owner_id, indices in block.places.items()
            if owner_id != block_id
        ) <= len(["", "card"])


def test_rows_with_only_common_words_are_balanced_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(word_blocks, "BLOCK_ENTRIES", 150)
    monkeypatch.setattr(word_blocks, "CROWD_ROWS", 100)
    block_sizes = [
        len(block.table)
        for block in collect_block_rows(
            spark, [f"card {n}" for n in range(200)], min_word_rows=5
        )
    ]
    assert sum(block_sizes) == 200 and max(block_sizes) <= 80
