import math
import re
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql.functions import lit

from tests.llm.support import (
    create_documents_df,
    get_physical_plan,
    generate_random_text,
    stored,
)
from txlens.llm import queries
from txlens.llm.mixing import MixConfig, mix_sources, compute_source_weights

SOURCE_SIZES = {"web": 500, "books": 100, None: 20}


@pytest.fixture(scope="module")
def docs(spark):
    sources = [source for source, count in SOURCE_SIZES.items() for _ in range(count)]
    return create_documents_df(
        spark,
        [
            (n, generate_random_text(n, 5 + n % 11), "en", source)
            for n, source in enumerate(sources)
        ],
    )


def test_exponent_meets_target_entropy(docs):
    rows = compute_source_weights(
        docs, MixConfig(target_entropy=0.8, max_epochs=50)
    ).collect()
    assert -sum(row.weight * math.log(row.weight) for row in rows) == pytest.approx(
        0.8 * math.log(3)
    )
    raw_weights = [row.source_tokens**row.exponent for row in rows]
    assert [row.weight for row in rows] == pytest.approx(
        [weight / sum(raw_weights) for weight in raw_weights]
    )


def test_max_epochs_overrides_target_entropy(docs):
    rows = compute_source_weights(
        docs, MixConfig(target_entropy=1, max_epochs=3, budget=2)
    ).collect()
    assert max(row.token_budget / row.source_tokens for row in rows) == 3


def test_streams_fill_token_budgets_with_full_epochs_then_partial_epoch(docs):
    config = MixConfig(target_entropy=0.8, max_epochs=50, block_tokens=40)
    budgets = {
        row.source: row.token_budget
        for row in compute_source_weights(docs, config).collect()
    }
    result_df = mix_sources(docs, config)
    streams = defaultdict(list)
    rows = result_df.collect()
    for row in sorted(rows, key=lambda row: row.token_offset):
        streams[row.source].append(row)
    for source, stream in streams.items():
        *offsets, total_tokens = accumulate((row.n_tokens for row in stream), initial=0)
        assert [row.token_offset for row in stream] == offsets and offsets[
            -1
        ] < budgets[source] <= total_tokens
        assert len({(row.doc_id, row.epoch) for row in stream}) == len(stream)
        assert set(list(Counter(row.epoch for row in stream).values())[:-1]) <= {
            SOURCE_SIZES[source]
        }
    first_epoch_ids, second_epoch_ids = (
        [row.doc_id for row in streams[None] if row.epoch == epoch] for epoch in (0, 1)
    )
    assert first_epoch_ids != second_epoch_ids and sorted(first_epoch_ids) == sorted(
        second_epoch_ids
    )
    assert set(mix_sources(docs.repartition(5), config).collect()) == set(rows)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))


def test_balanced_sources_are_sampled_for_one_epoch(spark, medium_dir):
    expected = [
        (doc_id, len(text.split()), 0)
        for doc_id, text in stored(medium_dir, "documents", "doc_id", "text")
    ]
    result_df = queries.temperature_mixing(spark, medium_dir).select(
        "doc_id", "n_tokens", "epoch"
    )
    assert sorted(result_df.collect()) == sorted(expected)


def test_handles_edge_cases(spark):
    rows = [(None, "a b"), (None, "a b"), (1, None), (2, ""), (3, "word " * 100_000)]
    docs = create_documents_df(spark, [(*row, None, None) for row in rows]).withColumns(
        {"epoch": lit("x"), "draw": lit(7)}
    )
    actual = (
        mix_sources(docs, MixConfig(budget=2))
        .select("doc_id", "epoch", "draw")
        .collect()
    )
    assert Counter(actual) == {
        (None, 0, 7): 2,
        (None, 1, 7): 2,
        (3, 0, 7): 1,
        (3, 1, 7): 1,
    }
    assert mix_sources(docs.limit(0)).collect() == []
    with pytest.raises(ValueError, match="budget"):
        MixConfig(budget=5, max_epochs=4)
