import hashlib
import re

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.support import (
    get_physical_plan,
    generate_random_text,
    stored,
    table,
    create_texts_df,
)
from txlens.llm import decontamination, queries
from txlens.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_contamination(text, items, ngram_size=13):
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text)
        size = min(ngram_size, len(item_words))
        ngrams = {
            tuple(item_words[start : start + size])
            for start in range(len(item_words) - size + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + size]) in ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(map(str, matched_ids - {None})),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


def create_benchmark_df(spark, items):
    return table(spark, "item_id long, text string", items)


def test_query_matches_brute_force(spark, small_dir):
    items = stored(small_dir, "benchmark", "item_id", "text")
    expected = []
    for doc_id, text in stored(small_dir, "documents", "doc_id", "text"):
        n_words, n_hit, item_ids, is_contaminated = brute_force_contamination(
            text, items
        )
        expected.append(
            (
                doc_id,
                n_words,
                n_hit,
                len(item_ids),
                hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
                is_contaminated,
            )
        )
    result_df = queries.benchmark_decontamination(spark, small_dir)
    assert sorted(result_df.collect()) == sorted(expected)
    assert any(row[-1] for row in expected)
    assert "Exchange" not in get_physical_plan(result_df)


@pytest.mark.parametrize(
    ("broadcast_bytes", "all_hashes_collide"),
    [(10**6, False), (330, False), (10**6, True)],
)
def test_handles_edge_cases(spark, monkeypatch, broadcast_bytes, all_hashes_collide):
    if all_hashes_collide:
        monkeypatch.setattr(decontamination, "_MULTIPLIER", np.uint64(0))
    item_text = generate_random_text(1, 20)
    items = [
        (10, item_text),
        (9, item_text),
        (9, item_text),
        (2, "Two wörds"),
        (None, "nameless"),
        (3, None),
        (4, "?!"),
    ]
    texts = [
        None,
        "",
        "two",
        "wörds",
        "TWO_wörds two WÖRDS",
        "nameless",
        item_text,
        item_text,
        " ".join(item_text.split()[:12]),
    ]
    texts += [
        f"{generate_random_text(2, n_words)} two, wörds" for n_words in (38, 39, 30_000)
    ]
    docs = create_texts_df(spark, [(None, text) for text in texts]).withColumns(
        {"found": lit(1), "n_hit": lit("old")}
    )
    result_df = find_contamination(
        docs, create_benchmark_df(spark, items), broadcast_bytes=broadcast_bytes
    )
    actual = result_df.select(
        "found", "n_words", "n_hit", "item_ids", "contaminated"
    ).collect()
    assert actual == [(1, *brute_force_contamination(text, items)) for text in texts]
    assert [row.contaminated for row in actual[-3:]] == [True, False, False]


def test_removes_contaminated_documents_or_spans(spark):
    rows = [(1, "é: Red fox; red  fox. End"), (2, None), (3, "clean")]
    docs = create_texts_df(spark, rows).withColumn("spans", lit(0))
    benchmark_df = create_benchmark_df(spark, [(1, "red fox")])
    assert drop_contaminated(docs, benchmark_df).collect() == [
        (2, None, 0),
        (3, "clean", 0),
    ]
    assert remove_contaminated_spans(docs, benchmark_df).collect() == [
        (1, "é: ; . End", 0),
        (2, None, 0),
        (3, "clean", 0),
    ]
    assert drop_contaminated(docs, benchmark_df.limit(0)).count() == 3
    assert drop_contaminated(docs.limit(0), benchmark_df).collect() == []
