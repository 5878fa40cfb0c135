import hashlib
import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.support import generate_random_text, stored, create_texts_df
from txlens.llm import queries, repeated_spans
from txlens.llm.repeated_spans import remove_repeated_spans
from txlens.llm.suffix_arrays import build_lcp_array, build_suffix_array


def brute_force_dedup(rows, window_size):
    """Return each document's byte length, removed spans and retained bytes, using a set of all windows seen."""
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                removal_mask[start : start + window_size] = b"x" * window_size
            seen.add(data[start : start + window_size])
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results[doc_id] = (
            len(data),
            [match.span() for match in re.finditer(b"x+", removal_mask)],
            retained_bytes,
        )
    return results


def collect_results(df):
    return {
        row.doc_id: (row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in df.collect()
    }


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from([b"\0", b"a", b"ab" * 9, b"\xff", b"a" * 30]), min_size=1),
    st.integers(2, 45),
)
def test_suffix_array_is_sorted_and_lcp_array_is_exact(parts, depth):
    data = b"".join(parts)
    suffix_array = build_suffix_array(np.frombuffer(data, np.uint8), depth)
    prefixes = [data[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(data)))
    assert prefixes == sorted(prefixes)
    expected = [len(commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)]
    assert (
        build_lcp_array(np.frombuffer(data, np.uint8), suffix_array, depth).tolist()
        == expected
    )


def test_query_matches_brute_force(spark, medium_dir):
    expected = {
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, (n_bytes, spans, retained_bytes) in brute_force_dedup(
            stored(medium_dir, "documents", "doc_id", "text"), 100
        ).items()
    }
    result_df = queries.suffix_array_dedup(spark, medium_dir)
    assert [dtype for _, dtype in result_df.dtypes] == ["bigint"] * 4 + ["string"]
    assert sorted(result_df.collect()) == sorted(expected)


@pytest.mark.parametrize(("width", "runs_per_route"), [(9, 10**6), (16, 3), (300, 2)])
def test_small_shards_and_hot_anchors_do_not_affect_results(
    spark, monkeypatch, settings, width, runs_per_route
):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    monkeypatch.setattr(repeated_spans, "HOT_ANCHOR_SAMPLE", 0.5)
    monkeypatch.setattr(repeated_spans, "MIN_HOT_ANCHOR_USES", 20)
    rng = random.Random(width)
    parts = ["a", "b", "é", "\0", "ab" * 20, generate_random_text(1, 70)]
    rows = [
        (doc_id, "".join(rng.choices(parts, [30, 30, 9, 3, 1, 1], k=90)))
        for doc_id in range(-60, 90)
    ]
    rng.shuffle(rows)
    result_df = remove_repeated_spans(
        create_texts_df(spark, rows), width, width + 50, runs_per_route
    )
    assert collect_results(result_df) == brute_force_dedup(rows, width)


def test_handles_edge_cases(spark):
    text = generate_random_text(1, 40)
    other_text = generate_random_text(2, 40)
    rows = [(1, text), (1, text), (2, text), (2, text), (2, other_text), (None, text)]
    rows += [(3, None), (4, ""), (5, "z" * 2_500_000)]
    docs = (
        create_texts_df(spark, rows)
        .repartition(3)
        .withColumns({"spans": lit(1), "data": lit(2), "doc": lit(3)})
    )
    actual = Counter(
        (row.doc_id, bytes(row.kept).decode())
        for row in remove_repeated_spans(docs).collect()
    )
    assert actual == {
        (1, text): 2,
        (2, ""): 2,
        (2, other_text): 1,
        (None, text): 1,
        (3, ""): 1,
        (4, ""): 1,
        (5, "z"): 1,
    }
    assert remove_repeated_spans(docs.limit(0)).collect() == []


def test_match_requires_min_length_and_respects_document_boundaries(spark):
    text = generate_random_text(3, 60)
    rows = [
        (1, text[:100]),
        (2, text[100:200]),
        (3, f"<{text[:99]}>"),
        (4, f"<{text[:100]}>"),
        (5, text[50:150]),
    ]
    spans = {
        doc_id: result[1]
        for doc_id, result in collect_results(
            remove_repeated_spans(create_texts_df(spark, rows))
        ).items()
    }
    assert spans == {1: [], 2: [], 3: [], 4: [(0, 101)], 5: []}
