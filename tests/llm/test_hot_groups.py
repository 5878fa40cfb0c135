"""Check that results stay complete when skewed joins split a hot key."""

import pytest

from tests.llm.support import generate_random_text, table, create_texts_df
from txlens.llm.components import find_connected_components
from txlens.llm.html_extraction import extract_main_text
from txlens.llm.repeated_spans import remove_repeated_spans
from txlens.llm.simhash import find_near_duplicate_groups
from txlens.operators import partitioning


@pytest.fixture(autouse=True)
def small_groups_count_as_hot(monkeypatch):
    monkeypatch.setattr(partitioning, "HOT_KEY_SAMPLE", 1.0)
    monkeypatch.setattr(partitioning, "MIN_HOT_KEY_ROWS", 2)


def test_components_handle_high_degree_nodes_in_either_edge_column(spark):
    edges = [(0, n) for n in range(1, 60)] + [(200, n) for n in range(100, 160)]
    expected = dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 160), 200], 100
    )
    assert sorted(
        find_connected_components(
            table(spark, "node long, other long", edges)
        ).collect()
    ) == sorted(expected.items())


def test_simhash_handles_large_near_duplicate_group(spark):
    rows = [
        (n, f"{generate_random_text(0, 5000)} {generate_random_text(n, 20)}")
        for n in range(40)
    ] + [(n, generate_random_text(n, 50)) for n in range(40, 50)]
    groups = find_near_duplicate_groups(create_texts_df(spark, rows)).collect()
    assert len({row.fingerprint for row in groups if row.doc_id < 40}) > 2
    assert sorted((row.doc_id, row.component_id) for row in groups) == [
        (n, 0 if n < 40 else n) for n in range(50)
    ]


def test_span_dedup_handles_large_exact_duplicate_group(spark):
    rows = [(n, generate_random_text(n if n % 3 else 0, 40)) for n in range(60)]
    actual = (
        remove_repeated_spans(create_texts_df(spark, rows))
        .select("doc_id", "kept")
        .collect()
    )
    assert sorted(actual) == [
        (n, text.encode() if n % 3 or not n else b"") for n, text in rows
    ]


def test_html_extraction_handles_skewed_host(spark):
    def make_page(n):
        return (
            f"<div><h1>{generate_random_text(n, 5)}</h1><p>Thanks for reading</p></div>"
        )

    rows = [
        (n, f"http://{'large' if n < 30 else 'small'}.example/{n}", make_page(n))
        for n in range(34)
    ]
    result_df = extract_main_text(
        table(spark, "page_id long, url string, html string", rows), broadcast_tokens=0
    )
    assert sorted(result_df.select("page_id", "text").collect()) == [
        (n, generate_random_text(n, 5)) for n in range(34)
    ]
