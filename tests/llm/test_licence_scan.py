from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.support import generate_random_text, stored, create_texts_df
from txlens.llm import queries
from txlens.llm.licence_scan import LicenceMatcher, scan_licences
from txlens.llm.licence_templates import read_templates, standard_templates

# Keywords that identify each licence notice in the sample documents.
LICENCE_BY_KEYWORD = {
    "GNU": "GPL-3.0",
    "MIT License": "MIT",
    "Apache": "Apache-2.0",
    "BY-NC": "CC-BY-NC-4.0",
}
LICENCE_BY_KEYWORD["rights reserved"] = "All-Rights-Reserved"


def test_query_detects_sample_notices_without_false_positives(spark, medium_dir):
    rows = stored(medium_dir, "documents", "doc_id", "text")
    expected = {
        doc_id: {
            licence
            for keyword, licence in LICENCE_BY_KEYWORD.items()
            if keyword in text
        }
        for doc_id, text in rows
    }
    scanned_rows = queries.licence_scan(spark, medium_dir).collect()
    actual = {
        row.doc_id: {match.licence for match in row.licences} for row in scanned_rows
    }
    assert actual == expected
    assert set().union(*actual.values()) == set(LICENCE_BY_KEYWORD.values())


WORDS = st.lists(st.sampled_from("abcd"), min_size=2, max_size=12)


@settings(deadline=None, max_examples=300)
@given(st.lists(WORDS, min_size=1, max_size=5), WORDS, st.sampled_from([0.5, 0.8, 1.0]))
def test_size_filter_has_no_false_negatives(templates, words, min_score):
    def dice_coefficient(template):
        template_bigrams = set(pairwise(template))
        text_bigrams = set(pairwise(words))
        return (
            2
            * len(template_bigrams & text_bigrams)
            / (len(template_bigrams) + len(text_bigrams))
        )

    passing_scores = {
        str(n): dice_coefficient(template)
        for n, template in enumerate(templates)
        if dice_coefficient(template) >= min_score
    }
    matcher = LicenceMatcher(
        [(str(n), " ".join(template), "") for n, template in enumerate(templates)],
        min_score,
    )
    actual = [match[:2] for match in matcher.matches(" ".join(words))]
    assert len(actual) == bool(passing_scores) and set(actual) <= set(
        passing_scores.items()
    )


def test_matches_rewrapped_full_licence_and_suppresses_nested_notices(spark, tmp_path):
    words = f"{generate_random_text(1, 150)}. All rights reserved. {generate_random_text(2, 150)}".split()
    (tmp_path / "House-1.0.txt").write_text(" ".join(words))
    words[40:43] = ["Jo", "Doe"]
    rewrapped_licence = "\n".join(
        "# " + " ".join(words[start : start + 9]).upper()
        for start in range(0, len(words), 9)
    )
    text = f"{generate_random_text(3, 500)}\n{rewrapped_licence}\n{generate_random_text(4, 500)}"
    templates = standard_templates() + read_templates(spark, str(tmp_path))
    (match,) = (
        scan_licences(create_texts_df(spark, [(1, text)]), templates).first().licences
    )
    assert (match.licence, text[match.start : match.end]) == (
        "House-1.0",
        rewrapped_licence,
    )
    assert match.score == pytest.approx(0.99, abs=0.01)


def test_handles_edge_cases(spark):
    cases = {
        None: [],
        "": [],
        "This work is licensed under the\nAcme Licence.": [],
        "Licensed under the GNU Lesser General Public License, version 3": ["LGPL-3.0"],
        "All rights reserved. Released under the\nMIT licence.": [
            "All-Rights-Reserved",
            "MIT",
        ],
        f"{generate_random_text(1, 50_000)}. Licensed under CC BY 4.0.": ["CC-BY-4.0"],
        "All rights reserved.\n" * 2000: ["All-Rights-Reserved"] * 2000,
    }
    docs = create_texts_df(
        spark, [(None, text) for text in [*cases, *cases]]
    ).withColumn("licences", lit(1))
    assert [
        [match.licence for match in row.licences]
        for row in scan_licences(docs).collect()
    ] == [*cases.values()] * 2
    assert scan_licences(docs.limit(0)).collect() == []
    assert LicenceMatcher([("B", "x y", ""), ("A", "x y", "")], 0.8).matches("x y") == [
        ("A", 1.0, 0, 3)
    ]
