import itertools
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.support import (
    create_documents_df,
    generate_random_text,
    stored,
    create_texts_df,
)
from txlens.llm import queries
from txlens.llm.crf import forward_backward
from txlens.llm.language_id import train_language_tagger

# Two synthetic languages with largely overlapping alphabets.
ALPHABETS_BY_LANGUAGE = {"xx": "aeioklmnt", "yy": "aeiorsmnß"}


@pytest.fixture(scope="module")
def tagger(spark):
    rows = [
        (n, generate_random_text(n, 80, ALPHABETS_BY_LANGUAGE[lang]), lang, None)
        for n, lang in enumerate(["xx", "yy"] * 30)
    ]
    edge_case_rows = [
        (None, None, "zz", None),
        (70, "123 !", "zz", None),
        (71, "qqq", None, None),
        rows[0],
    ]
    return train_language_tagger(create_documents_df(spark, rows + edge_case_rows))


def test_forward_backward_matches_sum_over_all_paths():
    rng = np.random.default_rng(0)
    potentials = rng.random((5, 3))
    transitions = rng.random((3, 3))
    lengths = np.array([2, 0, 4, 1, 4])
    word_ids = rng.integers(5, size=lengths.sum())
    marginals = np.zeros((len(word_ids), 3))
    transition_counts = np.zeros((3, 3))
    for positions in np.split(np.arange(len(word_ids)), np.cumsum(lengths)[:-1]):
        paths = [
            np.array(path, int)
            for path in itertools.product(range(3), repeat=len(positions))
        ]
        weights = np.array(
            [
                potentials[word_ids[positions], p].prod()
                * transitions[p[:-1], p[1:]].prod()
                for p in paths
            ]
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[positions, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    actual = forward_backward(potentials, word_ids, lengths, transitions)
    assert np.allclose(actual[0], marginals) and np.allclose(
        actual[1], transition_counts
    )


def test_held_out_accuracy(spark, medium_dir):
    true_langs = dict(stored(medium_dir, "documents", "doc_id", "lang"))
    rows = queries.language_id(spark, medium_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in true_langs
    }
    assert (
        np.mean(
            [row.lang_pred == true_langs[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.97
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_detects_language_switches_and_learns_higher_self_transition_weights(
    spark, tagger
):
    segment_specs = [("yy", 40), ("xx", 20), ("yy", 40)]
    text = " ".join(
        generate_random_text(100 + n, n_words, ALPHABETS_BY_LANGUAGE[lang])
        for n, (lang, n_words) in enumerate(segment_specs)
    )
    row = tagger.identify(create_texts_df(spark, [(1, text)])).first()
    assert [segment.lang for segment in row.segments] == ["yy", "xx", "yy"]
    assert [segment.first_word for segment in row.segments] == pytest.approx(
        [0, 40, 60], abs=2
    )
    assert (row.lang_pred, row.score) == ("yy", pytest.approx(0.8, abs=0.04))
    assert np.diag(tagger.field.transitions).min() > tagger.field.transitions[0, 1]


def test_handles_edge_cases(spark, tagger):
    assert tagger.languages == ["xx", "yy"]
    long_text = f"{generate_random_text(1, 9_000, ALPHABETS_BY_LANGUAGE['xx'])} {generate_random_text(2, 21_000, ALPHABETS_BY_LANGUAGE['yy'])}"
    texts = [None, "", "12 ½ ́ ...", "KILT!", "KILT!", "rß" * 4000, long_text]
    docs = create_texts_df(spark, [(None, text) for text in texts]).withColumns(
        {"score": lit("x"), "_fields": lit(1)}
    )
    rows = tagger.identify(docs).collect()
    assert [row.lang_pred for row in rows] == [
        "und",
        "und",
        "und",
        "xx",
        "xx",
        "yy",
        "yy",
    ]
    assert (rows[0].score, rows[0]["_fields"], rows[-1].score) == (
        0,
        1,
        pytest.approx(0.7, abs=0.02),
    )
    assert tagger.identify(docs.limit(0)).collect() == []
    assert {
        row.lang_pred
        for row in train_language_tagger(create_documents_df(spark, []))
        .identify(docs)
        .collect()
    } == {"und"}
