import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from tests.llm.support import (
    get_physical_plan,
    generate_random_text,
    stored,
    create_texts_df,
)
from txlens.llm import queries, token_counts
from txlens.llm.token_counts import PieceCounter, TokenCountCache, count_tokens


@pytest.fixture(scope="module")
def model_path():
    return f"{os.environ['TOKENIZER_DIR']}/{queries.PIECE_MODEL}"


@pytest.fixture(scope="module")
def tokenizer_counts(model_path):
    """Return a function that gives reference (Unigram, SentencePiece) token counts using the same vocabulary."""
    model = SentencePieceProcessor(model_file=model_path)
    pieces = [
        (model.id_to_piece(i), model.get_score(i))
        for i in range(len(model))
        if not model.is_control(i)
    ]
    unigram = Unigram(pieces, unk_id=0, byte_fallback=True)
    return lambda text: (
        len(unigram.tokenize(model.normalize(text or ""))),
        len(model.encode(text or "")),
    )


def test_query_matches_unigram_and_sentencepiece_counts(
    spark, small_dir, tokenizer_counts
):
    result_df = queries.token_counts(spark, small_dir)
    expected = [
        (doc_id, *tokenizer_counts(text))
        for doc_id, text in stored(small_dir, "documents", "doc_id", "text")
    ]
    assert sorted(result_df.collect()) == sorted(expected)
    assert "Exchange" not in get_physical_plan(result_df)


@settings(deadline=None, max_examples=300)
@given(
    st.dictionaries(
        st.text("ab▁", min_size=1, max_size=4),
        st.sampled_from([-1.0, -2.0, -3.0]),
        min_size=1,
    ),
    st.text("abc▁", max_size=14),
)
def test_piece_counter_matches_unigram_on_ties_and_unknown_characters(scores, text):
    unigram = Unigram([("<unk>", 0.0), *scores.items()], unk_id=0, byte_fallback=False)
    assert PieceCounter(scores, byte_fallback=False).count(text) == len(
        unigram.tokenize(text)
    )


def test_full_cache_stays_bounded_and_returns_correct_counts(monkeypatch):
    monkeypatch.setattr(token_counts, "CACHED_WORDS", 10)
    words = [*generate_random_text(1, 500, "ab").split(), "x" * 100]
    cache = TokenCountCache(len)
    assert [cache[word] for word in words] == list(map(len, words))
    assert len(cache) <= 10 and words[-1] not in cache


def test_count_tokens_handles_edge_cases(spark, model_path, tokenizer_counts):
    texts = [
        None,
        "",
        "  ",
        "a\tb\n\n  c ",
        "𓀀 ☃️ 漢字",
        "x" * 5000,
        generate_random_text(1, 30_000),
        "twice",
        "twice",
    ]
    docs_df = create_texts_df(spark, [(None, text) for text in texts]).withColumn(
        "n_tokens", lit("old")
    )
    counts_df = count_tokens(docs_df, model_path)
    assert counts_df.collect() == [
        (None, text, *tokenizer_counts(text)) for text in texts
    ]
    assert count_tokens(docs_df.where("text IS NULL"), model_path).collect() == [
        (None, None, 0, 0)
    ]
    assert count_tokens(docs_df.limit(0), model_path).collect() == []
