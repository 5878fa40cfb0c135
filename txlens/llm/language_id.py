"""Word-level language identification with a conditional random field (CRF), which segments mixed-language text.

Spark builds each language's lexicon from word counts over all training texts. The CRF weights are fitted on a
bounded sample of passages, concatenated into code-switched sequences, and then broadcast to label every word
of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    create_map,
    explode,
    expr,
    lit,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from txlens.llm.arrays import (
    sizes_to_offsets,
    broadcast_model,
    find_runs,
    slices,
    make_text_udf,
)
from txlens.llm.columns import text_or_empty, expand_struct
from txlens.llm.crf import ChainCrf

UNDETERMINED = "und"
# The model takes 1 MB per language.
MAX_LANGUAGES = 256
MIN_LEXICON_COUNT = 3
PASSAGE_WORDS = 32
PASSAGES_PER_SEQUENCE = 4
SEQUENCES_PER_STEP = 32
LEARNING_RATE = 0.3
# Prevents overfitting to the words of a small sample, which would leave the transition weights undertrained.
WEIGHT_DECAY = 1.0

_SEGMENT_TYPE = pa.struct(
    {"lang": pa.string(), "first_word": pa.int32(), "n_words": pa.int32()}
)
_PREDICTION_TYPE = pa.struct(
    {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "segments": pa.list_(_SEGMENT_TYPE),
    }
)


@dataclass(frozen=True)
class LanguageTagger:
    """A trained language identification model: the ordered language labels and the CRF that predicts them."""

    languages: list[str]
    field: ChainCrf

    def identify(self, docs: DataFrame) -> DataFrame:
        """Predict the language of every word, using only ``text``. A word is the letters between whitespace.

        Adds ``lang_pred`` (the language with the largest expected share of the words), ``score`` (that share)
        and ``segments`` (the runs of words with the same most probable language).

        A text that is null or has no letters gets ``und``, score 0 and no segments, as does every text if the
        model has no languages. Each text is one sequence, regardless of length. Ties go to the first language
        in order. Every row, including duplicates, gets its own result. Other columns pass through unless an
        output column has the same name. Empty input gives no rows.
        """
        get_tagger = broadcast_model(docs.sparkSession, self)
        return expand_struct(
            docs,
            make_text_udf(lambda: get_tagger().predict, _PREDICTION_TYPE)(
                text_or_empty()
            ),
        )

    def predict(self, texts: pa.Array) -> pa.Array:
        """Compute the output columns of ``identify`` for one batch of texts."""
        words, text_idx = _tokenize_words(texts)
        if not self.languages or not len(words):
            return pa.array([(UNDETERMINED, 0.0, [])] * len(texts), _PREDICTION_TYPE)
        languages = pa.array(self.languages)
        lengths = np.bincount(text_idx, minlength=len(texts))
        marginals = self.field.marginals(words, lengths)
        shares = np.array(
            [np.bincount(text_idx, probs, len(texts)) for probs in marginals.T]
        ) / np.maximum(lengths, 1)
        labels = marginals.argmax(axis=1)
        starts, sizes = find_runs(text_idx, labels)
        fields = [
            languages.take(labels[starts]),
            starts - sizes_to_offsets(lengths)[text_idx[starts]],
            sizes,
        ]
        segments = pa.LargeListArray.from_arrays(
            sizes_to_offsets(np.bincount(text_idx[starts], minlength=len(texts))),
            pa.StructArray.from_arrays(fields, _SEGMENT_TYPE.names),
        )
        lang_pred = pc.if_else(
            lengths > 0, languages.take(shares.argmax(axis=0)), UNDETERMINED
        )
        # Round the score: float32 error varies with batch shape, so the trailing digits are noise.
        return pa.StructArray.from_arrays(
            [lang_pred, shares.max(axis=0).round(4), segments], _PREDICTION_TYPE.names
        )


def train_language_tagger(
    docs: DataFrame,
    sample_passages: int = 1000,
    lexicon_words: int = 5000,
    steps: int = 100,
    seed: int = 0,
) -> LanguageTagger:
    """Train a tagger on ``text`` and ``lang``. Rows with a null language or no letters are ignored.

    A language's lexicon contains the words with a relative frequency of at least ``1 / lexicon_words``, which
    caps its size at ``lexicon_words``. The weights are trained for ``steps`` steps on at most ``sample_passages``
    passages per language, each up to ``PASSAGE_WORDS`` words long and sampled from anywhere in its texts.
    Sampled texts are deduplicated.
    """
    labelled = docs.where("lang IS NOT NULL AND text IS NOT NULL").select(
        "lang", "text"
    )
    counts_df = (
        labelled.where(col("text").rlike(r"\p{L}"))
        .groupBy("lang")
        .agg(approx_count_distinct("text"))
        .limit(MAX_LANGUAGES + 1)
    )
    text_counts = dict(counts_df.collect())
    if len(text_counts) > MAX_LANGUAGES:
        raise ValueError(f"a tagger tells at most {MAX_LANGUAGES} languages apart")
    languages = sorted(text_counts)
    if not languages:
        return LanguageTagger([], ChainCrf([]))
    lexicon = _build_lexicon(labelled, lexicon_words)
    crf = ChainCrf(
        [
            lexicon.filter(pc.field("lang") == lang)["word"].combine_chunks()
            for lang in languages
        ]
    )
    sample = _sample_passages(labelled, text_counts, sample_passages, seed)
    labels = pc.index_in(sample["lang"], value_set=pa.array(languages)).to_numpy()
    passages = sample["words"].combine_chunks()
    rng = np.random.default_rng(seed)
    if len(passages):
        crf.fit(
            [_make_code_switched_batch(passages, labels, rng) for _ in range(steps)],
            LEARNING_RATE,
            WEIGHT_DECAY,
        )
    return LanguageTagger(languages, crf)


def _tokenize_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the lower-cased words of all texts in order, and the index of each word's text."""
    tokens = pc.utf8_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(encoded.dictionary), r"^\PL+|[^\pL\pM]+", ""
    )
    vocabulary = normalised.dictionary_encode()
    token_ids = encoded.indices.to_numpy()
    is_word = (pc.binary_length(normalised).to_numpy() > 0)[token_ids]
    words = pa.DictionaryArray.from_arrays(
        vocabulary.indices.to_numpy()[token_ids[is_word]], vocabulary.dictionary
    )
    return words, np.repeat(np.arange(len(texts)), tokens.value_lengths())[is_word]


def _build_lexicon(labelled: DataFrame, lexicon_words: int) -> pa.Table:
    """Return the frequent ``word`` values for each ``lang``, counted over all rows."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            full_batch.slice(*rows)
            for full_batch in batches
            for rows in slices(full_batch["text"])
        ):
            for lang in batch["lang"].unique():
                words, _ = _tokenize_words(
                    batch["text"].filter(pc.equal(batch["lang"], lang))
                )
                freqs = np.bincount(words.indices, minlength=len(words.dictionary))
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(freqs)),
                        "word": words.dictionary,
                        "uses": freqs,
                    }
                )

    counts = (
        labelled.mapInArrow(count_words, "lang string, word string, uses long")
        .where("lang IS NOT NULL")
        .groupBy("lang", "word")
        .agg(F.sum("uses").alias("uses"))
    )
    # Safe to broadcast: one row per language, and the language count has already been checked.
    totals = broadcast(
        counts.groupBy("lang").agg(F.sum("uses").alias("total")).where("total > 0")
    )
    frequent = counts.join(totals, "lang").where(
        f"uses >= {MIN_LEXICON_COUNT} AND uses >= total / {lexicon_words:d}"
    )
    return frequent.select("lang", "word").toArrow()


def _sample_passages(
    labelled: DataFrame, text_counts: dict[str, int], limit: int, seed: int
) -> pa.Table:
    """Sample at most ``limit`` passages (lists of ``words``) per ``lang``, deterministically by content hash."""
    rates = create_map(
        *(
            lit(value)
            for lang, count in text_counts.items()
            for value in (lang, limit / count)
        )
    )
    uniform_hash = shiftrightunsigned(xxhash64("text", lit(seed)), 11) / 2.0**53

    def to_word_lists(texts: pa.Array) -> pa.Array:
        words, text_idx = _tokenize_words(texts)
        offsets = sizes_to_offsets(np.bincount(text_idx, minlength=len(texts)))
        return pa.LargeListArray.from_arrays(offsets, words.dictionary_decode())

    passages_expr = f"transform(sequence(1, size(words), {PASSAGE_WORDS}), at -> slice(words, at, {PASSAGE_WORDS}))"
    sampling_window = Window.partitionBy("lang").orderBy(xxhash64("words", lit(seed)))
    return (
        labelled.where(uniform_hash < rates[col("lang")])
        .distinct()
        .withColumn(
            "words",
            make_text_udf(lambda: to_word_lists, pa.list_(pa.string()))(col("text")),
        )
        .where("size(words) > 0")
        .select("lang", explode(expr(passages_expr)).alias("words"))
        .withColumn("place", row_number().over(sampling_window))
        .where(col("place") <= limit)
        .toArrow()
        .sort_by([("lang", "ascending"), ("place", "ascending")])
    )


def _make_code_switched_batch(
    passages: pa.Array, labels: np.ndarray, rng: np.random.Generator
) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """Build a batch of training sequences by concatenating random passages to simulate code-switching."""
    indices = rng.integers(
        len(passages), size=SEQUENCES_PER_STEP * PASSAGES_PER_SEQUENCE
    )
    sampled = passages.take(indices)
    passage_lengths = sampled.value_lengths().to_numpy()
    sequence_lengths = passage_lengths.reshape(SEQUENCES_PER_STEP, -1).sum(axis=1)
    return (
        sampled.flatten().dictionary_encode(),
        np.repeat(labels[indices], passage_lengths),
        sequence_lengths,
    )
