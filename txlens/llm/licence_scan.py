"""Licence detection using the Dice coefficient over word bigrams.

A notice is usually a small part of a long text, so templates are compared with *passages*: consecutive whole
sentences or lines. Two sets with a coefficient of t differ in size by a factor of at most (2 - t) / t. That
bound prunes templates that share too few bigrams with a document and limits the length of each passage. The
templates are broadcast, so no shuffle is needed.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence
from itertools import chain, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from txlens.llm.arrays import make_text_udf
from txlens.llm.columns import text_or_empty
from txlens.llm.licence_templates import (
    MAX_TEMPLATE_BYTES,
    Template,
    standard_templates,
)

_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "licence": pa.string(),
            "score": pa.float64(),
            "start": pa.int32(),
            "end": pa.int32(),
        }
    )
)
_WORD_PATTERN = re.compile(r"[^\W_]+")
_SENTENCE_PATTERN = re.compile(r"\S.*?(?:[.!?](?=\s)|$)", re.MULTILINE)
_ROUNDING_TOLERANCE = 1e-9


def scan_licences(
    docs: DataFrame, templates: Sequence[Template] | None = None, min_score: float = 0.8
) -> DataFrame:
    """Add a ``licences`` column of the passages in ``text`` that score at least ``min_score`` against a template.

    The full text is scanned. Each match has a ``licence``, a ``score`` and half-open character offsets ``start``
    and ``end``, and matches are sorted by position. When passages overlap, the one with the largest margin over
    ``min_score``, measured in bigrams, is kept, so a full licence text suppresses the notices it quotes. Ties
    are broken by position, then by licence identifier.

    Null or empty text has no matches. Every row, including duplicates, gets its own result. Other columns pass
    through, nulls included; an existing ``licences`` column is replaced. Empty input returns an empty DataFrame.
    """
    templates = standard_templates() if templates is None else templates
    if not 0 < min_score <= 1:
        raise ValueError("min_score must be above 0 and at most 1")
    if sum(len(template.text.encode()) for template in templates) > MAX_TEMPLATE_BYTES:
        raise ValueError(
            f"the templates exceed the {MAX_TEMPLATE_BYTES} bytes that may be broadcast"
        )
    broadcast_templates = docs.sparkSession.sparkContext.broadcast(
        [(t.licence, t.text, t.required) for t in templates]
    )

    def init_matcher() -> Callable[[pa.Array], pa.Array]:
        matcher = LicenceMatcher(broadcast_templates.value, min_score)
        return lambda texts: pa.array(
            [matcher.matches(text) for text in texts.to_pylist()], _MATCHES_TYPE
        )

    return docs.withColumn(
        "licences", make_text_udf(init_matcher, _MATCHES_TYPE)(text_or_empty())
    )


def normalise_words(text: str) -> list[str]:
    """Split text into lowercase, NFKC-normalised words, dropping punctuation and mapping "licence" to "license"."""
    return _WORD_PATTERN.findall(
        unicodedata.normalize("NFKC", text).lower().replace("licenc", "licens")
    )


class _Sentence(NamedTuple):
    start: int
    end: int
    words: list[str]


class LicenceMatcher:
    """Matches text against ``(licence, text, required)`` templates using an inverted index of their bigrams."""

    def __init__(self, templates: Sequence[tuple[str, str, str]], min_score: float):
        self._min_score = min_score
        self._size_ratio = min_score / (2 - min_score) - _ROUNDING_TOLERANCE
        self._licences = [licence for licence, _, _ in templates]
        self._bigrams = [
            set(pairwise(normalise_words(text))) for _, text, _ in templates
        ]
        self._required = [
            set(normalise_words(required)) for _, _, required in templates
        ]
        self._holders = defaultdict(list)
        for template_id, bigrams in enumerate(self._bigrams):
            for bigram in bigrams:
                self._holders[bigram].append(template_id)
        self._known = set(self._holders)

    def matches(self, text: str) -> list[tuple[str, float, int, int]]:
        """Return ``(licence, score, start, end)`` for the best non-overlapping passages."""
        candidate_ids = self._candidates(normalise_words(text))
        if not candidate_ids:
            return []
        all_sentences = (
            _Sentence(*match.span(), normalise_words(match[0]))
            for match in _SENTENCE_PATTERN.finditer(text)
        )
        sentences = [sentence for sentence in all_sentences if sentence.words]
        sentences_by_bigram = defaultdict(list)
        for i, sentence in enumerate(sentences):
            next_word = sentences[i + 1].words[:1] if i + 1 < len(sentences) else []
            for bigram in self._known.intersection(
                pairwise(sentence.words + next_word)
            ):
                sentences_by_bigram[bigram].append(i)
        passages = []
        for template_id in candidate_ids:
            for start_idx in {
                i
                for bigram in self._bigrams[template_id] & sentences_by_bigram.keys()
                for i in sentences_by_bigram[bigram]
            }:
                passages += self._passages(template_id, sentences, start_idx)
        covered, selected = bytearray(len(text)), []
        for _, start, end, licence, score in sorted(passages):
            if covered.find(1, start, end) < 0:
                covered[start:end] = b"\x01" * (end - start)
                selected.append((licence, score, start, end))
        return sorted(selected, key=lambda match: match[2])

    def _candidates(self, words: list[str]) -> list[int]:
        """Return the ids of templates that share enough bigrams, and all required words, with the full text."""
        overlap_counts = Counter(
            chain.from_iterable(
                map(self._holders.get, self._known.intersection(pairwise(words)))
            )
        )
        candidate_ids = [
            i
            for i, count in overlap_counts.items()
            if count >= self._size_ratio * len(self._bigrams[i])
        ]
        word_set = set(words) if candidate_ids else set()
        return [
            template_id
            for template_id in candidate_ids
            if self._required[template_id] <= word_set
        ]

    def _passages(
        self, template_id: int, sentences: list[_Sentence], start_idx: int
    ) -> Iterator[tuple]:
        """Yield matching passages that begin at sentence ``start_idx``, extending until the size bound is exceeded."""
        template_bigrams = self._bigrams[template_id]
        missing_words = set(self._required[template_id])
        passage_bigrams, overlap, last_word = set(), 0, []
        for i in range(start_idx, len(sentences)):
            _, end, words = sentences[i]
            new_bigrams = set(pairwise(last_word + words)) - passage_bigrams
            passage_bigrams |= new_bigrams
            # Repeated lines add no new bigrams, so the size bound also applies to the sentence count.
            if max(len(passage_bigrams), i - start_idx) * self._size_ratio > len(
                template_bigrams
            ):
                return
            overlap = overlap + len(new_bigrams & template_bigrams)
            last_word = words[-1:]
            missing_words.difference_update(words)
            margin = 2 * overlap - self._min_score * (
                len(passage_bigrams) + len(template_bigrams)
            )
            if margin > -_ROUNDING_TOLERANCE and not missing_words:
                score = 2 * overlap / (len(passage_bigrams) + len(template_bigrams))
                yield -round(margin, 6), sentences[
                    start_idx
                ].start, end, self._licences[template_id], score
