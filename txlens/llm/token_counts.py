"""Token counting for a unigram tokenizer, without materialising the tokens.

An Aho-Corasick automaton finds the vocabulary pieces that end at each character, and a Viterbi pass tracks
the best score and its piece count. No lattice, backtracking or shuffle is needed.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping
from functools import partial
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from txlens.llm.arrays import sizes_to_offsets, make_text_udf
from txlens.llm.columns import text_or_empty, expand_struct
from txlens.sources.files import HadoopPath

MAX_MODEL_BYTES = 64 << 20
# SentencePiece scores an unknown character as the minimum piece score minus this penalty.
UNKNOWN_PENALTY = 10.0
CACHED_WORDS = 1 << 18
MAX_CACHED_WORD_CHARS = 64

_COUNTS_TYPE = pa.struct({"n_tokens": pa.int64(), "n_model_tokens": pa.int64()})
# Serialised protobuf for ``normalizer_spec {add_dummy_prefix: false, remove_extra_whitespaces: false}``.
# Appending it to a model overrides those two settings.
_KEEP_SPACES_PROTO = b"\x1a\x04\x18\x00\x20\x00"
_WORD_PATTERN = re.compile("▁*[^▁]+|▁+")
_CROSS_WORD_PATTERN = re.compile("[^▁]▁")


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Add ``n_tokens``, the number of pieces in the highest-scoring segmentation of each ``text``.

    ``model_path`` is a SentencePiece model, which supplies the normaliser, the pieces and their scores.
    ``n_tokens`` uses unigram segmentation, even for a BPE model. ``n_model_tokens`` is added as a cross-check
    and comes from the model's own encoder; use it for token budgets with a BPE model. Special tokens are
    neither added nor recognised.

    Null and empty texts have 0 tokens, and texts are never truncated. Score ties go to the segmentation with
    the longer last piece. Duplicate rows are preserved. Other columns pass through, nulls included, unless
    their names collide with the added columns. Empty input produces empty output.
    """
    spark = docs.sparkSession
    model_file = HadoopPath(spark, model_path)
    if model_file.size() > MAX_MODEL_BYTES:
        raise ValueError(
            f"{model_path} is larger than the {MAX_MODEL_BYTES} bytes that may be broadcast"
        )
    model = spark.sparkContext.broadcast(model_file.read())

    def make_batch_counter() -> Callable[[pa.Array], pa.Array]:
        processor = SentencePieceProcessor(model_proto=model.value)
        # The encoder receives words that are already normalised, so it must preserve their whitespace.
        encoder = SentencePieceProcessor(model_proto=model.value + _KEEP_SPACES_PROTO)
        return partial(
            _count_slice_tokens,
            processor.normalize,
            PieceCounter.of_model(processor),
            encoder,
        )

    return expand_struct(
        docs, make_text_udf(make_batch_counter, _COUNTS_TYPE)(text_or_empty())
    )


def _count_slice_tokens(
    normalise: Callable[[str], str],
    counter: PieceCounter,
    encoder: SentencePieceProcessor,
    texts: pa.Array,
) -> pa.Array:
    """Count tokens once per distinct word in ``texts``, then sum the counts for each text."""
    words = pa.array(
        (counter.words(normalise(text)) for text in texts.to_pylist()),
        pa.list_(pa.large_string()),
    )
    occurrences = words.flatten().dictionary_encode()
    distinct_words = occurrences.dictionary.to_pylist()

    def sum_per_text(counts: Iterable[int]) -> np.ndarray:
        return np.diff(
            sizes_to_offsets(
                np.fromiter(counts, np.int64)[occurrences.indices.to_numpy()]
            )[words.offsets.to_numpy()]
        )

    unigram_counts = (counter.counts[word] for word in distinct_words)
    model_counts = map(len, encoder.encode(distinct_words, num_threads=1))
    return pa.StructArray.from_arrays(
        [sum_per_text(unigram_counts), sum_per_text(model_counts)], _COUNTS_TYPE.names
    )


class TokenCountCache(dict):
    """Lazily computed token counts by word. Only short words are cached, and the cache is cleared when full."""

    def __init__(self, count: Callable[[str], int]):
        self._count = count

    def __missing__(self, word: str) -> int:
        count = self._count(word)
        if len(word) <= MAX_CACHED_WORD_CHARS:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = count
        return count


class PieceCounter:
    """Counts the pieces in normalised text, where ``▁`` represents a space.

    With ``byte_fallback``, an unknown character counts as one piece per UTF-8 byte. Otherwise, consecutive
    unknown characters count as a single piece.
    """

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool):
        self._matcher = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._matcher.add_word(piece, (len(piece), score))
        self._matcher.make_automaton()
        self._characters = {piece for piece in scores if len(piece) == 1}
        self._unknown = (1, min(scores.values()) - UNKNOWN_PENALTY)
        self._byte_fallback = byte_fallback
        self._words_stand_alone = (byte_fallback or "▁" in scores) and not any(
            map(_CROSS_WORD_PATTERN.search, scores)
        )
        self.counts = TokenCountCache(self._viterbi)

    @classmethod
    def of_model(cls, model: SentencePieceProcessor) -> PieceCounter:
        """Build a counter from a model's vocabulary, excluding control, unknown, unused and byte pieces."""
        ids = range(model.get_piece_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        scores = {
            model.id_to_piece(i): model.get_score(i)
            for i in ids
            if not any(check(i) for check in special_checks)
        }
        return cls(scores, byte_fallback=any(map(model.is_byte, ids)))

    def count(self, text: str) -> int:
        """Return the number of pieces in the text's highest-scoring segmentation."""
        return sum(self.counts[word] for word in self.words(text))

    def words(self, text: str) -> list[str]:
        """Split into words if no piece can cross a word boundary, so counts are additive; else return ``[text]``."""
        return _WORD_PATTERN.findall(text) if self._words_stand_alone else [text]

    def _viterbi(self, text: str) -> int:
        # Matches are ordered by end position, longest first; only a strictly higher score replaces an earlier match.
        matches = self._matcher.iter(text)
        if not self._characters.issuperset(text):
            unknown_matches = [
                (end, self._unknown)
                for end, char in enumerate(text)
                if char not in self._characters
            ]
            matches = sorted([*matches, *unknown_matches], key=lambda match: match[0])
        # Prefixes are indexed by their last character, so the empty prefix is at index -1.
        best_scores = [-inf] * len(text) + [0.0]
        piece_counts = [0] * (len(text) + 1)
        unknown, last_unknown = self._unknown, None
        for end, match in matches:
            prev_end = end - match[0]
            score = best_scores[prev_end] + match[1]
            if score > best_scores[end]:
                increment = 1
                if match is unknown:
                    increment = (
                        len(text[end].encode())
                        if self._byte_fallback
                        else int(last_unknown != prev_end)
                    )
                    last_unknown = end
                best_scores[end], piece_counts[end] = (
                    score,
                    piece_counts[prev_end] + increment,
                )
        return piece_counts[len(text) - 1]
