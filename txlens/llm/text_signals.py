"""Text quality signals as Spark SQL expressions. Each is computed per row in at most O(n log n) time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from txlens.llm.columns import WORD_PATTERN, bind_once

REPEAT_WINDOW_WORDS = 8


def text_signals(text: Column) -> Column:
    """Return a struct of counts for a non-null text. Words are delimited by ASCII whitespace.

    - ``n_words`` and ``word_chars``: the number of words and their total length in code points.
    - ``n_symbols``: characters in ``#*$%&|<>``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a repeated 8-gram, including its first occurrence.
    - ``n_stutters``: words identical to the previous word.
    - ``n_capitals`` and ``n_non_letters``: uppercase and non-letter characters within words.
    """

    def compute_signals(words: Column) -> Column:
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": bind_once(lines, _count_duplicates),
            "n_repeat_words": _count_repeated_words(words),
            "n_stutters": size(
                F.filter(words, lambda word, i: word == get(words, i - 1))
            ),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_non_letters": regexp_count(text, lit(r"[^\p{L}\x20\x09-\x0D\p{M}]")),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return bind_once(regexp_extract_all(text, lit(WORD_PATTERN), 0), compute_signals)


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _count_repeated_words(words: Column) -> Column:
    width = REPEAT_WINDOW_WORDS

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        """Return the start positions of duplicate n-grams, which are adjacent once sorted."""
        duplicates = F.filter(
            sorted_ngrams,
            lambda ngram, i: (ngram.words == get(sorted_ngrams, i - 1).words)
            | (ngram.words == get(sorted_ngrams, i + 1).words),
        )
        return sort_array(transform(duplicates, lambda ngram: ngram.start))

    def count_covered_words(starts: Column) -> Column:
        word_counts = transform(
            starts, lambda start, i: least(get(starts, i + 1) - start, lit(width))
        )
        return aggregate(word_counts, lit(0), lambda total, count: total + count)

    def count_from_ngrams(ngrams: Column) -> Column:
        indexed = transform(
            ngrams, lambda ngram, i: struct(ngram.alias("words"), i.alias("start"))
        )
        return when(
            _count_duplicates(ngrams) > 0,
            bind_once(
                bind_once(sort_array(indexed), find_duplicate_starts),
                count_covered_words,
            ),
        ).otherwise(0)

    ngrams = transform(
        sequence(lit(1), size(words) - width + 1),
        lambda start: array_join(F.slice(words, start, width), " "),
    )
    return when(size(words) > width, bind_once(ngrams, count_from_ngrams)).otherwise(0)
