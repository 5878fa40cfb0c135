"""Word tokenization and text helpers for transaction descriptions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    trim,
)


@dataclass(frozen=True)
class RegexWordTokenizer:
    """Tokenizes lower-cased text by extracting regex matches. Null text yields no tokens.

    A model saves its tokenizer with its weights, so scoring and training use the same preprocessing.
    """

    pattern: str
    distinct: bool = False

    def __call__(self, text: str = "text") -> Column:
        tokens = regexp_extract_all(
            lower(coalesce(text, lit(""))), lit(self.pattern), 0
        )
        return array_distinct(tokens) if self.distinct else tokens


words = RegexWordTokenizer(r"[\p{L}\p{N}]+")
distinct_words = RegexWordTokenizer(words.pattern, distinct=True)

# These tokenizers drop digits, because store, card and receipt numbers carry no signal about a purchase.
letter_runs = RegexWordTokenizer(r"\p{L}+")
distinct_letter_runs = RegexWordTokenizer(letter_runs.pattern, distinct=True)


def text_key(text: str = "text") -> Column:
    """Join the alphabetic tokens with spaces, giving one key for all purchases with the same merchant and channel."""
    return array_join(letter_runs(text), " ")


def is_blank(text: str) -> Column:
    """Check whether the text is empty or only spaces (U+0020). Return null for null input."""
    return trim(text) == ""


def text_lengths(batch: dict[str, list]) -> dict[str, list]:
    """Count the code points and space-separated words in each ``text``. For use with ``map_batches``."""
    texts = [text or "" for text in batch["text"]]
    split_texts = (text.split(" ") for text in texts)
    return {
        "n_chars": list(map(len, texts)),
        "n_words": [len(parts) - parts.count("") for parts in split_texts],
    }
