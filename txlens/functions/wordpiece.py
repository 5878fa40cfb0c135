"""Uncased BERT WordPiece tokenization as column expressions.

Subword splitting is delegated to the ``tokenizers`` package inside an Arrow UDF. Special tokens,
truncation and padding use built-in expressions, so results do not depend on Spark's batch boundaries.
"""

from __future__ import annotations

import string
import unicodedata
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, concat, expr, lit
from tokenizers import models

# BERT's special tokens and limits.
PAD = "[PAD]"
UNKNOWN = "[UNK]"
START = "[CLS]"
END = "[SEP]"
MAX_LENGTH = 512
MAX_WORD_CHARS = 100

MAX_VOCABULARY = 1_000_000
CHUNK_CACHE_SIZE = 2**18
_FIELD_TYPES = {"pieces": "array<string>", "piece_ids": "array<bigint>"}


class WordPiece:
    """A WordPiece tokenizer defined by a subword vocabulary and a maximum sequence length."""

    def __init__(
        self,
        spark: SparkSession,
        token_ids: Mapping[str, int],
        max_length: int = MAX_LENGTH,
    ):
        missing = [
            token for token in (PAD, UNKNOWN, START, END) if token not in token_ids
        ]
        if missing:
            raise ValueError(
                f"the vocabulary lacks the special tokens {', '.join(missing)}"
            )
        if max_length < 2:
            raise ValueError(
                f"max_length must leave room for {START} and {END}, got {max_length}"
            )
        self.token_ids = dict(token_ids)
        self.max_length = max_length
        self.max_pieces = max_length - 2
        self._shared = spark.sparkContext.broadcast(self.token_ids)

    @classmethod
    def from_table(cls, vocab_df: DataFrame, max_length: int = MAX_LENGTH) -> WordPiece:
        """Load a ``(token_id, token)`` table. Its size is limited because it is broadcast to every task."""
        entries = (
            vocab_df.select("token", "token_id").limit(MAX_VOCABULARY + 1).collect()
        )
        if len(entries) > MAX_VOCABULARY:
            raise ValueError(
                f"a subword vocabulary may hold at most {MAX_VOCABULARY} tokens"
            )
        return cls(vocab_df.sparkSession, dict(entries), max_length)

    def encode(self, text_col: str = "text") -> Column:
        """Tokenize text into a struct of untruncated ``pieces`` and ``piece_ids``. Both are empty for null text."""
        return self._cut(text_col, "pieces", "piece_ids")

    def pieces(self, text_col: str = "text") -> Column:
        """Return only the subword strings."""
        return self._cut(text_col, "pieces")["pieces"]

    def piece_ids(self, text_col: str = "text") -> Column:
        """Return only the subword ids."""
        return self._cut(text_col, "piece_ids")["piece_ids"]

    def input_ids(self, piece_ids: Column | str) -> Column:
        """Build the model input by truncating the subword ids and adding the start and end tokens."""
        start, end = (array(lit(self.token_ids[token])) for token in (START, END))
        return concat(start, F.slice(piece_ids, 1, self.max_pieces), end)

    def padding(
        self, input_ids: str = "input_ids", width: str = "width"
    ) -> dict[str, Column]:
        """Return a ``withColumns`` mapping that right-pads the ids to ``width`` and adds ``attention_mask``."""
        pad_length = f"{width} - size({input_ids})"
        return {
            input_ids: expr(
                f"concat({input_ids}, array_repeat({self.token_ids[PAD]}L, {pad_length}))"
            ),
            "attention_mask": expr(
                f"concat(array_repeat(1Y, size({input_ids})), array_repeat(0Y, {pad_length}))"
            ),
        }

    def _cut(self, text_col: str, *fields: str) -> Column:
        broadcast_vocab = self._shared

        @arrow_udf(", ".join(f"{field} {_FIELD_TYPES[field]}" for field in fields))
        def tokenize_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokens, ids = zip(*broadcast_vocab.value.items())
            tokenize_chunk = _make_chunk_tokenizer(tokens)
            lookups = {
                "pieces": pa.array(tokens),
                "piece_ids": pa.array(ids, pa.int64()),
            }
            for texts in batches:
                offsets, vocab_indices = _tokenize_texts(tokenize_chunk, texts)
                arrays = [
                    pa.ListArray.from_arrays(offsets, lookups[name].take(vocab_indices))
                    for name in fields
                ]
                yield pa.StructArray.from_arrays(arrays, fields)

        return tokenize_batches(text_col)


def make_input_id_encoder(
    token_ids: Mapping[str, int],
) -> Callable[[pa.Array], pa.ListArray]:
    """Build a text-to-``input_ids`` encoder to call inside a model's UDF, avoiding a second Python worker."""
    tokenize_chunk = _make_chunk_tokenizer(list(token_ids))
    ids = pa.array(token_ids.values(), pa.int64())

    def encode_texts(texts: pa.Array) -> pa.ListArray:
        offsets, vocab_indices = _tokenize_texts(tokenize_chunk, texts)
        truncated = pc.list_slice(
            pa.ListArray.from_arrays(offsets, ids.take(vocab_indices)),
            0,
            MAX_LENGTH - 2,
        )
        bounds = truncated.offsets.to_numpy()
        special_ids = np.tile([token_ids[START], token_ids[END]], len(truncated))
        input_ids = np.insert(
            truncated.flatten().to_numpy(), np.repeat(bounds, 2)[1:-1], special_ids
        )
        return pa.ListArray.from_arrays(bounds + 2 * np.arange(len(bounds)), input_ids)

    return encode_texts


def _make_chunk_tokenizer(tokens: Sequence[str]) -> Callable[[str], list[int]]:
    """Build a tokenizer that returns indices into ``tokens``, so that stored ids can be arbitrary integers."""
    vocab = {token: index for index, token in enumerate(tokens)}
    tokenize_word = models.WordPiece(
        vocab, unk_token=UNKNOWN, max_input_chars_per_word=MAX_WORD_CHARS
    ).tokenize
    normalise_char = lru_cache(CHUNK_CACHE_SIZE)(_normalise_char)

    @lru_cache(CHUNK_CACHE_SIZE)
    def tokenize_chunk(chunk: str) -> list[int]:
        # Fast path: an ASCII alphanumeric chunk is already one word, and normalising costs more than tokenizing.
        if chunk.isascii() and chunk.isalnum():
            return [piece.id for piece in tokenize_word(chunk.lower())]
        words = "".join(
            map(normalise_char, unicodedata.normalize("NFD", chunk))
        ).split()
        return [piece.id for word in words for piece in tokenize_word(word)]

    return tokenize_chunk


def _normalise_char(char: str) -> str:
    """Normalise an NFD-decomposed character by dropping it, surrounding it with spaces or lower-casing it."""
    category = unicodedata.category(char)
    if category in ("Cc", "Cf", "Mn") or char == "\N{REPLACEMENT CHARACTER}":
        return " " if char in "\t\n\r" else ""
    is_cjk = unicodedata.name(char, "").startswith(
        ("CJK UNIFIED IDEOGRAPH", "CJK COMPATIBILITY IDEOGRAPH")
    )
    return (
        f" {char} "
        if is_cjk or category[0] == "P" or char in string.punctuation
        else char.lower()
    )


def _tokenize_texts(
    tokenize_chunk: Callable[[str], list[int]], texts: pa.Array
) -> tuple[pa.Array, pa.Array]:
    """Return the list offsets for each text and the flattened vocabulary indices of all subwords.

    Subwords never span a space and bank statements repeat words, so each distinct chunk is tokenized only once.
    """
    chunks = pc.split_pattern(texts.fill_null(""), " ")
    encoded = chunks.flatten().dictionary_encode()
    distinct_chunks = encoded.dictionary.to_numpy(zero_copy_only=False)
    chunk_tokens = pa.array(
        list(map(tokenize_chunk, distinct_chunks)), pa.list_(pa.int32())
    ).take(encoded.indices)
    return chunk_tokens.offsets.take(chunks.offsets), chunk_tokens.values
