"""Benchmark decontamination: find n-gram overlap between training documents and benchmark items.

The items' word n-grams are broadcast as a hash set. Tasks hash every n-gram in their documents, look it up,
and verify each hit word by word to rule out hash collisions. The corpus is not shuffled. A benchmark that
exceeds the broadcast limit is split into blocks, and the corpus is scanned once per block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from txlens.llm.arrays import (
    to_binary_array,
    broadcast_model,
    flatten_text_bytes,
    is_run_start,
    expand_ranges,
    find_runs,
    make_text_udf,
)
from txlens.llm.columns import unique_column_name, text_or_empty, expand_struct
from txlens.llm.spans import SPANS_TYPE, remove_byte_spans, merge_spans
from txlens.sources.scratch import materialise

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5
BROADCAST_BYTES = 16 << 20

_HITS_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": SPANS_TYPE,
    }
)
# Lower-cases A to Z and maps non-alphanumeric ASCII characters to zero.
_BYTE_NORMALISATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0 for byte in range(256)
).lower()
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_ITEM_OVERHEAD_BYTES = 16
_HIT_BATCH_SIZE = 1 << 18


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: float = MIN_HIT_PERCENT,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Check each document's ``text`` for n-gram overlap with the ``(item_id, text)`` rows of a benchmark.

    A to Z are lower-cased, and a word is a run of ASCII letters, digits and non-ASCII characters. An n-gram
    is ``window_words`` consecutive words of an item, or the whole item if it is shorter. A document's word is
    a hit if it is part of a matching n-gram. Adds ``n_words``, ``n_hit``, ``item_ids`` (the matched items,
    sorted as strings), ``spans`` (half-open UTF-8 byte offsets of the matches, merged where they overlap)
    and ``contaminated`` (at least one word, and at least ``min_hit_percent`` of all words, are hits).

    Null or empty text has no words, in either table, and long texts are never truncated. An item with a null
    id produces hits but is omitted from ``item_ids``. Duplicate items count once, and items that share an
    n-gram all match. Every document row, including duplicates, gets its own result. Other columns pass through
    unless an output column has the same name. Empty input gives no rows, and an empty benchmark gives no hits.
    """
    hits_col = unique_column_name(docs, "found")
    rows = docs.withColumn(hits_col, lit(None).cast(from_arrow_type(_HITS_TYPE)))
    for block_idx, items in enumerate(_blocks(benchmark, broadcast_bytes)):
        # Materialise between scans so that executors hold only one block in memory at a time.
        rows = materialise(rows) if block_idx else rows
        rows = rows.withColumn(
            hits_col, _scan(rows, NgramSet(items, window_words), col(hits_col))
        )
    rows = expand_struct(rows, col(hits_col)).drop(hits_col)
    meets_threshold = 100 * col("n_hit") >= min_hit_percent * col("n_words")
    return rows.withColumn("contaminated", (col("n_hit") > 0) & meets_threshold)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **settings: float
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags with these settings, leaving the rest unchanged."""
    return (
        _find_contamination_with_rows(docs, benchmark, settings)
        .where("NOT contaminated")
        .select("row.*")
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, **settings: float
) -> DataFrame:
    """Remove the spans found by ``find_contamination`` from every row's ``text``. Null text stays null."""
    cleaned_text = remove_byte_spans(col("text"), col("spans")).cast("string")
    rows = _find_contamination_with_rows(docs, benchmark, settings)
    return rows.select(col("row").withField("text", cleaned_text).alias("row")).select(
        "row.*"
    )


def _find_contamination_with_rows(
    docs: DataFrame, benchmark: DataFrame, settings: dict[str, float]
) -> DataFrame:
    return find_contamination(
        docs.select(struct("*").alias("row"), "text"), benchmark, **settings
    )


def _blocks(benchmark: DataFrame, max_bytes: int) -> Iterator[pa.Table]:
    """Deduplicate the benchmark items and hash-partition them into blocks of at most ``max_bytes`` bytes."""
    items = benchmark.select(
        col("item_id").cast("string"), text_or_empty().alias("text")
    ).distinct()
    item_bytes, n_blocks = (
        octet_length(concat_ws("", "item_id", "text")) + _ITEM_OVERHEAD_BYTES,
        1,
    )
    while True:
        block_key = pmod(xxhash64("item_id", "text"), lit(n_blocks))
        sizes = items.groupBy(block_key).agg(
            F.sum(item_bytes).alias("block"), F.max(item_bytes).alias("item")
        )
        largest_block, largest_item = sizes.agg(F.max("block"), F.max("item")).first()
        if (largest_block or 0) <= max_bytes:
            return (
                items.where(block_key == block_idx).toArrow()
                for block_idx in range(n_blocks)
            )
        if largest_item > max_bytes:
            raise ValueError(
                f"one benchmark item has {largest_item} bytes; raise broadcast_bytes above that"
            )
        n_blocks *= -(-largest_block // max_bytes)


def _scan(rows: DataFrame, ngrams: NgramSet, earlier: Column) -> Column:
    get_ngrams = broadcast_model(rows.sparkSession, ngrams)
    return make_text_udf(lambda: partial(_accumulate_hits, get_ngrams()), _HITS_TYPE)(
        text_or_empty(), earlier
    )


def _accumulate_hits(ngrams: NgramSet, texts: pa.Array, earlier: pa.Array) -> pa.Array:
    """Merge the current block's hits with those from the ``earlier`` blocks."""
    words = _TokenizedTexts.of(texts)
    spans = [[] for _ in range(len(texts))]
    item_ids = [set() for _ in range(len(texts))]
    for doc_idx, previous_hits in enumerate(earlier.to_pylist()):
        if previous_hits:
            spans[doc_idx].extend(
                (span["start"], span["end"]) for span in previous_hits["spans"]
            )
            item_ids[doc_idx].update(previous_hits["item_ids"])
    for positions, length, ngram_ids in ngrams.occurrences(words):
        doc_indices = np.searchsorted(words.bounds, positions, side="right") - 1
        starts = words.starts[positions].tolist()
        ends = words.ends[positions + length - 1].tolist()
        for offset, count in zip(*find_runs(doc_indices)):
            run = slice(offset, offset + count)
            spans[doc_indices[offset]] = merge_spans(
                [*spans[doc_indices[offset]], *zip(starts[run], ends[run])]
            )
            item_ids[doc_indices[offset]].update(ngrams.items_with(ngram_ids[run]))
    rows = zip(
        np.diff(words.bounds).tolist(),
        map(words.count_inside, range(len(texts)), spans),
        item_ids,
        spans,
    )
    return pa.array(
        [
            (n_words, n_hit, sorted(ids), doc_spans)
            for n_words, n_hit, ids, doc_spans in rows
        ],
        _HITS_TYPE,
    )


@dataclass(frozen=True)
class _TokenizedTexts:
    """A tokenized batch: normalised words, their byte offsets within each text, and each text's word range."""

    values: pa.Array
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _TokenizedTexts:
        data, text_bounds = flatten_text_bytes(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        )
        data = np.frombuffer(
            data.tobytes().translate(_BYTE_NORMALISATION_TABLE), np.uint8
        )
        in_word = data != 0
        edges = np.flatnonzero(np.diff(in_word, prepend=False))
        starts, ends = edges[0::2], edges[1::2]
        bounds = np.searchsorted(starts, text_bounds)
        text_offsets = np.repeat(text_bounds[:-1], np.diff(bounds))
        return cls(
            to_binary_array(data[in_word], ends - starts),
            starts - text_offsets,
            ends - text_offsets,
            bounds,
        )

    def count_inside(self, text: int, spans: list[tuple[int, int]]) -> int:
        """Count the words of the text at index ``text`` that fall within ``spans``, which must be disjoint."""
        if not spans:
            return 0
        return int(
            np.diff(
                np.searchsorted(
                    self.starts[self.bounds[text] : self.bounds[text + 1]], spans
                )
            ).sum()
        )


class NgramSet:
    """An array-backed hash set of distinct benchmark n-grams, with an inverted index from n-gram to items."""

    def __init__(self, items: pa.Table, window_words: int):
        words = _TokenizedTexts.of(items["text"].combine_chunks())
        encoded = words.values.dictionary_encode()
        self._item_ids = items["item_id"].to_pylist()
        self._vocabulary = encoded.dictionary
        self._word_ids = encoded.indices.to_numpy()

        sizes = np.diff(words.bounds)
        counts = np.where(sizes > 0, np.maximum(sizes - window_words + 1, 1), 0)
        starts = expand_ranges(words.bounds[:-1], counts)
        lengths = np.repeat(np.minimum(sizes, window_words), counts)
        self._window_lengths = set(np.unique(lengths).tolist())
        hashes = np.zeros(len(starts), np.uint64)
        for length, all_hashes in self._hashes_by_length(self._word_ids):
            hashes[lengths == length] = all_hashes[starts[lengths == length]]

        order = np.argsort(hashes)
        hashes = hashes[order]
        starts = starts[order]
        lengths = lengths[order]
        is_distinct = is_run_start(hashes, lengths)
        for offset in range(window_words):
            is_distinct |= is_run_start(
                self._word_ids[starts + np.minimum(offset, lengths - 1)]
            )
        self._items = np.repeat(np.arange(len(sizes), dtype=np.int32), counts)[order]
        self._item_bounds = np.append(np.flatnonzero(is_distinct), len(order)).astype(
            np.int32
        )
        self._hashes = hashes[is_distinct]
        self._firsts = starts[is_distinct].astype(np.int32)
        self._lengths = lengths[is_distinct].astype(np.int32)
        # An n-gram's slot is the top bits of its hash. Most slots are empty, so most lookups exit early.
        slot_bits = len(self._hashes).bit_length() + 3
        self._slot_shift = 64 - slot_bits
        self._taken = np.zeros(1 << slot_bits, bool)
        self._taken[self._hashes >> self._slot_shift] = True

    def occurrences(
        self, words: _TokenizedTexts
    ) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """Yield batches of verified matches as (sorted start word positions, n-gram length, n-gram ids)."""
        ids = (
            pc.index_in(words.values, value_set=self._vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        for length, hashes in self._hashes_by_length(ids):
            candidates = np.flatnonzero(
                self._taken[(hashes >> self._slot_shift).view(np.int64)]
            )
            for batch_start in range(0, len(candidates), _HIT_BATCH_SIZE):
                starts = candidates[batch_start : batch_start + _HIT_BATCH_SIZE]
                lower_bounds = np.searchsorted(self._hashes, hashes[starts])
                has_hash_match = (
                    self._hashes.take(lower_bounds, mode="clip") == hashes[starts]
                )
                starts = starts[has_hash_match]
                lower_bounds = lower_bounds[has_hash_match]
                n_hash_matches = (
                    np.searchsorted(self._hashes, hashes[starts], side="right")
                    - lower_bounds
                )
                starts = np.repeat(starts, n_hash_matches)
                ngram_ids = expand_ranges(lower_bounds, n_hash_matches)
                is_match = self._lengths[ngram_ids] == length
                is_match &= (
                    starts + length
                    <= words.bounds[np.searchsorted(words.bounds, starts, side="right")]
                )
                for i in range(length):
                    is_match &= ids[starts + i] == self._word_ids.take(
                        self._firsts[ngram_ids] + i, mode="clip"
                    )
                yield starts[is_match], length, ngram_ids[is_match]

    def items_with(self, ngram_ids: np.ndarray) -> set[str]:
        """Return the ids of the items that contain any of the given n-grams."""
        ngram_ids = np.unique(ngram_ids)
        starts = self._item_bounds[ngram_ids]
        item_indices = np.unique(
            self._items[
                expand_ranges(starts, self._item_bounds[ngram_ids + 1] - starts)
            ]
        )
        return {self._item_ids[item_idx] for item_idx in item_indices.tolist()} - {None}

    def _hashes_by_length(self, ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each indexed n-gram length with the rolling hash of that many word ids at every position."""
        ids = (ids + 2).astype(np.uint64)
        hashes = np.zeros(len(ids) + 1, np.uint64)
        for length in range(1, min(max(self._window_lengths, default=0), len(ids)) + 1):
            hashes = (hashes[:-1] + ids[length - 1 :]) * _MULTIPLIER
            if length in self._window_lengths:
                yield length, hashes
