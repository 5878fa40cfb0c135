"""Near-duplicate detection with 64-bit SimHash fingerprints and a binary trie self-join.

Fingerprints are deduplicated first, so a group of exact duplicates costs one row. Two fingerprints within
Hamming distance d agree on at least one of d + 1 bit blocks, so bucketing by block loses no matches.
Oversized buckets are split recursively on their remaining bits. Each bucket's trie is self-joined, and
the task emits only a spanning forest of the resulting edges.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    lit,
    row_number,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from txlens.llm.arrays import find_runs, make_text_udf
from txlens.llm.columns import unique_column_name, text_or_empty
from txlens.llm.components import find_connected_components
from txlens.llm.hamming_trie import BucketTries
from txlens.operators.partitioning import SkewJoinSalter
from txlens.sources.scratch import materialise

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BUCKET_ROWS = 4096
HASH_SEED = 42

_BUCKET_KEYS = ["mask", "masked"]


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a signed long) and ``component_id`` for each input row.

    Fingerprints match if their Hamming distance is at most ``max_distance``. ``component_id`` is the smallest
    ``doc_id`` in the connected component. ``bucket_rows`` limits the trie size and doesn't affect the result.

    Null, empty and blank texts have fingerprint zero, which is matched like any other. Texts are never
    truncated. Duplicate rows get the same result, but a shared id alone doesn't connect rows. Rows with a
    null id are still matched; ``component_id`` is null only if every id in the component is null.
    Other columns are ignored. Empty input produces empty output.
    """
    groups = _assign_components(docs, shingle_words, max_distance, bucket_rows)
    return groups.select(
        "member.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per component of ``find_near_duplicate_groups``.

    The row with the smallest ``doc_id`` is kept (nulls last). Ties are broken by a hash of the row's content.
    """
    key_col = unique_column_name(docs, "member")
    rank_col = unique_column_name(docs, "place")
    groups = _assign_components(docs, shingle_words, max_distance, bucket_rows)
    canonical_keys = groups.where(col("member") == col("first")).select(
        col("member").alias(key_col)
    )
    non_text_cols = [
        docs[f"`{name}`"] for name in docs.columns if name.lower() != "text"
    ]
    dedup_window = Window.partitionBy(key_col).orderBy(
        xxhash64(to_json(struct(*non_text_cols)))
    )
    canonical_docs = docs.withColumn(key_col, _document_key()).join(
        canonical_keys, key_col, "left_semi"
    )
    return (
        canonical_docs.withColumn(rank_col, row_number().over(dedup_window))
        .where(col(rank_col) == 1)
        .drop(key_col, rank_col)
    )


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash: the bits set in over half of its shingles' XXH64 hashes, duplicates included.

    Only A-Z are lowercased, and words are split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words forms a single shingle.
    """

    def hash_text(data: bytes) -> bytes:
        words = data.lower().split()
        shingles = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).tobytes()

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(hash_text(data or b"") for data in texts.to_pylist()), np.int64
            )
        )

    return make_text_udf(lambda: hash_batch, pa.int64())(text.cast("binary"))


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Return ``(node, other)`` edges between distinct fingerprints, with the same connectivity as all matching pairs."""
    if not 0 <= max_distance < bucket_rows.bit_length():
        raise ValueError(
            "max_distance must not be negative, and bucket_rows must be at least 2 ** max_distance"
        )
    pending_rows = fingerprints.select("fingerprint", lit(0).cast("long").alias("mask"))
    masks = {0}
    final_buckets = []
    while masks:
        buckets = _assign_buckets(pending_rows, masks, max_distance + 1)
        oversized = materialise(
            buckets.groupBy(*_BUCKET_KEYS).count().where(col("count") > bucket_rows)
        )
        # Safe to collect: masks depend only on the splitting scheme, so their number doesn't grow with the row count.
        masks = {row.mask for row in oversized.select("mask").distinct().collect()}
        if masks:
            buckets, pending_rows = _separate_oversized_buckets(buckets, oversized)
        final_buckets.append(buckets)
    return (
        reduce(DataFrame.unionByName, final_buckets)
        .repartition(*_BUCKET_KEYS)
        .sortWithinPartitions("masked", "mask", "fingerprint")
        .mapInArrow(partial(_join_tries, max_distance), "node long, other long")
    )


def _separate_oversized_buckets(
    buckets: DataFrame, oversized: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those in buckets within the size limit and those in ``oversized`` buckets."""
    rows, sizes = (
        df.withColumn("bucket", struct(*_BUCKET_KEYS)) for df in (buckets, oversized)
    )
    joined = SkewJoinSalter(rows, "bucket").join(
        rows.drop(*_BUCKET_KEYS), sizes.drop(*_BUCKET_KEYS), ["fingerprint"], "left"
    )
    joined = materialise(
        joined.select("fingerprint", "bucket.*", isnull("count").alias("fits"))
    )
    return joined.where("fits").drop("fits"), joined.where("NOT fits").drop("fits")


def _document_key() -> Column:
    """Build a sortable key that distinguishes documents even when ids are null or duplicated."""
    return struct(
        isnull("doc_id").alias("unnamed"),
        "doc_id",
        xxhash64(text_or_empty()).alias("version"),
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, bucket_rows: int
) -> DataFrame:
    """Return each row's document key (``member``), ``fingerprint`` and its component's smallest key (``first``)."""
    rows = materialise(
        docs.select(
            _document_key().alias("member"),
            fingerprint(col("text"), shingle_words).alias("fingerprint"),
        )
    )
    distinct = materialise(
        rows.groupBy("fingerprint").agg(F.min("member").alias("member"))
    )
    roots = find_connected_components(
        find_spanning_edges(distinct, max_distance, bucket_rows)
    ).toDF("fingerprint", "root")
    with_roots = distinct.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    canonical_keys = with_roots.groupBy("root").agg(F.min("member").alias("first"))
    components = (
        SkewJoinSalter(roots, "root")
        .join(with_roots, canonical_keys, ["fingerprint"])
        .select("fingerprint", "first")
    )
    return SkewJoinSalter(rows, "fingerprint").join(rows, components, ["member"])


def _assign_buckets(rows: DataFrame, masks: set[int], num_blocks: int) -> DataFrame:
    """Explode each row into ``num_blocks`` buckets, each extending its mask with a different block of unmasked bits."""

    def build_child_masks_sql(mask: int) -> str:
        free_bits = [bit for bit in range(64) if not mask >> bit & 1]
        block_masks = np.array(
            [
                sum(1 << bit for bit in free_bits[i::num_blocks])
                for i in range(num_blocks)
            ],
            np.uint64,
        )
        return ", ".join(
            f"{mask | bits}L" for bits in block_masks.view(np.int64).tolist()
        )

    cases = " ".join(
        f"WHEN {mask}L THEN array({build_child_masks_sql(mask)})"
        for mask in sorted(masks)
    )
    exploded = rows.select(
        "fingerprint", expr(f"explode(CASE mask {cases} END) AS mask")
    )
    return exploded.withColumn("masked", expr("fingerprint & mask"))


def _join_tries(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_bucket(batches):
        fingerprints = batch["fingerprint"].to_numpy()
        tries = BucketTries(
            fingerprints.view(np.uint64),
            *find_runs(*(batch[name].to_numpy() for name in _BUCKET_KEYS)),
        )
        roots = fingerprints[tries.first_reachable(max_distance)]
        has_edge = roots != fingerprints
        yield pa.record_batch(
            {"node": fingerprints[has_edge], "other": roots[has_edge]}
        )


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no bucket is split across batches."""
    carryover = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*carryover, batch])
        last_bucket_start = find_runs(
            *(combined[name].to_numpy() for name in _BUCKET_KEYS)
        )[0][-1]
        carryover = [combined.slice(last_bucket_start)]
        if last_bucket_start:
            yield combined.slice(0, last_bucket_start)
    yield from carryover
