"""Exact substring deduplication using suffix arrays.

1. Identical texts are deduplicated, keeping the first. Spark then counts the anchors of all windows (see
   ``shards``). A window whose anchor occurs only once cannot repeat, so most of the corpus is never sorted.
2. Each shard sorts its remaining suffixes (Larsson-Sadakane). The LCP array (Kasai) identifies windows that
   repeat within the shard. Only the first occurrence is emitted, so a hot passage is shuffled once per shard.
3. The shards' suffix arrays are partitioned by anchor as sorted runs, then merged by binary search on the raw
   bytes. Windows with a frequent anchor are salted with their own hash to spread them across tasks.

There is no all-pairs comparison of shards, and a task holds only one shard or one bounded merge at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    isnotnull,
    least,
    length,
    lit,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from txlens.llm.arrays import (
    to_binary_array,
    flatten_text_bytes,
    expand_ranges,
    find_runs,
)
from txlens.llm.columns import text_or_empty
from txlens.llm.shards import Shard, split_into_shards, compute_rolling_hashes
from txlens.llm.spans import remove_byte_spans
from txlens.llm.suffix_arrays import (
    MAX_POSITION,
    POSITION_BITS,
    build_lcp_array,
    merge_runs,
    build_suffix_array,
)
from txlens.operators.partitioning import (
    PARTS_PER_PARTITION,
    SkewJoinSalter,
    find_frequent_keys,
)
from txlens.session import shuffle_partitions
from txlens.sources.scratch import materialise

HOT_ANCHOR_SAMPLE = 0.01
MIN_HOT_ANCHOR_USES = 5000

# Anchor extraction and run merging are fastest on chunks that fit in the CPU cache.
_ANCHOR_SHARD_BYTES = 1 << 16
_RUNS_PER_MERGE = 512

_SPAN_SCHEMA = pa.schema(
    {"doc": pa.int64(), "version": pa.int64(), "start": pa.int32(), "size": pa.int32()}
)
# A sorted run stores its bytes and window offsets. Rows where these are null are confirmed duplicate spans.
_RUN_SCHEMA = pa.schema(
    [
        *_SPAN_SCHEMA,
        ("route", pa.int64()),
        ("data", pa.binary()),
        ("suffixes", pa.binary()),
    ]
)


def remove_repeated_spans(
    docs: DataFrame,
    min_bytes: int = 100,
    shard_bytes: int = 1 << 20,
    runs_per_route: int = 4096,
) -> DataFrame:
    """Remove every byte of ``text`` covered by a substring of ``min_bytes`` UTF-8 bytes that also occurs earlier.

    Earlier means in a document with a smaller ``doc_id``, or at a lower offset in the same document. Matches
    may overlap, never cross documents, and are computed on the original input. Returns one row per input row:
    ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed ranges, as half-open byte offsets) and ``kept`` (the
    remaining bytes; binary, because a span boundary can split a character). ``shard_bytes`` and
    ``runs_per_route`` bound each task's memory and do not affect the result.

    Null text is treated as empty, and text longer than a shard is split across shards. Duplicate rows count as
    one document and all get the same result. Different texts with the same id are ordered by hash. Rows with a
    null id cannot be ordered, so they are returned intact and cause no removals elsewhere. Other columns are
    ignored. Empty input returns an empty DataFrame.
    """
    if not 2 <= min_bytes <= shard_bytes <= MAX_POSITION:
        raise ValueError(f"expected 2 <= min_bytes <= shard_bytes <= {MAX_POSITION}")
    texts = docs.select(
        col("doc_id").cast("long").alias("doc"),
        xxhash64(text_or_empty()).alias("version"),
        text_or_empty().cast("binary").alias("data"),
    )
    texts_with_id = texts.where("doc IS NOT NULL")
    exact_duplicates = _find_exact_duplicate_spans(texts_with_id, min_bytes)
    # Every join on ``texts_with_id`` uses ``doc`` as its only join key, so they all reuse one shuffle of the texts.
    duplicate_versions = exact_duplicates.groupBy("doc").agg(
        collect_set("version").alias("copied")
    )
    deduped_texts = (
        texts_with_id.join(duplicate_versions, "doc", "left")
        .where("array_contains(copied, version) IS NOT TRUE")
        .drop("copied")
    )
    duplicate_spans = (
        deduped_texts.join(
            _find_shared_anchors(
                deduped_texts,
                _find_hot_anchors(texts_with_id, min_bytes),
                min_bytes,
                runs_per_route,
            ),
            "doc",
        )
        # A retried task must produce the same shards, since downstream tasks may have read part of its output.
        .sortWithinPartitions("doc", "version")
        .mapInArrow(
            partial(_sort_shards, min_bytes, shard_bytes),
            from_arrow_schema(_RUN_SCHEMA),
        )
        .repartition("route")
        .sortWithinPartitions("route", "doc", "version", "start")
        .mapInArrow(partial(_merge_shards, min_bytes), from_arrow_schema(_SPAN_SCHEMA))
        .unionByName(exact_duplicates)
    )
    texts_with_spans = texts_with_id.join(
        _merge_overlapping_spans(duplicate_spans), "doc", "left"
    ).unionByName(texts.where("doc IS NULL"), allowMissingColumns=True)
    spans = expr(
        "transform(filter(coalesce(found, array()), span -> span.version = version), "
        "span -> named_struct('start', span.start, 'end', span.end))"
    )
    return texts_with_spans.withColumn("spans", spans).select(
        col("doc").alias("doc_id"),
        length("data").cast("long").alias("n_bytes"),
        "spans",
        remove_byte_spans(col("data"), col("spans")).alias("kept"),
    )


def _find_exact_duplicate_spans(texts: DataFrame, width: int) -> DataFrame:
    """Return a full-length span for each text of at least ``width`` bytes that duplicates an earlier text."""
    doc_key = struct("doc", "version").alias("place")
    digest = unhex(sha2("data", 256)).alias("digest")
    digests = materialise(
        texts.select(doc_key, digest, length("data").alias("size")).where(
            col("size") >= width
        )
    )
    first_occurrences = digests.groupBy("digest").agg(F.min("place").alias("first"))
    duplicates = (
        SkewJoinSalter(digests, "digest")
        .join(digests, first_occurrences, ["place"])
        .where("place != first")
    )
    return materialise(duplicates.select("place.*", lit(0).alias("start"), "size"))


def _find_hot_anchors(texts: DataFrame, width: int) -> DataFrame:
    """Sample the texts to find the few anchors frequent enough to skew a partition, with estimated counts in ``uses``."""
    sample = _extract_anchors(texts.sample(HOT_ANCHOR_SAMPLE, seed=0), width)
    hot_anchors = find_frequent_keys(
        sample, "anchor", PARTS_PER_PARTITION * shuffle_partitions(texts.sparkSession)
    )
    hot_anchors = hot_anchors.select(
        "anchor", (col("count") / HOT_ANCHOR_SAMPLE).alias("uses")
    )
    return broadcast(materialise(hot_anchors.where(col("uses") >= MIN_HOT_ANCHOR_USES)))


def _find_shared_anchors(
    texts: DataFrame, hot_anchors: DataFrame, width: int, runs_per_route: int
) -> DataFrame:
    """Return each document's anchors that may occur more than once, with the number of routes (salt buckets) for each.

    Hot anchors are assumed to be shared without counting, so the result is complete whichever anchors are hot.
    """
    anchors = _extract_anchors(texts, width).join(hot_anchors, "anchor", "left")
    anchor_count = F.sum(1 + col("again").cast("int")).over(
        Window.partitionBy("anchor", "salt")
    )
    route_count = least(ceil(col("uses") / runs_per_route), lit(MAX_POSITION)).alias(
        "routes"
    )
    return (
        anchors.withColumn("salt", when(isnotnull("uses"), col("doc")))
        .withColumn("uses", coalesce("uses", anchor_count))
        .where("uses > 1")
        .groupBy("doc")
        .agg(collect_set(struct("anchor", route_count)).alias("shared"))
    )


def _extract_anchors(texts: DataFrame, width: int) -> DataFrame:
    """Return each distinct ``anchor`` per chunk of a ``doc``; ``again`` flags anchors that repeat within the chunk."""

    def list_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in split_into_shards(
                batch, width, max(_ANCHOR_SHARD_BYTES, 2 * width)
            ):
                anchors, passage_starts, _ = shard.passages(width)
                doc_ids = shard.origins[shard.piece_at(passage_starts), 0]
                order = np.lexsort((anchors, doc_ids))
                run_starts, counts = find_runs(doc_ids[order], anchors[order])
                distinct_idx = order[run_starts]
                yield pa.record_batch(
                    {
                        "doc": doc_ids[distinct_idx],
                        "anchor": anchors[distinct_idx],
                        "again": counts > 1,
                    }
                )

    return texts.mapInArrow(list_anchors, "doc long, anchor long, again boolean")


def _sort_shards(
    width: int, shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate spans within each shard, followed by its remaining windows as sorted runs."""
    for batch in batches:
        anchor_entries = batch["shared"].flatten()
        shared_anchors, idx = np.unique(
            anchor_entries.field("anchor").to_numpy(), return_index=True
        )
        route_counts = anchor_entries.field("routes").to_numpy()[idx]
        for shard in split_into_shards(batch, width, shard_bytes):
            anchors, passage_starts, window_counts = shard.passages(width)
            idx = np.minimum(
                np.searchsorted(shared_anchors, anchors), len(shared_anchors) - 1
            )
            is_shared = shared_anchors[idx] == anchors
            if is_shared.any():
                yield from _sort_shard(
                    shard,
                    width,
                    anchors[is_shared],
                    route_counts[idx[is_shared]],
                    passage_starts[is_shared],
                    window_counts[is_shared],
                )


def _sort_shard(
    shard: Shard,
    width: int,
    anchors: np.ndarray,
    route_counts: np.ndarray,
    passage_starts: np.ndarray,
    window_counts: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Sort the suffixes of the given passages, which contain all of the shard's candidate duplicate windows."""
    byte_lengths = np.minimum(
        window_counts + width - 1, np.diff(passage_starts, append=len(shard.data))
    )
    positions = expand_ranges(passage_starts, byte_lengths)
    data = shard.data[positions]
    passage_by_offset = np.full(len(data), -1)
    passage_by_offset[
        expand_ranges(np.cumsum(byte_lengths) - byte_lengths, window_counts)
    ] = np.repeat(np.arange(len(passage_starts)), window_counts)

    suffix_array = build_suffix_array(data, width)
    content_ids = np.cumsum(build_lcp_array(data, suffix_array, width) < width)
    is_window = passage_by_offset[suffix_array] >= 0
    windows = suffix_array[is_window]
    run_starts, occurrence_counts = find_runs(content_ids[is_window])
    first_offsets = np.minimum.reduceat(windows, run_starts)

    duplicate_spans = shard.spans(
        positions[windows[windows != np.repeat(first_offsets, occurrence_counts)]],
        width,
    )
    nulls = pa.nulls(len(duplicate_spans["doc"]), pa.binary())
    yield _make_record_batch(
        _RUN_SCHEMA,
        **duplicate_spans,
        route=duplicate_spans["doc"],
        data=nulls,
        suffixes=nulls,
    )

    passage_ids = passage_by_offset[first_offsets]
    salt = 0
    if route_counts.max() > 1:
        salt = (compute_rolling_hashes(data, width)[first_offsets] >> 32).view(
            np.int64
        ) % route_counts[passage_ids]
    keys = np.sort(
        (passage_ids << POSITION_BITS | salt) << POSITION_BITS
        | np.arange(len(first_offsets))
    )
    run_starts, run_lengths = find_runs(keys >> POSITION_BITS)
    route = anchors[keys[run_starts] >> 2 * POSITION_BITS] ^ (
        keys[run_starts] >> POSITION_BITS & MAX_POSITION
    )
    yield _pack_sorted_runs(
        shard, width, positions[first_offsets[keys & MAX_POSITION]], run_lengths, route
    )


def _pack_sorted_runs(
    shard: Shard,
    width: int,
    windows: np.ndarray,
    run_lengths: np.ndarray,
    route: np.ndarray,
) -> pa.RecordBatch:
    """Serialise each run of windows as the bytes they cover and their offsets in sorted order."""
    run_starts = np.cumsum(run_lengths) - run_lengths
    min_positions = np.minimum.reduceat(windows, run_starts)
    size = np.maximum.reduceat(windows, run_starts) - min_positions + width
    doc, version, start = shard.locate(min_positions).T
    data = to_binary_array(shard.data[expand_ranges(min_positions, size)], size)
    suffixes = to_binary_array(
        (windows - np.repeat(min_positions, run_lengths)).astype(
            np.min_scalar_type(width)
        ),
        run_lengths,
    )
    return _make_record_batch(
        _RUN_SCHEMA,
        doc=doc,
        version=version,
        start=start,
        size=size,
        route=route,
        data=data,
        suffixes=suffixes,
    )


def _merge_shards(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge runs ordered by route and corpus position, and yield the spans of duplicate windows."""
    merger = _RunMerger(width)
    for batch in batches:
        yield batch.filter(batch["data"].is_null()).select(_SPAN_SCHEMA.names)
        sorted_runs = batch.filter(batch["data"].is_valid())
        for offset in range(0, len(sorted_runs), _RUNS_PER_MERGE):
            yield merger.repeats_in(sorted_runs.slice(offset, _RUNS_PER_MERGE))


class _RunMerger:
    """Merges runs one slice at a time, carrying the last route's distinct windows over as the next slice's first run."""

    def __init__(self, width: int):
        self._width, self._route = width, 0
        self._windows = np.empty(0, f"V{width}")
        self._places = np.empty((0, 3), np.int64)

    def repeats_in(self, rows: pa.RecordBatch) -> pa.RecordBatch:
        origins = np.column_stack(
            [rows[name].to_numpy() for name in ("doc", "version", "start")]
        )
        shard = Shard(*flatten_text_bytes(rows["data"]), origins)
        routes = rows["route"].to_numpy()
        packed_offsets, bounds = flatten_text_bytes(rows["suffixes"])
        offsets = packed_offsets.view(np.min_scalar_type(self._width))
        run_lengths = np.diff(bounds) // offsets.itemsize
        positions = np.repeat(shard.bounds[:-1], run_lengths) + offsets
        windows = sliding_window_view(shard.data, self._width).view(
            self._windows.dtype
        )[positions, 0]
        locations = np.repeat(origins, run_lengths, axis=0)
        locations[:, 2] += offsets

        n_carried = len(self._windows) if routes[0] == self._route else 0
        if n_carried:
            windows = np.concatenate([self._windows, windows])
            locations = np.concatenate([self._places, locations])
            routes = np.append(self._route, routes)
            run_lengths = np.append(n_carried, run_lengths)
        group_starts, group_sizes = find_runs(routes)
        group_ids = np.repeat(np.arange(len(group_starts)), group_sizes)
        run_ids = np.arange(len(routes)) - group_starts[group_ids]
        earlier_idx, distinct_idx = merge_runs(
            windows, np.repeat(group_ids, run_lengths), np.repeat(run_ids, run_lengths)
        )
        self._route, self._windows, self._places = (
            routes[-1],
            windows[distinct_idx],
            locations[distinct_idx],
        )

        duplicate_idx = np.flatnonzero(earlier_idx >= 0)
        # A window that matches itself in a duplicate row does not count as an earlier occurrence.
        duplicate_idx = duplicate_idx[
            (locations[duplicate_idx] != locations[earlier_idx[duplicate_idx]]).any(
                axis=1
            )
        ]
        return _make_record_batch(
            _SPAN_SCHEMA,
            **shard.spans(positions[duplicate_idx - n_carried], self._width),
        )


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans and collect them into a sorted array per document."""
    doc_window = Window.partitionBy("doc").orderBy("version", "start")
    # Running maximum of the preceding end offsets. Structs compare by version first, so it resets for each text.
    prev_max_end = F.max(struct("version", col("end").alias("at"))).over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_span = coalesce(
        struct("version", col("start").alias("at")) > prev_max_end, lit(True)
    )
    return (
        spans.withColumn("end", col("start") + col("size"))
        .withColumn("opens", is_new_span.cast("int"))
        .withColumn("span", F.sum("opens").over(doc_window))
        .groupBy("doc", "version", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc")
        .agg(sort_array(collect_list(struct("version", "start", "end"))).alias("found"))
    )


def _make_record_batch(
    schema: pa.Schema, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(columns).select(schema.names).cast(schema)
