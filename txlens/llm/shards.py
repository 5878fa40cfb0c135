"""Byte-level corpus shards, and the anchors (minimizers) used to match identical windows across shards.

A window is a fixed-length byte string within one document. Its anchor is the minimum hash over its
substrings of a shorter fixed length. The anchor depends only on the window's content, so identical
windows always share an anchor, and adjacent windows usually do.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from txlens.llm.arrays import sizes_to_offsets, is_run_start, find_runs
from txlens.llm.suffix_arrays import pack_uint64_windows

ANCHOR_BYTES = 32
# Fibonacci hashing multiplier: the odd integer nearest to 2^64 divided by the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Shard:
    """Concatenated document chunks. ``origins`` holds each chunk's document, version and byte offset."""

    data: np.ndarray
    bounds: np.ndarray
    origins: np.ndarray

    def piece_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the chunk containing each position."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def locate(self, positions: np.ndarray) -> np.ndarray:
        """Return the document, version and byte offset of each position."""
        chunk_indices = self.piece_at(positions)
        locations = self.origins[chunk_indices]
        locations[:, 2] += positions - self.bounds[chunk_indices]
        return locations

    def spans(self, windows: np.ndarray, width: int) -> dict[str, np.ndarray]:
        """Return the byte spans covered by ``windows`` as columns, with one row per run of adjacent windows."""
        windows = np.sort(windows)
        run_starts, run_lengths = find_runs(windows - np.arange(len(windows)))
        doc, version, start = self.locate(windows[run_starts]).T
        return {
            "doc": doc,
            "version": version,
            "start": start,
            "size": run_lengths + width - 1,
        }

    def passages(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the anchor, first window and window count of each run of windows sharing an anchor position."""
        anchor_bytes = min(ANCHOR_BYTES, width // 2)
        hashes = compute_rolling_hashes(self.data, anchor_bytes)
        minimizers = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
        for shift in _doubling_shifts(1, width - anchor_bytes + 1):
            minimizers = np.minimum(minimizers[:-shift], minimizers[shift:])
        start_limits = self.bounds[1:] - width + 1
        is_start = is_run_start(minimizers)
        is_start[self.bounds[:-1]] = is_start[start_limits[:-1]] = True
        run_starts = np.flatnonzero(is_start)
        run_lengths = np.diff(run_starts, append=len(is_start))
        in_chunk = run_starts < start_limits[self.piece_at(run_starts)]
        return (
            hashes[minimizers[run_starts[in_chunk]].astype(np.uint32)].view(np.int64),
            run_starts[in_chunk],
            run_lengths[in_chunk],
        )


def split_into_shards(
    batch: pa.RecordBatch, width: int, shard_bytes: int
) -> Iterator[Shard]:
    """Split ``(doc, version, data)`` rows into shards whose positions follow corpus order.

    Long documents are split into chunks that overlap by ``width - 1`` bytes, so each window is in exactly one.
    """
    rows = sorted(
        set(zip(*(batch[name].to_pylist() for name in ("doc", "version", "data"))))
    )
    buffer, buffered_bytes = [], 0
    for doc, version, data in rows:
        for offset in range(0, len(data) - width + 1, shard_bytes - width + 1):
            chunk = data[offset : offset + shard_bytes]
            if buffered_bytes + len(chunk) > shard_bytes:
                yield _build_shard(buffer)
                buffer, buffered_bytes = [], 0
            buffer.append(((doc, version, offset), chunk))
            buffered_bytes += len(chunk)
    if buffer:
        yield _build_shard(buffer)


def compute_rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of every sliding window of ``width`` bytes."""
    hashes = (pack_uint64_windows(data) << 8 * max(8 - width, 0)) * _MULTIPLIER
    for shift in _doubling_shifts(8, width):
        hashes = ((hashes ^ hashes >> 29)[:-shift] + hashes[shift:]) * _MULTIPLIER
    return hashes[: len(data) - width + 1]


def _build_shard(entries: Iterable[tuple[tuple[int, int, int], bytes]]) -> Shard:
    origins, chunks = zip(*entries)
    return Shard(
        np.frombuffer(b"".join(chunks), np.uint8),
        sizes_to_offsets(list(map(len, chunks))),
        np.array(origins),
    )


def _doubling_shifts(width: int, target_width: int) -> Iterator[int]:
    """Yield the shifts that grow a sliding-window aggregate from ``width`` to ``target_width`` elements."""
    while width < target_width:
        shift = min(width, target_width - width)
        yield shift
        width += shift
