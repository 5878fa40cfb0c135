"""Suffix array and longest common prefix (LCP) array construction for a shard, and merging of sorted suffix runs."""

from __future__ import annotations

import numpy as np

from txlens.llm.arrays import is_run_start

# Two ranks and a position are packed into one 64-bit sort key.
POSITION_BITS = 21
MAX_POSITION = (1 << POSITION_BITS) - 1
_INITIAL_PREFIX_BYTES = 5
_LANE_BYTES = 31


def pack_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each position as a little-endian uint64, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start positions of all suffixes, sorted by at least their first ``depth`` bytes.

    Uses Larsson-Sadakane prefix doubling: each pass sorts only the groups that are still tied, by the rank
    of the suffix that follows their known common prefix, which doubles the sorted prefix length.
    """
    size = len(data)
    if size > MAX_POSITION:
        raise ValueError(f"a shard holds at most {MAX_POSITION} bytes")
    suffix_array = np.empty(size, np.int64)
    rank = np.zeros(size + depth, np.int64)
    slots = np.arange(size)
    sorted_bytes = _INITIAL_PREFIX_BYTES
    keys = (
        pack_uint64_windows(data).byteswap() >> 8 * (8 - _INITIAL_PREFIX_BYTES)
    ).view(np.int64) << POSITION_BITS | slots
    while len(slots):
        # Break ties by descending position, so a shorter suffix sorts before one that continues with zero bytes.
        keys ^= MAX_POSITION
        keys.sort()
        suffix_array[slots] = suffixes = ~keys & MAX_POSITION
        if sorted_bytes >= depth:
            break
        is_start = is_run_start(keys >> POSITION_BITS)
        rank[suffixes] = groups = np.maximum.accumulate(slots * is_start) + 1
        tied = np.flatnonzero(~(is_start & np.append(is_start[1:], True)))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = (
            groups[tied] << POSITION_BITS | rank[suffixes + sorted_bytes]
        ) << POSITION_BITS | suffixes
        sorted_bytes *= 2
    return suffix_array


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in ``suffix_array``, capped at ``depth`` bytes.

    Kasai's algorithm visits suffixes in text order, where the LCP drops by at most one per step. This
    vectorised version processes many text segments (lanes) in parallel, comparing eight bytes at a time.
    """
    size = len(data)
    words = pack_uint64_windows(data)
    lane_starts = np.arange(0, size, _LANE_BYTES)
    predecessors = np.full(len(lane_starts) * _LANE_BYTES, size, np.int32)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    lcp = np.empty((_LANE_BYTES, len(lane_starts)), np.int32)
    length = last_predecessor = np.zeros_like(lane_starts)
    for step, predecessor in enumerate(
        predecessors.reshape(-1, _LANE_BYTES).T.astype(np.int64, order="C")
    ):
        # Suffixes tied up to the sort depth may be reordered one byte later; the LCP can't be carried over then.
        length = np.maximum(length - 1, 0) * (
            (length < depth) | (predecessor == last_predecessor + 1)
        )
        current = lane_starts + step
        last_predecessor = predecessor
        limit = np.clip(size - np.maximum(current, predecessor), 0, depth)
        lanes = np.flatnonzero(length < limit)
        while len(lanes):
            matched = length[lanes]
            difference = (
                words[current[lanes] + matched] ^ words[predecessor[lanes] + matched]
            )
            length[lanes] = matched = matched + (
                np.bitwise_count(~difference & (difference - 1)) >> 3
            )
            lanes = lanes[(difference == 0) & (matched < limit[lanes])]
        lcp[step] = length = np.minimum(length, limit)
    return lcp.T.ravel()[suffix_array]


def merge_runs(
    windows: np.ndarray, group_ids: np.ndarray, run_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge each group's sorted runs pairwise, inserting the later run's windows by binary search.

    ``windows`` are equal-length byte strings sorted by ``group_ids``, then ``run_ids`` (0-based within each
    group), then content. Returns, for each window, the index of a duplicate in an earlier run (or -1), and
    the indices of the last group's distinct windows in sorted order.
    """
    keys = np.empty(len(windows), [("pair", ">u4"), ("window", windows.dtype)])
    keys["window"] = windows
    key_bytes = keys.view(f"S{keys.itemsize}")
    last_run = np.zeros(group_ids[-1] + 1, np.int64)
    np.maximum.at(last_run, group_ids, run_ids)
    duplicate_of = np.full(len(windows), -1)
    active = np.arange(len(windows))
    for level in range(int(last_run.max()).bit_length()):
        unfinished = last_run >> level > 0
        unfinished[-1] = True
        active = active[unfinished[group_ids[active]]]
        merged_run = run_ids[active] >> level
        keys["pair"][active] = np.cumsum(
            is_run_start(group_ids[active], merged_run >> 1)
        )
        left = active[merged_run & 1 == 0]
        right = active[merged_run & 1 == 1]
        left_keys = key_bytes[left]
        right_keys = key_bytes[right]
        positions = np.searchsorted(left_keys, right_keys)
        is_duplicate = left_keys.take(positions, mode="clip") == right_keys
        duplicate_of[right[is_duplicate]] = left[positions[is_duplicate]]
        active = np.insert(left, positions[~is_duplicate], right[~is_duplicate])
    return duplicate_of, active[group_ids[active] == group_ids[-1]]
