"""Exact-size random splits.

Rows are logically ordered by a seeded random sort key, ``draw``. Each split boundary is a rank in that
order, so it is enough to find the row at that rank and compare every row against it. The search reads
only ``tx_id``, and the full rows are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, row_number, shiftright, when

from txlens.functions.draws import DEFAULT_SEED, DRAW_BITS, draw

TRAIN, TEST = "train", "test"
TEST_SHARE = 0.1

HISTOGRAM_BITS = 10
SORTABLE_ROWS = 1_000_000

# The inclusive upper bound (draw, tx_id) of every split except the last.
SplitBoundaries = Sequence[tuple[int, str]]


def train_test_split(
    rows: DataFrame,
    test_share: float = TEST_SHARE,
    seed: int = DEFAULT_SEED,
    cuts: SplitBoundaries | None = None,
) -> DataFrame:
    """Add an unstratified ``split`` column: 'test' for exactly ``ceil(test_share * n)`` rows, otherwise 'train'.

    To skip the boundary search, pass ``cuts`` from ``compute_split_boundaries`` for the same rows and settings.
    """
    split_index = _split_index(
        draw("split", seed),
        compute_split_boundaries(rows, test_share, seed) if cuts is None else cuts,
    )
    return rows.withColumn("split", when(split_index == 0, TEST).otherwise(TRAIN))


def compute_split_boundaries(
    rows: DataFrame, test_share: float = TEST_SHARE, seed: int = DEFAULT_SEED
) -> SplitBoundaries:
    """Compute the upper boundary of the test split."""
    if not 0 < test_share < 1:
        raise ValueError(f"test_share must lie between 0 and 1, got {test_share}")
    return _find_boundaries(
        rows,
        draw("split", seed),
        lambda row_count: [count_test_rows(row_count, test_share)],
    )


def count_test_rows(rows: int, test_share: float = TEST_SHARE) -> int:
    """Return the test split size, using exact arithmetic so that 7% of 100 rows is 7, not 8."""
    return math.ceil(Fraction(str(test_share)) * rows)


def assign_folds(
    rows: DataFrame, folds: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a random ``fold`` from 0 to ``folds - 1``. Fold sizes differ by at most one."""
    if folds < 2:
        raise ValueError(f"cross-validation needs at least 2 folds, got {folds}")

    def get_boundary_ranks(row_count: int) -> list[int]:
        return [
            math.ceil(Fraction(fold * row_count, folds)) for fold in range(1, folds)
        ]

    sort_key = draw("folds", seed)
    return rows.withColumn(
        "fold",
        _split_index(sort_key, _find_boundaries(rows, sort_key, get_boundary_ranks)),
    )


def in_split(name: str) -> Column:
    """Return a predicate matching rows in the given split, ``TRAIN`` or ``TEST``."""
    return col("split") == name


class _RankTarget(NamedTuple):
    """A boundary row's ``rank`` within the bucket of ``size`` rows whose sort keys share the bit ``prefix``."""

    prefix: int
    rank: int
    size: int


def _find_boundaries(
    rows: DataFrame, sort_key: Column, get_ranks: Callable[[int], Sequence[int]]
) -> SplitBoundaries:
    """Find the ``(draw, tx_id)`` at each rank returned by ``get_ranks(row_count)``."""
    keys = rows.select(sort_key.alias("draw"), "tx_id")
    shift = DRAW_BITS - HISTOGRAM_BITS
    bucket_counts = _histogram(keys, shift)
    if not bucket_counts:
        return []
    targets = [
        _locate_rank(bucket_counts, rank)
        for rank in get_ranks(sum(bucket_counts.values()))
    ]

    while (
        shift >= HISTOGRAM_BITS
        and max(target.size for target in targets) > SORTABLE_ROWS
    ):
        bucket_counts = _histogram(
            _filter_target_buckets(keys, targets, shift), shift - HISTOGRAM_BITS
        )
        shift -= HISTOGRAM_BITS
        targets = [
            _locate_rank(
                {
                    bits: n
                    for bits, n in bucket_counts.items()
                    if bits >> HISTOGRAM_BITS == prefix
                },
                rank,
            )
            for prefix, rank, _ in targets
        ]
    return _collect_target_rows(keys, targets, shift)


def _split_index(sort_key: Column, cuts: SplitBoundaries) -> Column:
    """Return each row's zero-based split index."""
    split_index = lit(0)
    for boundary_key, boundary_id in cuts:
        is_past_boundary = (sort_key > boundary_key) | (
            (sort_key == boundary_key) & (col("tx_id") > boundary_id)
        )
        split_index += is_past_boundary.cast("int")
    return split_index


def _histogram(keys: DataFrame, shift: int) -> dict[int, int]:
    return dict(keys.groupBy(shiftright("draw", shift)).count().collect())


def _locate_rank(bucket_counts: dict[int, int], rank: int) -> _RankTarget:
    for prefix, size in sorted(bucket_counts.items()):
        if rank <= size:
            return _RankTarget(prefix, rank, size)
        rank -= size
    raise RuntimeError("the rows changed while they were being split")


def _filter_target_buckets(
    keys: DataFrame, targets: Sequence[_RankTarget], shift: int
) -> DataFrame:
    bucketed = keys.withColumn("prefix", shiftright("draw", shift))
    return bucketed.where(col("prefix").isin([target.prefix for target in targets]))


def _collect_target_rows(
    keys: DataFrame, targets: Sequence[_RankTarget], shift: int
) -> list[tuple[int, str]]:
    """Collect each target's ``(draw, tx_id)`` to the driver."""
    rank = row_number().over(Window.partitionBy("prefix").orderBy("draw", "tx_id"))
    predicate = " OR ".join(
        f"(prefix = {target.prefix} AND rank = {target.rank})" for target in targets
    )
    rows = (
        _filter_target_buckets(keys, targets, shift)
        .withColumn("rank", rank)
        .where(predicate)
        .collect()
    )
    boundary_by_target = {(row.prefix, row.rank): (row.draw, row.tx_id) for row in rows}
    return [boundary_by_target[target.prefix, target.rank] for target in targets]
