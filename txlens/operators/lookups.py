"""Look up a batch of ids in a large history table without a full scan."""

from __future__ import annotations

from functools import reduce
from heapq import nsmallest
from itertools import pairwise
from operator import or_
from os.path import commonprefix

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from txlens.operators import partitioning

MAX_RANGES = 64


def filter_by_batch_ids(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the rows of ``history`` whose ``tx_id`` is in ``batch``.

    A small batch is broadcast, and its ids are pushed down to the scan as narrow range predicates. If the history
    is stored sorted by ``tx_id``, Parquet statistics let the scan skip files and pages outside those ranges. For a
    large batch, the history is filtered to the batch's min/max id range before the join.
    """
    ids = batch.select("tx_id").distinct()
    collected_ids = ids.limit(partitioning.BROADCAST_ROWS + 1).toArrow()
    if collected_ids.num_rows > partitioning.BROADCAST_ROWS:
        range_filter = col("tx_id").between(
            *batch.agg(F.min("tx_id"), F.max("tx_id")).first()
        )
    else:
        range_filter = _in_ranges(
            sorted(collected_ids["tx_id"].drop_null().to_pylist())
        )
        ids = broadcast(batch.sparkSession.createDataFrame(collected_ids, ids.schema))
    return history.where(range_filter).join(ids, "tx_id", "left_semi")


def _in_ranges(ids: list[str]) -> Column:
    """Build a range filter covering the sorted ids, split at the widest gaps (shortest common prefixes)."""
    splits = nsmallest(
        MAX_RANGES - 1,
        range(1, len(ids)),
        key=lambda i: len(commonprefix(ids[i - 1 : i + 1])),
    )
    ranges = (
        col("tx_id").between(ids[lo], ids[hi - 1])
        for lo, hi in pairwise(sorted({0, *splits, len(ids)}))
    )
    return reduce(or_, ranges, lit(False))
