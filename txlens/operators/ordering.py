"""Assign global row numbers without moving the table to a single partition.

Rows are range-partitioned into consecutive slices. A row's global number is its row number within the slice plus
the total size of all earlier slices. Only the slice sizes, one row per slice, are moved to a single partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from txlens.functions.draws import DEFAULT_SEED, draw, bucket_index
from txlens.session import shuffle_partitions
from txlens.sources.scratch import materialise, materialise_columns

# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
ROW_INDEX_BITS = 33


def sort_into_slices(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort rows into similarly sized partitions, adding a 0-based ``slice`` id and a 1-based ``place`` within each.

    Spark resamples the range boundaries on every action, so the result is materialised.
    """
    return materialise(_range_slices(rows, order))


def number_rows(
    rows: DataFrame, order: Sequence[Column | str], name: str = "row_no"
) -> DataFrame:
    """Number rows from 1 by ``order``, which must have no ties. Counting the stored slices reads only one column."""
    sliced = materialise_columns(_range_slices(rows, order), "slices")
    return add_global_row_number(sliced, name).select(*rows.columns, name)


def add_global_row_number(df: DataFrame, name: str = "row_no") -> DataFrame:
    """Number the output of ``sort_into_slices`` from 1. Rows aren't shuffled, so each slice stays a sorted partition."""
    return df.join(_slice_offsets(df), "slice").select(
        *df.columns, expr("rows_before + place").alias(name)
    )


def shuffle_rows(
    rows: DataFrame, seed: int = DEFAULT_SEED, name: str = "row_no"
) -> DataFrame:
    """Number rows from 1 in a pseudorandom order determined only by the seed and ``tx_id``.

    The random values are uniform, so equal-width ranges give balanced slices. No sampling or checkpoint is
    needed: a retried task receives the same rows and sorts them into the same order.
    """
    num_slices = shuffle_partitions(rows.sparkSession)
    random_value = draw("shuffle", seed)
    sliced = rows.withColumns(
        {"draw": random_value, "slice": bucket_index(random_value, num_slices)}
    )
    ranked = _with_local_row_number(
        sliced.repartitionById(num_slices, "slice"), ["draw", "tx_id"]
    )
    return ranked.join(_slice_offsets(sliced), "slice").select(
        *rows.columns, expr("rows_before + place").alias(name)
    )


def _range_slices(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    return _with_local_row_number(rows.repartitionByRange(*order), order).withColumn(
        "slice", spark_partition_id()
    )


def _with_local_row_number(
    partitioned: DataFrame, order: Sequence[Column | str]
) -> DataFrame:
    local_row_number = monotonically_increasing_id() % 2**ROW_INDEX_BITS + 1
    return partitioned.sortWithinPartitions(*order).withColumn(
        "place", local_row_number
    )


def _slice_offsets(sliced: DataFrame) -> DataFrame:
    # Safe to broadcast: the slice count is bounded by the session's shuffle partitions, regardless of data size.
    slice_sizes = sliced.groupBy("slice").agg(count("*").alias("size"))
    return broadcast(
        slice_sizes.selectExpr(
            "slice", "sum(size) OVER (ORDER BY slice) - size AS rows_before"
        )
    )
