"""Convert examples to model input: subword tokens, token ids, padding and attention masks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    size,
)

from txlens.functions.wordpiece import UNKNOWN, WordPiece
from txlens.operators.ordering import add_global_row_number, sort_into_slices
from txlens.sources.scratch import materialise


def tokenize(examples: DataFrame, tokenizer: WordPiece) -> DataFrame:
    """Add untruncated token strings (``pieces``), the model's ``input_ids`` and a ``truncated`` flag."""
    return examples.withColumn("encoded", tokenizer.encode()).select(
        *examples.columns,
        "encoded.pieces",
        tokenizer.input_ids("encoded.piece_ids").alias("input_ids"),
        (size("encoded.pieces") > tokenizer.max_pieces).alias("truncated"),
    )


def with_input_ids(examples: DataFrame, tokenizer: WordPiece) -> DataFrame:
    """Add only the unpadded ``input_ids``."""
    return examples.withColumn("input_ids", tokenizer.input_ids(tokenizer.piece_ids()))


def pad_to_multiple(
    examples: DataFrame, tokenizer: WordPiece, multiple: int = 8
) -> DataFrame:
    """Add ``input_ids`` and ``attention_mask``, padded to a ``width`` rounded up to a multiple of ``multiple``.

    Rows of equal width can be stacked into a tensor. Padding is per row, so long texts do not affect other
    rows and no shuffle is needed. Pass the model's maximum length as ``multiple`` for fixed-length padding.
    """
    next_multiple = ceil(size("input_ids") / multiple) * multiple
    width = least(next_multiple, lit(tokenizer.max_length)).cast("int")
    return (
        with_input_ids(examples, tokenizer)
        .withColumn("width", width)
        .withColumns(tokenizer.padding())
    )


def pad_batches(
    examples: DataFrame, tokenizer: WordPiece, batch_size: int = 1000
) -> DataFrame:
    """Assign batch numbers in ``tx_id`` order and pad each batch to the ``width`` of its longest sequence.

    Rows are shuffled once for the sort, then batch widths are computed within each partition. Only
    batches that span a partition boundary have their widths precomputed.
    """
    if batch_size < 1:
        raise ValueError(f"batch_size must be at least 1, got {batch_size}")
    numbered = add_global_row_number(sort_into_slices(examples, ["tx_id"]))
    batched = numbered.withColumn("batch_no", expr(f"(row_no - 1) div {batch_size}"))
    # Safe to broadcast: at most one batch per partition, and the partition count is set by configuration.
    boundary_batches = broadcast(
        batched.where("place = 1 AND row_no > 1").select("batch_no")
    )
    boundary_rows = with_input_ids(
        batched.join(boundary_batches, "batch_no", "left_semi"), tokenizer
    )
    widths = broadcast(
        materialise(
            boundary_rows.groupBy("batch_no").agg(
                F.max(size("input_ids")).alias("width")
            )
        )
    )
    encoded = with_input_ids(
        batched.join(widths, "batch_no", "left"), tokenizer
    ).select(
        *examples.columns,
        "batch_no",
        "input_ids",
        greatest("width", size("input_ids")).alias("width"),
    )
    return encoded.mapInArrow(_max_width_per_batch, encoded.schema).withColumns(
        tokenizer.padding()
    )


def _max_width_per_batch(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set ``width`` to its maximum per ``batch_no``, buffering the trailing group across sorted Arrow batches."""

    def apply_max_width(rows: pa.RecordBatch) -> pa.RecordBatch:
        _, offsets, counts = np.unique(
            rows["batch_no"], return_index=True, return_counts=True
        )
        widths = np.repeat(
            np.maximum.reduceat(rows["width"].to_numpy(), offsets), counts
        )
        return rows.set_column(
            rows.schema.get_field_index("width"), "width", pa.array(widths)
        ).cast(rows.schema)

    buffered = []
    for record_batch in parts:
        rows = pa.concat_batches([*buffered, record_batch])
        batch_numbers = rows["batch_no"].to_numpy()
        last_batch_start = np.searchsorted(batch_numbers, batch_numbers[-1])
        buffered = [rows.slice(last_batch_start)]
        if last_batch_start:
            yield apply_max_width(rows.slice(0, last_batch_start))
    yield from map(apply_max_width, buffered)


def vocabulary_coverage(examples: DataFrame, tokenizer: WordPiece) -> DataFrame:
    """Compute out-of-vocabulary and truncation statistics per label."""
    token_counts = examples.withColumn("ids", tokenizer.piece_ids()).selectExpr(
        "label_string",
        "size(ids) AS length",
        f"size(ids) - size(array_remove(ids, {tokenizer.token_ids[UNKNOWN]}L)) AS unknown",
    )
    length = col("length")
    return token_counts.groupBy("label_string").agg(
        count("*").alias("transactions"),
        F.sum(length).alias("pieces"),
        F.sum("unknown").alias("unknown_pieces"),
        F.max(length).alias("max_pieces"),
        count_if(length == 0).alias("empty_rows"),
        count_if(length > tokenizer.max_pieces).alias("truncated_rows"),
    )
