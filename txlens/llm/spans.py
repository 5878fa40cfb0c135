"""Helpers for merging byte spans and removing them from text."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, size, when

from txlens.llm.arrays import make_text_udf

SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def remove_byte_spans(text: Column, spans: Column) -> Column:
    """Return a text's UTF-8 bytes with sorted, disjoint spans removed. Only texts with spans are sent to Python."""

    def remove_from_text(data: bytes, row_spans: list[dict]) -> bytes:
        starts = [0, *(span["end"] for span in row_spans)]
        ends = [*(span["start"] for span in row_spans), len(data)]
        return b"".join(data[start:end] for start, end in zip(starts, ends))

    def remove_from_batch(texts: pa.Array, batch_spans: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), batch_spans.to_pylist())
        return pa.array(
            [data and remove_from_text(data, row_spans) for data, row_spans in rows],
            pa.binary(),
        )

    data = text.cast("binary")
    return coalesce(
        make_text_udf(lambda: remove_from_batch, pa.binary())(
            when(size(spans) > 0, data), spans
        ),
        data,
    )
