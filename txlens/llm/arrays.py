"""Executor-side helpers for size-bounded Arrow batches and runs of equal values in NumPy arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import from_arrow_type

SLICE_BYTES = 4 << 20

Model = TypeVar("Model")


def broadcast_model(spark: SparkSession, model: Model) -> Callable[[], Model]:
    """Broadcast an object of bounded size with its code, and return a loader that gives each task its own copy."""
    pickled = spark.sparkContext.broadcast(cloudpickle.dumps(model))
    return lambda: cloudpickle.loads(pickled.value)


def make_text_udf(
    setup: Callable[[], Callable[..., pa.Array]], return_type: pa.DataType
) -> Callable[..., Column]:
    """Build an Arrow UDF that processes slices of about ``SLICE_BYTES``, measured on its first (text) argument.

    ``setup`` is called once per task and returns a function that maps one slice of each argument to one
    result per row. Texts are never split, so an oversized text produces an oversized slice.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        process_slice = setup()
        for batch in batches:
            for offset, length in slices(batch.field(0)):
                yield process_slice(*batch.slice(offset, length).flatten()).cast(
                    return_type
                )

    # Mark the UDF nondeterministic so Catalyst does not evaluate it again for a filter on its result.
    udf = arrow_udf(process_batches, from_arrow_type(return_type)).asNondeterministic()
    return lambda *columns: udf(
        struct(*(column.alias(f"_{i}") for i, column in enumerate(columns)))
    )


def slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Return the row offset and row count of each slice of about ``SLICE_BYTES``."""
    return zip(
        *find_runs(
            np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy()) // SLICE_BYTES
        )
    )


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and the offsets delimiting each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Split an array into consecutive binary values of ``sizes`` elements each."""
    offsets = sizes_to_offsets(sizes) * data.itemsize
    return pa.Array.from_buffers(
        pa.large_binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive range, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def is_run_start(*keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element and each element that differs from the previous one in any key."""
    mask = np.zeros(len(keys[0]), bool)
    mask[:1] = True
    for key in keys:
        mask[1:] |= key[1:] != key[:-1]
    return mask


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of elements that are equal in all keys."""
    starts = np.flatnonzero(is_run_start(*keys))
    return starts, np.diff(starts, append=len(keys[0]))


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges given by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])
