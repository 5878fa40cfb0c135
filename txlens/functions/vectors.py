"""Arithmetic on fixed-length arrays, unrolled per element so that Spark can use code generation."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import expr

QUANTIZATION_STEP = 2.0**-40


def build_vector(dim: int, element_expr: Callable[[int], str]) -> Column:
    """Build an array whose element at index ``i`` is the SQL expression ``element_expr(i)``."""
    return expr(f"array({', '.join(map(element_expr, range(dim)))})")


def vector_literal(values: Sequence[float]) -> str:
    """Return the SQL literal for an array of doubles."""
    return f"array({', '.join(f'{float(value)!r}D' for value in values)})"


def vector_sum(vector: str, dim: int, weight: str | None = None) -> Column:
    """Sum arrays element-wise across rows, using plain sums that support map-side aggregation."""
    factor = f" * ({weight})" if weight else ""
    return build_vector(dim, lambda i: f"sum({vector}[{i}]{factor})")


def one_hot_sum(index: str, dim: int, weight: str = "1") -> Column:
    """Aggregate rows into a vector holding the total weight for each value of ``index``."""
    return build_vector(dim, lambda i: f"sum(if({index} = {i}, {weight}, 0))")


def sum_elements(vector: str, dim: int) -> Column:
    """Sum the elements of a single array."""

    # Pairwise summation keeps the expression tree shallow, even for long arrays.
    def sum_range(start: int, end: int) -> str:
        mid = (start + end) // 2
        return (
            f"{vector}[{start}]"
            if mid == start
            else f"({sum_range(start, mid)} + {sum_range(mid, end)})"
        )

    return expr(sum_range(0, dim))


def quantize_vector(vector: str) -> Column:
    """Round each element to the nearest multiple of ``QUANTIZATION_STEP``.

    Sums of quantized values are exact, so identical texts get identical sums regardless of summation order.
    """
    return expr(
        f"transform({vector}, x -> rint(x / {QUANTIZATION_STEP}) * {QUANTIZATION_STEP})"
    )


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row, for returning from an Arrow UDF."""
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, matrix.shape[1]), matrix.ravel()
    )
