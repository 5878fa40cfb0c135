"""Apply a user-defined Python function to columnar batches."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BatchFunction = Callable[[dict[str, list]], Mapping[str, Sequence]]


def map_batches(
    rows: DataFrame,
    func: BatchFunction,
    output_schema: StructType | str,
    reads: Sequence[str] | None = None,
) -> DataFrame:
    """Apply ``func`` to batches of rows and append the columns it returns.

    The function receives a dict with one list of values per column in ``reads`` (all columns by default). It
    must return one sequence of the same length per column in ``output_schema``. The original columns stay
    in the JVM, so the function cannot modify them. Spark determines the batch boundaries.
    """
    schema = (
        StructType.fromDDL(output_schema)
        if isinstance(output_schema, str)
        else output_schema
    )
    conflicts = sorted(
        {name.lower() for name in schema.names}
        & {name.lower() for name in rows.columns}
    )
    if conflicts:
        raise ValueError(f"the rows already have the columns {conflicts}")
    fields = list(to_arrow_schema(schema))

    @arrow_udf(schema)
    def apply_to_batch(batch: pa.Array) -> pa.Array:
        columns = {
            field.name: batch.field(field.name).to_pylist() for field in batch.type
        }
        return _as_struct(func(columns), fields, len(batch))

    computed = rows.withColumn("_added", apply_to_batch(struct(*(reads or ["*"]))))
    return computed.select("*", "_added.*").drop("_added")


def _as_struct(
    result: Mapping[str, Sequence], fields: list[pa.Field], num_rows: int
) -> pa.StructArray:
    expected = sorted(field.name for field in fields)
    actual = sorted(result) if isinstance(result, Mapping) else type(result).__name__
    if actual != expected:
        raise ValueError(
            f"the batch function must return the columns {expected}, but returned {actual}"
        )
    for name, values in result.items():
        if len(values) != num_rows:
            raise ValueError(
                f"the batch function returned {len(values)} values of '{name}' for {num_rows} rows"
            )
    arrays = [pa.array(result[field.name], field.type) for field in fields]
    return pa.StructArray.from_arrays(arrays, fields=fields)
