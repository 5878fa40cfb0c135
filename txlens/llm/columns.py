"""Column helpers shared by the corpus operators. All use only built-in Spark SQL functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, transform

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(name: str = "text") -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return coalesce(col(name), lit(""))


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any existing column of the same name."""
    temp_col = unique_column_name(df, "_fields")
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {name: col(temp_col)[name] for name in df.schema[temp_col].dataType.names}
    ).drop(temp_col)
