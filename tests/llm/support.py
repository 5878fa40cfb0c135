"""Helpers for creating and reading small corpus tables in tests."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

from txlens.llm.tables import DOCUMENTS


def table(spark, schema, rows):
    """Create a JVM-backed DataFrame from comma-separated ``name type`` pairs and row tuples."""
    arrow_types = {
        "long": pa.int64(),
        "int": pa.int32(),
        "string": pa.string(),
        "boolean": pa.bool_(),
    }
    arrow_schema = pa.schema(
        {
            name: arrow_types[type_name]
            for name, type_name in map(str.split, schema.split(","))
        }
    )
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def create_texts_df(spark, rows):
    return table(spark, "doc_id long, text string", rows).coalesce(2)


def create_documents_df(spark, rows):
    """Create a DataFrame with the full documents schema from ``(doc_id, text, lang, source)`` tuples."""
    schema = ", ".join(
        f"{name} {dtype.typeName()}" for name, dtype in DOCUMENTS.columns.items()
    )
    return table(
        spark, schema, [(*row, None if row[1] is None else len(row[1])) for row in rows]
    ).coalesce(2)


def stored(data_dir, name, *columns):
    """Read the given columns of a sample Parquet table as a list of tuples."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def generate_random_text(seed, n_words, alphabet="abcdefghijklmnopqrstuvwxyz"):
    """Generate ``n_words`` space-separated random words from the given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
