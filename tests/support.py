"""Helpers to build small tables and to compute expected results without Spark."""

import math
import unicodedata
from collections import Counter
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import regex
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txlens.sources.stored import VersionedTable
from txlens.sources.tables import (
    DECISIONS,
    EVAL_LOGITS,
    RUN_LABELS,
    SCORING_LOGITS,
    TRANSACTIONS,
    VOCABULARY,
)

INPUT_TABLES = (
    TRANSACTIONS,
    DECISIONS,
    EVAL_LOGITS,
    SCORING_LOGITS,
    RUN_LABELS,
    VOCABULARY,
)


def make_transaction(
    tx_id,
    label,
    description="shop",
    amount="-1.00",
    date="2022-01-15",
    account=1,
    loaded=None,
):
    return (
        tx_id,
        parse_timestamp(date),
        description,
        amount and Decimal(amount),
        label,
        account,
        parse_timestamp(loaded),
    )


def make_decision(tx_id, label, decision_seq, decided_at=None):
    return (tx_id, label, decision_seq, parse_timestamp(decided_at))


def parse_timestamp(text):
    return text and datetime.fromisoformat(text)


def to_arrow_table(schema, rows):
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def create_df(spark, schema, rows):
    """Create a DataFrame from tuples. `schema` is either a table definition or a DDL string."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema.schema
    return spark.createDataFrame(to_arrow_table(schema, rows), schema)


def write_rows(table, path, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(table.schema, rows), path)
    return str(path)


def read_rows(table, data_dir):
    return [
        tuple(row.values())
        for row in pq.read_table(table.path_in(data_dir)).to_pylist()
    ]


def stored(spark, path):
    return VersionedTable(spark, path).read()


def connect_duckdb(data_dir):
    """Return an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        connection.execute(
            f"CREATE VIEW {table.name} AS FROM '{table.path_in(data_dir)}'"
        )
    return connection


def select(data_dir, sql):
    return connect_duckdb(data_dir).execute(sql).fetchall()


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that the rows match in any order, comparing floats within a relative tolerance."""

    def sort_key(row):
        return [
            (value is None, str(value)) for value in row if not isinstance(value, float)
        ]

    def values_match(left, right):
        if isinstance(left, float) and right is not None:
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=1e-12)
        return left == right

    actual, expected = (
        sorted(map(tuple, rows), key=sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} != {expected_row}"


def assert_matches_sql(result_df, data_dir, sql):
    cursor = connect_duckdb(data_dir).execute(sql)
    assert result_df.columns == [column[0] for column in cursor.description]
    assert_same_rows(result_df.collect(), cursor.fetchall())


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_scalable_plan(df):
    """Assert that the physical plan has no Cartesian product, nested loop join or row-at-a-time Python UDF."""
    assert not regex.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython",
        get_physical_plan(df),
    )


def weighted_f1(pairs):
    """Compute the support-weighted F1 score from (true, predicted) label pairs."""
    pairs = list(pairs)
    support = Counter(t for t, _ in pairs)
    predicted = Counter(p for _, p in pairs)
    true_positives = Counter(t for t, p in pairs if t == p)
    return sum(
        n * 2 * true_positives[label] / (n + predicted[label])
        for label, n in support.items()
    ) / len(pairs)


def split_words(text):
    return regex.findall(r"[\p{L}\p{N}]+", (text or "").lower())


def reference_wordpiece(text, vocabulary):
    """Tokenize text with a brute-force implementation of uncased WordPiece."""
    text = regex.sub(r"(?![\t\n\r])[\p{Cc}\p{Cf}�]", "", text or "")
    text = regex.sub(r"\p{Mn}", "", unicodedata.normalize("NFD", text))
    text = regex.sub(
        r"[\p{P}$+<=>^`|~\p{Unified_Ideograph}]",
        r" \g<0> ",
        "".join(map(str.lower, text)),
    )

    def tokenize_word(word):
        pieces, start = [], 0
        while start < len(word):
            remainder = ("##" if start else "") + word[start:]
            prefixes = [
                remainder[:end] for end in range(3 if start else 1, len(remainder) + 1)
            ]
            longest = max(
                (prefix for prefix in prefixes if prefix in vocabulary),
                key=len,
                default=None,
            )
            if longest is None or len(word) > 100:
                return ["[UNK]"]
            pieces.append(longest)
            start += len(longest) - (2 if start else 0)
        return pieces

    return [piece for word in text.split() for piece in tokenize_word(word)]


class Stop(Exception):
    """Raised to simulate the process being killed."""


def inject_failure_before_commit(monkeypatch, table_name, after=0):
    """Make one write to a versioned table fail after its data is written but before the version is committed."""
    original_write = VersionedTable._write
    write_calls = []

    def fail(_):
        raise Stop(table_name)

    def failing_write(table, rows, kept, merges, notes, partition_by=(), check=None):
        if table.location.uri.endswith(f"/{table_name}"):
            write_calls.append(table)
            check = fail if len(write_calls) == after + 1 else check
        return original_write(table, rows, kept, merges, notes, partition_by, check)

    monkeypatch.setattr(VersionedTable, "_write", failing_write)
