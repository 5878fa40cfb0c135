"""Ingest transactions that have no primary key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from txlens.operators.identity import find_new_copies
from txlens.sources.stored import VersionedTable
from txlens.sources.tables import TRANSACTIONS, SchemaError, Source

IMPORTED_COLUMNS = ("tx_date", "description", "amount", "rule_based_label")


def import_transactions(
    spark: SparkSession,
    source: Source,
    path: str,
    columns: Sequence[str] = IMPORTED_COLUMNS,
) -> DataFrame:
    """Import a full extract, assign each row a surrogate ``tx_id``, and return the target table.

    Rows that match on all ``columns`` are separate purchases, numbered by ``copy_no``. Later extracts append only
    occurrences beyond those already stored, tagged with the next ``extract_no``, and existing rows keep their ids.
    An extract with no new rows is a no-op. Every other job accepts ``path`` as its source.
    """
    extract = TRANSACTIONS.read(spark, source, columns).select(*columns)
    table = VersionedTable(spark, path)
    if not table.exists():
        if table.holds_other_files():
            raise FileExistsError(
                f"{table.location.uri} holds files that are no earlier import"
            )
        return table.replace(
            find_new_copies(extract).withColumn("extract_no", lit(1)),
            notes={"extracts": 1},
        )
    existing_rows = table.read()
    extract_no = table.notes()["extracts"] + 1
    if (
        expected_dtypes := existing_rows.drop("tx_id", "copy_no", "extract_no").dtypes
    ) != extract.dtypes:
        raise SchemaError(
            f"the store holds {expected_dtypes}, but this extract has {extract.dtypes}"
        )
    new_rows = find_new_copies(extract, existing_rows).withColumn(
        "extract_no", lit(extract_no)
    )
    if not new_rows.isEmpty():
        table.append(new_rows, {"extracts": extract_no})
    return table.read()
