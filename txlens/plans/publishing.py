"""Merge reviewed labels back into the transactions table."""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from txlens.operators.decisions import AllowedLabels, merge_labels
from txlens.operators.quality import IdentityError, count_identified_rows
from txlens.sources.files import HadoopPath
from txlens.sources.stored import VersionedTable
from txlens.sources.tables import TRANSACTIONS, Source, read_decisions


def publish_labels(
    spark: SparkSession, source: Source, decisions: Source, folder: str
) -> DataFrame:
    """Write the transactions, with decisions applied, as a new version of ``folder/transactions``.

    That path can be the source of every other job. The version becomes current only after its row count
    and ids have been checked; until then, and after a stop, readers get the previous one. Decisions that
    name no training label go to ``folder/rejected_decisions``.
    """
    transactions = TRANSACTIONS.read(spark, source, ("tx_id", "rule_based_label"))
    decision_log = read_decisions(spark, decisions)
    target_table = VersionedTable(spark, f"{folder}/transactions")
    if any(
        target_table.location.overlaps(source_path)
        for source_path in _holders(source, transactions)
    ):
        raise ValueError(
            f"refusing to publish over the source, at {target_table.location.uri}"
        )

    def validate_output(staged_df: DataFrame) -> None:
        expected_count = transactions.count()
        actual_count = count_identified_rows(staged_df)
        if actual_count != expected_count:
            raise IdentityError(
                f"the source has {expected_count} rows, but {actual_count} were written"
            )

    allowed_labels = AllowedLabels.of(transactions)
    VersionedTable(spark, f"{folder}/rejected_decisions").replace(
        allowed_labels.rejected(decision_log)
    )
    merged = merge_labels(transactions, allowed_labels.standing(decision_log))
    return target_table.replace(merged, check=validate_output)


def _holders(source: Source, df: DataFrame) -> list[HadoopPath]:
    """Return the source path if it exists, otherwise the base directories of the DataFrame's input files."""
    spark = df.sparkSession
    if (
        not isinstance(source, DataFrame)
        and (source_path := HadoopPath(spark, source)).exists()
    ):
        return [source_path]
    partition_suffix_pattern = re.compile(r"(/[^/]+=[^/]*)*/[^/]+$")
    base_dirs = {
        partition_suffix_pattern.sub("", unquote(uri)) for uri in df.inputFiles()
    }
    return [HadoopPath(spark, base_dir) for base_dir in base_dirs]
