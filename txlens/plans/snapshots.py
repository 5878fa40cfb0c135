"""Persisted transaction snapshots that give training and review a stable input."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from txlens.operators.decisions import get_effective_decisions, with_decided_label
from txlens.operators.examples import labelled_examples, unlabelled_examples
from txlens.operators.lookups import filter_by_batch_ids
from txlens.operators.partitioning import broadcast_if_small, ensure_min_parallelism
from txlens.sources.scratch import materialise
from txlens.sources.stored import VersionedTable
from txlens.sources.tables import EXAMPLES, Source, read_decisions, read_descriptions


def labelled_snapshot(spark: SparkSession, source: Source, folder: str) -> DataFrame:
    """Return the snapshot of labelled examples at ``folder/labelled``, building it if needed.

    The source is read only if no completed snapshot exists. The snapshot is never refreshed
    automatically, even if the source changes; call ``refresh_labelled_snapshot`` to update it.
    """
    return _get_or_build_snapshot(
        spark, source, labelled_table(spark, folder), labelled_examples
    )


def unlabelled_snapshot(spark: SparkSession, source: Source, folder: str) -> DataFrame:
    """Return the snapshot of unlabelled examples at ``folder/unlabelled``, built once like ``labelled_snapshot``."""
    return _get_or_build_snapshot(
        spark,
        source,
        VersionedTable(spark, f"{folder}/unlabelled"),
        unlabelled_examples,
    )


def refresh_labelled_snapshot(
    spark: SparkSession, source: Source, decisions: Source, folder: str
) -> DataFrame:
    """Upsert newly loaded labelled rows and reviewed rows into the labelled snapshot, and return it.

    ``origin`` records each label's provenance: 'kept' from the initial snapshot, 'loaded' by a refresh,
    or 'reviewed'. A revised decision overwrites the stored label. Changes are detected by id, label and text
    hash. New rows are appended, and only folders containing updated rows are rewritten. If nothing
    changed, no new version is created, so models trained on the snapshot stay valid.
    """
    transactions = read_descriptions(spark, source)
    table = labelled_table(spark, folder)
    effective_decisions = get_effective_decisions(
        transactions, read_decisions(spark, decisions)
    )
    upserts = materialise(_find_upserts(transactions, effective_decisions, table))
    affected_paths = {
        path for (path,) in upserts.select("held_in").distinct().collect()
    }
    if affected_paths:
        texts = filter_by_batch_ids(
            transactions.selectExpr("tx_id", "description AS text"), upserts
        )
        rows = texts.join(upserts, "tx_id").select(*EXAMPLES.columns, "origin")
        if stale_paths := affected_paths - {None}:
            updated_ids = broadcast_if_small(
                upserts.where("held_in IS NOT NULL").select("tx_id")
            )
            rows = rows.unionByName(
                spark.read.schema(rows.schema)
                .parquet(*stale_paths)
                .join(updated_ids, "tx_id", "left_anti")
            )
        table.append(rows, instead_of=stale_paths)
    snapshot = table.read()
    origin = col("origin") if "origin" in snapshot.columns else lit(None)
    return snapshot.withColumn("origin", coalesce(origin, lit("kept")))


def _find_upserts(
    transactions: DataFrame, effective_decisions: DataFrame, table: VersionedTable
) -> DataFrame:
    """Return the id, label, ``origin`` and current path (``held_in``, null for inserts) of each row to upsert."""
    text_hash = xxhash64("text").alias("text_hash")
    loaded = labelled_examples(transactions).select(
        "tx_id", "label_string", text_hash, lit("loaded").alias("origin")
    )
    reviewed = with_decided_label(
        unlabelled_examples(transactions).select("tx_id", text_hash),
        effective_decisions,
        "inner",
    )
    incoming = loaded.union(
        reviewed.selectExpr("tx_id", "decided_label", "text_hash", "'reviewed'")
    )
    reader = table.spark.read.schema(EXAMPLES.schema)
    stored_values = struct("label_string", text_hash).alias("stored")
    existing_parts = (
        reader.parquet(path).select("tx_id", stored_values, lit(path).alias("held_in"))
        for path in table.data_paths()
    )
    joined = incoming.join(reduce(DataFrame.union, existing_parts), "tx_id", "left")
    return joined.where("NOT stored <=> struct(label_string, text_hash)").drop(
        "stored", "text_hash"
    )


def labelled_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the versioned table that backs ``labelled_snapshot``."""
    return VersionedTable(spark, f"{folder}/labelled")


def _get_or_build_snapshot(
    spark: SparkSession,
    source: Source,
    table: VersionedTable,
    extract: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    def build() -> DataFrame:
        return ensure_min_parallelism(extract(read_descriptions(spark, source)))

    return EXAMPLES.read(spark, table.build_once(build)).select(*EXAMPLES.columns)
