"""Exactly-once streaming sinks backed by versioned tables.

After a restart, Spark may replay the last micro-batch with the same batch ID. Each table commits that ID
atomically with its data, so replayed batches can be detected and skipped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from txlens.sources.stored import Metadata, VersionedTable

Transformation = Callable[[DataFrame], DataFrame]


class IdempotentBatchTable:
    """A versioned table that writes micro-batches idempotently and prunes old versions."""

    def __init__(self, spark: SparkSession, path: str):
        self.stored = VersionedTable(spark, path)

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has already been committed."""
        return batch_id <= self.stored.notes().get("batch_id", -1)

    def replace(self, df: DataFrame, batch_id: int) -> None:
        """Overwrite the table with ``df`` and record the batch ID."""
        self.stored.replace(df, notes={"batch_id": batch_id})
        self.stored.prune()

    def append(
        self,
        df: DataFrame,
        batch_id: int,
        merge_fn: Transformation | None = None,
        notes: Metadata | None = None,
    ) -> None:
        """Append the batch unless it has already been committed."""
        if self.has(batch_id):
            # Evaluate the replayed batch anyway: a stateful query only commits its state when the batch is computed.
            df.write.format("noop").mode("append").save()
        else:
            self.stored.append(df, {**(notes or {}), "batch_id": batch_id}, merge_fn)
            self.stored.prune()


class KeyedTable:
    """A merge-on-read table with one current row per key. Upsert cost scales with batch size, not table size.

    ``merge_fn`` reduces rows to one per key and must be associative and commutative. Each batch is merged
    on its own and appended, then merged with older rows on read or during compaction.
    """

    def __init__(self, spark: SparkSession, path: str, merge_fn: Transformation):
        self._batches = IdempotentBatchTable(spark, path)
        self._merge = merge_fn

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return self._batches.stored.exists()

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert the batch unless it has already been committed."""
        self._batches.append(self._merge(df), batch_id, self._merge)

    def read(self, key_filter: Transformation | None = None) -> DataFrame:
        """Return the current row for each key, applying ``key_filter`` before merging."""
        table = self._batches.stored
        version = table.version()
        df = table.read(version and version.number)
        if key_filter:
            df = key_filter(df)
        return self._merge(df) if len(version.folders) > 1 else df


def build_snapshot_writer(
    aggregated_df: DataFrame, path: str, transform_fn: Transformation
) -> DataStreamWriter:
    """Build a writer that applies ``transform_fn`` to a small aggregate and overwrites the table on every batch."""
    table = IdempotentBatchTable(aggregated_df.sparkSession, path)
    writer = aggregated_df.writeStream.outputMode("complete")
    return writer.foreachBatch(
        lambda snapshot_df, batch_id: table.replace(transform_fn(snapshot_df), batch_id)
    )
