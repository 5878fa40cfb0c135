"""Helpers for reading file streams and starting checkpointed, restartable queries."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from txlens.session import shuffle_partitions
from txlens.sources.files import HadoopPath
from txlens.sources.tables import TableSpec
from txlens.streaming.sinks import IdempotentBatchTable

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
SMALL_STATE_PARTITIONS = 32


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings for a streaming query.

    ``every`` is the processing-time interval, e.g. "1 minute". If unset, the query processes all available
    files and stops, which suits scheduled runs. ``max_files`` limits files per micro-batch, not per run.
    """

    every: str | None = None
    max_files: int | None = None


AVAILABLE_NOW = TriggerConfig()


def read_file_stream(
    spark: SparkSession,
    spec: TableSpec,
    path: str,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Read a Parquet directory or single file as a stream, using the table's declared schema."""
    location = HadoopPath(spark, path)
    parent, _, name = location.uri.rpartition("/")
    # The file source requires a directory or glob, so pass a single file as a glob matching only that file.
    source_path = f"{parent}/{{{name}}}" if location.is_file() else location.uri
    reader = spark.readStream.schema(spec.schema)
    if trigger.max_files:
        reader = reader.option("maxFilesPerTrigger", trigger.max_files)
    return reader.parquet(source_path)


def start(
    spark: SparkSession, writer: DataStreamWriter, folder: str, trigger: TriggerConfig
) -> StreamingQuery:
    """Start a query checkpointed in ``folder/checkpoint``. ``folder`` must not be shared with other queries.

    Existing output without a checkpoint is rejected: batch IDs would restart at 0 and be skipped as replays.
    """
    entries = HadoopPath(spark, folder).names()
    if "checkpoint" not in entries and any(
        IdempotentBatchTable(spark, f"{folder}/{name}").has(0) for name in entries
    ):
        raise ValueError(
            f"{folder} holds a stream's results but not its checkpoint; start in a new folder"
        )
    trigger_kwargs = (
        {"processingTime": trigger.every} if trigger.every else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**trigger_kwargs)
        .start()
    )


def use_small_state(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit state partitions for queries started in this context. Each costs a commit per batch, even if empty."""
    num_partitions = min(
        shuffle_partitions(spark),
        spark.sparkContext.defaultParallelism,
        SMALL_STATE_PARTITIONS,
    )
    return _override_setting(spark, "spark.sql.shuffle.partitions", str(num_partitions))


def use_large_state(spark: SparkSession) -> AbstractContextManager[None]:
    """Use on-disk RocksDB state for queries started in this context, unless a provider is already configured."""
    return _override_setting(
        spark,
        STATE_STORE_SETTING,
        spark.conf.get(STATE_STORE_SETTING, ROCKSDB_STATE_STORE),
    )


@contextmanager
def _override_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting. Queries copy the config at startup, so restoring it is safe."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)
