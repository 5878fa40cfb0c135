"""Streaming jobs that turn incoming transactions into examples for training and review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when
from pyspark.sql.streaming import StreamingQuery

from txlens.functions.labels import is_labelled, is_unlabelled
from txlens.models.categoriser import Categoriser
from txlens.operators.examples import as_examples, unlabelled_examples
from txlens.sources.tables import EXAMPLES, TRANSACTIONS
from txlens.streaming.arrivals import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_file_stream,
    start,
)
from txlens.streaming.sinks import IdempotentBatchTable


def stream_route_examples(
    spark: SparkSession, arrivals: str, folder: str, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Append each transaction to the ``route=labelled``, ``route=unlabelled`` or ``route=no_label`` partition.

    The partitions share one commit log under ``folder/examples``, so each batch commits atomically across them.
    """
    route = (
        when(is_unlabelled(), "unlabelled")
        .when(is_labelled(), "labelled")
        .otherwise("no_label")
    )
    routed_df = as_examples(
        read_file_stream(spark, TRANSACTIONS, arrivals, pace), route.alias("route")
    )
    writer = (
        routed_df.writeStream.format("parquet")
        .partitionBy("route")
        .option("path", f"{folder}/examples")
    )
    return start(spark, writer, folder, pace)


def read_routed_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Read the committed examples for all routes. Filtering on ``route`` enables partition pruning."""
    return spark.read.schema(EXAMPLES.schema.add("route", "string")).parquet(
        f"{folder}/examples"
    )


def stream_suggest_categories(
    spark: SparkSession,
    model_path: str,
    arrivals: str,
    folder: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append each arriving unlabelled row, with its ``classification``, to ``folder/suggestions``.

    A restart goes on with the version of the model that made the stored suggestions, even if a newer one
    has been saved since. Use a new folder to change models.
    """
    table = IdempotentBatchTable(spark, f"{folder}/suggestions")
    model = Categoriser.load(
        spark, **table.stored.notes().get("model", {"path": model_path})
    )

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(model.classify(batch_df), batch_id, notes={"model": model.origin})

    examples_df = unlabelled_examples(
        read_file_stream(spark, TRANSACTIONS, arrivals, pace)
    )
    return start(spark, examples_df.writeStream.foreachBatch(score_batch), folder, pace)
