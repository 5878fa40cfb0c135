"""Streaming aggregations for spend reporting and quality monitoring.

These jobs use no watermark because late data must always be counted. State for the totals still stays
small: it grows with the date range, not with the row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, date_sub, expr, lit, to_date
from pyspark.sql.streaming import StreamingQuery

from txlens.functions.labels import REPORT_CATEGORIES, is_unlabelled
from txlens.operators.evaluation import EPOCH_KEYS, TEST_ROW_KEYS, get_valid_predictions
from txlens.operators.metrics import f1_from_confusion
from txlens.operators.partitioning import thin_out_copies
from txlens.operators.spend import Categories, monthly_totals, name_months
from txlens.sources.tables import EVAL_LOGITS, TRANSACTIONS
from txlens.streaming.arrivals import (
    AVAILABLE_NOW,
    TriggerConfig,
    use_large_state,
    read_file_stream,
    use_small_state,
    start,
)
from txlens.streaming.sinks import (
    IdempotentBatchTable,
    KeyedTable,
    build_snapshot_writer,
)


def stream_monthly_spend(
    spark: SparkSession,
    arrivals: str,
    folder: str,
    categories: Categories = REPORT_CATEGORIES,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Update the spend report in ``folder/report`` as transaction files arrive."""
    totals_df = monthly_totals(
        read_file_stream(spark, TRANSACTIONS, arrivals, pace), categories
    )
    with use_small_state(spark):
        return start(
            spark,
            build_snapshot_writer(totals_df, f"{folder}/report", name_months),
            folder,
            pace,
        )


def stream_unlabelled_rate(
    spark: SparkSession,
    arrivals: str,
    folder: str,
    days: int = 7,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Track the unlabelled rate per sliding window in ``folder/windows``. The rate rises as rules become stale.

    Windows start at midnight and slide by one day. Rows are pre-aggregated by day, so only the daily counts
    are exploded into the overlapping windows.
    """

    def aggregate_windows(daily_df: DataFrame) -> DataFrame:
        return (
            daily_df.withColumn("age", expr(f"explode(sequence(0, {days - 1:d}, 1))"))
            .groupBy(date_sub("day", "age").alias("window_start"))
            .agg(
                F.sum("transactions").alias("transactions"),
                F.sum("unlabelled").alias("unlabelled"),
            )
            .withColumn("unlabelled_share", expr("unlabelled / transactions"))
        )

    daily_df = (
        read_file_stream(spark, TRANSACTIONS, arrivals, pace)
        .where("tx_date IS NOT NULL")
        .groupBy(to_date("tx_date").alias("day"))
        .agg(
            count("*").alias("transactions"),
            count_if(is_unlabelled()).alias("unlabelled"),
        )
    )
    with use_small_state(spark):
        return start(
            spark,
            build_snapshot_writer(daily_df, f"{folder}/windows", aggregate_windows),
            folder,
            pace,
        )


def stream_weighted_f1(
    spark: SparkSession, arrivals: str, folder: str, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Update weighted F1 per run and epoch in ``folder/metrics`` as evaluation files arrive.

    Duplicates can arrive arbitrarily late, so all deduplication keys are kept in on-disk state. Each batch's
    new rows are added to the confusion matrix in ``folder/confusion``, from which the scores are computed.
    """
    confusion = KeyedTable(spark, f"{folder}/confusion", _sum_confusion_counts)
    metrics = IdempotentBatchTable(spark, f"{folder}/metrics")

    def update_metrics(batch_df: DataFrame, batch_id: int) -> None:
        confusion.upsert(batch_df.withColumn("examples", lit(1)), batch_id)
        metrics.replace(f1_from_confusion(confusion.read(), EPOCH_KEYS), batch_id)

    deduplicated_df = (
        get_valid_predictions(read_file_stream(spark, EVAL_LOGITS, arrivals, pace))
        .select(*TEST_ROW_KEYS, "label_id", "predicted_id")
        .transform(thin_out_copies)
        .dropDuplicates(TEST_ROW_KEYS)
    )
    with use_large_state(spark):
        return start(
            spark,
            deduplicated_df.writeStream.foreachBatch(update_metrics),
            folder,
            pace,
        )


def _sum_confusion_counts(cells: DataFrame) -> DataFrame:
    return cells.groupBy(*EPOCH_KEYS, "label_id", "predicted_id").agg(
        F.sum("examples").alias("examples")
    )
