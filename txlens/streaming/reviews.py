"""Streaming jobs that apply review decisions to the current labels and monthly totals."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, coalesce, lit, max_by, xxhash64
from pyspark.sql.streaming import StreamingQuery

from txlens.functions.labels import UNLABELLED, is_labelled, is_unlabelled
from txlens.functions.months import truncate_to_month
from txlens.operators import running_totals
from txlens.operators.decisions import AllowedLabels, latest_per_transaction
from txlens.operators.lookups import filter_by_batch_ids
from txlens.sources.scratch import materialise
from txlens.sources.stored import VersionedTable
from txlens.sources.tables import DECISIONS, TRANSACTIONS, Source
from txlens.streaming.arrivals import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_file_stream,
    start,
)
from txlens.streaming.sinks import IdempotentBatchTable, KeyedTable


def stream_apply_decisions(
    spark: SparkSession,
    source: Source,
    arrivals: str,
    folder: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Upsert incoming decisions on unlabelled transactions into ``current_labels``.

    The highest ``decision_seq`` wins regardless of arrival order. Invalid decisions go to ``rejected_decisions``,
    and valid ones that match no transaction unlabelled at startup go to ``unmatched_decisions``.
    The unlabelled IDs are stored sorted in ``folder/unlabelled_ids``, so lookups can skip unrelated Parquet pages.
    """
    transactions_df = TRANSACTIONS.read(spark, source, ("tx_id", "rule_based_label"))
    ids_df = transactions_df.where(is_unlabelled()).select("tx_id")
    allowed_labels = AllowedLabels.of(transactions_df)
    unlabelled_ids_df = VersionedTable(spark, f"{folder}/unlabelled_ids").build_once(
        lambda: ids_df.orderBy("tx_id"),
        notes={"ids": ids_df.agg(bit_xor(xxhash64("tx_id"))).first()[0]},
    )
    labels_table = current_labels(spark, folder)
    rejected_table = rejected_decisions(spark, folder)
    unmatched_table = unmatched_decisions(spark, folder)

    def upsert_decisions(batch_df: DataFrame, batch_id: int) -> None:
        accepted_df = allowed_labels.accepted(batch_df)
        matched_ids_df = materialise(
            filter_by_batch_ids(unlabelled_ids_df, accepted_df)
        )
        updates = [
            (rejected_table, allowed_labels.rejected(batch_df)),
            (
                unmatched_table,
                accepted_df.distinct().join(matched_ids_df, "tx_id", "left_anti"),
            ),
            (
                labels_table,
                latest_per_transaction(accepted_df).join(
                    matched_ids_df, "tx_id", "left_semi"
                ),
            ),
        ]
        for table, df in updates:
            table.upsert(df, batch_id)

    writer = read_file_stream(
        spark, DECISIONS, arrivals, pace
    ).writeStream.foreachBatch(upsert_decisions)
    return start(spark, writer, folder, pace)


def current_labels(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of each reviewed transaction's latest decision, maintained by ``stream_apply_decisions``."""
    return KeyedTable(spark, f"{folder}/labels", latest_per_transaction)


def rejected_decisions(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of distinct decisions rejected by ``stream_apply_decisions``, with rejection reasons."""
    return KeyedTable(spark, f"{folder}/rejected_decisions", lambda df: df.distinct())


def unmatched_decisions(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of valid decisions matching no unlabelled transaction. Resubmit them once it is loaded."""
    return KeyedTable(spark, f"{folder}/unmatched_decisions", lambda df: df.distinct())


def stream_reviewed_spend(
    spark: SparkSession,
    source: Source,
    transaction_arrivals: str,
    decision_arrivals: str,
    folder: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain spend per month and category in ``folder/totals`` from the transaction and decision streams.

    Each new or revised decision reassigns its transaction's amount to the chosen category. The allowed
    labels are read from ``source`` on the first run and stay fixed across restarts.

    Rule-labelled rows are added to the totals without per-row state. Unlabelled rows and decisions can arrive
    in either order and are stored in ``folder/ledger``. Each batch retracts its transactions' previous
    contributions and adds the updated ones, using joins and aggregations with no per-transaction Python calls.
    """
    allowed_labels_df = VersionedTable(spark, f"{folder}/choices").build_once(
        lambda: AllowedLabels.of(
            TRANSACTIONS.read(spark, source, ["rule_based_label"])
        ).labels
    )
    accepted_df = AllowedLabels(allowed_labels_df).accepted(
        read_file_stream(spark, DECISIONS, decision_arrivals, pace)
    )
    events_df = (
        read_file_stream(spark, TRANSACTIONS, transaction_arrivals, pace)
        .where("rule_based_label IS NOT NULL")
        .select("tx_id", truncate_to_month(), "amount", "rule_based_label")
        .unionByName(accepted_df.drop("decided_at"), allowMissingColumns=True)
    )
    totals_table = IdempotentBatchTable(spark, f"{folder}/totals")
    # Sort by tx_id so that each batch's lookup can skip unrelated Parquet pages.
    ledger = KeyedTable(
        spark, f"{folder}/ledger", lambda df: _merge_ledger_entries(df).orderBy("tx_id")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        entries_df = materialise(_merge_ledger_entries(_ledger_entries(batch_df)))
        # Commit the totals first, so a batch replayed after a failure between the commits still sees the old ledger.
        if not totals_table.has(batch_id):
            rule_labelled_df = batch_df.where(is_labelled()).withColumnRenamed(
                "rule_based_label", "category"
            )
            deltas = [
                running_totals.aggregate_deltas(rule_labelled_df),
                *_compute_spend_deltas(ledger, entries_df),
            ]
            if totals_table.stored.exists():
                deltas.append(totals_table.stored.read())
            totals_table.replace(
                running_totals.add_up(reduce(DataFrame.unionByName, deltas)), batch_id
            )
        ledger.upsert(entries_df, batch_id)

    return start(spark, events_df.writeStream.foreachBatch(process_batch), folder, pace)


def _ledger_entries(events_df: DataFrame) -> DataFrame:
    """Select the events to store in the ledger: unlabelled transactions and decisions."""
    return events_df.where(~is_labelled().eqNullSafe(True)).selectExpr(
        "tx_id",
        "rule_based_label IS NOT NULL AS arrived",
        "month",
        "amount",
        "label_string",
        "decision_seq",
    )


def _merge_ledger_entries(entries_df: DataFrame) -> DataFrame:
    """Return one row per transaction, with its month and amount (once ``arrived``) and its latest decision."""
    return entries_df.groupBy("tx_id").agg(
        *(F.max(name).alias(name) for name in ("arrived", "month", "amount")),
        max_by("label_string", "decision_seq").alias("label_string"),
        F.max("decision_seq").alias("decision_seq"),
    )


def _compute_spend_deltas(ledger: KeyedTable, entries_df: DataFrame) -> list[DataFrame]:
    """Compute the deltas to apply to the totals for new ledger entries."""

    def to_deltas(df: DataFrame, sign: int) -> DataFrame:
        category = coalesce("label_string", lit(UNLABELLED))
        return running_totals.aggregate_deltas(
            df.where("arrived").withColumn("category", category), sign
        )

    if not ledger.exists():
        return [to_deltas(entries_df, 1)]
    previous_df = ledger.read(lambda df: filter_by_batch_ids(df, entries_df))
    return [
        to_deltas(previous_df, -1),
        to_deltas(_merge_ledger_entries(previous_df.unionByName(entries_df)), 1),
    ]
