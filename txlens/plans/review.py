"""Review workflow: queue unlabelled rows, fetch the next batch, and record and apply reviewer decisions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from txlens.functions.wordpiece import WordPiece
from txlens.operators import backlog
from txlens.operators.decisions import AllowedLabels, apply_decisions, pending
from txlens.operators.examples import unlabelled_examples
from txlens.operators.suggestions import get_latest_suggestions
from txlens.sources.bookmarks import HighWaterMark
from txlens.sources.files import HadoopPath
from txlens.sources.stored import VersionedTable
from txlens.sources.tables import (
    DECISIONS,
    RUN_LABELS,
    SCORING_LOGITS,
    VOCABULARY,
    Source,
    read_decisions,
    read_descriptions,
)


def start_review(spark: SparkSession, decisions: str) -> DataFrame:
    """Return the decisions table, creating an empty one if it does not exist."""
    if not HadoopPath(spark, decisions).names():
        spark.createDataFrame([], DECISIONS.schema).coalesce(1).write.mode(
            "append"
        ).parquet(decisions)
    return read_decisions(spark, decisions)


def build_review_queue(
    spark: SparkSession,
    source: Source,
    decisions: Source,
    scoring_logits: Source,
    run_labels: Source,
    vocabulary: Source,
    folder: str,
) -> DataFrame:
    """Write the pending rows, with suggestions from the latest scoring run, to ``folder/queue``.

    The allowed labels are written to ``folder/choices``.
    """
    transactions = read_descriptions(spark, source)
    decisions_df = read_decisions(spark, decisions)
    suggestions = get_latest_suggestions(
        SCORING_LOGITS.read(spark, scoring_logits), RUN_LABELS.read(spark, run_labels)
    )
    wordpiece = WordPiece.from_table(VOCABULARY.read(spark, vocabulary))

    allowed_labels = AllowedLabels(
        VersionedTable(spark, f"{folder}/choices").replace(
            AllowedLabels.of(transactions).labels
        )
    )
    pending_examples = pending(
        unlabelled_examples(transactions), allowed_labels.standing(decisions_df)
    )
    queue = backlog.review_queue(
        pending_examples.join(suggestions, "tx_id", "left"), wordpiece
    )
    return VersionedTable(spark, f"{folder}/queue").replace(queue)


def resume_review(
    spark: SparkSession, decisions: Source, folder: str, count: int = 20
) -> DataFrame:
    """Return the first ``count`` pending rows from ``folder/queue``.

    Decisions are append-only, so the offset of the first pending row is saved and the next call with the same
    decisions table resumes from it. The scan restarts if the queue was rebuilt or ``decisions`` is a DataFrame.
    """
    queue_table = VersionedTable(spark, f"{folder}/queue")
    valid_decisions = _read_allowed_labels(spark, folder).accepted(
        read_decisions(spark, decisions)
    )
    version = queue_table.version()
    if isinstance(decisions, DataFrame) or version is None:
        return backlog.next_to_review(queue_table.read(), valid_decisions, count)
    high_water_mark = HighWaterMark(
        spark, folder, "queue_no", str(decisions), *version.folders
    )
    next_batch = backlog.next_to_review(
        queue_table.read(version.number),
        valid_decisions,
        count,
        after=high_water_mark.read(),
    )
    if first_row := next_batch.first():
        high_water_mark.advance(first_row.queue_no - 1)
    return next_batch


def record_decisions(
    spark: SparkSession,
    decisions: str,
    folder: str,
    tx_ids: Sequence[str],
    label: str | None = None,
) -> DataFrame:
    """Record and return decisions that assign ``label`` to ``tx_ids``, defaulting to their queued suggestions.

    Decisions are appended to the Parquet folder ``decisions`` and supersede earlier ones for the same transaction.
    Nothing is written unless every label is in ``folder/choices``. Concurrent writers are not supported.
    """
    if (
        not HadoopPath(spark, decisions).is_folder()
        or VersionedTable(spark, decisions).exists()
    ):
        raise ValueError(
            f"decisions can only be added to a folder of Parquet files, which {decisions} is not"
        )
    labels_by_tx_id = dict.fromkeys(tx_ids, label)
    if label is None:
        queued = (
            VersionedTable(spark, f"{folder}/queue")
            .read()
            .where(col("tx_id").isin(list(labels_by_tx_id)))
        )
        labels_by_tx_id.update(queued.select("tx_id", "suggested_label").collect())
        if ids_without_suggestion := [
            tx_id for tx_id, suggestion in labels_by_tx_id.items() if suggestion is None
        ]:
            raise ValueError(
                f"the queue has no suggestion for {ids_without_suggestion}; name a label"
            )

    # Other writers may have appended past the high-water mark. Parquet statistics skip files with only older rows.
    high_water_mark = HighWaterMark(spark, folder, "decision_seq", str(decisions))
    last_seen_seq = high_water_mark.read()
    unseen_decisions = read_decisions(spark, decisions).where(
        col("decision_seq") > last_seen_seq
    )
    max_seq = unseen_decisions.agg(F.max("decision_seq")).first()[0] or last_seen_seq
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    rows = [
        (*assignment, seq, now)
        for seq, assignment in enumerate(labels_by_tx_id.items(), start=max_seq + 1)
    ]
    new_decisions = spark.createDataFrame(rows, DECISIONS.schema).coalesce(1)
    _read_allowed_labels(spark, folder).require_valid(new_decisions)
    new_decisions.write.mode("append").parquet(decisions)
    high_water_mark.advance(max_seq + len(rows))
    return new_decisions


def apply_reviews(
    spark: SparkSession,
    source: Source,
    decisions: Source,
    folder: str,
    strict: bool = False,
) -> DataFrame:
    """Write every unlabelled row, with its reviewed label if it has one, to ``folder/reviewed``.

    Decisions without a valid training label are written to ``folder/rejected_decisions`` with the rejection
    reason. If ``strict`` is set, they also fail the job before any row is relabelled.
    """
    transactions = read_descriptions(spark, source)
    decisions_df = read_decisions(spark, decisions)
    allowed_labels = AllowedLabels.of(transactions)
    VersionedTable(spark, f"{folder}/rejected_decisions").replace(
        allowed_labels.rejected(decisions_df)
    )
    if strict:
        allowed_labels.require_valid(decisions_df)
    reviewed = apply_decisions(
        unlabelled_examples(transactions), allowed_labels.standing(decisions_df)
    )
    return VersionedTable(spark, f"{folder}/reviewed").replace(reviewed)


def _read_allowed_labels(spark: SparkSession, folder: str) -> AllowedLabels:
    return AllowedLabels(VersionedTable(spark, f"{folder}/choices").read())
