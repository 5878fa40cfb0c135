"""Assisted labelling: suggest categories for unlabelled rows, queue them for review and apply the decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from txlens.functions.draws import DEFAULT_SEED
from txlens.functions.wordpiece import WordPiece
from txlens.models import topics
from txlens.models.categoriser import Categoriser, unpack_classification
from txlens.operators import backlog
from txlens.operators.decisions import AllowedLabels, apply_decisions, relabelled
from txlens.operators.examples import unlabelled_examples
from txlens.operators.partitioning import ensure_min_parallelism
from txlens.plans.importing import import_transactions
from txlens.plans.review import start_review
from txlens.plans.snapshots import labelled_snapshot, unlabelled_snapshot
from txlens.plans.training import DEFAULT_MODEL_FAMILY, train_categoriser
from txlens.session import run_concurrently
from txlens.sources.stored import VersionedTable
from txlens.sources.tables import VOCABULARY, Source, read_decisions, read_descriptions


def suggest_categories(
    spark: SparkSession,
    model_path: str,
    source: Source,
    folder: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Score the unlabelled snapshot with a saved model and write the results to ``folder/scored``.

    Every row gets a ``classification``, regardless of confidence. A model is trained only if none is saved,
    and rows already scored by the same model version are not rescored.
    """
    if VersionedTable(spark, model_path).exists():
        model = Categoriser.load(spark, model_path)
    else:
        model = train_categoriser(
            spark, source, folder, seed, model_path=model_path
        ).model
    return _score(spark, model, source, folder)


def assisted_labelling(
    spark: SparkSession,
    source: Source,
    decisions: Source,
    folder: str,
    seed: int = DEFAULT_SEED,
    family: str = DEFAULT_MODEL_FAMILY,
    vocabulary: Source | None = None,
) -> DataFrame:
    """Run the full pipeline: extract, train, evaluate, score unlabelled rows and apply review decisions.

    Each stage writes a table in ``folder``: labelled, unlabelled, model, test_predictions, metrics, scored, choices,
    reviewed, queue, relabelled and rejected_decisions. Reruns reuse completed stages. Changing the seed or family
    rebuilds the model and all downstream stages; new decisions rebuild only the last five. Returns the reviewed rows.
    If a subword ``vocabulary`` is given, the queue also includes each text's tokens.
    """
    transactions = read_descriptions(spark, source)
    decision_log = read_decisions(spark, decisions)

    model = train_categoriser(spark, transactions, folder, seed, family=family).model
    scored = _score(spark, model, transactions, folder)
    allowed_labels = AllowedLabels(labelled_snapshot(spark, transactions, folder))
    lineage = {
        "model": model.origin,
        "decisions": _fingerprint(
            decision_log, "tx_id", "label_string", "decision_seq"
        ),
    }
    tokenizer = None
    if vocabulary is not None:
        tokens = VOCABULARY.read(spark, vocabulary)
        tokenizer, lineage["vocabulary"] = WordPiece.from_table(tokens), _fingerprint(
            tokens, "token"
        )

    reviewed = VersionedTable(spark, f"{folder}/reviewed").build_once(
        lambda: apply_decisions(scored, allowed_labels.standing(decision_log)),
        notes=lineage,
    )
    output_builders = {
        "queue": lambda: backlog.review_queue(
            unpack_classification(reviewed.where("NOT reviewed")),
            tokenizer,
            also=["score"],
        ),
        "choices": lambda: allowed_labels.labels,
        "relabelled": lambda: relabelled(reviewed),
        "rejected_decisions": lambda: allowed_labels.rejected(decision_log),
    }

    def write_output(name: str) -> None:
        VersionedTable(spark, f"{folder}/{name}").build_once(
            output_builders[name], notes=lineage
        )

    run_concurrently(spark, write_output, output_builders)
    return reviewed


def start_review_session(
    spark: SparkSession,
    source: Source,
    vocabulary: Source,
    folder: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Set up a review session from a table of only labels and descriptions, and return the review queue.

    Rows are imported into ``folder/transactions`` with ids that are stable across reruns, then processed by
    ``assisted_labelling``. Review them with ``resume_review`` and ``record_decisions`` on ``folder/decisions``.
    """
    transactions = import_transactions(
        spark, source, f"{folder}/transactions", ("description", "rule_based_label")
    )
    decisions = start_review(spark, f"{folder}/decisions")
    assisted_labelling(
        spark, transactions, decisions, folder, seed, vocabulary=vocabulary
    )
    return VersionedTable(spark, f"{folder}/queue").read()


def cluster_unlabelled(
    spark: SparkSession, source: Source, folder: str, clusters: int = 50
) -> DataFrame:
    """Cluster the unlabelled rows so they can be reviewed by topic.

    Writes cluster assignments to ``folder/cluster_members``, and each cluster's size and top terms to
    ``folder/clusters``. A large cluster that matches no existing category suggests a missing category.
    """
    examples = ensure_min_parallelism(
        unlabelled_examples(read_descriptions(spark, source))
    )
    topic_model = topics.fit(examples, clusters)
    assignments = topic_model.assign(examples).select("tx_id", "cluster_no")
    members = VersionedTable(spark, f"{folder}/cluster_members").replace(assignments)
    VersionedTable(spark, f"{folder}/clusters").replace(topic_model.describe(members))
    return members


def _score(
    spark: SparkSession, model: Categoriser, source: Source, folder: str
) -> DataFrame:
    return VersionedTable(spark, f"{folder}/scored").build_once(
        lambda: model.classify(unlabelled_snapshot(spark, source, folder)),
        notes={"model": model.origin},
    )


def _fingerprint(df: DataFrame, *columns: str) -> str:
    """Compute an order-independent checksum of the rows over ``columns`` for change detection."""
    return str(df.agg(F.sum(xxhash64(*columns).cast("decimal(28,0)"))).first()[0])
