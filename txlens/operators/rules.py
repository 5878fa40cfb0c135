"""Maintain keyword rules: find coverage gaps and conflicts, and derive new rules from review decisions."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, explode_outer, expr

from txlens.functions.labels import is_unlabelled
from txlens.functions.text import distinct_words, text_key
from txlens.operators.decisions import get_effective_decisions, with_decided_label
from txlens.operators.partitioning import SkewJoinSalter, broadcast_if_small


def propose_label_rules(
    transactions: DataFrame,
    decisions: DataFrame,
    min_reviewed: int = 5,
    min_agreement: float = 0.9,
) -> DataFrame:
    """Propose rules for words whose reviewed rows largely agree on a label, with each word's ``pending`` row count."""
    unlabelled = transactions.where(is_unlabelled()).select("tx_id", "description")
    return (
        with_decided_label(unlabelled, get_effective_decisions(transactions, decisions))
        .select(explode(distinct_words("description")).alias("word"), "decided_label")
        .groupBy("word", "decided_label")
        .agg(
            expr("count(decided_label) AS votes"),
            expr("count_if(decided_label IS NULL) AS waiting"),
        )
        .groupBy("word")
        .agg(
            expr(
                "min_by(decided_label, struct(-votes, decided_label)) AS label_string"
            ),
            expr("sum(votes) AS reviewed"),
            expr("max(votes) AS agreeing"),
            expr("sum(waiting) AS pending"),
        )
        .where(f"pending > 0 AND reviewed >= {max(min_reviewed, 1):d}")
        .where(_reaches_share(col("agreeing"), col("reviewed"), min_agreement))
    )


def apply_label_rules(examples: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the matching rule's label as ``suggested_label`` for each example containing a rule's ``word``.

    If several rules match, the one with the most ``agreeing`` decisions is used, with ties going to the smallest word.
    ``contested`` is true if the matching rules disagree on the label. The join is salted to handle skewed words.
    """
    example_words = examples.select("tx_id", explode(distinct_words()).alias("word"))
    salter = SkewJoinSalter(example_words, "word")
    return (
        salter.scatter(example_words, ["tx_id"])
        .join(
            salter.replicate(rules.select("word", "label_string", "agreeing")),
            ["word", "salt"],
        )
        .groupBy("tx_id")
        .agg(
            expr("min(struct(-agreeing, word, label_string)) AS best"),
            expr("min(label_string) != max(label_string) AS contested"),
        )
        .selectExpr(
            "tx_id", "best.label_string AS suggested_label", "best.word", "contested"
        )
    )


def find_conflicting_labels(labelled: DataFrame) -> DataFrame:
    """Find texts with more than one rule-based label, and count the rows that differ from the ``usual_label``.

    Texts are normalised to their letters, so case and store numbers are ignored and texts without letters are
    excluded. Ties for the most frequent label go to the smallest label.
    """
    return (
        labelled.groupBy(text_key().alias("text_key"), "label_string")
        .count()
        .groupBy("text_key")
        .agg(
            expr("count_if(text_key != '') AS labels"),
            expr("sum(count) AS transactions"),
            expr("min_by(label_string, struct(-count, label_string)) AS usual_label"),
            expr("sum(count) - max(count) AS deviating"),
        )
        .where("labels > 1")
    )


def find_frequent_words(examples: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find words that occur in at least ``min_share`` of the examples, with the number of ``transactions`` for each.

    Counts are exact. A word that meets the threshold overall must meet it in at least one batch, so a first
    pass finds those candidates and only they are counted. This avoids shuffling one-off reference numbers.
    """

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, counts = batch["words"].flatten().value_counts().flatten()
            yield pa.record_batch(
                {"word": words.filter(counts.to_numpy() >= int(min_share * len(batch)))}
            )

    tokenised = examples.select(distinct_words().alias("words"))
    return (
        tokenised.select(explode_outer("words").alias("word"))
        .join(
            broadcast_if_small(
                tokenised.mapInArrow(find_candidates, "word string").distinct()
            ),
            "word",
            "left_semi",
        )
        .groupBy("word")
        .agg(F.count("*").alias("transactions"))
        .where(
            _reaches_share(
                col("transactions"), examples.agg(F.count("*")).scalar(), min_share
            )
        )
    )


def _reaches_share(count: Column, total: Column, min_share: float) -> Column:
    """Check ``count / total >= min_share`` using integer arithmetic to avoid floating-point rounding errors."""
    threshold = Fraction(str(min_share))
    return (
        count.cast("decimal(19,0)") * threshold.denominator
        >= total.cast("decimal(19,0)") * threshold.numerator
    )
