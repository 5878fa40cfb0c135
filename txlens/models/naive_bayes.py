"""Multinomial naive Bayes with add-one smoothing.

Training is a single aggregation of word counts. Counts are additive, so per-fold models, per-period models
and incremental updates all need only one pass over the text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from txlens.functions import text
from txlens.functions.text import RegexWordTokenizer
from txlens.functions.vectors import (
    quantize_vector,
    one_hot_sum,
    vector_literal,
    vector_sum,
)
from txlens.models.categoriser import (
    INTERCEPT_TOKEN,
    Categoriser,
    require_examples,
    with_label_ids,
    with_words,
)
from txlens.models.word_vectors import WordVectors, sum_by_word, table_bytes
from txlens.operators.examples import class_names
from txlens.operators.partitioning import broadcast_if_small
from txlens.sources.scratch import materialise

TIE_TOLERANCE = 1e-9
# Log prior for a class with no training rows. It is finite, but its probability underflows to 0 as a double.
IMPOSSIBLE_LOG_PROB = -1000.0


@dataclass(frozen=True)
class WordCounts:
    """Materialised table of per-class occurrence ``counts`` for each ``word``."""

    table: DataFrame
    labels: Sequence[str]
    splitter: RegexWordTokenizer

    @classmethod
    def of(
        cls,
        examples: DataFrame,
        labels: Sequence[str],
        tokenizer: RegexWordTokenizer = text.distinct_letter_runs,
        by: Sequence[str] = (),
    ) -> WordCounts:
        """Count the words in labelled examples, grouped by the ``by`` columns."""
        require_examples(labels)
        return cls(
            materialise(_count(examples, labels, tokenizer, by)), labels, tokenizer
        )

    def where(self, condition: Column) -> WordCounts:
        """Filter on the ``by`` columns and sum the counts across the matching groups."""
        return self._merged(self.table.where(condition))

    def plus(self, examples: DataFrame) -> WordCounts:
        """Return these counts merged with the counts from additional examples."""
        return self._merged(
            self.table.unionByName(_count(examples, self.labels, self.splitter))
        )

    def model(self) -> Categoriser:
        """Build the classifier. Labels with no training rows stay in the index but are never predicted."""
        num_classes = len(self.labels)
        is_word = f"word != '{INTERCEPT_TOKEN}'"
        totals = self.table.agg(
            vector_sum("counts", num_classes, f"int(NOT {is_word})").alias("rows"),
            vector_sum("counts", num_classes, f"int({is_word})").alias("occurrences"),
            expr(f"count_if({is_word}) AS vocabulary"),
            table_bytes(num_classes).alias("size"),
        ).first()
        require_examples([count for count in totals.rows if count])
        rows = np.array(totals.rows)
        log_priors = np.where(
            rows > 0,
            np.log((rows + 1) / (rows.sum() + np.count_nonzero(rows))),
            IMPOSSIBLE_LOG_PROB,
        )
        divisors = np.maximum(np.array(totals.occurrences) + totals.vocabulary, 1)
        divisors[rows == 0] = divisors.max()
        word_weights = f"zip_with(counts, {vector_literal(divisors)}, (n, divisor) -> ln((n + 1) / divisor))"
        vector = quantize_vector(
            f"if({is_word}, {word_weights}, {vector_literal(log_priors)})"
        )
        weights = WordVectors(
            self.table.withColumn("vector", vector), num_classes, totals.size
        )
        return Categoriser(self.labels, self.splitter, weights)

    def _merged(self, partial_counts: DataFrame) -> WordCounts:
        merged_counts = partial_counts.groupBy("word").agg(
            vector_sum("counts", len(self.labels)).alias("counts")
        )
        return replace(self, table=materialise(merged_counts))


def fit(examples: DataFrame, labels: Sequence[str]) -> Categoriser:
    """Fit the default categoriser: naive Bayes over the distinct alphabetic tokens of each text."""
    return WordCounts.of(examples, labels).model()


def baseline_suggestions(labelled: DataFrame, unlabelled: DataFrame) -> DataFrame:
    """Suggest labels using standard naive Bayes over all word occurrences.

    Ties go to the label that sorts first. The label and score are null if there is no training data.
    """
    labels = sorted(class_names(labelled))
    if not labels:
        return unlabelled.selectExpr(
            "tx_id", "string(NULL) AS suggested_label", "double(NULL) AS score"
        )
    scored = (
        WordCounts.of(labelled, labels, text.words)
        .model()
        .classify(unlabelled, TIE_TOLERANCE)
    )
    return scored.selectExpr(
        "tx_id", "classification.label AS suggested_label", "classification.score"
    )


def build_weights_table(labelled: DataFrame) -> DataFrame:
    """Return the standard naive Bayes weights, with one row per observed (class, word) pair.

    ``unseen_log_prob`` is the class's weight for any word that occurs only in other classes.
    """
    occurrences = F.count("*").alias("occurrences")
    counts = materialise(
        sum_by_word(
            with_words(labelled, text.words), occurrences, keys=["label_string"]
        )
    )
    word_counts = counts.where(col("word") != INTERCEPT_TOKEN)
    class_stats = (
        counts.groupBy("label_string")
        .agg(
            expr(
                f"sum(occurrences) FILTER (WHERE word = '{INTERCEPT_TOKEN}') + 1 AS smoothed_rows"
            ),
            expr(
                f"sum(occurrences) FILTER (WHERE word != '{INTERCEPT_TOKEN}') AS word_total"
            ),
        )
        .select(
            "label_string",
            (col("word_total") + word_counts.select("word").distinct().count()).alias(
                "divisor"
            ),
            expr("ln(smoothed_rows / sum(smoothed_rows) OVER ()) AS log_prior"),
        )
    )
    return word_counts.join(broadcast_if_small(class_stats), "label_string").selectExpr(
        "label_string",
        "word",
        "occurrences",
        "ln((occurrences + 1) / divisor) AS log_prob",
        "ln(1 / divisor) AS unseen_log_prob",
        "log_prior",
    )


def _count(
    examples: DataFrame,
    labels: Sequence[str],
    tokenizer: RegexWordTokenizer,
    by: Sequence[str] = (),
) -> DataFrame:
    tokenized_df = with_words(with_label_ids(examples, labels), tokenizer)
    return sum_by_word(
        tokenized_df, one_hot_sum("label_id", len(labels)).alias("counts"), keys=by
    )
