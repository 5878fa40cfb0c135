"""Semi-supervised labelling: use unlabelled data to label rows that share no words with any labelled row."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    expr,
    monotonically_increasing_id,
    size,
    when,
)

from txlens.functions import text
from txlens.functions.logits import argmax
from txlens.functions.vectors import (
    to_list_array,
    sum_elements,
    one_hot_sum,
    build_vector,
)
from txlens.models.categoriser import label_for_id, with_label_ids
from txlens.models.naive_bayes import TIE_TOLERANCE, WordCounts
from txlens.models.word_blocks import BlockRows, RowSlice, WordBlocks, keep, map_blocks
from txlens.models.word_vectors import sum_by_word
from txlens.operators.examples import class_names
from txlens.sources.scratch import materialise


def self_training(
    labelled: DataFrame,
    unlabelled: DataFrame,
    iterations: int = 3,
    confidence: float = 0.95,
) -> DataFrame:
    """Self-train naive Bayes for ``iterations`` rounds, using confident predictions as pseudo-labels.

    A pseudo-labelled row keeps the label, round number and score from the round that accepted it; other rows
    get nulls. Each round scores only the remaining rows and counts words only in the newly accepted ones.
    """
    labels = sorted(class_names(labelled))
    remaining = unlabelled.select("tx_id", "text")
    counts = None
    new_examples = labelled
    results = []
    for iteration in range(1, iterations + 1 if labels else 0):
        counts = (
            counts.plus(new_examples)
            if counts
            else WordCounts.of(new_examples, labels, text.words)
        )
        scored = materialise(
            counts.model()
            .classify(remaining)
            .selectExpr(
                "tx_id",
                "text",
                "classification.label AS label_string",
                "classification.score",
            )
        )
        is_confident = col("score") >= confidence
        new_examples = scored.where(is_confident)
        remaining = scored.where(~is_confident).select("tx_id", "text")
        results.append(
            new_examples.selectExpr("tx_id", "label_string", str(iteration), "score")
        )
    results.append(
        remaining.selectExpr("tx_id", "string(NULL)", "int(NULL)", "double(NULL)")
    )
    return reduce(DataFrame.union, results).toDF(
        "tx_id", "suggested_label", "adopted_round", "score"
    )


def propagate_labels(
    labelled: DataFrame, unlabelled: DataFrame, iterations: int = 5
) -> DataFrame:
    """Run label propagation on the bipartite graph of rows and words.

    Each iteration sets every word to the mean of the rows containing it, then every unlabelled row to the
    mean of its words. There is no row-to-row join, so a word in a third of the rows costs no more than
    any other. Labelled rows are fixed and read once. Rows that no label reaches get nulls.

    Unlabelled rows are partitioned into blocks once and never reshuffled. A word that occurs in only one row,
    such as a receipt number, only propagates that row's value back to it, so it needs no vector.
    """
    labels = sorted(class_names(labelled))
    if not labels:
        return unlabelled.selectExpr(
            "tx_id", "string(NULL) AS suggested_label", "double(NULL) AS score"
        )
    num_classes = len(labels)
    bags = unlabelled.select("tx_id", text.distinct_words().alias("words"))
    rows = materialise(bags.withColumn("bag_id", monotonically_increasing_id()))
    seed_df = with_label_ids(labelled, labels).select(
        "label_id", text.distinct_words().alias("words")
    )
    word_stats = materialise(
        sum_by_word(
            seed_df.unionByName(rows.select("words"), allowMissingColumns=True),
            one_hot_sum("label_id", num_classes, "1D").alias("mass"),
            expr("count(*) AS holders"),
            expr("count(label_id) AS labelled_holders"),
        )
        .where("holders > greatest(labelled_holders, 1)")
        .drop("labelled_holders")
    )
    blocks = WordBlocks(
        rows.withColumn("length", size("words")), word_stats, num_classes
    )

    compute_word_means = partial(_word_means, num_classes)
    history = [
        keep(
            blocks.spread(
                np.asarray, map_blocks(partial(compute_word_means, 0.0), blocks.words)
            )
        )
    ]
    for _ in range(iterations - 1):
        sums = map_blocks(_word_sums, blocks.rows, *history).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        means = blocks.gather(compute_word_means, sums, blocks.words).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        history.append(keep(blocks.spread(np.asarray, means)))
        sums.unpersist()
        means.unpersist()

    schema = f"tx_id {dict(rows.dtypes)['tx_id']}, mass array<double>"
    return (
        blocks.to_frame(_row_masses, schema, blocks.rows, *history)
        .withColumn("total", sum_elements("mass", num_classes))
        .withColumn(
            "shares",
            when(
                col("total") > 0,
                build_vector(num_classes, lambda i: f"mass[{i}] / total"),
            ),
        )
        .select(
            "tx_id",
            label_for_id(argmax("shares", TIE_TOLERANCE), labels).alias(
                "suggested_label"
            ),
            array_max("shares").alias("score"),
        )
    )


def _word_means(
    width: int, from_rows: np.ndarray | float, words: pa.Table
) -> np.ndarray:
    seed_mass = words["mass"].combine_chunks().flatten().to_numpy().reshape(-1, width)
    return (seed_mass + from_rows) / words["holders"].to_numpy()[:, None]


def _row_means(row_slice: RowSlice, history: Sequence[np.ndarray]) -> np.ndarray:
    """Compute each row's label mass from the means of its shared words across all iterations so far."""
    lengths = row_slice.rows["length"].to_numpy()[:, None]
    singleton_counts = lengths - row_slice.lengths[:, None]
    means = 0.0
    for vectors in history if singleton_counts.any() else history[-1:]:
        means = (row_slice.add_up(vectors) + singleton_counts * means) / np.maximum(
            lengths, 1
        )
    return means


def _word_sums(rows: BlockRows, *history: np.ndarray) -> np.ndarray:
    sums = np.zeros_like(history[-1])
    for row_slice in rows.slices():
        row_slice.sum_by_word(_row_means(row_slice, history), sums)
    return sums


def _row_masses(rows: BlockRows, *history: np.ndarray) -> Iterator[pa.RecordBatch]:
    for row_slice in rows.slices():
        # Copy the ids with take(); a zero-copy slice would retain the whole block's id buffer.
        ids = row_slice.rows["tx_id"].take(np.arange(len(row_slice.rows)))
        yield pa.record_batch(
            {"tx_id": ids, "mass": to_list_array(_row_means(row_slice, history))}
        )
