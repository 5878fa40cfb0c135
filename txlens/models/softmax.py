"""Softmax regression on word counts, with weight decay.

The objective is the mean cross-entropy plus ``weight_decay / 2`` times the sum of squared word weights.
Weights are stored in a table with one row per word. ``fit_to_convergence`` minimises the objective with L-BFGS.
``run_epoch`` takes one conservative gradient step. It needs no history, so it can resume from any saved model.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property, partial
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, array_max, col, expr, size

from txlens.functions import logits, text
from txlens.functions.text import RegexWordTokenizer
from txlens.functions.vectors import (
    to_list_array,
    vector_literal,
    build_vector,
    vector_sum,
)
from txlens.models import lbfgs, word_vectors
from txlens.models.categoriser import (
    INTERCEPT_TOKEN,
    Categoriser,
    require_examples,
    with_label_ids,
    with_words,
)
from txlens.models.lbfgs import BlockEvaluation
from txlens.models.word_blocks import BlockRows, WordBlocks, keep, map_blocks
from txlens.models.word_vectors import (
    WordVectors,
    deduplicate_bags,
    sum_by_word,
    table_bytes,
)
from txlens.sources.files import HadoopPath
from txlens.sources.scratch import materialise

EPOCHS = 5
WEIGHT_DECAY = 1e-5
TOLERANCE = 1e-3
MAX_ITERATIONS = 300


@dataclass(frozen=True)
class TrainingSet:
    """Labelled examples, preprocessed once and reused across training passes.

    ``bags`` has one row per distinct ``label_id`` and ``words``, with a ``bag_id`` and a row count (``copies``).
    ``features`` lists the intercept and the words that get weights, with their document frequency (``holders``).
    """

    bags: DataFrame
    features: DataFrame
    class_rows: np.ndarray
    labels: Sequence[str]
    splitter: RegexWordTokenizer
    _placing: Lock = field(default_factory=Lock, init=False, repr=False, compare=False)

    @classmethod
    def of(
        cls,
        examples: DataFrame,
        labels: Sequence[str],
        tokenizer: RegexWordTokenizer = text.distinct_letter_runs,
        min_word_rows: int = 1,
    ) -> TrainingSet:
        """Build a training set whose features are the words that occur in at least ``min_word_rows`` examples."""
        tokenized_df = with_words(with_label_ids(examples, labels), tokenizer)
        bags = deduplicate_bags(tokenized_df, "label_id")
        class_counts = dict(bags.groupBy("label_id").sum("copies").collect())
        require_examples(class_counts)
        class_rows = np.array(
            [class_counts.get(label_id, 0) for label_id in range(len(labels))]
        )
        doc_freqs = sum_by_word(
            bags.withColumn("words", array_distinct("words")),
            F.sum("copies").alias("holders"),
        )
        features = materialise(
            doc_freqs.where(
                f"holders >= {min_word_rows:d} OR word = '{INTERCEPT_TOKEN}'"
            )
        )
        return cls(bags, features, class_rows, labels, tokenizer)

    def model(self, weights: DataFrame) -> Categoriser:
        """Build a classifier from a table with a weight ``vector`` for each feature ``word``."""
        vectors = WordVectors(
            weights, len(self.labels), self._model_bytes, lambda: self._common_words
        )
        return Categoriser(self.labels, self.splitter, vectors)

    def blocks(self) -> WordBlocks:
        """Return the bags and features partitioned into blocks, cached and shared even by concurrent fits."""
        with self._placing:
            return self._blocks

    @cached_property
    def _blocks(self) -> WordBlocks:
        return WordBlocks(self.bags, self.features, len(self.labels))

    @cached_property
    def _common_words(self) -> DataFrame:
        return word_vectors.find_common_words(self.bags, len(self.labels))

    @cached_property
    def _model_bytes(self) -> int:
        return self.features.agg(table_bytes(len(self.labels))).first()[0]


@dataclass(frozen=True)
class EpochResult:
    """The updated ``model``, and each word's ``objective`` term from before the update (``figures``)."""

    model: Categoriser
    figures: DataFrame


def initialise_model(data: TrainingSet) -> Categoriser:
    """Create the initial model, with log class priors as intercepts and all word weights set to zero."""
    intercepts = vector_literal(_initial_intercepts(data))
    initial_vector = expr(
        f"if(word = '{INTERCEPT_TOKEN}', {intercepts}, array_repeat(0D, {len(data.labels)}))"
    )
    return data.model(data.features.withColumn("vector", initial_vector))


def run_epoch(
    model: Categoriser, data: TrainingSet, weight_decay: float
) -> EpochResult:
    """Run one full-batch gradient descent step with a per-word step size.

    The loss curvature for a word is bounded by half the total length of the rows containing it. Dividing the
    gradient by half that bound gives the largest step guaranteed not to increase the objective.
    """
    gradients_df = _evaluate(
        model.weights.table, data, weight_decay, expr("sum(share * length) / 4")
    )
    update_expr = (
        "zip_with(vector, gradient, (w, g) -> w - g / (curvature + decay)) AS vector"
    )
    updated_weights = materialise(
        gradients_df.selectExpr("word", update_expr, "objective")
    )
    return EpochResult(data.model(updated_weights), updated_weights)


def fit(
    examples: DataFrame, labels: Sequence[str], weight_decay: float = WEIGHT_DECAY
) -> Categoriser:
    """Fit a categoriser to convergence on the distinct alphabetic tokens of each text."""
    return fit_to_convergence(TrainingSet.of(examples, labels), weight_decay)


def fit_to_convergence(
    data: TrainingSet,
    weight_decay: float = 0.01,
    tolerance: float = TOLERANCE,
    max_iterations: int = MAX_ITERATIONS,
) -> Categoriser:
    """Fit all features until the objective converges within ``tolerance``, or raise ``ConvergenceError``.

    Each iteration is one pass over all rows. A weight's steps are scaled by the inverse square root of its rows'
    absolute errors, which balances common and rare words. Weights are broadcast if small enough and distributed
    otherwise; the algorithm is the same in both cases.
    """
    if weight_decay <= 0:
        raise ValueError(f"weight_decay must be positive, got {weight_decay}")
    initial_weights = initialise_model(data).weights
    minimise = partial(
        lbfgs.minimise, tolerance=tolerance, max_iterations=max_iterations
    )
    if initial_weights.size * lbfgs.MEMORY <= word_vectors.BROADCAST_BYTES:
        return data.model(_fit_broadcast(data, weight_decay, minimise))
    return data.model(_fit_distributed(data, weight_decay, minimise))


def _initial_intercepts(data: TrainingSet) -> np.ndarray:
    class_counts = np.maximum(data.class_rows, 1e-3)
    return np.log(class_counts / class_counts.sum())


def _fit_distributed(
    data: TrainingSet, weight_decay: float, minimise: Callable
) -> DataFrame:
    """Fit block-partitioned weights without reshuffling the training rows on each pass.

    Only the weights are checkpointed. Evaluations are cached, since one pass recomputes them if they are lost.
    Checkpoints created here are deleted once they leave the L-BFGS history.
    """
    blocks = data.blocks()
    intercepts = _initial_intercepts(data)
    checkpoints = {}
    evaluate_block = partial(_evaluate_block, weight_decay, data.class_rows.sum())

    def release_checkpoints(retained: Sequence[RDD] = ()) -> None:
        for evaluation in checkpoints.keys() - retained:
            vectors = checkpoints.pop(evaluation)
            evaluation.unpersist()
            blocks.release(vectors)
            HadoopPath(data.bags.sparkSession, vectors.getCheckpointFile()).remove()

    def evaluate(vectors: RDD, retained: Sequence[RDD]) -> RDD:
        release_checkpoints(retained)
        sums = blocks.spread(_block_error_sums, keep(vectors), blocks.rows).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        evaluation = blocks.gather(evaluate_block, sums, blocks.words, vectors).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        checkpoints[evaluation] = vectors
        evaluation.count()
        sums.unpersist()
        return evaluation

    initial_weights = map_blocks(
        lambda words: np.where(_is_intercept(words), intercepts, 0.0), blocks.words
    )
    try:
        best = minimise(lbfgs.BlockParameters(evaluate, initial_weights)).figures
        return materialise(
            blocks.to_frame(
                _block_weights, "word string, vector array<double>", blocks.words, best
            )
        )
    finally:
        release_checkpoints()


def _is_intercept(words: pa.Table) -> np.ndarray:
    return pc.equal(words["word"], INTERCEPT_TOKEN).to_numpy()[:, None]


def _block_error_sums(weights: np.ndarray, rows: BlockRows) -> np.ndarray:
    """Sum the prediction errors, true-class residuals (1 - p) and loss for each feature in a block.

    Absolute errors can be derived from the first two. The residuals are mostly zeros, so they compress well.
    """
    num_features, num_classes = weights.shape
    sums = np.zeros((num_features, 2 * num_classes + 1), order="F")
    grad, residuals, loss = np.split(sums, [num_classes, 2 * num_classes], axis=1)
    for row_slice in rows.slices():
        label_ids = row_slice.rows["label_id"].to_numpy()
        copies = row_slice.rows["copies"].to_numpy()
        scores = row_slice.add_up(weights)
        target_idx = (np.arange(len(copies)), label_ids)
        scores -= scores.max(axis=1, keepdims=True)
        errors = np.exp(scores)
        sum_exp = errors.sum(axis=1)
        errors *= (copies / sum_exp)[:, None]
        errors[target_idx] -= copies
        row_slice.sum_by_word(errors, grad)
        np.subtract.at(
            residuals,
            (row_slice.codes, label_ids[row_slice.owners]),
            errors[target_idx][row_slice.owners],
        )
        row_slice.sum_by_word(
            (copies * (np.log(sum_exp) - scores[target_idx]))[:, None], loss
        )
    return sums


def _evaluate_block(
    weight_decay: float,
    rows: int,
    sums: np.ndarray,
    words: pa.Table,
    weights: np.ndarray,
) -> BlockEvaluation:
    num_classes = weights.shape[1]
    is_intercept = _is_intercept(words)
    grad, residuals, loss = np.split(
        sums / rows, [num_classes, 2 * num_classes], axis=1
    )
    decay = weight_decay * ~is_intercept
    objective = loss[is_intercept].sum() + np.sum(decay * weights**2) / 2
    return BlockEvaluation(
        weights,
        objective,
        grad + decay * weights,
        1 / np.sqrt(grad + 2 * residuals + weight_decay),
    )


def _block_weights(
    words: pa.Table, figures: BlockEvaluation
) -> Iterator[pa.RecordBatch]:
    yield pa.record_batch(
        {
            "word": words["word"].combine_chunks(),
            "vector": to_list_array(figures.vectors),
        }
    )


def _fit_broadcast(
    data: TrainingSet, weight_decay: float, minimise: Callable
) -> DataFrame:
    """Fit weights small enough to broadcast, using the same passes over row blocks as ``_fit_distributed``."""
    spark = data.bags.sparkSession
    blocks = data.blocks()
    tables = blocks.words.collect()
    words = pa.concat_tables(tables, promote_options="default")
    offsets = np.cumsum([len(table) for table in tables])

    def evaluate(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        broadcast_weights = spark.sparkContext.broadcast(np.split(weights, offsets))
        sums = map_blocks(
            lambda rows: _block_error_sums(rows.pick(broadcast_weights.value), rows),
            blocks.rows,
        )
        totals = np.vstack(
            blocks.gather(
                np.asarray, sums.persist(StorageLevel.MEMORY_AND_DISK)
            ).collect()
        )
        sums.unpersist()
        broadcast_weights.destroy()
        evaluation = _evaluate_block(
            weight_decay, data.class_rows.sum(), totals, words, weights
        )
        return evaluation.objective, evaluation.gradient, evaluation.scale

    best = minimise(
        lbfgs.DenseParameters(
            evaluate, np.where(_is_intercept(words), _initial_intercepts(data), 0.0)
        )
    )
    return spark.createDataFrame(
        pa.table(
            {
                "word": words["word"].combine_chunks(),
                "vector": to_list_array(best.vectors),
            }
        )
    )


def _evaluate(
    weights: DataFrame, data: TrainingSet, weight_decay: float, curvature: Column
) -> DataFrame:
    """Add each word's ``objective`` term, ``gradient``, ``decay`` and ``curvature`` in one pass over all rows."""
    num_classes = len(data.labels)
    num_rows = int(data.class_rows.sum())
    errors = (
        data.model(weights)
        .weights.add_up(data.bags, "logits", key="bag_id")
        .withColumns(
            {"top": array_max("logits"), "top_share": logits.max_probability()}
        )
        .select(
            "words",
            (col("copies") / num_rows).alias("share"),
            size("words").alias("length"),
            build_vector(
                num_classes,
                lambda i: f"exp(logits[{i}] - top) * top_share - int(label_id = {i})",
            ).alias("error"),
            expr("top - logits[label_id] - ln(top_share) AS loss"),
        )
    )
    word_stats = sum_by_word(
        errors,
        vector_sum("error", num_classes, "share").alias("slope"),
        curvature.alias("curvature"),
        expr("sum(share * loss) AS loss"),
    )
    penalty = "decay / 2 * aggregate(vector, 0D, (so_far, w) -> so_far + w * w)"
    return (
        word_stats.join(weights, "word")
        .withColumn(
            "decay", expr(f"if(word = '{INTERCEPT_TOKEN}', 0D, {weight_decay}D)")
        )
        .selectExpr(
            *weights.columns,
            f"if(word = '{INTERCEPT_TOKEN}', loss, {penalty}) AS objective",
            "zip_with(slope, vector, (g, w) -> g + decay * w) AS gradient",
            "decay",
            "curvature",
        )
    )
