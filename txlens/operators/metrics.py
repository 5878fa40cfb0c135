"""Classification metrics as aggregations.

A metric is a function ``(predictions, keys) -> DataFrame`` that returns the key columns and one
``metric_value`` per group. Predictions have ``label_id`` and ``predicted_id``, and ``logits`` where the
model gives them. Those that need classes reduce the rows to confusion counts first.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit

from txlens.functions import logits

Metric = Callable[[DataFrame, Sequence[str]], DataFrame]


def with_prediction_columns(outputs: DataFrame) -> DataFrame:
    """Add what follows from a row's ``logits`` and true ``label_id``.

    That is the ``predicted_id`` with its ``score``, the cross-entropy ``loss``, and the ``gap`` by which the
    true class's logit lies below the prediction's.
    """
    return outputs.withColumns(
        {
            "predicted_id": logits.argmax(),
            "score": logits.max_probability(),
            "loss": logits.cross_entropy("label_id"),
            "gap": logits.gap_to_max_logit("label_id"),
        }
    )


def confusion_counts(predictions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The number of ``examples`` per group, true class and predicted class."""
    return predictions.groupBy(*keys, "label_id", "predicted_id").agg(
        count("*").alias("examples")
    )


def class_counts(confusion: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per group and class: the rows where it is the truth, the prediction and both, and its ``f1``.

    A null prediction is a miss for the true class, not a class of its own.
    """
    return (
        confusion.withColumn(
            "class", expr("explode(array_distinct(array(label_id, predicted_id)))")
        )
        .where("class IS NOT NULL")
        .groupBy(*keys, "class")
        .agg(
            expr("sum(if(class = label_id, examples, 0)) AS true_rows"),
            expr("sum(if(class = predicted_id, examples, 0)) AS predicted_rows"),
            expr("sum(if(label_id = predicted_id, examples, 0)) AS correct_rows"),
        )
        .withColumnRenamed("class", "label_id")
        .withColumn("f1", expr("2 * correct_rows / (true_rows + predicted_rows)"))
    )


def f1_from_confusion(confusion: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per group, its ``examples`` and ``f1``: the classes' F1, weighted by their true rows."""
    examples = expr("sum(true_rows) AS examples")
    f1 = expr("sum(true_rows * f1) / sum(true_rows) AS f1")
    return class_counts(confusion, keys).groupBy(*keys).agg(examples, f1)


def f1_scores(predictions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``f1_from_confusion``, straight from predictions."""
    return f1_from_confusion(confusion_counts(predictions, keys), keys)


def label_f1_scores(rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``f1_scores`` for rows that name their classes, as ``label_string`` and ``predicted_label``."""
    return f1_scores(
        rows.selectExpr(
            *keys, "label_string AS label_id", "predicted_label AS predicted_id"
        ),
        keys,
    )


def weighted_f1(predictions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The default metric. A class never predicted scores 0; a class only predicted has no weight."""
    return f1_scores(predictions, keys).selectExpr(*keys, "f1 AS metric_value")


def macro_f1(predictions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The plain mean of F1 over the classes that are true or predicted at least once."""
    classes = class_counts(confusion_counts(predictions, keys), keys)
    return classes.groupBy(*keys).agg(expr("avg(f1) AS metric_value"))


def accuracy(predictions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The share of correct predictions."""
    return predictions.groupBy(*keys).agg(
        expr("avg(int(label_id = predicted_id)) AS metric_value")
    )


def mean_loss(predictions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The mean of the rows' cross-entropy ``loss``."""
    return predictions.groupBy(*keys).agg(expr("avg(loss) AS metric_value"))


DEFAULT_METRICS: Mapping[str, Metric] = {"f1": weighted_f1}


def measure(
    predictions: DataFrame,
    keys: Sequence[str] = (),
    metrics: Mapping[str, Metric] = DEFAULT_METRICS,
) -> DataFrame:
    """One row per group and named ``metric``, with its ``metric_value``."""
    results = [
        metric(predictions, keys).select(
            *keys,
            lit(name).alias("metric"),
            expr("double(metric_value) AS metric_value"),
        )
        for name, metric in metrics.items()
    ]
    return reduce(DataFrame.unionByName, results)
