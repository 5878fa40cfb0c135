"""Linear text classifier produced by training, with support for saving, loading and scoring."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_position, col, concat, get, lit, struct

from txlens.functions import logits
from txlens.functions.text import RegexWordTokenizer
from txlens.models.word_vectors import WordVectors
from txlens.sources.stored import Metadata, VersionedTable

# Added to every row exactly once, so its weights are the intercepts and its counts are row counts.
INTERCEPT_TOKEN = ""


@dataclass(frozen=True)
class Categoriser:
    """Linear classifier whose logits are the sum of a row's word ``weights``, in ``labels`` order.

    ``origin`` holds the ``path`` and ``version`` that a saved model was loaded from.
    """

    labels: Sequence[str]
    splitter: RegexWordTokenizer
    weights: WordVectors
    origin: Metadata | None = None

    def with_logits(self, examples: DataFrame, name: str = "logits") -> DataFrame:
        """Add a column of logits for ``text``, with one unnormalised score per label."""
        return self.weights.add_up(with_words(examples, self.splitter), name).drop(
            "words"
        )

    def classify(self, examples: DataFrame, tie_tolerance: float = 0.0) -> DataFrame:
        """Add a ``classification`` struct with the predicted ``label`` for ``text`` and its probability (``score``)."""
        logits_df = self.with_logits(examples, "_logits")
        return logits_df.select(
            *examples.columns, classification("_logits", self.labels, tie_tolerance)
        )

    def save(self, path: str, notes: Metadata | None = None) -> Categoriser:
        """Save the weights, label index and tokenizer config as one version and return the reloaded model."""
        spark = self.weights.table.sparkSession
        metadata = {
            **(notes or {}),
            "label_index": {
                label: label_id for label_id, label in enumerate(self.labels)
            },
            "splitter": asdict(self.splitter),
            "weight_bytes": self.weights.size,
        }
        VersionedTable(spark, path).replace(self.weights.table, notes=metadata)
        return self.load(spark, path)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, version: int | None = None
    ) -> Categoriser:
        """Load the given version of a saved model, defaulting to the current one."""
        table = VersionedTable(spark, path)
        snapshot = table.version(version)
        if snapshot is None:
            raise FileNotFoundError(f"no saved model at {path}")
        labels = sorted(
            snapshot.notes["label_index"], key=snapshot.notes["label_index"].get
        )
        weights = WordVectors(
            table.read(snapshot.number), len(labels), snapshot.notes["weight_bytes"]
        )
        origin = {"path": table.location.uri, "version": snapshot.number}
        return cls(
            labels, RegexWordTokenizer(**snapshot.notes["splitter"]), weights, origin
        )


def classification(
    logits_col: str, labels: Sequence[str], tie_tolerance: float = 0.0
) -> Column:
    """Build the ``classification`` struct (top ``label`` and its ``score``) from an array of logits."""
    label = label_for_id(logits.argmax(logits_col, tie_tolerance), labels)
    return struct(
        label.alias("label"), logits.max_probability(logits_col).alias("score")
    ).alias("classification")


def unpack_classification(
    classified_df: DataFrame, label_col: str = "suggested_label"
) -> DataFrame:
    """Flatten the ``classification`` struct into the columns ``label_col`` and ``score``."""
    fields = {
        label_col: col("classification.label"),
        "score": col("classification.score"),
    }
    return classified_df.withColumns(fields).drop("classification")


def with_words(examples: DataFrame, tokenizer: RegexWordTokenizer) -> DataFrame:
    """Add ``words``: the intercept token followed by the tokens of ``text``."""
    return examples.withColumn(
        "words", concat(array(lit(INTERCEPT_TOKEN)), tokenizer())
    )


def with_label_ids(examples: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Add ``label_id``: the index of ``label_string`` in ``labels``, or -1 for an unknown label."""
    position = array_position(_label_array(labels), col("label_string"))
    return examples.withColumn("label_id", (position - 1).cast("int"))


def label_for_id(label_id: Column | str, labels: Sequence[str]) -> Column:
    """Look up a label by its id."""
    return get(_label_array(labels), label_id)


def require_examples(values: Collection) -> None:
    """Raise ``ValueError`` if ``values``, collected from the training rows (e.g. their classes), is empty."""
    if not values:
        raise ValueError("there are no labelled rows to learn from")


def _label_array(labels: Sequence[str]) -> Column:
    return lit(list(labels)).cast("array<string>")
