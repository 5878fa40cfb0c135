"""Classification head on frozen encoder embeddings, trained with MLlib on the full dataset."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr, lit

from txlens.functions.vectors import to_list_array
from txlens.models.categoriser import classification, require_examples, with_label_ids
from txlens.models.lbfgs import ConvergenceError
from txlens.sources.stored import Metadata, VersionedTable

WEIGHT_DECAY = 0.01
TOLERANCE = 1e-4
MAX_ITERATIONS = 500
# Maximum fraction of the rows that one weighted instance may represent. MLlib standardises features using
# their variance, and weighting inflates that estimate by at most this fraction.
INSTANCE_SHARE = TOLERANCE / 10


@dataclass(frozen=True)
class ClassificationHead:
    """Linear layer with one row of ``weights`` per label: the embedding coefficients, then the intercept."""

    labels: Sequence[str]
    weights: np.ndarray

    @classmethod
    def fit(
        cls, df: DataFrame, labels: Sequence[str], weight_decay: float = WEIGHT_DECAY
    ) -> ClassificationHead:
        """Fit a multinomial logistic regression of ``label_string`` on ``embedding`` to convergence."""
        require_examples(df.select("label_string").take(1))
        # Set the class count explicitly, or MLlib would drop trailing classes that have no training rows.
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(labels)}}
        instances = _aggregate_duplicates(
            with_label_ids(df, labels), int(df.count() * INSTANCE_SHARE)
        ).select(
            array_to_vector("embedding").alias("features"),
            expr("double(label_id)").alias("label", metadata=label_metadata),
            "copies",
        )
        lr = LogisticRegression(
            family="multinomial",
            regParam=weight_decay,
            tol=TOLERANCE,
            maxIter=MAX_ITERATIONS,
        )
        model = lr.setWeightCol("copies").fit(instances)
        if model.summary.totalIterations >= MAX_ITERATIONS:
            raise ConvergenceError(
                f"the classification layer has not settled in {MAX_ITERATIONS} iterations"
            )
        # If all rows belong to one class, its intercept is infinite.
        intercepts = np.nan_to_num(model.interceptVector.toArray(), posinf=1e3)
        return cls(
            labels, np.column_stack([model.coefficientMatrix.toArray(), intercepts])
        )

    def classify(self, df: DataFrame) -> DataFrame:
        """Replace ``embedding`` with a ``classification`` struct of the predicted ``label`` and its ``score``."""
        weights = self.weights

        @arrow_udf("array<double>")
        def apply_head(embeddings: pa.Array) -> pa.Array:
            matrix = embeddings.flatten().to_numpy().reshape(len(embeddings), -1)
            return to_list_array(matrix @ weights[:, :-1].T + weights[:, -1])

        logits_df = df.withColumn("_logits", apply_head("embedding"))
        return logits_df.select(
            *df.drop("embedding").columns, classification("_logits", self.labels)
        )

    def save(
        self, spark: SparkSession, path: str, notes: Metadata | None = None
    ) -> None:
        """Save the head as a new table version with one row per label."""
        table = pa.table(
            {
                "label_id": range(len(self.labels)),
                "label": self.labels,
                "weights": list(self.weights),
            }
        )
        VersionedTable(spark, path).replace(
            spark.createDataFrame(table).coalesce(1), notes=notes
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ClassificationHead:
        """Load the current version of a saved head."""
        rows = sorted(VersionedTable(spark, path).read().collect())
        return cls([row.label for row in rows], np.array([row.weights for row in rows]))


def _aggregate_duplicates(rows: DataFrame, max_copies: int) -> DataFrame:
    """Merge rows with the same ``label_id`` and ``embedding`` within each Arrow batch.

    Each output row has an instance weight, ``copies``. Groups larger than ``max_copies`` are split evenly.
    """
    rows = rows.select("label_id", "embedding")
    unit_weight_df = rows.withColumn("copies", lit(1.0))

    def merge_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            embeddings = batch["embedding"].flatten().to_numpy().reshape(len(batch), -1)
            values = np.column_stack([batch["label_id"].to_numpy(), embeddings])
            keys = pa.Array.from_buffers(
                pa.binary(values[0].nbytes),
                len(batch),
                [None, pa.py_buffer(values.ravel())],
            )
            _, indices, counts = np.unique(
                keys.dictionary_encode().indices, return_index=True, return_counts=True
            )
            splits = np.ceil(counts / max_copies).astype(int)
            yield batch.take(indices.repeat(splits)).append_column(
                "copies", pa.array((counts / splits).repeat(splits))
            )

    schema = f"label_id int, embedding {dict(rows.dtypes)['embedding']}, copies double"
    return (
        rows.mapInArrow(merge_duplicates, schema) if max_copies > 1 else unit_weight_df
    )
