"""Inference with a user-supplied transformer exported to ONNX. Requires the ``onnxruntime`` package."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from txlens.functions.vectors import to_list_array
from txlens.functions.wordpiece import (
    END,
    MAX_LENGTH,
    PAD,
    START,
    WordPiece,
    make_input_id_encoder,
)
from txlens.sources.files import HadoopPath

MAX_MODEL_BYTES = 2**30
BATCH_SIZE = 64
# Attention memory is quadratic in sequence length. Cap each batch at the token pairs of one maximum-length text.
BATCH_TOKEN_PAIRS = MAX_LENGTH**2

# The path to a model file, or its contents.
ModelFile = str | bytes


class OnnxTransformer:
    """An ONNX model that takes ``input_ids`` and ``attention_mask``, with the vocabulary it was trained on.

    A token's input id is its rank by ``token_id``. Only the first output is used: a classifier's logits, or an
    encoder's hidden states, which are mean-pooled. Every task loads a copy of the model, so its size is limited.
    """

    def __init__(
        self,
        spark: SparkSession,
        model: ModelFile,
        vocabulary: DataFrame,
        batch_size: int = BATCH_SIZE,
    ):
        model_path = HadoopPath(spark, model) if isinstance(model, str) else None
        if (model_path.size() if model_path else len(model)) > MAX_MODEL_BYTES:
            raise ValueError(
                f"the model is larger than the {MAX_MODEL_BYTES} bytes that a task can load"
            )
        model_bytes = model_path.read() if model_path else bytes(model)
        token_ids = WordPiece.from_table(vocabulary).token_ids
        self.digest = hashlib.sha256(model_bytes).hexdigest()
        self._shared = spark.sparkContext.broadcast(model_bytes)
        self._wordpiece = WordPiece(
            spark,
            {token: i for i, token in enumerate(sorted(token_ids, key=token_ids.get))},
        )
        self._token_ids = spark.sparkContext.broadcast(self._wordpiece.token_ids)
        self._batch_size = batch_size

    def require_logits(self, num_classes: int) -> None:
        """Validate that the model outputs one logit per class by running it on an empty text."""
        ids = np.array(
            [[self._wordpiece.token_ids[START], self._wordpiece.token_ids[END]]]
        )
        shape = _run(_open_session(self._shared.value), ids, np.ones_like(ids)).shape[
            1:
        ]
        if shape != (num_classes,):
            raise ValueError(
                f"expected a classifier with {num_classes} logits per text, but the output has shape {shape}"
            )

    def run(self, examples: DataFrame, name: str) -> DataFrame:
        """Add the model's output for each ``text`` as an array column.

        Does not shuffle. Inference dominates the cost, so texts are deduplicated within each Arrow batch.
        """
        broadcast_model = self._shared
        token_ids = self._token_ids
        batch_size = self._batch_size

        @arrow_udf("array<float>")
        def run_transformer(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            session = _open_session(broadcast_model.value)
            tokenize = make_input_id_encoder(token_ids.value)
            for texts in batches:
                encoded = texts.fill_null("").dictionary_encode()
                outputs = run_length_bucketed(
                    session,
                    tokenize(encoded.dictionary),
                    token_ids.value[PAD],
                    batch_size,
                )
                yield to_list_array(outputs[encoded.indices.to_numpy()])

        # Mark the UDF nondeterministic so the optimiser doesn't run it twice or drop a sort that groups duplicates.
        return examples.withColumn(name, run_transformer.asNondeterministic()("text"))


def _open_session(model_bytes: bytes) -> Any:
    import onnxruntime

    options = onnxruntime.SessionOptions()
    # Use a single thread, since Spark already runs one task per core.
    options.intra_op_num_threads = options.inter_op_num_threads = 1
    return onnxruntime.InferenceSession(
        model_bytes, options, providers=["CPUExecutionProvider"]
    )


def run_length_bucketed(
    session: Any, input_ids: pa.ListArray, pad_id: int, batch_size: int
) -> np.ndarray:
    """Run inference on batches of similar-length sequences to reduce padding, returning outputs in input order.

    Longer sequences use smaller batches, which keeps memory usage bounded for any input.
    """
    lengths = input_ids.value_lengths().to_numpy()
    order = pending = np.argsort(lengths, kind="stable")
    outputs = []
    while len(pending):
        seq_lengths = lengths[pending[:batch_size]]
        num_rows = max(
            np.count_nonzero(
                np.arange(1, len(seq_lengths) + 1) * seq_lengths**2 <= BATCH_TOKEN_PAIRS
            ),
            1,
        )
        batch_indices = pending[:num_rows]
        pending = pending[num_rows:]
        mask = np.arange(lengths[batch_indices].max()) < lengths[batch_indices, None]
        ids = np.full(mask.shape, pad_id, np.int64)
        ids[mask] = input_ids.take(batch_indices).flatten().to_numpy()
        output = _run(session, ids, mask.astype(np.int64))
        outputs.append(
            output.mean(axis=1, where=mask[:, :, None]) if output.ndim == 3 else output
        )
    return np.vstack(outputs).astype(np.float32)[np.argsort(order)]


def _run(session: Any, ids: np.ndarray, mask: np.ndarray) -> np.ndarray:
    feed = {
        "input_ids": ids,
        "attention_mask": mask,
        "token_type_ids": np.zeros_like(ids),
    }
    return session.run(
        None,
        {
            model_input.name: feed[model_input.name]
            for model_input in session.get_inputs()
        },
    )[0]
