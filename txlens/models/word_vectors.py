"""Per-row and per-word vector aggregations shared by all models.

A model is a table with one vector per word. ``WordVectors.add_up`` sums word vectors for each row, and
``sum_by_word`` sums row vectors for each word. The vocabulary is unbounded and grows with the data, so
the table stays distributed unless its measured size is within the broadcast limit.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    count,
    explode_outer,
    expr,
    monotonically_increasing_id,
)

from txlens.functions.vectors import to_list_array, build_vector, vector_sum
from txlens.operators.partitioning import find_frequent_keys
from txlens.sources.scratch import materialise

log = logging.getLogger(__name__)

BROADCAST_BYTES = 64 * 2**20
# Conservative estimate of a word's string size, used to convert the broadcast limit into a word count.
WORD_BYTES = 64
COMMON_WORD_SAMPLE = 0.01


class WordVectors:
    """A ``(word, vector)`` table whose vectors have ``width`` doubles.

    The table is read more than once, so it should be stored or materialised. Pass ``size`` if
    ``table_bytes(width)`` has already been computed, and ``common`` to reuse the result of
    ``find_common_words`` for rows that are scored repeatedly.
    """

    def __init__(
        self,
        table: DataFrame,
        width: int,
        size: int | None = None,
        common: Callable[[], DataFrame] | None = None,
    ):
        self.table = table.select("word", "vector")
        self.width = width
        self._size = size
        self._common = common

    @property
    def size(self) -> int:
        """The estimated size of the table in bytes."""
        if self._size is None:
            self._size = self.table.agg(table_bytes(self.width)).first()[0]
        return self._size

    def add_up(self, rows: DataFrame, name: str, key: str = "tx_id") -> DataFrame:
        """Sum the vectors of each row's ``words`` into the column ``name``, ignoring out-of-vocabulary words.

        A small table is broadcast to avoid a shuffle. A large table is joined on word, and the sums are
        joined back on ``key``, which must be unique per row.
        """
        if self.size <= BROADCAST_BYTES:
            return rows.withColumn(name, _sums_from_broadcast(self._whole_table))
        log.info(
            "joining a word table of %d bytes, which is too large to broadcast",
            self.size,
        )
        return self._add_up_by_join(rows, name, key)

    @cached_property
    def _whole_table(self) -> Broadcast:
        return self._broadcast(self.table)

    def _broadcast(self, table: DataFrame) -> Broadcast:
        arrow_table = table.toArrow().combine_chunks()
        vectors = (
            arrow_table["vector"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, self.width)
        )
        # Append a zero vector for out-of-vocabulary words, which map to index -1.
        padded = np.vstack([vectors, np.zeros(self.width)])
        return table.sparkSession.sparkContext.broadcast((arrow_table["word"], padded))

    def _add_up_by_join(self, rows: DataFrame, name: str, key: str) -> DataFrame:
        """Sum word vectors with a skew-aware join that broadcasts common words and shuffles only rare ones.

        Sampling only selects each word's join strategy, so the sums are complete regardless of the sample.
        """
        common_words = (
            self._common() if self._common else find_common_words(rows, self.width)
        )
        common_vectors = self._broadcast(
            self.table.join(common_words, "word", "left_semi")
        )
        rare_sums = (
            rows.select(key, explode_words())
            .join(common_words, "word", "left_anti")
            .join(self.table, "word")
            .groupBy(key)
            .agg(vector_sum("vector", self.width).alias("_rare"))
        )
        partial_sums = rows.join(rare_sums, key, "left").withColumn(
            "_common", _sums_from_broadcast(common_vectors)
        )
        total = build_vector(
            self.width, lambda i: f"_common[{i}] + coalesce(_rare[{i}], 0D)"
        )
        return partial_sums.select(*rows.columns, total.alias(name))


def find_common_words(rows: DataFrame, width: int) -> DataFrame:
    """Return the most frequent words in a sample, capped so that their vectors fit the broadcast limit."""
    sample = (
        rows.sample(COMMON_WORD_SAMPLE, seed=0)
        .select(explode_words())
        .where("word IS NOT NULL")
    )
    max_words = BROADCAST_BYTES // (8 * width + WORD_BYTES)
    return F.broadcast(
        materialise(find_frequent_keys(sample, "word", max_words).select("word"))
    )


def deduplicate_bags(rows: DataFrame, *keys: str) -> DataFrame:
    """Materialise one row per distinct ``words`` and ``keys``, with a ``bag_id`` and a ``copies`` count.

    Descriptions often repeat, so iterative models run on the deduplicated bags of words.
    """
    bags = rows.groupBy(*keys, "words").agg(count("*").alias("copies"))
    return materialise(bags.withColumn("bag_id", monotonically_increasing_id()))


def explode_words() -> Column:
    """Explode ``words`` into ``word``, emitting null for a row with no words.

    A plain explode makes Spark infer a filter on the array, which would tokenise every text three times.
    """
    return explode_outer("words").alias("word")


def sum_by_word(
    rows: DataFrame, *aggregates: Column, keys: Sequence[str] = ()
) -> DataFrame:
    """Explode ``words`` and aggregate by word and ``keys``. Hot words are combined map-side."""
    return (
        rows.select("*", explode_words())
        .where("word IS NOT NULL")
        .groupBy("word", *keys)
        .agg(*aggregates)
    )


def table_bytes(width: int) -> Column:
    """Return an aggregate expression that estimates the size of a word vector table in bytes."""
    return expr(f"coalesce(sum(octet_length(word) + {8 * width}), 0)")


def _sums_from_broadcast(broadcast: Broadcast) -> Column:
    @arrow_udf("array<double>")
    def sum_word_vectors(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words, vectors = broadcast.value
        vocabulary = pd.Index(words.to_numpy())
        for batch in batches:
            encoded = batch.flatten().dictionary_encode()
            word_indices = vocabulary.get_indexer(
                encoded.dictionary.to_numpy(zero_copy_only=False)
            )
            codes = encoded.indices.to_numpy()
            row_indices = batch.value_parent_indices().to_numpy()
            sums = np.empty((len(batch), vectors.shape[1]))
            for dim, values in enumerate(vectors[word_indices].T.copy()):
                sums[:, dim] = np.bincount(row_indices, values[codes], len(batch))
            yield to_list_array(sums)

    return sum_word_vectors("words")
