"""Topic clustering of descriptions using spherical k-means on TF-IDF features.

Centroids are stored as a word vector table with one dimension per cluster, so no fixed vocabulary is needed.
They are initialised from the words with the highest weighted frequency, so no random seed is needed either.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    count,
    desc,
    expr,
    log,
    lower,
    posexplode,
    row_number,
    size,
    sort_array,
    when,
)

from txlens.functions import text
from txlens.functions.logits import argmax
from txlens.functions.vectors import (
    quantize_vector,
    one_hot_sum,
    vector_literal,
    build_vector,
)
from txlens.models.word_vectors import (
    WordVectors,
    deduplicate_bags,
    sum_by_word,
    table_bytes,
)
from txlens.sources.scratch import materialise

# No stop words are removed. IDF down-weights bank boilerplate such as "card" or "pos", and words containing
# digits (store, card and receipt numbers) get a separate penalty.
IDF_POWER = 1.5
DIGIT_WORD_WEIGHT = 0.1


@dataclass(frozen=True)
class TopicModel:
    """A fitted topic clustering model.

    The last cluster is initialised from texts with no seed word and is the fallback for texts that match no
    centroid. ``centres`` has one row per ``word``, with its weight in each L2-normalised centroid in ``centre``.
    """

    centres: DataFrame
    similarity: WordVectors

    def assign(self, examples: DataFrame) -> DataFrame:
        """Add the nearest cluster as ``cluster_no``, or null if the text has no words."""
        has_words = lower("text").rlike(text.words.pattern)
        cluster_no = when(has_words, _nearest_centre())
        scored = self.similarity.add_up(_with_topic_words(examples), "similarity")
        return scored.select(*examples.columns, cluster_no.alias("cluster_no"))

    def describe(self, assignments: DataFrame, num_words: int = 8) -> DataFrame:
        """Return each cluster's ``transactions`` count and top words (``telling_words``) by descending weight."""
        rank_window = Window.partitionBy("cluster_no").orderBy(desc("weight"), "word")
        top_words = (
            self.centres.select(
                "word", posexplode("centre").alias("cluster_no", "weight")
            )
            .where("weight > 0")
            .withColumn("rank", row_number().over(rank_window))
            .where(col("rank") <= num_words)
            .groupBy("cluster_no")
            .agg(
                expr(
                    "sort_array(collect_list(struct(rank, word))).word AS telling_words"
                )
            )
        )
        cluster_sizes = assignments.groupBy("cluster_no").agg(
            count("*").alias("transactions")
        )
        return cluster_sizes.where("cluster_no IS NOT NULL").join(
            top_words, "cluster_no", "left"
        )


def fit(examples: DataFrame, clusters: int = 50, iterations: int = 3) -> TopicModel:
    """Fit at most ``clusters`` topics to the example texts. Duplicate texts are processed once, weighted by count."""
    if clusters < 2:
        raise ValueError(f"clusters must be at least 2, got {clusters}")
    bags = deduplicate_bags(_with_topic_words(examples))
    num_bags = bags.count()
    vocabulary = materialise(
        sum_by_word(bags, count("*").alias("texts"), F.sum("copies").alias("uses"))
        .withColumn("rarity", log((num_bags + 1) / col("texts")))
        .withColumn(
            "worth", when(col("word").rlike(r"\p{N}"), DIGIT_WORD_WEIGHT).otherwise(1.0)
        )
        .selectExpr(
            "word",
            "uses * rarity * worth AS uses",
            f"pow(rarity, {IDF_POWER}) * worth AS idf",
        )
    )
    seed_words = (
        vocabulary.orderBy(desc("uses"), "word")
        .limit(clusters - 1)
        .withColumn(
            "cluster_no", expr("row_number() OVER (ORDER BY uses DESC, word) - 1")
        )
        .withColumn(
            "mass", build_vector(clusters, lambda i: f"double(cluster_no = {i})")
        )
    )
    model = _normalise_centres(seed_words, clusters)
    for _ in range(iterations):
        assignments = (
            model.similarity.add_up(bags, "similarity", key="bag_id")
            .withColumn("cluster_no", _nearest_centre())
            .selectExpr(
                "words", "cluster_no", "try_divide(copies, sqrt(size(words))) AS weight"
            )
        )
        word_weights = (
            sum_by_word(
                assignments, F.sum("weight").alias("weight"), keys=["cluster_no"]
            )
            .join(vocabulary, "word")
            .groupBy("word", "idf")
            .agg(one_hot_sum("cluster_no", clusters, "weight * idf").alias("mass"))
        )
        model = _normalise_centres(materialise(word_weights), clusters)
    return model


def _normalise_centres(word_weights: DataFrame, width: int) -> TopicModel:
    """Build a model by L2-normalising each cluster's word weights into a centroid."""
    sum_of_squares = build_vector(width, lambda i: f"sum(mass[{i}] * mass[{i}])")
    squared_norms, size_bytes = word_weights.agg(
        sum_of_squares, table_bytes(width)
    ).first()
    norms = vector_literal(
        [squared_norm**0.5 if squared_norm else 1 for squared_norm in squared_norms]
    )
    centres = word_weights.selectExpr(
        "word", "idf", f"zip_with(mass, {norms}, (x, length) -> x / length) AS centre"
    )
    idf_weighted = centres.withColumn(
        "vector", quantize_vector("transform(centre, x -> x * idf)")
    )
    return TopicModel(centres, WordVectors(idf_weighted, width, size_bytes))


def _nearest_centre() -> Column:
    return when(array_max("similarity") > 0, argmax("similarity")).otherwise(
        size("similarity") - 1
    )


def _with_topic_words(examples: DataFrame) -> DataFrame:
    """Add ``words``: the distinct words, sorted so that equal sets are equal arrays."""
    return examples.withColumn("words", sort_array(text.distinct_words()))
