"""Build a training stream from raw documents: filter, deduplicate, decontaminate, redact and mix.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables, and processes
the full output of the previous stage. All stages except the last preserve the input schema, including extra
columns. Empty input produces empty output, and long texts are never truncated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit

from txlens.llm.columns import unique_column_name
from txlens.llm.decontamination import drop_contaminated
from txlens.llm.mixing import mix_sources
from txlens.llm.quality_rules import drop_low_quality
from txlens.llm.secret_scan import train_starter_scanner
from txlens.llm.simhash import drop_near_duplicates
from txlens.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from txlens.sources.scratch import new_work_folder


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rule or the calibrated thresholds, including null and empty texts.

    A metric equal to its threshold passes. Duplicate rows get the same result, and nulls in other columns
    have no effect.
    """
    return drop_low_quality(docs, LABELS.load(spark, sf_dir))


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each group of exact or near duplicates.

    Null ids sort last, and ties are broken by a row hash. Null and empty texts form one group.
    """
    return drop_near_duplicates(docs)


def benchmark_decontamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap benchmark passages. Other rows are unchanged.

    Each row is evaluated independently on its text; null and empty texts are kept.
    """
    return drop_contaminated(docs, BENCHMARK.load(spark, sf_dir))


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and adjust ``n_chars`` by the change in text length. No rows are dropped.

    Each row is scanned independently, and nulls are preserved.
    """
    original_length_col = unique_column_name(docs, "length_before")
    redacted_df = train_starter_scanner(docs).redact(
        docs.withColumn(original_length_col, length("text"))
    )
    length_delta = coalesce(length("text") - col(original_length_col), lit(0))
    return redacted_df.withColumn("n_chars", col("n_chars") + length_delta).drop(
        original_length_col
    )


def temperature_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents using temperature-scaled source weights.

    Returns one row per document occurrence, with its position in the stream. A null source is treated as its
    own source, duplicate rows are counted separately, and rows without words are dropped.
    """
    return mix_sources(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("simhash_near_dedup", simhash_near_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("secret_scan", secret_scan),
    ("temperature_mixing", temperature_mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared work directory."""
    work_dir = new_work_folder(spark, "corpus")
    docs = DOCUMENTS.load(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{name}")
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs
