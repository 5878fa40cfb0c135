"""Queries that run each corpus operator with its production settings on a directory of corpus tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    col,
    crc32,
    expr,
    length,
    lower,
    lpad,
    sha2,
    size,
)

from txlens.llm.decontamination import find_contamination
from txlens.llm.html_extraction import extract_main_text
from txlens.llm.language_id import train_language_tagger
from txlens.llm.licence_scan import scan_licences
from txlens.llm.mixing import mix_sources
from txlens.llm.quality_rules import evaluate_quality
from txlens.llm.repeated_spans import remove_repeated_spans
from txlens.llm.secret_scan import train_starter_scanner
from txlens.llm.simhash import find_near_duplicate_groups
from txlens.llm.tables import BENCHMARK, DOCUMENTS, LABELS, PAGES
from txlens.llm.token_counts import count_tokens

PIECE_MODEL = "piece_bpe_32k.model"


def token_counts(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Count the tokens in each document, using the model in ``TOKENIZER_DIR`` by default."""
    model_path = (
        model_path
        or f"file://{Path(os.environ['TOKENIZER_DIR'], PIECE_MODEL).resolve()}"
    )
    return count_tokens(DOCUMENTS.load(spark, data_dir), model_path).select(
        "doc_id", "n_tokens", "n_model_tokens"
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are marked ``held_out`` and excluded from training."""
    bucket = crc32(col("doc_id").cast("string").cast("binary")) % 3
    docs = DOCUMENTS.load(spark, data_dir).withColumn("held_out", bucket.eqNullSafe(1))
    predictions = train_language_tagger(docs.where("NOT held_out")).identify(docs)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "segments")


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each document is covered by word 13-grams that also appear in a benchmark item."""
    contamination = find_contamination(
        DOCUMENTS.load(spark, data_dir), BENCHMARK.load(spark, data_dir)
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 100-byte substrings that occur earlier in the corpus and summarise the result for each document."""
    return remove_repeated_spans(DOCUMENTS.load(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint, in hexadecimal, and its near-duplicate group."""
    groups = find_near_duplicate_groups(DOCUMENTS.load(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's candidate secrets, the forest classifier's predictions and a hash of the redacted text."""
    docs = DOCUMENTS.load(spark, data_dir)
    scanned = train_starter_scanner(docs).scan(docs)
    return scanned.select(
        "doc_id",
        size("findings").cast("long").alias("n_candidates"),
        size(F.filter("findings", lambda finding: finding.secret))
        .cast("long")
        .alias("n_secrets"),
        "findings",
        sha2("redacted", 256).alias("redacted_sha256"),
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licence notices found in each document and the highest-scoring match."""
    best_match = expr("get(filter(licences, found -> found.score = best_score), 0)")
    scanned = scan_licences(DOCUMENTS.load(spark, data_dir)).withColumn(
        "best_score", array_max("licences.score")
    )
    return scanned.select(
        "doc_id",
        best_match.licence.alias("licence"),
        col("best_score").alias("score"),
        "licences",
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each HTML page."""
    return extract_main_text(PAGES.load(spark, data_dir)).withColumn(
        "n_chars", length("text").cast("long")
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text signals and whether it passes the base rule and its language's calibrated cutoffs."""
    results = evaluate_quality(
        DOCUMENTS.load(spark, data_dir), LABELS.load(spark, data_dir)
    )
    signal_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return results.select(
        "doc_id", *signal_columns, "base_failed", "kept", "failed_rule"
    )


def temperature_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a corpus-sized training stream with flattened source weights, one row each time a document is sampled."""
    stream = mix_sources(DOCUMENTS.load(spark, data_dir))
    return stream.select(
        "doc_id",
        "source",
        "n_tokens",
        "weight",
        "epoch",
        "block",
        "token_offset",
        "progress",
    )
