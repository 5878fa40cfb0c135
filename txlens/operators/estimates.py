"""Approximate reports with low memory use and shuffle size regardless of cardinality."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    kll_sketch_agg_bigint,
    lit,
    when,
    xxhash64,
    zeroifnull,
)

from txlens.functions.draws import DEFAULT_SEED, is_sampled
from txlens.functions.labels import REPORT_CATEGORIES
from txlens.functions.money import TOTAL_TYPE
from txlens.functions.months import format_month
from txlens.operators.spend import Categories, monthly_totals, select_report_rows

# 2^14 HyperLogLog registers give a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# A KLL sketch of this size has a normalised rank error below 0.2%.
QUANTILE_SKETCH_SIZE = 2048
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def approx_distinct_counts(
    transactions: DataFrame, categories: Categories = REPORT_CATEGORIES
) -> DataFrame:
    """Estimate distinct accounts and descriptions per month and category, with an 'all' rollup per category.

    The table is scanned once: the 'all' rows are unions of the monthly sketches.
    """

    def build_sketch(name: str) -> Column:
        # Hash first, because the sketch would skip empty strings.
        return hll_sketch_agg(
            when(isnotnull(name), xxhash64(name)), DISTINCT_SKETCH_BITS
        )

    def estimate_count(name: str) -> Column:
        return hll_sketch_estimate(hll_union_agg(name)).alias(name)

    return (
        select_report_rows(transactions, categories)
        .groupBy("month", "category")
        .agg(
            count("*").alias("transactions"),
            build_sketch("account_id").alias("accounts"),
            build_sketch("description").alias("descriptions"),
        )
        .withColumn("timebucket", explode(array(format_month(), lit("all"))))
        .groupBy("timebucket", "category")
        .agg(
            F.sum("transactions").alias("transactions"),
            estimate_count("accounts"),
            estimate_count("descriptions"),
        )
    )


def approx_amount_quantiles(
    transactions: DataFrame,
    categories: Categories = REPORT_CATEGORIES,
    quantiles: Mapping[str, float] = QUANTILES,
) -> DataFrame:
    """Estimate quantiles of the signed amounts per month and category, with one column per quantile.

    The sketch stores integer cents, so every estimate is an amount that occurs in the group.
    """
    cents = expr("bigint(amount * 100)")
    sketches = (
        select_report_rows(transactions.where("amount IS NOT NULL"), categories)
        .groupBy("month", "category")
        .agg(
            count("*").alias("amounts"),
            kll_sketch_agg_bigint(cents, QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    estimates = [
        expr(f"kll_sketch_get_quantile_bigint(sketch, {rank:e}) * 0.01")
        .cast("decimal(18,2)")
        .alias(name)
        for name, rank in quantiles.items()
    ]
    return sketches.select(format_month(), "category", "amounts", *estimates)


def sampled_monthly_spend(
    transactions: DataFrame,
    categories: Categories = REPORT_CATEGORIES,
    one_in: int = 10,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate monthly spend by scaling up a deterministic sample of one in every ``one_in`` rows."""
    if one_in < 1:
        raise ValueError(f"one_in must be at least 1, got {one_in}")
    sample_totals = monthly_totals(
        transactions.where(is_sampled("sample", seed, one_in)), categories
    )
    return sample_totals.select(
        format_month(),
        "category",
        col("transactions").alias("sampled_rows"),
        (col("transactions") * one_in).alias("transactions"),
        (zeroifnull("amount") * one_in).cast(TOTAL_TYPE).alias("amount"),
    )
