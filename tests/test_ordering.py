"""Test that row numbering, shuffles, splits and folds are exact, deterministic and avoid single-task bottlenecks."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, desc, expr

from tests.support import get_physical_plan
from txlens.functions.draws import draw
from txlens.operators import splits
from txlens.operators.ordering import number_rows, shuffle_rows, sort_into_slices


def create_identical_purchases(spark, count):
    return spark.range(count).selectExpr(
        "format_string('t%06d', id) AS tx_id", "'coffee' AS text"
    )


def collect_by_id(df, column):
    return dict(df.select("tx_id", column).collect())


def test_rows_are_numbered_across_partitions(spark, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = create_identical_purchases(spark, 3000).withColumn(
        "size", expr("greatest(pmod(hash(tx_id), 9), 4)")
    )
    order = [desc("size"), asc("tx_id")]
    assert sort_into_slices(df, order).select("slice").distinct().count() == 8
    expected = sorted(df.collect(), key=lambda row: (-row["size"], row.tx_id))
    assert collect_by_id(number_rows(df, order), "row_no") == {
        row.tx_id: n for n, row in enumerate(expected, start=1)
    }
    assert number_rows(df.limit(0), order).count() == 0


def test_partition_counts_do_not_read_text_column(spark):
    assert "ReadSchema: struct<slice:int>" in get_physical_plan(
        number_rows(create_identical_purchases(spark, 10), ["tx_id"])
    )


def test_shuffle_is_deterministic_permutation_uncorrelated_with_ids(spark):
    df = create_identical_purchases(spark, 5000)
    order = collect_by_id(shuffle_rows(df, seed=1), "row_no")
    assert sorted(order.values()) == list(range(1, 5001))
    assert abs(
        np.corrcoef(range(5000), [order[tx_id] for tx_id in sorted(order)])[0, 1]
    ) < 5 / math.sqrt(5000)
    assert (
        collect_by_id(
            shuffle_rows(df.orderBy(desc("tx_id")).repartition(3), seed=1), "row_no"
        )
        == order
    )
    assert collect_by_id(shuffle_rows(df, seed=2), "row_no") != order


@pytest.mark.parametrize("partitions", ["1", "7", "50"])
def test_shuffle_orders_by_random_key_regardless_of_partition_count_or_filter(
    spark, settings, partitions
):
    settings("spark.sql.shuffle.partitions", partitions)
    df = create_identical_purchases(spark, 300)
    expected = {
        row.tx_id: n
        for n, row in enumerate(df.orderBy(draw("shuffle", 5)).collect(), start=1)
    }
    shuffled = shuffle_rows(df, seed=5)
    assert collect_by_id(shuffled, "row_no") == expected
    assert (
        shuffled.where("tx_id = 't000123'").agg(F.max("row_no")).first()[0]
        == expected["t000123"]
    )


@pytest.mark.parametrize(
    "count, share, expected", [(0, 0.1, 0), (1, 0.1, 1), (31, 0.1, 4), (100, 0.07, 7)]
)
def test_split_rounds_test_size_up(spark, count, share, expected):
    sizes = Counter(
        collect_by_id(
            splits.train_test_split(create_identical_purchases(spark, count), share),
            "split",
        ).values()
    )
    assert (sizes["test"], sizes["train"]) == (expected, count - expected)


@pytest.mark.parametrize("sortable_rows", [splits.SORTABLE_ROWS, 2])
def test_split_holds_out_lowest_random_keys_at_any_search_depth(
    spark, monkeypatch, sortable_rows
):
    monkeypatch.setattr(splits, "SORTABLE_ROWS", sortable_rows)
    df = create_identical_purchases(spark, 20_000)
    expected = df.orderBy(draw("split", 3)).limit(2000)
    split = splits.train_test_split(df.repartition(3), seed=3)
    assert collect_by_id(split.where(splits.in_split("test")), "text") == collect_by_id(
        expected, "text"
    )


def test_split_avoids_shuffle_and_depends_on_seed(spark):
    first, second = (
        splits.train_test_split(create_identical_purchases(spark, 500), seed=seed)
        for seed in (1, 2)
    )
    assert "Exchange" not in get_physical_plan(first)
    assert collect_by_id(first, "split") != collect_by_id(second, "split")


@pytest.mark.parametrize("share", [0, 1, -0.1, 10, math.nan])
def test_split_rejects_out_of_range_test_share(spark, share):
    with pytest.raises(ValueError, match="test_share"):
        splits.train_test_split(create_identical_purchases(spark, 3), share)


@pytest.mark.parametrize("count", [3, 1003])
def test_fold_sizes_differ_by_at_most_one(spark, count):
    fold_counts = Counter(
        collect_by_id(
            splits.assign_folds(create_identical_purchases(spark, count)), "fold"
        ).values()
    )
    sizes = [fold_counts[fold] for fold in range(5)]
    assert sum(sizes) == count and max(sizes) - min(sizes) == 1
