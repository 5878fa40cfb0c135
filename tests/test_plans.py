"""Test scans, shuffles and single-partition exchanges in physical plans."""

import re

import pytest

from tests.support import assert_matches_sql, get_physical_plan
from txlens.operators import decisions, examples, partitioning
from txlens.queries import datasets, evaluation, review, spend
from txlens.sources.tables import DECISIONS, TRANSACTIONS


@pytest.fixture(autouse=True)
def as_if_large(settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.mark.parametrize(
    "query",
    [
        spend.monthly_spend,
        datasets.label_index,
        datasets.shuffle_rows,
        datasets.pad_batches,
        review.backlog_by_description,
        review.review_backlog_by_day,
        review.approx_frequent_unlabelled_words,
        evaluation.auto_accept_thresholds,
    ],
)
def test_only_aggregates_feed_single_partition_exchanges(spark, awkward_dir, query):
    without_projections = re.sub(
        r"\n\W*Project .*", "", get_physical_plan(query(spark, awkward_dir))
    )
    exchange_inputs = re.findall(
        r"Exchange SinglePartition.*\n\W*(\w+)", without_projections
    )
    assert exchange_inputs and all(
        operator.endswith("Aggregate") for operator in exchange_inputs
    )


@pytest.mark.parametrize(
    "query", [spend.top_descriptions, review.uncertain_review_queue]
)
def test_top_n_applies_partial_limit_before_shuffle(spark, awkward_dir, query):
    assert re.search(
        r"WindowGroupLimit.*Partial", get_physical_plan(query(spark, awkward_dir))
    )


@pytest.mark.parametrize(
    "query",
    [
        datasets.tokenize_descriptions,
        datasets.pad_batches,
        datasets.vocabulary_coverage,
    ],
)
def test_text_is_tokenized_once(spark, awkward_dir, query):
    assert get_physical_plan(query(spark, awkward_dir)).count("cut_into_pieces(") == 1


@pytest.mark.parametrize(
    "extract", [examples.labelled_examples, examples.unlabelled_examples]
)
def test_extract_pushes_down_filter_and_prunes_columns(spark, awkward_dir, extract):
    plan = get_physical_plan(extract(TRANSACTIONS.load(spark, awkward_dir)))
    assert "EqualTo(rule_based_label,Other)" in plan
    assert (
        "ReadSchema: struct<tx_id:string,description:string,rule_based_label:string>"
        in plan
    )


def test_lookup_is_broadcast_only_within_row_limit(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "BROADCAST_ROWS", 5)
    at_limit, over_limit = (
        spark.range(9).join(partitioning.broadcast_if_small(spark.range(n)), "id")
        for n in (5, 6)
    )
    assert "BroadcastHashJoin" in get_physical_plan(
        at_limit
    ) and "Broadcast" not in get_physical_plan(over_limit)
    assert (at_limit.count(), over_limit.count()) == (5, 6)


def test_tables_bucketed_by_id_merge_without_shuffle(spark, awkward_dir, tmp_path):
    def create_bucketed_table(table):
        name = f"bucketed_{table.name}"
        table.load(spark, awkward_dir).write.bucketBy(4, "tx_id").saveAsTable(
            name, path=str(tmp_path / name)
        )
        return table.read(spark, name)

    transactions = create_bucketed_table(TRANSACTIONS)
    review_decisions = create_bucketed_table(DECISIONS)
    merged = decisions.merge_labels(
        transactions, decisions.get_effective_decisions(transactions, review_decisions)
    )
    assert "Exchange" not in get_physical_plan(merged)
    assert_matches_sql(merged, awkward_dir, review.PUBLISH_LABELS_SQL)


def test_metrics_share_single_scan_of_logits(spark, awkward_dir):
    assert "FileScan" not in get_physical_plan(
        evaluation.custom_metrics(spark, awkward_dir)
    )


def test_sorted_rows_are_padded_without_another_shuffle(spark, awkward_dir):
    plan = re.sub(
        r"\n\W*Project .*",
        "",
        get_physical_plan(datasets.pad_batches(spark, awkward_dir)),
    )
    assert all(
        operator.endswith("Aggregate")
        for operator in re.findall(r"\bExchange .*\n\W*(\w+)", plan)
    )


def test_salted_join_distributes_hot_key_without_dropping_or_duplicating_rows(
    spark, settings
):
    settings("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(600_000).selectExpr(
        "id", "if(id % 2 = 0, 0, id % 1000) AS key"
    )
    lookup_df = spark.range(500).selectExpr("id AS key", "1 AS fact")
    joined = partitioning.SkewJoinSalter(skewed_df, "key").join(
        skewed_df, lookup_df, ["id"], "left"
    )
    task_stats = (
        joined.selectExpr("spark_partition_id() AS task", "1 AS row", "fact")
        .groupBy("task")
        .sum("row", "fact")
    )
    _, sizes, matches = zip(*task_stats.collect())
    assert joined.columns == ["key", "id", "fact"]
    assert (sum(sizes), sum(matches)) == (600_000, 450_000) and max(sizes) < 150_000
