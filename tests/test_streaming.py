"""Tests that streaming results match batch results regardless of arrival order, batch size, failures and restarts."""

import random
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_matches_sql,
    make_decision,
    create_df,
    read_rows,
    select,
    inject_failure_before_commit,
    stored,
    make_transaction,
    write_rows,
)
from txlens.models import naive_bayes
from txlens.operators.examples import (
    class_names,
    labelled_examples,
    unlabelled_examples,
)
from txlens.operators.partitioning import thin_out_copies
from txlens.queries import streams as queries
from txlens.sources import stored as storage
from txlens.sources.tables import DECISIONS, EVAL_LOGITS, EXAMPLES, TRANSACTIONS
from txlens.streaming import examples, monitors, reviews
from txlens.streaming.arrivals import STATE_STORE_SETTING, TriggerConfig
from txlens.streaming.sinks import IdempotentBatchTable

ONE_FILE_PER_TRIGGER = TriggerConfig(max_files=1)


class LandingDirectory:
    """A streaming source directory that receives Parquet files for one table."""

    def __init__(self, table, parent):
        self.table = table
        self.path = str(parent / table.name)
        Path(self.path).mkdir()

    def receive(self, rows):
        write_rows(
            self.table,
            f"{self.path}/part-{len(list(Path(self.path).iterdir()))}.parquet",
            rows,
        )

    def deliveries(self, data_dir):
        """Write the table's rows in random order as three files, yielding after the first and the last."""
        rows = read_rows(self.table, data_dir)
        random.Random(1).shuffle(rows)
        for file_indices in ([0], [1, 2]):
            for file_index in file_indices:
                self.receive(rows[file_index::3])
            yield


def run_with_restart(start_query):
    """Run a streaming query that is expected to fail mid-batch, then restart it."""
    with pytest.raises(StreamingQueryException, match="Stop"):
        start_query().awaitTermination()
    start_query().awaitTermination()


def consume_with_failure(deliveries, start_query, monkeypatch, table_name):
    next(deliveries)
    start_query().awaitTermination()
    next(deliveries)
    inject_failure_before_commit(monkeypatch, table_name)
    run_with_restart(start_query)


@pytest.mark.parametrize(
    "job, table, result, sql",
    [
        (
            monitors.stream_monthly_spend,
            TRANSACTIONS,
            "report",
            queries.STREAM_MONTHLY_SPEND_SQL,
        ),
        (
            monitors.stream_unlabelled_rate,
            TRANSACTIONS,
            "windows",
            queries.STREAM_UNLABELLED_RATE_SQL,
        ),
        (
            monitors.stream_weighted_f1,
            EVAL_LOGITS,
            "metrics",
            queries.STREAM_WEIGHTED_F1_SQL,
        ),
    ],
    ids=["spend", "rate", "f1"],
)
def test_monitor_matches_batch_result(
    spark, awkward_dir, tmp_path, folder, monkeypatch, job, table, result, sql
):
    landing_dir = LandingDirectory(table, tmp_path)

    def start_query():
        return job(spark, landing_dir.path, folder, pace=ONE_FILE_PER_TRIGGER)

    consume_with_failure(
        landing_dir.deliveries(awkward_dir), start_query, monkeypatch, result
    )
    assert_matches_sql(stored(spark, f"{folder}/{result}"), awkward_dir, sql)
    assert spark.conf.get(STATE_STORE_SETTING, None) is None


def test_failure_before_confusion_counts_commit_loses_no_rows(
    spark, awkward_dir, tmp_path, folder, monkeypatch
):
    landing_dir = LandingDirectory(EVAL_LOGITS, tmp_path)

    def start_query():
        return monitors.stream_weighted_f1(
            spark, landing_dir.path, folder, ONE_FILE_PER_TRIGGER
        )

    consume_with_failure(
        landing_dir.deliveries(awkward_dir), start_query, monkeypatch, "confusion"
    )
    assert_matches_sql(
        stored(spark, f"{folder}/metrics"), awkward_dir, queries.STREAM_WEIGHTED_F1_SQL
    )


def test_stream_rejects_existing_output_without_checkpoint(spark, awkward_dir, folder):
    IdempotentBatchTable(spark, f"{folder}/labels").append(
        create_df(spark, DECISIONS, []), batch_id=3
    )
    with pytest.raises(ValueError, match="not its checkpoint"):
        reviews.stream_apply_decisions(
            spark,
            TRANSACTIONS.path_in(awkward_dir),
            DECISIONS.path_in(awkward_dir),
            folder,
        )


def test_pre_shuffle_deduplication_preserves_distinct_rows(spark):
    df = spark.range(0, 3000, 1, 2).selectExpr("if(id % 3 = 0, NULL, id) AS key")
    deduplicated = thin_out_copies(df).collect()
    assert set(deduplicated) == set(df.collect()) and len(deduplicated) == 2000 + 2


def test_each_transaction_is_routed_once(spark, awkward_dir, tmp_path, folder):
    landing_dir = LandingDirectory(TRANSACTIONS, tmp_path)
    for _ in landing_dir.deliveries(awkward_dir):
        query = examples.stream_route_examples(
            spark,
            landing_dir.path,
            folder,
            TriggerConfig("100 milliseconds", max_files=1),
        )
        query.processAllAvailable()
        query.stop()
    routed = examples.read_routed_examples(spark, folder).select(
        "tx_id", "route", "label_string", "text"
    )
    assert_matches_sql(routed, awkward_dir, queries.STREAM_ROUTE_EXAMPLES_SQL)
    assert len(list(Path(folder, "examples").glob("route=*"))) == 3


def test_suggestion_stream_pins_model_version_across_restarts(
    spark, awkward_dir, tmp_path, folder
):
    transactions = TRANSACTIONS.load(spark, awkward_dir)
    model_path = str(tmp_path / "model")
    labelled = labelled_examples(transactions)
    landing_dir = LandingDirectory(TRANSACTIONS, tmp_path)
    model = naive_bayes.fit(labelled, class_names(labelled)).save(model_path)
    newer_model = naive_bayes.fit(
        create_df(spark, EXAMPLES, [("t1", "Pets", "vet")]), ["Pets"]
    )
    for _ in landing_dir.deliveries(awkward_dir):
        examples.stream_suggest_categories(
            spark, model_path, landing_dir.path, folder, ONE_FILE_PER_TRIGGER
        ).awaitTermination()
        newer_model.save(model_path)
    batch_result = model.classify(unlabelled_examples(transactions))
    assert sorted(stored(spark, f"{folder}/suggestions").collect()) == sorted(
        batch_result.collect()
    )


def test_valid_decisions_are_upserted_and_invalid_ones_quarantined_once(
    spark, awkward_dir, tmp_path, folder, monkeypatch
):
    monkeypatch.setattr(storage, "MERGE_EVERY", 2)
    source = TRANSACTIONS.path_in(awkward_dir)
    landing_dir = LandingDirectory(DECISIONS, tmp_path)

    def start_query():
        return reviews.stream_apply_decisions(
            spark, source, landing_dir.path, folder, ONE_FILE_PER_TRIGGER
        )

    consume_with_failure(
        landing_dir.deliveries(awkward_dir), start_query, monkeypatch, "labels"
    )
    labels = reviews.current_labels(spark, folder).read()
    assert_matches_sql(labels, awkward_dir, queries.STREAM_APPLY_DECISIONS_SQL)
    invalid_decisions_sql = """
        SELECT DISTINCT decision_seq FROM review_decisions
        WHERE coalesce(label_string, 'Other') IN ('Other', 'Dining') ORDER BY ALL"""
    rejected = reviews.rejected_decisions(spark, folder).read().select("decision_seq")
    assert sorted(rejected.collect()) == select(awkward_dir, invalid_decisions_sql)


@pytest.mark.parametrize("stopped_table", ["totals", "ledger"])
def test_reviewed_spend_stream_matches_batch_totals(
    spark, awkward_dir, tmp_path, folder, monkeypatch, stopped_table
):
    source = TRANSACTIONS.path_in(awkward_dir)
    transactions = LandingDirectory(TRANSACTIONS, tmp_path)
    decisions = LandingDirectory(DECISIONS, tmp_path)

    def start_query():
        return reviews.stream_reviewed_spend(
            spark,
            source,
            transactions.path,
            decisions.path,
            folder,
            ONE_FILE_PER_TRIGGER,
        )

    deliveries = zip(
        transactions.deliveries(awkward_dir), decisions.deliveries(awkward_dir)
    )
    consume_with_failure(deliveries, start_query, monkeypatch, stopped_table)
    totals = stored(spark, f"{folder}/totals").drop("amounts")
    assert_matches_sql(totals, awkward_dir, queries.STREAM_REVIEWED_SPEND_SQL)


def test_totals_reflect_early_and_revised_decisions_and_drop_empty_groups(
    spark, tmp_path, folder
):
    source = create_df(
        spark,
        TRANSACTIONS,
        [make_transaction("a", "Cafe"), make_transaction("b", "Fuel")],
    )
    transactions = LandingDirectory(TRANSACTIONS, tmp_path)
    decisions = LandingDirectory(DECISIONS, tmp_path)

    def ingest_and_get_totals(landing_dir, rows):
        landing_dir.receive(rows)
        reviews.stream_reviewed_spend(
            spark, source, transactions.path, decisions.path, folder
        ).awaitTermination()
        return {
            row.category: (row.amount, row.transactions)
            for row in stored(spark, f"{folder}/totals").collect()
        }

    amount = Decimal("-5.00")
    purchases = [
        make_transaction("t1", "Other", amount="-5.00"),
        make_transaction("t2", "Other", amount=None),
    ]
    assert ingest_and_get_totals(decisions, [make_decision("t1", "Cafe", 5)]) == {}
    assert ingest_and_get_totals(transactions, purchases) == {
        "Cafe": (amount, 1),
        "Other": (None, 1),
    }
    revisions = [
        make_decision("t1", "Fuel", 9),
        make_decision("t1", "Cafe", 7),
        make_decision("t2", "Cafe", 8),
    ]
    assert ingest_and_get_totals(decisions, revisions) == {
        "Fuel": (amount, 1),
        "Cafe": (None, 1),
    }
