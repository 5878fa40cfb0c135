"""Tests for looking up a batch's IDs in a large history table."""

import pytest

from tests.support import make_decision, create_df, make_transaction, write_rows
from txlens.operators import partitioning
from txlens.operators.lookups import filter_by_batch_ids
from txlens.sources.tables import DECISIONS, TRANSACTIONS
from txlens.streaming import reviews

HISTORY_ROWS = 1_000_000


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("history") / "ids")
    spark.range(HISTORY_ROWS).selectExpr("lpad(id, 8, '0') AS tx_id").write.parquet(
        path
    )
    return spark.read.parquet(path)


def count_scanned_rows(plan):
    """Return the total number of rows output by the Parquet scans in an executed plan."""
    if "Scan parquet" in plan.nodeName():
        return plan.metrics().apply("numOutputRows").value()
    return sum(
        count_scanned_rows(plan.children().apply(i))
        for i in range(plan.children().size())
    )


def test_lookup_of_oldest_and_newest_ids_avoids_full_scan(spark, history, settings):
    settings("spark.sql.adaptive.enabled", "false")
    ids = [
        (f"{number:08d}",)
        for number in (0, 0, *range(HISTORY_ROWS - 300, HISTORY_ROWS))
    ]
    matched_df = filter_by_batch_ids(
        history, create_df(spark, "tx_id string", [*ids, ("absent",)])
    )
    assert sorted(matched_df.collect()) == ids[1:]
    assert (
        0
        < count_scanned_rows(matched_df._jdf.queryExecution().executedPlan())
        < 0.05 * HISTORY_ROWS
    )


@pytest.mark.parametrize("numbers", [[], [7, 500, 90_000]])
def test_lookup_handles_empty_batches_and_batches_above_broadcast_threshold(
    spark, history, monkeypatch, numbers
):
    monkeypatch.setattr(partitioning, "BROADCAST_ROWS", 2)
    ids = [(f"{number:08d}",) for number in numbers]
    assert (
        sorted(
            filter_by_batch_ids(
                history, create_df(spark, "tx_id string", ids)
            ).collect()
        )
        == ids
    )


def test_decision_arriving_before_transaction_is_quarantined_and_can_be_replayed(
    spark, tmp_path, folder
):
    transactions = [make_transaction("t1", "Cafe"), make_transaction("t2", "Other")]
    early_decision = make_decision("t3", "Cafe", 2)

    def run_stream(batch_name, decisions, rows):
        write_rows(
            DECISIONS, tmp_path / "arrivals" / f"{batch_name}.parquet", decisions
        )
        source_df = create_df(spark, TRANSACTIONS, rows)
        reviews.stream_apply_decisions(
            spark, source_df, str(tmp_path / "arrivals"), folder
        ).awaitTermination()
        return sorted(
            row.tx_id for row in reviews.current_labels(spark, folder).read().collect()
        )

    assert run_stream(
        "first",
        [make_decision("t2", "Cafe", 1), early_decision, early_decision],
        transactions,
    ) == ["t2"]
    assert reviews.unmatched_decisions(spark, folder).read().collect() == [
        early_decision
    ]
    assert run_stream(
        "again", [early_decision], [*transactions, make_transaction("t3", "Other")]
    ) == ["t2", "t3"]
