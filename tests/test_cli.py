"""Tests for the command-line interface."""

import pytest

from tests.support import assert_matches_sql, stored
from txlens import cli
from txlens.plans.importing import IMPORTED_COLUMNS
from txlens.queries.evaluation import BEST_EPOCH_SQL
from txlens.sources.tables import TRANSACTIONS, VOCABULARY


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


@pytest.mark.parametrize("job", cli.JOBS)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job, "--help"])
    assert f"txlens {job}" in capsys.readouterr().out


def test_batch_job_prints_result(awkward_dir, capsys):
    cli.main(
        [
            "report",
            TRANSACTIONS.path_in(awkward_dir),
            "--categories",
            "Utilities",
            "Fuel",
        ]
    )
    stdout = capsys.readouterr().out
    assert "Utilities" in stdout and "Fuel" in stdout and "Groceries" not in stdout


def test_runs_named_query_and_writes_result(spark, awkward_dir, folder):
    cli.main(["--output", folder, "query", "best_epoch", awkward_dir])
    assert_matches_sql(spark.read.parquet(folder), awkward_dir, BEST_EPOCH_SQL)


def test_parses_positional_integers_and_lists():
    parse_args = cli.build_parser().parse_args
    assert parse_args(["account-report", "reports", "7"]).account_id == 7
    assert parse_args(
        ["decide", "decisions", "work", "t1", "t2", "--label", "Cafe"]
    ).tx_ids == ["t1", "t2"]


def test_streaming_job_processes_available_data_and_exits(spark, awkward_dir, folder):
    cli.main(
        ["stream-spend", TRANSACTIONS.path_in(awkward_dir), folder, "--max-files", "1"]
    )
    assert not stored(spark, f"{folder}/report").isEmpty()


def test_table_without_ids_can_be_imported_charted_labelled_and_reviewed(
    spark, awkward_dir, folder, capsys
):
    TRANSACTIONS.load(spark, awkward_dir).select(
        *IMPORTED_COLUMNS
    ).createOrReplaceTempView("plain")
    table, decisions, work_dir, chart = (
        f"{folder}/{name}" for name in ("table", "decisions", "work", "chart")
    )
    cli.main(["chart", "plain", chart, "--categories", "Fuel", "Utilities"])
    cli.main(["chart", "plain", chart, "--categories", "Fuel"])
    assert [series.category for series in spark.read.parquet(chart).collect()] == [
        "Fuel"
    ]
    cli.main(["import", "plain", table])
    cli.main(["start-review", decisions])
    cli.main(
        [
            "label",
            table,
            decisions,
            work_dir,
            "--vocabulary",
            VOCABULARY.path_in(awkward_dir),
        ]
    )
    capsys.readouterr()
    cli.main(["next", decisions, work_dir, "--count", "1"])
    first_row = stored(spark, f"{work_dir}/queue").where("queue_no = 1").first()
    stdout = capsys.readouterr().out
    assert (
        first_row.tx_id in stdout
        and "pieces" in stdout
        and f"[{', '.join(first_row.pieces)}"[:20] in stdout
    )
