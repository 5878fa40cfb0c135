"""Test reading tables with schema validation and writing results."""

from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tests.support import (
    Stop,
    create_df,
    inject_failure_before_commit,
    make_transaction,
    write_rows,
)
from txlens.plans.reports import spend_report
from txlens.sources import stored
from txlens.sources.files import HadoopPath
from txlens.sources.scratch import (
    SHARED_FOLDER_SETTING,
    new_work_folder,
    get_shared_folder,
)
from txlens.sources.stored import VersionedTable
from txlens.sources.tables import TRANSACTIONS, SchemaError

SINGLE_PURCHASE_REPORT = [("2022-01", "Cafe", Decimal("-1.00"), 1, 1)]


def read_sorted_ids(table):
    return sorted(row.id for row in table.read().collect())


def test_source_can_be_path_catalog_table_or_versioned_table(spark, tmp_path, folder):
    path = write_rows(
        TRANSACTIONS,
        tmp_path / "with space" / "rows.parquet",
        [make_transaction("t1", "Cafe")],
    )
    spark.read.parquet(path).createOrReplaceTempView("catalogued")
    VersionedTable(spark, folder).replace(spark.read.parquet(path))
    for source in (path, "catalogued", folder):
        assert spend_report(spark, source).collect() == SINGLE_PURCHASE_REPORT


def test_schema_error_identifies_missing_or_mistyped_column(spark):
    df = create_df(spark, TRANSACTIONS, [])
    with pytest.raises(SchemaError, match="'amount' is missing"):
        spend_report(spark, df.drop("amount"))
    with pytest.raises(SchemaError, match="'tx_date' is string"):
        spend_report(spark, df.withColumn("tx_date", df.tx_date.cast("string")))


@pytest.mark.parametrize(
    "date, amount, total",
    [
        ("DATE '2022-01-31'", "9223372036854775807L", "18446744073709551614.00"),
        ("TIMESTAMP '2022-01-31 23:59:59.999999Z'", "float(10.1)", "20.20"),
        ("TIMESTAMP '2022-01-01 00:00:00Z'", "0.004D", "0.01"),
        ("TIMESTAMP_NTZ '2022-01-31 23:59:59'", "0.0040BD", "0.01"),
    ],
)
def test_accepts_any_date_type_and_numeric_amount(spark, date, amount, total):
    df = spark.range(2).selectExpr(
        f"{date} AS tx_date", f"{amount} AS amount", "'Cafe' AS rule_based_label"
    )
    report = spend_report(spark, df)
    assert report.collect() == [("2022-01", "Cafe", Decimal(total), 2, 1)]
    assert dict(report.dtypes)["amount"] == "decimal(28,2)"


@pytest.mark.parametrize("amount", ["double('NaN')", "float('-inf')", "1e20D"])
def test_non_finite_or_out_of_range_amount_fails_job(spark, amount):
    df = spark.sql(
        f"SELECT DATE '2022-01-31' AS tx_date, {amount} AS amount, 'Cafe' AS rule_based_label"
    )
    with pytest.raises(PySparkException, match="which is no amount"):
        spend_report(spark, df).collect()


def test_interrupted_write_keeps_previous_version(spark, folder, monkeypatch):
    table = VersionedTable(spark, folder)
    table.replace(spark.range(2), notes={"run": 1})
    inject_failure_before_commit(monkeypatch, "work")
    with pytest.raises(Stop):
        table.replace(spark.range(5), notes={"run": 2})
    assert (read_sorted_ids(table), table.notes()) == ([0, 1], {"run": 1})
    table.replace(spark.range(3))
    assert read_sorted_ids(table) == [0, 1, 2]
    assert table.read(1).count() == 2
    assert spark.read.parquet(*table.data_paths()).count() == 3


def test_empty_partitioned_table_preserves_schema(spark, folder):
    df = spark.range(0).selectExpr("string(id) AS part", "id")
    VersionedTable(spark, folder).replace(df, ["part"])
    assert VersionedTable(spark, folder).read().dtypes == df.dtypes


def test_appends_trigger_compaction_and_pruning_preserves_earlier_runs(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(stored, "MERGE_EVERY", 2)
    VersionedTable(spark, folder).append(spark.range(0, 1, 1, 1))
    earlier_run_paths = set(Path(folder).rglob("*"))
    table = VersionedTable(spark, folder)
    for number in range(1, 7):
        table.append(spark.range(number, number + 1, 1, 1))
        table.prune(keep=1)
    assert read_sorted_ids(table) == list(range(7))
    assert sorted(table.version().folders.values()) == [0, 1, 2]
    assert len(list(Path(folder).glob("v*"))) == 4
    assert all(path.exists() for path in earlier_run_paths)


def test_create_does_not_overwrite_existing_file(spark, folder):
    file = HadoopPath(spark, folder) / "manifest"
    file.create(b"first")
    with pytest.raises(FileExistsError):
        file.create(b"second")
    assert file.read() == b"first"
    assert HadoopPath(spark, folder).names() == ["manifest"]


def test_cluster_requires_and_uses_configured_shared_folder():
    def make_cluster_session(conf):
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda _: None,
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert new_work_folder(
        make_cluster_session({SHARED_FOLDER_SETTING: "hdfs:///shared/"}), "job"
    ).startswith("hdfs:///shared/t")
    with pytest.raises(ValueError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(make_cluster_session({}))
