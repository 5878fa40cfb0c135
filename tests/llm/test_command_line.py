from txlens.llm import __main__ as command_line


def test_runs_operator_by_name_and_writes_output(spark, small_dir, folder, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda master: spark)
    command_line.main(["licence_scan", small_dir, folder])
    assert (
        spark.read.parquet(folder).count()
        == spark.read.parquet(f"{small_dir}/documents.parquet").count()
    )
