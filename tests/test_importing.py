"""Tests for importing transactions that have no IDs."""

from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4

import pytest

from tests.support import (
    Stop,
    create_df,
    reference_wordpiece,
    select,
    inject_failure_before_commit,
    make_transaction,
    write_rows,
)
from txlens.operators import identity
from txlens.plans import labelling, review
from txlens.plans.importing import IMPORTED_COLUMNS, import_transactions
from txlens.queries import learning
from txlens.sources.footers import read_footer_row_count
from txlens.sources.stored import VersionedTable
from txlens.sources.tables import TRANSACTIONS, VOCABULARY, SchemaError

COFFEE = make_transaction("", "Cafe")
BLANK = make_transaction("", None, None, None, None)
NEAR_DUPLICATES = [
    make_transaction("", "Cafe", date="2022-01-15 00:00:00.000001"),
    make_transaction("", "null", None, None, None),
]


def create_extract_df(spark, rows):
    return create_df(spark, TRANSACTIONS, rows).select(*IMPORTED_COLUMNS)


def test_incremental_import_appends_only_new_occurrences_with_stable_ids(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(identity, "COPIES_PER_PIECE", 2)
    updated_extract = [BLANK, BLANK, *NEAR_DUPLICATES, *[COFFEE] * 7]
    initial_rows = import_transactions(
        spark, create_extract_df(spark, [COFFEE, BLANK, COFFEE]), folder
    ).collect()
    inject_failure_before_commit(monkeypatch, "work")
    with pytest.raises(Stop):
        import_transactions(spark, create_extract_df(spark, updated_extract), folder)
    for _ in range(2):
        rows = import_transactions(
            spark, create_extract_df(spark, updated_extract), folder
        ).collect()
    assert VersionedTable(spark, folder).version().number == 2
    assert set(initial_rows) <= set(rows) and len({row.tx_id for row in rows}) == len(
        updated_extract
    )
    assert Counter(row[1:5] for row in rows) == Counter(
        row[1:5] for row in updated_extract
    )
    assert sorted(row[5:] for row in rows if row[1:5] == COFFEE[1:5]) == [
        (n, 1 + (n > 2)) for n in range(1, 8)
    ]

    full_load_df = import_transactions(
        spark,
        create_extract_df(spark, updated_extract[::-1]).repartition(3),
        f"{folder}-again",
    )
    assert {row[:6] for row in full_load_df.collect()} == {row[:6] for row in rows}
    with pytest.raises(SchemaError, match="'amount' is missing"):
        import_transactions(
            spark, create_extract_df(spark, updated_extract).drop("amount"), folder
        )


def test_review_session_queues_all_duplicates_with_tokens_and_mostly_matches_decisions(
    spark, medium_dir
):
    queue = sorted(learning.start_review_session(spark, medium_dir).collect())
    unlabelled_sql = "FROM bank_transactions WHERE rule_based_label = 'Other'"
    text_counts = Counter()
    vocabulary = dict(select(medium_dir, "SELECT token, token_id FROM wordpiece_vocab"))
    for position, row in enumerate(queue, start=1):
        text_counts[row.text] += 1
        assert (row.queue_no, row.copy_no, row.tokens) == (
            position,
            text_counts[row.text],
            " ".join(reference_wordpiece(row.text, vocabulary)),
        )
    assert text_counts == dict(
        select(
            medium_dir, f"SELECT description, count(*) {unlabelled_sql} GROUP BY ALL"
        )
    )
    suggestions = {row.text: row.suggested_label for row in queue}
    decisions_sql = f"""SELECT description, arg_max_null(label_string, decision_seq)
                  FROM ({unlabelled_sql}) JOIN review_decisions USING (tx_id) GROUP BY tx_id, description"""
    matches = [
        suggestions[text] == label for text, label in select(medium_dir, decisions_sql)
    ]
    assert sum(matches) >= 0.7 * len(matches)


def test_review_session_records_decisions_under_generated_ids(
    spark, awkward_dir, folder
):
    rows = [("tea room", "Cafe")] * 10 + [("tea", "Other")] * 2
    source_df = create_df(spark, "description string, rule_based_label string", rows)
    decisions_path = f"{folder}/decisions"
    vocabulary_path = VOCABULARY.path_in(awkward_dir)
    first, second = sorted(
        labelling.start_review_session(
            spark, source_df, vocabulary_path, folder
        ).collect()
    )
    review.record_decisions(spark, decisions_path, folder, [first.tx_id])
    assert review.resume_review(spark, decisions_path, folder).collect() == [second]
    restarted_queue_df = labelling.start_review_session(
        spark, source_df, vocabulary_path, folder
    )
    assert [row.tx_id for row in restarted_queue_df.collect()] == [second.tx_id]


def count_shuffled_rows(plan):
    """Return the total number of shuffle records written by an executed plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(plan.plan())
    records_written = (
        plan.metrics().apply("shuffleRecordsWritten").value()
        if plan.nodeName() == "Exchange"
        else 0
    )
    return records_written + sum(
        count_shuffled_rows(plan.children().apply(i))
        for i in range(plan.children().size())
    )


def test_new_rows_are_shuffled_once_and_unchanged_rows_are_not_reshuffled(
    spark, folder
):
    rows = [make_transaction("", f"label {n}") for n in range(300)]
    initial_df = identity.find_new_copies(create_extract_df(spark, rows))
    assert (
        len(initial_df.collect())
        == count_shuffled_rows(initial_df._jdf.queryExecution().executedPlan())
        == 300
    )
    incremental_df = identity.find_new_copies(
        create_extract_df(spark, rows),
        import_transactions(spark, create_extract_df(spark, rows[1:]), folder),
    )
    assert [row[1:5] for row in incremental_df.collect()] == [rows[0][1:5]]
    assert count_shuffled_rows(incremental_df._jdf.queryExecution().executedPlan()) < 10


def test_new_row_is_imported_when_row_count_is_unchanged(spark, folder, monkeypatch):
    monkeypatch.setattr(identity, "BUCKETS", 1)
    for rows in ([COFFEE, COFFEE, BLANK], [COFFEE, BLANK, BLANK]):
        target_df = import_transactions(spark, create_extract_df(spark, rows), folder)
    assert Counter(row[1:5] for row in target_df.collect()) == {
        COFFEE[1:5]: 2,
        BLANK[1:5]: 2,
    }


@contextmanager
def row_traffic(spark):
    """Yield input, shuffle write and shuffle read record counts for the block's jobs, populated on exit."""
    sc = spark.sparkContext._jsc.sc()
    tag = uuid4().hex
    metrics = Counter()
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    sc.listenerBus().waitUntilEmpty()
    jobs = [
        sc.statusTracker().getJobInfo(job_id).get()
        for job_id in sc.statusTracker().getJobIdsForTag(tag)
    ]
    for stage in map(
        sc.statusStore().lastStageAttempt,
        {stage_id for job in jobs for stage_id in job.stageIds()},
    ):
        metrics.update(
            scanned=stage.inputRecords(),
            shuffled=stage.shuffleWriteRecords(),
            fetched=stage.shuffleReadRecords(),
        )


def test_large_incremental_import_scans_source_and_target_once(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(identity, "BUCKETS", 8)
    rows = [make_transaction("", f"label {n}") for n in range(1000)]
    import_transactions(spark, create_extract_df(spark, rows[:600]), folder)
    extract_path = write_rows(TRANSACTIONS, f"{folder}-grown.parquet", rows)
    with row_traffic(spark) as import_metrics:
        target_df = import_transactions(spark, extract_path, folder)
    # Each Parquet footer read counts as one input record.
    assert 1600 <= import_metrics["scanned"] < 1620 and target_df.count() == 1000
    with row_traffic(spark) as rerun_metrics:
        target_df = import_transactions(spark, extract_path, folder)
    assert (
        2000 <= rerun_metrics["scanned"] < 2020
        and rerun_metrics["shuffled"] < 100
        and target_df.count() == 1000
    )


def test_incremental_import_shuffles_only_changed_buckets_and_fetches_them_once(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(identity, "BUCKETS", 32)
    rows = [make_transaction("", f"label {n}") for n in range(2000)]
    import_transactions(spark, create_extract_df(spark, rows[1:]), folder)
    with row_traffic(spark) as metrics:
        target_df = import_transactions(
            spark, write_rows(TRANSACTIONS, f"{folder}-grown.parquet", rows), folder
        )
    assert (
        0 < metrics["fetched"] <= metrics["shuffled"] < 500
        and target_df.count() == 2000
    )


def test_heavily_duplicated_rows_are_written_by_multiple_tasks(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(identity, "COPIES_PER_PIECE", 10)
    for rows in ([COFFEE], [BLANK, *[COFFEE] * 500]):
        target_df = import_transactions(spark, create_extract_df(spark, rows), folder)
    assert sorted(row.copy_no for row in target_df.collect()) == [1, *range(1, 501)]
    assert (
        max(Counter(target_df.selectExpr("input_file_name()").collect()).values()) < 200
    )


@pytest.mark.parametrize("buckets", [1, identity.BUCKETS])
def test_incremental_import_handles_nulls_duplicates_and_empty_extracts(
    spark, folder, monkeypatch, buckets
):
    monkeypatch.setattr(identity, "BUCKETS", buckets)
    monkeypatch.setattr(identity, "COPIES_PER_PIECE", 3)
    dropped_row = make_transaction("", "Cafe", "")
    late_row = make_transaction("", "shop", None)
    extracts = [
        [COFFEE, BLANK, dropped_row],
        [*[COFFEE] * 9, *[BLANK] * 3, *NEAR_DUPLICATES],
        [],
        [COFFEE, late_row],
    ]
    for n, rows in enumerate(extracts):
        target_df = import_transactions(
            spark, write_rows(TRANSACTIONS, f"{folder}-{n}.parquet", rows), folder
        )
    import_numbers = {
        COFFEE: [1, *[2] * 8],
        BLANK: [1, 2, 2],
        dropped_row: [1],
        NEAR_DUPLICATES[0]: [2],
        NEAR_DUPLICATES[1]: [2],
        late_row: [3],
    }
    expected = [
        (*row[1:5], *occurrence)
        for row, numbers in import_numbers.items()
        for occurrence in enumerate(numbers, start=1)
    ]
    assert Counter(row[1:] for row in target_df.collect()) == Counter(expected)
    full_load_df = identity.find_new_copies(target_df.select(*IMPORTED_COLUMNS))
    assert {row[:6] for row in target_df.collect()} == set(
        map(tuple, full_load_df.collect())
    )


def test_footer_row_count_requires_full_parquet_table(spark, folder):
    for name in ("year=2022/a b+%20.parquet", "year=2023/c.parquet"):
        write_rows(TRANSACTIONS, f"{folder}/{name}", [COFFEE, BLANK])
    original_conf = spark.conf.getAll
    df = spark.read.parquet(folder)
    assert (
        read_footer_row_count(df)
        == read_footer_row_count(df.selectExpr("year", "string(amount) AS amount"))
        == 4
    )
    for unsupported_df in (
        df.where("year = 2022"),
        df.limit(1),
        df.distinct(),
        create_extract_df(spark, [COFFEE]),
    ):
        assert read_footer_row_count(unsupported_df) is None
    # Simulate a corrupt Parquet file.
    Path(folder, "year=2023/broken.parquet").write_text("no Parquet")
    assert (
        read_footer_row_count(
            spark.read.schema(df.schema)
            .option("ignoreCorruptFiles", True)
            .parquet(folder)
        )
        == 4
    )
    assert spark.conf.getAll == original_conf


def test_incremental_import_supports_catalog_tables_and_special_characters_in_filenames(
    spark, folder
):
    import_transactions(spark, create_extract_df(spark, [COFFEE]), folder)
    write_rows(TRANSACTIONS, f"{folder}-odd/[1].parquet", [COFFEE, BLANK])
    assert read_footer_row_count(spark.read.parquet(f"{folder}-odd")) is None
    assert import_transactions(spark, f"{folder}-odd", folder).count() == 2
    table_name = f"extract_{uuid4().hex}"
    extract_df = create_extract_df(spark, [COFFEE, COFFEE, BLANK])
    extract_df.write.saveAsTable(
        table_name, partitionBy="rule_based_label", path=f"{folder}-catalog"
    )
    assert (
        read_footer_row_count(spark.table(table_name))
        == import_transactions(spark, table_name, folder).count()
        == 3
    )
    spark.sql(f"DROP TABLE {table_name}")
