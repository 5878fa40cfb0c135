"""Tests for exact, approximate, per-account and incremental spend reports."""

import bisect
import math
from decimal import Decimal

import pytest

from tests.support import (
    Stop,
    assert_same_rows,
    create_df,
    get_physical_plan,
    select,
    inject_failure_before_commit,
    stored,
)
from tests.support import make_transaction as row
from txlens.operators import estimates, spend
from txlens.plans import reports
from txlens.queries import spend as queries
from txlens.queries.views import REPORT_ROWS_CTE
from txlens.sources.tables import TRANSACTIONS

ROWS = [
    row("t01", "Groceries", amount="-10.10", date="2022-01-01"),
    row(
        "t02",
        "Groceries",
        amount="-20.20",
        date="2022-01-31 23:59:59",
        loaded="2022-02-01",
    ),
    row("t03", "Groceries", amount="5.00", date="2022-02-01", account=2),
    row("t04", "Cafe", amount="-4.50"),
    row("t05", "Cafe", amount="-4.50", account=None),
    row("t06", "Fuel", amount=None, date="2021-12-31 12:00"),
    row("t07", "Health/Pharmacy", amount="-7.00", date=None),
    row("t08", "Takeaway/Fastfood", amount="-12.00", date="2022-02-10"),
    row("t09", "Utilities", amount="-90.00"),
    row("t10", "cafe"),
    row("t11", None),
    row("t12", "Other"),
]


def test_report_is_sorted_by_month_descending_with_nulls_last(spark):
    assert spend.monthly_spend(create_df(spark, TRANSACTIONS, ROWS)).collect() == [
        ("2022-02", "Takeaway/Fastfood", Decimal("-12.00"), 1, 1),
        ("2022-02", "Groceries", Decimal("5.00"), 1, 2),
        ("2022-01", "Groceries", Decimal("-30.30"), 2, 3),
        ("2022-01", "Cafe", Decimal("-9.00"), 2, 4),
        ("2021-12", "Fuel", None, 1, 5),
        (None, "Health/Pharmacy", Decimal("-7.00"), 1, 6),
    ]


def test_report_categories_are_configurable(spark):
    report = reports.spend_report(
        spark, create_df(spark, TRANSACTIONS, ROWS), ["Utilities"]
    )
    assert report.collect() == [("2022-01", "Utilities", Decimal("-90.00"), 1, 1)]


def test_report_uses_column_pruning_and_predicate_pushdown(spark, small_dir):
    plan = get_physical_plan(queries.monthly_spend(spark, small_dir))
    assert "PushedFilters: [In(rule_based_label" in plan
    assert (
        "ReadSchema: struct<tx_date:timestamp_ntz,amount:decimal(18,2),rule_based_label:string>"
        in plan
    )
    assert "partial_sum" in plan


def test_account_reports_use_partition_pruning_and_are_overwritten_on_rerun(
    spark, folder
):
    reports.store_account_reports(
        spark, create_df(spark, TRANSACTIONS, ROWS[:3]), folder
    )
    reports.store_account_reports(
        spark, create_df(spark, TRANSACTIONS, ROWS[2:]), folder
    )
    report = reports.read_account_report(spark, folder, 2)
    assert report.collect() == [(2, "2022-02", "Groceries", Decimal("5.00"), 1, 1)]
    assert "PartitionFilters: [isnotnull(bucket" in get_physical_plan(report)
    assert [
        record.category
        for record in reports.read_account_report(spark, folder, None).collect()
    ] == ["Cafe"]


def test_incremental_load_is_idempotent_across_failures_and_retries(
    spark, folder, monkeypatch
):
    late_rows = [
        row("t13", "Groceries", date="2022-01-02", loaded="2022-05-01"),
        row("t14", "Health/Pharmacy", date=None),
    ]
    first_df = create_df(spark, TRANSACTIONS, ROWS)
    second_df = create_df(spark, TRANSACTIONS, late_rows)
    rows_before_failure = reports.apply_spend_increment(
        spark, first_df, folder, "first"
    ).collect()
    inject_failure_before_commit(monkeypatch, "work")
    with pytest.raises(Stop):
        reports.apply_spend_increment(spark, second_df, folder, "second")
    assert_same_rows(stored(spark, folder).collect(), rows_before_failure)

    for increment_df, load_id in [
        (first_df, "first"),
        (second_df, "second"),
        (second_df, "second"),
    ]:
        report = reports.apply_spend_increment(spark, increment_df, folder, load_id)
    full_load_report = reports.apply_spend_increment(
        spark, first_df.union(second_df), f"{folder}-at-once", "all"
    )
    assert_same_rows(report.collect(), full_load_report.collect())
    with pytest.raises(ValueError, match="other categories"):
        reports.apply_spend_increment(spark, second_df, folder, "third", ["Utilities"])


@pytest.mark.parametrize("tables", ["awkward_dir", "medium_dir"])
def test_approx_distinct_counts_are_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact_sql = f"""
        WITH {REPORT_ROWS_CTE}
        SELECT bucket, category, count(*), count(DISTINCT account_id), count(DISTINCT description)
        FROM (SELECT *, unnest([timebucket, 'all']) AS bucket FROM report_rows) GROUP BY ALL"""
    expected = {record[:2]: record[2:] for record in select(data_dir, exact_sql)}
    actual = {
        record[:2]: record[2:]
        for record in queries.approx_distinct_counts(spark, data_dir).collect()
    }
    assert actual.keys() == expected.keys()
    for group_key, (transaction_count, *distinct_counts) in expected.items():
        assert actual[group_key][0] == transaction_count
        assert actual[group_key][1:] == pytest.approx(distinct_counts, rel=0.05)


@pytest.mark.parametrize("tables", ["awkward_dir", "medium_dir"])
def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    exact_sql = f"""
        WITH {REPORT_ROWS_CTE}
        SELECT timebucket, category, list(amount ORDER BY amount)
        FROM report_rows WHERE amount IS NOT NULL GROUP BY ALL"""
    amounts_by_group = {record[:2]: record[2] for record in select(data_dir, exact_sql)}
    result = queries.approx_amount_quantiles(spark, data_dir).collect()
    assert {record[:2]: record.amounts for record in result} == {
        key: len(group) for key, group in amounts_by_group.items()
    }
    for record in result:
        amounts = amounts_by_group[record[:2]]
        tolerance = 0.01 * record.amounts + 1
        for name, quantile in estimates.QUANTILES.items():
            min_rank = bisect.bisect_left(amounts, record[name]) + 1
            max_rank = bisect.bisect_right(amounts, record[name])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * record.amounts
                <= max_rank + tolerance
            )


def test_approx_quantiles_stay_accurate_when_group_exceeds_sketch_size(spark):
    df = spark.range(300_000).selectExpr(
        "'Cafe' AS rule_based_label",
        "DATE '2022-01-01' AS tx_date",
        "CAST(id AS decimal(18,2)) AS amount",
    )
    record = estimates.approx_amount_quantiles(df).first()
    assert [int(value) for value in record[3:]] == pytest.approx(
        [15_000, 150_000, 285_000], abs=3000
    )


def test_sampled_report_is_deterministic_and_approximates_exact_report(
    spark, medium_dir
):
    transactions = TRANSACTIONS.load(spark, medium_dir)
    sampled_report = estimates.sampled_monthly_spend(transactions).collect()
    assert_same_rows(
        estimates.sampled_monthly_spend(transactions.repartition(5)).collect(),
        sampled_report,
    )
    assert set(estimates.sampled_monthly_spend(transactions, seed=1).collect()) != set(
        sampled_report
    )

    exact_sql = f"""
        WITH {REPORT_ROWS_CTE}
        SELECT timebucket, category, count(*), coalesce(sum(amount), 0), coalesce(sum(amount::DOUBLE ** 2), 0)
        FROM report_rows GROUP BY ALL"""
    exact_report = select(medium_dir, exact_sql)
    estimated = {record[:2]: record[3:] for record in sampled_report}
    eligible_count = sum(record[2] for record in exact_report)
    assert abs(
        sum(record.sampled_rows for record in sampled_report) - eligible_count / 10
    ) <= 1.5 * math.sqrt(eligible_count)
    num_within_tolerance = 0
    for month, category, count, amount, sum_squares in exact_report:
        est_count, est_amount = estimated.get((month, category), (0, 0))
        num_within_tolerance += (
            abs(est_count - count) <= 12 * count**0.5
            and abs(est_amount - amount) <= 12 * sum_squares**0.5
        )
    assert num_within_tolerance >= 0.95 * len(exact_report)
