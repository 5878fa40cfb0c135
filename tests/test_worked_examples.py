"""Tests of each report's column types and hardest edge case, using hand-computed expected results."""

from datetime import date
from decimal import Decimal
from math import log

import pytest

from tests.support import assert_same_rows, make_decision, make_transaction, write_rows
from txlens.queries import evaluation, learning, review, spend, streams
from txlens.sources.tables import (
    DECISIONS,
    EVAL_LOGITS,
    RUN_LABELS,
    SCORING_LOGITS,
    TRANSACTIONS,
)

TYPES = {
    "s": "string",
    "i": "int",
    "l": "bigint",
    "f": "double",
    "m": "decimal(28,2)",
    "d": "date",
}

# The two runs assign different label IDs to the same classes.
RUN_LABEL_ROWS = [(1, 0, "Cafe"), (1, 1, "Fuel"), (2, 0, "Fuel"), (2, 1, "Cafe")]
# u1 is revised to Fuel and then gets an invalid decision. u2 has only an invalid decision. u3 has none.
REVIEWED = [
    make_transaction("c1", "Cafe", "tea", "-1.00"),
    make_transaction("f1", "Fuel", "tea", "-2.00", date="2022-02-01"),
    make_transaction("n1", None, "tea", "-4.00"),
    make_transaction("u1", "Other", "tea", "-10.00", loaded="2022-03-02"),
    make_transaction("u2", "Other", "tea", "-20.00", loaded="2022-03-01"),
    make_transaction("u3", "Other", "TEA  #7", None),
]
DECISION_ROWS = [
    *[make_decision("u1", "Cafe", 1, "2022-03-01")] * 2,
    make_decision("u1", "Fuel", 2, "2022-03-09"),
    make_decision("u1", "Other", 3),
    make_decision("u2", "fuel", 4),
    make_decision("c1", "Fuel", 5),
    make_decision("gone", "Fuel", 6),
]
# u2's latest logits contain NaN, so it falls back to the previous run. u3's argmax index has no label.
SCORED = [
    *[("u1", 1, [0.0, 1000.0])] * 2,
    ("u1", 2, [0.0, 1000.0]),
    ("u2", 1, [0.0, 0.0]),
    ("u2", 2, [float("nan"), 0.0]),
    ("u3", 2, [0.0, 0.0, log(2)]),
]
# Epochs 1 and 2 have perfect accuracy, epoch 3 gets one of three correct, and epoch 4 has no valid rows.
EVALUATED = [
    ("c1", 2, 1, 0, [1000.0, 0.0]),
    ("c1", 2, 2, 0, [log(7), log(3)]),
    *[("c1", 2, 3, 1, [0.0, 0.0])] * 2,
    ("f1", 2, 3, 1, [0.0, 1000.0]),
    ("gone", 2, 3, 1, [1000.0, 0.0]),
    ("c1", 2, 4, -100, [0.0, 1.0]),
]


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that asserts a query's column types and rows. ``type_codes`` has one ``TYPES`` key per column."""

    def assert_query_result(query, type_codes, expected, transactions=REVIEWED):
        tables = zip(
            (TRANSACTIONS, DECISIONS, SCORING_LOGITS),
            (transactions, DECISION_ROWS, SCORED),
        )
        for table, rows in (
            *tables,
            (EVAL_LOGITS, EVALUATED),
            (RUN_LABELS, RUN_LABEL_ROWS),
        ):
            write_rows(table, table.path_in(tmp_path), rows)
        result = query(spark, str(tmp_path))
        assert [dtype for _, dtype in result.dtypes] == [
            TYPES[code] for code in type_codes
        ]
        assert_same_rows(result.collect(), expected)

    return assert_query_result


def make_cafe_transactions(*overrides):
    return [
        make_transaction(f"t{i}", "Cafe", **fields)
        for i, fields in enumerate(overrides)
    ]


def test_category_series_serializes_null_months_and_sums(check):
    rows = make_cafe_transactions(
        {"date": None}, {"date": "2022-03-01", "amount": None}, {"amount": "0.00"}
    )
    check(
        spend.category_series,
        "slss",
        [("Cafe", 3, "2022-03,2022-01,null", "null,0.00,-1.00")],
        rows,
    )


def test_spend_trend_does_not_fill_missing_months_and_resets_ytd_total(check):
    months = {"2022-01": "-1", "2022-03": "-2", "2022-12": "-4", "2023-01": "-8"}
    rows = make_cafe_transactions(
        *({"date": f"{month}-01", "amount": amount} for month, amount in months.items())
    )
    expected = [
        (-1, None, None, -1),
        (-2, None, None, -3),
        (-4, None, None, -7),
        (-8, -4, -1, -8),
    ]
    check(
        spend.spend_trend,
        "ssmmmm",
        [(month, "Cafe", *amounts) for month, amounts in zip(months, expected)],
        rows,
    )


def test_top_descriptions_are_ranked_by_absolute_amount_then_code_point(check):
    amounts = {
        "refund": "9",
        "B": "-5",
        "a": "5",
        "zero": "0",
        "m": None,
        "n": None,
        None: "-99",
    }
    rows = make_cafe_transactions(
        *({"description": text, "amount": amount} for text, amount in amounts.items())
    )
    ranked = enumerate(list(amounts.items())[:5], start=1)
    expected = [
        ("2022-01", "Cafe", rank, text, amount and Decimal(amount), 1)
        for rank, (text, amount) in ranked
    ]
    check(spend.top_descriptions, "ssisml", expected, rows)


def test_rows_loaded_at_or_after_cutoff_are_late(check):
    rows = make_cafe_transactions(
        {"loaded": "2022-02-07 23:59:59.999999"},
        {"loaded": None},
        {"loaded": "2022-02-08", "amount": "-5"},
    )
    check(
        spend.late_spend_restatement,
        "ssmlmml",
        [("2022-01", "Cafe", -7, 3, -2, -5, 1)],
        rows,
    )


def test_revised_decision_reassigns_spend_without_double_counting(check):
    january = [("2022-01", "Cafe", -1, 1, -1, 1), ("2022-01", "Fuel", -10, 1, None, 0)]
    check(
        spend.reviewed_monthly_spend,
        "ssmlml",
        [*january, ("2022-02", "Fuel", -2, 1, -2, 1)],
    )


def test_label_coverage_counts_each_row_in_exactly_one_bucket(check):
    expected = [
        ("2022-01", 5, 1, 1, 2, 1, -20, 0.4),
        ("2022-02", 1, 1, 0, 0, 0, None, 1.0),
    ]
    check(spend.label_coverage, "slllllmf", expected)


def test_label_source_precedence_is_rule_then_review_then_model(check):
    january = [
        ("Cafe", "rule", -1),
        ("Fuel", "review", -10),
        ("Cafe", "model", -20),
        ("Other", "none", None),
    ]
    expected = [
        *(("2022-01", *row, 1) for row in january),
        ("2022-02", "Fuel", "rule", -2, 1),
    ]
    check(spend.spend_by_label_source, "sssml", expected)


def test_expected_spend_drops_unmapped_label_ids_without_renormalizing(check):
    expected = [
        ("2022-01", "Cafe", 1 + 0.5 + 0.25, -10 - 10.0),
        ("2022-01", "Fuel", 0.5 + 0.25, -10.0),
    ]
    check(spend.expected_unlabelled_spend, "ssff", expected)


def test_confusion_matrix_breaks_ties_by_lowest_label_id(check):
    perfect_epoch_rows = [(2, epoch, 0, 0, "Fuel", "Fuel", 1, 1.0) for epoch in (1, 2)]
    third_epoch_rows = [
        (2, 3, 1, 0, "Cafe", "Fuel", 2, 2 / 3),
        (2, 3, 1, 1, "Cafe", "Cafe", 1, 1 / 3),
    ]
    check(
        evaluation.confusion_matrix, "liiisslf", perfect_epoch_rows + third_epoch_rows
    )


def test_best_epoch_breaks_ties_by_earliest_epoch(check):
    check(evaluation.best_epoch, "llifif", [(2, 3, 1, 1.0, 3, 0.5)])


def test_calibration_bins_include_lower_bound_and_last_bin_includes_one(check):
    expected = [
        (2, 1, 9, 1, 1.0, 1.0),
        (2, 2, 7, 1, 0.7, 1.0),
        (2, 3, 5, 1, 0.5, 0.0),
        (2, 3, 9, 2, 1.0, 0.5),
    ]
    check(evaluation.score_calibration, "liilff", expected)


def test_confident_errors_exclude_ties_and_include_missing_transactions(check):
    check(
        evaluation.confident_errors,
        "lissssf",
        [(2, 1, "gone", None, "Cafe", "Fuel", 1000.0)],
    )


def test_suggestion_agreement_uses_per_run_label_index(check):
    check(
        evaluation.suggestion_agreement,
        "lsllf",
        [(1, "Fuel", 1, 1, 1.0), (2, "Fuel", 1, 0, 0.0)],
    )


def test_low_margin_row_stays_in_queue_after_invalid_decision(check):
    check(review.uncertain_review_queue, "sissf", [("Cafe", 1, "u2", "tea", 0.0)])


def test_later_invalid_decision_does_not_supersede_valid_decision(check):
    statuses = [
        "superseded",
        "applied",
        "bad_label",
        "bad_label",
        "not_unlabelled",
        "unknown_transaction",
    ]
    expected = [
        (row[0], row[2], row[1], DECISION_ROWS.count(row), status)
        for row, status in zip(DECISION_ROWS[1:], statuses)
    ]
    check(review.decision_audit, "slsls", expected)


def test_backlog_does_not_clear_transactions_before_load_date(check):
    check(
        review.review_backlog_by_day,
        "dlll",
        [(date(2022, 3, 1), 1, 0, 1), (date(2022, 3, 2), 1, 1, 1)],
    )


def test_backlog_ignores_case_and_numbers_and_breaks_ties_by_id(check):
    rows = [
        *REVIEWED,
        make_transaction("U4", "Other", None),
        make_transaction("u5", "Other", "12"),
    ]
    check(
        review.backlog_by_description,
        "slmslf",
        [("", 2, -2, "U4", 1, 0.5), ("tea", 2, -20, "u2", 2, 1.0)],
        rows,
    )


def test_suggestions_require_exact_non_blank_description_match(check):
    blank_rows = [
        make_transaction("c3", "Cafe", " "),
        make_transaction("u4", "Other", " "),
    ]
    rows = [*REVIEWED, make_transaction("c2", "Cafe", "tea"), *blank_rows]
    check(review.suggest_from_same_description, "ssll", [("u2", "Cafe", 2, 4)], rows)


def test_word_in_exactly_one_percent_of_rows_is_frequent(check):
    texts = ["edge", "EDGE", "twice twice", *[None] * 197]
    rows = [make_transaction(f"u{i}", "Other", text) for i, text in enumerate(texts)]
    check(review.approx_frequent_unlabelled_words, "sl", [("edge", 2)], rows)


def test_class_without_words_has_no_weights_but_contributes_to_priors(check):
    rows = [
        make_transaction("t1", "Cafe", "tea TEA"),
        make_transaction("t2", "Fuel", "oil"),
        make_transaction("t3", "Bare", None),
    ]
    cafe_weights = (log(3 / 4), log(1 / 4), log(2 / 6))
    fuel_weights = (log(2 / 3), log(1 / 3), log(2 / 6))
    check(
        learning.naive_bayes_weights,
        "sslfff",
        [("Cafe", "tea", 2, *cafe_weights), ("Fuel", "oil", 1, *fuel_weights)],
        rows,
    )


def test_window_end_is_exclusive(check):
    rows = [
        make_transaction("t1", "Other", date="2022-01-10"),
        make_transaction("t2", None, date="2022-01-16 23:59:59.999999"),
    ]
    windows = {day: (1, 1, 1.0) for day in range(4, 10)} | {10: (2, 1, 0.5)}
    windows |= {day: (1, 0, 0.0) for day in range(11, 17)}
    check(
        streams.stream_unlabelled_rate,
        "dllf",
        [(date(2022, 1, day), *stats) for day, stats in windows.items()],
        rows,
    )


def test_self_training_learns_new_words_from_pseudo_labelled_rows(check):
    # Other1 has odds of 5 * 5. In the next pass "bun" has likelihoods 4/12 vs 1/7, so four occurrences pseudo-label Other2.
    texts_by_label = {
        "Cafe": ["tea " * 4],
        "Fuel": ["oil " * 4],
        "Other": ["tea tea bun bun bun", "bun " * 4, "unheard"],
    }
    rows = [
        make_transaction(f"{label}{n}", label, text)
        for label, texts in texts_by_label.items()
        for n, text in enumerate(texts, 1)
    ]
    odds = 3 / 2 * (7 / 3) ** 4
    expected = [
        ("Other1", "Cafe", 1, 25 / 26),
        ("Other2", "Cafe", 2, odds / (odds + 1)),
        ("Other3", None, None, None),
    ]
    check(learning.self_training, "ssif", expected, rows)
