"""Test proposing and applying keyword rules, and detecting conflicts among existing rules."""

from tests.support import make_decision, create_df, make_transaction
from txlens.operators import rules
from txlens.sources.tables import DECISIONS, EXAMPLES, TRANSACTIONS


def test_rule_is_proposed_when_nine_of_ten_decisions_agree_but_not_eight_of_nine(spark):
    reviewed = (
        [("tea", "Cafe")] * 9
        + [("tea", "Fuel")]
        + [("bar", "Cafe")] * 8
        + [("bar", "Fuel")]
    )
    rows = [
        make_transaction(f"t{n}", "Other", text) for n, (text, _) in enumerate(reviewed)
    ]
    rows += [
        make_transaction("a", "Cafe"),
        make_transaction("b", "Fuel"),
        make_transaction("c", "Other", "TEA tea bar"),
    ]
    decisions = [
        make_decision(f"t{n}", label, n) for n, (_, label) in enumerate(reviewed)
    ]
    proposed = rules.propose_label_rules(
        create_df(spark, TRANSACTIONS, rows), create_df(spark, DECISIONS, decisions)
    )
    assert proposed.collect() == [("tea", "Cafe", 10, 9, 1)]


def test_applies_rule_with_highest_support_and_flags_conflicts(spark):
    rule_rows = [("tea", "Cafe", 5), ("room", "Cafe", 5), ("petrol", "Fuel", 9)]
    texts = ["Tea Room", "tea at the PETROL station", "teapot", None]
    examples = create_df(
        spark, EXAMPLES, [(f"t{n}", "Other", text) for n, text in enumerate(texts)]
    )
    applied = rules.apply_label_rules(
        examples,
        create_df(spark, "word string, label_string string, agreeing long", rule_rows),
    )
    assert sorted(applied.collect()) == [
        ("t0", "Cafe", "room", False),
        ("t1", "Fuel", "petrol", True),
    ]


def test_conflict_detection_ignores_case_numbers_and_texts_without_letters(spark):
    labelled = [
        ("Cafe", "CORNER #1"),
        ("Cafe", "corner"),
        ("Fuel", "Corner 22"),
        ("Cafe", None),
        ("Fuel", "12"),
    ]
    examples = create_df(
        spark, EXAMPLES, [(f"t{n}", *row) for n, row in enumerate(labelled)]
    )
    assert rules.find_conflicting_labels(examples).collect() == [
        ("corner", 2, 3, "Cafe", 1)
    ]
