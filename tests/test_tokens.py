"""Tests for subword tokenization and padding against a brute-force WordPiece reference."""

import pytest
from hypothesis import given, strategies
from hypothesis import settings as trials

from tests.support import (
    assert_same_rows,
    create_df,
    reference_wordpiece,
    select,
    stored,
)
from txlens.functions.wordpiece import WordPiece
from txlens.operators import tokens
from txlens.operators.examples import unlabelled_examples
from txlens.plans.datasets import model_ready_dataset
from txlens.queries import datasets as queries
from txlens.queries import review
from txlens.queries.views import REVIEWED_CTE, SCORED_CTE
from txlens.sources.tables import TRANSACTIONS, VOCABULARY

SMALL_VOCABULARY = (
    "[PAD] [UNK] [CLS] [SEP] [MASK] cafe fuel super ##market ##s # 12".split()
)
SMALL_IDS = {token: token_id for token_id, token in enumerate(SMALL_VOCABULARY)}


class ReferenceTokenization:
    """Expected label, subword tokens and input IDs for each transaction, computed without Spark."""

    def __init__(self, data_dir):
        self.data_dir = data_dir
        self.token_ids = dict(
            select(data_dir, "SELECT token, token_id FROM wordpiece_vocab")
        )
        rows = select(
            data_dir,
            "SELECT tx_id, rule_based_label, description FROM bank_transactions",
        )
        self.labels = {tx_id: label for tx_id, label, _ in rows}
        self.pieces = {
            tx_id: reference_wordpiece(text, self.token_ids) for tx_id, _, text in rows
        }

    def ids(self, tx_id):
        return [
            self.token_ids[piece]
            for piece in ["[CLS]", *self.pieces[tx_id][:510], "[SEP]"]
        ]

    def padded(self, tx_id, padded_length):
        input_ids = self.ids(tx_id)
        num_pad_tokens = padded_length - len(input_ids)
        return (
            input_ids + [self.token_ids["[PAD]"]] * num_pad_tokens,
            [1] * len(input_ids) + [0] * num_pad_tokens,
        )

    def batches(self, batch_size):
        unlabelled_ids = sorted(
            tx_id for tx_id, label in self.labels.items() if label == "Other"
        )
        for start in range(0, len(unlabelled_ids), batch_size):
            batch = unlabelled_ids[start : start + batch_size]
            max_length = max(len(self.ids(tx_id)) for tx_id in batch)
            yield from (
                (
                    tx_id,
                    start // batch_size,
                    max_length,
                    *self.padded(tx_id, max_length),
                )
                for tx_id in batch
            )


@pytest.fixture(scope="module", params=["awkward_dir", "medium_dir"])
def expected(request):
    return ReferenceTokenization(request.getfixturevalue(request.param))


def join_with_spaces(values):
    return " ".join(map(str, values))


def test_truncation_keeps_sep_token_and_padding_is_masked(spark):
    cases = [
        ("CAFÉ #12", [2, 5, 10, 11, 3, 0], [1, 1, 1, 1, 1, 0]),
        ("Supermarkets", [2, 7, 8, 9, 3, 0], [1, 1, 1, 1, 1, 0]),
        ("fuel superx", [2, 6, 1, 3, 0, 0], [1, 1, 1, 1, 0, 0]),
        ("", [2, 3, 0, 0, 0, 0], [1, 1, 0, 0, 0, 0]),
        (None, [2, 3, 0, 0, 0, 0], [1, 1, 0, 0, 0, 0]),
        ("fuel cafe supermarkets", [2, 6, 5, 7, 8, 3], [1, 1, 1, 1, 1, 1]),
    ]
    df = create_df(spark, "text string", [case[:1] for case in cases])
    padded = tokens.pad_to_multiple(df, WordPiece(spark, SMALL_IDS, max_length=6))
    assert_same_rows(
        padded.select("text", "input_ids", "attention_mask").collect(), cases
    )


FRAGMENTS = [
    "cafe",
    "CAFÉ",
    "Super",
    "market",
    "s",
    "12",
    "#",
    "x" * 50,
    " ",
    "\t",
    "\u00a0",
    "\u00ad",
    "\u0301",
    "星",
]
# A private-use character, plus punctuation, ideographs and a format character from recent Unicode versions.
FRAGMENTS += ["\uf8ff", "\u2e4f", "\U0002b820", "\U00030000", "\u0890"]


@trials(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    strategies.lists(
        strategies.lists(strategies.sampled_from(FRAGMENTS)).map("".join), min_size=50
    )
)
def test_tokenization_matches_reference_on_generated_text(spark, texts):
    df = create_df(spark, "text string", [(text,) for text in texts]).coalesce(1)
    actual = df.select("text", WordPiece(spark, SMALL_IDS).pieces()).collect()
    assert_same_rows(
        actual, [(text, reference_wordpiece(text, SMALL_IDS)) for text in texts]
    )


def test_rejects_vocabulary_missing_special_token(spark):
    with pytest.raises(ValueError, match=r"\[SEP\]"):
        WordPiece(
            spark,
            {
                token: token_id
                for token, token_id in SMALL_IDS.items()
                if token != "[SEP]"
            },
        )


def test_descriptions_are_tokenized(spark, expected):
    expected_rows = [
        (
            tx_id,
            join_with_spaces(pieces),
            len(pieces),
            join_with_spaces(expected.ids(tx_id)),
            len(pieces) > 510,
        )
        for tx_id, pieces in expected.pieces.items()
    ]
    assert any(truncated for *_, truncated in expected_rows)
    assert_same_rows(
        queries.tokenize_descriptions(spark, expected.data_dir).collect(), expected_rows
    )


def test_batches_are_padded_to_longest_sequence(spark, expected):
    expected_rows = [
        (*row[:3], join_with_spaces(row[3]), join_with_spaces(row[4]))
        for row in expected.batches(1000)
    ]
    assert_same_rows(
        queries.pad_batches(spark, expected.data_dir).collect(), expected_rows
    )


def test_batches_are_independent_of_partitioning(spark, awkward_dir, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    unlabelled = unlabelled_examples(TRANSACTIONS.load(spark, awkward_dir)).repartition(
        5
    )
    padded = tokens.pad_batches(
        unlabelled, WordPiece.from_table(VOCABULARY.load(spark, awkward_dir)), 7
    )
    actual = padded.select(
        "tx_id", "batch_no", "width", "input_ids", "attention_mask"
    ).collect()
    assert_same_rows(actual, ReferenceTokenization(awkward_dir).batches(7))


def test_vocabulary_coverage_counts_unknown_tokens_and_truncated_rows(spark, expected):
    def summarize_label(label):
        rows = [
            pieces
            for tx_id, pieces in expected.pieces.items()
            if expected.labels[tx_id] == label
        ]
        lengths = [len(pieces) for pieces in rows]
        unknown_count = sum(pieces.count("[UNK]") for pieces in rows)
        return (
            label,
            len(rows),
            sum(lengths),
            unknown_count,
            max(lengths),
            lengths.count(0),
            sum(n > 510 for n in lengths),
        )

    actual = queries.vocabulary_coverage(spark, expected.data_dir).collect()
    assert_same_rows(actual, map(summarize_label, set(expected.labels.values())))


def test_dataset_has_label_ids_and_unpadded_token_ids_for_every_labelled_row(
    spark, expected
):
    label_index = {
        row[0]: row[1] for row in select(expected.data_dir, queries.LABEL_INDEX_SQL)
    }
    actual = queries.model_ready_dataset(spark, expected.data_dir).collect()
    expected_rows = [
        (
            tx_id,
            label,
            label_index[label],
            join_with_spaces(expected.ids(tx_id)),
            len(expected.ids(tx_id)),
        )
        for tx_id, label in expected.labels.items()
        if label in label_index
    ]
    assert_same_rows(
        [(*row[:3], row.token_ids, row.n_tokens) for row in actual], expected_rows
    )
    assert sum(row.split == "test" for row in actual) == -(-len(expected_rows) // 10)
    assert all(row.n_tokens <= row.width <= 512 for row in actual)


def test_dataset_is_saved_with_padding_and_label_index(spark, awkward_dir, folder):
    model_ready_dataset(
        spark,
        TRANSACTIONS.path_in(awkward_dir),
        VOCABULARY.path_in(awkward_dir),
        folder,
    )
    expected = ReferenceTokenization(awkward_dir)
    for row in spark.read.parquet(f"{folder}/dataset").collect():
        assert (row.input_ids, row.attention_mask) == expected.padded(
            row.tx_id, row.width
        )
    label_index = stored(spark, f"{folder}/label_index").collect()
    assert_same_rows(label_index, select(awkward_dir, queries.LABEL_INDEX_SQL))


def test_review_queue_lists_pending_rows_with_suggestion_and_tokens(spark, expected):
    pending_sql = f"""
        WITH {REVIEWED_CTE}, {SCORED_CTE}
        SELECT tx_id, row_number() OVER (ORDER BY tx_id), description, suggested_label
        FROM unlabelled LEFT JOIN newest USING (tx_id) WHERE decided_label IS NULL"""
    expected_rows = [
        (*row, join_with_spaces(expected.pieces[row[0]]))
        for row in select(expected.data_dir, pending_sql)
    ]
    assert_same_rows(
        review.review_queue(spark, expected.data_dir).collect(), expected_rows
    )
