"""Test models against brute-force reference implementations and with tables too large to broadcast."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.support import (
    assert_matches_sql,
    create_df,
    get_physical_plan,
    select,
    stored,
    split_words,
)
from txlens.functions import text
from txlens.models import (
    lbfgs,
    naive_bayes,
    semi_supervised,
    softmax,
    topics,
    word_vectors,
)
from txlens.models.categoriser import Categoriser, unpack_classification
from txlens.operators.examples import (
    class_names,
    labelled_examples,
    unlabelled_examples,
)
from txlens.plans.labelling import cluster_unlabelled
from txlens.plans.training import WEIGHT_DECAYS
from txlens.queries import learning
from txlens.queries.datasets import LABELLED_SNAPSHOT_SQL, UNLABELLED_SNAPSHOT_SQL
from txlens.session import run_concurrently
from txlens.sources.tables import EXAMPLES, TRANSACTIONS

TRAINING_ROWS = [
    ("t1", "Cafe", "tea room"),
    ("t2", "Cafe", "TEA"),
    ("t3", "Utilities", "power bill"),
]


@pytest.fixture
def without_broadcasts(monkeypatch, settings):
    def disable_broadcasts():
        monkeypatch.setattr(word_vectors, "BROADCAST_BYTES", 2000)
        monkeypatch.setattr(word_vectors, "COMMON_WORD_SAMPLE", 0.5)
        settings("spark.sql.autoBroadcastJoinThreshold", "-1")

    return disable_broadcasts


class DenseSoftmax:
    """Dense NumPy reference implementation of the softmax objective over all labelled rows."""

    def __init__(self, data_dir, weight_decay=0.01, min_word_rows=5):
        rows = [
            (label, Counter(split_words(text)))
            for _, label, text in select(data_dir, LABELLED_SNAPSHOT_SQL)
        ]
        doc_freq = Counter(word for _, bag in rows for word in bag)
        self.words = [
            "",
            *sorted(word for word, count in doc_freq.items() if count >= min_word_rows),
        ]
        self.labels = sorted({label for label, _ in rows})
        self.counts = np.array(
            [[bag[word] if word else 1 for word in self.words] for _, bag in rows],
            float,
        )
        self.truth = np.array(
            [[label == name for name in self.labels] for label, _ in rows], float
        )
        self.decay = weight_decay * np.array([[word != ""] for word in self.words])

    def objective_and_gradient(self, weights):
        logits = self.counts @ weights
        log_p = logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
        objective = (
            -(log_p * self.truth).sum(axis=1).mean()
            + (self.decay * weights**2).sum() / 2
        )
        return (
            objective,
            self.counts.T @ (np.exp(log_p) - self.truth) / len(logits)
            + self.decay * weights,
        )

    def minimum(self):
        """Estimate the minimum by accelerated gradient descent, preconditioned with an upper bound of the Hessian."""
        hessian_bound = self.counts.T @ self.counts / len(self.counts) / 2 + np.diag(
            self.decay[:, 0]
        )
        preconditioner = np.linalg.inv(hessian_bound)
        weights = np.zeros((len(self.words), len(self.labels)))
        lookahead = weights
        for step in range(300):
            updated = (
                lookahead - preconditioner @ self.objective_and_gradient(lookahead)[1]
            )
            weights, lookahead = updated, updated + step / (step + 3) * (
                updated - weights
            )
        return self.objective_and_gradient(weights)[0]

    def objective(self, coefficients):
        assert len(coefficients) == len(self.words) * len(self.labels)
        weights = np.array(
            [
                [coefficients[label, word] for label in self.labels]
                for word in self.words
            ]
        )
        return self.objective_and_gradient(weights)[0]


def test_reloaded_model_matches_fitted_predictions(spark, awkward_dir, folder):
    transactions = TRANSACTIONS.load(spark, awkward_dir)
    labelled = labelled_examples(transactions)
    unlabelled = unlabelled_examples(transactions)
    fitted = naive_bayes.fit(labelled, class_names(labelled)[::-1])
    fitted.save(folder)
    reloaded = Categoriser.load(spark.newSession(), folder)
    assert (reloaded.labels, reloaded.splitter) == (fitted.labels, fitted.splitter)
    assert sorted(reloaded.classify(unlabelled).collect()) == sorted(
        fitted.classify(unlabelled).collect()
    )
    assert "Exchange" not in get_physical_plan(reloaded.classify(unlabelled))


def test_sort_merge_join_scores_exactly_match_broadcast_scores(
    spark, awkward_dir, without_broadcasts
):
    labelled = labelled_examples(TRANSACTIONS.load(spark, awkward_dir))
    counts = naive_bayes.WordCounts.of(labelled, class_names(labelled), text.words)
    broadcast_rows = sorted(counts.model().classify(labelled).collect())
    without_broadcasts()
    joined = counts.model().classify(labelled)
    assert "SortMergeJoin [word" in get_physical_plan(joined)
    assert sorted(joined.collect()) == broadcast_rows


def test_label_propagation_matches_sql_without_broadcasts(
    spark, awkward_dir, without_broadcasts
):
    without_broadcasts()
    assert_matches_sql(
        learning.propagate_labels(spark, awkward_dir),
        awkward_dir,
        learning.PROPAGATE_LABELS_SQL,
    )


def test_class_without_training_rows_keeps_index_but_is_never_predicted(spark):
    model = naive_bayes.fit(
        create_df(spark, EXAMPLES, TRAINING_ROWS), ["Cafe", "Absent", "Utilities"]
    )
    texts = ["POWER Bill", "power bill", "unheard of", None, "tea room " * 5000]
    scored = unpack_classification(
        model.classify(
            create_df(
                spark, EXAMPLES, [(f"u{n}", "Other", t) for n, t in enumerate(texts)]
            )
        )
    )
    upper, lower, unseen, empty, long = (row[3:] for row in sorted(scored.collect()))
    assert upper == lower and upper[0] == "Utilities"
    assert unseen == empty == ("Cafe", pytest.approx(3 / 5))
    assert long[0] == "Cafe"


def test_class_ties_resolve_to_smallest_label(spark):
    labelled = create_df(
        spark, EXAMPLES, [("t1", "b", "shop"), ("t2", "B", "shop"), ("t3", "é", "shop")]
    )
    unlabelled = create_df(spark, EXAMPLES, [("u1", "Other", "shop")])
    for suggest in (naive_bayes.baseline_suggestions, semi_supervised.propagate_labels):
        assert suggest(labelled, unlabelled).collect() == [
            ("u1", "B", pytest.approx(1 / 3))
        ]


def test_without_labelled_rows_suggestions_are_null_and_training_fails(spark):
    labelled = create_df(spark, EXAMPLES, [])
    unlabelled = create_df(spark, EXAMPLES, [("u1", "Other", "shop")])
    for suggest in (
        naive_bayes.baseline_suggestions,
        semi_supervised.self_training,
        semi_supervised.propagate_labels,
    ):
        assert set(suggest(labelled, unlabelled).first()) == {"u1", None}
    with pytest.raises(ValueError, match="no labelled rows"):
        naive_bayes.fit(labelled, ["Cafe"])


@pytest.mark.parametrize("tables", ["awkward_dir", "small_dir"])
def test_softmax_weights_minimise_objective(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    coefficients = {
        row[:2]: row.weight
        for row in learning.softmax_regression_weights(spark, data_dir).collect()
    }
    dense = DenseSoftmax(data_dir)
    assert dense.objective(coefficients) <= 1.002 * dense.minimum()


def test_softmax_fits_full_vocabulary_at_every_weight_decay(spark, small_dir):
    labelled = labelled_examples(TRANSACTIONS.load(spark, small_dir))
    data = softmax.TrainingSet.of(
        labelled, class_names(labelled), text.words, min_word_rows=2
    )
    models = run_concurrently(
        spark, lambda decay: softmax.fit_to_convergence(data, decay), WEIGHT_DECAYS
    )
    for decay, model in zip(WEIGHT_DECAYS, models):
        dense, rows = (
            DenseSoftmax(small_dir, decay, min_word_rows=2),
            model.weights.table.collect(),
        )
        coefficients = {
            (label, word): weight
            for word, vector in rows
            for label, weight in zip(model.labels, vector)
        }
        assert (
            len(dense.words) > 512
            and dense.objective(coefficients) <= 1.005 * dense.minimum()
        )
    with pytest.raises(lbfgs.ConvergenceError):
        softmax.fit_to_convergence(data, max_iterations=1)


def test_distributed_weights_match_array_weights(spark, monkeypatch):
    def fit_weights():
        rows = softmax.fit_to_convergence(data, tolerance=0.2).weights.table.collect()
        return np.array([vector for _, vector in sorted(rows)])

    data = softmax.TrainingSet.of(
        create_df(spark, EXAMPLES, TRAINING_ROWS), ["Cafe", "Utilities"]
    )
    monkeypatch.setattr(lbfgs, "MEMORY", 2)
    monkeypatch.setattr(lbfgs, "PATIENCE", 3)
    array_weights = fit_weights()
    monkeypatch.setattr(word_vectors, "BROADCAST_BYTES", 100)
    assert fit_weights() == pytest.approx(array_weights)


def test_epoch_reduces_objective_without_broadcasts(
    spark, awkward_dir, without_broadcasts
):
    without_broadcasts()
    labelled = labelled_examples(TRANSACTIONS.load(spark, awkward_dir))
    dense = DenseSoftmax(awkward_dir)
    data = softmax.TrainingSet.of(labelled, dense.labels, text.words, min_word_rows=5)

    def compute_objective(model):
        rows = model.weights.table.collect()
        return dense.objective(
            {
                (name, word): w
                for word, vector in rows
                for name, w in zip(dense.labels, vector)
            }
        )

    initial_model = softmax.initialise_model(data)
    epoch = softmax.run_epoch(initial_model, data, weight_decay=0.01)
    assert epoch.figures.groupBy().sum("objective").first()[0] == pytest.approx(
        compute_objective(initial_model)
    )
    assert compute_objective(epoch.model) < compute_objective(initial_model)


def test_softmax_weights_stay_finite_with_single_class(spark):
    model = softmax.fit_to_convergence(
        softmax.TrainingSet.of(create_df(spark, EXAMPLES, TRAINING_ROWS[:2]), ["Cafe"])
    )
    assert dict(model.weights.table.collect()) == {
        "": [0.0],
        "tea": [0.0],
        "room": [0.0],
    }


def test_clusters_meet_purity_threshold_and_have_summaries(spark, medium_dir, folder):
    assignments = dict(
        cluster_unlabelled(spark, TRANSACTIONS.path_in(medium_dir), folder).collect()
    )
    assert set(assignments.values()) <= {None, *range(50)}
    label_counts = defaultdict(Counter)
    latest_labels_sql = "SELECT tx_id, arg_max_null(label_string, decision_seq) FROM review_decisions GROUP BY tx_id"
    for tx_id, label in select(medium_dir, latest_labels_sql):
        if assignments.get(tx_id) is not None:
            label_counts[assignments[tx_id]][label] += 1
    assert sum(max(c.values()) for c in label_counts.values()) >= 0.6 * sum(
        c.total() for c in label_counts.values()
    )

    clusters = stored(spark, f"{folder}/clusters").collect()
    sizes = Counter(
        cluster_no for cluster_no in assignments.values() if cluster_no is not None
    )
    assert {row.cluster_no: row.transactions for row in clusters} == sizes
    assert any(
        set((row.telling_words or [])[:3]) == {"atm", "cash", "out"} for row in clusters
    )


def test_rows_with_same_words_share_cluster_and_only_rows_without_words_are_unassigned(
    spark, awkward_dir, without_broadcasts
):
    without_broadcasts()
    unlabelled = unlabelled_examples(TRANSACTIONS.load(spark, awkward_dir))
    assigned = (
        topics.fit(unlabelled, clusters=6, iterations=1).assign(unlabelled).collect()
    )
    assert len(assigned) == len(select(awkward_dir, UNLABELLED_SNAPSHOT_SQL))
    clusters = {(tuple(split_words(row.text)), row.cluster_no) for row in assigned}
    assert len(clusters) == len(dict(clusters))
    assert all((cluster_no is None) == (not words) for words, cluster_no in clusters)


def test_high_volume_merchant_gets_own_cluster(spark):
    shops = ["megamart"] * 4 + [f"shop{letter}" for letter in "abcdefghijklmnop"]
    rows = [
        (f"u{n}", "Other", f"card purchase {shops[n % 20]} {n}") for n in range(400)
    ]
    unlabelled = create_df(spark, EXAMPLES, rows)
    assigned = topics.fit(unlabelled, clusters=8).assign(unlabelled).collect()
    megamart_clusters, other_clusters = (
        {row.cluster_no for row in assigned if ("megamart" in row.text) == is_megamart}
        for is_megamart in (True, False)
    )
    assert len(megamart_clusters) == 1 and not megamart_clusters & other_clusters
