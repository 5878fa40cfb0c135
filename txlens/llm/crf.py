"""A linear-chain conditional random field (CRF) for word labelling, vectorised across sequences."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from txlens.llm.arrays import sizes_to_offsets, flatten_text_bytes, expand_ranges

HASH_BITS = 18
MAX_NGRAM_LENGTH = 3
MAX_AFFIX_LENGTH = 3

_WORD_BATCH_SIZE = 4096
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Features:
    """Sparse word features stored as parallel index arrays: ``word[i]`` has feature ``number[i]``."""

    n_words: int
    word: np.ndarray
    number: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, lexicons: Sequence[pa.Array]) -> Features:
        """Extract hashed character n-grams, prefixes and suffixes, plus a membership feature per lexicon."""
        chars = np.frombuffer(
            flatten_text_bytes(words)[0].tobytes().decode().encode("utf-32-le"),
            np.uint32,
        )
        word_lengths = pc.utf8_length(words).to_numpy()
        offsets = sizes_to_offsets(word_lengths)
        char_to_word = np.repeat(np.arange(len(words)), word_lengths)
        hashed_features = []
        ngram_hashes = np.zeros(len(chars) + 1, np.uint64)
        for length in range(
            1, min(max(MAX_NGRAM_LENGTH, MAX_AFFIX_LENGTH), len(chars)) + 1
        ):
            ngram_hashes = (ngram_hashes[:-1] + chars[length - 1 :]) * _MULTIPLIER
            if length <= MAX_NGRAM_LENGTH:
                valid_starts = np.flatnonzero(
                    char_to_word[: len(ngram_hashes)] == char_to_word[length - 1 :]
                )
                hashed_features.append(
                    (char_to_word[valid_starts], ngram_hashes[valid_starts])
                )
            if length <= MAX_AFFIX_LENGTH:
                word_ids = np.flatnonzero(word_lengths >= length)
                hashed_features.append(
                    (
                        word_ids,
                        (ngram_hashes[offsets[word_ids]] + ord("^")) * _MULTIPLIER,
                    )
                )
                hashed_features.append(
                    (
                        word_ids,
                        (ngram_hashes[offsets[word_ids + 1] - length] + ord("$"))
                        * _MULTIPLIER,
                    )
                )
        features = [
            (ids, (hashes >> 64 - HASH_BITS).view(np.int64))
            for ids, hashes in hashed_features
        ]
        for label, lexicon in enumerate(lexicons):
            matched_ids = np.flatnonzero(pc.is_in(words, value_set=lexicon))
            features.append(
                (matched_ids, np.full(len(matched_ids), (1 << HASH_BITS) + label))
            )
        return cls(len(words), *map(np.concatenate, zip(*features)))


class ChainCrf:
    """A linear-chain CRF with per-label feature weights, transition weights and one lexicon per label."""

    def __init__(self, lexicons: Sequence[pa.Array]):
        self.lexicons = list(lexicons)
        self.weights = np.zeros(
            (len(lexicons), (1 << HASH_BITS) + len(lexicons)), np.float32
        )
        self.transitions = np.zeros((len(lexicons), len(lexicons)), np.float32)

    def marginals(self, words: pa.DictionaryArray, lengths: np.ndarray) -> np.ndarray:
        """Return each word's marginal label probabilities, for concatenated sequences of the given ``lengths``."""
        batches = (
            words.dictionary.slice(i, _WORD_BATCH_SIZE)
            for i in range(0, len(words.dictionary), _WORD_BATCH_SIZE)
        )
        potentials = np.concatenate(
            [self._potentials(Features.of(batch, self.lexicons)) for batch in batches]
        )
        return forward_backward(
            potentials, words.indices.to_numpy(), lengths, np.exp(self.transitions)
        )[0]

    def fit(
        self,
        batches: Sequence[tuple[pa.DictionaryArray, np.ndarray, np.ndarray]],
        lr: float,
        weight_decay: float,
    ) -> None:
        """Maximise the conditional likelihood with AdaGrad, taking one step per ``(words, labels, lengths)`` batch."""
        accumulators = [
            np.full_like(self.weights, 1.0),
            np.full_like(self.transitions, 1.0),
        ]
        for batch in batches:
            for params, grad, sum_sq in zip(
                (self.weights, self.transitions), self.gradients(*batch), accumulators
            ):
                grad += weight_decay * params
                sum_sq += grad**2
                params -= lr * grad / np.sqrt(sum_sq)

    def gradients(
        self, words: pa.DictionaryArray, labels: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the negative log-likelihood gradients: expected minus observed feature and transition counts."""
        features = Features.of(words.dictionary, self.lexicons)
        ids = words.indices.to_numpy()
        errors, transition_grad = forward_backward(
            self._potentials(features), ids, lengths, np.exp(self.transitions)
        )
        errors[np.arange(len(labels)), labels] -= 1
        next_positions = expand_ranges(sizes_to_offsets(lengths)[:-1] + 1, lengths - 1)
        np.subtract.at(
            transition_grad, (labels[next_positions - 1], labels[next_positions]), 1
        )
        word_errors = (
            np.bincount(ids, column, features.n_words) for column in errors.T
        )
        weight_grad = [
            np.bincount(features.number, row[features.word], self.weights.shape[1])
            for row in word_errors
        ]
        return np.array(weight_grad, np.float32), transition_grad

    def _potentials(self, features: Features) -> np.ndarray:
        scores = np.array(
            [
                np.bincount(features.word, row[features.number], features.n_words)
                for row in self.weights
            ]
        )
        return np.ascontiguousarray(np.exp(scores - scores.max(axis=0)).T, np.float32)


def forward_backward(
    potentials: np.ndarray,
    word_ids: np.ndarray,
    lengths: np.ndarray,
    transitions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal label probabilities at each position and the expected count of each transition.

    ``potentials[word_ids[i]]`` holds the unary factors for position i. Sequences are packed in time-major
    order, longest first, so each step of the recursion is one contiguous slice across all sequences.
    """
    sort_order = np.argsort(-lengths, kind="stable")
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    offsets = sizes_to_offsets(batch_sizes)
    packed_index = offsets[expand_ranges(np.zeros_like(lengths), lengths)] + np.repeat(
        np.argsort(sort_order), lengths
    )
    packed_ids = np.empty_like(word_ids)
    packed_ids[packed_index] = word_ids
    factors = potentials.take(packed_ids, axis=0)
    ones = np.ones((len(transitions), 1), potentials.dtype)
    starts = offsets.tolist()
    steps = list(zip(starts, starts[1:], batch_sizes[1:].tolist()))

    belief = factors / (factors @ ones)
    for prev, start, size in steps:
        prior = belief[prev : prev + size] @ transitions
        joint = prior * factors[start : start + size]
        belief[start : start + size] = joint / (joint @ ones)
        factors[start : start + size] = prior
    # The forward pass stored its priors in ``factors``. The backward pass smooths by the posterior-to-prior ratio.
    pair_sums = np.zeros_like(transitions)
    for prev, start, size in reversed(steps):
        ratio = belief[start : start + size] / factors[start : start + size]
        prev_belief = belief[prev : prev + size]
        pair_sums += prev_belief.T @ ratio
        prev_belief *= ratio @ transitions.T
    belief /= belief @ ones
    return belief.take(packed_index, axis=0), pair_sums * transitions
