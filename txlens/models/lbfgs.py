"""L-BFGS over word vectors, stored in distributed blocks or, if small enough, in a single array.

The search direction is a linear combination of recent steps and gradients, and its coefficients depend only on
their inner products. Each block stores its own part of that history, which is written once and never shuffled,
so the driver collects about 200 values per block per iteration, regardless of vocabulary size.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple, TypeVar

import numpy as np
from pyspark import RDD

from txlens.models.word_blocks import map_blocks

log = logging.getLogger(__name__)

MEMORY = 8
PATIENCE = 5
# A step must achieve this fraction of the decrease predicted by its slope, or it is retried at a quarter of the size.
ARMIJO_CONSTANT = 1e-4


class ConvergenceError(RuntimeError):
    """Raised when an optimiser does not converge within its iteration limit."""


class BlockEvaluation(NamedTuple):
    """One block's ``vectors``, with their ``objective`` contribution, ``gradient`` and preconditioner (``scale``)."""

    vectors: np.ndarray
    objective: float
    gradient: np.ndarray
    scale: np.ndarray


class BlockParameters:
    """Distributed parameters, with one matrix per block of words.

    ``evaluate`` persists and returns each block's ``BlockEvaluation``. Its second argument lists the earlier
    evaluations that must be retained.
    """

    def __init__(
        self,
        evaluate: Callable[[RDD, Sequence[RDD]], RDD],
        vectors: RDD,
        history: Sequence[RDD] = (),
    ):
        self._evaluate = evaluate
        self.figures = evaluate(vectors, history)
        self._history = [*history[-MEMORY:], self.figures]
        block_results = map_blocks(_block_inner_products, *self._history).collect()
        self.products, self.objective = (
            np.sum(values, axis=0) for values in zip(*block_results)
        )

    def moved(
        self, step_coeffs: np.ndarray, grad_coeffs: np.ndarray
    ) -> BlockParameters:
        """Return the next iterate, with this step and the previous gradient in its history."""
        vectors = map_blocks(
            partial(_apply_block_step, [*step_coeffs, *grad_coeffs]), *self._history
        )
        return BlockParameters(self._evaluate, vectors, self._history)


class DenseParameters:
    """Local parameter matrix with one row per word. ``evaluate`` returns the objective, gradient and scale."""

    def __init__(
        self,
        evaluate: Callable[[np.ndarray], tuple[float, np.ndarray, np.ndarray]],
        vectors: np.ndarray,
        steps: Sequence[np.ndarray] = (),
        gradients: Sequence[np.ndarray] = (),
    ):
        self.objective, gradient, self._scale = evaluate(vectors)
        self._evaluate = evaluate
        self.vectors = vectors
        self._steps = steps
        self._gradients = [*gradients, gradient]
        self.products = np.array(
            [[np.vdot(vec, grad) for grad in self._gradients] for vec in self._basis()]
        )

    def moved(
        self, step_coeffs: np.ndarray, grad_coeffs: np.ndarray
    ) -> DenseParameters:
        """Return the next iterate, with this step and the previous gradient in its history."""
        step = sum(
            coeff * vec
            for coeff, vec in zip([*step_coeffs, *grad_coeffs], self._basis())
        )
        steps = [*self._steps, step][-MEMORY:]
        gradients = self._gradients[-MEMORY:]
        return DenseParameters(self._evaluate, self.vectors + step, steps, gradients)

    def _basis(self) -> Iterator[np.ndarray]:
        yield from self._steps
        yield from (self._scale * gradient for gradient in self._gradients)


Point = TypeVar("Point", BlockParameters, DenseParameters)


def minimise(point: Point, tolerance: float, max_iterations: int) -> Point:
    """Minimise a convex, non-negative objective, using its positive ``scale`` as a diagonal preconditioner.

    Stops once the total decrease over the last ``PATIENCE`` steps and the predicted decrease of the next step
    are both within ``tolerance``, relative to the objective.
    """
    objectives, step_size = [point.objective], 1.0
    for iteration in range(max_iterations):
        step_coeffs, grad_coeffs, slope = _direction(
            *np.split(point.products, [len(point.products) // 2])
        )
        improvement = (
            objectives[-PATIENCE - 1] - point.objective
            if len(objectives) > PATIENCE
            else np.inf
        )
        if max(improvement, -slope) <= tolerance * point.objective or slope > -1e-12:
            log.info(
                "converged to %.6f after %d iterations", point.objective, iteration
            )
            return point
        candidate = point.moved(step_size * step_coeffs, step_size * grad_coeffs)
        if candidate.objective <= point.objective + ARMIJO_CONSTANT * step_size * slope:
            point, step_size = candidate, 1.0
            objectives.append(point.objective)
        else:
            step_size /= 4
    raise ConvergenceError(
        f"the objective, now {point.objective:.6f}, has not settled in {max_iterations} iterations"
    )


def _direction(
    across: np.ndarray, scaled: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Compute the search direction with the L-BFGS two-loop recursion.

    ``across`` holds the inner products of the steps with the gradients, and ``scaled`` those of the scaled
    gradients with the gradients. Returns the step coefficients, the scaled gradient coefficients and the
    directional derivative along the resulting direction.
    """
    basis = np.eye(len(scaled))
    grad_diffs = np.diff(basis, axis=0)
    curvatures = np.sum(across * grad_diffs, axis=1)
    valid_indices = np.flatnonzero(curvatures > 0)
    grad_coeffs = -basis[-1]
    step_coeffs = np.zeros(len(across))
    alphas = np.zeros(len(across))
    for i in valid_indices[::-1]:
        alphas[i] = across[i] @ grad_coeffs / curvatures[i]
        grad_coeffs -= alphas[i] * grad_diffs[i]
    for i in valid_indices[-1:]:
        grad_coeffs *= curvatures[i] / (grad_diffs[i] @ scaled @ grad_diffs[i])
    for i in valid_indices:
        step_coeffs[i] = (
            alphas[i]
            - (grad_coeffs @ scaled + step_coeffs @ across)
            @ grad_diffs[i]
            / curvatures[i]
        )
    return (
        step_coeffs,
        grad_coeffs,
        float((grad_coeffs @ scaled + step_coeffs @ across)[-1]),
    )


def _block_basis(history: Sequence[BlockEvaluation]) -> Iterator[np.ndarray]:
    yield from (
        current.vectors - previous.vectors
        for previous, current in zip(history, history[1:])
    )
    yield from (history[-1].scale * evaluation.gradient for evaluation in history)


def _block_inner_products(*history: BlockEvaluation) -> tuple[np.ndarray, float]:
    products = [
        [np.vdot(vec, evaluation.gradient) for evaluation in history]
        for vec in _block_basis(history)
    ]
    return np.array(products), history[-1].objective


def _apply_block_step(
    factors: Sequence[float], *history: BlockEvaluation
) -> np.ndarray:
    return history[-1].vectors + sum(
        coeff * vec for coeff, vec in zip(factors, _block_basis(history))
    )
