"""A linear-chain conditional random field (CRF) for binary sequence labelling.

The score of a label sequence is the sum of the feature weights of its positive items, minus a penalty for each label
change between adjacent items. With two labels, this is as expressive as a full transition matrix.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

_MAX_LOG_ODDS = 50.0
# The loss is almost linear far from the optimum, so an unbounded step would push the weights to the clipping limit.
_MAX_WEIGHT_CHANGE = 3.0


@dataclass(frozen=True)
class SequenceBatch:
    """Concatenated sequences with one row per item. ``first`` flags sequence starts, ``values`` holds numeric features
    and ``indicators`` holds indicator feature indices. Index 0 is reserved for unknown features and has no weight.
    """

    first: np.ndarray
    values: np.ndarray
    indicators: np.ndarray

    @classmethod
    def numeric(cls, first: np.ndarray, values: np.ndarray) -> SequenceBatch:
        """Create a batch with numeric features only."""
        return cls(first, values, np.empty((len(first), 0), np.int32))


@dataclass(frozen=True)
class Crf:
    """A fitted CRF model."""

    bias: float
    switch_cost: float
    value_weights: np.ndarray
    indicator_weights: np.ndarray

    def scores(self, batch: SequenceBatch) -> np.ndarray:
        """Return each item's unary score for the positive label."""
        scores = self.bias + batch.values @ self.value_weights
        for feature_ids in batch.indicators.T:
            scores += self.indicator_weights[feature_ids]
        return np.clip(scores, -_MAX_LOG_ODDS, _MAX_LOG_ODDS)

    def marginals(self, batch: SequenceBatch) -> np.ndarray:
        """Return each item's marginal probability of the positive label."""
        return _ForwardBackward(self, batch).marginals

    def loss_and_gradient(
        self, batch: SequenceBatch, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood of ``labels`` and its gradient, ordered like this class's fields."""
        forward_backward = _ForwardBackward(self, batch)
        switches = np.count_nonzero((labels != np.roll(labels, 1)) & ~batch.first)
        errors = forward_backward.marginals - labels
        indicator_grad = np.zeros(len(self.indicator_weights))
        for feature_ids in batch.indicators.T:
            indicator_grad[1:] += np.bincount(feature_ids, errors, len(indicator_grad))[
                1:
            ]
        gradient = [
            [errors.sum(), switches - forward_backward.expected_switches()],
            errors @ batch.values,
            indicator_grad,
        ]
        loss = (
            forward_backward.log_partition()
            - forward_backward.scores[labels].sum()
            + self.switch_cost * switches
        )
        return loss, np.concatenate(gradient)


def fit_crf(
    examples: Sequence[tuple[SequenceBatch, np.ndarray]],
    indicators: int = 1,
    l2: float = 1.0,
    iterations: int = 100,
) -> Crf:
    """Fit a CRF by L2-regularized maximum likelihood.

    ``examples`` must hold at least one (batch, labels) pair. If no label is positive, the model always predicts negative.
    """
    num_numeric = examples[0][0].values.shape[1]
    if not any(labels.any() for _, labels in examples):
        return Crf(-_MAX_LOG_ODDS, 0.0, np.zeros(num_numeric), np.zeros(indicators))

    def build_crf(weights: np.ndarray) -> Crf:
        switch_cost = np.clip(weights[1], -_MAX_LOG_ODDS, _MAX_LOG_ODDS)
        return Crf(
            weights[0],
            switch_cost,
            weights[2 : 2 + num_numeric],
            weights[2 + num_numeric :],
        )

    # Precondition by the inverse square root of feature frequency so rare and common features converge at similar rates.
    feature_frequency = np.full(2 + num_numeric + indicators, 4 * l2)
    for batch, labels in examples:
        counts = np.bincount(batch.indicators[labels].ravel(), minlength=indicators)
        feature_frequency += np.concatenate(
            [[labels.sum()] * 2, np.square(batch.values[labels]).sum(axis=0), counts]
        )
    scale = feature_frequency**-0.5

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params * scale
        losses, gradients = zip(
            *(build_crf(weights).loss_and_gradient(*example) for example in examples)
        )
        return (
            sum(losses) + l2 / 2 * weights @ weights,
            (sum(gradients) + l2 * weights) * scale,
        )

    return build_crf(
        _minimize_lbfgs(objective, _MAX_WEIGHT_CHANGE / scale, iterations) * scale
    )


class _ForwardBackward:
    """The forward-backward algorithm on positive-to-negative odds, which need no rescaling at any sequence length."""

    def __init__(self, crf: Crf, batch: SequenceBatch) -> None:
        self.scores = crf.scores(batch)
        self._first = batch.first
        # A zero-cost transition into a sequence's first item makes it independent of the previous sequence.
        self._switch_in = np.where(batch.first, 1.0, np.exp(-crf.switch_cost))
        self._switch_out = np.roll(self._switch_in, -1)
        unary = np.exp(self.scores)
        self._forward = _solve_recurrence(
            unary, unary * self._switch_in, self._switch_in
        )
        backward = _solve_recurrence(
            unary[::-1], (unary * self._switch_out)[::-1], self._switch_out[::-1]
        )[::-1]
        odds = self._forward * backward / unary
        self.marginals = odds / (1 + odds)

    def log_partition(self) -> float:
        return np.log1p(self._forward * self._switch_out).sum()

    def expected_switches(self) -> float:
        prev_odds = np.roll(self._forward, 1)
        switch = self._switch_in
        to_positive = self.marginals * switch / (switch + prev_odds)
        to_negative = (
            (1 - self.marginals) * switch * prev_odds / (1 + switch * prev_odds)
        )
        return (to_positive + to_negative).sum(where=~self._first)


def _solve_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Solve ``x[t] = (a[t] x[t-1] + b[t]) / (c[t] x[t-1] + 1)`` with initial value ``x[-1] = 0``.

    Two consecutive steps compose into one of the same form, so a prefix scan needs only O(log n) array operations.
    """
    x = b.copy()
    if len(x) > 1:
        (a0, a1), (b0, b1), (c0, c1) = (
            (coeffs[:-1:2], coeffs[1::2]) for coeffs in (a, b, c)
        )
        scale = 1 / (c1 * b0 + 1)
        x[1::2] = _solve_recurrence(
            (a1 * a0 + b1 * c0) * scale, (a1 * b0 + b1) * scale, (c1 * a0 + c0) * scale
        )
        x[2::2] = (a[2::2] * x[1:-1:2] + b[2::2]) / (c[2::2] * x[1:-1:2] + 1)
    return x


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    max_step: np.ndarray,
    iterations: int,
) -> np.ndarray:
    """Run L-BFGS with backtracking line search from the origin, stopping once five steps improve the loss by <= 0.1%."""
    params = np.zeros(len(max_step))
    loss, gradient = objective(params)
    recent_losses = deque([np.inf], maxlen=5)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=20)
    for _ in range(iterations):
        step, alphas = -gradient, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ step / (param_delta @ grad_delta))
            step -= alphas[-1] * grad_delta
        if history:
            param_delta, grad_delta = history[-1]
            step *= param_delta @ grad_delta / (grad_delta @ grad_delta)
        for (param_delta, grad_delta), alpha in zip(history, reversed(alphas)):
            step += (
                alpha - grad_delta @ step / (param_delta @ grad_delta)
            ) * param_delta
        step /= max(1, np.abs(step / max_step).max())
        while (trial := objective(params + step))[0] > loss + 1e-4 * gradient @ step:
            step /= 4
        if step @ (trial[1] - gradient) > 0:
            history.append((step, trial[1] - gradient))
        recent_losses.append(loss)
        params, (loss, gradient) = params + step, trial
        if recent_losses[0] - loss <= 1e-3 * loss:
            break
    return params
