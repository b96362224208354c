"""Fitting many small models at once.

Batches and stream windows hold few samples, so a fit of one of them spends its
time on calls rather than on numbers.  Here the problems of one shape are
stacked and take the steps of :func:`marginflow.operators.solver.minimise`
together: Newton directions, each followed to its lowest point.  A problem
leaves the stack as soon as it has converged.  Losses and penalties with
corners are not stacked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

from marginflow.functions.objectives import MULTINOMIAL, margin_loss, margin_slopes, newton_direction, penalty_mask
from marginflow.operators.solver import ARMIJO, DECREMENT_TOL, MIN_ALPHA, ROUNDING, STEP_TOL

#: Numbers that the largest array of a stack may hold, about.
STACK_NUMBERS = 1 << 20


@dataclass
class Margins:
    """The samples of many two-sided problems: ``target`` is 1 or -1, and 0 in the rows that fill up short problems."""

    loss: str
    z: np.ndarray
    target: np.ndarray

    def part(self, at: np.ndarray) -> Margins:
        return Margins(self.loss, self.z[at], self.target[at])

    def scores(self, theta: np.ndarray) -> np.ndarray:
        return self.target * (self.z @ theta[:, :, None])[:, :, 0]

    def value(self, scores: np.ndarray) -> np.ndarray:
        return (margin_loss(self.loss, scores, 0.0)[0] * np.abs(self.target)).sum(axis=1)

    def slopes(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients and Hessians."""
        _, first, second = margin_loss(self.loss, scores, 0.0)
        return ((first * self.target)[:, None, :] @ self.z)[:, 0], self.z.transpose(0, 2, 1) @ (self.z * second[:, :, None])

    def along(self, scores: np.ndarray, change: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Two derivatives of the losses of problems ``at`` when their scores change so."""
        first, second = margin_slopes(self.loss, scores)
        return np.einsum("pn,pn->p", first, change), np.einsum("pn,pn,pn->p", second, change, change)


@dataclass
class Choices:
    """The samples of many multinomial problems: ``chosen`` marks each row's class, and none in filling rows."""

    z: np.ndarray
    chosen: np.ndarray

    def part(self, at: np.ndarray) -> Choices:
        return Choices(self.z[at], self.chosen[at])

    def scores(self, theta: np.ndarray) -> np.ndarray:
        return self.z @ theta.reshape(len(theta), self.chosen.shape[2], -1).transpose(0, 2, 1)

    def value(self, scores: np.ndarray) -> np.ndarray:
        top = scores.max(axis=2)
        losses = np.log(np.exp(scores - top[:, :, None]).sum(axis=2)) + top
        return (losses * self.chosen.any(axis=2) - (scores * self.chosen).sum(axis=2)).sum(axis=1)

    def slopes(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients and Hessians."""
        p = _shares(scores)
        count, n, k = p.shape
        q = self.z.shape[2]
        weights = -p[:, :, :, None] * p[:, :, None, :]
        np.einsum("pnaa->pna", weights)[:] += p
        squares = (self.z[:, :, :, None] * self.z[:, :, None, :]).reshape(count, n, q * q)
        h = (weights.reshape(count, n, k * k).transpose(0, 2, 1) @ squares).reshape(count, k, k, q, q)
        return (((p - self.chosen).transpose(0, 2, 1) @ self.z).reshape(count, k * q),
                h.transpose(0, 1, 3, 2, 4).reshape(count, k * q, k * q))

    def along(self, scores: np.ndarray, change: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Two derivatives of the losses of problems ``at`` when their scores change so."""
        p = _shares(scores)
        mean = np.einsum("pnk,pnk->pn", p, change)
        return (np.einsum("pnk,pnk->p", p - self.chosen[at], change),
                np.einsum("pnk,pnk->p", p, (change - mean[:, :, None]) ** 2))


def _shares(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=2, keepdims=True))
    return e / e.sum(axis=2, keepdims=True)


def directions(g: np.ndarray, h: np.ndarray, free_shift: np.ndarray | None) -> np.ndarray:
    """:func:`newton_direction` of every problem."""
    a = h if free_shift is None else h + np.outer(free_shift, free_shift)
    diagonal = np.einsum("pii->pi", a)
    diagonal = diagonal + 1e-13 * np.maximum(1.0, np.abs(diagonal).max(axis=1, keepdims=True))
    a = a.copy()
    np.einsum("pii->pi", a)[:] = diagonal
    try:
        return np.linalg.solve(a, -g[:, :, None])[:, :, 0]
    except np.linalg.LinAlgError:
        return np.stack([newton_direction(*one, free_shift) for one in zip(g, h, strict=True)])


def lowest_points(slope: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]], count: int,
                  near: float = 1e-7, max_steps: int = 200) -> np.ndarray:
    """Where ``count`` convex functions that fall at 0 are lowest; ``slope(a, at)`` has two derivatives of functions ``at``.

    Newton steps find the zero of the first derivative, within the bracket that its signs leave.  Each squares the error,
    so a step shorter than ``near`` is the last one.
    """
    lo, hi, a = np.zeros(count), np.full(count, np.inf), np.ones(count)
    at = np.arange(count)
    for _ in range(max_steps):
        here = a[at]
        first, second = slope(here, at)
        lo[at], hi[at] = np.where(first < 0.0, here, lo[at]), np.where(first < 0.0, hi[at], here)
        low, high = lo[at], hi[at]
        with np.errstate(divide="ignore", invalid="ignore"):
            new = here - first / second
        found = (first == 0.0) | (np.abs(new - here) <= near * np.maximum(1.0, here)) | (high - low <= 1e-13 * here)
        new = np.where(first == 0.0, here, new)
        inside = found | ((low < new) & (new < high))
        a[at] = np.where(inside, new, np.where(np.isinf(high), 2.0 * here, 0.5 * (low + high)))
        at = at[~found]
        if not len(at):
            break
    return a


def step_lengths(data: Margins | Choices, scores: np.ndarray, theta: np.ndarray, direction: np.ndarray, c: np.ndarray,
                 penalty: np.ndarray) -> np.ndarray:
    """How far to follow each direction to the lowest objective."""
    change = data.scores(direction)
    by_theta, by_direction = (theta * direction) @ penalty, direction ** 2 @ penalty

    def slope(a: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        moved = scores[at] + a.reshape(-1, *[1] * (scores.ndim - 1)) * change[at]
        first, second = data.along(moved, change[at], at)
        return by_theta[at] + a * by_direction[at] + c[at] * first, by_direction[at] + c[at] * second

    return lowest_points(slope, len(c))


def minimise_stack(data: Margins | Choices, c: np.ndarray, penalty: np.ndarray, free_shift: np.ndarray | None,
                   max_iter: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Parameters, objective, steps and convergence of ``penalty . theta^2 / 2 + c * loss`` for every problem."""
    count, q = len(c), len(penalty)
    thetas, objectives, steps, converged = np.zeros((count, q)), np.zeros(count), np.zeros(count, int), np.zeros(count, bool)
    own = np.arange(count)
    theta, direction = np.zeros((count, q)), np.zeros((count, q))
    f, gd, alpha, taken = np.full(count, np.inf), np.zeros(count), np.ones(count), np.zeros(count, int)
    while len(own):
        asked = theta + alpha[:, None] * direction
        scores = data.scores(asked)
        found = 0.5 * asked ** 2 @ penalty + c * data.value(scores)
        bound = np.where(np.isinf(f), np.inf, f + ARMIJO * alpha * gd + ROUNDING * np.maximum(1.0, np.abs(f)))
        higher = found > bound
        alpha = np.where(higher, 0.5 * alpha, alpha)
        stalled = higher & (alpha < MIN_ALPHA)
        new = np.flatnonzero(~higher)
        if len(new):
            theta[new], f[new] = asked[new], found[new]
            g, h = (data if len(new) == len(own) else data.part(new)).slopes(scores[new])
            g = penalty * asked[new] + c[new, None] * g
            h = c[new, None, None] * h
            np.einsum("pii->pi", h)[:] += penalty
            direction[new] = directions(g, h, free_shift)
            gd[new] = np.einsum("pi,pi->p", g, direction[new])
        stepped = ~higher | stalled
        taken += stepped
        small = stalled | (np.abs(direction).max(axis=1) <= STEP_TOL * np.maximum(1.0, np.abs(theta).max(axis=1))) | (
            -gd <= DECREMENT_TOL * np.maximum(1.0, np.abs(f)))
        ended = stepped & (small | (taken >= max_iter))
        if ended.any():
            at = own[ended]
            thetas[at], objectives[at], steps[at], converged[at] = theta[ended], f[ended], taken[ended], small[ended]
            left = np.flatnonzero(~ended)
            data = data.part(left)
            own, theta, direction, f, gd, alpha, taken, c, scores, higher = (
                v[left] for v in (own, theta, direction, f, gd, alpha, taken, c, scores, higher))
        new = np.flatnonzero(~higher)
        if len(new):
            alpha[new] = step_lengths(data if len(new) == len(own) else data.part(new), scores[new], theta[new], direction[new], c[new], penalty)
    return thetas, objectives, steps, converged


def fit_stack(z: np.ndarray, y: np.ndarray, n_classes: int, c: np.ndarray, loss: str, l2: float, penalise_intercept: bool,
              max_iter: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Weight rows (intercept last), objective, steps and convergence of one model for each group of samples.

    ``z`` has groups of samples with the constant 1 appended, ``y`` their class positions; rows that fill up short
    groups are zero and have position -1.  The margin losses have one weight row for two classes, else one for each.
    """
    count, _, q = z.shape
    if loss == MULTINOMIAL:
        mask = penalty_mask(n_classes * q, q - 1, penalise_intercept)
        shift = None if penalise_intercept else (1.0 - mask) / np.sqrt(n_classes)
        theta, *rest = minimise_stack(Choices(z, (y[:, :, None] == np.arange(n_classes)).astype(float)), c, l2 * mask, shift, max_iter)
        theta = theta.reshape(count, n_classes, q)
        theta[:, :, -1] -= theta[:, :, -1].mean(axis=1, keepdims=True)
        return theta, *rest
    positive = np.array([1]) if n_classes == 2 else np.arange(n_classes)
    target = np.where(y[:, None] == positive[:, None], 1.0, -1.0) * (y >= 0)[:, None]
    rows = len(positive)
    theta, objective, steps, converged = minimise_stack(
        Margins(loss, np.repeat(z, rows, axis=0), target.reshape(count * rows, -1)), np.repeat(c, rows),
        l2 * penalty_mask(q, q - 1, penalise_intercept), None, max_iter)
    return (theta.reshape(count, rows, q), objective.reshape(count, rows).sum(axis=1), steps.reshape(count, rows).max(axis=1),
            converged.reshape(count, rows).all(axis=1))


def stacks(width: np.ndarray, n_classes: np.ndarray, n: np.ndarray, several: bool) -> Iterator[np.ndarray]:
    """Groups that can be fitted together: of one width and number of classes, with about as many samples each."""
    if not len(n):
        return
    room = np.ceil(np.log2(np.maximum(n, 1)) * 4).astype(int)   # at most a fifth more rows than needed
    keys, place = np.unique(np.stack([width, n_classes, room]), axis=1, return_inverse=True)
    order = np.argsort(place, kind="stable")
    for own in np.split(order, np.cumsum(np.bincount(place, minlength=keys.shape[1]))[:-1]):
        q, k, rows = int(width[own[0]]) + 1, int(n_classes[own[0]]), int(n[own].max())
        numbers = q * k * max(q * k, rows * q) if several and k > 2 else k * q * max(q, rows)
        each = max(1, STACK_NUMBERS // numbers)
        yield from (own[i:i + each] for i in range(0, len(own), each))
