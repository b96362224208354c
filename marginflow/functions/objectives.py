"""Loss terms of the linear classifiers, as sums over samples.

Every model is fitted by minimising ``reg(theta) + C * sum_i loss_i(theta)``.
The data part is a plain sum over samples, so it can be summed per
partition and then across partitions: :func:`data_stats` returns the value,
gradient and (generalised) Hessian of that sum for one block of rows.  The
penalty is added once, by :func:`penalty_stats`, where the parameters live.

Parameters are laid out row-wise: a one-vs-rest or binomial problem has one
row ``[w_0 .. w_{d-1}, b]``; a multinomial problem has one such row per
class, flattened in class order.
"""

from __future__ import annotations

import numpy as np

# Loss names understood by data_stats.
SQUARED_HINGE = "squared_hinge"
HINGE = "hinge"
LOGISTIC = "logistic"
MULTINOMIAL = "multinomial"


def with_intercept(x: np.ndarray) -> np.ndarray:
    """Append the constant 1 column that carries the intercept."""
    return np.hstack([x, np.ones((x.shape[0], 1))])


def _hinge_pieces(m: np.ndarray, smooth: float):
    """Value, first and second derivative in the margin of the smoothed hinge.

    The hinge ``max(0, 1 - m)`` is rounded off on ``(1 - smooth, 1)`` by a
    parabola, which makes Newton steps possible; as ``smooth`` shrinks the
    minimiser approaches the one of the plain hinge.
    """
    gap = 1.0 - m
    if smooth <= 0.0:
        return np.maximum(gap, 0.0), np.where(gap > 0, -1.0, 0.0), np.zeros_like(m)
    lin = gap >= smooth
    quad = (gap > 0) & ~lin
    val = np.where(lin, gap - smooth / 2.0, np.where(quad, gap * gap / (2.0 * smooth), 0.0))
    d1 = np.where(lin, -1.0, np.where(quad, -gap / smooth, 0.0))
    d2 = np.where(quad, 1.0 / smooth, 0.0)
    return val, d1, d2


def margin_loss(loss: str, m: np.ndarray, smooth: float):
    if loss == SQUARED_HINGE:
        gap = np.maximum(0.0, 1.0 - m)
        return gap * gap, -2.0 * gap, np.where(m < 1.0, 2.0, 0.0)
    if loss == HINGE:
        return _hinge_pieces(m, smooth)
    if loss == LOGISTIC:
        p_wrong = 0.5 * (1.0 - np.tanh(m / 2.0))  # sigmoid(-m), without overflow
        return np.logaddexp(0.0, -m), -p_wrong, p_wrong * (1.0 - p_wrong)
    raise ValueError(f"unknown loss {loss!r}")


def margin_value(loss: str, m: np.ndarray) -> np.ndarray:
    """The loss alone."""
    if loss == LOGISTIC:
        return np.log1p(np.exp(-np.abs(m))) + np.maximum(0.0, -m)
    return margin_loss(loss, m, 0.0)[0]


def margin_slopes(loss: str, m: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first and second derivative of a smooth loss."""
    first = margin_slope(loss, m, 0.0)
    return first, (first < 0.0) * 2.0 if loss == SQUARED_HINGE else -first * (1.0 + first)


def margin_slope(loss: str, m: np.ndarray, smooth: float) -> np.ndarray:
    """The first derivative alone, as searches along a line need it many times."""
    if loss == SQUARED_HINGE:
        return -2.0 * np.maximum(0.0, 1.0 - m)
    if loss == LOGISTIC:
        return 0.5 * (np.tanh(m / 2.0) - 1.0)
    return margin_loss(loss, m, smooth)[1]


def data_stats(loss: str, z: np.ndarray, y: np.ndarray, theta: np.ndarray,
               positive: int, n_classes: int, smooth: float = 0.0) -> np.ndarray:
    """Value, gradient and Hessian of ``sum_i loss_i`` over the rows ``z``.

    ``z`` holds the samples with the constant column appended and ``y`` their
    class positions ``0 .. n_classes-1``.  For a margin loss, ``positive`` is
    the class position with target +1 (all others are -1).  The result is one
    flat vector ``[f, g (q), H (q*q)]`` with ``q = theta.size``, ready to be
    added to the vectors of other blocks.
    """
    q = theta.size
    if z.shape[0] == 0:
        return np.zeros(1 + q + q * q)
    if loss == MULTINOMIAL:
        k = n_classes
        w = theta.reshape(k, -1)
        s = z @ w.T
        top = s.max(axis=1, keepdims=True)
        e = np.exp(s - top)
        tot = e.sum(axis=1, keepdims=True)
        p = e / tot
        rows = np.arange(z.shape[0])
        f = float(np.sum(np.log(tot[:, 0]) + top[:, 0] - s[rows, y]))
        r = p.copy()
        r[rows, y] -= 1.0
        g = (r.T @ z).reshape(-1)
        dz = z.shape[1]
        h = np.zeros((k * dz, k * dz))
        for a in range(k):
            for b in range(a, k):
                wgt = p[:, a] * ((1.0 if a == b else 0.0) - p[:, b])
                blk = z.T @ (z * wgt[:, None])
                h[a * dz:(a + 1) * dz, b * dz:(b + 1) * dz] = blk
                if b != a:
                    h[b * dz:(b + 1) * dz, a * dz:(a + 1) * dz] = blk
        return np.concatenate([[f], g, h.reshape(-1)])
    t = np.where(y == positive, 1.0, -1.0)
    m = t * (z @ theta)
    val, d1, d2 = margin_loss(loss, m, smooth)
    g = z.T @ (d1 * t)
    h = z.T @ (z * d2[:, None])
    return np.concatenate([[float(val.sum())], g, h.reshape(-1)])


def line_values(loss: str, z: np.ndarray, y: np.ndarray, theta: np.ndarray, d: np.ndarray,
                positive: int, steps: np.ndarray) -> np.ndarray:
    """``sum_i loss_i(theta + a d)`` for every a in ``steps``; scores along the line cost no further products."""
    if loss == MULTINOMIAL:   # classes come first, so that sums over them add up whole rows
        s0, ds = (v.reshape(-1, z.shape[1]) @ z.T for v in (theta, d))
        rows = np.arange(len(y))
        own, change = s0[y, rows], ds[y, rows]

        def value(a):
            s = s0 + a * ds
            top = s.max(axis=0)
            s -= top
            return float((np.log(np.exp(s, out=s).sum(axis=0)) + (top - own - a * change)).sum())
        return np.array([value(a) for a in steps])
    t = np.where(y == positive, 1.0, -1.0)
    m0, dm = t * (z @ theta), t * (z @ d)
    return np.array([float(margin_value(loss, m0 + a * dm).sum()) for a in steps])


def penalty_mask(q: int, width: int, penalise_intercept: bool) -> np.ndarray:
    """1 for penalised parameters, 0 for intercepts left free, in row layout."""
    mask = np.ones(q)
    if not penalise_intercept:
        mask[width::width + 1] = 0.0
    return mask


def penalty_stats(theta: np.ndarray, mask: np.ndarray, l2: float, l1: float,
                  smooth_l1: float):
    """Value, gradient and Hessian diagonal of ``l1*|theta|_1 + l2/2*|theta|^2`` on ``mask``.

    The absolute value is replaced by ``sqrt(x^2 + e^2) - e`` with a small
    ``e = smooth_l1`` so that Newton steps apply; the value differs from the
    true L1 norm by less than ``e`` per parameter.
    """
    th = theta * mask
    f = 0.5 * l2 * float(th @ th)
    g = l2 * th
    hd = l2 * mask.copy()
    if l1 > 0.0:
        root = np.sqrt(th * th + smooth_l1 * smooth_l1)
        f += l1 * float(np.sum((root - smooth_l1) * mask))
        g = g + l1 * mask * th / root
        hd = hd + l1 * mask * smooth_l1 * smooth_l1 / root ** 3
    return f, g, hd


def exact_penalty(theta: np.ndarray, mask: np.ndarray, l2: float, l1: float) -> float:
    """The penalty with the true absolute value, for reporting objectives."""
    th = theta * mask
    return 0.5 * l2 * float(th @ th) + l1 * float(np.abs(th).sum())


def newton_direction(g: np.ndarray, h: np.ndarray, free_shift: np.ndarray | None = None) -> np.ndarray:
    """Solve ``h d = -g``; ``free_shift`` is a direction the objective ignores.

    A multinomial model is unchanged when every intercept moves by the same
    amount, so its Hessian is singular along that direction.  Adding the
    rank-one term ``u u^T`` for it leaves the step in the other directions
    intact and makes the system solvable.
    """
    a = h.copy()
    if free_shift is not None:
        a += np.outer(free_shift, free_shift)
    diagonal = np.einsum("ii->i", a)
    diagonal += 1e-13 * max(1.0, float(np.abs(diagonal).max()))
    try:
        return np.linalg.solve(a, -g)
    except np.linalg.LinAlgError:
        return np.linalg.lstsq(a, -g, rcond=None)[0]


def line_slope(loss: str, z: np.ndarray, y: np.ndarray, theta: np.ndarray, d: np.ndarray,
               positive: int, n_classes: int, smooth: float):
    """A function of alpha: the derivative of ``sum_i loss_i(theta + alpha d)``.

    Scores along the line are linear in alpha, so they are computed once
    and each derivative costs one pass over n (or n*k) numbers.
    """
    if loss == MULTINOMIAL:
        k = n_classes
        s0 = z @ theta.reshape(k, -1).T
        ds = z @ d.reshape(k, -1).T
        rows = np.arange(z.shape[0])

        def slope(a):
            s = s0 + a * ds
            e = np.exp(s - s.max(axis=1, keepdims=True))
            p = e / e.sum(axis=1, keepdims=True)
            return float(np.sum(p * ds) - np.sum(ds[rows, y]))
        return slope
    t = np.where(y == positive, 1.0, -1.0)
    m0 = t * (z @ theta)
    dm = t * (z @ d)

    def slope(a):
        return float(margin_slope(loss, m0 + a * dm, smooth) @ dm)
    return slope


def penalty_slope(theta: np.ndarray, d: np.ndarray, mask: np.ndarray, l2: float, l1: float,
                  smooth_l1: float):
    """A function of alpha: the derivative of the (smoothed) penalty along ``theta + alpha d``."""
    th, dd = theta * mask, d * mask

    def slope(a):
        x = th + a * dd
        out = l2 * float(x @ dd)
        if l1 > 0.0:
            out += l1 * float(np.sum(dd * x / np.sqrt(x * x + smooth_l1 * smooth_l1)))
        return out
    return slope


def exact_step(slope, rel_tol: float = 1e-13, max_steps: int = 200) -> float:
    """The minimiser over alpha > 0 of a convex function given its increasing derivative.

    The derivative is negative at 0.  A bracket [lo, hi] with a sign change
    is found by doubling, then narrowed by regula falsi with the Illinois
    correction, which is exact in one step on a quadratic piece.
    """
    lo, f_lo = 0.0, slope(0.0)
    if not f_lo < 0.0:
        return 0.0
    hi = 1.0
    f_hi = slope(hi)
    grow = 0
    while f_hi < 0.0 and grow < 60:
        lo, f_lo = hi, f_hi
        hi *= 2.0
        f_hi = slope(hi)
        grow += 1
    if f_hi < 0.0:
        return hi
    side = 0
    for _ in range(max_steps):
        if hi - lo <= rel_tol * max(1.0, hi):
            break
        a = hi - f_hi * (hi - lo) / (f_hi - f_lo) if f_hi != f_lo else 0.5 * (lo + hi)
        if not lo < a < hi:
            a = 0.5 * (lo + hi)
        fa = slope(a)
        if fa == 0.0:
            return a
        if fa < 0.0:
            lo, f_lo = a, fa
            if side == -1:
                f_hi *= 0.5
            side = -1
        else:
            hi, f_hi = a, fa
            if side == 1:
                f_lo *= 0.5
            side = 1
    return lo if abs(f_lo) < abs(f_hi) else hi
