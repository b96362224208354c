"""Damped Newton minimisation of many independent linear-model objectives.

Each problem is one (w, b) row of a one-vs-rest or binomial model, or the
whole weight matrix of a multinomial model.  The solver only needs, for a
set of parameter vectors, the summed data statistics of
:func:`marginflow.functions.objectives.data_stats`; where they come from is
up to the caller: for batches and stream windows, they are computed on the
group's rows inside one task.

All problems of a group advance together.  Steps are
Newton directions with Armijo backtracking.  Non-smooth terms (hinge loss,
L1 penalty) are solved along a decreasing smoothing schedule, each stage
warm-started from the previous one.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from dataclasses import dataclass, field

import numpy as np

from marginflow.functions.objectives import (
    HINGE, MULTINOMIAL, exact_penalty, exact_step, newton_direction, penalty_mask, penalty_slope,
    penalty_stats)

# Smoothing schedules for the non-smooth terms: the hinge rounding width and
# the L1 rounding constant shrink stage by stage towards the exact problem.
HINGE_SMOOTHING = (1e-1, 1e-3, 1e-5, 1e-7, 1e-9, 1e-11)
L1_SMOOTHING = (1e-2, 1e-4, 1e-6, 1e-8, 1e-10, 1e-12)
SMOOTH_ONLY = (0.0,)

# A stage ends when the Newton step is this small relative to the parameters,
# or when the predicted decrease (the Newton decrement) is this small relative
# to the objective: below that, rounding error dominates every further step.
STEP_TOL = 1e-10
DECREMENT_TOL = 1e-15
ARMIJO = 1e-4
# Line-search slack for rounding error in the objective, relative to its size.
ROUNDING = 1e-14
# A step shortened below this fraction means no representable progress remains.
MIN_ALPHA = 1e-10


@dataclass
class Problem:
    """One objective ``penalty(theta) + c * sum loss``.

    ``positive`` is the class position with target +1 for margin losses;
    ``n_classes`` the number of classes of the data the problem sees.
    """

    loss: str
    c: float
    width: int
    n_classes: int
    positive: int = 1
    l2: float = 1.0
    l1: float = 0.0
    penalise_intercept: bool = True
    max_iter: int = 200
    theta: np.ndarray | None = None
    # Filled by the solver.
    objective: float = float("nan")
    n_iter: int = 0
    converged: bool = False
    _state: dict = field(default_factory=dict, repr=False)

    @property
    def size(self) -> int:
        rows = self.n_classes if self.loss == MULTINOMIAL else 1
        return rows * (self.width + 1)

    def schedule(self) -> tuple[float, ...]:
        if self.loss == HINGE:
            return HINGE_SMOOTHING
        if self.l1 > 0.0:
            return L1_SMOOTHING
        return SMOOTH_ONLY

    def free_shift(self) -> np.ndarray | None:
        """The intercept shift a multinomial objective ignores, when intercepts are free."""
        if self.loss != MULTINOMIAL or self.penalise_intercept:
            return None
        u = np.zeros(self.size)
        u[self.width::self.width + 1] = 1.0
        return u / np.sqrt(self.n_classes)


Evaluate = Callable[[dict[Hashable, tuple[Problem, np.ndarray, float]]], dict[Hashable, np.ndarray]]


def _total(p: Problem, theta: np.ndarray, stats: np.ndarray, smooth: float):
    q = p.size
    mask = penalty_mask(q, p.width, p.penalise_intercept)
    f_pen, g_pen, h_pen = penalty_stats(theta, mask, p.l2, p.l1, smooth)
    f = f_pen + p.c * stats[0]
    g = g_pen + p.c * stats[1:1 + q]
    h = p.c * stats[1 + q:].reshape(q, q)
    np.einsum("ii->i", h)[:] += h_pen
    return f, g, h


def minimise(problems: dict[Hashable, Problem], evaluate: Evaluate) -> dict[Hashable, Problem]:
    """Minimise every problem; ``evaluate`` maps {key: (problem, theta, smooth)} to data stats.

    Returns the same problems with ``theta``, ``objective`` (exact, with the
    unsmoothed loss and penalty), ``n_iter`` and ``converged`` set.
    """
    for p in problems.values():
        if p.theta is None:
            p.theta = np.zeros(p.size)
        p._state = {"stage": 0, "base": None, "alpha": 1.0, "iters": 0}
    active = dict(problems)
    while active:
        requests = {}
        for k, p in active.items():
            st = p._state
            smooth = p.schedule()[st["stage"]]
            if st["base"] is None:
                requests[k] = (p, p.theta, smooth)
            else:
                b = st["base"]
                requests[k] = (p, b["theta"] + st["alpha"] * b["d"], smooth)
        stats = evaluate(requests)
        for key in list(active):
            p = active[key]
            st = p._state
            smooth = p.schedule()[st["stage"]]
            base = st["base"]
            stalled = False
            if base is None:
                theta = p.theta
                f, g, h = _total(p, theta, stats[key], smooth)
            else:
                slack = ROUNDING * max(1.0, abs(base["f"]))
                cand = base["theta"] + st["alpha"] * base["d"]
                fc, gc, hc = _total(p, cand, stats[key], smooth)
                if fc > base["f"] + ARMIJO * st["alpha"] * base["gd"] + slack:
                    st["alpha"] *= 0.5
                    if st["alpha"] >= MIN_ALPHA:
                        continue
                    # No representable decrease along d: keep the base point.
                    stalled = True
                    theta, f = base["theta"], base["f"]
                else:
                    theta, f, g, h = cand, fc, gc, hc
            d = np.zeros_like(theta) if stalled else newton_direction(g, h, p.free_shift())
            gd = 0.0 if stalled else float(g @ d)
            st["base"] = {"theta": theta, "f": f, "d": d, "gd": gd}
            st["alpha"] = 1.0
            data_slope = getattr(evaluate, "line_slope", None)
            if data_slope is not None and gd < 0.0:
                # In memory the step along d can be minimised exactly; the
                # Armijo test then starts from that step.
                mask = penalty_mask(p.size, p.width, p.penalise_intercept)
                pen = penalty_slope(theta, d, mask, p.l2, p.l1, smooth)
                dat = data_slope(p, theta, d, smooth)
                step = exact_step(lambda a: pen(a) + p.c * dat(a))
                if step > 0.0 and np.isfinite(step):
                    st["alpha"] = step
            st["iters"] += 1
            p.n_iter += 1
            small = (stalled
                     or np.max(np.abs(d)) <= STEP_TOL * max(1.0, float(np.max(np.abs(theta))))
                     or -gd <= DECREMENT_TOL * max(1.0, abs(f)))
            if small or st["iters"] >= p.max_iter:
                p.theta = theta
                p.converged = bool(small)
                if st["stage"] + 1 < len(p.schedule()):
                    st.update(stage=st["stage"] + 1, base=None, alpha=1.0, iters=0)
                else:
                    del active[key]
    _exact_objectives(problems, evaluate)
    return problems


def _exact_objectives(problems: dict[Hashable, Problem], evaluate: Evaluate) -> None:
    """Objective at the returned parameters, with no smoothing anywhere."""
    stats = evaluate({k: (p, p.theta, 0.0) for k, p in problems.items()})
    for key, p in problems.items():
        mask = penalty_mask(p.size, p.width, p.penalise_intercept)
        p.objective = exact_penalty(p.theta, mask, p.l2, p.l1) + p.c * float(stats[key][0])
