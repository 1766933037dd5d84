"""Quasi-Newton minimisation for objectives evaluated by Spark aggregates.

Each evaluation of the objective and its gradient is one distributed aggregate over
the customer table, so the optimiser is built to need few of them: the caller
evaluates a whole batch of points in one job, and the line search sends all its
trial step lengths as one batch. Only parameter vectors and sums cross between
the driver and the executors.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

BatchEval = Callable[[list[np.ndarray]], list[tuple[float, np.ndarray]]]

_STEPS = (1.0, 0.5, 0.25, 0.1, 0.03, 0.01, 1e-3, 1e-4)


@dataclass
class OptimumResult:
    x: np.ndarray
    fun: float
    grad: np.ndarray
    iterations: int
    evaluations: int
    converged: bool
    at_bound: bool


def minimize_bfgs(
    evaluate: BatchEval,
    x0: np.ndarray,
    lower: float = -25.0,
    upper: float = 25.0,
    gtol: float = 1e-10,
    max_iter: int = 300,
    max_step: float = 4.0,
) -> OptimumResult:
    """BFGS with a batched Armijo line search inside the box [lower, upper]^n."""
    x = np.clip(np.asarray(x0, dtype=float), lower, upper)
    (f, g), = evaluate([x])
    evals = 1
    n = x.size
    h = np.eye(n)
    converged = False
    stalled = 0
    it = 0
    for it in range(1, max_iter + 1):
        free = ~(((x <= lower) & (g > 0)) | ((x >= upper) & (g < 0)))
        if np.max(np.abs(g[free]), initial=0.0) < gtol:
            converged = True
            break
        d = -h @ g
        d[~free] = 0.0
        if not np.isfinite(d).all() or g @ d >= 0:
            h = np.eye(n)
            d = -g * free
        norm = np.max(np.abs(d))
        if norm > max_step:
            d = d * (max_step / norm)
        slope = g @ d
        # The unit step usually passes; the shorter steps go out together only if not.
        trials = [np.clip(x + _STEPS[0] * d, lower, upper)]
        results = evaluate(trials)
        evals += 1
        chosen = None
        if np.isfinite(results[0][0]) and results[0][0] <= f + 1e-4 * slope:
            chosen = (trials[0], *results[0])
        else:
            more = [np.clip(x + s * d, lower, upper) for s in _STEPS[1:]]
            more_results = evaluate(more)
            evals += len(more)
            trials += more
            results += more_results
            for s, xt, (ft, gt) in zip(_STEPS[1:], more, more_results):
                if np.isfinite(ft) and ft <= f + 1e-4 * s * slope:
                    chosen = (xt, ft, gt)
                    break
        if chosen is None:
            best = min(range(len(trials)), key=lambda i: results[i][0] if np.isfinite(results[i][0]) else np.inf)
            if np.isfinite(results[best][0]) and results[best][0] < f:
                chosen = (trials[best], *results[best])
            else:
                # No descent along this direction: restart once from the gradient, else stop.
                if np.allclose(h, np.eye(n)):
                    converged = np.max(np.abs(g[free]), initial=0.0) < 1e-6
                    break
                h = np.eye(n)
                continue
        xn, fn, gn = chosen
        s_vec, y_vec = xn - x, gn - g
        sy = s_vec @ y_vec
        if sy > 1e-14:
            rho = 1.0 / sy
            eye = np.eye(n)
            h = (eye - rho * np.outer(s_vec, y_vec)) @ h @ (eye - rho * np.outer(y_vec, s_vec)) + rho * np.outer(s_vec, s_vec)
        stalled = stalled + 1 if abs(f - fn) <= 1e-15 * max(1.0, abs(f)) else 0
        x, f, g = xn, fn, gn
        if stalled >= 3:
            converged = np.max(np.abs(g), initial=0.0) < 1e-6
            break
    at_bound = bool(np.any(x <= lower + 1e-9) or np.any(x >= upper - 1e-9))
    return OptimumResult(x, float(f), g, it, evals, converged and not at_bound, at_bound)
