"""One ARIMA model of given orders for one short series, by least squares.

The orders are chosen outside: every candidate is a row of its own, and the
lowest AICc wins (see ``marketlens.plans.forecast``). The moving-average terms
use the residuals of a long autoregression (Hannan and Rissanen, 1982).
"""

from __future__ import annotations

import numpy as np

SKIPPED = 5  # weeks at the start that no candidate is scored on, so that all share the others


def _lags(x: np.ndarray, count: int, start: int) -> list[np.ndarray]:
    return [x[start - i:len(x) - i] for i in range(1, count + 1)]


def _extend(x: list, e: list, constant: float, ar: np.ndarray, ma: np.ndarray, steps: int) -> np.ndarray:
    """Continue a series ``x`` with past shocks ``e`` for ``steps`` without new shocks."""
    for _ in range(steps):
        x = [*x, constant + sum(a * v for a, v in zip(ar, reversed(x)))
             + sum(m * v for m, v in zip(ma, reversed(e)))]
        e = [*e, 0.0]
    return np.array(x[len(x) - steps:])


def fit(values: np.ndarray, p: int, d: int, q: int, with_constant: bool, horizon: int) -> dict | None:
    """Parameters, AICc, forecasts and their standard errors; None if the model does not fit.

    The random walk (0, 1, 0) without drift fits every series; it has no AICc
    on short ones and no standard error on a single value.
    """
    x, walk = np.diff(values, d), (p, d, q, with_constant) == (0, 1, 0, False)
    scored, k = len(values) - SKIPPED, p + q + with_constant + 1
    if not walk and (scored - k < 2 or np.ptp(values) == 0):
        return None
    e, start = np.zeros(len(x)), p
    if q:
        long = min(int(np.log(len(x)) ** 1.5) + 1, len(x) // 4)
        past = np.column_stack([np.ones(len(x) - long), *_lags(x, long, long)])
        e[long:] = x[long:] - past @ np.linalg.lstsq(past, x[long:])[0]
        start = max(p, long + q)
    if not walk and len(x) - start < k:
        return None
    terms = [np.ones(len(x) - start)] * with_constant + _lags(x, p, start) + _lags(e, q, start)
    found = np.linalg.lstsq(np.column_stack(terms), x[start:])[0] if terms else np.zeros(0)
    constant, ar, ma = float(found[0]) if with_constant else 0.0, found[with_constant:][:p], found[with_constant + p:]
    if any(np.abs(np.roots([1.0, *side])).max(initial=0) > 0.999 for side in (-ar, ma)):
        return None  # not stationary or not invertible
    e = np.zeros(len(x))
    e[p:] = x[p:] - constant - sum((a * lag for a, lag in zip(ar, _lags(x, p, p))), np.zeros(len(x) - p))
    for t in range(1, len(x) if q else 0):
        e[t] -= sum(m * e[t - j] for j, m in enumerate(ma, 1) if j <= t)
    own = e if scored < k + 2 else e[SKIPPED - d:]
    squares = float(own @ own)
    mean = _extend(x.tolist(), e.tolist(), constant, ar, ma, horizon)
    weights = np.concatenate([[1.0], _extend([0.0] * p + [1.0], [0.0] * q + [1.0], 0.0, ar, ma, horizon - 1)])
    for order in reversed(range(d)):
        mean, weights = np.diff(values, order)[-1] + np.cumsum(mean), np.cumsum(weights)
    sigma2 = squares / max(len(own) - k + 1, 1)
    spread = sigma2 * (1 + k / len(values))  # the parameters are estimates too
    aicc = None if scored < k + 2 else float(
        scored * np.log(max(squares, 1e-300) / scored) + 2 * k + 2 * k * (k + 1) / (scored - k - 1))
    return {"constant": constant, "ar": ar.tolist(), "ma": ma.tolist(), "sigma2": sigma2, "aicc": aicc,
            "mean": mean.tolist(),
            "se": np.sqrt(spread * np.cumsum(weights ** 2)).tolist() if len(values) > 1 else None}
