"""Per-series forecasting models in numpy, run inside grouped Spark tasks.

Two models, both for daily series with a weekly cycle:

- :func:`fit_additive`: piecewise-linear trend plus weekly seasonality (three sine-cosine
  pairs), fitted at the posterior mode in the style of Taylor and Letham, "Forecasting at
  Scale" (2018): ``y`` is scaled by its largest absolute value, time runs from 0 to 1 over
  the training days, up to 25 slope changes sit in the first 80% of the history with a
  Laplace(0.05) prior, seasonal weights have a Normal(0, 10) prior. The L1 prior is
  handled by iteratively reweighted ridge regression. The 95% interval comes from seeded
  simulations of future slope changes plus observation noise.
- :func:`fit_holt_winters`: additive level, trend and 7-day season (Winters, 1960), with
  the three smoothing weights chosen in [0, 1] by a coarse-to-fine grid search that
  minimises the in-sample squared one-step error, vectorised over the grid.
"""

from __future__ import annotations

import numpy as np

PERIOD = 7
FOURIER_ORDER = 3
MAX_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
CHANGEPOINT_SCALE = 0.05
SEASONALITY_SCALE = 10.0
TREND_SCALE = 5.0


def _fourier(day_numbers: np.ndarray) -> np.ndarray:
    cols = []
    for n in range(1, FOURIER_ORDER + 1):
        angle = 2.0 * np.pi * n * day_numbers / PERIOD
        cols += [np.sin(angle), np.cos(angle)]
    return np.column_stack(cols)


def _hinges(t: np.ndarray, changepoints: np.ndarray) -> np.ndarray:
    if changepoints.size == 0:
        return np.zeros((t.size, 0))
    return np.maximum(t[:, None] - changepoints[None, :], 0.0)


def fit_additive(day_numbers: np.ndarray, y: np.ndarray, horizon_days: np.ndarray, *,
                 seed: int = 42, width: float = 0.95, samples: int = 1000) -> dict[str, np.ndarray]:
    """Fit on (day number, y) pairs and predict at ``horizon_days`` (any day numbers).

    Returns arrays ``yhat``, ``lower``, ``upper``, ``trend`` and ``weekly`` aligned with
    ``horizon_days``. Day numbers are days since the epoch (integers).
    """
    order = np.argsort(day_numbers)
    d = day_numbers[order].astype(float)
    y = y[order].astype(float)
    n = d.size
    d0, span = d[0], max(d[-1] - d[0], 1.0)
    t = (d - d0) / span
    scale = float(np.max(np.abs(y))) or 1.0
    ys = y / scale

    hist = int(np.floor(n * CHANGEPOINT_RANGE))
    n_cp = min(MAX_CHANGEPOINTS, max(hist - 1, 0))
    if n_cp > 0:
        idx = np.linspace(0, hist - 1, n_cp + 1).round().astype(int)[1:]
        changepoints = t[idx]
    else:
        changepoints = np.zeros(0)

    def design(tt: np.ndarray, dd: np.ndarray) -> np.ndarray:
        return np.column_stack([np.ones_like(tt), tt, _hinges(tt, changepoints), _fourier(dd)])

    X = design(t, d)
    c = changepoints.size
    p = X.shape[1]
    slot_cp = slice(2, 2 + c)
    slot_season = slice(2 + c, p)
    theta = np.linalg.lstsq(X, ys, rcond=None)[0]
    sigma2 = max(float(np.mean((ys - X @ theta) ** 2)), 1e-10)
    delta_ref = np.ones(c)
    XtX, Xty = X.T @ X, X.T @ ys
    for _ in range(60):
        w = np.zeros(p)
        w[0] = w[1] = sigma2 / TREND_SCALE**2
        w[slot_cp] = sigma2 / (CHANGEPOINT_SCALE * np.maximum(np.abs(delta_ref), 1e-8))
        w[slot_season] = sigma2 / SEASONALITY_SCALE**2
        new = np.linalg.solve(XtX + np.diag(w) + 1e-12 * np.eye(p), Xty)
        resid = ys - X @ new
        sigma2 = max(float(np.mean(resid**2)), 1e-10)
        converged = np.max(np.abs(new - theta)) < 1e-10
        theta = new
        delta_ref = theta[slot_cp]
        if converged:
            break

    hd = np.asarray(horizon_days, dtype=float)
    th = (hd - d0) / span
    Xh = design(th, hd)
    trend = Xh[:, : 2 + c] @ theta[: 2 + c]
    weekly = Xh[:, slot_season] @ theta[slot_season]
    yhat = trend + weekly

    rng = np.random.default_rng(seed)
    sigma = np.sqrt(sigma2)
    future = th > 1.0
    dev = np.zeros((samples, hd.size))
    if future.any() and c > 0:
        rate = c  # slope changes per unit of scaled time, as in the history
        lam = float(np.mean(np.abs(theta[slot_cp]))) + 1e-8
        t_end = float(th.max())
        for s in range(samples):
            k = rng.poisson(rate * (t_end - 1.0))
            if k == 0:
                continue
            where = rng.uniform(1.0, t_end, size=k)
            size = rng.laplace(0.0, lam, size=k)
            dev[s] = (np.maximum(th[None, :] - where[:, None], 0.0) * size[:, None]).sum(axis=0)
    sims = yhat[None, :] + dev + rng.normal(0.0, sigma, size=(samples, hd.size))
    alpha = (1.0 - width) / 2.0
    lower = np.minimum(np.quantile(sims, alpha, axis=0), yhat)
    upper = np.maximum(np.quantile(sims, 1.0 - alpha, axis=0), yhat)
    return {
        "yhat": yhat * scale,
        "lower": lower * scale,
        "upper": upper * scale,
        "trend": trend * scale,
        "weekly": weekly * scale,
    }


def _hw_run(y: np.ndarray, alpha: np.ndarray, beta: np.ndarray, gamma: np.ndarray):
    """Run Holt-Winters for every weight triple at once; returns SSE and the final states.

    Initial states come from the first two weeks: level and slope from the two weekly
    means, seasonal offsets from the detrended first week. One-step errors are counted
    from the third week on.
    """
    g = alpha.size
    # A day missing from the first two weeks is taken from the same weekday of the other one.
    start = y[: 2 * PERIOD].reshape(2, PERIOD)
    start = np.where(np.isnan(start), start[::-1], start)
    start = np.where(np.isnan(start), np.nanmean(start), start)
    first = start[0].mean()
    slope = (start[1].mean() - first) / PERIOD
    level = np.full(g, first + (PERIOD - 1) / 2.0 * slope)
    trend = np.full(g, slope)
    season = np.tile(start[0] - (first + (np.arange(PERIOD) - (PERIOD - 1) / 2.0) * slope), (g, 1))
    sse = np.zeros(g)
    for i in range(PERIOD, y.size):
        if np.isnan(y[i]):
            level = level + trend
            continue
        j = i % PERIOD
        s_old = season[:, j].copy()
        err = y[i] - (level + trend + s_old)
        sse += err**2
        new_level = alpha * (y[i] - s_old) + (1 - alpha) * (level + trend)
        new_trend = beta * (new_level - level) + (1 - beta) * trend
        season[:, j] = gamma * (y[i] - level - trend) + (1 - gamma) * s_old
        level, trend = new_level, new_trend
    return sse, level, trend, season


def fit_holt_winters(y: np.ndarray, steps: int) -> dict[str, object]:
    """Fit on a daily series (at least two weeks, missing days as NaN) and forecast ``steps`` days ahead.

    Returns ``yhat`` for steps 1..``steps`` and the chosen weights.
    """
    y = np.asarray(y, dtype=float)
    best = (np.inf, 0.5, 0.1, 0.1)
    centre, half, points = np.array([0.5, 0.5, 0.5]), 0.5, 11
    for _ in range(4):
        axes = [np.clip(np.linspace(c - half, c + half, points), 0.0, 1.0) for c in centre]
        a, b, g = (m.ravel() for m in np.meshgrid(*axes, indexing="ij"))
        sse = _hw_run(y, a, b, g)[0]
        k = int(np.argmin(sse))
        if sse[k] < best[0]:
            best = (float(sse[k]), float(a[k]), float(b[k]), float(g[k]))
        centre = np.array(best[1:])
        half /= 5.0
    _, alpha, beta, gamma = best
    _, level, trend, season = _hw_run(y, np.array([alpha]), np.array([beta]), np.array([gamma]))
    n = y.size
    h = np.arange(1, steps + 1)
    idx = (n - 1 + h) % PERIOD
    yhat = level[0] + h * trend[0] + season[0, idx]
    return {"yhat": yhat, "alpha": alpha, "beta": beta, "gamma": gamma}
