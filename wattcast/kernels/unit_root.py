"""Dickey-Fuller unit-root tests with a constant, for one series.

The augmented test regresses dy[t] on a constant, y[t-1] and p lagged
differences, choosing p by the lowest Gaussian AIC over a common sample, as
Said and Dickey (1984) and Ng and Perron (1995) describe. p-values follow
MacKinnon (1994); critical values MacKinnon (2010).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

# MacKinnon (1994) p-value polynomials, constant-only case, one variable; lowest power first.
TAU_MAX, TAU_MIN, TAU_STAR = 2.74, -18.83, -1.61
TAU_SMALL_P = (2.1659, 1.4412, 0.038269)
TAU_LARGE_P = (1.7339, 0.93202, -0.12745, -0.010368)
# MacKinnon (2010) critical values at 1%, 5% and 10%, polynomials in 1/n; lowest power first.
CRIT_1 = (-3.43035, -6.5393, -16.786, -79.433)
CRIT_5 = (-2.86154, -2.8903, -4.234, -40.040)
CRIT_10 = (-2.56677, -1.5384, -2.809)


def _poly(coefs, x: float) -> float:
    return sum(c * x ** i for i, c in enumerate(coefs))


def _norm_cdf(z: float) -> float:
    return 0.5 * math.erfc(-z / math.sqrt(2.0))


def mackinnon_p(stat: float) -> float:
    """Approximate asymptotic p-value of a Dickey-Fuller t statistic with constant."""
    if stat > TAU_MAX:
        return 1.0
    if stat < TAU_MIN:
        return 0.0
    return _norm_cdf(_poly(TAU_SMALL_P if stat <= TAU_STAR else TAU_LARGE_P, stat))


def mackinnon_crit(nobs: int) -> tuple[float, float, float]:
    """1%, 5% and 10% critical values at ``nobs`` observations."""
    inv = 1.0 / nobs
    return _poly(CRIT_1, inv), _poly(CRIT_5, inv), _poly(CRIT_10, inv)


@dataclass
class OLSFit:
    params: np.ndarray
    tvalues: np.ndarray
    aic: float
    nobs: int
    df_resid: int


def ols(y: np.ndarray, x: np.ndarray) -> OLSFit | None:
    """Least squares with t-ratios and Gaussian AIC; None without residual degrees of freedom."""
    nobs, k = x.shape
    params, _, rank, _ = np.linalg.lstsq(x, y, rcond=None)
    df = nobs - rank
    if df <= 0:
        return None
    resid = y - x @ params
    ssr = float(resid @ resid)
    llf = -nobs / 2.0 * (math.log(2 * math.pi) + math.log(ssr / nobs) + 1) if ssr > 0 else math.inf
    aic = -2.0 * llf + 2.0 * rank
    sigma2 = ssr / df
    cov = sigma2 * np.linalg.pinv(x.T @ x)
    with np.errstate(divide="ignore", invalid="ignore"):
        tvalues = params / np.sqrt(np.diag(cov))
    return OLSFit(params, tvalues, aic, nobs, df)


def _design(x: np.ndarray, lags: int):
    """dy[t] and [y[t-1], dy[t-1..t-lags], 1] over the rows where all exist."""
    dx = np.diff(x)
    nobs = len(dx) - lags
    cols = [x[lags:len(x) - 1]]
    cols += [dx[lags - j:len(dx) - j] for j in range(1, lags + 1)]
    cols.append(np.ones(nobs))
    return dx[lags:], np.column_stack(cols)


@dataclass
class UnitRootResult:
    statistic: float | None
    p_value: float | None
    used_lag: int | None
    n_obs: int | None
    crit_1: float | None
    crit_5: float | None
    crit_10: float | None
    best_aic: float | None
    status: str


TOO_SHORT = UnitRootResult(None, None, None, None, None, None, None, None, "too_short")


def adf_test(x: np.ndarray, maxlag: int | None = None) -> UnitRootResult:
    """Augmented Dickey-Fuller test with constant; lag length by AIC."""
    x = np.asarray(x, dtype=float)
    n = len(x)
    if maxlag is None:
        maxlag = int(math.ceil(12.0 * (n / 100.0) ** 0.25))
    maxlag = min(n // 2 - 2, maxlag)
    if maxlag < 0:
        return TOO_SHORT
    y_all, x_all = _design(x, maxlag)
    best = None
    for p in range(maxlag + 1):
        cols = [0, *range(1, p + 1), x_all.shape[1] - 1]
        fit = ols(y_all, x_all[:, cols])
        if fit is None:
            return TOO_SHORT
        if best is None or fit.aic < best[0]:
            best = (fit.aic, p)
    best_aic, p = best
    y_p, x_p = _design(x, p)
    fit = ols(y_p, x_p)
    if fit is None:
        return TOO_SHORT
    stat = float(fit.tvalues[0])
    if not math.isfinite(stat):
        return TOO_SHORT
    c1, c5, c10 = mackinnon_crit(fit.nobs)
    return UnitRootResult(stat, mackinnon_p(stat), p, fit.nobs, c1, c5, c10, float(best_aic), "ok")
