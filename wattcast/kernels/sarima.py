"""Seasonal regression with ARIMA errors, fitted by conditional least squares.

Model, with B the one-row lag::

    y[t] = beta . x[t] + u[t]
    phi(B) PHI(B^s) (1 - B)^d (1 - B^s)^D u[t] = c + theta(B) e[t]

phi has ``p`` coefficients a, PHI has ``P`` seasonal coefficients A and
theta(B) = 1 + m1 B + ... + mq B^q. Regressors are differenced with y, so c is
a drift of the differenced series. Residuals e are computed recursively from
the first row where every lag exists, with earlier errors set to zero, and
the sum of their squares is minimised by damped Gauss-Newton (Levenberg-
Marquardt) from least-squares starting values, rejecting steps that leave
the stationary and invertible region (Box and Jenkins, 1970).

Several series ("segments") may share one coefficient set: their residuals
are computed separately, so lags never cross from one series to the next,
and their squares are summed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np


@dataclass(frozen=True)
class Order:
    p: int = 7
    d: int = 1
    q: int = 1
    P: int = 1
    D: int = 1
    s: int = 12

    @property
    def diff_rows(self) -> int:
        return self.d + self.D * self.s

    @property
    def ar_lags(self) -> int:
        return self.p + self.P * self.s

    @property
    def warmup(self) -> int:
        """Rows before the first residual: differencing plus the autoregression."""
        return self.diff_rows + self.ar_lags


def diff_poly(order: Order) -> np.ndarray:
    """Coefficients of (1 - B)^d (1 - B^s)^D, lowest power first."""
    poly = np.array([1.0])
    for _ in range(order.d):
        poly = np.convolve(poly, [1.0, -1.0])
    seasonal = np.zeros(order.s + 1)
    seasonal[0], seasonal[-1] = 1.0, -1.0
    for _ in range(order.D):
        poly = np.convolve(poly, seasonal)
    return poly


def _apply(poly: np.ndarray, x: np.ndarray, start: int) -> np.ndarray:
    """sum_j poly[j] x[t-j] for t = start .. len(x)-1 (x may be 2-D, rows are time)."""
    n = x.shape[0]
    out = np.zeros((n - start,) + x.shape[1:])
    for j in np.flatnonzero(poly).tolist():
        out += poly[j] * x[start - j:n - j]
    return out


def _recursive_filter(x: np.ndarray, r: float) -> np.ndarray:
    """y[t] = x[t] + r y[t-1], y[-1] = 0, along the first axis, vectorised in blocks."""
    n = x.shape[0]
    if n == 0 or r == 0.0:
        return x.copy()
    a = abs(r)
    block = n if a >= 1.0 else max(1, min(n, int(600.0 / -math.log(a))))
    y = np.empty_like(x)
    carry = np.zeros(x.shape[1:])
    for start in range(0, n, block):
        seg = x[start:start + block]
        t = np.arange(seg.shape[0], dtype=float)
        up, down = r ** t, r ** -t
        shape = (-1,) + (1,) * (x.ndim - 1)
        part = np.cumsum(seg * down.reshape(shape), axis=0) * up.reshape(shape)
        part += np.multiply.outer(r ** (t + 1), carry).reshape(part.shape)
        y[start:start + block] = part
        carry = part[-1]
    return y


@dataclass
class Segment:
    """One series: target y and regressors x (rows in time order)."""
    y: np.ndarray
    x: np.ndarray


@dataclass
class Layout:
    """Positions of each coefficient group in the parameter vector."""
    order: Order
    active: np.ndarray  # indices of estimated regressors

    @property
    def k(self) -> int:
        return len(self.active)

    @property
    def size(self) -> int:
        o = self.order
        return 1 + self.k + o.p + o.P + o.q

    def unpack(self, theta: np.ndarray):
        o, k = self.order, self.k
        c = theta[0]
        beta = theta[1:1 + k]
        a = theta[1 + k:1 + k + o.p]
        A = theta[1 + k + o.p:1 + k + o.p + o.P]
        m = theta[1 + k + o.p + o.P:]
        return c, beta, a, A, m


def _ar_polys(a: np.ndarray, A: np.ndarray, s: int):
    nonseasonal = np.r_[1.0, -a]
    seasonal = np.zeros(len(A) * s + 1)
    seasonal[0] = 1.0
    for j, coef in enumerate(A, start=1):
        seasonal[j * s] = -coef
    return nonseasonal, seasonal


def _shifted(poly: np.ndarray, lag: int) -> np.ndarray:
    return np.r_[np.zeros(lag), poly]


def admissible(a: np.ndarray, A: np.ndarray, m: np.ndarray, margin: float = 1e-4) -> bool:
    """Stationary autoregression and invertible moving average."""
    def roots_outside(coefs):  # polynomial 1 + coefs[0] z + ...
        coefs = np.asarray(coefs, dtype=float)
        if len(coefs) == 0 or not np.any(coefs):
            return True
        if len(coefs) == 1:  # 1 + c z has its root at -1/c
            return bool(abs(coefs[0]) < 1.0 / (1.0 + margin))
        if not np.isfinite(coefs).all():
            raise np.linalg.LinAlgError("coefficients are not finite")
        # Stretched by the margin, the roots must lie outside the unit circle: all reflection
        # coefficients of the step-down recursion are then below 1.
        rest = (coefs * (1.0 + margin) ** np.arange(1, len(coefs) + 1)).tolist()
        while rest:
            last = rest.pop()
            if not abs(last) < 1.0:
                return False
            rest = [(c - last * d) / (1.0 - last * last) for c, d in zip(rest, rest[::-1])]
        return True
    return roots_outside(-a) and roots_outside(-A) and roots_outside(m)


@dataclass
class Prepared:
    """A segment differenced once, ahead of the iterations."""
    w: np.ndarray   # differenced target, rows diff_rows .. n-1
    z: np.ndarray   # differenced active regressors


def _residuals(theta: np.ndarray, layout: Layout, prep: list[Prepared], jacobian: bool):
    o = layout.order
    c, beta, a, A, m = layout.unpack(theta)
    ns, ss = _ar_polys(a, A, o.s)
    phi = np.convolve(ns, ss)
    start = o.ar_lags
    es, js = [], []
    for seg in prep:
        if len(seg.w) <= start:
            continue
        v = seg.w - (seg.z @ beta if layout.k else 0.0)
        q = _apply(phi, v, start) - c
        if not jacobian and o.q <= 1:
            es.append(_recursive_filter(q, -m[0] if o.q else 0.0))
            continue
        cols = [np.full(len(q), -1.0)]
        if layout.k:
            cols.append(-_apply(phi, seg.z, start))
        lagged = _apply(-ss, v, o.P * o.s)
        for i in range(1, o.p + 1):
            cols.append(lagged[o.p - i:len(lagged) - i])
        for j in range(1, o.P + 1):
            cols.append(_apply(np.convolve(ns, _shifted([-1.0], j * o.s)), v, start))
        dq = np.column_stack(cols)
        if o.q == 0:
            es.append(q)
            js.append(dq)
            continue
        if o.q == 1:
            both = _recursive_filter(np.column_stack([q, dq]), -m[0])
            e, de = np.ascontiguousarray(both[:, 0]), both[:, 1:]
            prev = np.r_[0.0, e[:-1]]
            dm = _recursive_filter(-prev, -m[0])
            es.append(e)
            js.append(np.column_stack([de, dm]))
            continue
        n = len(q)
        e = np.zeros(n)
        de = np.zeros((n, dq.shape[1] + o.q))
        for t in range(n):
            et, dt = q[t], np.r_[dq[t], np.zeros(o.q)]
            for j in range(1, o.q + 1):
                if t - j >= 0:
                    et -= m[j - 1] * e[t - j]
                    dt = dt - m[j - 1] * de[t - j]
                    dt[dq.shape[1] + j - 1] -= e[t - j]
            e[t], de[t] = et, dt
        es.append(e)
        js.append(de)
    e = np.concatenate(es) if es else np.zeros(0)
    if not jacobian:
        return e, None
    return e, (np.vstack(js) if js else np.zeros((0, layout.size)))


def _sse(theta: np.ndarray, layout: Layout, prep: list[Prepared]) -> float:
    e, _ = _residuals(theta, layout, prep, False)
    return e @ e


@dataclass
class Fit:
    status: str
    order: Order
    n_regressors: int
    n_obs: int
    beta: list = field(default_factory=list)      # per regressor, None when not estimated
    ar: list = field(default_factory=list)
    seasonal_ar: list = field(default_factory=list)
    ma: list = field(default_factory=list)
    intercept: float | None = None
    sigma2: float | None = None
    log_likelihood: float | None = None
    n_resid: int = 0
    iterations: int = 0
    std_err: list = field(default_factory=list)   # per parameter, in param_names order
    param_names: list = field(default_factory=list)

    def theta(self) -> np.ndarray:
        beta = [b for b in self.beta if b is not None]
        return np.array([self.intercept, *beta, *self.ar, *self.seasonal_ar, *self.ma], float)


def _prepare(segments: list[Segment], order: Order, active: np.ndarray) -> list[Prepared]:
    dpoly = diff_poly(order)
    out = []
    for seg in segments:
        if len(seg.y) <= order.diff_rows:
            out.append(Prepared(np.zeros(0), np.zeros((0, len(active)))))
            continue
        w = _apply(dpoly, seg.y, order.diff_rows)
        z = _apply(dpoly, seg.x[:, active], order.diff_rows) if len(active) else \
            np.zeros((len(w), 0))
        out.append(Prepared(w, z))
    return out


def param_names(order: Order, regressors: list[str]) -> list[str]:
    return (["intercept", *regressors, *[f"ar.L{i}" for i in range(1, order.p + 1)],
             *[f"ar.S.L{j * order.s}" for j in range(1, order.P + 1)],
             *[f"ma.L{i}" for i in range(1, order.q + 1)]])


# Summable terms ---------------------------------------------------------------------
# Every quantity the estimator needs from the data is a sum over series, so a pool's
# series can be reduced one by one (locally, or by Spark) and the sums fed to LMFit.

def series_terms(seg: Segment, order: Order, n_regressors: int) -> np.ndarray:
    """[n_obs, members, excess rows, varying, active flags (k), X'X, X'w] of one series.

    ``excess`` is the rows beyond the warm-up (the residuals it will give);
    X = [1, all differenced regressors] over its differenced rows, used for the
    starting coefficients. Series no longer than the warm-up contribute only n_obs.
    """
    k = n_regressors
    out = np.zeros(4 + k + (k + 1) ** 2 + (k + 1))
    out[0], out[1] = len(seg.y), 1.0
    if len(seg.y) <= order.warmup:
        return out
    dpoly = diff_poly(order)
    w = _apply(dpoly, seg.y, order.diff_rows)
    z = _apply(dpoly, seg.x, order.diff_rows) if k else np.zeros((len(w), 0))
    out[2] = len(seg.y) - order.warmup
    out[3] = float(np.ptp(seg.y) > 0)
    out[4:4 + k] = np.any(z != 0, axis=0)
    x = np.column_stack([np.ones(len(w)), z])
    out[4 + k:4 + k + (k + 1) ** 2] = (x.T @ x).ravel()
    out[4 + k + (k + 1) ** 2:] = x.T @ w
    return out


def _ar_lags(order: Order) -> list[int]:
    return [*range(1, order.p + 1), *[j * order.s for j in range(1, order.P + 1)]]


def ar_start_terms(seg: Segment, order: Order, active: np.ndarray, beta: np.ndarray) -> np.ndarray:
    """[X'X, X'v] of v[t] on [1, v[t-lag]] after removing the starting regression."""
    m = 1 + order.p + order.P
    out = np.zeros(m * m + m)
    if len(seg.y) <= order.warmup:
        return out
    prep = _prepare([seg], order, active)[0]
    v = prep.w - (prep.z @ beta if len(active) else 0.0)
    lags = _ar_lags(order)
    x = np.column_stack([np.ones(len(v) - order.ar_lags)] +
                        [v[order.ar_lags - lag:len(v) - lag] for lag in lags])
    y = v[order.ar_lags:]
    out[:m * m] = (x.T @ x).ravel()
    out[m * m:] = x.T @ y
    return out


def candidate_terms(seg: Segment, layout: Layout, theta: np.ndarray) -> np.ndarray:
    """[e'e, J'e, J'J] of one series at ``theta``."""
    size = layout.size
    out = np.zeros(1 + size + size * size)
    if len(seg.y) <= layout.order.warmup:
        return out
    e, jac = _residuals(theta, layout, _prepare([seg], layout.order, layout.active), True)
    out[0] = e @ e
    out[1:1 + size] = jac.T @ e
    out[1 + size:] = (jac.T @ jac).ravel()
    return out


def _solve(xtx: np.ndarray, xty: np.ndarray) -> np.ndarray:
    try:
        return np.linalg.solve(xtx, xty)
    except np.linalg.LinAlgError:
        return np.linalg.lstsq(xtx, xty, rcond=None)[0]


class LMFit:
    """Damped Gauss-Newton on summed terms, one coefficient set (one series or a pool).

    The caller feeds ``observe_terms`` (sums of ``series_terms``), then, while
    ``phase == 'ar'``, ``observe_ar`` (sums of ``ar_start_terms``), then loops:
    ``candidates()`` gives trial coefficient vectors in increasing damping,
    the caller evaluates them (sums of ``candidate_terms``) and calls
    ``observe`` with the first whose sum of squares does not exceed the
    current one, or None. The damping schedule is the same whether the
    candidates are evaluated one at a time or all at once.
    """

    LADDER = 5

    def __init__(self, order: Order, n_regressors: int, min_rows: int | None = None,
                 max_iter: int = 200, tol: float = 1e-10):
        self.order, self.k, self.max_iter, self.tol = order, n_regressors, max_iter, tol
        self.min_rows = min_rows if min_rows is not None else \
            order.warmup + 2 * (1 + n_regressors + order.p + order.P + order.q)
        self.phase, self.status, self.iterations = "terms", None, 0
        self.members, self.n_obs, self.n_res = 0, 0, 0
        self.layout = self.theta = self.beta0 = None
        self.sse = self.g = self.h = None
        self.lam = self.lam_try = self.lam_next = 1e-3
        self.ladder: list = []

    @property
    def done(self) -> bool:
        return self.phase == "done"

    def observe_terms(self, t: np.ndarray) -> None:
        k = self.k
        self.n_obs, self.members, self.n_res = int(t[0]), int(t[1]), int(t[2])
        if self.n_res == 0 or self.n_res < self.min_rows - self.order.warmup:
            self.status, self.phase = "too_short", "done"
            return
        if t[3] == 0:
            self.status, self.phase = "degenerate", "done"
            return
        active = np.flatnonzero(t[4:4 + k] > 0)
        self.layout = Layout(self.order, active)
        xtx = t[4 + k:4 + k + (k + 1) ** 2].reshape(k + 1, k + 1)
        xty = t[4 + k + (k + 1) ** 2:]
        cols = np.r_[0, 1 + active]
        self.beta0 = _solve(xtx[np.ix_(cols, cols)], xty[cols])[1:] if len(active) else np.zeros(0)
        self.phase = "ar"

    def observe_ar(self, t: np.ndarray) -> None:
        o = self.order
        m = 1 + o.p + o.P
        xtx, xty = t[:m * m].reshape(m, m), t[m * m:]
        c, a, A = 0.0, np.zeros(o.p), np.zeros(o.P)
        if xtx[0, 0] > 0:
            coef = _solve(xtx, xty)
            c, a, A = coef[0], coef[1:1 + o.p], coef[1 + o.p:]
            if not admissible(a, A, np.zeros(o.q)):
                a, A = np.zeros(o.p), np.zeros(o.P)
                c = float(xty[0] / xtx[0, 0])
        self.theta = np.r_[c, self.beta0, a, A, np.zeros(o.q)]
        self.phase = "init"

    def candidates(self) -> list[np.ndarray]:
        return list(self.trials())

    def trials(self) -> Iterator[np.ndarray]:
        """The candidates one by one, so that none is worked out beyond the one that is taken."""
        if self.phase == "init":
            yield self.theta
        if self.phase != "search":
            return
        scale = np.diag(self.h).copy()
        scale[scale <= 0] = 1.0
        lam, self.ladder = self.lam_try, []
        while lam <= 1e10 and len(self.ladder) < self.LADDER:
            try:
                step = np.linalg.solve(self.h + lam * np.diag(scale), -self.g)
            except np.linalg.LinAlgError:
                lam *= 10
                continue
            cand = self.theta + step
            _, _, a, A, m = self.layout.unpack(cand)
            if admissible(a, A, m):
                self.ladder.append((lam, cand))
                yield cand
            lam *= 10
        self.lam_next = lam
        if not self.ladder:
            self.status, self.phase = "ok", "done"

    def acceptable(self, sse: float) -> bool:
        return bool(np.isfinite(sse) and (self.phase == "init" or sse <= self.sse))

    def observe(self, index: int | None, t: np.ndarray | None) -> None:
        size = self.layout.size
        if self.phase == "init":
            self.sse, self.g = float(t[0]), t[1:1 + size]
            self.h = t[1 + size:].reshape(size, size)
            self.phase, self.iterations, self.lam_try = "search", 1, self.lam
            return
        if index is None:
            self.lam_try = self.lam_next
            if self.lam_try > 1e10:
                self.status, self.phase = "ok", "done"
            return
        lam, cand = self.ladder[index]
        gain, step = self.sse - float(t[0]), cand - self.theta
        self.theta = cand
        self.sse, self.g = float(t[0]), t[1:1 + size]
        self.h = t[1 + size:].reshape(size, size)
        self.lam = self.lam_try = max(lam / 10, 1e-12)
        if gain <= self.tol * max(self.sse, 1e-300) and \
                np.max(np.abs(step)) < 1e-6 * (1 + np.max(np.abs(self.theta))):
            self.status, self.phase = "ok", "done"
        elif self.iterations >= self.max_iter:
            self.status, self.phase = "not_converged", "done"
        else:
            self.iterations += 1

    def result(self) -> Fit:
        base = Fit(self.status or "too_short", self.order, self.k, self.n_obs,
                   beta=[None] * self.k)
        if self.status in ("too_short", "degenerate"):
            return base
        if self.n_res == 0 or not self.sse or self.sse <= 0 or not np.isfinite(self.sse):
            base.status = "degenerate"
            return base
        sigma2 = self.sse / self.n_res
        cov = sigma2 * np.linalg.pinv(self.h)
        std_err = [math.sqrt(v) if v >= 0 else None for v in np.diag(cov)]
        c, beta, a, A, m = self.layout.unpack(self.theta)
        full_beta: list = [None] * self.k
        for pos, i in enumerate(self.layout.active):
            full_beta[i] = float(beta[pos])
        return Fit(
            status=self.status, order=self.order, n_regressors=self.k, n_obs=self.n_obs,
            beta=full_beta, ar=[float(v) for v in a], seasonal_ar=[float(v) for v in A],
            ma=[float(v) for v in m], intercept=float(c), sigma2=float(sigma2),
            log_likelihood=float(-self.n_res / 2.0 * (math.log(2 * math.pi * sigma2) + 1.0)),
            n_resid=self.n_res, iterations=self.iterations, std_err=std_err,
        )


def fit(segments: list[Segment], order: Order = Order(), n_regressors: int = 2,
        min_rows: int | None = None, max_iter: int = 200, tol: float = 1e-10) -> Fit:
    """Fit shared coefficients to one or more segments held in memory.

    ``min_rows``: fewest training rows beyond which a model is fitted, default
    the warm-up plus twice the number of coefficients. A regressor whose
    differenced values are all zero is not estimated and gets a None coefficient.
    """
    f = LMFit(order, n_regressors, min_rows, max_iter, tol)
    empty = Segment(np.zeros(0), np.zeros((0, n_regressors)))
    f.observe_terms(sum((series_terms(s, order, n_regressors) for s in segments),
                        series_terms(empty, order, n_regressors)))
    if f.done:
        return f.result()
    usable = [s for s in segments if len(s.y) > order.warmup]
    f.observe_ar(sum(ar_start_terms(s, order, f.layout.active, f.beta0) for s in usable))
    prep = _prepare(usable, order, f.layout.active)

    def full(theta):
        e, jac = _residuals(theta, f.layout, prep, True)
        return np.r_[e @ e, jac.T @ e, (jac.T @ jac).ravel()]

    f.observe(0, full(f.theta))
    while not f.done:
        index = terms = None
        for i, cand in enumerate(f.trials()):
            # The first trial is mostly taken, so its derivatives are worked out along with it.
            tried = full(cand) if i == 0 else None
            if f.acceptable(float(_sse(cand, f.layout, prep) if tried is None else tried[0])):
                index, terms = i, full(cand) if tried is None else tried
                break
        if not f.done:
            f.observe(index, terms)
    return f.result()


# Many series at once ------------------------------------------------------------------
# Arrays hold one series per position of the first axis and time along the last.

TOGETHER_ROWS = 500_000  # rows of all series that are fitted together
CACHED_SERIES = 4       # series whose derivatives fit a processor's cache


def _block_of(count: int) -> int:
    """Length of the blocks in which so many residuals are filtered."""
    block = 16
    while 4 * block * block < count:
        block *= 2
    return block


def _fading(r: np.ndarray, n: int) -> np.ndarray:
    """Per series, the upper triangular matrix of r^(column - row)."""
    powers, lags = np.zeros((len(r), 2 * n)), np.arange(n)
    powers[:, 0], powers[:, 1:n] = 1.0, r[:, None]
    np.multiply.accumulate(powers[:, :n], axis=1, out=powers[:, :n])
    return powers.take(lags - lags[:, None], axis=1, mode="wrap")


def _filter_together(x: np.ndarray, r: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """y[t] = x[t] + r y[t-1] with one ``r`` below 1 per series, as products of small matrices; changes ``x``.

    ``inside`` filters a block on its own. What the blocks before it leave over is added to its first value.
    """
    blocks = x.reshape(len(x), -1, inside.shape[1])
    if x.shape[2] > inside.shape[1]:
        ends = (blocks @ inside[:, :, -1:]).reshape(*x.shape[:2], -1)
        left = ends[:, :, :-1] @ _fading(inside[:, 0, -1] * r, ends.shape[2] - 1)
        x[:, :, inside.shape[1]::inside.shape[1]] += r[:, None, None] * left
    return (blocks @ inside).reshape(x.shape)


def _roots_outside_together(coefs: np.ndarray, margin: float = 1e-4) -> np.ndarray:
    """``admissible`` for the polynomials 1 + coefs[0] z + ... of many series."""
    if len(coefs) == 1:
        return np.abs(coefs[0]) < 1.0 / (1.0 + margin)
    inside = np.ones(coefs.shape[1], bool)
    rest = coefs * (1.0 + margin) ** np.arange(1, len(coefs) + 1)[:, None]
    while len(rest):
        last, rest = rest[-1], rest[:-1]
        inside &= np.abs(last) < 1.0
        rest = (rest - last * rest[::-1]) / (1.0 - last * last)
    return inside


def _terms_together(theta: np.ndarray, layout: Layout, held: np.ndarray, counts: np.ndarray, chosen: np.ndarray):
    """Per chosen series e'e, J'e and J'J, as ``candidate_terms`` gives them for one.

    ``held`` has each series' differenced target and regressors at its end, and ``counts`` the number of its residuals.
    Only series with equally many blocks share an operation, so a series' terms are the same whatever stands beside it.
    """
    products = np.empty((len(theta), 1 + layout.size, 1 + layout.size))
    blocks = [_block_of(count) for count in counts[chosen].tolist()]
    widths = -(-counts[chosen] // blocks) * blocks
    for run in np.split(np.arange(len(theta)), np.flatnonzero(np.diff(widths)) + 1):
        for first in range(0, len(run), CACHED_SERIES):
            now = slice(run[first], min(run[first] + CACHED_SERIES, run[-1] + 1))
            width = int(widths[now.start])
            series = held[chosen[now], :, held.shape[2] - width - layout.order.ar_lags:]
            out = _residuals_together(theta[now], layout, series, width - counts[chosen[now]], blocks[now.start])
            np.matmul(out, out.transpose(0, 2, 1), out=products[now])
    return products[:, 0, 0], -products[:, 1:, 0], products[:, 1:, 1:]


def _residuals_together(theta: np.ndarray, layout: Layout, series: np.ndarray, unused: np.ndarray, block: int) -> np.ndarray:
    """Per series, rows of its residuals and of their negative derivatives; the first ``unused`` columns are zero.

    Most derivatives are lagged copies of the same few rows.
    """
    o, k, n = layout.order, layout.k, series.shape[2]
    c, beta, a, A, m = (part[..., None] for part in layout.unpack(theta.T))
    season, width = o.P * o.s, n - o.ar_lags
    out = np.empty((len(theta), 1 + layout.size, width))
    for i in range(k):
        series[:, 0] -= beta[i] * series[:, 1 + i]
    lags = np.ones((len(theta), 1 + o.p))
    lags[:, :-1] = -a[::-1, :, 0].T
    plain = np.array([[np.correlate(row, own) for row in rows] for rows, own in zip(series, lags)])
    full, seasonal = plain[:, :, season:], series[:, 0, season:]
    for j in range(1, o.P + 1):
        full = full - A[j - 1][:, None] * plain[:, :, season - j * o.s:season - j * o.s + width]
        seasonal = seasonal - A[j - 1] * series[:, 0, season - j * o.s:n - j * o.s]
        out[:, 1 + k + o.p + j] = plain[:, 0, season - j * o.s:season - j * o.s + width]
    for i in range(1, o.p + 1):
        out[:, 1 + k + i] = seasonal[:, o.p - i:o.p - i + width]
    np.subtract(full[:, 0], c, out=out[:, 0])
    out[:, 1], out[:, 2:2 + k] = 1.0, full[:, 1:]
    if o.q:
        out[:, -1] = 0.0
    for one, none in zip(out, unused.tolist()):
        one[:, :none] = 0.0
    if o.q:
        inside = _fading(-m[0, :, 0], block)
        out = _filter_together(out, -m[0, :, 0], inside)
        out[:, -1:, 1:] = _filter_together(out[:, :1].copy(), -m[0, :, 0], inside)[:, :, :-1]
    return out


def _steps_together(h: np.ndarray, g: np.ndarray, lam: np.ndarray) -> np.ndarray:
    """Damped Gauss-Newton steps; not a number where a series has none."""
    scale = np.diagonal(h, axis1=1, axis2=2).copy()
    scale[scale <= 0] = 1.0
    damped = h + (lam[:, None] * scale)[:, :, None] * np.eye(h.shape[1])
    try:
        return np.linalg.solve(damped, -g[:, :, None])[:, :, 0]
    except np.linalg.LinAlgError:
        if len(h) == 1:
            return np.full_like(g, np.nan)
        return np.concatenate([_steps_together(h[i:i + 1], g[i:i + 1], lam[i:i + 1]) for i in range(len(h))])


def _search_together(fits: list[LMFit], series: list[Segment]) -> None:
    """Take fits with the same layout from their starting coefficients to the end of their search."""
    layout, max_iter, tol = fits[0].layout, fits[0].max_iter, fits[0].tol
    prep = _prepare(series, layout.order, layout.active)
    counts = np.array([len(one.w) - layout.order.ar_lags for one in prep])
    held = np.zeros((len(prep), 1 + layout.k, max(count + _block_of(count) for count in counts.tolist()) + layout.order.ar_lags))
    for into, one in zip(held, prep):
        into[0, -len(one.w):], into[1:, -len(one.w):] = one.w, one.z.T
    theta = np.array([f.theta for f in fits])
    sse, g, h = _terms_together(theta, layout, held, counts, np.arange(len(fits)))
    lam, iterations = np.array([f.lam for f in fits]), np.ones(len(fits), int)
    status, open_ = np.full(len(fits), "ok", object), np.arange(len(fits))
    while len(open_):
        trial = theta[open_] + _steps_together(h[open_], g[open_], lam[open_])
        _, _, a, A, m = layout.unpack(trial.T)
        fine = np.isfinite(trial).all(axis=1)
        for coefs in (-a, -A, m):
            fine &= _roots_outside_together(coefs)
        tried, trial = open_[fine], trial[fine]
        new = _terms_together(trial, layout, held, counts, tried)
        better = np.isfinite(new[0]) & (new[0] <= sse[tried])
        taken, trial = tried[better], trial[better]
        gain, step = sse[taken] - new[0][better], np.abs(trial - theta[taken]).max(axis=1)
        theta[taken], sse[taken], g[taken], h[taken] = trial, *(term[better] for term in new)
        settled = (gain <= tol * np.maximum(sse[taken], 1e-300)) & (step < 1e-6 * (1 + np.abs(trial).max(axis=1)))
        spent = ~settled & (iterations[taken] >= max_iter)
        status[taken[spent]] = "not_converged"
        iterations[taken[~settled & ~spent]] += 1
        refused = np.setdiff1d(open_, taken)
        lam[taken], lam[refused] = np.maximum(lam[taken] / 10, 1e-12), lam[refused] * 10
        open_ = np.sort(np.r_[taken[~settled & ~spent], refused[lam[refused] <= 1e10]])
    for i, f in enumerate(fits):
        f.theta, f.sse, f.g, f.h = theta[i], float(sse[i]), g[i], h[i]
        f.iterations, f.status, f.phase = int(iterations[i]), status[i], "done"


def fit_many(series: list[Segment], order: Order = Order(), n_regressors: int = 2,
             min_rows: int | None = None, max_iter: int = 200, tol: float = 1e-10) -> list[Fit]:
    """One model per series: the estimator and steps of ``fit``, many series per array operation.

    A series with numbers beyond calculation gets the status 'degenerate'.
    """
    def attempt(i: int, work):
        try:
            return work()
        except (np.linalg.LinAlgError, ValueError, OverflowError):
            out[i] = Fit("degenerate", order, n_regressors, len(series[i].y), beta=[None] * n_regressors)

    out: list = [None] * len(series)
    with np.errstate(all="ignore"):
        if order.q > 1:
            for i, one in enumerate(series):
                out[i] = attempt(i, lambda: fit([one], order, n_regressors, min_rows, max_iter, tol)) or out[i]
            return out
        fits = [LMFit(order, n_regressors, min_rows, max_iter, tol) for _ in series]
        alike: dict[tuple, list[int]] = {}

        def start(f: LMFit, one: Segment) -> None:
            f.observe_terms(series_terms(one, order, n_regressors))
            if not f.done:
                f.observe_ar(ar_start_terms(one, order, f.layout.active, f.beta0))

        for i in sorted(range(len(series)), key=lambda i: len(series[i].y)):
            attempt(i, lambda: start(fits[i], series[i]))
            if out[i] is None and not fits[i].done:
                alike.setdefault(tuple(fits[i].layout.active), []).append(i)
        for members in alike.values():
            while members:
                size = max(1, TOGETHER_ROWS // len(series[members[-1]].y))
                now, members = members[-size:], members[:-size]
                _search_together([fits[i] for i in now], [series[i] for i in now])
        for i, f in enumerate(fits):
            if out[i] is None:
                out[i] = attempt(i, f.result) or out[i]
    return out


def _coefficients(model: Fit):
    beta = np.array([0.0 if b is None else b for b in model.beta], float)
    return (float(model.intercept), beta, np.asarray(model.ar, float),
            np.asarray(model.seasonal_ar, float), np.asarray(model.ma, float))


def one_step_errors(model: Fit, seg: Segment) -> np.ndarray:
    """Residuals e[t] for rows warmup .. n-1 of ``seg`` under a fitted model."""
    o = model.order
    c, beta, a, A, m = _coefficients(model)
    dpoly = diff_poly(o)
    if len(seg.y) <= o.warmup:
        return np.zeros(0)
    w = _apply(dpoly, seg.y, o.diff_rows)
    z = _apply(dpoly, seg.x, o.diff_rows) if len(beta) else np.zeros((len(w), 0))
    v = w - (z @ beta if len(beta) else 0.0)
    ns, ss = _ar_polys(a, A, o.s)
    q = _apply(np.convolve(ns, ss), v, o.ar_lags) - c
    if o.q == 1:
        return _recursive_filter(q, -m[0])
    e = np.zeros(len(q))
    for t in range(len(q)):
        e[t] = q[t] - sum(m[j - 1] * e[t - j] for j in range(1, o.q + 1) if t - j >= 0)
    return e


def fitted_values(model: Fit, seg: Segment) -> np.ndarray:
    """One-step-ahead expected y for each row; NaN for the warm-up rows."""
    out = np.full(len(seg.y), np.nan)
    e = one_step_errors(model, seg)
    w0 = model.order.warmup
    if len(e):
        out[w0:] = seg.y[w0:] - e
    return out


def forecast(model: Fit, seg: Segment, x_future: np.ndarray) -> np.ndarray:
    """Forecast len(x_future) rows after the end of ``seg``, future errors zero.

    Differenced rows from before the start of a short series count as zero. A series with fewer
    rows than the differencing needs has no level to start from: its forecasts are NaN.
    """
    o = model.order
    h = len(x_future)
    n = len(seg.y)
    if h == 0 or n < o.diff_rows:
        return np.full(h, np.nan)
    c, beta, a, A, m = _coefficients(model)
    e = one_step_errors(model, seg)
    dpoly = diff_poly(o)
    x = np.vstack([seg.x, x_future]) if seg.x.size or len(beta) else np.zeros((n + h, 0))
    y = np.r_[np.asarray(seg.y, float), np.zeros(h)]
    z = _apply(dpoly, x, o.diff_rows) if len(beta) else np.zeros((n + h - o.diff_rows, 0))
    w = _apply(dpoly, y[:n], o.diff_rows)
    v = np.r_[w - (z[:len(w)] @ beta if len(beta) else 0.0), np.zeros(h)]
    ns, ss = _ar_polys(a, A, o.s)
    phi = np.convolve(ns, ss)
    # residual of diff-row u is e[u - ar_lags]
    for t in range(n, n + h):
        u = t - o.diff_rows
        val = c - sum(phi[j] * v[u - j] for j in range(1, min(len(phi), u + 1)))
        for j in range(1, o.q + 1):
            r = u - j - o.ar_lags
            if 0 <= r < len(e) and u - j < len(w):
                val += m[j - 1] * e[r]
        v[u] = val
        wu = val + (z[u] @ beta if len(beta) else 0.0)
        y[t] = wu - sum(dpoly[j] * y[t - j] for j in range(1, len(dpoly)))
    return y[n:]
