"""NumPy kernels: k-means, unit-root tests and the seasonal model, on seeded simulated data."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from wattcast.kernels import kmeans, sarima, unit_root
from wattcast.operators.partitioning import whole_groups


def _simulate(n, a, A, m, beta, c=0.0, seed=1):
    rng = np.random.default_rng(seed)
    order = sarima.Order()
    e = rng.normal(size=n)
    ns, ss = sarima._ar_polys(np.asarray(a), np.asarray(A), order.s)
    phi = np.convolve(ns, ss)
    v = np.zeros(n)
    for t in range(n):
        v[t] = c + e[t] + (m * e[t - 1] if t else 0.0) - sum(
            phi[j] * v[t - j] for j in range(1, len(phi)) if t - j >= 0)
    dpoly = sarima.diff_poly(order)
    u = np.zeros(n + order.diff_rows)
    for t in range(order.diff_rows, len(u)):
        u[t] = v[t - order.diff_rows] - sum(dpoly[j] * u[t - j] for j in range(1, len(dpoly)))
    u = u[order.diff_rows:]
    x = np.column_stack([rng.integers(0, 3, n).astype(float), (rng.random(n) < 0.05) * 1.0])
    return x @ np.asarray(beta) + u, x


def test_planted_clusters_recovered_in_order():
    rng = np.random.default_rng(3)
    centres = np.array([[0.9, 0.1, 0.1], [0.1, 0.9, 0.1], [0.1, 0.1, 0.9]])
    pts = np.vstack([c + rng.normal(0, 0.02, (40, 3)) for c in centres])
    res = kmeans.kmeans(pts[rng.permutation(len(pts))], 3, seed=5)
    got = res.centres
    assert np.all(np.diff(got[:, 0]) >= 0)  # numbered by temperature
    assert np.allclose(sorted(got[:, 0]), [0.1, 0.1, 0.9], atol=0.02)
    # every point nearest its own centre, every centre the mean of its members
    d = ((pts[:, None] - got[None]) ** 2).sum(2)
    res2 = kmeans.kmeans(pts, 3, seed=5)
    assert np.array_equal(d.argmin(1), kmeans.lloyd(pts, got, 10).labels)
    for j in range(3):
        assert np.allclose(res2.centres[j], pts[res2.labels == j].mean(0))


def test_kmeans_caps_k_at_distinct_points():
    pts = np.array([[0.0, 0, 0], [0.0, 0, 0], [1.0, 1, 1]])
    res = kmeans.kmeans(pts, 3)
    assert len(res.centres) == 2 and list(res.labels) == [0, 0, 1]


def test_unit_root_white_noise_and_random_walk():
    rng = np.random.default_rng(11)
    wn = rng.normal(size=400)
    rw = np.cumsum(rng.normal(size=400))
    assert unit_root.adf_test(wn).p_value < 0.01
    assert unit_root.adf_test(rw).p_value > 0.05
    assert unit_root.adf_test(np.diff(rw)).p_value < 0.01
    assert unit_root.adf_test(np.arange(3.0)).status == "too_short"


def test_mackinnon_constants_are_consistent():
    c1, c5, c10 = unit_root.mackinnon_crit(10 ** 9)
    for crit, p in ((c1, 0.01), (c5, 0.05), (c10, 0.10)):
        assert unit_root.mackinnon_p(crit) == pytest.approx(p, abs=2e-3)


def test_adf_statistic_matches_direct_least_squares():
    rng = np.random.default_rng(4)
    y = np.cumsum(rng.normal(size=200)) * 0.1 + rng.normal(size=200)
    res = unit_root.adf_test(y, maxlag=0)
    dy, ylag = np.diff(y), y[:-1]
    x = np.column_stack([ylag, np.ones(len(ylag))])
    beta, *_ = np.linalg.lstsq(x, dy, rcond=None)
    resid = dy - x @ beta
    se = np.sqrt(resid @ resid / (len(dy) - 2) * np.linalg.inv(x.T @ x)[0, 0])
    assert res.statistic == pytest.approx(beta[0] / se)


def test_seasonal_model_recovers_known_coefficients():
    y, x = _simulate(1500, [0.5, 0, 0, 0, 0, 0, 0], [-0.4], 0.0, [1.5, 3.0])
    fit = sarima.fit([sarima.Segment(y, x)])
    assert fit.status == "ok"
    se = dict(zip(sarima.param_names(fit.order, ["weather_cluster", "holiday_ind"]), fit.std_err))
    assert abs(fit.beta[0] - 1.5) < 4 * se["weather_cluster"]
    assert abs(fit.beta[1] - 3.0) < 4 * se["holiday_ind"]
    assert abs(fit.ar[0] - 0.5) < 4 * se["ar.L1"]
    assert abs(fit.seasonal_ar[0] + 0.4) < 4 * se["ar.S.L12"]
    assert fit.sigma2 == pytest.approx(1.0, rel=0.15)


def test_jacobian_matches_finite_differences():
    y, x = _simulate(300, [0.3, 0, 0, 0, 0, 0, 0.1], [-0.3], 0.4, [1.0, 2.0])
    layout = sarima.Layout(sarima.Order(), np.array([0, 1]))
    prep = sarima._prepare([sarima.Segment(y, x)], layout.order, layout.active)
    theta = np.r_[0.1, 1.0, 2.0, 0.3, 0, 0, 0, 0, 0, 0.1, -0.3, 0.4]
    _, jac = sarima._residuals(theta, layout, prep, True)
    for i in range(len(theta)):
        d = np.zeros(len(theta))
        d[i] = 1e-6
        hi, _ = sarima._residuals(theta + d, layout, prep, False)
        lo, _ = sarima._residuals(theta - d, layout, prep, False)
        assert np.allclose(jac[:, i], (hi - lo) / 2e-6, atol=1e-5)


def test_fitted_values_use_only_the_past_and_forecast_ignores_future():
    y, x = _simulate(400, [0.3, 0, 0, 0, 0, 0, 0], [0.0], 0.3, [1.0, 2.0])
    fit = sarima.fit([sarima.Segment(y[:370], x[:370])])
    base = sarima.fitted_values(fit, sarima.Segment(y, x))
    y2 = y.copy()
    y2[200] += 100.0
    moved = sarima.fitted_values(fit, sarima.Segment(y2, x))
    assert np.all(np.isnan(base[:32]))
    assert np.allclose(base[:201], moved[:201], equal_nan=True)
    assert not np.allclose(base[201:], moved[201:])
    f1 = sarima.forecast(fit, sarima.Segment(y[:370], x[:370]), x[370:399])
    assert len(f1) == 29 and np.all(np.isfinite(f1))


def test_status_rules():
    y, x = _simulate(200, [0.3, 0, 0, 0, 0, 0, 0], [0.0], 0.0, [1.0, 2.0])
    assert sarima.fit([sarima.Segment(y[:55], x[:55])]).status == "too_short"
    assert sarima.fit([]).status == "too_short" and sarima.fit([]).n_obs == 0
    assert sarima.fit([sarima.Segment(y[:56], x[:56])]).status in ("ok", "not_converged")
    assert sarima.fit([sarima.Segment(np.full(100, 4.0), x[:100])]).status == "degenerate"
    const_x = np.column_stack([np.full(200, 2.0), x[:, 1]])
    fit = sarima.fit([sarima.Segment(y, const_x)])
    assert fit.beta[0] is None and fit.beta[1] is not None


def test_pooled_fit_of_one_series_equals_single_and_ignores_member_order():
    y, x = _simulate(300, [0.3, 0, 0, 0, 0, 0, 0], [-0.2], 0.2, [1.0, 2.0], seed=2)
    y2, x2 = _simulate(250, [0.3, 0, 0, 0, 0, 0, 0], [-0.2], 0.2, [1.0, 2.0], seed=3)
    single = sarima.fit([sarima.Segment(y, x)])
    assert np.allclose(single.theta(), sarima.fit([sarima.Segment(y, x)]).theta())
    ab = sarima.fit([sarima.Segment(y, x), sarima.Segment(y2, x2)])
    ba = sarima.fit([sarima.Segment(y2, x2), sarima.Segment(y, x)])
    assert np.allclose(ab.theta(), ba.theta(), atol=1e-8)
    assert ab.n_obs == 550


def test_forecasts_of_short_series():
    order = sarima.Order()
    y, x = _simulate(400, [0.3, 0, 0, 0, 0, 0, 0], [0.2], 0.3, [1.0, 2.0])
    model = sarima.fit([sarima.Segment(y, x)], order, x.shape[1])
    for n, known in ((0, False), (5, False), (12, False), (13, True), (20, True), (33, True)):
        for steps in (3, 29):
            got = sarima.forecast(model, sarima.Segment(y[:n], x[:n]), x[n:n + steps])
            assert len(got) == steps and np.isfinite(got).all() == known and np.isnan(got).all() != known


def test_trial_steps_are_worked_out_one_by_one(monkeypatch):
    checked = []
    monkeypatch.setattr(sarima, "admissible", lambda *parts, real=sarima.admissible: checked.append(1) or real(*parts))
    y, x = _simulate(400, [0.3, 0, 0, 0, 0, 0, 0], [0.2], 0.3, [1.0, 2.0])
    model = sarima.fit([sarima.Segment(y, x)], sarima.Order(), x.shape[1])
    assert model.status == "ok" and len(checked) <= 3 * model.iterations + 20


def test_admissible_agrees_with_the_roots():
    rng = np.random.default_rng(3)
    for _ in range(300):
        a = rng.normal(size=rng.integers(2, 8)) * 0.5
        outside = np.abs(np.roots(np.r_[1.0, -a][::-1])) > 1.0001
        assert sarima.admissible(a, np.zeros(1), np.zeros(1)) == outside.all()


def test_starting_centres_serve_every_smaller_k():
    pts = np.random.default_rng(4).random((300, 3))
    starts = kmeans.starting_centres(pts, 8, 5, 1)
    for k in range(1, 9):
        shared, own = kmeans.kmeans(pts, k, 5, 100, 1, starts), kmeans.kmeans(pts, k, 5, 100, 1)
        assert np.array_equal(shared.labels, own.labels) and shared.inertia == own.inertia
        d = ((pts[:, None] - own.centres) ** 2).sum(axis=2)
        assert np.array_equal(own.labels, d.argmin(axis=1))


@pytest.mark.parametrize("order", [sarima.Order(), sarima.Order(q=0), sarima.Order(p=1), sarima.Order(p=0, P=0), sarima.Order(P=0)])
def test_series_fitted_together_equal_single_fits(order, monkeypatch):
    series = [sarima.Segment(*_simulate(180 + 15 * i, [0.3, 0, 0, 0, 0, 0, 0], [0.2], 0.3, [1.0, 2.0])) for i in range(20)]
    series += [sarima.Segment(series[0].y[:20], series[0].x[:20]), sarima.Segment(np.ones(200), series[3].x[:200]),
               sarima.Segment(np.full(200, np.inf), series[3].x[:200]), sarima.Segment(series[1].y, series[1].x * [1, 0])]
    passes = []
    monkeypatch.setattr(sarima, "_terms_together", lambda *parts, real=sarima._terms_together: passes.append(1) or real(*parts))
    together = sarima.fit_many(series, order, 2)
    singles = [sarima.fit([one], order, 2) for one in series[:22] + series[23:]]
    assert together[22].status == "degenerate"
    for one, other in zip(singles, together[:22] + together[23:]):
        assert (one.status, one.iterations, one.n_resid) == (other.status, other.iterations, other.n_resid)
        if one.status == "ok":
            assert np.allclose(one.theta(), other.theta(), rtol=1e-5, atol=1e-7)
            assert np.isclose(one.log_likelihood, other.log_likelihood, rtol=1e-9)
    assert len(passes) < sum(one.iterations for one in singles)


def test_groups_stay_whole_between_batches():
    rows = pd.DataFrame({"a": ["x"] * 7 + ["y"] * 2 + [None] * 3, "b": [1] * 3 + [2] * 5 + [1] * 4, "n": range(12)})
    for size in (1, 2, 5, 12):
        for limit in (1, 4, 100):
            runs = list(whole_groups((rows[i:i + size] for i in range(0, 12, size)), ["a", "b"], limit))
            assert [group["n"].tolist() for run in runs for group in run] == [[0, 1, 2], [3, 4, 5, 6], [7], [8], [9, 10, 11]]


def test_kmeans_follows_only_the_best_start_to_the_end(monkeypatch):
    pts, followed = np.random.default_rng(8).random((400, 3)), []
    every = kmeans.lloyd_starts(pts, kmeans.starting_centres(pts, 3, 10, 1), 600)
    monkeypatch.setattr(kmeans, "lloyd_starts", lambda x, centres, most, real=kmeans.lloyd_starts: followed.append(len(centres)) or real(x, centres, most))
    assert np.isclose(kmeans.kmeans(pts, 3, 10, 600, 1).inertia, min(one.inertia for one in every), rtol=1e-12)
    assert set(followed) == {1}


def test_terms_of_a_series_do_not_depend_on_those_beside_it():
    series = [sarima.Segment(*_simulate(n, [0.3, 0, 0, 0, 0, 0, 0], [0.2], 0.3, [1.0, 2.0])) for n in (90, 91, 95, 180, 1500)]
    alone = [sarima.fit_many([one])[0] for one in series]
    for one, other in zip(alone, sarima.fit_many(series)):
        assert one.theta().tolist() == other.theta().tolist() and one.log_likelihood == other.log_likelihood
    layout = sarima.Layout(sarima.Order(), np.array([0, 1]))
    prep, theta = sarima._prepare(series[3:], layout.order, layout.active), np.array([alone[3].theta(), alone[4].theta()])
    counts = np.array([len(one.w) - layout.order.ar_lags for one in prep])
    held = np.zeros((2, 3, 1600))
    for into, one in zip(held, prep):
        into[0, -len(one.w):], into[1:, -len(one.w):] = one.w, one.z.T
    for i, terms in enumerate(zip(*sarima._terms_together(theta, layout, held, counts, np.arange(2)))):
        expected = sarima.candidate_terms(series[3 + i], layout, theta[i])
        assert np.allclose(np.concatenate([np.ravel(term) for term in terms]), expected, rtol=1e-8, atol=1e-6)
