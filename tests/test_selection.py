"""Order selection: agreement with direct kernel fits, and with the household models."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from wattcast.kernels import sarima
from wattcast.operators import models, selection


def _made_up_frame(spark):
    """Seeded series made up for the test: two long households, one too short, one flat."""
    rng = np.random.default_rng(11)
    rows = []
    start = dt.date(2013, 1, 1)
    for hh, n, flat in (("H1", 260, False), ("H2", 200, False), ("H3", 25, False),
                        ("H4", 120, True)):
        cluster = rng.integers(0, 3, n)
        holiday = (rng.random(n) < 0.05).astype(int)
        noise = rng.normal(size=n)
        level = np.cumsum(noise) * 0.3 + 10 + 0.8 * cluster + 2.0 * holiday
        for t in range(n):
            energy = 5.0 if flat else float(level[t])
            rows.append((hh, start + dt.timedelta(days=t), energy, int(cluster[t]),
                         int(holiday[t]), "train"))
        # A test row that must not reach the fits.
        rows.append((hh, start + dt.timedelta(days=n), 1e6, 0, 0, "test"))
    return spark.createDataFrame(
        rows, "household_id string, day date, energy_sum double, weather_cluster int, "
              "holiday_ind int, split string")


@pytest.fixture(scope="module")
def frame(spark):
    return _made_up_frame(spark).repartition(3)


@pytest.fixture(scope="module")
def chosen(frame):
    return selection.select_orders(frame).toPandas()


def test_selection_equals_direct_fits(frame, chosen):
    spec = models.ModelSpec()
    orders = selection.candidate_orders(spec)
    pdf = frame.toPandas()
    for hh, g in pdf.groupby("household_id"):
        g = g[g["split"] == "train"].sort_values("day")
        seg = sarima.Segment(g["energy_sum"].to_numpy(float),
                             g[list(spec.regressors)].to_numpy(float))
        got = chosen[chosen["household_id"] == hh].set_index("model")
        assert len(got) == len(orders)
        expected = []
        for o, fit in selection.fit_candidates(seg, orders, 2, spec.max_iter):
            row = got.loc[selection.order_name(o)]
            assert row["status"] == fit.status
            if fit.status not in ("ok", "not_converged"):
                assert pd.isna(row["aic"]) and pd.isna(row["aic_rank"])
                continue
            k = selection.n_params(fit)
            aic = -2 * fit.log_likelihood + 2 * k
            assert row["aic"] == pytest.approx(aic, rel=1e-12)
            assert row["bic"] == pytest.approx(-2 * fit.log_likelihood + k * math.log(fit.n_resid),
                                               rel=1e-12)
            expected.append((aic, k, selection.order_name(o)))
        ranked = [name for _, _, name in sorted(expected)]
        for position, name in enumerate(ranked, start=1):
            assert got.loc[name, "aic_rank"] == position
        assert list(got.index[got["chosen"]]) == ranked[:1]


def test_candidates_share_residual_rows(chosen):
    usable = chosen[chosen["status"].isin(["ok", "not_converged"])]
    assert set(usable["household_id"]) == {"H1", "H2"}
    assert (usable.groupby("household_id")["n_resid"].nunique() == 1).all()
    for hh, n in (("H1", 260), ("H2", 200)):
        longest = max(o.warmup for o in selection.candidate_orders(models.ModelSpec()))
        assert usable[usable["household_id"] == hh]["n_resid"].iloc[0] == n - longest
    short = chosen[chosen["household_id"].isin(["H3", "H4"])]
    assert not short["chosen"].any()


def test_household_order_matches_household_model(frame, chosen):
    fitted = models.fit_models(frame).filter(F.col("status") == "ok").toPandas()
    main = selection.order_name(models.ModelSpec().order)
    for r in fitted.itertuples():
        row = chosen[(chosen["household_id"] == r.household_id) & (chosen["model"] == main)]
        assert row["log_likelihood"].iloc[0] == pytest.approx(r.log_likelihood, rel=1e-12)
