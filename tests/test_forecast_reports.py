"""Forecast reports against brute-force pandas versions on rows built here."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from wattcast.operators import aggregates

D0 = dt.date(2014, 1, 1)


def _day(i: int) -> dt.date:
    return D0 + dt.timedelta(days=i)


@pytest.fixture(scope="module")
def tables(spark):
    """Made-up forecasts and frames: normal households, a missing forecast, an exact naive one."""
    rng = np.random.default_rng(5)
    frame, pred = [], []
    # (household, train rows, test steps, flat): F wraps past a week, E is shorter than one.
    for h, n_train, steps, flat in (("A", 10, 5, False), ("B", 10, 5, False), ("C", 10, 5, True),
                                    ("E", 4, 9, False), ("F", 8, 9, False)):
        for i in range(n_train):
            frame.append((h, _day(i), 3.0 if flat else float(rng.normal(5, 1)), "train"))
        for step in range(1, steps + 1):
            actual = 3.0 if flat else float(rng.normal(5, 1))
            day = _day(n_train - 1 + step)
            frame.append((h, day, actual, "test"))
            predicted = None if (h == "B" and step == 2) else actual + float(rng.normal(0, .5))
            pred.append((h, day, step, actual, predicted))
    # A household with forecasts but no training rows has no naive forecast.
    pred.append(("D", _day(10), 1, 4.0, 4.5))
    frame_df = spark.createDataFrame(frame, "household_id string, day date, energy_sum double, "
                                            "split string").repartition(3)
    pred_df = spark.createDataFrame(pred, "household_id string, day date, step int, "
                                          "energy_sum double, predicted double").repartition(2)
    return frame_df, pred_df, pd.DataFrame(frame, columns=["household_id", "day", "energy_sum",
                                                           "split"]), \
        pd.DataFrame(pred, columns=["household_id", "day", "step", "energy_sum", "predicted"])


def test_error_by_horizon_equals_brute_force(tables):
    _, pred_df, _, pred = tables
    got = aggregates.error_by_horizon(pred_df).toPandas().set_index("step").sort_index()
    p = pred.dropna(subset=["predicted"])
    e = p["energy_sum"] - p["predicted"]
    want = pd.DataFrame({"n": e.groupby(p["step"]).size(), "bias": e.groupby(p["step"]).mean(),
                         "mae": e.abs().groupby(p["step"]).mean(),
                         "mse": (e * e).groupby(p["step"]).mean()})
    want["rmse"] = np.sqrt(want["mse"])
    assert list(got.index) == list(want.index)
    for c in want.columns:
        assert np.allclose(got[c].to_numpy(float), want[c].to_numpy(float), rtol=1e-12)


def test_forecast_skill_equals_brute_force(tables):
    frame_df, pred_df, frame, pred = tables
    got = aggregates.forecast_skill(pred_df, frame_df).toPandas().set_index("household_id")
    train = frame[frame["split"] == "train"].sort_values("day")
    last = train.groupby("household_id")["energy_sum"].last()
    series = {h: g["energy_sum"].to_list() for h, g in train.groupby("household_id")}
    p = pred.dropna(subset=["predicted"])
    p = p[p["household_id"].isin(last.index)]
    assert sorted(got.index) == sorted(p["household_id"].unique())
    for h, g in p.groupby("household_id"):
        mse = ((g["energy_sum"] - g["predicted"]) ** 2).mean()
        naive = ((g["energy_sum"] - last[h]) ** 2).mean()
        row = got.loc[h]
        assert row["n"] == len(g)
        assert row["mse"] == pytest.approx(mse, rel=1e-12)
        assert row["naive_mse"] == pytest.approx(naive, rel=1e-12, abs=1e-15)
        if naive > 0:
            assert row["skill"] == pytest.approx(1 - mse / naive, rel=1e-12)
        else:
            assert pd.isna(row["skill"])
    assert pd.isna(got.loc["C", "skill"])
    for h, g in p.groupby("household_id"):
        y, row = series[h], got.loc[h]
        if len(y) < 7:
            assert pd.isna(row["weekly_naive_mse"]) and pd.isna(row["weekly_skill"])
            continue
        week = y[-7:]
        weekly = ((g["energy_sum"] - [week[(s - 1) % 7] for s in g["step"]]) ** 2).mean()
        assert row["weekly_naive_mse"] == pytest.approx(weekly, rel=1e-12, abs=1e-15)
        mse = ((g["energy_sum"] - g["predicted"]) ** 2).mean()
        if weekly > 0:
            assert row["weekly_skill"] == pytest.approx(1 - mse / weekly, rel=1e-12)
        else:
            assert pd.isna(row["weekly_skill"])
