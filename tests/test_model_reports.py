"""Reports on models and weather types against plain pandas over the same fits."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from wattcast.operators.frame import SCALED
from wattcast.operators.joins import SEGMENTS
from wattcast.plans import jobs, modelling

DAY = ["household_id", "day"]


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def clustered(spark, folder):
    return modelling.clustered_frame(spark, folder).toPandas()


@pytest.fixture(scope="module")
def fitted(spark, folder):
    return modelling.predict_in_sample(spark, folder).toPandas()


@pytest.fixture(scope="module")
def forecasts(spark, folder):
    made = modelling.forecast_holdout(spark, folder).toPandas()
    made["squared"] = (made["energy_sum"] - made["predicted"]) ** 2
    return made[made["predicted"].notna()]


@pytest.fixture(scope="module")
def scores(spark, folder):
    return jobs.profiles(spark, folder).select("household_id", "acorn_value4").toPandas()


def same(got, want: pd.DataFrame, keys: list[str]) -> None:
    """Equal rows, whatever their order, with numbers equal up to rounding."""
    got, want = (t[list(want.columns)].sort_values(keys).reset_index(drop=True)
                 for t in (got.toPandas(), want))
    assert len(want) > 0
    pd.testing.assert_frame_equal(got, want, check_dtype=False, rtol=1e-9)


def test_fitted_energy_of_chosen_segments_is_that_of_a_full_fit(spark, folder, fitted, scores):
    segments = sorted(scores["acorn_value4"].dropna().astype(int).unique())[:2]
    want = fitted[fitted["fitted"].notna()].merge(
        scores[scores["acorn_value4"].isin(segments)], on="household_id")
    same(modelling.fitted_vs_actual(spark, folder, [int(s) for s in segments]), want, DAY)
    assert modelling.fitted_vs_actual.__defaults__ == (SEGMENTS,)


def test_prediction_error_is_the_mean_squared_miss(spark, folder, forecasts):
    want = forecasts.groupby("household_id")["squared"].agg(n="size", mse="mean").reset_index()
    want["rmse"] = np.sqrt(want["mse"])
    same(modelling.prediction_error(spark, folder), want, ["household_id"])


def test_accuracy_by_segment_weighs_every_forecast_day_alike(spark, folder, forecasts, scores):
    want = forecasts.merge(scores, on="household_id", how="left").groupby(
        "acorn_value4", dropna=False).agg(
        households=("household_id", "nunique"), n=("squared", "size"),
        mse=("squared", "mean")).reset_index()
    same(modelling.forecast_accuracy_by_segment(spark, folder), want, ["acorn_value4"])


def test_holiday_weeks_show_fitted_energy_up_to_three_days_away(spark, folder, fitted):
    holidays = jobs.holidays(spark, folder).toPandas()
    pairs = fitted.merge(holidays, how="cross")
    pairs["offset"] = (pd.to_datetime(pairs["day"]) - pd.to_datetime(pairs["holiday_date"])).dt.days
    want = pairs[pairs["offset"].abs() <= 3]
    names = dict(zip(holidays["holiday_date"], holidays["holiday_name"]))
    want = want.assign(label=[names.get(d) or d.strftime("%a") for d in want["day"]])
    same(modelling.holiday_week(spark, folder),
         want[["holiday_date", *DAY, "offset", "label", "energy_sum", "fitted"]],
         ["holiday_date", *DAY])


def test_weather_types_average_their_days(spark, folder, clustered):
    keys = ["household_id", "weather_cluster"]
    want = clustered.groupby(keys).agg(
        days=("day", "size"), mean_energy=("energy_sum", "mean"),
        mean_temperature_max=("temperature_max", "mean")).reset_index()
    same(modelling.weather_type_energy(spark, folder), want, keys)


def test_model_inputs_hold_all_train_and_test_days(spark, folder, clustered, scores):
    rows = clustered[clustered["split"].isin(["train", "test"])]
    want = rows[[*DAY, "split", "energy_sum", "weather_cluster", "holiday_ind"]].merge(
        scores, on="household_id", how="left")
    same(modelling.model_inputs(spark, folder), want, DAY)


def test_elbow_cost_falls_from_the_total_spread(spark, folder, clustered):
    got = modelling.cluster_elbow(spark, folder).toPandas().sort_values("k")
    for household, rows in got.groupby("household_id"):
        points = clustered.loc[clustered["household_id"] == household, SCALED].to_numpy(float)
        spread = ((points - points.mean(axis=0)) ** 2).sum()
        costs = rows["inertia"].to_numpy()
        if rows["k"].iloc[0] == 1:
            assert costs[0] == pytest.approx(spread)
        assert (costs <= spread + 1e-9).all() and (np.diff(costs) <= 1e-6 * spread + 1e-9).all()
        assert (rows["score"] == -rows["inertia"]).all()
