"""Forecasts from issued weather, for the coming week, from several points in the past and for new households."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.oracle import run_sql
from wattcast.operators import issued, models, unmetered
from wattcast.operators.frame import FEATURES
from wattcast.plans import jobs, modelling
from wattcast.sources.tables import WEATHER_MEASURES, RawTables

LATEST_ISSUE_SQL = f"""
SELECT first_day, day, max(issued_at) AS issued_at
FROM (SELECT CAST(time AS DATE) AS day, CAST(time AS DATE) - CAST(lead AS INT) AS first_day, issued_at
      FROM weather_forecasts, range(7) r(lead)
      WHERE {" AND ".join(f"isfinite({c})" for c in WEATHER_MEASURES)})
WHERE issued_at < first_day GROUP BY first_day, day
"""


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def frame(spark, folder):
    return modelling.stored_frame(spark, folder)


@pytest.fixture(scope="module")
def forecasts(spark, folder):
    return RawTables(spark, folder).weather_forecasts


def values(df, *keys: str) -> dict:
    return {tuple(row[k] for k in keys): row for row in df.collect()}


def same(a, b) -> bool:
    return a is b or a is not None and b is not None and (a == b or np.isclose(a, b, rtol=1e-9) or a != a and b != b)


def test_latest_issue_before_the_first_day(folder, forecasts):
    got = {(r.first_day, r.day, r.issued_at) for r in issued.latest_issues(forecasts, 7).collect()}
    want = run_sql(folder, LATEST_ISSUE_SQL)
    assert got == {
        (pd.Timestamp(a).date(), pd.Timestamp(b).date(), c.to_pydatetime()) for a, b, c in want.itertuples(index=False)}


def test_held_out_energy_and_weather_never_matter(frame, forecasts):
    test = F.col("split") == "test"
    other = frame
    for name in ["energy_sum", *FEATURES]:
        other = other.withColumn(name, F.when(test, F.lit(3.5) * F.col(name) + 1).otherwise(F.col(name)))
    before = values(issued.forecast_with_issued_weather(frame, forecasts), "household_id", "day")
    after = values(issued.forecast_with_issued_weather(other, forecasts), "household_id", "day")
    assert before.keys() == after.keys() == {(r.household_id, r.day) for r in frame.where(test).collect()}
    assert all(same(row.predicted, after[key].predicted) and row.weather_cluster == after[key].weather_cluster
               for key, row in before.items())
    assert all(row.issued_at.date() < row.day for row in before.values() if row.issued_at)
    assert any(row.predicted is not None for row in before.values())


def test_day_without_forecast_leaves_the_others_alone(frame, forecasts):
    one = frame.where(F.col("household_id") == frame.groupBy("household_id").count().orderBy(F.desc("count")).first()[0])
    whole = values(issued.forecast_with_issued_weather(one, forecasts), "day")
    gap = sorted(whole)[3][0]
    part = values(issued.forecast_with_issued_weather(one, forecasts.where(F.to_date("time") != F.lit(gap))), "day")
    assert part[gap,].predicted is None and part[gap,].weather_cluster is None and part[gap,].issued_at is None
    assert all(same(row.predicted, part[day].predicted) for day, row in whole.items() if day != (gap,))


def test_next_week_continues_each_series(spark, folder, frame, forecasts):
    rows = values(issued.next_week_forecast(frame, forecasts, jobs.holidays(spark, folder)), "household_id", "step")
    last = {r.household_id: r.last for r in frame.groupBy("household_id").agg(F.max("day").alias("last")).collect()}
    assert set(rows) == {(household, step) for household in last for step in range(1, 8)}
    for (household, step), row in rows.items():
        assert row.day == last[household] + dt.timedelta(step)
        assert row.issued_at is None or row.issued_at.date() <= last[household]
    # With the last days' own weather as the forecast, the first step is that of a model fitted on all rows.
    clustered = modelling.clustering.with_weather_clusters(frame).withColumn("split", F.lit("train"))
    fits = values(models.fit_models(clustered), "household_id")
    assert {k for k, row in fits.items() if row.status in ("ok", "not_converged")} == {
        (household,) for (household, _), row in rows.items() if row.predicted is not None and row.predicted == row.predicted}


def test_backtest_shuffles_no_copies_of_rows(frame):
    plan = models.backtest(frame, 4)._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" not in plan and "MapInPandas" in plan


def test_backtest_folds(frame):
    few = [r[0] for r in frame.select("household_id").distinct().orderBy("household_id").limit(4).collect()]
    some = frame.where(F.col("household_id").isin(few))
    rows = values(models.backtest(some, 4), "household_id", "day")
    held_out = values(models.forecast_households(some), "household_id", "day")
    first = {key: row for key, row in rows.items() if row.fold == 0}
    assert first.keys() == held_out.keys()
    assert all(same(row.predicted, held_out[key].predicted) and row.step == held_out[key].step for key, row in first.items())
    late = models.position_from_end() <= 60
    changed = some.select("*", late.alias("late")).withColumn(
        "energy_sum", F.when(F.col("late"), 99.0).otherwise(F.col("energy_sum"))).drop("late")
    after = values(models.backtest(changed, 4), "household_id", "day")
    early = {key: row for key, row in rows.items() if row.fold >= 2}
    assert early and all(same(row.predicted, after[key].predicted) for key, row in early.items())


def test_new_households_by_plain_least_squares(spark, folder, frame):
    profiles = jobs.profiles(spark, folder)
    rows = frame.join(profiles.select("household_id", *models.PROFILE_REGRESSORS).dropna(), "household_id").toPandas()
    got = unmetered.new_household_forecast(frame, profiles).toPandas().set_index(["household_id", "day"]).predicted
    assert len(got) == (rows.split == "test").sum()
    x = rows.assign(intercept=1.0)[unmetered.REGRESSORS].to_numpy(float)
    for household in rows.household_id.unique():
        own = (rows.household_id == household).to_numpy()
        fit = ~own & (rows.split == "train").to_numpy()
        beta, _, rank, _ = np.linalg.lstsq(x[fit], rows.energy_sum[fit], rcond=None)
        ahead = own & (rows.split == "test").to_numpy()
        want = pd.Series(x[ahead] @ beta, pd.MultiIndex.from_frame(rows.loc[ahead, ["household_id", "day"]]))
        assert np.allclose(got.loc[want.index], want, rtol=1e-6) if rank == 9 else got.loc[want.index].isna().all()


def test_too_few_profiles_determine_nothing(frame, spark, folder):
    profiles = jobs.profiles(spark, folder).dropna(subset=list(models.PROFILE_REGRESSORS)).join(
        frame.select("household_id").distinct(), "household_id").orderBy("household_id").limit(4)
    rows = unmetered.new_household_forecast(frame, profiles).collect()
    assert rows and all(row.predicted is None for row in rows)


def test_chosen_days_equal_the_separate_stages(spark, folder):
    days = [dt.date(2013, 12, 24), dt.date(2013, 12, 25), dt.date(2013, 12, 25), dt.date(2013, 6, 3)]
    got = values(modelling.chosen_days_report(spark, folder, days), "household_id", "day")
    fitted = modelling.predict_in_sample(spark, folder).withColumnRenamed("fitted", "predicted")
    ahead = modelling.forecast_holdout(spark, folder).select(fitted.columns)
    want = values(fitted.union(ahead).where(F.col("day").isin(days)), "household_id", "day")
    assert got.keys() == want.keys() and all(same(row.predicted, want[key].predicted) for key, row in got.items())
    assert {row.label for row in got.values()} == {"Tue", "Christmas Day", "Mon"}
