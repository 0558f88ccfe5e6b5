"""Forecasts that add up, forecasts by half-hour, past readings and similar households."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from wattcast.operators import history, ingest, peers, reconciled
from wattcast.plans import jobs, modelling
from wattcast.sources.tables import RawTables


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def test_levels_add_up_with_the_least_change(spark):
    rng = np.random.default_rng(5)
    sizes = {50: 3, 76: 1, None: 4}
    rows = [("household", part, f"{part}-{i}", 1) for part, size in sizes.items() for i in range(size)]
    rows += [("segment", part, None, size) for part, size in sizes.items()] + [("total", None, None, 8)]
    day = dt.date(2014, 3, 1)
    rows = [(*row, day, float(rng.uniform(1, 20) * row[3])) for row in rows] + [
        (*row, day + dt.timedelta(1), None) for row in rows]
    schema = "level string, acorn_value4 int, household_id string, households long, day date, separate double"
    got = {tuple(r[:4]): r for r in reconciled.reconciled(spark.createDataFrame(rows, schema)).collect()}
    assert len(got) == len(rows) and all(r.predicted is None for r in got.values() if r.day > day)
    today = rows[:12]
    sums = np.array([[row[0] == "total" or row[1] == leaf[1] if row[0] != "household" else row is leaf
                      for leaf in today[:8]] for row in today], float)
    weight = np.array([row[3] for row in today], float) ** -0.5
    leaves = np.linalg.lstsq(sums * weight[:, None], weight * [row[5] for row in today], rcond=None)[0]
    assert np.allclose([got[row[0], row[1], row[2], day].predicted for row in today], sums @ leaves)


def test_reconciled_week(spark, folder):
    rows = modelling.reconciled_forecast(spark, folder).toPandas()
    frame = modelling.stored_frame(spark, folder).toPandas()
    counts = frame.groupby("day").size()
    origin = counts[2 * counts >= counts.max()].index.max()
    members = set(frame.household_id[frame.day == origin])
    own = rows[rows.level == "household"]
    assert set(own.household_id) == members and len(own) == 7 * len(members)
    assert set(rows.day) == {origin + dt.timedelta(i) for i in range(1, 8)}
    total = rows[rows.level == "total"].set_index("day")
    assert (total.households == len(members)).all() and total.separate.notna().any()
    assert np.allclose(own.groupby("day").predicted.sum(min_count=1), total.predicted.sort_index(), equal_nan=True)
    both = own.groupby(["day", "acorn_value4"], dropna=False).predicted.sum(min_count=1).sort_index()
    segments = rows[rows.level == "segment"].set_index(["day", "acorn_value4"]).predicted.sort_index()
    assert np.allclose(both, segments, equal_nan=True)


def test_half_hours_of_the_coming_week(spark, folder):
    got = modelling.half_hour_forecast(spark, folder).toPandas()
    raw = RawTables(spark, folder).half_hours.toPandas().drop_duplicates()
    daily = modelling.next_week_forecast(spark, folder).toPandas()
    daily = daily[daily.household_id.isin(raw.household_id)]
    holidays = {r.holiday_date for r in jobs.holidays(spark, folder).collect()}

    def free(day: dt.date) -> bool:
        return day.weekday() > 4 or day in holidays

    raw = raw[np.isfinite(raw.energy) & (raw.energy >= 0)]
    raw = raw.assign(day=raw.started_at.dt.date, slot=raw.started_at.dt.hour * 2 + raw.started_at.dt.minute // 30)
    got = got.assign(day=got.started_at.dt.date).set_index(["household_id", "day"]).sort_values("started_at")
    assert len(got) == 48 * len(daily) > 0
    for household, week in daily.groupby("household_id"):
        known = raw[(raw.household_id == household) & (raw.day < week.day.min())]
        kind = known.day.map(free)
        for row in week.itertuples():
            means = known[kind == free(row.day)].groupby("slot").energy.mean()
            means = means if len(means) == 48 else known.groupby("slot").energy.mean()
            part = got.loc[[(household, row.day)]]
            assert np.allclose(part.share, means / means.sum())
            assert np.allclose(part.predicted, part.share * row.predicted, equal_nan=True)


def test_past_readings_are_those_of_the_deliveries_until_then(spark, folder):
    raw = RawTables(spark, folder).meter_days
    versions = history.reading_history(raw)
    for moment in ("2012-12-31 12:00:00", "2013-09-01 00:00:00", "2030-01-01 00:00:00"):
        until = raw.filter(F.col("received_at") <= F.lit(moment).cast("timestamp_ntz"))
        want = ingest.clean_meter_days(until, stats=False).select("household_id", "day", "energy_sum")
        got = history.readings_as_of(versions, moment)
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


@pytest.mark.parametrize("rows", [0, 1, 5, 300])
def test_nearest_households_by_comparing_all(spark, rows):
    rng = np.random.default_rng(rows)
    scores = np.where(rng.random((rows, 1)) < 0.3, 7, rng.integers(-5, 300, (rows, 4)) // rng.integers(1, 40, (rows, 1)))
    table = pd.DataFrame(scores, columns=peers.SCORES).astype("int32").assign(household_id=[f"h{i * 7 % 1000}" for i in range(rows)])
    schema = ", ".join([*[f"{s} int" for s in peers.SCORES], "household_id string"])
    got = {(r.household_id, r.peer_id) for r in peers.nearest_households(spark.createDataFrame(table, schema)).collect()}
    want = set()
    for household, own in zip(table.household_id, scores):
        order = sorted(zip(np.abs(scores - own).sum(axis=1), table.household_id))
        want |= {(household, other) for _, other in [one for one in order if one[1] != household][:10]}
    assert got == want
