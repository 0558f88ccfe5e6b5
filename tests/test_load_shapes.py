"""Load profiles and distributed k-means over arrays."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from wattcast.operators import clustering, half_hours, outliers
from wattcast.plans import jobs


def test_types_are_a_partition_by_nearest_mean(spark, data_root):
    rows = jobs.load_shape_types(spark, f"{data_root}/sf0.1").collect()
    typed = [row for row in rows if row.profile is not None]
    x, label = np.array([row.profile for row in typed]), np.array([row.load_type for row in typed])
    assert np.allclose(x.sum(axis=1), 1) and all(row.load_type is None for row in rows if row.profile is None)
    centres = np.array([x[label == k].mean(axis=0) for k in range(3)])
    assert [tuple(c) for c in centres] == sorted(tuple(c) for c in centres)
    distance = ((x[:, None, :] - centres) ** 2).sum(axis=2)
    assert (distance[np.arange(len(x)), label] <= distance.min(axis=1) + 1e-9).all()


def test_profile_needs_every_slot(spark):
    start = dt.datetime(2013, 1, 1)
    rows = [("a", start + dt.timedelta(minutes=30 * i), float(i % 2)) for i in range(48)]
    rows += rows[:5] + [("b", start, 1.0), ("c", start, None)]
    rows += [("d", start + dt.timedelta(minutes=30 * i), 0.0) for i in range(48)]
    got = {row.household_id: row.profile for row in half_hours.load_profiles(
        spark.createDataFrame(rows, "household_id string, started_at timestamp_ntz, energy double")).collect()}
    assert got["a"] == pytest.approx([0.0, 1 / 24] * 24) and got["b"] is got["c"] is got["d"] is None


def test_no_cluster_stays_empty(spark):
    """Three starting centres of which one gets no row: it moves to the farthest row."""
    points = spark.createDataFrame([(i, x) for i, x in enumerate([0.0, 0.01, 0.02, 0.9, 1.0])], "i long, x double")
    new, _ = clustering._lloyd_step(points, ["x"], [np.array([[0.01], [0.95], [5.0]])])
    assert np.allclose(new[0], [[0.01], [0.95], [1.0]]) or np.allclose(new[0], [[0.01], [0.95], [0.9]])
    (_, centres, inertia, _), = clustering.kmeans_all(points, [(3, 0)], columns=["x"], keys=["i"])
    assert len(centres) == 3 and inertia < 0.01


def test_equal_points_are_compared_with_centres_once(spark):
    rows = spark.sql("SELECT id AS i, (id % 7) / 10D AS x FROM range(7000)")
    points = clustering._distinct_points(rows, ["x"], ["i"])
    assert [(round(10 * r.x), r.n, len(set(r.h))) for r in points.orderBy("x").collect()] == [(x, 1000, 1000) for x in range(7)]
    (_, centres, inertia, _), = clustering.kmeans_all(rows, [(1, 0)], columns=["x"], keys=["i"])
    assert np.allclose(centres, [[0.3]]) and inertia == pytest.approx(280.0)


def test_fewer_households_than_types(spark):
    profiles = spark.createDataFrame([("a", [1 / 48] * 48), ("b", [1 / 48] * 48), ("c", None)],
                                     "household_id string, profile array<double>")
    assert {r.household_id: r.load_type for r in half_hours.load_shape_types(profiles).collect()} == {"a": 0, "b": 0, "c": None}
    empty = half_hours.load_shape_types(profiles.where("household_id = 'c'"))
    assert [r.load_type for r in empty.collect()] == [None]


def test_outlier_medians_are_worked_out_once_per_row(spark):
    readings = spark.sql("SELECT 'a' AS household_id, DATE'2013-01-01' AS day, 1.0D AS energy_sum, 'x' AS delivery_id")
    plan = outliers.energy_outliers(readings)._jdf.queryExecution().optimizedPlan().toString()
    assert "array_sort" not in plan and 0 < plan.count("sort_array") <= 6


def test_tasks_follow_the_number_of_half_hours(spark, monkeypatch):
    monkeypatch.setattr(half_hours, "TASK_ROWS", 10)
    raw = spark.sql("SELECT 'a' AS household_id, TIMESTAMP_NTZ'2013-01-01' + make_dt_interval(0, 0, 30 * id) AS started_at, "
                    "1.0D AS energy FROM range(1000)")
    valid = half_hours.valid_half_hours(raw.union(raw))
    assert valid.count() == 1000 and valid.rdd.getNumPartitions() == 200


def test_many_half_hours_are_dealt_out_without_a_sort(spark, monkeypatch):
    monkeypatch.setattr(half_hours, "TASK_ROWS", 1)
    raw = spark.sql("SELECT 'a' AS household_id, TIMESTAMP_NTZ'2013-01-01' + make_dt_interval(0, 0, 30 * id) AS started_at, "
                    "1.0D AS energy FROM range(1000)")
    plan = half_hours.valid_half_hours(raw)._jdf.queryExecution().analyzed().toString()
    assert "RepartitionByExpression [household_id" in plan and "], 200" in plan
