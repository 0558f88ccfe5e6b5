"""Model jobs on the sample tables: laws the outputs must obey."""

from __future__ import annotations

import dataclasses
import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from wattcast.kernels import unit_root
from wattcast.operators import aggregates, clustering, diagnostics, models, stationarity
from wattcast.operators.frame import SCALED
from wattcast.plans import jobs, modelling


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def clustered(spark, folder):
    return modelling.clustered_frame(spark, folder)


@pytest.fixture(scope="module")
def fitted(clustered):
    return models.fit_models(clustered).persist()


def test_household_labels_ignore_order_and_other_households(spark, folder, clustered):
    frame = jobs.model_frame(spark, folder)
    one = frame.select("household_id").distinct().orderBy("household_id").first()[0]
    alone = clustering.with_weather_clusters(
        frame.filter(F.col("household_id") == one).repartition(5).orderBy(F.rand(7)))
    a = {(r.day, r.weather_cluster) for r in alone.collect()}
    b = {(r.day, r.weather_cluster) for r in clustered.filter(F.col("household_id") == one).collect()}
    assert a == b


def test_household_clusters_are_kmeans_partitions(clustered):
    centres = aggregates.weather_cluster_centres(clustered).collect()
    by_hh: dict = {}
    for r in centres:
        by_hh.setdefault(r.household_id, {})[r.weather_cluster] = np.array(
            [r.temperature_max_centre, r.humidity_centre, r.wind_speed_centre])
    rows = clustered.select("household_id", "weather_cluster", *SCALED).collect()
    for r in rows:
        cs = by_hh[r.household_id]
        x = np.array([r[c] for c in SCALED])
        d = {k: ((x - c) ** 2).sum() for k, c in cs.items()}
        assert d[r.weather_cluster] <= min(d.values()) + 1e-12
    for cs in by_hh.values():
        order = sorted(cs, key=lambda k: tuple(cs[k]))
        assert order == sorted(cs)


def test_whole_table_clusters_are_partition_independent(spark, folder):
    frame = jobs.model_frame(spark, folder)
    a = clustering.cluster_weather(frame, n_init=3)
    b = clustering.cluster_weather(frame.repartition(3), n_init=3)
    ja = {(r.household_id, r.day): r.weather_cluster for r in a.collect()}
    jb = {(r.household_id, r.day): r.weather_cluster for r in b.collect()}
    assert ja == jb
    assert set(ja.values()) <= {0, 1, 2}


def test_models_table_one_row_per_household(clustered, fitted):
    rows = fitted.collect()
    households = {r.household_id for r in clustered.select("household_id").distinct().collect()}
    assert {r.household_id for r in rows} == households
    train = {r.household_id: r["count"] for r in
             clustered.filter(F.col("split") == "train").groupBy("household_id").count().collect()}
    for r in rows:
        assert r.status in ("ok", "not_converged", "too_short", "degenerate")
        assert r.n_obs == train.get(r.household_id, 0)
        if r.status in ("ok", "not_converged"):
            assert len(r.ar) == 7 and len(r.seasonal_ar) == 1 and len(r.ma) == 1
            assert r.regressors == ["weather_cluster", "holiday_ind"]
        else:
            assert r.ar is None
        if r.n_obs < 56:
            assert r.status == "too_short"


def test_household_model_ignores_row_order_and_other_households(clustered, fitted):
    ok = [r.household_id for r in fitted.filter(F.col("status") == "ok")
          .orderBy("household_id").limit(2).collect()]
    alone = clustered.filter(F.col("household_id").isin(ok)).repartition(4).orderBy(F.rand(3))
    again = {r.household_id: r for r in models.fit_models(alone).collect()}
    stationarity_all = {r.household_id: r for r in stationarity.stationarity(clustered).collect()}
    stationarity_alone = {r.household_id: r for r in stationarity.stationarity(alone).collect()}
    for r in fitted.filter(F.col("household_id").isin(ok)).collect():
        a = again[r.household_id]
        assert (a.status, a.n_obs, a.iterations) == (r.status, r.n_obs, r.iterations)
        assert a.ar == r.ar and a.seasonal_ar == r.seasonal_ar and a.ma == r.ma
        assert a.beta == r.beta and a.intercept == r.intercept and a.sigma2 == r.sigma2
        assert stationarity_alone[r.household_id] == stationarity_all[r.household_id]


def test_forecast_ignores_test_energy(clustered, fitted):
    base = models.forecast_holdout(clustered, fitted).collect()
    changed = clustered.withColumn(
        "energy_sum", F.when(F.col("split") == "test", F.lit(1e6)).otherwise(F.col("energy_sum")))
    moved = models.forecast_holdout(changed, fitted).collect()
    a = {(r.household_id, r.day): r.predicted for r in base}
    b = {(r.household_id, r.day): r.predicted for r in moved}
    assert a.keys() == b.keys()
    for k in a:
        assert (a[k] is None and b[k] is None) or a[k] == pytest.approx(b[k])
    steps = {}
    for r in base:
        steps.setdefault(r.household_id, []).append((r.day, r.step))
    for rows in steps.values():
        rows.sort()
        assert [s for _, s in rows] == list(range(1, len(rows) + 1))


def test_fused_forecast_equals_staged_forecast(spark, folder, clustered, fitted):
    staged = {(r.household_id, r.day): r.predicted
              for r in models.forecast_holdout(clustered, fitted).collect()}
    fused = {(r.household_id, r.day): r.predicted
             for r in models.forecast_households(jobs.model_frame(spark, folder)).collect()}
    assert staged.keys() == fused.keys()
    for k in staged:
        assert (staged[k] is None and fused[k] is None) or staged[k] == pytest.approx(fused[k])


def test_profiled_fit_equals_household_fit(spark, folder, clustered, fitted):
    base = {(r.household_id, r.day): r.fitted
            for r in models.predict_in_sample(clustered, fitted).collect()}
    prof = {(r.household_id, r.day): r.fitted
            for r in modelling.profiled_household_fit(spark, folder).collect()}
    assert base.keys() == prof.keys()
    for k in base:
        assert (base[k] is None and prof[k] is None) or base[k] == pytest.approx(prof[k])


def test_pool_of_one_household_equals_its_own_model(clustered, fitted):
    ok = fitted.filter(F.col("status") == "ok").orderBy("household_id").first()
    one = clustered.filter(F.col("household_id") == ok.household_id).withColumn(
        "pool_id", F.lit(1).cast("long")).withColumn("member_order", F.lit(1))
    pooled = models.fit_models(one, model_keys=("pool_id",), member_key="member_order").first()
    assert pooled.status == ok.status
    assert np.allclose(pooled.ar, ok.ar) and np.allclose(pooled.ma, ok.ma)
    assert pooled.members == 1 and pooled.n_obs == ok.n_obs


def test_quick_unit_root_matches_kernel(clustered):
    quick = {r.household_id: r for r in stationarity.stationarity_quick(clustered).collect()}
    train = clustered.filter(F.col("split") == "train").select(
        "household_id", "day", "energy_sum").toPandas()
    for hh, g in train.groupby("household_id"):
        y = g.sort_values("day")["energy_sum"].to_numpy()
        want = unit_root.adf_test(y, maxlag=0)
        got = quick[hh]
        assert got.status == want.status
        if want.status == "ok":
            assert got.statistic == pytest.approx(want.statistic, rel=1e-6)
            assert got.p_value == pytest.approx(want.p_value, rel=1e-6)


def test_summary_and_diagnostics(clustered, fitted):
    summary = diagnostics.model_summary(fitted, ["household_id"]).collect()
    assert summary and all(r.std_err is None or r.std_err >= 0 for r in summary)
    fitted_rows = models.predict_in_sample(clustered, fitted)
    diag = diagnostics.residual_diagnostics(fitted_rows, ["household_id"]).collect()
    for r in diag:
        assert 0 <= r.ljung_box_p <= 1 and 0 <= r.jarque_bera_p <= 1


def test_forecast_chain_resumes_after_a_stop(spark, data_root, tmp_path):
    from wattcast.plans.resumable import SPEC, household_forecast_tables, read_if_present, write_part
    folder = f"{data_root}/sf0.001"
    fresh = household_forecast_tables(spark, folder, str(tmp_path / "fresh"))
    want = {(r.household_id, r.day): r.predicted for r in fresh.collect()}
    # a stopped run: the frame is written and models exist for only some households
    out = str(tmp_path / "stopped")
    frame = household_forecast_tables(spark, folder, str(tmp_path / "frame_source"))
    staged = read_if_present(spark, str(tmp_path / "frame_source" / "model_frame"))
    first = staged.select("household_id").distinct().orderBy("household_id").limit(2)
    for stage in ("readings", "weather", "holidays", "model_frame", "meter_day_rejects"):
        write_part(read_if_present(spark, str(tmp_path / "frame_source" / stage)), f"{out}/{stage}")
    write_part(models.fit_models(staged.join(first, "household_id", "left_semi"), spec=SPEC), f"{out}/models")
    # half of a table, without the marker of a finished write, doesn't count
    half = f"{out}/predictions/half"
    fresh.limit(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(half)
    assert read_if_present(spark, f"{out}/predictions") is None
    resumed = household_forecast_tables(spark, folder, out)
    got = {(r.household_id, r.day): r.predicted for r in resumed.collect()}
    assert frame.count() == len(want)
    assert got.keys() == want.keys()
    for k in want:
        assert (want[k] is None and got[k] is None) or want[k] == pytest.approx(got[k])
    fitted = read_if_present(spark, f"{out}/models")
    assert fitted.count() == fitted.select("household_id").distinct().count()


def test_large_pool_path_equals_grouped_path(spark, folder):
    frames = modelling.clustered_pool_frames(spark, folder)
    grouped = {r.pool_id: r for r in models.fit_models(
        frames, ("pool_id",), "member_order", modelling.POOLED_SPEC).collect()}
    summed = {r.pool_id: r for r in models.fit_models(
        frames, ("pool_id",), "member_order", modelling.POOLED_SPEC, group_max_rows=0).collect()}
    assert grouped.keys() == summed.keys()
    for pool, g in grouped.items():
        s = summed[pool]
        assert (g.status, g.members, g.n_obs) == (s.status, s.members, s.n_obs)
        if g.status in ("ok", "not_converged"):
            assert np.allclose(g.ar, s.ar, atol=1e-6) and np.allclose(g.ma, s.ma, atol=1e-6)
            assert g.sigma2 == pytest.approx(s.sigma2, rel=1e-6)


@pytest.mark.parametrize("bad", [float("inf"), 1e160])
def test_numbers_beyond_calculation_do_not_stop_a_fit(bad):
    rng = np.random.default_rng(3)
    y = rng.normal(10, 1, 150)
    y[50] = bad
    spec = models.ModelSpec(max_iter=5)
    segment = models.sarima.Segment(y, rng.integers(0, 2, (150, len(spec.regressors))).astype(float))
    assert models._fit([(None, segment)], spec).status in ("degenerate", "not_converged")


def test_infinite_reading_spoils_only_its_own_large_pool(spark, folder):
    frames = modelling.clustered_pool_frames(spark, folder)
    first = frames.orderBy("pool_id", "member_order", "day").limit(31).collect()[-1]
    here = (F.col("pool_id") == first.pool_id) & (F.col("member_order") == first.member_order) & (F.col("day") == first.day)
    spoilt = frames.withColumn("energy_sum", F.when(here, float("inf")).otherwise(F.col("energy_sum")))
    spec = dataclasses.replace(modelling.POOLED_SPEC, max_iter=2)
    status = {r.pool_id: r.status for r in models.fit_models(
        spoilt, ("pool_id",), "member_order", spec, group_max_rows=0).collect()}
    assert status.pop(first.pool_id) == "degenerate"
    assert status and set(status.values()) & {"ok", "not_converged"}


def test_unit_root_tests_return_every_household(spark):
    from wattcast.operators.stationarity import stationarity, stationarity_quick
    rng = np.random.default_rng(4)
    rows = [(name, dt.date(2013, 1, 1) + dt.timedelta(days=i), float(rng.normal(10, 1)), split)
            for name, split in (("good", "train"), ("bad", "train"), ("held", "test")) for i in range(60)]
    rows[90] = (*rows[90][:2], float("inf"), "train")
    frame = spark.createDataFrame(rows, "household_id string, day date, energy_sum double, split string")
    for result in (stationarity(frame), stationarity(frame, True), stationarity_quick(frame)):
        found = {r.household_id: r for r in result.collect()}
        assert found.keys() == {"good", "bad", "held"} and found["good"].status == "ok"
        assert (found["held"].status, found["held"].n_obs, found["held"].statistic) == ("too_short", None, None)
