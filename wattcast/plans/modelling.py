"""Modelling jobs: weather types, unit-root tests, models, forecasts and reports.

Jobs that fit models first write the clustered model frame to a folder (the
session's shared folder unless ``out`` is given) and read it back: the frame
feeds both the fit and the forecast, and the written table cuts the lineage
so neither recomputes the ingest and the clustering, and a lost executor
re-reads files instead of replaying the whole chain.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattcast.operators import (
    aggregates, clustering, diagnostics, half_hours, issued, models, reconciled, reports, stationarity, unmetered,
)
from wattcast.operators.frame import POOL_MEMBER
from wattcast.operators.joins import (
    PROFILE_MAX_ROWS, SEGMENTS, broadcast_if_small, segment_households,
)
from wattcast.plans import jobs
from wattcast.session import run_dir
from wattcast.sources.csv import read_feed_csv
from wattcast.sources.tables import SCHEMAS, RawTables

SPEC = models.ModelSpec()
PROFILED_SPEC = models.ModelSpec(static_regressors=models.PROFILE_REGRESSORS)
POOLED_SPEC = models.ModelSpec(static_regressors=models.PROFILE_REGRESSORS)
SHOWN = 15
CHRISTMAS = tuple(dt.date(2013, 12, day) for day in range(22, 30))


def _out(spark: SparkSession, out: str | None, name: str) -> str:
    return (out or run_dir(spark, name)).rstrip("/")


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def clustered_frame(spark: SparkSession, folder: str, out: str | None = None,
                    households: DataFrame | None = None) -> DataFrame:
    """Write the model frame with each household's weather types and read it back."""
    frame = clustering.with_weather_clusters(jobs.model_frame(spark, folder, households))
    return _stored(frame, f"{_out(spark, out, 'clustered_frame')}/clustered_frame")


def _scores(spark: SparkSession, folder: str) -> DataFrame:
    scores = jobs.profiles(spark, folder).select("household_id", *models.PROFILE_REGRESSORS)
    return broadcast_if_small(scores, PROFILE_MAX_ROWS)


# Weather types ----------------------------------------------------------------

def cluster_weather_by_household(spark: SparkSession, folder: str) -> DataFrame:
    frame = clustering.with_weather_clusters(jobs.model_frame(spark, folder))
    return frame.select("household_id", "day", "weather_cluster")


def stored_frame(spark: SparkSession, folder: str) -> DataFrame:
    """The model frame as a written table, for jobs that pass over it more than once."""
    return _stored(jobs.model_frame(spark, folder), f"{run_dir(spark, 'model_frame')}/model_frame")


def cluster_weather(spark: SparkSession, folder: str) -> DataFrame:
    return clustering.cluster_weather(stored_frame(spark, folder))


def cluster_elbow(spark: SparkSession, folder: str) -> DataFrame:
    return clustering.cluster_elbow_by_household(jobs.model_frame(spark, folder))


def cluster_elbow_whole_table(spark: SparkSession, folder: str) -> DataFrame:
    return clustering.cluster_elbow_whole_table(jobs.model_frame(spark, folder))


def weather_cluster_centres(spark: SparkSession, folder: str) -> DataFrame:
    clustered = clustering.with_weather_clusters(jobs.model_frame(spark, folder))
    return aggregates.weather_cluster_centres(clustered)


def weather_type_energy(spark: SparkSession, folder: str) -> DataFrame:
    clustered = clustering.with_weather_clusters(jobs.model_frame(spark, folder))
    return aggregates.weather_type_energy(clustered)


def model_inputs(spark: SparkSession, folder: str) -> DataFrame:
    clustered = clustering.with_weather_clusters(jobs.model_frame(spark, folder))
    rows = clustered.filter(F.col("split").isin("train", "test")).join(
        _scores(spark, folder), "household_id", "left")
    return rows.select("household_id", "day", "split", "energy_sum", "weather_cluster",
                       "holiday_ind", *models.PROFILE_REGRESSORS)


# Unit-root tests -----------------------------------------------------------------

def stationarity_levels(spark: SparkSession, folder: str) -> DataFrame:
    return stationarity.stationarity(jobs.model_frame(spark, folder))


def stationarity_differenced(spark: SparkSession, folder: str) -> DataFrame:
    return stationarity.stationarity(jobs.model_frame(spark, folder), differenced=True)


def stationarity_quick(spark: SparkSession, folder: str) -> DataFrame:
    return stationarity.stationarity_quick(jobs.model_frame(spark, folder))


# Household models ------------------------------------------------------------------

def fit_household_models(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write and return the models table, one row per household."""
    _, _, fitted = _household_models(spark, folder, out)
    return fitted.select("household_id", *models.MODEL_COLUMNS)


def _household_models(spark: SparkSession, folder: str, out: str | None,
                      households: DataFrame | None = None):
    out = _out(spark, out, "household_models")
    frame = clustered_frame(spark, folder, out, households)
    fitted = _stored(models.fit_models(frame, spec=SPEC), f"{out}/models")
    return out, frame, fitted


def predict_in_sample(spark: SparkSession, folder: str, out: str | None = None,
                      households: DataFrame | None = None) -> DataFrame:
    """One-step-ahead fitted energy of every (or every given) household's training days."""
    _, frame, fitted = _household_models(spark, folder, out, households)
    return models.predict_in_sample(frame, fitted, spec=SPEC).select(
        "household_id", "day", "energy_sum", "fitted")


def forecast_holdout(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write and return the predictions table: every test row with its forecast."""
    out, frame, fitted = _household_models(spark, folder, out)
    pred = models.forecast_holdout(frame, fitted, spec=SPEC).select(
        "household_id", "day", "step", "energy_sum", "predicted")
    return _stored(pred, f"{out}/predictions")


def household_forecast(spark: SparkSession, folder: str, out: str | None = None,
                       shown: int = SHOWN) -> DataFrame:
    """Entry job: raw tables to the first ``shown`` forecast days of every household.

    Writes clean readings, the quarantine, clean weather, the clustered model
    frame, the models and the predictions under ``out``. Run again with the
    same ``out`` after a stop, it keeps the stages already written and fits
    only households that have no model yet, so the output is the same.
    """
    from wattcast.plans.resumable import household_forecast_tables
    predictions = household_forecast_tables(spark, folder, _out(spark, out, "household_forecast"))
    return predictions.filter(F.col("step") <= shown).select(
        "household_id", "day", "step", "energy_sum", "predicted")


def forecast_from_csv(spark: SparkSession, feeds: str, out: str | None = None, shown: int = SHOWN) -> DataFrame:
    """``household_forecast`` from CSV exports: folders ``meter_days``, ``weather_days`` and ``bank_holidays``.

    Text with line breaks keeps Spark from splitting a CSV file, so every feed is read once and
    written as Parquet under ``out``; all later stages read those tables.
    """
    out = _out(spark, out, "forecast_from_csv")
    for name in ("meter_days", "weather_days", "bank_holidays"):
        read_feed_csv(spark, f"{feeds}/{name}/*", SCHEMAS[name]).write.mode("overwrite").parquet(f"{out}/feeds/{name}.parquet")
    return household_forecast(spark, f"{out}/feeds", out, shown)


def prediction_error(spark: SparkSession, folder: str) -> DataFrame:
    pred = models.forecast_households(jobs.model_frame(spark, folder), SPEC)
    return aggregates.error_summary(pred, ["household_id"])


def forecast_accuracy_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    pred = models.forecast_households(jobs.model_frame(spark, folder), SPEC)
    return aggregates.forecast_accuracy_by_segment(pred, jobs.profiles(spark, folder))


def forecast_error_by_horizon(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out forecast error per step ahead, over all households."""
    pred = models.forecast_households(jobs.model_frame(spark, folder), SPEC)
    return aggregates.error_by_horizon(pred)


def forecast_skill(spark: SparkSession, folder: str) -> DataFrame:
    """Per household, held-out error of the model against repeating the last training day."""
    frame = jobs.model_frame(spark, folder)
    return aggregates.forecast_skill(models.forecast_households(frame, SPEC), frame)


def forecast_backtest(spark: SparkSession, folder: str, folds: int = 6) -> DataFrame:
    """Held-out forecasts from ``folds`` points in every household's past, a month apart."""
    return models.backtest(jobs.model_frame(spark, folder), folds, SPEC)


def forecast_with_issued_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out forecasts that use the weather as it was forecast the evening before, not as it came."""
    return issued.forecast_with_issued_weather(
        jobs.model_frame(spark, folder), RawTables(spark, folder).weather_forecasts, SPEC)


def next_week_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Every household's energy on the seven days after its last reading."""
    return issued.next_week_forecast(jobs.model_frame(spark, folder), RawTables(spark, folder).weather_forecasts,
                                     jobs.holidays(spark, folder), SPEC)


def half_hour_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """The coming week of every household with half-hourly readings, half-hour by half-hour."""
    raw, holidays = RawTables(spark, folder).half_hours, jobs.holidays(spark, folder)
    frame = jobs.model_frame(spark, folder, households=raw)
    week = issued.next_week_forecast(frame, RawTables(spark, folder).weather_forecasts, holidays, SPEC)
    daily = _stored(week, f"{run_dir(spark, 'half_hour_forecast')}/daily")
    return half_hours.half_hour_forecast(daily, raw, holidays)


def reconciled_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """The same week for households, segments and everyone together, so that each level adds up to the next."""
    out, frame = run_dir(spark, "reconciled_forecast"), stored_frame(spark, folder)
    rows, series = reconciled.series_of_levels(frame, jobs.profiles(spark, folder), reconciled.latest_busy_day(frame))
    week = issued.next_week_forecast(rows, RawTables(spark, folder).weather_forecasts, jobs.holidays(spark, folder),
                                     SPEC, recent=issued.WEEK)
    week = week.select(F.col("household_id").alias("series"), "day", F.col("predicted").alias("separate"))
    return reconciled.reconciled(_stored(series.join(week, "series"), f"{out}/separate"))


def new_household_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each household's test days as forecast without any reading of its own."""
    frame = jobs.model_frame(spark, folder, households=jobs.profiles(spark, folder))
    return unmetered.new_household_forecast(frame, jobs.profiles(spark, folder))


def chosen_days_report(spark: SparkSession, folder: str, days: Sequence[dt.date] = CHRISTMAS) -> DataFrame:
    """Actual and modelled energy on a list of dates, each labelled with its holiday or weekday."""
    rows = models.modelled_days(jobs.model_frame(spark, folder), days, SPEC)
    return reports.labelled_days(rows, jobs.holidays(spark, folder)).select(
        "household_id", "day", "label", "split", "energy_sum", "predicted")


def profiled_household_fit(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """In-sample fit with the four scores as (static) regressors, beside the actuals."""
    out = _out(spark, out, "profiled_models")
    frame = clustered_frame(spark, folder, out).join(_scores(spark, folder), "household_id", "left")
    fitted = _stored(models.fit_models(frame, spec=PROFILED_SPEC), f"{out}/models")
    rows = models.predict_in_sample(frame, fitted, spec=PROFILED_SPEC)
    return rows.join(_scores(spark, folder).select("household_id", "acorn_value4"),
                     "household_id", "left").select(
        "household_id", "day", "energy_sum", "fitted", "acorn_value4")


def fitted_vs_actual(spark: SparkSession, folder: str, segments=SEGMENTS) -> DataFrame:
    """Fitted beside actual energy in the chosen segments; only their households are fitted."""
    chosen = segment_households(jobs.profiles(spark, folder), segments)
    rows = predict_in_sample(spark, folder, households=chosen).filter(F.col("fitted").isNotNull())
    return rows.join(broadcast_if_small(chosen, PROFILE_MAX_ROWS), "household_id").select(
        "acorn_value4", "household_id", "day", "energy_sum", "fitted")


def holiday_week(spark: SparkSession, folder: str) -> DataFrame:
    week = reports.holiday_week_actuals(jobs.readings(spark, folder), jobs.holidays(spark, folder))
    fitted = predict_in_sample(spark, folder).select("household_id", "day", "fitted")
    return week.join(fitted, ["household_id", "day"]).select(
        "holiday_date", "household_id", "day", "offset", "label", "energy_sum", "fitted")


def model_summary(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    _, _, fitted = _household_models(spark, folder, out)
    return diagnostics.model_summary(fitted, ["household_id"])


def residual_diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.residual_diagnostics(predict_in_sample(spark, folder), ["household_id"])


# Pooled models -----------------------------------------------------------------------

def clustered_pool_frames(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Each pool member's aligned model frame, clustered on its own, with its scores."""
    frames = clustering.with_weather_clusters(jobs.pool_frames(spark, folder), keys=POOL_MEMBER)
    frames = frames.join(_scores(spark, folder), "household_id", "left")
    return _stored(frames, f"{_out(spark, out, 'pool_frames')}/pool_frames")


def _pooled_models(spark: SparkSession, folder: str, out: str | None):
    out = _out(spark, out, "pooled_models")
    frames = clustered_pool_frames(spark, folder, out)
    fitted = models.fit_models(frames, model_keys=("pool_id",), member_key="member_order",
                               spec=POOLED_SPEC)
    sizes = jobs.pools(spark, folder).select("pool_id", "members").distinct()
    fitted = fitted.drop("members").join(sizes, "pool_id", "right")
    fitted = fitted.withColumn("status", F.coalesce("status", F.lit("too_short"))).withColumn(
        "n_obs", F.coalesce("n_obs", F.lit(0)))
    return out, frames, _stored(fitted, f"{out}/pooled_models")


def fit_pooled_model(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write and return one model per pool, coefficients shared by its members."""
    _, _, fitted = _pooled_models(spark, folder, out)
    return fitted.select("pool_id", "members", *models.MODEL_COLUMNS)


def pooled_household_fit(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write and return each pool member's actual and fitted training energy."""
    out, frames, fitted = _pooled_models(spark, folder, out)
    rows = models.predict_in_sample(frames, fitted, model_keys=("pool_id",),
                                    member_key="member_order", spec=POOLED_SPEC)
    rows = rows.join(_scores(spark, folder).select("household_id", "acorn_value4"),
                     "household_id", "left").select(
        "pool_id", "household_id", "day", "energy_sum", "fitted", "acorn_value4")
    return _stored(rows, f"{out}/pooled_fitted")


def pooled_forecast_holdout(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    _, frames, fitted = _pooled_models(spark, folder, out)
    rows = models.forecast_holdout(frames, fitted, model_keys=("pool_id",),
                                   member_key="member_order", spec=POOLED_SPEC)
    return rows.select("pool_id", "household_id", "day", "step", "energy_sum", "predicted")


# Order selection ---------------------------------------------------------------------------

def household_model_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Per household, the household model against simpler orders by AIC and BIC on the same rows."""
    from wattcast.operators.selection import select_orders
    clustered = clustering.with_weather_clusters(jobs.model_frame(spark, folder))
    return select_orders(clustered, SPEC)
