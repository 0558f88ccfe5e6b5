"""Forecasts that know the weather only as it was forecast at the time.

Weather forecasts are issued several times for the same day. For a forecast of energy, only those count
that were issued before its first day begins; the latest complete one is taken (an as-of join). What
is left is a small dimension of dates. Weather types are learned from the days in the model's
history, and a day ahead gets the type with the nearest centre.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattcast.functions.columns import day_of
from wattcast.kernels import sarima
from wattcast.kernels.kmeans import kmeans
from wattcast.operators import clustering
from wattcast.operators.frame import FEATURES
from wattcast.operators.ingest import complete_measures
from wattcast.operators.joins import DATE_DIMENSION_MAX_ROWS, broadcast_if_small, with_holidays
from wattcast.operators.models import ModelSpec, fit_each, scaled_by, series_segments
from wattcast.operators.partitioning import map_groups
from wattcast.operators.series import position_from_end

ISSUED = [f"{c}_issued" for c in FEATURES]
WEEK = 7


def latest_issues(forecasts: DataFrame, days_ahead: int = 1) -> DataFrame:
    """``(first_day, day, issued_at)`` and the clustering features forecast for ``day``.

    Of the complete forecasts issued before ``first_day`` begins, the latest counts. ``first_day`` runs
    from ``days_ahead - 1`` days before ``day`` to ``day`` itself. Repeated rows don't matter.
    """
    day = day_of(F.col("time"))
    lead = F.explode(F.sequence(F.lit(0), F.lit(days_ahead - 1)))
    rows = (forecasts.filter(complete_measures()).select("*", day.alias("day"), lead.alias("lead"))
            .withColumn("first_day", F.date_sub("day", F.col("lead")))
            .filter(F.col("issued_at") < F.col("first_day").cast("timestamp_ntz")))
    latest = F.max(F.struct("issued_at", "time", *FEATURES)).alias("latest")
    return rows.groupBy("first_day", "day").agg(latest).select(
        "first_day", "day", "latest.issued_at", *[F.col("latest")[c].alias(i) for c, i in zip(FEATURES, ISSUED)])


def forecast_ahead(households: Sequence[tuple[pd.DataFrame, pd.DataFrame]], spec: ModelSpec,
                   recent: int = 0) -> list[pd.DataFrame]:
    """Fit each household's model on its history and forecast its days ahead, in order.

    Adds ``step``, ``weather_cluster`` and ``predicted``. A day without a weather forecast has neither type nor
    prediction; as its weather acts on that day alone, the days after it are forecast all the same. Where no
    model can be fitted, the prediction is the mean of the last ``recent`` rows, or null if that is 0.
    """
    typed = {i: with_types(*pair, spec) for i, pair in enumerate(households) if all(map(len, pair))}
    fitted = dict(zip(typed, fit_each([segment for _, segment in typed.values()], spec)))
    out = []
    for i, (history, ahead) in enumerate(households):
        known = ahead[ISSUED].notna().all(axis=1).to_numpy()
        types, predicted = np.zeros(len(ahead), int), np.full(len(ahead), np.nan)
        if i in typed:
            (types, segment), model = typed[i], fitted[i]
            if model.status in ("ok", "not_converged"):
                regressors = ahead.assign(weather_cluster=types)[list(spec.regressors)].to_numpy(dtype=float)
                predicted = np.where(known, sarima.forecast(model, segment, regressors), np.nan)
            elif recent:
                predicted = np.where(known, segment.y[-recent:].mean(), np.nan)
        out.append(ahead.assign(step=np.arange(1, len(ahead) + 1, dtype="int32"), predicted=predicted,
                                weather_cluster=pd.array(np.where(known & bool(len(history)), types, -1), "Int32")
                                ).replace({"weather_cluster": {-1: pd.NA}}))
    return out


def with_types(history: pd.DataFrame, ahead: pd.DataFrame, spec: ModelSpec) -> tuple[np.ndarray, sarima.Segment]:
    """Weather types of the days ahead, and the history as a series with its own types."""
    features = history[FEATURES].to_numpy(dtype=float)
    low, high = features.min(axis=0), features.max(axis=0)
    found = kmeans(scaled_by(features, low, high), clustering.K, clustering.N_INIT, clustering.MAX_ITER, clustering.SEED)
    coming = scaled_by(ahead[ISSUED].fillna(0.0).to_numpy(dtype=float), low, high)
    types = ((coming[:, None, :] - found.centres[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)
    return types, series_segments(history.assign(weather_cluster=found.labels), None, spec)[0][1]


def _forecast(rows: DataFrame, spec: ModelSpec, schema: str, recent: int = 0) -> DataFrame:
    """Group rows by household; those with ``is_ahead`` are forecast from the others."""
    columns = [part.split()[0] for part in schema.split(", ")]

    def run(groups: list[pd.DataFrame]) -> pd.DataFrame:
        households = [(group[~group["is_ahead"]], group[group["is_ahead"]]) for group in groups]
        return pd.concat(forecast_ahead(households, spec, recent))[columns]

    return map_groups(rows, ["household_id"], run, schema)


def forecast_with_issued_weather(frame: DataFrame, forecasts: DataFrame, spec: ModelSpec = ModelSpec()) -> DataFrame:
    """Forecast every test row of the model frame from weather forecasts issued before its day.

    Nothing of the test days but their dates and holidays is used: ranges, weather types and the model come
    from train rows alone.
    """
    issues = broadcast_if_small(latest_issues(forecasts).drop("first_day"), DATE_DIMENSION_MAX_ROWS)
    rows = (frame.filter(F.col("split") != "dropped").join(issues, "day", "left")
            .select("household_id", "day", "energy_sum", "holiday_ind", *FEATURES, "issued_at", *ISSUED,
                    (F.col("split") == "test").alias("is_ahead")))
    return _forecast(rows, spec, "household_id string, day date, step int, energy_sum double, "
                                 "issued_at timestamp_ntz, weather_cluster int, predicted double")


def next_week_forecast(frame: DataFrame, forecasts: DataFrame, holidays: DataFrame,
                       spec: ModelSpec = ModelSpec(), days: int = WEEK, recent: int = 0) -> DataFrame:
    """Forecast the ``days`` calendar days after each household's last row, as seen on its last day.

    The model is fitted on all of the household's rows. The days ahead grow out of the last row, so the
    frame is computed once. With ``recent``, a household without a model gets the mean of that many last rows.
    """
    issues = broadcast_if_small(latest_issues(forecasts, days), DATE_DIMENSION_MAX_ROWS)
    ahead = F.explode(F.when(F.col("from_end") == 1, F.sequence(F.lit(0), F.lit(days))).otherwise(F.array(F.lit(0))))
    rows = (frame.select("household_id", "day", "energy_sum", *FEATURES, position_from_end().alias("from_end"))
            .withColumn("ahead", ahead).withColumn("first_day", F.date_add("day", F.lit(1)))
            .withColumn("day", F.date_add("day", F.col("ahead"))).withColumn("is_ahead", F.col("ahead") > 0))
    rows = with_holidays(rows, holidays).join(issues, ["first_day", "day"], "left")
    rows = rows.select("household_id", "day", "energy_sum", "holiday_ind", *FEATURES, "issued_at", *ISSUED, "is_ahead")
    return _forecast(rows, spec, "household_id string, day date, step int, holiday_ind int, "
                                 "issued_at timestamp_ntz, weather_cluster int, predicted double", recent)
