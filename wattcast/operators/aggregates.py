"""Grouped summaries of readings, frames and forecasts.

All are plain ``groupBy`` aggregates: Spark combines them on the map side, so
a hot key (one household or one date holding a large share of rows) is
reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattcast.operators.frame import DAILY_MODEL_FRAME_CTE, FEATURES
from wattcast.operators.ingest import HOLIDAYS_CTE, HOUSEHOLDS_CTE, READINGS_CTE, WEATHER_CTE


def daily_energy_totals(readings: DataFrame) -> DataFrame:
    """Per date: households reporting, total and mean energy."""
    agg = readings.groupBy("day").agg(F.count(F.lit(1)).alias("households"),
                                      F.sum("energy_sum").alias("total_energy"))
    return agg.withColumn("mean_energy", F.col("total_energy") / F.col("households"))


def monthly_energy(readings: DataFrame) -> DataFrame:
    """Per household, year and month: days with a reading, total and mean energy."""
    agg = readings.groupBy("household_id", F.year("day").alias("year"),
                           F.month("day").alias("month")).agg(
        F.count(F.lit(1)).alias("days"), F.sum("energy_sum").alias("total_energy"))
    return agg.withColumn("mean_energy", F.col("total_energy") / F.col("days"))


def weekday_energy(readings: DataFrame) -> DataFrame:
    """Per household and weekday (1 Monday to 7 Sunday): days, total and mean energy.

    ``weekday_index`` is the weekday's mean over the household's mean of all
    its days, so 1.1 marks a weekday using 10% more than usual. The household
    mean comes from the weekday totals (at most seven rows per household), not
    from another pass over the readings.
    """
    weekday = ((F.dayofweek("day") + 5) % 7 + 1).alias("weekday")
    agg = readings.groupBy("household_id", weekday).agg(
        F.count(F.lit(1)).alias("days"), F.sum("energy_sum").alias("total_energy"))
    household = Window.partitionBy("household_id")
    overall = F.sum("total_energy").over(household) / F.sum("days").over(household)
    mean = F.col("total_energy") / F.col("days")
    return agg.select("household_id", "weekday", "days", "total_energy", mean.alias("mean_energy"),
                      F.when(overall != 0, mean / overall).alias("weekday_index"))


# Width, in degrees, of the maximum-temperature bands of the energy-temperature curve.
TEMPERATURE_BAND = 2.0


def temperature_band_energy(readings_weather: DataFrame,
                            width: float = TEMPERATURE_BAND) -> DataFrame:
    """Energy-temperature curve: per band of maximum temperature, mean daily energy.

    A band is [band_low, band_low + width). Per band: household-days, distinct
    households, total and mean energy. Few bands, each combined map-side first.
    """
    low = (F.floor(F.col("temperature_max") / F.lit(width)) * F.lit(width)).alias("band_low")
    agg = readings_weather.groupBy(low).agg(
        F.count(F.lit(1)).alias("household_days"),
        F.countDistinct("household_id").alias("households"),
        F.sum("energy_sum").alias("total_energy"))
    return agg.select("band_low", (F.col("band_low") + F.lit(width)).alias("band_high"),
                      "household_days", "households", "total_energy",
                      (F.col("total_energy") / F.col("household_days")).alias("mean_energy"))


def energy_percentiles(readings: DataFrame) -> DataFrame:
    """Per household: baseload (5th percentile of daily energy), median and 95th percentile.

    Exact percentiles with linear interpolation between ranks. Each household
    has at most one clean reading per day, so every group is bounded by the
    calendar. ``peak_to_base`` is p95 over p05, NULL when the baseload is 0.
    """
    agg = readings.filter(F.col("energy_sum").isNotNull()).groupBy("household_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.percentile("energy_sum", [0.05, 0.5, 0.95]).alias("q"))
    p05, p95 = F.col("q")[0], F.col("q")[2]
    return agg.select("household_id", "days", p05.alias("p05_energy"),
                      F.col("q")[1].alias("median_energy"), p95.alias("p95_energy"),
                      F.when(p05 > 0, p95 / p05).alias("peak_to_base"))


def segment_daily_energy(segmented: DataFrame) -> DataFrame:
    """Per fourth score and date, from readings carrying ``acorn_value4``."""
    agg = (segmented.filter(F.col("acorn_value4").isNotNull())
                    .groupBy("acorn_value4", "day")
                    .agg(F.count(F.lit(1)).alias("households"),
                         F.sum("energy_sum").alias("total_energy")))
    return agg.withColumn("mean_energy", F.col("total_energy") / F.col("households"))


def holiday_energy_effect(with_holidays: DataFrame) -> DataFrame:
    """Per household: mean energy on holidays against other days, and their ratio."""
    on_holiday = F.col("holiday_ind") == 1
    agg = with_holidays.groupBy("household_id").agg(
        F.count(F.when(on_holiday, 1)).alias("holiday_days"),
        F.count(F.when(~on_holiday, 1)).alias("other_days"),
        F.avg(F.when(on_holiday, F.col("energy_sum"))).alias("holiday_mean"),
        F.avg(F.when(~on_holiday, F.col("energy_sum"))).alias("other_mean"),
    )
    return agg.withColumn("ratio", F.try_divide("holiday_mean", F.when(F.col("other_mean") != 0,
                                                                          F.col("other_mean"))))


def weather_feature_ranges(frame: DataFrame) -> DataFrame:
    """Per household: minimum and maximum of each clustering feature."""
    aggs = []
    for c in FEATURES:
        aggs += [F.min(c).alias(f"{c}_min"), F.max(c).alias(f"{c}_max")]
    return frame.groupBy("household_id").agg(*aggs)


def weather_energy_sensitivity(readings_weather: DataFrame) -> DataFrame:
    """Per household: least-squares line of daily energy on maximum temperature.

    slope is kWh per degree; correlation is NULL when either variable is constant.
    """
    y, x = "energy_sum", "temperature_max"
    agg = readings_weather.groupBy("household_id").agg(
        F.count(F.lit(1)).alias("days"), F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"), F.regr_sxy(y, x).alias("_sxy"),
        F.regr_sxx(y, x).alias("_sxx"), F.regr_syy(y, x).alias("_syy"))
    corr = F.when((F.col("_sxx") > 0) & (F.col("_syy") > 0),
                  F.col("_sxy") / F.sqrt(F.col("_sxx") * F.col("_syy")))
    return agg.select("household_id", "days", "slope", "intercept", corr.alias("correlation"))


def tariff_daily_energy(readings: DataFrame, households: DataFrame) -> DataFrame:
    """Per tariff and date: households reporting, total and mean energy.

    Readings without a profile or without a tariff form the 'unknown' group.
    """
    tariffs = households.select("household_id", "tariff")
    rows = readings.join(tariffs, "household_id", "left").withColumn(
        "tariff", F.coalesce("tariff", F.lit("unknown")))
    agg = rows.groupBy("tariff", "day").agg(F.count(F.lit(1)).alias("households"),
                                            F.sum("energy_sum").alias("total_energy"))
    return agg.withColumn("mean_energy", F.col("total_energy") / F.col("households"))


def error_summary(df: DataFrame, keys: list[str]) -> DataFrame:
    """Count, mean squared error and its root of (energy_sum - predicted) per key."""
    e = F.col("energy_sum") - F.col("predicted")
    agg = (df.filter(F.col("predicted").isNotNull())
             .groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.avg(e * e).alias("mse")))
    return agg.withColumn("rmse", F.sqrt("mse"))


def error_by_horizon(predictions: DataFrame) -> DataFrame:
    """Held-out error per forecast step over all households: how accuracy decays with lead time.

    Per step: rows, mean error (bias, actual minus forecast), mean absolute error, mean
    squared error and its root. Only 29 or so keys, each combined on the map side first.
    """
    e = F.col("energy_sum") - F.col("predicted")
    agg = (predictions.filter(F.col("predicted").isNotNull())
                      .groupBy("step").agg(F.count(F.lit(1)).alias("n"), F.avg(e).alias("bias"),
                                           F.avg(F.abs(e)).alias("mae"),
                                           F.avg(e * e).alias("mse")))
    return agg.withColumn("rmse", F.sqrt("mse"))


def forecast_skill(predictions: DataFrame, frame: DataFrame, season: int = 7) -> DataFrame:
    """Per household, the model's held-out error against two naive forecasts.

    The naive forecast repeats the household's last training energy for every
    test day; the seasonal naive one repeats its last ``season`` training days
    in turn (step h takes the training row ``season - (h - 1) % season`` from
    the end), and is NULL for a household with fewer training rows. ``skill``
    is 1 - mse / naive_mse and ``weekly_skill`` 1 - mse / weekly_naive_mse:
    above 0 the model beats that forecast; NULL when it is exact.
    """
    back = F.row_number().over(Window.partitionBy("household_id").orderBy(F.col("day").desc()))
    tail = (frame.filter(F.col("split") == "train")
                 .select("household_id", "energy_sum", back.alias("back"))
                 .filter(F.col("back") <= season))
    ends = tail.groupBy("household_id").agg(
        F.min_by("energy_sum", "back").alias("last_train_energy"),
        F.count(F.lit(1)).alias("tail_rows"))
    season_rows = tail.select("household_id", F.col("back").alias("season_back"),
                              F.col("energy_sum").alias("season_energy"))
    rows = (predictions.filter(F.col("predicted").isNotNull())
                       .join(ends, "household_id")
                       .withColumn("season_back", season - (F.col("step") - 1) % season)
                       .join(season_rows, ["household_id", "season_back"], "left"))
    e = F.col("energy_sum") - F.col("predicted")
    naive = F.col("energy_sum") - F.col("last_train_energy")
    seasonal = F.col("energy_sum") - F.col("season_energy")
    agg = rows.groupBy("household_id").agg(
        F.count(F.lit(1)).alias("n"), F.first("last_train_energy").alias("last_train_energy"),
        F.first("tail_rows").alias("tail_rows"),
        F.avg(e * e).alias("mse"), F.avg(naive * naive).alias("naive_mse"),
        F.avg(seasonal * seasonal).alias("weekly_mse"))
    weekly = F.when(F.col("tail_rows") == season, F.col("weekly_mse"))
    return agg.select(
        "household_id", "n", "last_train_energy", "mse", F.sqrt("mse").alias("rmse"),
        "naive_mse", F.sqrt("naive_mse").alias("naive_rmse"),
        F.when(F.col("naive_mse") > 0, 1 - F.col("mse") / F.col("naive_mse")).alias("skill"),
        weekly.alias("weekly_naive_mse"),
        F.when(weekly > 0, 1 - F.col("mse") / weekly).alias("weekly_skill"))


def forecast_accuracy_by_segment(predictions: DataFrame, households: DataFrame) -> DataFrame:
    """Held-out error per fourth score; households without one form a NULL group."""
    seg = households.select("household_id", "acorn_value4")
    rows = predictions.filter(F.col("predicted").isNotNull()).join(seg, "household_id", "left")
    e = F.col("energy_sum") - F.col("predicted")
    agg = rows.groupBy("acorn_value4").agg(
        F.countDistinct("household_id").alias("households"),
        F.count(F.lit(1)).alias("n"), F.avg(e * e).alias("mse"))
    return agg.withColumn("rmse", F.sqrt("mse"))


def weather_type_energy(clustered: DataFrame) -> DataFrame:
    """Per household and weather type: days, mean energy and mean maximum temperature."""
    return clustered.groupBy("household_id", "weather_cluster").agg(
        F.count(F.lit(1)).alias("days"), F.avg("energy_sum").alias("mean_energy"),
        F.avg("temperature_max").alias("mean_temperature_max"))


def weather_cluster_centres(clustered: DataFrame) -> DataFrame:
    """Per household and label: members, centre of the scaled features and within-cluster cost.

    The cost is sum((x - mean)^2) = sum(x^2) - n mean^2 per feature, computed
    from one pass of sums; ``var_pop`` times n gives it stably.
    """
    names = ["temperature_max", "humidity", "wind_speed"]
    aggs = [F.count(F.lit(1)).alias("members")]
    for n in names:
        aggs.append(F.avg(f"{n}_scaled").alias(f"{n}_centre"))
        aggs.append(F.var_pop(f"{n}_scaled").alias(f"_{n}_var"))
    agg = clustered.groupBy("household_id", "weather_cluster").agg(*aggs)
    cost = sum(F.col(f"_{n}_var") for n in names) * F.col("members")
    return agg.select("household_id", "weather_cluster", "members",
                      *[f"{n}_centre" for n in names], cost.alias("cost"))



# Reference SQL (DuckDB dialect) over the raw tables.

DAILY_ENERGY_TOTALS_SQL = f"""
WITH {READINGS_CTE}
SELECT day, count(*) AS households, sum(energy_sum) AS total_energy,
       sum(energy_sum) / count(*) AS mean_energy
FROM readings GROUP BY day
"""

MONTHLY_ENERGY_SQL = f"""
WITH {READINGS_CTE}
SELECT household_id, CAST(year(day) AS INT) AS year, CAST(month(day) AS INT) AS month,
       count(*) AS days, sum(energy_sum) AS total_energy, sum(energy_sum) / count(*) AS mean_energy
FROM readings GROUP BY household_id, year(day), month(day)
"""

WEEKDAY_ENERGY_SQL = f"""
WITH {READINGS_CTE},
w AS (SELECT household_id, CAST(isodow(day) AS INT) AS weekday, count(*) AS days,
             sum(energy_sum) AS total_energy
      FROM readings GROUP BY household_id, isodow(day))
SELECT household_id, weekday, days, total_energy, total_energy / days AS mean_energy,
       CASE WHEN sum(total_energy) OVER (PARTITION BY household_id) = 0 THEN NULL
            ELSE (total_energy / days) / (sum(total_energy) OVER (PARTITION BY household_id)
                                          / sum(days) OVER (PARTITION BY household_id)) END
         AS weekday_index
FROM w
"""

TEMPERATURE_BAND_ENERGY_SQL = f"""
WITH {READINGS_CTE}, {WEATHER_CTE},
b AS (SELECT r.household_id, r.energy_sum,
             floor(w.temperature_max / {TEMPERATURE_BAND}) * {TEMPERATURE_BAND} AS band_low
      FROM readings r JOIN weather w ON r.day = w.day)
SELECT band_low, band_low + {TEMPERATURE_BAND} AS band_high, count(*) AS household_days,
       count(DISTINCT household_id) AS households, sum(energy_sum) AS total_energy,
       sum(energy_sum) / count(*) AS mean_energy
FROM b GROUP BY band_low
"""

ENERGY_PERCENTILES_SQL = f"""
WITH {READINGS_CTE},
q AS (SELECT household_id, count(*) AS days,
             quantile_cont(energy_sum, 0.05) AS p05_energy,
             quantile_cont(energy_sum, 0.5) AS median_energy,
             quantile_cont(energy_sum, 0.95) AS p95_energy
      FROM readings WHERE energy_sum IS NOT NULL GROUP BY household_id)
SELECT household_id, days, p05_energy, median_energy, p95_energy,
       CASE WHEN p05_energy > 0 THEN p95_energy / p05_energy END AS peak_to_base
FROM q
"""

SEGMENT_DAILY_ENERGY_SQL = f"""
WITH {READINGS_CTE}, {HOUSEHOLDS_CTE}
SELECT p.acorn_value4, r.day, count(*) AS households, sum(r.energy_sum) AS total_energy,
       sum(r.energy_sum) / count(*) AS mean_energy
FROM readings r JOIN profiles p ON r.household_id = p.household_id
WHERE p.acorn_value4 IS NOT NULL
GROUP BY p.acorn_value4, r.day
"""

HOLIDAY_ENERGY_EFFECT_SQL = f"""
WITH {READINGS_CTE}, {HOLIDAYS_CTE},
marked AS (
  SELECT r.household_id, r.energy_sum, h.holiday_date IS NOT NULL AS on_holiday
  FROM readings r LEFT JOIN holidays h ON r.day = h.holiday_date),
agg AS (
  SELECT household_id,
         count(*) FILTER (WHERE on_holiday) AS holiday_days,
         count(*) FILTER (WHERE NOT on_holiday) AS other_days,
         avg(energy_sum) FILTER (WHERE on_holiday) AS holiday_mean,
         avg(energy_sum) FILTER (WHERE NOT on_holiday) AS other_mean
  FROM marked GROUP BY household_id)
SELECT *, CASE WHEN other_mean <> 0 THEN holiday_mean / other_mean END AS ratio FROM agg
"""

WEATHER_FEATURE_RANGES_SQL = f"""
WITH {DAILY_MODEL_FRAME_CTE}
SELECT household_id,
       min(temperature_max) AS temperature_max_min, max(temperature_max) AS temperature_max_max,
       min(humidity) AS humidity_min, max(humidity) AS humidity_max,
       min(wind_speed) AS wind_speed_min, max(wind_speed) AS wind_speed_max
FROM frame GROUP BY household_id
"""

WEATHER_ENERGY_SENSITIVITY_SQL = f"""
WITH {READINGS_CTE}, {WEATHER_CTE}
SELECT r.household_id, count(*) AS days,
       regr_slope(r.energy_sum, w.temperature_max) AS slope,
       regr_intercept(r.energy_sum, w.temperature_max) AS intercept,
       CASE WHEN regr_sxx(r.energy_sum, w.temperature_max) > 0
             AND regr_syy(r.energy_sum, w.temperature_max) > 0
            THEN regr_sxy(r.energy_sum, w.temperature_max)
                 / sqrt(regr_sxx(r.energy_sum, w.temperature_max)
                        * regr_syy(r.energy_sum, w.temperature_max)) END AS correlation
FROM readings r JOIN weather w ON r.day = w.day
GROUP BY r.household_id
"""

TARIFF_DAILY_ENERGY_SQL = f"""
WITH {READINGS_CTE}, {HOUSEHOLDS_CTE}
SELECT coalesce(p.tariff, 'unknown') AS tariff, r.day, count(*) AS households,
       sum(r.energy_sum) AS total_energy, sum(r.energy_sum) / count(*) AS mean_energy
FROM readings r LEFT JOIN profiles p ON r.household_id = p.household_id
GROUP BY coalesce(p.tariff, 'unknown'), r.day
"""
