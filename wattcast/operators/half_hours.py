"""Half-hourly readings: daily energy and its statistics, reconciliation with delivered days, load shapes
and forecasts by half-hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattcast.operators.clustering import nearest_centre_types
from wattcast.operators.joins import with_holidays

SLOTS = 48
TASK_ROWS = 500_000  # half-hours that one task holds to remove copies


def valid_half_hours(raw: DataFrame) -> DataFrame:
    """Half-hours with a finite energy of at least 0, each once, with their ``day``.

    Rows are dealt by household and day, so neither the removal of copies nor a grouping by day that
    follows shuffles them again. Half-hours compress so well that partitions of a given number of bytes would
    hold tens of millions of them; the number of partitions therefore follows the number of rows. It stops
    where Spark would begin to sort what each reading task sends, since that holds all of the task's rows in memory.
    """
    energy, context = F.col("energy"), raw.sparkSession.sparkContext
    unsorted = int(context.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    tasks = max(2 * context.defaultParallelism, min(-(-raw.count() // TASK_ROWS), unsorted))
    return (raw.filter(energy.isNotNull() & (energy >= 0) & (energy < float("inf")))
            .withColumn("day", F.to_date("started_at")).repartition(tasks, "household_id", "day")
            .dropDuplicates(["household_id", "day", "started_at", "energy"]))


def daily_from_half_hours(raw: DataFrame) -> DataFrame:
    """One row per household and date with a valid half-hour: total and statistics of its half-hours.

    Missing half-hours are neither filled nor scaled up; ``energy_count`` shows incomplete days.
    """
    return valid_half_hours(raw).groupBy("household_id", "day").agg(
        F.sum("energy").alias("energy_sum"), F.avg("energy").alias("energy_mean"),
        F.max("energy").alias("energy_max"), F.min("energy").alias("energy_min"),
        F.median("energy").alias("energy_median"), F.stddev_samp("energy").alias("energy_std"),
        F.count("*").cast("int").alias("energy_count"))


def reconciliation(readings: DataFrame, daily: DataFrame) -> DataFrame:
    """Delivered energy beside the sum of the day's half-hours, for every day found in either."""
    left = readings.select("household_id", "day", F.col("energy_sum").alias("daily_energy"))
    right = daily.select("household_id", "day", F.col("energy_sum").alias("half_hour_energy"),
                         F.col("energy_count").alias("half_hours"))
    return left.join(right, ["household_id", "day"], "full_outer").select(
        "household_id", "day", "daily_energy", "half_hour_energy", F.coalesce("half_hours", F.lit(0)).alias("half_hours"),
        F.when(F.col("half_hour_energy") != 0, F.col("daily_energy") / F.col("half_hour_energy")).alias("ratio"))


def slot_of(started_at: Column) -> Column:
    """Half-hour of the day, 0 to 47."""
    return F.hour(started_at) * 2 + F.floor(F.minute(started_at) / 30).cast("int")


def load_profiles(raw: DataFrame) -> DataFrame:
    """Per household, the share of each half-hour of the day in its average day; null if one is missing."""
    valid = valid_half_hours(raw).select("household_id", slot_of(F.col("started_at")).alias("slot"), "energy")
    means = valid.groupBy("household_id", "slot").agg(F.avg("energy").alias("mean"))
    ordered = F.transform(F.sort_array(F.collect_list(F.struct("slot", "mean"))), lambda one: one.mean)
    days = means.groupBy("household_id").agg(ordered.alias("means"))
    total = F.aggregate("means", F.lit(0.0), lambda a, b: a + b)
    profile = F.when((F.size("means") == SLOTS) & (total > 0), F.transform("means", lambda one: one / total))
    return raw.select("household_id").distinct().join(days.select("household_id", profile.alias("profile")), "household_id", "left")


def load_shape_types(profiles: DataFrame) -> DataFrame:
    """Households grouped by the shape of their average day; without a profile there is no type."""
    columns = [f"slot{i}" for i in range(SLOTS)]
    points = profiles.filter(F.col("profile").isNotNull()).select(
        "household_id", *[F.col("profile")[i].alias(c) for i, c in enumerate(columns)])
    types = nearest_centre_types(points, columns, ["household_id"], "load_type")
    return profiles.join(types, "household_id", "left").select("household_id", "load_type", "profile")


def half_hour_means(raw: DataFrame, first_days: DataFrame, holidays: DataFrame) -> DataFrame:
    """Per household, a map from the half-hour of the day to its mean energy on free, working and all days.

    Only half-hours before the household's ``first_day`` count. Saturdays, Sundays and holidays are free.
    """
    rows = valid_half_hours(raw).join(first_days, "household_id").filter(F.col("day") < F.col("first_day"))
    rows = with_holidays(rows, holidays).withColumn("is_free", is_free())
    energy, free = F.col("energy"), F.col("is_free")
    means = rows.groupBy("household_id", slot_of(F.col("started_at")).alias("slot")).agg(
        F.avg(F.when(free, energy)).alias("free"), F.avg(F.when(~free, energy)).alias("working"), F.avg(energy).alias("all"))
    return means.groupBy("household_id").agg(
        F.map_from_entries(F.collect_list(F.struct("slot", F.struct("free", "working", "all")))).alias("means"))


def is_free() -> Column:
    """Whether a row's ``day`` is a Saturday, a Sunday or marked by ``holiday_ind``."""
    return F.dayofweek("day").isin(1, 7) | (F.col("holiday_ind") == 1)


def half_hour_forecast(daily: DataFrame, raw: DataFrame, holidays: DataFrame) -> DataFrame:
    """Spread forecast days over their half-hours as the household has used energy on such days before.

    ``daily`` holds ``household_id``, ``day``, ``holiday_ind`` and ``predicted``. A kind of day that lacks a half-hour
    takes the means of all days; if one is missing there too, or all are 0, the shares are null. Households
    without earlier half-hours are left out.
    """
    first_days = daily.groupBy("household_id").agg(F.min("day").alias("first_day"))
    slots = F.sequence(F.lit(0), F.lit(SLOTS - 1))

    def means(kind: str) -> Column:
        return F.transform(slots, lambda slot: F.try_element_at("means", slot)[kind])

    def complete(values: str) -> Column:
        return F.forall(values, lambda one: one.isNotNull())

    days = (daily.join(half_hour_means(raw, first_days, holidays), "household_id")
            .withColumn("alike", F.when(is_free(), means("free")).otherwise(means("working")))
            .withColumn("alike", F.when(complete("alike"), F.col("alike")).otherwise(means("all")))
            .withColumn("total", F.aggregate("alike", F.lit(0.0), lambda a, b: a + b)))
    shares = F.transform("alike", lambda one: F.when(F.col("total") != 0, one / F.col("total")))
    start = F.col("day").cast("timestamp_ntz") + F.make_dt_interval(mins=F.col("slot") * (24 * 60 // SLOTS))
    return days.select("household_id", "day", "predicted", F.posexplode(shares).alias("slot", "share")).select(
        "household_id", start.alias("started_at"), "share", (F.col("share") * F.col("predicted")).alias("predicted"))


# Reference SQL (DuckDB dialect) over the raw tables.

VALID_HALF_HOURS_SQL = """
SELECT DISTINCT household_id, started_at, CAST(started_at AS DATE) AS day, energy
FROM half_hours WHERE energy >= 0 AND isfinite(energy)
"""

DAILY_FROM_HALF_HOURS_SQL = f"""
SELECT household_id, day, sum(energy) AS energy_sum, avg(energy) AS energy_mean, max(energy) AS energy_max,
       min(energy) AS energy_min, median(energy) AS energy_median, stddev_samp(energy) AS energy_std,
       CAST(count(*) AS INT) AS energy_count
FROM ({VALID_HALF_HOURS_SQL}) v GROUP BY household_id, day
"""


def half_hour_reconciliation_sql(readings: str) -> str:
    """Given SQL of the clean readings."""
    return f"""
WITH daily AS ({DAILY_FROM_HALF_HOURS_SQL}), readings AS ({readings})
SELECT household_id, day, r.energy_sum AS daily_energy, d.energy_sum AS half_hour_energy,
       coalesce(d.energy_count, 0) AS half_hours,
       CASE WHEN d.energy_sum <> 0 THEN r.energy_sum / d.energy_sum END AS ratio
FROM (SELECT * FROM readings WHERE household_id IN (SELECT household_id FROM daily)) r
FULL JOIN daily d USING (household_id, day)
"""
