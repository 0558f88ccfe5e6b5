"""Batch jobs over a data folder holding the raw tables as ``<name>.parquet``.

Each job takes ``(spark, folder)`` and returns a DataFrame. Jobs whose
purpose is to persist a table also take ``out``, a folder for their outputs;
left out, a new folder under the session's shared folder is used. Written
tables are read back, so the returned DataFrame is what was stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattcast.operators import (
    aggregates, gaps, half_hours, history, ingest, joins, outliers, peers, reports, savings, series,
)
from wattcast.operators import frame as frames
from wattcast.operators.frame import build_model_frame, pool_member_frames
from wattcast.session import run_dir
from wattcast.sources.csv import read_csv_by_name, write_csv
from wattcast.sources.tables import RawTables


def _out(spark: SparkSession, out: str | None, name: str) -> str:
    return (out or run_dir(spark, name)).rstrip("/")


def _write_parquet(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


# Clean tables --------------------------------------------------------------

def readings(spark: SparkSession, folder: str, stats: bool = False,
             households: DataFrame | None = None) -> DataFrame:
    """Clean readings (one per household and date), computed from the raw deliveries.

    Downstream jobs need only the energy, so the statistics columns are left
    out unless ``stats`` is set. With ``households`` (a ``household_id``
    column), only their deliveries are cleaned.
    """
    raw = RawTables(spark, folder).meter_days
    if households is not None:
        raw = joins.of_households(raw, households)
    return ingest.clean_meter_days(raw, stats=stats)


def weather(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.clean_weather_days(RawTables(spark, folder).weather_days)


def holidays(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.clean_bank_holidays(RawTables(spark, folder).bank_holidays)


def profiles(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.clean_households(RawTables(spark, folder).households)


def pools(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.clean_model_pools(RawTables(spark, folder).model_pools)


def ingest_meter_days(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Validate deliveries, quarantine rejects and write the curated readings table."""
    out = _out(spark, out, "meter_days")
    raw = RawTables(spark, folder).meter_days
    ingest.meter_day_rejects(raw).write.mode("overwrite").parquet(f"{out}/meter_day_rejects")
    return _write_parquet(ingest.clean_meter_days(raw), f"{out}/readings")


def meter_day_rejects(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write and return the quarantine of rejected deliveries."""
    out = _out(spark, out, "meter_day_rejects")
    return _write_parquet(ingest.meter_day_rejects(RawTables(spark, folder).meter_days),
                          f"{out}/meter_day_rejects")


def redelivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.redelivery_audit(RawTables(spark, folder).meter_days)


def day_text_parsing(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.day_text_parsing(RawTables(spark, folder).meter_days)


def ingest_weather_days(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write clean weather and a report of dates dropped for conflicting rows."""
    out = _out(spark, out, "weather_days")
    raw = RawTables(spark, folder).weather_days
    conflicts = (ingest.weather_day_rejects(raw)
                 .filter(F.col("reason") == "conflicting_day").select("day").distinct())
    conflicts.write.mode("overwrite").parquet(f"{out}/conflicting_weather_dates")
    return _write_parquet(ingest.clean_weather_days(raw), f"{out}/weather")


def weather_day_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.weather_day_rejects(RawTables(spark, folder).weather_days)


def weather_local_days(spark: SparkSession, folder: str) -> DataFrame:
    from wattcast.functions.columns import local_day_of
    return ingest.clean_weather_days(RawTables(spark, folder).weather_days, day=local_day_of)


def ingest_bank_holidays(spark: SparkSession, folder: str) -> DataFrame:
    return holidays(spark, folder)


def ingest_households(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the household dimension table."""
    out = _out(spark, out, "households")
    return _write_parquet(profiles(spark, folder), f"{out}/households")


def ingest_model_pools(spark: SparkSession, folder: str) -> DataFrame:
    return pools(spark, folder)


def orphan_households(spark: SparkSession, folder: str) -> DataFrame:
    """Household ids found only among readings ('no_profile') or only among profiles."""
    counts = readings(spark, folder).groupBy("household_id").agg(
        F.count(F.lit(1)).alias("readings"))
    ids = RawTables(spark, folder).households.select("household_id", F.lit(True).alias("_p"))
    both = counts.join(ids, "household_id", "full_outer")
    side = F.when(F.col("_p").isNull(), F.lit("no_profile")).when(
        F.col("readings").isNull(), F.lit("no_readings"))
    return (both.withColumn("side", side).filter(F.col("side").isNotNull())
                .select("household_id", "side",
                        F.coalesce("readings", F.lit(0)).cast("long").alias("readings")))


# Aggregates and joins of readings -------------------------------------------

def daily_energy_totals(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.daily_energy_totals(readings(spark, folder))


def monthly_energy(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.monthly_energy(readings(spark, folder))


def weekday_energy(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.weekday_energy(readings(spark, folder))


def energy_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.energy_percentiles(readings(spark, folder))


def segment_daily_energy(spark: SparkSession, folder: str) -> DataFrame:
    seg = (readings(spark, folder).select("household_id", "day", "energy_sum")
           .join(profiles(spark, folder).select("household_id", "acorn_value4"), "household_id"))
    return aggregates.segment_daily_energy(seg)


def weather_energy_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    rw = joins.readings_with_weather(readings(spark, folder), weather(spark, folder),
                                     measures=["temperature_max"])
    return aggregates.weather_energy_sensitivity(rw)


def tariff_daily_energy(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.tariff_daily_energy(readings(spark, folder), profiles(spark, folder))


def readings_with_weather(spark: SparkSession, folder: str) -> DataFrame:
    return joins.readings_with_weather(readings(spark, folder), weather(spark, folder))


def energy_vs_temperature(spark: SparkSession, folder: str) -> DataFrame:
    rw = joins.readings_with_weather(readings(spark, folder), weather(spark, folder),
                                     measures=["temperature_max", "temperature_min"])
    return reports.energy_vs_temperature(rw)


def temperature_band_energy(spark: SparkSession, folder: str) -> DataFrame:
    rw = joins.readings_with_weather(readings(spark, folder), weather(spark, folder),
                                     measures=["temperature_max"])
    return aggregates.temperature_band_energy(rw)


def readings_with_holidays(spark: SparkSession, folder: str) -> DataFrame:
    return joins.readings_with_holidays(readings(spark, folder), holidays(spark, folder))


def holiday_energy_effect(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.holiday_energy_effect(readings_with_holidays(spark, folder))


def holiday_week_actuals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.holiday_week_actuals(readings(spark, folder), holidays(spark, folder))


def segment_readings(spark: SparkSession, folder: str, segments=joins.SEGMENTS) -> DataFrame:
    chosen = joins.segment_households(profiles(spark, folder), segments)
    return joins.segment_readings(readings(spark, folder, households=chosen), chosen)


def enrich_readings(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Readings with the four scores, exported as CSV with a header; returns the file read back."""
    from wattcast.operators.joins import attach_profiles
    from pyspark.sql import types as T
    path = f"{_out(spark, out, 'enriched_readings')}/csv"
    enriched = attach_profiles(readings(spark, folder), profiles(spark, folder))
    write_csv(enriched, path)
    schema = T.StructType([
        T.StructField("household_id", T.StringType()), T.StructField("day", T.DateType()),
        T.StructField("energy_sum", T.DoubleType()),
        *[T.StructField(f"acorn_value{i}", T.IntegerType()) for i in range(1, 5)],
    ])
    return read_csv_by_name(spark, path, schema)


def weather_corrected_energy(spark: SparkSession, folder: str, base: float = savings.HEATING_BASE) -> DataFrame:
    """Each household's monthly energy in normal weather, beside the same month a year earlier."""
    return savings.weather_corrected_energy(readings(spark, folder), weather(spark, folder), base)


def peer_comparison(spark: SparkSession, folder: str, most: int = peers.PEERS) -> DataFrame:
    """Each household's monthly energy beside that of the households most like it."""
    monthly = _write_parquet(monthly_energy(spark, folder), f"{run_dir(spark, 'peer_comparison')}/monthly")
    return peers.peer_comparison(monthly, profiles(spark, folder), most)


def reading_history(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write and return every value that a household's day has had, with the time during which it held."""
    versions = history.reading_history(RawTables(spark, folder).meter_days)
    return _write_parquet(versions, f"{_out(spark, out, 'reading_history')}/history")


def fill_missing_days(spark: SparkSession, folder: str, reach: int = gaps.REACH) -> DataFrame:
    """Every household's series without gaps: missing days are estimated and marked."""
    clean = _write_parquet(readings(spark, folder), f"{run_dir(spark, 'fill_missing_days')}/readings")
    return gaps.fill_missing_days(clean, aggregates.daily_energy_totals(clean), reach)


# Half-hours and data quality --------------------------------------------------

def daily_from_half_hours(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write and return the daily readings table built from half-hourly readings."""
    daily = half_hours.daily_from_half_hours(RawTables(spark, folder).half_hours)
    return _write_parquet(daily, f"{_out(spark, out, 'half_hours')}/daily")


def half_hour_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered daily energy beside its half-hours, for the households that have any."""
    daily = daily_from_half_hours(spark, folder)
    return half_hours.reconciliation(readings(spark, folder, households=daily), daily)


def load_shape_types(spark: SparkSession, folder: str) -> DataFrame:
    """Households grouped by the shape of their average day."""
    profiles_ = half_hours.load_profiles(RawTables(spark, folder).half_hours)
    return half_hours.load_shape_types(_write_parquet(profiles_, f"{run_dir(spark, 'load_profiles')}/profiles"))


def energy_outliers(spark: SparkSession, folder: str, threshold: float = outliers.THRESHOLD) -> DataFrame:
    return outliers.energy_outliers(readings(spark, folder), threshold)


# Series ---------------------------------------------------------------------

def row_ordinals(spark: SparkSession, folder: str) -> DataFrame:
    return series.row_ordinals(readings(spark, folder))


def series_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return series.series_gaps(readings(spark, folder))


def energy_differences(spark: SparkSession, folder: str, interval: int = 1) -> DataFrame:
    return series.energy_differences(readings(spark, folder), interval)


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    return series.holdout_split(readings(spark, folder))


def model_frame(spark: SparkSession, folder: str,
                households: DataFrame | None = None) -> DataFrame:
    """The daily model frame of every (or every given) household, computed from the raw tables."""
    return build_model_frame(readings(spark, folder, households=households),
                             weather(spark, folder), holidays(spark, folder))


def daily_model_frame(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the model frame table and return it."""
    out = _out(spark, out, "model_frame")
    return _write_parquet(model_frame(spark, folder), f"{out}/model_frame")


def series_head(spark: SparkSession, folder: str, n: int = 15) -> DataFrame:
    return series.series_head(model_frame(spark, folder), n)


def series_tail(spark: SparkSession, folder: str, n: int = 8) -> DataFrame:
    return series.series_tail(model_frame(spark, folder), n)


def train_tail_window(spark: SparkSession, folder: str) -> DataFrame:
    return series.train_tail_window(model_frame(spark, folder))


def series_lengths(spark: SparkSession, folder: str) -> DataFrame:
    return series.series_lengths(model_frame(spark, folder))


def weather_feature_ranges(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.weather_feature_ranges(model_frame(spark, folder))


# Pools ----------------------------------------------------------------------

def aligned_pool_readings(spark: SparkSession, folder: str) -> DataFrame:
    members = pools(spark, folder)
    with_ordinal = readings(spark, folder, households=members).select(
        "household_id", "day", "energy_sum", series.row_ordinal().alias("row_ordinal"))
    anchors = readings(spark, folder, households=members.filter(F.col("member_order") == 1))
    return joins.align_pool_members(with_ordinal, anchors, members)


def align_pool_members(spark: SparkSession, folder: str) -> DataFrame:
    return aligned_pool_readings(spark, folder)


def pool_frames(spark: SparkSession, folder: str) -> DataFrame:
    return pool_member_frames(aligned_pool_readings(spark, folder), weather(spark, folder),
                              holidays(spark, folder))


def stack_pool_splits(spark: SparkSession, folder: str) -> DataFrame:
    return frames.stack_pool_splits(pool_frames(spark, folder))
