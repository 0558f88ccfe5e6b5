"""Report tables: the rows behind the energy, holiday and forecast charts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattcast.functions.columns import weekday_abbrev
from wattcast.operators.joins import DATE_DIMENSION_MAX_ROWS, broadcast_if_small

HOLIDAY_WEEK_RADIUS = 3


def holiday_week_days(holidays: DataFrame, radius: int = HOLIDAY_WEEK_RADIUS) -> DataFrame:
    """(holiday_date, day, offset) for each day from ``radius`` before to after each holiday."""
    offsets = F.explode(F.sequence(F.lit(-radius), F.lit(radius))).alias("offset")
    days = holidays.select("holiday_date", offsets)
    return days.select("holiday_date", F.date_add("holiday_date", F.col("offset")).alias("day"),
                       F.col("offset").cast("int").alias("offset"))


def labelled_days(rows: DataFrame, holidays: DataFrame) -> DataFrame:
    """Rows with a ``label``: the name of the holiday on their ``day``, or else the weekday."""
    names = broadcast_if_small(
        holidays.select(F.col("holiday_date").alias("day"), F.col("holiday_name").alias("_name")),
        DATE_DIMENSION_MAX_ROWS)
    return rows.join(names, "day", "left").withColumn(
        "label", F.coalesce("_name", weekday_abbrev(F.col("day")))).drop("_name")


def holiday_week_actuals(readings: DataFrame, holidays: DataFrame,
                         radius: int = HOLIDAY_WEEK_RADIUS) -> DataFrame:
    """Readings within ``radius`` days of every holiday, labelled by holiday name or weekday.

    The holiday weeks are a dimension of at most (2 radius + 1) rows per
    holiday date, joined on day; a reading near two holidays appears once for each.
    """
    week = broadcast_if_small(holiday_week_days(holidays, radius), DATE_DIMENSION_MAX_ROWS)
    rows = readings.select("household_id", "day", "energy_sum").join(week, "day")
    return labelled_days(rows, holidays).select(
        "holiday_date", "household_id", "day", "offset", "energy_sum", "label")


def energy_vs_temperature(readings_weather: DataFrame) -> DataFrame:
    return readings_weather.select("household_id", "day", "energy_sum",
                                   "temperature_max", "temperature_min")
