"""Joins of readings with the date dimensions, profiles and pools.

Date dimensions (clean weather, holidays) hold at most one row per calendar
date. They are broadcast only after their row count has been checked against
a bound; past it the join falls back to a shuffle join that adaptive
execution may still convert.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattcast.sources.tables import WEATHER_MEASURES

# Largest dimension broadcast to every task: a date dimension of a century is ~37k rows.
DATE_DIMENSION_MAX_ROWS = 100_000
# Profiles grow with the number of households; beyond this they are shuffled, not broadcast.
PROFILE_MAX_ROWS = 200_000

SEGMENTS = (50, 76, 114)


def broadcast_if_small(dim: DataFrame, max_rows: int) -> DataFrame:
    """``dim`` with a broadcast hint if it has at most ``max_rows`` rows, else unchanged."""
    return F.broadcast(dim) if dim.limit(max_rows + 1).count() <= max_rows else dim


def readings_with_weather(readings: DataFrame, weather: DataFrame,
                          measures: Iterable[str] = WEATHER_MEASURES) -> DataFrame:
    """Inner join of readings with clean weather on date; days without weather drop out."""
    dim = broadcast_if_small(weather.select("day", *measures), DATE_DIMENSION_MAX_ROWS)
    return (readings.select("household_id", "day", "energy_sum")
                    .join(dim, "day")
                    .select("household_id", "day", "energy_sum", *measures))


def with_holidays(df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Left join on date: adds holiday_date, holiday_name and holiday_ind (1 or 0)."""
    dim = broadcast_if_small(holidays, DATE_DIMENSION_MAX_ROWS)
    joined = df.join(dim, df["day"] == dim["holiday_date"], "left")
    return joined.withColumn(
        "holiday_ind", F.when(F.col("holiday_date").isNull(), 0).otherwise(1).cast("int"))


def readings_with_holidays(readings: DataFrame, holidays: DataFrame) -> DataFrame:
    """Every reading once, with the holiday falling on it, if any."""
    return (with_holidays(readings.select("household_id", "day", "energy_sum"), holidays)
            .select("household_id", "day", "energy_sum", "holiday_date", "holiday_name",
                    "holiday_ind"))


def attach_profiles(readings: DataFrame, households: DataFrame) -> DataFrame:
    """Readings with the four demographic scores; NULL scores without a profile."""
    scores = households.select("household_id", *[f"acorn_value{i}" for i in range(1, 5)])
    scores = broadcast_if_small(scores, PROFILE_MAX_ROWS)
    return (readings.select("household_id", "day", "energy_sum")
                    .join(scores, "household_id", "left"))


def of_households(rows: DataFrame, households: DataFrame) -> DataFrame:
    """Rows of the given households only.

    Households are independent, so raw deliveries can be cut down this way before they are
    deduplicated, numbered or fitted, with the same results as filtering at the end.
    """
    ids = broadcast_if_small(households.select("household_id").distinct(), PROFILE_MAX_ROWS)
    return rows.join(ids, "household_id", "left_semi")


def segment_households(households: DataFrame, segments: Iterable[int] = SEGMENTS) -> DataFrame:
    """Households whose fourth score is in ``segments``, with that score."""
    return (households.filter(F.col("acorn_value4").isin(list(segments)))
                      .select("household_id", "acorn_value4"))


def segment_readings(readings: DataFrame, chosen: DataFrame) -> DataFrame:
    """Readings of the chosen households with their fourth score."""
    chosen = broadcast_if_small(chosen, PROFILE_MAX_ROWS)
    return (readings.join(chosen, "household_id")
                    .select("household_id", "day", "energy_sum", "acorn_value4"))


def align_pool_members(readings_with_ordinal: DataFrame, anchor_readings: DataFrame,
                       pools: DataFrame) -> DataFrame:
    """Pool members' readings; non-anchors only on dates the pool's anchor has a reading.

    ``readings_with_ordinal`` carries ``row_ordinal`` counted over each
    household's full series, so gaps left by the alignment remain visible.
    ``anchor_readings`` needs the anchors' households and days only. An
    anchor matches all its own days, so one semi join serves every member.
    """
    members = pools.select("pool_id", "member_order", "household_id")
    anchor_days = (members.filter(F.col("member_order") == 1)
                          .join(anchor_readings.select("household_id", "day"), "household_id")
                          .select("pool_id", "day"))
    return (members.join(readings_with_ordinal, "household_id")
                   .join(anchor_days, ["pool_id", "day"], "left_semi")
                   .select("pool_id", "member_order", "household_id", "day", "energy_sum",
                           "row_ordinal"))
