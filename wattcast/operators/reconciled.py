"""Forecasts of households, their segments and everyone together that add up.

Every level is forecast from a series of its own, which suits it best but gives sums that disagree. The
disagreement is then shared out by least squares, weighted by the number of households. On a tree of
two levels the solution has a closed form, so it takes sums per segment and no matrix.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattcast.operators.frame import FEATURES
from wattcast.operators.joins import PROFILE_MAX_ROWS, broadcast_if_small


def latest_busy_day(frame: DataFrame) -> dt.date | None:
    """The latest date with at least half as many rows as the busiest one."""
    days = frame.groupBy("day").count()
    busiest = days.agg(F.max("count")).first()[0]
    return days.filter(2 * F.col("count") >= F.lit(busiest)).agg(F.max("day")).first()[0]


def series_of_levels(frame: DataFrame, households: DataFrame, origin: dt.date | None) -> tuple[DataFrame, DataFrame]:
    """Daily rows up to ``origin`` of every member household, segment and the total, and what each series is.

    Members have a row on ``origin``; their segment is ``acorn_value4``, where null and no profile go together.
    A group's energy is its members' mean on that day times its size, so missing readings don't lower it.
    In the rows, ``household_id`` names the series.
    """
    members = (frame.filter(F.col("day") == F.lit(origin)).select("household_id")
               .join(households.select("household_id", "acorn_value4"), "household_id", "left"))
    none = F.lit(None)
    size = F.count("*").alias("households")
    series = (members.select(F.lit("household").alias("level"), "acorn_value4", "household_id", F.lit(1).cast("long").alias("households"))
              .unionByName(members.groupBy("acorn_value4").agg(size).select(
                  F.lit("segment").alias("level"), "acorn_value4", none.cast("string").alias("household_id"), "households"))
              .unionByName(members.groupBy().agg(size).filter("households > 0").select(
                  F.lit("total").alias("level"), none.cast("int").alias("acorn_value4"), none.cast("string").alias("household_id"), "households")))
    name = F.concat_ws(":", "level", F.coalesce("household_id", F.col("acorn_value4").cast("string"), F.lit("")))
    series = series.withColumn("series", name)
    rows = frame.filter(F.col("day") <= F.lit(origin)).join(broadcast_if_small(members, PROFILE_MAX_ROWS), "household_id")
    levels = F.explode(F.array(
        F.concat(F.lit("segment:"), F.coalesce(F.col("acorn_value4").cast("string"), F.lit(""))), F.lit("total:")))
    groups = rows.select(levels.alias("series"), "day", "energy_sum", *FEATURES).groupBy("series", "day").agg(
        F.avg("energy_sum").alias("mean"), *[F.max(c).alias(c) for c in FEATURES])
    sizes = broadcast_if_small(series.filter("level != 'household'").select("series", "households"), PROFILE_MAX_ROWS)
    groups = groups.join(sizes, "series").withColumn("energy_sum", F.col("mean") * F.col("households"))
    own = rows.withColumn("series", F.concat(F.lit("household:"), "household_id"))
    columns = [F.col("series").alias("household_id"), "day", "energy_sum", *FEATURES]
    return own.select(*columns).unionByName(groups.select(*columns)), series


def reconciled(separate: DataFrame) -> DataFrame:
    """Add ``predicted`` to separate forecasts: sums agree, and the weighted squared changes are least.

    The weight of a series is one over its ``households``. Each segment first meets the sum of its members halfway;
    the total then moves two thirds of the way from its own forecast to the sum of these, and what is left
    is spread evenly over all households.
    """
    part = F.coalesce(F.col("acorn_value4").cast("string"), F.lit(""))
    rows = separate.withColumn("part", part)

    def only(level: str, name: str) -> Column:
        return F.sum(F.when(F.col("level") == level, F.col(name)))

    parts = rows.filter("level != 'total'").groupBy("day", "part").agg(
        only("household", "separate").alias("below"), only("segment", "separate").alias("own"),
        only("segment", "households").alias("size")).withColumn("halfway", (F.col("below") + F.col("own")) / 2)
    whole = rows.filter("level = 'total'").select("day", F.col("separate").alias("total"), F.col("households").alias("all"))
    whole = parts.groupBy("day").agg(F.sum("halfway").alias("halfway_sum")).join(whole, "day").select(
        "day", ((2 * F.col("halfway_sum") + F.col("total")) / 3).alias("agreed_total"), "all", "halfway_sum")
    left = (F.col("agreed_total") - F.col("halfway_sum")) / F.col("all")
    parts = parts.join(whole, "day").withColumn("agreed", F.col("halfway") + F.col("size") * left)
    agreed = parts.select("day", "part", "agreed", ((F.col("agreed") - F.col("below")) / F.col("size")).alias("change"))
    predicted = (F.when(F.col("level") == "household", F.col("separate") + F.col("change"))
                 .when(F.col("level") == "segment", F.col("agreed")).otherwise(F.col("agreed_total")))
    return (rows.join(broadcast_if_small(agreed, PROFILE_MAX_ROWS), ["day", "part"], "left")
            .join(whole.select("day", "agreed_total"), "day", "left")
            .select("level", "acorn_value4", "household_id", "day", "households", "separate", predicted.alias("predicted")))
