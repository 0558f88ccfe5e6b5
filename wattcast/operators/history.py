"""Every value that a household's day has had, and when it held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattcast.operators.ingest import VALID_METER_ROWS_SQL, validate_meter_rows


def reading_history(raw: DataFrame) -> DataFrame:
    """One row per version of a household's day: the energy that held from ``valid_from`` to ``valid_to``.

    A valid delivery holds until the next one arrives; of several that arrive at once only the largest
    ``delivery_id`` counts, and deliveries that repeat the energy before them start no version. ``valid_to`` is
    null for the version that still holds. Deliveries are dealt by household and day, so one that sends the same
    days over and over is spread over many tasks.
    """
    valid = validate_meter_rows(raw).filter(F.col("reason").isNull()).select(
        "household_id", F.col("parsed_day").alias("day"), "received_at", "delivery_id", "energy_sum")
    held = valid.repartition("household_id", "day").groupBy("household_id", "day", "received_at").agg(
        F.max(F.struct("delivery_id", "energy_sum")).alias("last")).select(
        "household_id", "day", F.col("received_at").alias("valid_from"), "last.energy_sum", "last.delivery_id")
    order = Window.partitionBy("household_id", "day").orderBy("valid_from")
    before = F.lag("energy_sum").over(order)
    versions = held.withColumn("new", before.isNull() | (before != F.col("energy_sum"))).filter("new")
    return versions.select("household_id", "day", "valid_from", F.lead("valid_from").over(order).alias("valid_to"),
                           "energy_sum", "delivery_id")


def readings_as_of(history: DataFrame, moment) -> DataFrame:
    """The readings as they stood at ``moment`` (a timestamp or its text)."""
    at = F.lit(moment).cast("timestamp_ntz")
    holds = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return history.filter(holds).select("household_id", "day", "energy_sum")


# Reference SQL (DuckDB dialect) over the raw tables.

READING_HISTORY_SQL = f"""
WITH held AS (
  SELECT household_id, parsed_day AS day, received_at, arg_max(energy_sum, delivery_id) AS energy_sum,
         max(delivery_id) AS delivery_id
  FROM ({VALID_METER_ROWS_SQL}) v WHERE reason IS NULL GROUP BY household_id, parsed_day, received_at),
versions AS (
  SELECT * FROM held
  QUALIFY lag(energy_sum) OVER (PARTITION BY household_id, day ORDER BY received_at) IS DISTINCT FROM energy_sum)
SELECT household_id, day, received_at AS valid_from,
       lead(received_at) OVER (PARTITION BY household_id, day ORDER BY received_at) AS valid_to, energy_sum, delivery_id
FROM versions
"""
