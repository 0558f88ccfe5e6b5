"""Readings far out of line with the household's neighbouring days."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattcast.operators.ingest import CLEAN_METER_DAYS_SQL

REACH, THRESHOLD = 7, 10.0
#: Makes the median absolute deviation of normally distributed values their standard deviation.
NORMAL_SPREAD = 1.4826


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def middle(values: Column) -> Column:
    """Median of an array without nulls."""
    half, below = F.floor(F.size(values) / 2).cast("int"), F.floor((F.size(values) - 1) / 2).cast("int")
    return once(F.sort_array(values), lambda ordered: (F.get(ordered, below) + F.get(ordered, half)) / 2)


def energy_outliers(readings: DataFrame, threshold: float = THRESHOLD, reach: int = REACH) -> DataFrame:
    """Readings further than ``threshold`` spreads from the median of up to ``reach`` rows on either side.

    ``spread`` is the scaled median absolute deviation within the same rows; where it is 0, any
    difference counts. Windows hold few rows each, so a long series needs no more memory than a short one.
    """
    near = Window.partitionBy("household_id").orderBy("day").rowsBetween(-reach, reach)
    rows = (readings.select("household_id", "day", "energy_sum", "delivery_id", F.collect_list("energy_sum").over(near).alias("near"))
            .withColumn("typical", middle(F.col("near"))))
    off = once(F.col("typical"), lambda typical: F.transform("near", lambda one: F.abs(one - typical)))
    rows = rows.withColumn("spread", NORMAL_SPREAD * once(off, middle))
    return rows.filter(F.abs(F.col("energy_sum") - F.col("typical")) > threshold * F.col("spread")).select(
        "household_id", "day", "energy_sum", "typical", "spread", "delivery_id")


# Reference SQL (DuckDB dialect) over the raw tables.

ENERGY_OUTLIERS_SQL = f"""
WITH readings AS ({CLEAN_METER_DAYS_SQL}),
numbered AS (SELECT *, row_number() OVER (PARTITION BY household_id ORDER BY day) AS r FROM readings),
near AS (SELECT a.household_id, a.day, a.energy_sum, a.delivery_id, b.energy_sum AS other
         FROM numbered a JOIN numbered b ON a.household_id = b.household_id AND b.r BETWEEN a.r - {REACH} AND a.r + {REACH}),
typical AS (SELECT household_id, day, median(other) AS typical FROM near GROUP BY household_id, day)
SELECT household_id, day, any_value(energy_sum) AS energy_sum, any_value(typical) AS typical,
       {NORMAL_SPREAD} * median(abs(other - typical)) AS spread, any_value(delivery_id) AS delivery_id
FROM near JOIN typical USING (household_id, day) GROUP BY household_id, day
HAVING abs(any_value(energy_sum) - any_value(typical)) > {THRESHOLD} * {NORMAL_SPREAD} * median(abs(other - typical))
"""
