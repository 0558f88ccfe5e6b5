"""Energy against the same month a year earlier, with the weather taken out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattcast.operators.ingest import READINGS_CTE, WEATHER_CTE
from wattcast.operators.joins import DATE_DIMENSION_MAX_ROWS, broadcast_if_small

#: Mean outdoor temperature, in degrees C, below which homes are heated.
HEATING_BASE = 15.5


def heat_demand(weather: DataFrame, base: float = HEATING_BASE) -> DataFrame:
    """``(day, demand, normal)``: degrees below ``base``, and their mean over that calendar month of all years."""
    demand = F.greatest(F.lit(base) - (F.col("temperature_max") + F.col("temperature_min")) / 2, F.lit(0.0))
    days = weather.select("day", demand.alias("demand"))
    return days.withColumn("normal", F.avg("demand").over(Window.partitionBy(F.month("day"))))


def weather_corrected_energy(readings: DataFrame, weather: DataFrame, base: float = HEATING_BASE) -> DataFrame:
    """Per household and month, mean energy as it would be in normal weather, beside the year before.

    Each household's energy is fitted on heat demand by least squares. The sums of that fit are put together
    from one row per month, so readings are shuffled once, already combined.
    """
    dim = broadcast_if_small(heat_demand(weather, base), DATE_DIMENSION_MAX_ROWS)
    months = readings.select("household_id", "day", "energy_sum").join(dim, "day").groupBy(
        "household_id", F.year("day").alias("year"), F.month("day").alias("month")).agg(
        F.count("*").alias("days"), F.avg("energy_sum").alias("mean_energy"), F.avg("demand").alias("mean_demand"),
        F.max("normal").alias("normal"), F.min("demand").alias("least"), F.max("demand").alias("most"),
        F.covar_pop("energy_sum", "demand").alias("joint"), F.var_pop("demand").alias("own"))
    household = Window.partitionBy("household_id")

    def overall(mean: str):
        return F.sum(F.col("days") * F.col(mean)).over(household) / F.sum("days").over(household)

    off = months.withColumn("energy_off", F.col("mean_energy") - overall("mean_energy")).withColumn(
        "demand_off", F.col("mean_demand") - overall("mean_demand"))
    joint = F.sum(F.col("days") * (F.col("joint") + F.col("energy_off") * F.col("demand_off"))).over(household)
    own = F.sum(F.col("days") * (F.col("own") + F.col("demand_off") ** 2)).over(household)
    varies = F.min("least").over(household) < F.max("most").over(household)
    slope = F.when(varies, joint / own).otherwise(0.0)
    year_before = household.orderBy(F.col("year") * 12 + F.col("month")).rangeBetween(-12, -12)
    return (off.withColumn("slope", slope)
            .withColumn("corrected_energy", F.col("mean_energy") - F.col("slope") * (F.col("mean_demand") - F.col("normal")))
            .withColumn("year_before", F.first("corrected_energy").over(year_before))
            .select("household_id", "year", "month", "days", "mean_energy", "corrected_energy", "year_before",
                    F.when(F.col("year_before") != 0, F.col("corrected_energy") / F.col("year_before")).alias("ratio")))


# Reference SQL (DuckDB dialect) over the raw tables.

WEATHER_CORRECTED_ENERGY_SQL = f"""
WITH {READINGS_CTE}, {WEATHER_CTE},
demand AS (SELECT day, greatest({HEATING_BASE} - (temperature_max + temperature_min) / 2, 0) AS demand FROM weather),
normals AS (SELECT month(day) AS month, avg(demand) AS normal FROM demand GROUP BY month(day)),
rows AS (SELECT household_id, day, energy_sum, demand FROM readings JOIN demand USING (day)),
slopes AS (SELECT household_id, CASE WHEN min(demand) < max(demand) THEN regr_slope(energy_sum, demand) ELSE 0 END AS slope
           FROM rows GROUP BY household_id),
months AS (
  SELECT household_id, CAST(year(day) AS INT) AS year, CAST(month(day) AS INT) AS month, count(*) AS days,
         avg(energy_sum) AS mean_energy, avg(energy_sum - slope * (demand - normal)) AS corrected_energy
  FROM rows JOIN slopes USING (household_id) JOIN normals ON normals.month = month(day) GROUP BY ALL)
SELECT m.household_id, m.year, m.month, m.days, m.mean_energy, m.corrected_energy, b.corrected_energy AS year_before,
       CASE WHEN b.corrected_energy <> 0 THEN m.corrected_energy / b.corrected_energy END AS ratio
FROM months m LEFT JOIN months b ON b.household_id = m.household_id AND b.month = m.month AND b.year = m.year - 1
"""
