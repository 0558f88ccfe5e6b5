"""Missing days of a household's series, estimated from its level against everyone's mean."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattcast.operators.ingest import CLEAN_METER_DAYS_SQL
from wattcast.operators.joins import DATE_DIMENSION_MAX_ROWS, broadcast_if_small
from wattcast.operators.outliers import middle

REACH = 28


def fill_missing_days(readings: DataFrame, totals: DataFrame, reach: int = REACH) -> DataFrame:
    """One row per household and calendar day from its first to its last reading.

    A missing day gets the household's level times the day's ``mean_energy`` in ``totals``. The level is
    the median of energy over the mean of its date, among readings at most ``reach`` days away. Where no
    reading is in reach, or nobody has one on that day, the estimate is null. Missing days grow out of the
    reading before them, so readings are dealt by household once and a window holds few of them.
    """
    means = broadcast_if_small(totals.select("day", "mean_energy"), DATE_DIMENSION_MAX_ROWS)
    series = Window.partitionBy("household_id").orderBy("day")
    until = F.coalesce(F.date_sub(F.lead("day").over(series), 1), "day")
    days = (readings.select("household_id", "energy_sum", "day", until.alias("until"))
            .select("household_id", "energy_sum", F.posexplode(F.sequence("day", "until")).alias("after", "day"))
            .withColumn("estimated", F.col("after") > 0).join(means, "day", "left"))
    level = F.when(~F.col("estimated") & (F.col("mean_energy") != 0), F.col("energy_sum") / F.col("mean_energy"))
    near = Window.partitionBy("household_id").orderBy(F.unix_date("day")).rangeBetween(-reach, reach)
    estimate = middle(F.collect_list("level").over(near)) * F.col("mean_energy")
    return days.withColumn("level", level).select(
        "household_id", "day", F.when(F.col("estimated"), estimate).otherwise(F.col("energy_sum")).alias("energy_sum"),
        "estimated")


# Reference SQL (DuckDB dialect) over the raw tables.

FILL_MISSING_DAYS_SQL = f"""
WITH readings AS ({CLEAN_METER_DAYS_SQL}),
totals AS (SELECT day, avg(energy_sum) AS mean_energy FROM readings GROUP BY day),
calendar AS (SELECT household_id, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
             FROM readings GROUP BY household_id),
missing AS (SELECT * FROM calendar ANTI JOIN readings USING (household_id, day)),
levels AS (SELECT m.household_id, m.day, median(r.energy_sum / t.mean_energy) AS level
           FROM missing m JOIN readings r ON r.household_id = m.household_id AND abs(r.day - m.day) <= {REACH}
           JOIN totals t ON t.day = r.day WHERE t.mean_energy <> 0 GROUP BY m.household_id, m.day)
SELECT household_id, day, energy_sum, false AS estimated FROM readings
UNION ALL
SELECT household_id, day, level * mean_energy, true
FROM missing LEFT JOIN levels USING (household_id, day) LEFT JOIN totals USING (day)
"""
