"""Daily model frames: readings beside weather, holidays and the holdout split.

The frame of a series is its readings inner-joined with clean weather (days
without complete weather drop out), left-joined with holidays, ordered by day
and split by position from the end. The three clustering features are
min-max scaled over the whole series, every split included. All windows share
the series key, so the frame costs one shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattcast.functions.columns import minmax_scaled
from wattcast.operators.ingest import HOLIDAYS_CTE, READINGS_CTE, WEATHER_CTE
from wattcast.operators.joins import (
    DATE_DIMENSION_MAX_ROWS, broadcast_if_small, with_holidays,
)
from wattcast.operators.series import DROP_LAST, HOLDOUT, position_from_end, split_of

FEATURES = ["temperature_max", "humidity", "wind_speed"]
SCALED = [f"{c}_scaled" for c in FEATURES]
HOUSEHOLD = ("household_id",)
POOL_MEMBER = ("pool_id", "member_order", "household_id")


def build_model_frame(series: DataFrame, weather: DataFrame, holidays: DataFrame,
                      keys: Sequence[str] = HOUSEHOLD, holdout: int = HOLDOUT,
                      drop_last: int = DROP_LAST) -> DataFrame:
    """Model frame of every series in ``series`` (columns ``keys``, day, energy_sum)."""
    keys = list(keys)
    dim = broadcast_if_small(weather.select("day", *FEATURES), DATE_DIMENSION_MAX_ROWS)
    joined = with_holidays(series.select(*keys, "day", "energy_sum").join(dim, "day"), holidays)
    return joined.select(
        *keys, "day", "energy_sum", *FEATURES,
        *[minmax_scaled(c, keys).alias(s) for c, s in zip(FEATURES, SCALED)],
        "holiday_ind",
        F.year("day").alias("year"), F.month("day").alias("month"),
        split_of(position_from_end(keys), holdout, drop_last).alias("split"),
    )


def pool_member_frames(aligned: DataFrame, weather: DataFrame, holidays: DataFrame) -> DataFrame:
    """Model frame of each pool member's aligned readings, split member by member."""
    return build_model_frame(aligned, weather, holidays, keys=POOL_MEMBER)


def stack_pool_splits(member_frames: DataFrame) -> DataFrame:
    """Train and test rows of all members of each pool, stacked; dates repeat across members."""
    return (member_frames.filter(F.col("split") != "dropped")
                         .select("pool_id", F.col("member_order").alias("source_order"),
                                 "household_id", "day", "energy_sum", "holiday_ind", "split"))


# Reference SQL (DuckDB dialect) over the raw tables.

def _scaled_sql(c: str) -> str:
    return (f"CASE WHEN {c}_hi = {c}_lo THEN 0.0 "
            f"ELSE ({c} - {c}_lo) / ({c}_hi - {c}_lo) END AS {c}_scaled")


def model_frame_sql(series: str, keys: Sequence[str]) -> str:
    """SELECT of the model frame of ``series`` (keys, day, energy_sum), given CTEs weather and holidays."""
    k = ", ".join(keys)
    part = f"PARTITION BY {k}"
    ranges = ", ".join(f"min({c}) OVER ({part}) AS {c}_lo, max({c}) OVER ({part}) AS {c}_hi"
                       for c in FEATURES)
    return f"""
SELECT {k}, day, energy_sum, {', '.join(FEATURES)},
       {', '.join(_scaled_sql(c) for c in FEATURES)},
       holiday_ind, CAST(year(day) AS INT) AS year, CAST(month(day) AS INT) AS month,
       CASE WHEN r > {HOLDOUT} THEN 'train' WHEN r > {DROP_LAST} THEN 'test' ELSE 'dropped' END AS split
FROM (
  SELECT j.*, row_number() OVER ({part} ORDER BY day DESC) AS r, {ranges}
  FROM (
    SELECT {', '.join('s.' + c for c in keys)}, s.day, s.energy_sum,
           w.temperature_max, w.humidity, w.wind_speed,
           CASE WHEN h.holiday_date IS NULL THEN 0 ELSE 1 END AS holiday_ind
    FROM {series} s JOIN weather w ON s.day = w.day
    LEFT JOIN holidays h ON s.day = h.holiday_date) j) f
"""


DAILY_MODEL_FRAME_SQL = f"""
WITH {READINGS_CTE}, {WEATHER_CTE}, {HOLIDAYS_CTE}
{model_frame_sql("readings", HOUSEHOLD)}
"""

DAILY_MODEL_FRAME_CTE = (f"{READINGS_CTE}, {WEATHER_CTE}, {HOLIDAYS_CTE}, "
                         f"frame AS ({model_frame_sql('readings', HOUSEHOLD)})")
