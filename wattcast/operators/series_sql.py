"""Reference SQL (DuckDB dialect) for the series operators, over the raw tables."""

from wattcast.operators.frame import DAILY_MODEL_FRAME_CTE
from wattcast.operators.ingest import READINGS_CTE

ROW_ORDINALS_SQL = f"""
WITH {READINGS_CTE}
SELECT household_id, day, energy_sum,
       CAST(row_number() OVER (PARTITION BY household_id ORDER BY day) - 1 AS INT) AS ordinal
FROM readings
"""

SERIES_GAPS_SQL = f"""
WITH {READINGS_CTE}
SELECT household_id, day, previous_day, CAST(day - previous_day AS INT) AS gap_days FROM (
  SELECT household_id, day, lag(day) OVER (PARTITION BY household_id ORDER BY day) AS previous_day
  FROM readings) g
WHERE day - previous_day >= 2
"""

ENERGY_DIFFERENCES_SQL = f"""
WITH {READINGS_CTE}
SELECT household_id, day, lag_day, energy_diff FROM (
  SELECT household_id, day,
         lag(day) OVER (PARTITION BY household_id ORDER BY day) AS lag_day,
         energy_sum - lag(energy_sum) OVER (PARTITION BY household_id ORDER BY day) AS energy_diff,
         row_number() OVER (PARTITION BY household_id ORDER BY day) AS pos
  FROM readings) d
WHERE pos > 1
"""

HOLDOUT_SPLIT_SQL = f"""
WITH {READINGS_CTE}
SELECT household_id, day, energy_sum,
       CASE WHEN r > 30 THEN 'train' WHEN r > 1 THEN 'test' ELSE 'dropped' END AS split
FROM (SELECT *, row_number() OVER (PARTITION BY household_id ORDER BY day DESC) AS r FROM readings) s
"""

SERIES_HEAD_SQL = f"""
WITH {DAILY_MODEL_FRAME_CTE}
SELECT * FROM (
  SELECT household_id, day, energy_sum,
         CAST(row_number() OVER (PARTITION BY household_id ORDER BY day) AS INT) AS position
  FROM frame WHERE split = 'test') h
WHERE position <= 15
"""

SERIES_TAIL_SQL = f"""
WITH {DAILY_MODEL_FRAME_CTE}
SELECT * FROM (
  SELECT household_id, day, energy_sum,
         CAST(row_number() OVER (PARTITION BY household_id ORDER BY day DESC) AS INT) AS position_from_end
  FROM frame WHERE split = 'train') t
WHERE position_from_end <= 8
"""

TRAIN_TAIL_WINDOW_SQL = f"""
WITH {DAILY_MODEL_FRAME_CTE}
SELECT * FROM (
  SELECT household_id, day, energy_sum, holiday_ind, split,
         CAST(row_number() OVER (PARTITION BY household_id ORDER BY day DESC) AS INT) AS r
  FROM frame) t
WHERE r BETWEEN 26 AND 32
"""

SERIES_LENGTHS_SQL = f"""
WITH {DAILY_MODEL_FRAME_CTE}
SELECT household_id, count(*) AS rows,
       count(*) FILTER (WHERE split = 'train') AS train_rows,
       count(*) FILTER (WHERE split = 'test') AS test_rows,
       count(*) FILTER (WHERE split = 'dropped') AS dropped_rows,
       min(day) AS first_day, max(day) AS last_day,
       CAST(max(day) - min(day) + 1 - count(*) AS BIGINT) AS missing_days
FROM frame GROUP BY household_id
"""
