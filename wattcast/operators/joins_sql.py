"""Reference SQL (DuckDB dialect) for the join operators and reports, over the raw tables."""

from wattcast.operators.frame import model_frame_sql
from wattcast.operators.ingest import (
    HOLIDAYS_CTE, HOUSEHOLDS_CTE, POOLS_CTE, READINGS_CTE, WEATHER_CTE,
)
from wattcast.sources.tables import WEATHER_MEASURES

READINGS_WITH_WEATHER_SQL = f"""
WITH {READINGS_CTE}, {WEATHER_CTE}
SELECT r.household_id, r.day, r.energy_sum, {', '.join('w.' + c for c in WEATHER_MEASURES)}
FROM readings r JOIN weather w ON r.day = w.day
"""

ENERGY_VS_TEMPERATURE_SQL = f"""
WITH {READINGS_CTE}, {WEATHER_CTE}
SELECT r.household_id, r.day, r.energy_sum, w.temperature_max, w.temperature_min
FROM readings r JOIN weather w ON r.day = w.day
"""

READINGS_WITH_HOLIDAYS_SQL = f"""
WITH {READINGS_CTE}, {HOLIDAYS_CTE}
SELECT r.household_id, r.day, r.energy_sum, h.holiday_date, h.holiday_name,
       CASE WHEN h.holiday_date IS NULL THEN 0 ELSE 1 END AS holiday_ind
FROM readings r LEFT JOIN holidays h ON r.day = h.holiday_date
"""

ENRICH_READINGS_SQL = f"""
WITH {READINGS_CTE}, {HOUSEHOLDS_CTE}
SELECT r.household_id, r.day, r.energy_sum,
       p.acorn_value1, p.acorn_value2, p.acorn_value3, p.acorn_value4
FROM readings r LEFT JOIN profiles p ON r.household_id = p.household_id
"""

SEGMENT_READINGS_SQL = f"""
WITH {READINGS_CTE}, {HOUSEHOLDS_CTE}
SELECT r.household_id, r.day, r.energy_sum, p.acorn_value4
FROM readings r JOIN profiles p ON r.household_id = p.household_id
WHERE p.acorn_value4 IN (50, 76, 114)
"""

ORPHAN_HOUSEHOLDS_SQL = f"""
WITH {READINGS_CTE},
counts AS (SELECT household_id, count(*) AS readings FROM readings GROUP BY household_id)
SELECT c.household_id, 'no_profile' AS side, c.readings
FROM counts c WHERE NOT EXISTS (SELECT 1 FROM households h WHERE h.household_id = c.household_id)
UNION ALL
SELECT h.household_id, 'no_readings' AS side, CAST(0 AS BIGINT) AS readings
FROM households h WHERE NOT EXISTS (SELECT 1 FROM counts c WHERE c.household_id = h.household_id)
"""

_ALIGNED_SQL = f"""
members AS (
  SELECT p.pool_id, p.member_order, p.household_id, r.day, r.energy_sum,
         CAST(row_number() OVER (PARTITION BY r.household_id, p.pool_id, p.member_order ORDER BY r.day) - 1 AS INT)
           AS row_ordinal
  FROM pools p JOIN readings r ON p.household_id = r.household_id),
aligned AS (
  SELECT * FROM members m
  WHERE m.member_order = 1
     OR EXISTS (SELECT 1 FROM members a
                WHERE a.pool_id = m.pool_id AND a.member_order = 1 AND a.day = m.day))
"""

ALIGN_POOL_MEMBERS_SQL = f"""
WITH {READINGS_CTE}, {POOLS_CTE}, {_ALIGNED_SQL}
SELECT pool_id, member_order, household_id, day, energy_sum, row_ordinal FROM aligned
"""

STACK_POOL_SPLITS_SQL = f"""
WITH {READINGS_CTE}, {POOLS_CTE}, {WEATHER_CTE}, {HOLIDAYS_CTE}, {_ALIGNED_SQL},
member_frames AS ({model_frame_sql('aligned', ['pool_id', 'member_order', 'household_id'])})
SELECT pool_id, member_order AS source_order, household_id, day, energy_sum, holiday_ind, split
FROM member_frames WHERE split <> 'dropped'
"""

HOLIDAY_WEEK_ACTUALS_SQL = f"""
WITH {READINGS_CTE}, {HOLIDAYS_CTE},
offsets AS (SELECT holiday_date, unnest(range(-3, 4)) AS o FROM holidays),
week AS (SELECT holiday_date, CAST(holiday_date + CAST(o AS INTEGER) AS DATE) AS day, CAST(o AS INT) AS offset FROM offsets)
SELECT w.holiday_date, r.household_id, r.day, w.offset, r.energy_sum,
       coalesce(h.holiday_name, strftime(r.day, '%a')) AS label
FROM readings r JOIN week w ON r.day = w.day
LEFT JOIN holidays h ON r.day = h.holiday_date
"""
