"""Ingest: raw feeds to clean dimension and fact tables, with quarantines.

Meter deliveries are validated row by row; among valid rows for one household
and date the latest delivery wins (``received_at``, then ``delivery_id``).
The winner is chosen with ``max_by`` on one packed number, which Spark combines
in a hash table on the map side: nothing is sorted, and a household that resends
the same day thousands of times is reduced before the shuffle instead of
landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattcast.functions.columns import (
    blank_to_null, day_of, is_number, nan_to_null, parse_day_text, without_outer_space,
)
from wattcast.sources.tables import ENERGY_STATS, WEATHER_MEASURES

READING_COLUMNS = ["household_id", "day", "energy_sum", *ENERGY_STATS,
                   "energy_count", "received_at", "delivery_id"]


def validate_meter_rows(raw: DataFrame) -> DataFrame:
    """Add ``parsed_day`` and ``reason`` (NULL for a valid row) to raw deliveries.

    The reason is the first failing test: 'bad_day', 'missing_energy' (NULL or
    NaN), then 'negative_energy'.
    """
    parsed = parse_day_text(F.col("day"))
    energy = F.col("energy_sum")
    reason = (F.when(parsed.isNull(), F.lit("bad_day"))
               .when(~is_number(energy), F.lit("missing_energy"))
               .when(energy < 0, F.lit("negative_energy")))
    return raw.withColumn("parsed_day", parsed).withColumn("reason", reason)


def clean_meter_days(raw: DataFrame, stats: bool = True) -> DataFrame:
    """One clean reading per household and date: the latest valid delivery.

    NaN statistics become NULL. The result does not depend on row order,
    partitioning or repeated loads of a delivery. With ``stats=False`` only
    household_id, day, energy_sum, received_at and delivery_id are carried,
    so jobs that need just the energy read five columns of the deliveries.
    """
    valid = validate_meter_rows(raw).filter(F.col("reason").isNull()).withColumn("latest", delivery_order())
    columns = ["energy_sum", *(ENERGY_STATS if stats else []), *(["energy_count"] if stats else []),
               "received_at", "delivery_id"]
    return valid.groupBy("household_id", F.col("parsed_day").alias("day")).agg(*[
        F.max_by(nan_to_null(F.col(c)) if c in ENERGY_STATS else F.col(c), "latest").alias(c) for c in columns])


def delivery_order() -> F.Column:
    """One number that orders deliveries by ``received_at``, then ``delivery_id``; null comes first."""
    received = F.coalesce(F.unix_micros(F.col("received_at").cast("timestamp")), F.lit(-10 ** 17)).cast("decimal(18,0)")
    above_any_id = F.lit(str(2 * 10 ** 19)).cast("decimal(20,0)")
    return (received * above_any_id + F.coalesce("delivery_id", F.lit(-2 ** 63))).cast("decimal(38,0)")


def meter_day_rejects(raw: DataFrame) -> DataFrame:
    """Quarantine: each rejected delivery once, with the first failing reason."""
    rejected = validate_meter_rows(raw).filter(F.col("reason").isNotNull())
    return (rejected.dropDuplicates(["delivery_id"])
                    .select("delivery_id", "household_id", "day",
                            nan_to_null(F.col("energy_sum")).alias("energy_sum"),
                            "received_at", "source_file", "reason"))


def redelivery_audit(raw: DataFrame) -> DataFrame:
    """Household-days whose valid deliveries disagree on energy_sum."""
    valid = validate_meter_rows(raw).filter(F.col("reason").isNull())
    grouped = valid.groupBy("household_id", F.col("parsed_day").alias("day")).agg(
        F.countDistinct("delivery_id").alias("deliveries"),
        F.countDistinct("energy_sum").alias("distinct_values"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        F.min("energy_sum").alias("min_energy"),
        F.max("energy_sum").alias("max_energy"),
        F.max_by("energy_sum", F.struct("received_at", "delivery_id")).alias("kept_energy"),
    )
    return grouped.filter(F.col("distinct_values") >= 2)


def day_text_parsing(raw: DataFrame) -> DataFrame:
    """Every distinct raw day text (NULL included), how it parses, and how often it occurs."""
    return (raw.groupBy(F.col("day").alias("day_text"))
               .agg(F.count(F.lit(1)).alias("rows"))
               .select("day_text", parse_day_text(F.col("day_text")).alias("parsed"), "rows"))


def complete_measures() -> F.Column:
    """Whether all weather measures of a row are numbers."""
    cond = F.lit(True)
    for c in WEATHER_MEASURES:
        cond = cond & is_number(F.col(c))
    return cond


def clean_weather_days(raw: DataFrame, day=day_of) -> DataFrame:
    """One complete row per date with all 17 measures.

    Rows with any measure NULL or NaN are dropped first; copies count once;
    a date that still has two different rows is dropped wholly. ``day`` maps
    the ``time`` column to a date (as stored by default).
    """
    complete = raw.filter(complete_measures()).withColumn("day", day(F.col("time")))
    # Rows with equal time are copies, so a date holds one distinct row exactly
    # when its earliest and latest times agree; one aggregate, no distinct expansion.
    per_day = complete.groupBy("day").agg(
        F.min("time").alias("first"), F.max("time").alias("last"),
        F.max(F.struct(*WEATHER_MEASURES)).alias("w"),
    )
    return (per_day.filter(F.col("first") == F.col("last"))
                   .select("day", *[f"w.{c}" for c in WEATHER_MEASURES]))


def weather_day_rejects(raw: DataFrame, day=day_of) -> DataFrame:
    """Weather rows left out of clean weather: 'incomplete' or 'conflicting_day'."""
    rows = raw.dropDuplicates(["time"]).select(
        "time", day(F.col("time")).alias("day"), complete_measures().alias("complete"))
    complete_on_day = F.sum(F.col("complete").cast("int")).over(Window.partitionBy("day"))
    reason = (F.when(~F.col("complete"), F.lit("incomplete"))
               .when(complete_on_day > 1, F.lit("conflicting_day")))
    return (rows.withColumn("reason", reason)
                .filter(F.col("reason").isNotNull())
                .select("time", "day", "reason"))


def clean_bank_holidays(raw: DataFrame) -> DataFrame:
    """Typed holiday calendar, taken as written: swapped dates are not repaired.

    Dates that do not parse are dropped; names are trimmed; if a date occurs
    twice the name first in binary order is kept.
    """
    typed = raw.select(parse_day_text(F.col("holiday_date")).alias("holiday_date"),
                       without_outer_space(F.col("holiday_name")).alias("holiday_name"))
    return (typed.filter(F.col("holiday_date").isNotNull())
                 .groupBy("holiday_date").agg(F.min("holiday_name").alias("holiday_name")))


def clean_households(raw: DataFrame) -> DataFrame:
    """Household dimension: normalised demographic code, trimmed labels, scores as given.

    household_id is unique in the source, so this is a narrow projection with
    no shuffle.
    """
    code = F.upper(without_outer_space(F.col("acorn_code")))
    return raw.select(
        "household_id",
        blank_to_null(F.col("tariff")).alias("tariff"),
        F.when((code != "") & (code != "ACORN-"), code).alias("acorn_code"),
        blank_to_null(F.col("acorn_group")).alias("acorn_group"),
        "acorn_value1", "acorn_value2", "acorn_value3", "acorn_value4",
        "block_file",
    )


def clean_model_pools(raw: DataFrame) -> DataFrame:
    """Pool members, one row per pool and member order, with the anchor marked."""
    members = raw.dropDuplicates(["pool_id", "member_order"])
    sizes = members.groupBy("pool_id").agg(F.countDistinct("household_id").alias("members"))
    return (members.join(sizes, "pool_id")
                   .select("pool_id", "member_order", "household_id",
                           (F.col("member_order") == 1).alias("is_anchor"), "members"))


# Reference SQL (DuckDB dialect) stating what each ingest job returns, over the raw tables.

def _is_nan_sql(col: str) -> str:
    # DuckDB's isnan misses some NaN bit patterns; NaN is the only value neither finite nor infinite.
    return f"(NOT isfinite({col}) AND NOT isinf({col}))"


def _nan_null_sql(col: str) -> str:
    return f"CASE WHEN {_is_nan_sql(col)} THEN NULL ELSE {col} END AS {col}"


PARSE_DAY_SQL = ("CASE WHEN regexp_matches(trim({c}), '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}$') "
                 "THEN CAST(try_strptime(trim({c}), '%Y-%m-%d') AS DATE) END")

VALID_METER_ROWS_SQL = f"""
SELECT *, {PARSE_DAY_SQL.format(c='day')} AS parsed_day,
       CASE WHEN {PARSE_DAY_SQL.format(c='day')} IS NULL THEN 'bad_day'
            WHEN energy_sum IS NULL OR {_is_nan_sql('energy_sum')} THEN 'missing_energy'
            WHEN energy_sum < 0 THEN 'negative_energy' END AS reason
FROM meter_days
"""

CLEAN_METER_DAYS_SQL = f"""
SELECT household_id, parsed_day AS day, energy_sum,
       {', '.join(_nan_null_sql(c) for c in ENERGY_STATS)},
       energy_count, received_at, delivery_id
FROM ({VALID_METER_ROWS_SQL}) v
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY household_id, parsed_day
                           ORDER BY received_at DESC, delivery_id DESC) = 1
"""

METER_DAY_REJECTS_SQL = f"""
SELECT DISTINCT delivery_id, household_id, day,
       {_nan_null_sql('energy_sum')},
       received_at, source_file, reason
FROM ({VALID_METER_ROWS_SQL}) v
WHERE reason IS NOT NULL
"""

REDELIVERY_AUDIT_SQL = f"""
SELECT household_id, parsed_day AS day,
       count(DISTINCT delivery_id) AS deliveries,
       count(DISTINCT energy_sum) AS distinct_values,
       min(received_at) AS first_received, max(received_at) AS last_received,
       min(energy_sum) AS min_energy, max(energy_sum) AS max_energy,
       arg_max(energy_sum, (received_at, delivery_id)) AS kept_energy
FROM ({VALID_METER_ROWS_SQL}) v
WHERE reason IS NULL
GROUP BY household_id, parsed_day
HAVING count(DISTINCT energy_sum) >= 2
"""

DAY_TEXT_PARSING_SQL = f"""
SELECT day AS day_text, {PARSE_DAY_SQL.format(c='day')} AS parsed, count(*) AS rows
FROM meter_days GROUP BY day
"""

_COMPLETE_SQL = " AND ".join(f"{c} IS NOT NULL AND NOT {_is_nan_sql(c)}" for c in WEATHER_MEASURES)
_MEASURES_SQL = ", ".join(WEATHER_MEASURES)

WEATHER_DAY_EXPR_SQL = "CAST(time AS DATE)"
LOCAL_WEATHER_DAY_EXPR_SQL = "CAST((time AT TIME ZONE 'UTC') AT TIME ZONE 'Europe/London' AS DATE)"


def clean_weather_days_sql(day_expr: str = WEATHER_DAY_EXPR_SQL) -> str:
    return f"""
SELECT day, {_MEASURES_SQL}
FROM (SELECT DISTINCT {day_expr} AS day, time, {_MEASURES_SQL}
      FROM weather_days WHERE {_COMPLETE_SQL}) c
QUALIFY count(*) OVER (PARTITION BY day) = 1
"""


CLEAN_WEATHER_DAYS_SQL = clean_weather_days_sql()
WEATHER_LOCAL_DAYS_SQL = clean_weather_days_sql(LOCAL_WEATHER_DAY_EXPR_SQL)

WEATHER_DAY_REJECTS_SQL = f"""
WITH rows AS (
  SELECT DISTINCT time, {WEATHER_DAY_EXPR_SQL} AS day, ({_COMPLETE_SQL}) AS complete
  FROM weather_days)
SELECT time, day, reason FROM (
  SELECT time, day,
         CASE WHEN NOT complete THEN 'incomplete'
              WHEN sum(CAST(complete AS INT)) OVER (PARTITION BY day) > 1 THEN 'conflicting_day'
         END AS reason
  FROM rows) r
WHERE reason IS NOT NULL
"""

CLEAN_BANK_HOLIDAYS_SQL = f"""
SELECT holiday_date, min(holiday_name) AS holiday_name FROM (
  SELECT {PARSE_DAY_SQL.format(c='holiday_date')} AS holiday_date, trim(holiday_name) AS holiday_name
  FROM bank_holidays) h
WHERE holiday_date IS NOT NULL
GROUP BY holiday_date
"""

CLEAN_HOUSEHOLDS_SQL = """
SELECT household_id,
       CASE WHEN trim(tariff) <> '' THEN trim(tariff) END AS tariff,
       CASE WHEN upper(trim(acorn_code)) NOT IN ('', 'ACORN-') THEN upper(trim(acorn_code)) END AS acorn_code,
       CASE WHEN trim(acorn_group) <> '' THEN trim(acorn_group) END AS acorn_group,
       acorn_value1, acorn_value2, acorn_value3, acorn_value4, block_file
FROM households
"""

CLEAN_MODEL_POOLS_SQL = """
SELECT pool_id, member_order, household_id, member_order = 1 AS is_anchor,
       count(DISTINCT household_id) OVER (PARTITION BY pool_id) AS members
FROM (SELECT DISTINCT pool_id, member_order, household_id FROM model_pools) p
"""

# Common table expressions for reference SQL of the jobs built on clean tables.
READINGS_CTE = f"readings AS ({CLEAN_METER_DAYS_SQL})"
WEATHER_CTE = f"weather AS ({CLEAN_WEATHER_DAYS_SQL})"
HOLIDAYS_CTE = f"holidays AS ({CLEAN_BANK_HOLIDAYS_SQL})"
HOUSEHOLDS_CTE = f"profiles AS ({CLEAN_HOUSEHOLDS_SQL})"
POOLS_CTE = f"pools AS ({CLEAN_MODEL_POOLS_SQL})"
