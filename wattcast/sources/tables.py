"""Raw input tables, read with fixed schemas.

Feeds are read with a declared schema rather than an inferred one, so a
malformed export cannot silently change a column's type, and only the
columns a job selects are read from the Parquet files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

WEATHER_MEASURES = [
    "temperature_max", "temperature_min", "temperature_high", "temperature_low",
    "apparent_temperature_max", "apparent_temperature_min",
    "apparent_temperature_high", "apparent_temperature_low",
    "humidity", "wind_speed", "wind_bearing", "dew_point", "cloud_cover",
    "pressure", "visibility", "uv_index", "moon_phase",
]

ENERGY_STATS = ["energy_mean", "energy_max", "energy_min", "energy_median", "energy_std"]

METER_DAYS = T.StructType([
    T.StructField("household_id", T.StringType()),
    T.StructField("day", T.StringType()),
    T.StructField("energy_sum", T.DoubleType()),
    *[T.StructField(c, T.DoubleType()) for c in ENERGY_STATS],
    T.StructField("energy_count", T.IntegerType()),
    T.StructField("delivery_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("source_file", T.StringType()),
])

HOUSEHOLDS = T.StructType([
    T.StructField("household_id", T.StringType()),
    T.StructField("tariff", T.StringType()),
    T.StructField("acorn_code", T.StringType()),
    T.StructField("acorn_group", T.StringType()),
    *[T.StructField(f"acorn_value{i}", T.IntegerType()) for i in range(1, 5)],
    T.StructField("block_file", T.StringType()),
])

WEATHER_DAYS = T.StructType([
    T.StructField("time", T.TimestampNTZType()),
    *[T.StructField(c, T.DoubleType()) for c in WEATHER_MEASURES],
    T.StructField("summary", T.StringType()),
    T.StructField("icon", T.StringType()),
    T.StructField("precip_type", T.StringType()),
])

WEATHER_FORECASTS = T.StructType([
    T.StructField("time", T.TimestampNTZType()),
    T.StructField("issued_at", T.TimestampNTZType()),
    *[T.StructField(c, T.DoubleType()) for c in WEATHER_MEASURES],
])

HALF_HOURS = T.StructType([
    T.StructField("household_id", T.StringType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("energy", T.DoubleType()),
])

BANK_HOLIDAYS = T.StructType([
    T.StructField("holiday_date", T.StringType()),
    T.StructField("holiday_name", T.StringType()),
])

MODEL_POOLS = T.StructType([
    T.StructField("pool_id", T.LongType()),
    T.StructField("member_order", T.IntegerType()),
    T.StructField("household_id", T.StringType()),
])

SCHEMAS = {
    "meter_days": METER_DAYS,
    "households": HOUSEHOLDS,
    "weather_days": WEATHER_DAYS,
    "weather_forecasts": WEATHER_FORECASTS,
    "half_hours": HALF_HOURS,
    "bank_holidays": BANK_HOLIDAYS,
    "model_pools": MODEL_POOLS,
}


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one raw Parquet table with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


class RawTables:
    """The raw tables of one data folder, ``<folder>/<name>.parquet``, read lazily."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, f"{self.folder}/{name}.parquet", name)

    @property
    def meter_days(self) -> DataFrame:
        return self.table("meter_days")

    @property
    def households(self) -> DataFrame:
        return self.table("households")

    @property
    def weather_days(self) -> DataFrame:
        return self.table("weather_days")

    @property
    def weather_forecasts(self) -> DataFrame:
        return self.table("weather_forecasts")

    @property
    def half_hours(self) -> DataFrame:
        return self.table("half_hours")

    @property
    def bank_holidays(self) -> DataFrame:
        return self.table("bank_holidays")

    @property
    def model_pools(self) -> DataFrame:
        return self.table("model_pools")
