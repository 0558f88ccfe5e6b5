"""The entry forecast as a restartable chain of written tables.

Each stage writes a Parquet table under one output folder. A rerun with the
same folder reads the stages already committed instead of recomputing them;
models and predictions are appended for households that have none yet, so a
job stopped midway finishes with the same output as an uninterrupted run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattcast.operators import clustering, ingest, models
from wattcast.operators.frame import build_model_frame
from wattcast.sources.tables import RawTables

SPEC = models.ModelSpec()
HOUSEHOLDS_PER_WRITE = 20_000


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """All finished writes of a stage, or None if there is none.

    Every write goes to a folder of its own under ``path``. Spark puts a marker file there once the
    write is complete, so what a stopped run left half-written is passed over, and never deleted.
    """
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, "*/_SUCCESS")
    files = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    finished = [found.getPath().getParent().toString() for found in files.globStatus(pattern) or []]
    return spark.read.parquet(*finished) if finished else None


def write_part(df: DataFrame, path: str) -> None:
    df.write.parquet(f"{path}/{uuid.uuid4().hex}")


def _stage(spark: SparkSession, path: str, build) -> DataFrame:
    if read_if_present(spark, path) is None:
        write_part(build(), path)
    return read_if_present(spark, path)


def _append_missing(spark: SparkSession, path: str, keys: DataFrame, build, per_write: int = HOUSEHOLDS_PER_WRITE) -> DataFrame:
    """Add rows for the households that ``path`` lacks; return the whole table.

    Households are done in groups of about ``per_write``, and each group is kept once it is written, so a
    stop loses the group at work and no other.
    """
    existing = read_if_present(spark, path)
    if existing is not None:
        keys = keys.join(existing.select("household_id").distinct(), "household_id", "left_anti")
    groups = -(-keys.count() // per_write)
    for group in range(groups):
        write_part(build(keys.filter(F.pmod(F.xxhash64("household_id"), F.lit(groups)) == group)), path)
    if existing is None and not groups:
        write_part(build(keys), path)
    return read_if_present(spark, path)


def household_forecast_tables(spark: SparkSession, folder: str, out: str,
                              per_write: int = HOUSEHOLDS_PER_WRITE) -> DataFrame:
    """Run (or resume) the chain and return the predictions table."""
    raw = RawTables(spark, folder)
    _stage(spark, f"{out}/meter_day_rejects", lambda: ingest.meter_day_rejects(raw.meter_days))
    readings = _stage(spark, f"{out}/readings", lambda: ingest.clean_meter_days(raw.meter_days))
    weather = _stage(spark, f"{out}/weather", lambda: ingest.clean_weather_days(raw.weather_days))
    holidays = _stage(spark, f"{out}/holidays",
                      lambda: ingest.clean_bank_holidays(raw.bank_holidays))
    frame = _stage(spark, f"{out}/model_frame", lambda: clustering.with_weather_clusters(
        build_model_frame(readings, weather, holidays)))
    households = frame.select("household_id").distinct()
    fitted = _append_missing(
        spark, f"{out}/models", households,
        lambda todo: models.fit_models(frame.join(todo, "household_id", "left_semi"), spec=SPEC), per_write)
    return _append_missing(
        spark, f"{out}/predictions", households,
        lambda todo: models.forecast_holdout(
            frame.join(todo, "household_id", "left_semi"),
            fitted.join(todo, "household_id", "left_semi"), spec=SPEC).select(
                "household_id", "day", "step", "energy_sum", "predicted"), per_write)
