"""Per-household series operators: ordinals, gaps, differences, splits, slices.

A series is the rows of one key ordered by day. Lags and slices count rows,
not calendar days, so a missing day closes up silently; ``series_gaps``
reports where that happens. Every window is partitioned by the series key,
so each household's rows are handled by one task and the operators need only
one shuffle between them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOLDOUT = 30
DROP_LAST = 1


def _ordered(keys: Sequence[str], descending: bool = False):
    order = F.col("day").desc() if descending else F.col("day")
    return Window.partitionBy(*keys).orderBy(order)


def row_ordinal(keys: Sequence[str] = ("household_id",)) -> Column:
    """Zero-based position of a row in its series, by day."""
    return (F.row_number().over(_ordered(keys)) - 1).cast("int")


def position_from_end(keys: Sequence[str] = ("household_id",)) -> Column:
    """1 for the last row of a series, 2 for the one before, and so on."""
    return F.row_number().over(_ordered(keys, descending=True)).cast("int")


def split_of(r: Column, holdout: int = HOLDOUT, drop_last: int = DROP_LAST) -> Column:
    """'train' when r > holdout, 'test' when drop_last < r <= holdout, else 'dropped'."""
    return (F.when(r > holdout, F.lit("train"))
             .when(r > drop_last, F.lit("test"))
             .otherwise(F.lit("dropped")))


def row_ordinals(readings: DataFrame) -> DataFrame:
    return readings.select("household_id", "day", "energy_sum",
                           row_ordinal().alias("ordinal"))


def series_gaps(readings: DataFrame) -> DataFrame:
    """Readings more than one calendar day after the household's previous reading."""
    prev = F.lag("day").over(_ordered(["household_id"]))
    gaps = readings.select("household_id", "day", prev.alias("previous_day"))
    gaps = gaps.withColumn("gap_days", F.datediff("day", "previous_day").cast("int"))
    return gaps.filter(F.col("gap_days") >= 2)


def energy_differences(readings: DataFrame, interval: int = 1) -> DataFrame:
    """energy_sum minus that of the reading ``interval`` rows earlier, whatever the gap."""
    if interval < 1:
        raise ValueError("interval must be a positive integer")
    w = _ordered(["household_id"])
    lagged = readings.select(
        "household_id", "day", F.lag("day", interval).over(w).alias("lag_day"),
        (F.col("energy_sum") - F.lag("energy_sum", interval).over(w)).alias("energy_diff"),
        F.row_number().over(w).alias("_pos"),
    )
    return lagged.filter(F.col("_pos") > interval).drop("_pos")


def holdout_split(readings: DataFrame, holdout: int = HOLDOUT,
                  drop_last: int = DROP_LAST) -> DataFrame:
    return readings.select("household_id", "day", "energy_sum",
                           split_of(position_from_end(), holdout, drop_last).alias("split"))


def series_head(frame: DataFrame, n: int = 15, split: str = "test") -> DataFrame:
    """First ``n`` rows of each household's ``split`` rows, with their position."""
    pos = F.row_number().over(_ordered(["household_id"])).cast("int")
    rows = frame.filter(F.col("split") == split).select(
        "household_id", "day", "energy_sum", pos.alias("position"))
    return rows.filter(F.col("position") <= n)


def series_tail(frame: DataFrame, n: int = 8, split: str = "train") -> DataFrame:
    """Last ``n`` rows of each household's ``split`` rows, 1 for the last."""
    pos = F.row_number().over(_ordered(["household_id"], descending=True)).cast("int")
    rows = frame.filter(F.col("split") == split).select(
        "household_id", "day", "energy_sum", pos.alias("position_from_end"))
    return rows.filter(F.col("position_from_end") <= n)


def train_tail_window(frame: DataFrame, first: int = 26, last: int = 32) -> DataFrame:
    """Rows whose position from the series end is between ``first`` and ``last``."""
    rows = frame.select("household_id", "day", "energy_sum", "holiday_ind", "split",
                        position_from_end().alias("r"))
    return rows.filter(F.col("r").between(first, last))


def series_lengths(frame: DataFrame) -> DataFrame:
    """Rows per split, date range and missing calendar days of each household."""
    def count_split(name: str) -> Column:
        return F.count(F.when(F.col("split") == name, 1)).alias(f"{name}_rows")

    agg = frame.groupBy("household_id").agg(
        F.count(F.lit(1)).alias("rows"), count_split("train"), count_split("test"),
        count_split("dropped"), F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    missing = (F.datediff("last_day", "first_day") + 1 - F.col("rows")).cast("long")
    return agg.withColumn("missing_days", missing)
