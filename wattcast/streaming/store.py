"""Stored readings and daily totals, kept current batch by batch.

The winner rule (latest ``received_at``, then largest ``delivery_id``) is a
maximum, so merging is commutative and idempotent: the stored table is the
per-key maximum over every valid delivery kept so far. Each batch appends
only the rows that beat what is stored for their keys, in partitions of its
own, named by who wrote it (``writer``) and its ``batch_id``; re-merging a
batch replaces those partitions, and merging batches in any order gives the
same table. Two writers may both count their batches from zero: neither
replaces what the other has stored. Readings are also
partitioned by calendar month, so a batch reads back only the stored months
it touches, not the whole table. Invalid rows never touch
the readings; they go to the quarantine partition of their batch.

Daily totals are recomputed for the dates a batch changed, from the current
readings of those dates, and appended under the next update number; a date's
total is the one of its latest update, whatever the order of the batches.
One process at a time updates the totals.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattcast.functions.columns import nan_to_null
from wattcast.operators.aggregates import daily_energy_totals
from wattcast.operators.ingest import READING_COLUMNS, validate_meter_rows
from wattcast.operators.joins import DATE_DIMENSION_MAX_ROWS, broadcast_if_small
from wattcast.sources.tables import ENERGY_STATS

# A micro-batch's distinct keys are broadcast to prune the store only up to this many.
BATCH_KEYS_MAX_ROWS = 2_000_000

_WINNER = ["received_at", "delivery_id"]
_PAYLOAD = ["energy_sum", *ENERGY_STATS, "energy_count"]


def _winners(rows: DataFrame) -> DataFrame:
    """Per household and day, the row with the greatest (received_at, delivery_id)."""
    best = rows.groupBy("household_id", "day").agg(
        F.max(F.struct(*_WINNER, *_PAYLOAD)).alias("w"))
    return best.select("household_id", "day", *[f"w.{c}" for c in _PAYLOAD],
                       *[f"w.{c}" for c in _WINNER]).select(*READING_COLUMNS)


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        df = spark.read.parquet(path)
        _ = df.schema
        return df
    except AnalysisException:
        return None


def _write_partitions(df: DataFrame, path: str, *by: str) -> None:
    """Replace the partitions that ``df`` has rows for.

    Rows of a partition are brought together first, and adaptive execution splits large ones, so a
    write leaves few files without sending a whole month to one task.
    """
    (df.hint("rebalance", *[F.col(c) for c in by])
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*by).parquet(path))


def _labelled(df: DataFrame, writer: str, batch_id: int) -> DataFrame:
    return df.withColumn("writer", F.lit(writer)).withColumn("batch_id", F.lit(batch_id))


def _month(day: str = "day"):
    return F.date_format(F.col(day), "yyyy-MM")


_BATCH = ["writer", "batch_id"]
_PARTITIONS = [*_BATCH, "month"]


class ReadingsStore:
    """The stored readings table under ``path`` (``readings/`` and ``quarantine/``)."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @property
    def rows_path(self) -> str:
        return f"{self.path}/readings"

    @property
    def quarantine_path(self) -> str:
        return f"{self.path}/quarantine"

    def _stored(self, months: list[str] | None = None) -> DataFrame | None:
        rows = _read(self.spark, self.rows_path)
        if rows is not None and months is not None:
            rows = rows.filter(F.col("month").isin(months))
        return rows

    def current(self, days: DataFrame | None = None) -> DataFrame:
        """One reading per household and date: the winner among all stored rows.

        With ``days`` (a ``day`` column), only those dates: the stored months
        they fall in are read and the other dates dropped before the winners
        are chosen, which gives the same winners as filtering afterwards.
        """
        if days is None:
            rows = self._stored()
        else:
            # Distinct months of the given days: bounded by the calendar, not by the data.
            months = sorted(r[0] for r in days.select(_month()).distinct().collect())
            rows = self._stored(months=months)
            if rows is not None:
                rows = rows.join(days.select("day"), "day", "left_semi")
        if rows is None:
            return self.spark.createDataFrame([], _empty_schema())
        return _winners(rows.drop(*_PARTITIONS))

    def compact_into(self, target: str) -> "ReadingsStore":
        """Write the current winners as a new store at ``target``, one row per key.

        After many batches a store holds every row that once won; reads pay
        for all of them. The compacted store holds only the winners, under a
        writer of their own, so no later batch replaces them. This store is
        left as it is, so readers switch paths when the write has finished.
        The quarantine is not carried over.
        """
        compacted = ReadingsStore(self.spark, target)
        rows = _labelled(self.current(), "compacted", 0).withColumn("month", _month())
        _write_partitions(rows, compacted.rows_path, *_PARTITIONS)
        return compacted

    def merge(self, batch: DataFrame, batch_id: int, writer: str = "batch") -> DataFrame:
        """Merge one batch of raw deliveries; returns its rows that are now stored.

        A row replaces the stored reading only if it wins over it. ``writer``
        names the sequence that ``batch_id`` counts in.
        """
        own = (F.col("writer") == writer) & (F.col("batch_id") == batch_id)
        checked = validate_meter_rows(batch).persist()
        candidates = None
        try:
            rejects = (checked.filter(F.col("reason").isNotNull())
                       .dropDuplicates(["delivery_id"])
                       .select("delivery_id", "household_id", "day",
                               nan_to_null(F.col("energy_sum")).alias("energy_sum"),
                               "received_at", "source_file", "reason"))
            _write_partitions(_labelled(rejects, writer, batch_id), self.quarantine_path, *_BATCH)
            valid = (checked.filter(F.col("reason").isNull())
                     .withColumn("day", F.col("parsed_day"))
                     .select("household_id", "day", *_PAYLOAD, *_WINNER))
            for c in ENERGY_STATS:
                valid = valid.withColumn(c, nan_to_null(F.col(c)))
            # Read up to three times below (months, key count, the write): kept for the merge.
            candidates = _winners(valid).persist(StorageLevel.MEMORY_AND_DISK)
            stored = self._stored()
            if stored is not None:
                # Distinct months of one batch: bounded by the calendar, not by the data.
                months = sorted(r[0] for r in candidates.select(_month()).distinct().collect())
                stored = stored.filter(F.col("month").isin(months) & ~own)
            if stored is None:
                kept = candidates
            else:
                keys = broadcast_if_small(candidates.select("household_id", "day"),
                                          BATCH_KEYS_MAX_ROWS)
                held = _winners(stored.drop(*_PARTITIONS).join(keys, ["household_id", "day"],
                                                               "left_semi"))
                held = held.select("household_id", "day",
                                   F.struct(*_WINNER).alias("held"))
                kept = (candidates.join(held, ["household_id", "day"], "left")
                        .filter(F.col("held").isNull() |
                                (F.struct(*_WINNER) > F.col("held")))
                        .drop("held"))
            _write_partitions(_labelled(kept, writer, batch_id).withColumn("month", _month()),
                              self.rows_path, *_PARTITIONS)
        finally:
            checked.unpersist()
            if candidates is not None:
                candidates.unpersist()
        merged = self._stored()
        if merged is None:
            return self.spark.createDataFrame([], _empty_schema())
        return merged.filter(own).drop(*_PARTITIONS)


class DailyTotalsStore:
    """Daily totals under ``path``, recomputed for the dates each batch changes."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def update(self, readings: ReadingsStore, changed_days: DataFrame) -> None:
        """Recompute the totals of the given dates (a ``day`` column) from the stored readings."""
        days = broadcast_if_small(changed_days.select("day").distinct(), DATE_DIMENSION_MAX_ROWS)
        earlier = _read(self.spark, self.path)
        last = None if earlier is None else earlier.agg(F.max("update_no")).first()[0]
        totals = daily_energy_totals(readings.current(days))
        (totals.withColumn("update_no", F.lit((last or 0) + 1).cast("long"))
               .write.mode("append").parquet(self.path))

    def current(self) -> DataFrame:
        rows = _read(self.spark, self.path)
        if rows is None:
            return self.spark.createDataFrame(
                [], "day date, households bigint, total_energy double, mean_energy double")
        return rows.groupBy("day").agg(*[F.max_by(c, "update_no").alias(c) for c in
                                         ("households", "total_energy", "mean_energy")])


def _empty_schema() -> str:
    return ("household_id string, day date, energy_sum double, energy_mean double, "
            "energy_max double, energy_min double, energy_median double, energy_std double, "
            "energy_count int, received_at timestamp_ntz, delivery_id bigint")
