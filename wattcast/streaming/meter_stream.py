"""Structured Streaming ingest of meter deliveries into the stored readings and totals.

New Parquet files of raw deliveries in a source folder are read with the
fixed schema; each micro-batch is merged into the readings store and then
updates the daily totals of the dates it touched. The checkpoint records
which files each batch held, so a restarted query resumes where it stopped,
and a replayed batch rewrites only its own partitions. No row is dropped for
lateness: the winner rule, not a watermark, decides what a late row does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wattcast.sources.tables import METER_DAYS
from wattcast.streaming.store import DailyTotalsStore, ReadingsStore


def start_meter_stream(spark: SparkSession, source: str, store: str, checkpoint: str,
                       files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start the ingest stream over ``source``; outputs live under ``store``.

    ``available_now`` processes every file present and stops (a scheduled
    run); otherwise the query keeps polling for new files.
    """
    readings = ReadingsStore(spark, f"{store}/meter")
    totals = DailyTotalsStore(spark, f"{store}/daily_totals")

    def merge(batch: DataFrame, batch_id: int) -> None:
        # The query's id is kept in its checkpoint: the same after a restart, new for a new stream.
        stream_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        merged = readings.merge(batch, batch_id, writer=f"stream-{stream_id}")
        totals.update(readings, merged)

    stream = (spark.readStream.schema(METER_DAYS)
              .option("maxFilesPerTrigger", files_per_batch).parquet(source))
    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime="1 minute")
    return writer.start()


def stored_readings(spark: SparkSession, store: str) -> DataFrame:
    return ReadingsStore(spark, f"{store}/meter").current()


def stored_daily_totals(spark: SparkSession, store: str) -> DataFrame:
    return DailyTotalsStore(spark, f"{store}/daily_totals").current()
