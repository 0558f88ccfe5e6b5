"""The incremental readings store against the batch ingest of the same deliveries."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wattcast.operators.aggregates import daily_energy_totals
from wattcast.operators.ingest import clean_meter_days
from wattcast.sources.tables import METER_DAYS, RawTables
from wattcast.streaming.meter_stream import (
    start_meter_stream, stored_daily_totals, stored_readings,
)
from wattcast.streaming.store import DailyTotalsStore, ReadingsStore


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def raw(spark, data_root):
    return RawTables(spark, f"{data_root}/odd").meter_days


def _batches(raw, n=3):
    # Arrival batches cut by a hash of the delivery, so copies and rivals fall apart.
    return [raw.filter(F.pmod(F.xxhash64("delivery_id", "received_at"), F.lit(n)) == i)
            for i in range(n)]


def test_merges_in_any_order_equal_the_batch_ingest(spark, raw, tmp_path):
    cols = ["household_id", "day", "energy_sum", "received_at", "delivery_id"]
    expected = _rows(clean_meter_days(raw), cols)
    batches = _batches(raw)
    forward = ReadingsStore(spark, str(tmp_path / "forward"))
    for i, b in enumerate(batches):
        forward.merge(b, i)
    backward = ReadingsStore(spark, str(tmp_path / "backward"))
    for i in reversed(range(len(batches))):
        backward.merge(batches[i], i)
    backward.merge(batches[1], 1)
    assert _rows(forward.current(), cols) == expected
    assert _rows(backward.current(), cols) == expected


def test_reading_given_days_equals_filtering_all(spark, raw, tmp_path):
    store = ReadingsStore(spark, str(tmp_path / "store"))
    for i, b in enumerate(_batches(raw)):
        store.merge(b, i)
    every = store.current()
    days = (every.select("day").distinct().orderBy("day").limit(40)
            .unionByName(spark.createDataFrame([("1999-01-01",)], "d string")
                         .select(F.to_date("d").alias("day"))))
    cols = every.columns
    assert _rows(store.current(days), cols) == \
        _rows(every.join(days, "day", "left_semi"), cols)


def test_daily_totals_follow_the_merges(spark, raw, tmp_path):
    readings = ReadingsStore(spark, str(tmp_path / "readings"))
    totals = DailyTotalsStore(spark, str(tmp_path / "totals"))
    for i, b in enumerate(_batches(raw)):
        totals.update(readings, readings.merge(b, i))
    want = {r.day: r for r in daily_energy_totals(clean_meter_days(raw)).collect()}
    got = {r.day: r for r in totals.current().collect()}
    assert got.keys() == want.keys()
    for day, r in want.items():
        assert got[day].households == r.households
        assert got[day].total_energy == pytest.approx(r.total_energy, rel=1e-12)


def test_compacted_store_keeps_the_winners_and_takes_new_batches(spark, raw, tmp_path):
    cols = ["household_id", "day", "energy_sum", "received_at", "delivery_id"]
    batches = _batches(raw)
    store = ReadingsStore(spark, str(tmp_path / "store"))
    for i, b in enumerate(batches[:2]):
        store.merge(b, i)
    compacted = store.compact_into(str(tmp_path / "compacted"))
    assert _rows(compacted.current(), cols) == _rows(store.current(), cols)
    assert spark.read.parquet(compacted.rows_path).count() == store.current().count()
    compacted.merge(batches[2], 2)
    assert _rows(compacted.current(), cols) == _rows(clean_meter_days(raw), cols)


def _delivery(spark, *rows):
    """Made-up deliveries: (delivery_id, household, day, kWh, arrival)."""
    cols = "delivery_id long, household_id string, day string, energy_sum double, received_at string"
    made = spark.createDataFrame(list(rows), cols).withColumn(
        "received_at", F.col("received_at").cast("timestamp_ntz"))
    have = set(made.columns)
    return made.select(*[F.col(f.name) if f.name in have else F.lit(None).cast(f.dataType).alias(f.name)
                         for f in METER_DAYS])


def test_totals_count_every_household_when_batches_merge_in_reverse(spark, tmp_path):
    batches = [_delivery(spark, (1, "a", "2013-01-05", 5.0, "2013-01-06 00:00:00")),
               _delivery(spark, (2, "b", "2013-01-05", 1.0, "2013-01-07 00:00:00"))]
    readings = ReadingsStore(spark, str(tmp_path / "readings"))
    totals = DailyTotalsStore(spark, str(tmp_path / "totals"))
    for i in (1, 0):
        totals.update(readings, readings.merge(batches[i], i))
    assert [(r.households, r.total_energy) for r in totals.current().collect()] == [(2, 6.0)]


def test_a_new_stream_keeps_what_compaction_and_an_earlier_stream_stored(spark, tmp_path):
    first = ReadingsStore(spark, str(tmp_path / "first"))
    first.merge(_delivery(spark, (1, "a", "2013-01-05", 5.0, "2013-01-06 00:00:00")), 0)
    first.compact_into(str(tmp_path / "store/meter"))
    for i, household in enumerate("bc"):
        source = str(tmp_path / f"source{i}")
        _delivery(spark, (2 + i, household, "2013-01-05", 1.0, "2013-01-07 00:00:00")).coalesce(
            1).write.parquet(source)
        start_meter_stream(spark, source, str(tmp_path / "store"),
                           str(tmp_path / f"checkpoint{i}")).awaitTermination()
    stored = stored_readings(spark, str(tmp_path / "store"))
    assert _rows(stored, ["household_id", "energy_sum"]) == [("a", 5.0), ("b", 1.0), ("c", 1.0)]
    writers = {r.writer for r in spark.read.parquet(str(tmp_path / "store/meter/readings"))
               .select("writer").distinct().collect()}
    assert len(writers) == 3 and "stream-None" not in writers
    total = stored_daily_totals(spark, str(tmp_path / "store")).collect()
    assert [(r.households, r.total_energy) for r in total] == [(3, 7.0)]
