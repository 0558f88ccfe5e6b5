"""Edge cases of the relational operators, on small tables built here.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattcast.functions.columns import local_day_of, parse_day_text
from wattcast.operators import frame, ingest, joins, series
from wattcast.session import is_local
from wattcast.sources.csv import read_csv_by_name, write_csv
from wattcast.sources.tables import METER_DAYS, WEATHER_DAYS, WEATHER_MEASURES

D0 = dt.date(2013, 1, 1)


def _readings(spark, rows):
    return spark.createDataFrame(rows, "household_id string, day date, energy_sum double")


def test_holdout_split_counts(spark):
    rows = []
    for hh, n in [("a", 1), ("b", 20), ("c", 30), ("d", 31), ("e", 100)]:
        rows += [(hh, D0 + dt.timedelta(days=i), float(i)) for i in range(n)]
    split = series.holdout_split(_readings(spark, rows))
    counts = {(r.household_id, r.split): r["count"]
              for r in split.groupBy("household_id", "split").count().collect()}
    want = {"a": (0, 0), "b": (0, 19), "c": (0, 29), "d": (1, 29), "e": (70, 29)}
    for hh, (train, test) in want.items():
        assert counts.get((hh, "train"), 0) == train
        assert counts.get((hh, "test"), 0) == test
        assert counts[(hh, "dropped")] == 1


def test_differences_count_rows_not_days(spark):
    days = [D0, D0 + dt.timedelta(days=2), D0 + dt.timedelta(days=3), D0 + dt.timedelta(days=9)]
    df = _readings(spark, [("a", d, v) for d, v in zip(days, [3.0, 5.0, 4.0, 10.0])])
    one = [r.energy_diff for r in series.energy_differences(df, 1).orderBy("day").collect()]
    two = [r.energy_diff for r in series.energy_differences(df, 2).orderBy("day").collect()]
    assert one == [2.0, -1.0, 6.0]
    assert two == [1.0, 5.0]
    gaps = series.series_gaps(df).orderBy("day").collect()
    assert [(g.gap_days) for g in gaps] == [2, 6]
    with pytest.raises(ValueError):
        series.energy_differences(df, 0)


def test_minmax_scaling_per_household(spark):
    from wattcast.functions.columns import minmax_scaled
    df = spark.createDataFrame([("a", 2.0, 5.0), ("a", 4.0, 5.0), ("a", 6.0, 5.0)],
                               "household_id string, x double, c double")
    out = df.select("x", minmax_scaled("x", ["household_id"]).alias("xs"),
                    minmax_scaled("c", ["household_id"]).alias("cs")).orderBy("x").collect()
    assert [r.xs for r in out] == [0.0, 0.5, 1.0]
    assert [r.cs for r in out] == [0.0, 0.0, 0.0]


def _weather_row(ts, pressure=1000.0, temp=10.0):
    values = {c: 1.0 for c in WEATHER_MEASURES}
    values.update(pressure=pressure, temperature_max=temp)
    return (ts, *[values[c] for c in WEATHER_MEASURES], "s", "icon", "rain")


def test_weather_incomplete_and_conflicting_days(spark):
    rows = [
        _weather_row(dt.datetime(2013, 1, 1)),
        _weather_row(dt.datetime(2013, 1, 2), pressure=None),
        _weather_row(dt.datetime(2013, 1, 3), pressure=float("nan")),
        _weather_row(dt.datetime(2013, 1, 4)), _weather_row(dt.datetime(2013, 1, 4)),
        _weather_row(dt.datetime(2013, 1, 5)), _weather_row(dt.datetime(2013, 1, 5, 23), temp=3.0),
    ]
    raw = spark.createDataFrame(rows, WEATHER_DAYS)
    clean = sorted(r.day for r in ingest.clean_weather_days(raw).collect())
    assert clean == [dt.date(2013, 1, 1), dt.date(2013, 1, 4)]
    rejects = {(r.day, r.reason) for r in ingest.weather_day_rejects(raw).collect()}
    assert rejects == {(dt.date(2013, 1, 2), "incomplete"), (dt.date(2013, 1, 3), "incomplete"),
                       (dt.date(2013, 1, 5), "conflicting_day")}


def test_london_local_days(spark):
    df = spark.createDataFrame([(dt.datetime(2013, 3, 31, 0, 0),), (dt.datetime(2013, 3, 31, 23, 0),),
                                (dt.datetime(2013, 1, 10, 23, 0),)], "t timestamp_ntz")
    got = [r.d for r in df.select(local_day_of(F.col("t")).alias("d")).collect()]
    assert got == [dt.date(2013, 3, 31), dt.date(2013, 4, 1), dt.date(2013, 1, 10)]


def test_day_text_rules(spark):
    texts = ["2013-6-7", " 2013-06-07 ", "2012-02-29", "2013-02-29", "2013-02-30", "31/01/2013",
             "2013.06.07", "not recorded", "", "2013-006-07", "20130-1-1", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(parse_day_text(F.col("t")).alias("d")).collect()]
    want = [dt.date(2013, 6, 7), dt.date(2013, 6, 7), dt.date(2012, 2, 29)] + [None] * 9
    assert got == want


def _meter(spark, rows):
    full = []
    for hh, day, energy, delivery, received in rows:
        full.append((hh, day, energy, None, None, None, None, None, 48, delivery, received, "f.csv"))
    return spark.createDataFrame(full, METER_DAYS)


def test_latest_delivery_wins_and_rejects(spark):
    t = dt.datetime(2013, 2, 1)
    raw = _meter(spark, [
        ("h", "2013-01-01", 1.0, 1, t), ("h", "2013-01-01", 1.0, 1, t),  # reload
        ("h", "2013-1-1", 2.0, 2, t + dt.timedelta(days=1)),             # correction
        ("h", "2013-01-01", 9.0, 3, t),                                  # same time, larger id
        ("h", "2013-01-02", -1.0, 4, t), ("h", "2013-01-03", float("nan"), 5, t),
        ("h", "31/01/2013", 1.0, 6, t), ("h", None, 1.0, 7, t),
    ])
    clean = ingest.clean_meter_days(raw).collect()
    assert [(r.day, r.energy_sum, r.delivery_id) for r in clean] == [(D0, 2.0, 2)]
    rejects = {r.delivery_id: r.reason for r in ingest.meter_day_rejects(raw).collect()}
    assert rejects == {4: "negative_energy", 5: "missing_energy", 6: "bad_day", 7: "bad_day"}
    audit = ingest.redelivery_audit(raw).collect()
    assert [(a.deliveries, a.distinct_values, a.kept_energy) for a in audit] == [(3, 3, 2.0)]


def test_result_independent_of_partitioning(spark, data_root):
    from wattcast.sources.tables import RawTables
    raw = RawTables(spark, f"{data_root}/odd").meter_days
    a = ingest.clean_meter_days(raw).orderBy("household_id", "day").collect()
    b = ingest.clean_meter_days(raw.repartition(7).union(raw.limit(50))).orderBy(
        "household_id", "day").collect()
    assert a == b


def test_alignment_keeps_anchor_whole(spark):
    days = [D0 + dt.timedelta(days=i) for i in range(5)]
    readings = _readings(spark, [("anchor", days[i], 1.0) for i in (1, 2, 3)] +
                         [("other", days[i], 2.0) for i in (2, 3, 4)])
    readings = readings.select("*", series.row_ordinal().alias("row_ordinal"))
    pools = spark.createDataFrame([(1, 1, "anchor"), (1, 2, "other")],
                                  "pool_id long, member_order int, household_id string")
    got = joins.align_pool_members(readings, readings, pools).collect()
    anchor = sorted(r.day for r in got if r.household_id == "anchor")
    other = sorted((r.day, r.row_ordinal) for r in got if r.household_id == "other")
    assert anchor == days[1:4]
    assert other == [(days[2], 0), (days[3], 1)]


def test_profiles_and_segments(spark):
    readings = _readings(spark, [("a", D0, 1.0), ("b", D0, 2.0), ("c", D0, 3.0)])
    households = spark.createDataFrame(
        [("a", 1, 2, 3, 50), ("b", 4, 5, 6, 50)],
        "household_id string, acorn_value1 int, acorn_value2 int, acorn_value3 int, "
        "acorn_value4 int")
    enriched = {r.household_id: r.acorn_value4 for r in
                joins.attach_profiles(readings, households).collect()}
    assert enriched == {"a": 50, "b": 50, "c": None}
    seg = joins.segment_readings(
        readings, joins.segment_households(households, [50])).collect()
    assert sorted(r.household_id for r in seg) == ["a", "b"]


def test_csv_binds_columns_by_name(spark, scratch):
    df = spark.createDataFrame([(0, "a", "2013-01-02", 1.5), (1, "b", "2013-1-3", 2.5)],
                               "_c0 int, household_id string, day string, energy_sum double")
    path = f"{scratch}/csv"
    write_csv(df, path)
    schema = T.StructType([T.StructField("day", T.DateType()),
                           T.StructField("household_id", T.StringType()),
                           T.StructField("energy_sum", T.DoubleType())])
    got = read_csv_by_name(spark, path, schema).orderBy("household_id").collect()
    assert [(r.day, r.household_id, r.energy_sum) for r in got] == [
        (dt.date(2013, 1, 2), "a", 1.5), (dt.date(2013, 1, 3), "b", 2.5)]


def test_model_frame_split_and_holidays(spark):
    days = [D0 + dt.timedelta(days=i) for i in range(40)]
    readings = _readings(spark, [("a", d, float(i)) for i, d in enumerate(days)])
    weather = spark.createDataFrame([(d, float(i % 7), 0.5, 2.0) for i, d in enumerate(days)],
                                    "day date, temperature_max double, humidity double, "
                                    "wind_speed double")
    holidays = spark.createDataFrame([(days[3], "Made-up Day")],
                                     "holiday_date date, holiday_name string")
    out = frame.build_model_frame(readings, weather, holidays).orderBy("day").collect()
    assert [r.split for r in out].count("train") == 10
    assert [r.split for r in out].count("test") == 29
    assert out[-1].split == "dropped"
    assert [r.holiday_ind for r in out][:5] == [0, 0, 0, 1, 0]
    assert {r.humidity_scaled for r in out} == {0.0}


def test_export_layouts_read_by_name(spark, scratch):
    from wattcast.sources.csv import read_feed_csv
    from wattcast.sources.tables import BANK_HOLIDAYS
    # made-up exports in the original column layouts
    readings = f"{scratch}/MAC000001.csv"
    with open(readings, "w") as fh:
        fh.write(",LCLid,day,energy_sum\n0,MAC000001,2013-01-02,7.5\n1,MAC000001,2013-1-3,8.25\n")
    weather = f"{scratch}/weather.csv"
    cols = ["temperatureMax", "windBearing", "dewPoint", "cloudCover", "windSpeed", "pressure",
            "apparentTemperatureHigh", "visibility", "humidity", "apparentTemperatureLow",
            "apparentTemperatureMax", "uvIndex", "temperatureLow", "temperatureMin",
            "temperatureHigh", "apparentTemperatureMin", "moonPhase"]
    with open(weather, "w") as fh:
        fh.write(",".join(["time", *cols, "summary", "icon"]) + "\n")
        fh.write(",".join(["2013-01-02 00:00:00", *["1.5"] * len(cols), "Clear", "clear-day"]) + "\n")
    holidays = f"{scratch}/holidays.csv"
    with open(holidays, "w") as fh:
        fh.write("Bank holidays,Type\n2013-01-01,New Year?s Day \n")
    meter = ingest.clean_meter_days(read_feed_csv(spark, readings, METER_DAYS)).collect()
    assert [(r.household_id, r.day, r.energy_sum) for r in meter] == [
        ("MAC000001", dt.date(2013, 1, 2), 7.5), ("MAC000001", dt.date(2013, 1, 3), 8.25)]
    clean = ingest.clean_weather_days(read_feed_csv(spark, weather, WEATHER_DAYS)).collect()
    assert clean[0].day == dt.date(2013, 1, 2) and clean[0].moon_phase == 1.5
    hol = ingest.clean_bank_holidays(read_feed_csv(spark, holidays, BANK_HOLIDAYS)).collect()
    assert [(h.holiday_date, h.holiday_name) for h in hol] == [(dt.date(2013, 1, 1), "New Year?s Day")]


def test_shared_dir_falls_back_to_one_local_folder_when_unset():
    from wattcast.session import shared_dir

    class Conf:
        def get(self, key, default=None):
            return default

    class Context:
        applicationId = "local-fallback-test"
        master = "local[2]"
        folder = None

        def setCheckpointDir(self, path):
            self.folder = path

    class Session:
        conf = Conf()
        sparkContext = Context()

    session = Session()
    first = shared_dir(session)
    assert shared_dir(session) == first
    assert session.sparkContext.folder == first
    session.sparkContext.master = "spark://elsewhere:7077"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(session)


def test_grouped_model_stage_keeps_its_spread_partitions(spark):
    from wattcast.operators import models
    from wattcast.operators.partitioning import grouped_partitions

    # A few made-up households, far smaller than any byte-based partition target.
    rows = [(f"H{h}", i, float(i % 7), 0, 0, "train") for h in range(4) for i in range(40)]
    df = spark.createDataFrame(rows, "household_id string, t int, energy_sum double, "
                                     "weather_cluster int, holiday_ind int, split string")
    df = df.withColumn("day", F.date_add(F.lit("2013-01-01").cast("date"), F.col("t")))
    fitted = models.fit_models(df)
    plan = fitted._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "hashpartitioning(household_id#" in plan
    assert f", {grouped_partitions(spark)}), REPARTITION_BY_NUM" in plan
    fitted.collect()
    final = fitted._jdf.queryExecution().executedPlan().toString()
    assert "AQEShuffleRead coalesced" not in final


def test_white_space_around_a_day_is_ignored(spark):
    rows = spark.createDataFrame([("\t2013-06-07 \n",), (" 2013-6-7",), ("2013 -06-07",)], "day string")
    assert [str(r.d) for r in rows.select(parse_day_text(F.col("day")).alias("d")).collect()] == [
        "2013-06-07", "2013-06-07", "None"]


def test_csv_keeps_spaces_quotes_and_line_breaks(spark, scratch):
    rows = [(" H1 ", 1.5), ('a"b,c', 2.0), ("two\nlines", 3.0)]
    frame = spark.createDataFrame(rows, "household_id string, energy_sum double")
    write_csv(frame, f"{scratch}/export")
    assert sorted(map(tuple, read_csv_by_name(spark, f"{scratch}/export", frame.schema).collect())) == sorted(rows)


def test_only_a_local_master_falls_back_to_a_local_folder():
    assert is_local("local") and is_local("local[8]")
    assert not any(map(is_local, ["local-cluster[2,1,1024]", "yarn", "spark://host:7077"]))


def test_tabs_and_line_breaks_around_holiday_text_are_removed(spark):
    typed = spark.createDataFrame([("\t2013-12-25 ", "\tChristmas Day\n")],
                                  "holiday_date string, holiday_name string")
    row = ingest.clean_bank_holidays(typed).first()
    assert (str(row.holiday_date), row.holiday_name) == ("2013-12-25", "Christmas Day")


def test_rows_hashed_by_a_window_are_dealt_out_again(spark):
    """With equal numbers of partitions, Spark would keep the window's, which adaptive execution merges."""
    from wattcast.operators.partitioning import spread
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        rows = spark.sql("SELECT k, count(*) OVER (PARTITION BY k) AS n FROM (SELECT id % 7 AS k FROM range(100))")
        plan = spread(rows, "k")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert "REPARTITION_BY_NUM" in plan
