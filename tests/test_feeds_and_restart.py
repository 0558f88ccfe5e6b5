"""CSV feeds whose files differ in layout, exact text in exports, and forecasts resumed after a stop."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wattcast.operators import models
from wattcast.plans import resumable
from wattcast.sources.csv import read_csv_by_name, read_feed_csv, write_csv
from wattcast.sources.tables import METER_DAYS

# Made-up ids that a careless export would change.
ODD_TEXTS = ["", None, " a ", 'q"x', '"', "a,b", "l\nm", "r\rs", "c\r\nd", "\\", 'x\\"', "\\N", "\t", "null"]


def test_every_text_survives_an_export(spark, scratch):
    table = spark.createDataFrame([(i, text) for i, text in enumerate(ODD_TEXTS)], "i int, text string")
    write_csv(table, f"{scratch}/texts")
    back = read_csv_by_name(spark, f"{scratch}/texts", table.schema)
    assert [row.text for row in back.orderBy("i").collect()] == ODD_TEXTS


def test_files_are_bound_by_their_own_header(spark, scratch):
    files = {"a": 'LCLid,day,energy_sum\nM1,2013-01-01,1.25\n',
             "b": ',energy_sum,LCLid,day\n0,2.5,"M\n2",2013-01-02\n1,x,M3,2013-01-03\n', "c": "day,LCLid\n2013-01-04,M4\n"}
    for name, text in files.items():
        with open(f"{scratch}/{name}.csv", "w") as file:
            file.write(text)
    rows = read_feed_csv(spark, f"{scratch}/*.csv", METER_DAYS).select("household_id", "day", "energy_sum").collect()
    assert {tuple(row) for row in rows} == {
        ("M1", "2013-01-01", 1.25), ("M\n2", "2013-01-02", 2.5), ("M3", "2013-01-03", None), ("M4", "2013-01-04", None)}


def test_a_stop_keeps_finished_households(spark, data_root, scratch, monkeypatch):
    folder, fit, fitted = f"{data_root}/sf0.01", models.fit_models, []

    def counted(rows, **options):
        if len(fitted) == 2:
            raise KeyboardInterrupt
        fitted.append(rows.select("household_id").distinct().count())
        return fit(rows, **options)

    monkeypatch.setattr(models, "fit_models", counted)
    with pytest.raises(KeyboardInterrupt):
        resumable.household_forecast_tables(spark, folder, f"{scratch}/out", per_write=8)
    kept = resumable.read_if_present(spark, f"{scratch}/out/models").count()
    assert kept == sum(fitted) > 0
    monkeypatch.setattr(models, "fit_models", fit)
    resumed = resumable.household_forecast_tables(spark, folder, f"{scratch}/out", per_write=8)
    whole = resumable.household_forecast_tables(spark, folder, f"{scratch}/whole")
    both = resumed.exceptAll(whole).count(), whole.exceptAll(resumed).count()
    assert both == (0, 0)
    models_ = resumable.read_if_present(spark, f"{scratch}/out/models")
    assert models_.groupBy("household_id").count().where(F.col("count") > 1).isEmpty() and models_.count() > kept
