"""Compare a Spark DataFrame with reference SQL run by DuckDB over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["meter_days", "households", "weather_days", "bank_holidays", "model_pools",
          "half_hours", "weather_forecasts"]


def run_sql(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.sql(sql).to_arrow_table().to_pandas()


def _value(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _rows(pdf: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_value(v) for v in rec) for rec in pdf.astype(object).itertuples(index=False)]

    def key(r):
        return tuple((x is None, round(x, 4) if isinstance(x, float) else x) for x in r)
    return sorted(rows, key=lambda r: str(key(r)))


def assert_same(spark_df, folder: str, sql: str) -> int:
    """Same columns, same number of rows and equal values (floats to 1e-6 relative)."""
    got = spark_df.toPandas()
    want = run_sql(folder, sql)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = _rows(got), _rows(want)
    assert len(g) == len(w), (len(g), len(w))
    for a, b in zip(g, w):
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None and math.isclose(
                    x, y, rel_tol=1e-6, abs_tol=1e-9), (a, b)
            else:
                assert x == y, (a, b)
    return len(g)
