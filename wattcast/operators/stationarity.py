"""Unit-root tests per household on training energy.

The quick test (no lag augmentation) is a closed-form regression, computed
with Spark's ``regr_*`` aggregates after a ``lag`` window; only the p-value
polynomial runs in a vectorised pandas UDF. The augmented test searches lag
lengths by AIC, which needs repeated least-squares fits, so it runs as a
NumPy kernel per household inside ``applyInPandas``.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattcast.kernels.unit_root import TOO_SHORT, adf_test, mackinnon_p
from wattcast.workers import ship_package
from wattcast.operators.partitioning import spread

ADF_SCHEMA = ("household_id string, statistic double, p_value double, used_lag int, "
              "n_obs int, crit_1 double, crit_5 double, crit_10 double, best_aic double, "
              "status string")


def stationarity(frame: DataFrame, differenced: bool = False) -> DataFrame:
    """Augmented Dickey-Fuller test per household on its train rows, in day order.

    With ``differenced``, the test runs on first differences by rows. Every household of the frame
    has a row; one without enough train rows, or with numbers beyond calculation, is 'too_short'.
    """
    ship_package()
    rows = frame.select("household_id", "day", "energy_sum", "split")

    def test(pdf: pd.DataFrame) -> pd.DataFrame:
        train = pdf[pdf["split"] == "train"].sort_values("day", kind="stable")
        y = train["energy_sum"].to_numpy(dtype=float)
        try:
            with np.errstate(all="ignore"):
                r = adf_test(np.diff(y) if differenced else y)
        except (np.linalg.LinAlgError, ValueError, OverflowError):
            r = TOO_SHORT
        return pd.DataFrame([{
            "household_id": pdf["household_id"].iloc[0], "statistic": r.statistic,
            "p_value": r.p_value, "used_lag": r.used_lag, "n_obs": r.n_obs, "crit_1": r.crit_1,
            "crit_5": r.crit_5, "crit_10": r.crit_10, "best_aic": r.best_aic, "status": r.status,
        }]).astype({"used_lag": "Int32", "n_obs": "Int32"})

    return spread(rows, "household_id").groupBy("household_id").applyInPandas(test, ADF_SCHEMA)


@F.pandas_udf(T.DoubleType())
def mackinnon_p_value(stat: pd.Series) -> pd.Series:
    """Vectorised MacKinnon (1994) p-value for Dickey-Fuller statistics (constant case)."""
    return stat.map(lambda s: None if s is None or (isinstance(s, float) and math.isnan(s))
                    else mackinnon_p(float(s))).astype("float64")


def stationarity_quick(frame: DataFrame) -> DataFrame:
    """Dickey-Fuller test without augmentation, from regression aggregates per household."""
    w = Window.partitionBy("household_id").orderBy("day")
    trained = frame.select("household_id", "day", F.when(F.col("split") == "train", F.col("energy_sum"))
                           .alias("energy_sum"))
    rows = trained.select("household_id", F.lag("energy_sum").over(w).alias("y_lag"), "energy_sum")
    rows = rows.withColumn("dy", F.col("energy_sum") - F.col("y_lag"))
    agg = rows.groupBy("household_id").agg(
        F.count("dy").alias("n_obs"),
        F.regr_slope("dy", "y_lag").alias("slope"),
        F.regr_sxx("dy", "y_lag").alias("sxx"),
        F.regr_syy("dy", "y_lag").alias("syy"),
        F.regr_sxy("dy", "y_lag").alias("sxy"),
    )
    ok = (F.col("n_obs") >= 3) & (F.col("sxx") > 0)
    ssr = F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx")
    se = F.sqrt(ssr / (F.col("n_obs") - 2) / F.col("sxx"))
    stat = F.when(ok & (se > 0), F.col("slope") / se)
    with_stat = agg.select("household_id", stat.alias("statistic"),
                           F.when(ok, F.col("n_obs")).cast("int").alias("n_obs"), ok.alias("_ok"))
    return with_stat.select(
        "household_id", "statistic", mackinnon_p_value("statistic").alias("p_value"), "n_obs",
        F.when(F.col("_ok"), F.lit("ok")).otherwise(F.lit("too_short"))
        .alias("status"))
