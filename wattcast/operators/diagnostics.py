"""Model summaries and residual diagnostics, as Spark expressions over model and residual rows.

The coefficient table explodes each model's arrays with ``arrays_zip``; the
residual tests use ``lag`` windows and grouped sums. p-values use closed
forms: the chi-squared survival function with an even number of degrees of
freedom is a finite Poisson sum, and the normal tail comes from ``erfc``
evaluated by a vectorised pandas UDF.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

LJUNG_BOX_LAGS = 10


@F.pandas_udf(T.DoubleType())
def normal_two_sided_p(z: pd.Series) -> pd.Series:
    """2 * (1 - Phi(|z|)) for each z."""
    return z.map(lambda v: None if v is None or (isinstance(v, float) and math.isnan(v))
                 else math.erfc(abs(float(v)) / math.sqrt(2.0))).astype("float64")


def chi2_survival_even(x: Column, df: int) -> Column:
    """P(X > x) for chi-squared X with an even ``df``: exp(-x/2) sum_{i<df/2} (x/2)^i / i!."""
    half = x / 2
    terms = [F.pow(half, i) / math.factorial(i) for i in range(df // 2)]
    return F.exp(-half) * sum(terms)


def model_summary(models: DataFrame, keys: list[str]) -> DataFrame:
    """One row per model coefficient: estimate, standard error, z, p, 95% interval, criteria.

    Information criteria use the conditional log-likelihood, with k the number
    of estimated coefficients plus the error variance.
    """
    estimated = models.filter(F.col("status").isin("ok", "not_converged"))
    beta_known = F.filter("beta", lambda b: b.isNotNull())
    coefs = F.concat(F.array("intercept"), beta_known, "ar", "seasonal_ar", "ma")
    k = F.size("param_names") + 1
    n = F.col("n_resid")
    llf = F.col("log_likelihood")
    rows = estimated.select(
        *keys, "status", "n_obs", "sigma2", llf.alias("log_likelihood"),
        (-2 * llf + 2 * k).alias("aic"), (-2 * llf + k * F.log(n)).alias("bic"),
        (-2 * llf + 2 * k * F.log(F.log(n))).alias("hqic"),
        F.inline(F.arrays_zip(F.col("param_names").alias("param"), coefs.alias("coef"),
                              F.col("std_err").alias("std_err"))))
    z = F.try_divide(F.col("coef"), F.col("std_err"))
    return rows.select(
        *keys, "param", "coef", "std_err", z.alias("z"), normal_two_sided_p(z).alias("p_value"),
        (F.col("coef") - 1.959963984540054 * F.col("std_err")).alias("ci_lower"),
        (F.col("coef") + 1.959963984540054 * F.col("std_err")).alias("ci_upper"),
        "log_likelihood", "aic", "bic", "hqic", "sigma2", "n_obs", "status")


def residual_diagnostics(fitted: DataFrame, keys: list[str],
                         lags: int = LJUNG_BOX_LAGS) -> DataFrame:
    """Ljung-Box, Jarque-Bera and a variance-ratio test on one-step residuals per model.

    Residuals are energy_sum - fitted over rows with a fitted value, in day order.
    """
    w = Window.partitionBy(*keys).orderBy("day")
    res = fitted.filter(F.col("fitted").isNotNull()).select(
        *keys, "day", (F.col("energy_sum") - F.col("fitted")).alias("e"))
    stats = Window.partitionBy(*keys)
    res = res.withColumn("c", F.col("e") - F.avg("e").over(stats)).withColumn(
        "pos", F.row_number().over(w)).withColumn("n", F.count(F.lit(1)).over(stats))
    lagged = res.select(*keys, "c", "pos", "n",
                        *[(F.col("c") * F.lag("c", j).over(w)).alias(f"p{j}")
                          for j in range(1, lags + 1)])
    third = F.floor(F.col("n") / 3)
    agg = lagged.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_resid"), F.sum(F.col("c") ** 2).alias("ss"),
        F.skewness("c").alias("skew"), F.kurtosis("c").alias("excess_kurtosis"),
        F.sum(F.when(F.col("pos") > F.col("n") - third, F.col("c") ** 2)).alias("ss_last"),
        F.sum(F.when(F.col("pos") <= third, F.col("c") ** 2)).alias("ss_first"),
        *[F.sum(f"p{j}").alias(f"s{j}") for j in range(1, lags + 1)])
    n = F.col("n_resid")
    q = n * (n + 2) * sum(F.try_divide(F.col(f"s{j}"), F.col("ss")) ** 2 / (n - j)
                          for j in range(1, lags + 1))
    jb = n / 6 * (F.col("skew") ** 2 + F.col("excess_kurtosis") ** 2 / 4)
    return agg.select(
        *keys, "n_resid",
        q.alias("ljung_box"), chi2_survival_even(q, lags).alias("ljung_box_p"),
        jb.alias("jarque_bera"), F.exp(-jb / 2).alias("jarque_bera_p"),
        F.col("skew").alias("skewness"), (F.col("excess_kurtosis") + 3).alias("kurtosis"),
        F.try_divide(F.col("ss_last"), F.col("ss_first")).alias("variance_ratio"))
