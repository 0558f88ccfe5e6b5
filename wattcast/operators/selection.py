"""Order selection: the household model against simpler orders, by information criteria.

Each household's training rows are fitted under several ARIMA orders that
share the differencing (d = 1, D = 1, period 12) and the regressors, so every
candidate models the same differenced series. Candidates need different
warm-ups (p + P * 12 lagged rows), so each one skips as many leading rows as
makes its residuals start where the longest warm-up ends: all candidates of
a household are scored on exactly the same rows, and their log-likelihoods
can be compared. The fits run in one grouped stage, many households side by side; the
criteria and the ranking are Spark expressions over the fitted rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattcast.kernels import sarima
from wattcast.operators.models import ModelSpec, series_segments
from wattcast.operators.partitioning import map_groups

# Candidate (p, q, P); d, D and the period come from the household model's order.
CANDIDATES = ((7, 1, 1), (7, 0, 1), (1, 1, 1), (1, 0, 1), (7, 1, 0), (0, 1, 0))

ORDER_COLUMNS = ["ar_lags", "differences", "ma_lags", "seasonal_ar_lags", "seasonal_differences",
                 "period"]
SELECTION_SCHEMA = ("household_id string, model string, "
                    + ", ".join(f"{c} int" for c in ORDER_COLUMNS)
                    + ", status string, n_resid int, log_likelihood double, n_params int, "
                    "iterations int")


def candidate_orders(spec: ModelSpec, candidates: Sequence[tuple[int, int, int]] = CANDIDATES):
    return [replace(spec.order, p=p, q=q, P=P) for p, q, P in candidates]


def order_name(o: sarima.Order) -> str:
    return f"({o.p},{o.d},{o.q})({o.P},{o.D},0,{o.s})"


def n_params(fit: sarima.Fit) -> int:
    """Estimated coefficients (intercept, regressors, AR, seasonal AR, MA) plus the variance."""
    o = fit.order
    return 2 + sum(b is not None for b in fit.beta) + o.p + o.P + o.q


def fit_candidates(segment: sarima.Segment, orders: list[sarima.Order],
                   n_regressors: int, max_iter: int) -> list[tuple[sarima.Order, sarima.Fit]]:
    """Fit every order to the same residual rows of one series."""
    return fit_all_candidates([segment], orders, n_regressors, max_iter)[0]


def fit_all_candidates(segments: Sequence[sarima.Segment], orders: list[sarima.Order],
                       n_regressors: int, max_iter: int) -> list[list[tuple[sarima.Order, sarima.Fit]]]:
    """``fit_candidates`` of many series, fitted side by side: one list of fits per series."""
    longest = max(o.warmup for o in orders)
    found = []
    for o in orders:
        skip = longest - o.warmup
        trimmed = [sarima.Segment(one.y[skip:], one.x[skip:]) for one in segments]
        found.append([(o, fit) for fit in sarima.fit_many(trimmed, o, n_regressors, max_iter=max_iter)])
    return [list(fits) for fits in zip(*found)]


def select_orders(frame: DataFrame, spec: ModelSpec = ModelSpec(),
                  candidates: Sequence[tuple[int, int, int]] = CANDIDATES) -> DataFrame:
    """Per household and candidate order: fit status, log-likelihood, AIC, BIC and rank.

    ``frame`` is a clustered model frame (household_id, day, energy_sum,
    split and the spec's regressors). Ranks order a household's usable fits
    by AIC, 1 the best; ``chosen`` marks it.
    """
    orders = candidate_orders(spec, candidates)
    cols = ["household_id", "day", "energy_sum", "split", *spec.regressors]
    train = frame.filter(F.col("split") == "train").select(*cols)

    def run(groups: list[pd.DataFrame]) -> pd.DataFrame:
        segments = [series_segments(pdf, None, spec)[0][1] for pdf in groups]
        candidates = fit_all_candidates(segments, orders, len(spec.regressors), spec.max_iter)
        rows = []
        for household, o, fit in ((pdf["household_id"].iloc[0], o, fit)
                                  for pdf, fits in zip(groups, candidates) for o, fit in fits):
            usable = fit.status in ("ok", "not_converged")
            rows.append({
                "household_id": household, "model": order_name(o),
                **dict(zip(ORDER_COLUMNS, (o.p, o.d, o.q, o.P, o.D, o.s))),
                "status": fit.status, "n_resid": fit.n_resid if usable else None,
                "log_likelihood": fit.log_likelihood if usable else None,
                "n_params": n_params(fit) if usable else None,
                "iterations": fit.iterations,
            })
        return pd.DataFrame(rows).astype({"n_resid": "Int32", "n_params": "Int32",
                                          "log_likelihood": "float64"})

    fitted = map_groups(train, ["household_id"], run, SELECTION_SCHEMA)
    llf, k, n = F.col("log_likelihood"), F.col("n_params"), F.col("n_resid")
    scored = fitted.select(
        "*", (-2 * llf + 2 * k).alias("aic"), (-2 * llf + k * F.log(n)).alias("bic"))
    usable = F.col("aic").isNotNull()
    by_aic = Window.partitionBy("household_id").orderBy(
        F.col("aic").asc_nulls_last(), F.col("n_params"), F.col("model"))
    rank = F.when(usable, F.row_number().over(by_aic))
    return (scored.withColumn("aic_rank", rank)
                  .withColumn("chosen", F.coalesce(F.col("aic_rank") == 1, F.lit(False)))
                  .select("household_id", "model", *ORDER_COLUMNS, "status", "n_resid",
                          "n_params", "log_likelihood", "aic", "bic", "aic_rank", "chosen",
                          "iterations"))
