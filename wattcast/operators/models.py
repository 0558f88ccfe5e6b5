"""Seasonal regression-with-ARIMA-errors models: fit, fitted values and forecasts.

Every household (or pool) is one group of a grouped Spark stage; the group's
rows are sorted by day and handed to the NumPy estimator, which fits many
households side by side. Models are rows of
a DataFrame with array columns, so fitted values and forecasts shuffle each
model to its group rather than pass it through the driver.
One bad household never fails the job: its status says why it has no model.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattcast.kernels import sarima
from wattcast.operators import clustering
from wattcast.operators.frame import FEATURES, HOUSEHOLD, SCALED
from wattcast.operators.partitioning import RUN_ROWS, map_groups, spread
from wattcast.operators.series import DROP_LAST, HOLDOUT, position_from_end
from wattcast.workers import ship_package

SERIES_REGRESSORS = ("weather_cluster", "holiday_ind")
PROFILE_REGRESSORS = tuple(f"acorn_value{i}" for i in range(1, 5))
HORIZON = 29


@dataclass(frozen=True)
class ModelSpec:
    """What a model regresses on and how it is ordered.

    ``regressors`` vary within a series; ``static_regressors`` are constant
    within a series (such as demographic scores), vanish under differencing
    and always get NULL coefficients. The minimum number of training rows is
    the warm-up plus twice the number of estimable coefficients.
    """
    regressors: tuple[str, ...] = SERIES_REGRESSORS
    static_regressors: tuple[str, ...] = ()
    order: sarima.Order = field(default_factory=sarima.Order)
    max_iter: int = 200

    @property
    def all_regressors(self) -> list[str]:
        return [*self.regressors, *self.static_regressors]

    @property
    def min_rows(self) -> int:
        o = self.order
        return o.warmup + 2 * (1 + len(self.regressors) + o.p + o.P + o.q)


MODEL_FIELDS = [
    T.StructField("regressors", T.ArrayType(T.StringType())),
    T.StructField("beta", T.ArrayType(T.DoubleType())),
    T.StructField("ar", T.ArrayType(T.DoubleType())),
    T.StructField("seasonal_ar", T.ArrayType(T.DoubleType())),
    T.StructField("ma", T.ArrayType(T.DoubleType())),
    T.StructField("intercept", T.DoubleType()),
    T.StructField("sigma2", T.DoubleType()),
    T.StructField("log_likelihood", T.DoubleType()),
    T.StructField("n_obs", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("param_names", T.ArrayType(T.StringType())),
    T.StructField("std_err", T.ArrayType(T.DoubleType())),
    T.StructField("n_resid", T.IntegerType()),
    T.StructField("iterations", T.IntegerType()),
]
MODEL_COLUMNS = ["regressors", "beta", "ar", "seasonal_ar", "ma", "intercept", "sigma2",
                 "log_likelihood", "n_obs", "status"]


def series_segments(pdf: pd.DataFrame, member_key: str | None, spec: ModelSpec):
    """Split a group's rows into per-member series, each sorted by day."""
    groups = [pdf] if member_key is None else [g for _, g in pdf.groupby(member_key, sort=True)]
    out = []
    for g in groups:
        g = g.sort_values("day", kind="stable")
        x = g[list(spec.regressors)].to_numpy(dtype=float) if spec.regressors else \
            np.zeros((len(g), 0))
        out.append((g, sarima.Segment(g["energy_sum"].to_numpy(dtype=float), x)))
    return out


def rows_of_split(rows: pd.DataFrame, sizes: Sequence[int], split: str) -> list[np.ndarray]:
    """Positions of each series' rows of one split; ``rows`` holds all series, of the given sizes, one after another."""
    chosen, bounds = (rows["split"] == split).to_numpy(), np.cumsum([0, *sizes])
    return [start + np.flatnonzero(chosen[start:end]) for start, end in zip(bounds, bounds[1:])]


def series_arrays(rows: pd.DataFrame, spec: ModelSpec) -> tuple[np.ndarray, np.ndarray]:
    """Energy and regressors of all rows."""
    return rows["energy_sum"].to_numpy(dtype=float), rows[list(spec.regressors)].to_numpy(dtype=float)


def _fit(segments, spec: ModelSpec) -> sarima.Fit:
    """Fit one group; numbers beyond calculation make its model 'degenerate', not the job fail."""
    k = len(spec.regressors)
    try:
        with np.errstate(all="ignore"):
            return sarima.fit([s for _, s in segments], spec.order, k, min_rows=spec.min_rows, max_iter=spec.max_iter)
    except (np.linalg.LinAlgError, ValueError, OverflowError):
        return sarima.Fit("degenerate", spec.order, k, sum(len(s.y) for _, s in segments), beta=[None] * k)


def fit_each(segments: Sequence[sarima.Segment], spec: ModelSpec) -> list[sarima.Fit]:
    """A model of its own for every series."""
    return sarima.fit_many(list(segments), spec.order, len(spec.regressors), spec.min_rows, spec.max_iter)


def _model_record(model: sarima.Fit, spec: ModelSpec) -> dict:
    estimated = model.status in ("ok", "not_converged")
    beta = list(model.beta) + [None] * len(spec.static_regressors)
    names = sarima.param_names(spec.order, [r for r, b in zip(spec.regressors, model.beta)
                                            if b is not None])
    return {
        "regressors": spec.all_regressors,
        "beta": beta if estimated else None,
        "ar": model.ar if estimated else None,
        "seasonal_ar": model.seasonal_ar if estimated else None,
        "ma": model.ma if estimated else None,
        "intercept": model.intercept, "sigma2": model.sigma2,
        "log_likelihood": model.log_likelihood, "n_obs": model.n_obs, "status": model.status,
        "param_names": names if estimated else None,
        "std_err": model.std_err if estimated else None,
        "n_resid": model.n_resid, "iterations": model.iterations,
    }


def _model_from_record(rec, spec: ModelSpec) -> sarima.Fit:
    k = len(spec.regressors)

    def floats(v):
        return [None if (b is None or (isinstance(b, float) and np.isnan(b))) else float(b)
                for b in (list(v) if v is not None else [])]
    return sarima.Fit(
        status=rec["status"], order=spec.order, n_regressors=k, n_obs=int(rec["n_obs"]),
        beta=floats(rec["beta"])[:k], ar=floats(rec["ar"]), seasonal_ar=floats(rec["seasonal_ar"]),
        ma=floats(rec["ma"]), intercept=rec["intercept"], sigma2=rec["sigma2"],
        log_likelihood=rec["log_likelihood"])


def _group_schema(df: DataFrame, keys: Sequence[str]) -> list[T.StructField]:
    return [df.schema[k] for k in keys]


# Pools with more train rows than this are fitted from per-member sums, not in one task.
POOL_GROUP_MAX_ROWS = 200_000


def fit_models(rows: DataFrame, model_keys: Sequence[str] = ("household_id",),
               member_key: str | None = None, spec: ModelSpec = ModelSpec(),
               group_max_rows: int = POOL_GROUP_MAX_ROWS) -> DataFrame:
    """One model per ``model_keys`` group from its train rows.

    With ``member_key`` (pooled fitting), the group's members are separate
    series sharing one coefficient set, and a ``members`` column counts them.
    A household's rows are bounded by its days, so it is always one group. A
    pool with more than ``group_max_rows`` train rows is fitted by
    ``pooled.fit_large_pools`` from per-member sums instead, with the same
    estimator and the same steps.
    """
    if member_key is None or len(model_keys) != 1:
        return _fit_groups(rows, model_keys, member_key, spec)
    from wattcast.operators.pooled import fit_large_pools
    key = model_keys[0]
    train = rows.filter(F.col("split") == "train")
    large = (train.groupBy(key).count().filter(F.col("count") > group_max_rows).select(key))
    if large.isEmpty():
        return _fit_groups(rows, model_keys, member_key, spec)
    small = _fit_groups(rows.join(large, key, "left_anti"), model_keys, member_key, spec)
    schema = T.StructType([rows.schema[key], T.StructField("members", T.LongType())] +
                          MODEL_FIELDS)
    big = fit_large_pools(train.join(large, key, "left_semi"), key, member_key, spec,
                          _model_record, schema)
    return small.unionByName(big)


def _fit_groups(rows: DataFrame, model_keys: Sequence[str], member_key: str | None,
                spec: ModelSpec) -> DataFrame:
    ship_package()
    keys = list(model_keys)
    cols = list(dict.fromkeys([*keys, *([member_key] if member_key else []), "day",
                               "energy_sum", "split", *spec.regressors]))
    data = rows.select(*cols)
    extra = [T.StructField("members", T.LongType())] if member_key else []
    schema = T.StructType(_group_schema(rows, keys) + extra + MODEL_FIELDS)

    def fit_households(groups: list[pd.DataFrame]) -> pd.DataFrame:
        rows = pd.concat(groups, ignore_index=True)
        y, x = series_arrays(rows, spec)
        segments = [sarima.Segment(y[one], x[one]) for one in rows_of_split(rows, [len(pdf) for pdf in groups], "train")]
        return pd.DataFrame([{**{k: pdf[k].iloc[0] for k in keys}, **_model_record(model, spec)}
                             for pdf, model in zip(groups, fit_each(segments, spec))])

    if member_key is None:
        return map_groups(data, keys, fit_households, schema)

    def fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
        segments = series_segments(pdf[pdf["split"] == "train"], member_key, spec)
        rec = {k: pdf[k].iloc[0] for k in keys}
        rec["members"] = len(segments)
        rec.update(_model_record(_fit(segments, spec), spec))
        return pd.DataFrame([rec])

    return spread(data, *keys).groupBy(*keys).applyInPandas(fit_group, schema)


def _with_predictions(groups: Sequence[pd.DataFrame], spec: ModelSpec, mode: str) -> pd.DataFrame:
    """Train rows with ``fitted``, or test rows with ``predicted`` and ``step``, of many series at once.

    Each series is sorted by day; the row that holds its ``model`` has no split. Rows are handled as arrays over all
    series, since slicing and joining frames series by series costs more than the predictions.
    """
    rows = pd.concat(groups, ignore_index=True)
    y, x = series_arrays(rows, spec)
    sizes, stored = [len(one) for one in groups], rows["model"].to_numpy()
    has_model, last = np.flatnonzero(rows["model"].notna()), np.cumsum(sizes)
    models = {int(np.searchsorted(last, at, "right")): stored[at] for at in has_model[::-1].tolist()}
    values, steps = np.full(len(rows), np.nan), np.zeros(len(rows), "int32")
    for i, (known, ahead) in enumerate(zip(rows_of_split(rows, sizes, "train"), rows_of_split(rows, sizes, "test"))):
        steps[ahead] = np.arange(1, len(ahead) + 1)
        record = json.loads(models[i]) if i in models else {"status": None}
        if record["status"] not in ("ok", "not_converged"):
            continue
        model, seg = _model_from_record(record, spec), sarima.Segment(y[known], x[known])
        if mode == "fitted":
            values[known] = sarima.fitted_values(model, seg)
        elif len(known):
            values[ahead] = sarima.forecast(model, seg, x[ahead])
    done = rows.assign(fitted=values) if mode == "fitted" else rows.assign(predicted=values, step=steps)
    return done[done["split"] == ("train" if mode == "fitted" else "test")]


def _apply_models(rows: DataFrame, models: DataFrame, model_keys, member_key, spec, mode,
                  out_schema: str | T.StructType):
    ship_package()
    keys = list(model_keys)
    splits = ["train"] if mode == "fitted" else ["train", "test"]
    cols = list(dict.fromkeys([*keys, *([member_key] if member_key else []), "household_id",
                               "day", "energy_sum", "split", *spec.regressors]))
    data = rows.filter(F.col("split").isin(splits)).select(*cols)
    model_cols = models.select(*keys, *MODEL_COLUMNS)
    if member_key:
        # Members are independent given their pool's model: one group per member,
        # each paired with a copy of the model row, so no task holds a whole pool.
        member_list = data.select(*[F.col(c).alias(c) for c in (*keys, member_key)]).distinct()
        model_cols = member_list.join(model_cols, keys)
        keys = [*keys, member_key]
    names = T.StructType.fromDDL(out_schema).fieldNames() if isinstance(out_schema, str) \
        else out_schema.fieldNames()
    stored = F.to_json(F.struct(*MODEL_COLUMNS), {"ignoreNullFields": "false"}).alias("model")
    both = data.unionByName(model_cols.select(*keys, stored), allowMissingColumns=True)
    return map_groups(both, keys, lambda groups: _with_predictions(groups, spec, mode)[names], out_schema)


def predict_in_sample(rows: DataFrame, models: DataFrame, model_keys=("household_id",),
                      member_key: str | None = None, spec: ModelSpec = ModelSpec()) -> DataFrame:
    """One-step-ahead fitted energy of every train row; NULL for the warm-up rows."""
    keys = list(model_keys) + ([member_key] if member_key and member_key not in model_keys else [])
    fields = [rows.schema[k] for k in dict.fromkeys([*keys, "household_id"])]
    schema = T.StructType(fields + [T.StructField("day", T.DateType()),
                                    T.StructField("energy_sum", T.DoubleType()),
                                    T.StructField("fitted", T.DoubleType())])
    return _apply_models(rows, models, model_keys, member_key, spec, "fitted", schema)


def forecast_holdout(rows: DataFrame, models: DataFrame, model_keys=("household_id",),
                     member_key: str | None = None, spec: ModelSpec = ModelSpec()) -> DataFrame:
    """Forecasts of the test rows, 1 to 29 steps after each series' last train row."""
    keys = list(model_keys) + ([member_key] if member_key and member_key not in model_keys else [])
    fields = [rows.schema[k] for k in dict.fromkeys([*keys, "household_id"])]
    schema = T.StructType(fields + [T.StructField("day", T.DateType()),
                                    T.StructField("step", T.IntegerType()),
                                    T.StructField("energy_sum", T.DoubleType()),
                                    T.StructField("predicted", T.DoubleType())])
    return _apply_models(rows, models, model_keys, member_key, spec, "forecast", schema)


def modelled_households(groups: Sequence[pd.DataFrame], spec: ModelSpec = ModelSpec()) -> pd.DataFrame:
    """``modelled_rows`` of household frames, each sorted by day."""
    return modelled_rows(pd.concat(groups, ignore_index=True), [len(one) for one in groups], spec)


def modelled_rows(rows: pd.DataFrame, sizes: Sequence[int], spec: ModelSpec = ModelSpec(), k: int = clustering.K,
                  n_init: int = clustering.N_INIT, max_iter: int = clustering.MAX_ITER,
                  seed: int = clustering.SEED) -> pd.DataFrame:
    """Cluster each household's model frame, fit its model, and add ``step`` and ``predicted``.

    The households' rows, sorted by day, stand one after another; ``sizes`` counts them. Train rows get their fitted
    energy and step 0, test rows their forecast; other rows are left out.
    """
    rows = clustering.labelled_rows(rows, sizes, k, n_init, max_iter, seed)
    y, x = series_arrays(rows, spec)
    known, ahead = (rows_of_split(rows, sizes, split) for split in ("train", "test"))
    segments = [sarima.Segment(y[one], x[one]) for one in known]
    steps, values = np.zeros(len(rows), "int32"), np.full(len(rows), np.nan)
    for past, future, segment, model in zip(known, ahead, segments, fit_each(segments, spec)):
        steps[future] = np.arange(1, len(future) + 1)
        if model.status in ("ok", "not_converged"):
            values[past] = sarima.fitted_values(model, segment)
            values[future] = sarima.forecast(model, segment, x[future])
    return rows.assign(step=steps, predicted=values)[rows["split"].isin(["train", "test"])]


def forecast_households(frame: DataFrame, spec: ModelSpec = ModelSpec()) -> DataFrame:
    """Cluster, fit and forecast each household in one grouped stage.

    The same kernels as ``with_weather_clusters``, ``fit_models`` and
    ``forecast_holdout``, fused so the household's rows are shuffled once.
    Returns one row per test row.
    """
    columns = ["household_id", "day", "step", "energy_sum", "predicted"]

    def run(groups: list[pd.DataFrame]) -> pd.DataFrame:
        done = modelled_households(groups, spec)
        return done.loc[done["step"] > 0, columns]

    return map_groups(modelling_columns(frame), HOUSEHOLD, run, "household_id string, day date, step int, energy_sum double, predicted double")


def modelling_columns(frame: DataFrame) -> DataFrame:
    """The columns of a model frame that ``modelled_households`` needs."""
    return frame.select("household_id", "day", "energy_sum", "holiday_ind", "split", *SCALED)


def modelled_days(frame: DataFrame, days: Sequence[dt.date], spec: ModelSpec = ModelSpec()) -> DataFrame:
    """Train and test rows on the given dates, with the household model's fitted or forecast energy."""
    wanted, columns = set(days), ["household_id", "day", "split", "energy_sum", "predicted"]

    def run(groups: list[pd.DataFrame]) -> pd.DataFrame:
        chosen = [rows for rows in groups if rows["day"].isin(wanted).any()]
        done = modelled_households(chosen or [groups[0].head(0)], spec)
        return done.loc[done["day"].isin(wanted), columns]

    return map_groups(modelling_columns(frame), HOUSEHOLD, run, "household_id string, day date, split string, energy_sum double, predicted double")


def backtest(frame: DataFrame, folds: int = 6, spec: ModelSpec = ModelSpec()) -> DataFrame:
    """Forecast each household from several points in its past, refitting every time.

    For fold ``f`` the last ``30 * f`` rows are removed, and the rest is split, scaled, clustered and
    fitted as if it were the whole history. A household's rows are shuffled once, for all its folds.
    """
    columns = ["household_id", "fold", "day", "step", "energy_sum", "predicted"]

    def run(groups: list[pd.DataFrame]) -> pd.DataFrame:
        rows = pd.concat(groups, ignore_index=True)
        histories, sizes = zip(*[cut_history(rows, fold * HOLDOUT) for fold in range(folds)])
        rows = pd.concat([history.assign(fold=np.int32(fold)) for fold, history in enumerate(histories)], ignore_index=True)
        done = modelled_rows(rows, sum(sizes, []), spec)
        return done.loc[done["step"] > 0, columns]

    rows = frame.select("household_id", "day", "energy_sum", "holiday_ind", *FEATURES, position_from_end().alias("left"))
    return map_groups(rows, HOUSEHOLD, run,
                      "household_id string, fold int, day date, step int, energy_sum double, predicted double", RUN_ROWS // folds)


def cut_history(rows: pd.DataFrame, removed: int) -> tuple[pd.DataFrame, list[int]]:
    """Series without their last ``removed`` rows, split and scaled anew, and their sizes.

    ``left`` counts down to 1 at each series' last row. Series with no more rows than that are left out.
    """
    rows = rows[rows["left"] > removed].reset_index(drop=True)
    left = rows["left"].to_numpy() - removed
    ends = np.flatnonzero(left == 1) + 1
    sizes = np.diff(ends, prepend=0)
    if not len(sizes):
        return rows.assign(split="", **dict.fromkeys(SCALED, 0.0)), []
    features = rows[FEATURES].to_numpy(dtype=float)
    low, high = (np.repeat(edge.reduceat(features, ends - sizes), sizes, axis=0) for edge in (np.minimum, np.maximum))
    split = np.select([left > HOLDOUT, left > DROP_LAST], ["train", "test"], "dropped")
    return rows.assign(split=split, **dict(zip(SCALED, scaled_by(features, low, high).T))), sizes.tolist()


def scaled_by(features: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Features as shares of the way from ``low`` to ``high``; 0 where the two are equal."""
    width = high - low
    return np.where(width == 0, 0.0, (features - low) / np.where(width == 0, 1.0, width))
