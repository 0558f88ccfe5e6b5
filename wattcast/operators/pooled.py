"""Pooled fits of pools too large for one task.

A pool's coefficients are shared, but its members' residuals are separate,
so everything the estimator needs is a sum over members. Each pass runs one
grouped stage per member (a member's rows are bounded by its days), emits
that member's terms as an array, and Spark adds the arrays per pool with a
map-side combined aggregate. Only the sums, a few hundred numbers per pool,
reach the driver, which advances every pool's damped Gauss-Newton state
(``LMFit``) and sends the next trial coefficients back in the stage's
closure. Pools are handled in chunks so the per-pool state on the driver
stays bounded however many large pools there are.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattcast.kernels import sarima
from wattcast.workers import ship_package
from wattcast.operators.partitioning import spread

POOLS_PER_CHUNK = 1000


def _sums(members: DataFrame, key: str, member_key: str, regressors: list[str], fn) -> dict:
    """Per pool, the element-wise sum over members of ``fn(pool, segment)`` (None skips).

    Arrow turns NaN within lists into null; it counts as NaN again, so that no sum leaves it out.
    """
    schema = T.StructType([members.schema[key],
                           T.StructField("vals", T.ArrayType(T.DoubleType()))])

    def per_member(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("day", kind="stable")
        seg = sarima.Segment(pdf["energy_sum"].to_numpy(dtype=float),
                             pdf[regressors].to_numpy(dtype=float) if regressors
                             else np.zeros((len(pdf), 0)))
        vals = fn(pdf[key].iloc[0], seg)
        if vals is None:
            return pd.DataFrame({key: [], "vals": []})
        return pd.DataFrame({key: [pdf[key].iloc[0]], "vals": [np.asarray(vals, float).tolist()]})

    contrib = spread(members, key, member_key).groupBy(key, member_key).applyInPandas(
        per_member, schema)
    summed = (contrib.select(key, F.posexplode("vals").alias("pos", "v"))
                     .groupBy(key, "pos").agg(F.sum(F.coalesce("v", F.lit(math.nan))).alias("v")))
    out: dict = {}
    for row in summed.collect():
        out.setdefault(row[key], {})[row["pos"]] = row["v"]
    return {k: np.array([d[i] for i in range(len(d))]) for k, d in out.items()}


def _guarded(f: sarima.LMFit, step, *args):
    """One step of a pool's fit; numbers beyond calculation make this pool 'degenerate', not the job fail."""
    try:
        with np.errstate(all="ignore"):
            return step(*args)
    except (np.linalg.LinAlgError, ValueError, OverflowError):
        f.status, f.phase = "degenerate", "done"
        return None


def _fit_chunk(members: DataFrame, key: str, member_key: str, spec) -> dict:
    o, k, regs = spec.order, len(spec.regressors), list(spec.regressors)
    fits: dict = {}
    terms = _sums(members, key, member_key, regs, lambda pool, seg: sarima.series_terms(seg, o, k))
    for pool, t in terms.items():
        fits[pool] = sarima.LMFit(o, k, spec.min_rows, spec.max_iter)
        _guarded(fits[pool], fits[pool].observe_terms, t)
    state = {p: (f.layout.active, f.beta0) for p, f in fits.items() if f.phase == "ar"}
    if state:
        ar = _sums(members.filter(F.col(key).isin(list(state))), key, member_key, regs,
                   lambda pool, seg: sarima.ar_start_terms(seg, o, *state[pool])
                   if pool in state else None)
        for pool, t in ar.items():
            _guarded(fits[pool], fits[pool].observe_ar, t)
    while True:
        trials = {}
        for pool, f in fits.items():
            if not f.done:
                cands = _guarded(f, f.candidates)
                if not f.done:
                    trials[pool] = (f.layout, cands)
        if not trials:
            return fits
        width = {p: 1 + lay.size + lay.size ** 2 for p, (lay, _) in trials.items()}

        def evaluate(pool, seg, trials=trials):
            if pool not in trials:
                return None
            layout, cands = trials[pool]
            return np.concatenate([sarima.candidate_terms(seg, layout, c) for c in cands])

        sums = _sums(members.filter(F.col(key).isin(list(trials))), key, member_key, regs,
                     evaluate)
        for pool, vec in sums.items():
            f, n = fits[pool], width[pool]
            parts = [vec[i * n:(i + 1) * n] for i in range(len(trials[pool][1]))]
            index = next((i for i, t in enumerate(parts) if f.acceptable(float(t[0]))), None)
            if index is None and f.phase == "init":
                f.status, f.phase = "degenerate", "done"
                continue
            _guarded(f, f.observe, index, parts[index] if index is not None else None)


def fit_large_pools(train: DataFrame, key: str, member_key: str, spec,
                    record, schema: T.StructType) -> DataFrame:
    """Models of the pools in ``train`` (train rows only), fitted from Spark-summed terms."""
    ship_package()
    cols = [key, member_key, "day", "energy_sum", *spec.regressors]
    members = train.select(*cols).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        pools = members.select(key).distinct().count()
        chunks = max(1, math.ceil(pools / POOLS_PER_CHUNK))
        rows = []
        for c in range(chunks):
            part = members.filter(F.pmod(F.hash(key), F.lit(chunks)) == c) if chunks > 1 \
                else members
            for pool, f in _fit_chunk(part, key, member_key, spec).items():
                rec = {key: pool, "members": f.members}
                rec.update(record(_guarded(f, f.result) or f.result(), spec))
                rows.append(rec)
        spark = train.sparkSession
        return spark.createDataFrame(pd.DataFrame(rows, columns=schema.fieldNames()), schema)
    finally:
        members.unpersist()
