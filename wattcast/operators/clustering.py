"""Weather types: k-means over the scaled weather features of modelling days.

Per household, each group of rows (one household's days, a few hundred to a
few thousand) is clustered by a NumPy kernel inside a grouped stage; rows
are sorted by day first, so labels do not depend on row order or
partitioning. Over all households together, k-means runs as distributed
Lloyd iterations: each iteration is one aggregation whose result (k centres
per start) is a handful of numbers, and all starts advance in the same pass.
Centre sums are exact decimals, so the iterations do not depend on how rows
are partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattcast.kernels.kmeans import kmeans, starting_centres
from wattcast.operators.frame import HOUSEHOLD, SCALED
from wattcast.workers import ship_package
from wattcast.operators.partitioning import map_groups, spread

SEED = 2024
K = 3
N_INIT = 10
MAX_ITER = 600
ELBOW_KS = tuple(range(1, 20))


def with_weather_clusters(frame: DataFrame, keys: Sequence[str] = HOUSEHOLD, k: int = K,
                          n_init: int = N_INIT, max_iter: int = MAX_ITER,
                          seed: int = SEED) -> DataFrame:
    """Frame rows with ``weather_cluster``, from k-means of each series on its own.

    Clusters are numbered from 0 by centre: scaled temperature, then
    humidity, then wind speed, so label 0 is the coldest type.
    """
    schema = T.StructType(frame.schema.fields + [T.StructField("weather_cluster", T.IntegerType())])
    return map_groups(frame, keys, lambda groups: labelled(groups, k, n_init, max_iter, seed), schema)


def labelled(groups: Sequence[pd.DataFrame], k: int, n_init: int, max_iter: int, seed: int) -> pd.DataFrame:
    """All rows of the series, each sorted by day, with the weather type that k-means gives them within their series."""
    return labelled_rows(pd.concat(groups, ignore_index=True), [len(one) for one in groups], k, n_init, max_iter, seed)


def labelled_rows(rows: pd.DataFrame, sizes: Sequence[int], k: int, n_init: int, max_iter: int, seed: int) -> pd.DataFrame:
    """``labelled`` for series of the given sizes that stand one after another in ``rows``."""
    series = np.split(rows[SCALED].to_numpy(dtype=float), np.cumsum(sizes)[:-1])
    labels = [kmeans(x, k, n_init, max_iter, seed).labels for x in series]
    return rows.assign(weather_cluster=np.concatenate(labels).astype("int32"))


def cluster_elbow_by_household(frame: DataFrame, ks: Sequence[int] = ELBOW_KS,
                               n_init: int = N_INIT, max_iter: int = 300,
                               seed: int = SEED) -> DataFrame:
    """Per household and k: clusters used, within-cluster sum of squares and score (its negative)."""
    ship_package()
    schema = ("household_id string, k int, clusters int, inertia double, score double")

    def sweep(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("day", kind="stable")
        x = pdf[SCALED].to_numpy(dtype=float)
        starts = starting_centres(x, max(ks), n_init, seed)
        rows = []
        for k in ks:
            res = kmeans(x, k, n_init, max_iter, seed, starts)
            rows.append((pdf["household_id"].iloc[0], k, len(res.centres), res.inertia,
                         -res.inertia))
        return pd.DataFrame(rows, columns=["household_id", "k", "clusters", "inertia", "score"])

    points = frame.select("household_id", "day", *SCALED)
    return spread(points, "household_id").groupBy("household_id").applyInPandas(sweep, schema)


# Distributed k-means over all rows -------------------------------------------------

FIXED_POINT_BITS = 40  # features in [0, 1] are summed as integers in units of 2^-40
HASHES_AT_ONCE = 30_000  # row hashes that fit a processor's cache


def _mixed(h: np.ndarray, salt: int) -> np.ndarray:
    """64-bit hashes scrambled with a salt (splitmix64 finaliser)."""
    z = h ^ np.uint64((salt * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % (1 << 64))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        z ^= z >> np.uint64(shift)
        z *= np.uint64(factor)
    z ^= z >> np.uint64(31)
    return z


def _uniform(z: np.ndarray) -> np.ndarray:
    """Uniform (0, 1) numbers from scrambled hashes, in the same order."""
    return ((z >> np.uint64(11)).astype(np.float64) + 0.5) / float(1 << 53)


def _nearest_centres(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared distance to the nearest centre and its number, for points given as one row per feature."""
    best, label = np.full(x.shape[1], np.inf), np.zeros(x.shape[1], np.int64)
    for j, centre in enumerate(centres):
        d = (x[0] - centre[0]) ** 2
        for one, value in zip(x[1:], centre[1:]):
            d += (one - value) ** 2
        np.copyto(label, j, where=d < best)
        np.minimum(best, d, out=best)
    return best, label


def _distinct_points(rows: DataFrame, columns: list[str], keys: Sequence[str]) -> DataFrame:
    """Each different point once, with the number ``n`` of its rows and their hashes ``h``.

    Households share the weather of a day, so there are far fewer points than rows. Iterations cost CPU per
    point and not per byte, so the points are dealt out by the number of cores.
    """
    points = rows.select(*columns, F.xxhash64(*keys).alias("h")).groupBy(*columns).agg(
        F.count("*").alias("n"), F.collect_list("h").alias("h"))
    return points.repartition(2 * rows.sparkSession.sparkContext.defaultParallelism, *columns)


def _init_centres(points: DataFrame, columns: list[str], configs: list[tuple[int, int]], seed: int) -> list[np.ndarray]:
    """Seeded k-means++ starts: each pick is the row with the smallest exponential key.

    A row's key is -log(u) / D^2, with u drawn from a hash of the row's
    identity (Efraimidis and Spirakis, 2006), so picks follow the D^2
    weighting and do not depend on row order or partitioning. Among rows of the same
    point, the largest u has the smallest key.
    """
    centres: list[list] = [[] for _ in configs]
    for j in range(max(k for k, _ in configs)):
        todo = [i for i, (k, _) in enumerate(configs) if k > j]
        current = {i: np.array(centres[i], dtype=float) for i in todo}

        def pick(batches, todo=todo, current=current, j=j):
            best = {}
            for pdf in batches:
                x = np.ascontiguousarray(pdf[columns].to_numpy(dtype=float).T)
                ends = np.cumsum(pdf["n"].to_numpy())
                for part in np.split(np.arange(len(pdf)), np.flatnonzero(np.diff(ends // HASHES_AT_ONCE)) + 1):
                    if not len(part):
                        continue
                    h = np.concatenate(pdf["h"].iloc[part].tolist()).astype(np.int64).view(np.uint64)
                    first = np.r_[0, ends[part[:-1]] - ends[part[0]] + len(pdf["h"].iloc[part[0]])]
                    seeded = _mixed(h, seed)
                    for i in todo:
                        drawn = _mixed(_mixed(seeded, i), j)
                        if j == 0:
                            key = _uniform(np.minimum.reduceat(drawn, first))
                        else:
                            d2, _ = _nearest_centres(x[:, part], current[i])
                            with np.errstate(divide="ignore"):
                                key = np.where(d2 > 0, -np.log(_uniform(np.maximum.reduceat(drawn, first))) / d2, np.inf)
                        r = int(np.argmin(key))
                        if np.isfinite(key[r]) and (i not in best or key[r] < best[i][0]):
                            best[i] = (float(key[r]), x[:, part[r]].tolist())
            yield pd.DataFrame([(i, *v) for i, v in best.items()], columns=["cfg", "key", "point"])

        picks = points.mapInPandas(pick, "cfg int, key double, point array<double>")
        for row in picks.groupBy("cfg").agg(F.min(F.struct("key", "point")).alias("best")).collect():
            centres[row["cfg"]].append(list(row["best"]["point"]))
    return [np.array(c, dtype=float) for c in centres]


def _lloyd_step(points: DataFrame, columns: list[str], centres: list[np.ndarray]):
    """Assign every row to its nearest centre for every start, and return the new centres.

    Partitions return per (start, label) counts and fixed-point integer sums,
    which Spark adds exactly, so the centres do not depend on partitioning. A
    centre without rows moves to the row that is farthest from its own. Each point stands
    for ``n`` rows, or for one where there is no such column.
    """
    scale, half = float(1 << FIXED_POINT_BITS), FIXED_POINT_BITS // 2

    def assign(batches):
        total = [np.zeros((2 + 2 * len(columns), len(c))) for c in centres]
        for pdf in batches:
            x, n = np.ascontiguousarray(pdf[columns].to_numpy(dtype=float).T), pdf["n"].to_numpy()
            q = np.rint(x * scale).astype(np.int64)
            # Halves of the integers, so that floating-point sums over billions of rows stay exact.
            weights = np.vstack([n[None], (q >> half) * n, (q & ((1 << half) - 1)) * n]).astype(float)
            for sums, c in zip(total, centres):
                d, label = _nearest_centres(x, c)
                for one, weight in zip(sums, [d * n, *weights]):
                    one += np.bincount(label, weight, len(c))
        yield pd.DataFrame([(i, j, one[0], one[1:].astype(np.int64)) for i, sums in enumerate(total)
                            for j, one in enumerate(sums.T) if one[1]], columns=["cfg", "label", "cost", "sums"])

    weight = F.col("n") if "n" in points.columns else F.lit(1).cast("long").alias("n")
    found = points.select(*columns, weight).mapInPandas(assign, "cfg int, label int, cost double, sums array<long>").groupBy(
        "cfg", "label").agg(F.sum("cost").alias("cost"),
                            F.array(*[F.sum(F.col("sums")[i]) for i in range(1 + 2 * len(columns))]).alias("sums")).collect()
    new = [np.full(c.shape, np.nan) for c in centres]
    inertia = [0.0] * len(centres)
    for row in sorted(found, key=lambda row: (row["cfg"], row["label"])):
        n, sums = row["sums"][0], row["sums"][1:]
        totals = [(high << half) + low for high, low in zip(sums[:len(columns)], sums[len(columns):])]
        new[row["cfg"]][row["label"]] = [v / (scale * n) for v in totals]
        inertia[row["cfg"]] += row["cost"]
    empty = [i for i, c in enumerate(new) if np.isnan(c).any()]
    for i, far in zip(empty, _farthest(points, columns, [centres[i] for i in empty]) if empty else []):
        for j, point in zip(np.flatnonzero(np.isnan(new[i]).any(axis=1)), far):
            new[i][j] = point
        new[i][np.isnan(new[i])] = centres[i][np.isnan(new[i])]
    return new, inertia


def _farthest(points: DataFrame, columns: list[str], centres: list[np.ndarray]) -> list[list]:
    """For every start, each centre's farthest own point, the farthest of all first."""
    def farthest(batches):
        for pdf in batches:
            x = np.ascontiguousarray(pdf[columns].to_numpy(dtype=float).T)
            for i, c in enumerate(centres):
                d, label = _nearest_centres(x, c)
                order = np.lexsort([*x[::-1], d, label])
                last = order[np.flatnonzero(np.diff(label[order], append=-1))]
                yield pd.DataFrame({"cfg": i, "label": label[last], "d": d[last], "point": x[:, last].T.tolist()})

    found = points.select(*columns).mapInPandas(farthest, "cfg int, label int, d double, point array<double>").groupBy(
        "cfg", "label").agg(F.max(F.struct("d", "point")).alias("far")).collect()
    return [[point for _, point in sorted((tuple(row["far"]) for row in found if row["cfg"] == i), reverse=True)]
            for i in range(len(centres))]


def kmeans_all(frame: DataFrame, configs: list[tuple[int, int]], max_iter: int = MAX_ITER, seed: int = SEED,
               columns: Sequence[str] = SCALED, keys: Sequence[str] = ("household_id", "day")):
    """Distributed k-means for several (k, start) configurations at once.

    ``columns`` are the features, all within [0, 1], and ``keys`` identify a row.
    Every iteration is one pass over the persisted distinct points; only k centres
    per configuration travel to and from the driver. Returns per
    configuration the centres (numbered lexicographically by feature), the
    within-cluster sum of squares and the iterations used. Once a start has settled
    and its centres are numbered, it goes on until it settles in that order, so ties
    go to the lower number and each centre stays the mean of its rows. Distinct points cap k.
    """
    ship_package()
    columns = list(columns)
    points = _distinct_points(frame, columns, keys).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        distinct = min(points.count(), max(k for k, _ in configs))
        if not distinct:
            return [(config, np.zeros((0, len(columns))), 0.0, 0) for config in configs]
        configs = [(min(k, distinct), s) for k, s in configs]
        centres = _init_centres(points, columns, configs, seed)
        inertia = [0.0] * len(configs)
        iters = [0] * len(configs)
        done = [False] * len(configs)
        for _ in range(max_iter):
            active = [i for i in range(len(configs)) if not done[i]]
            new, cost = _lloyd_step(points, columns, [centres[i] for i in active])
            for pos, i in enumerate(active):
                iters[i] += 1
                inertia[i] = cost[pos]
                ordered = new[pos][np.lexsort(new[pos].T[::-1])]
                settled = np.array_equal(new[pos], centres[i])
                done[i] = settled and np.array_equal(ordered, new[pos])
                centres[i] = ordered if settled else new[pos]
            if all(done):
                break
        return list(zip(configs, centres, inertia, iters))
    finally:
        points.unpersist()


def _nearest(centres: np.ndarray, columns: Sequence[str] = SCALED) -> Column:
    """Label of the nearest centre; ties go to the lower label."""
    dists = [sum((F.col(c) - F.lit(float(v))) ** 2 for c, v in zip(columns, centre))
             for centre in centres]
    if len(dists) < 2:
        return F.lit(0)
    best = F.least(*dists)
    return F.coalesce(*[F.when(d == best, F.lit(j)) for j, d in enumerate(dists)])


def nearest_centre_types(rows: DataFrame, columns: Sequence[str], keys: Sequence[str], name: str, k: int = K,
                         n_init: int = N_INIT, max_iter: int = MAX_ITER, seed: int = SEED) -> DataFrame:
    """One k-means over all rows: ``keys`` and the row's type under ``name``.

    The best of ``n_init`` starts by within-cluster sum of squares is kept.
    """
    results = kmeans_all(rows, [(k, s) for s in range(n_init)], max_iter, seed, columns, keys)
    best = min(results, key=lambda r: r[2])
    return rows.select(*keys, _nearest(best[1], columns).cast("int").alias(name))


def cluster_weather(frame: DataFrame, k: int = K, n_init: int = N_INIT,
                    max_iter: int = MAX_ITER, seed: int = SEED) -> DataFrame:
    """One k-means over all households' modelling days; each row's weather_cluster."""
    return nearest_centre_types(frame, SCALED, ["household_id", "day"], "weather_cluster", k, n_init, max_iter, seed)


def cluster_elbow_whole_table(frame: DataFrame, ks: Sequence[int] = ELBOW_KS, n_init: int = 10,
                              max_iter: int = 300, seed: int = SEED) -> DataFrame:
    """Within-cluster sum of squares of all rows together for each k (best of ``n_init``)."""
    results = kmeans_all(frame, [(k, s) for k in ks for s in range(n_init)], max_iter, seed)
    best: dict[int, tuple] = {}
    for idx, (cfg, centres, inertia, iters) in enumerate(results):
        asked = ks[idx // n_init]
        if asked not in best or inertia < best[asked][1]:
            best[asked] = (len(centres), inertia, iters)
    rows = [(k, c, float(i), -float(i), it) for k, (c, i, it) in sorted(best.items())]
    spark = frame.sparkSession
    return spark.createDataFrame(
        rows, "k int, clusters int, inertia double, score double, iterations int")
