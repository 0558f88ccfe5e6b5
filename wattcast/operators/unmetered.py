"""Energy of households without readings, by a regression over all others.

The regression of "all other households" differs from household to household, but its normal equations are
sums over households. Spark adds them up once; each household's own share is then taken off the total.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattcast.operators.frame import FEATURES
from wattcast.operators.joins import PROFILE_MAX_ROWS, broadcast_if_small
from wattcast.operators.models import PROFILE_REGRESSORS
from wattcast.workers import ship_package

REGRESSORS = ["intercept", *FEATURES, "holiday_ind", *PROFILE_REGRESSORS]
#: Smallest eigenvalue of the scaled normal equations at which they still have one solution.
LEAST_EIGENVALUE = 1e-9


def solved(moments: np.ndarray) -> np.ndarray | None:
    """Coefficients from the sums of products of regressors and target, or None if they aren't unique."""
    xx, xy = moments[:-1, :-1], moments[:-1, -1]
    scale = np.sqrt(np.diag(xx))
    if not (np.isfinite(moments).all() and (scale > 0).all()):
        return None
    values, vectors = np.linalg.eigh(xx / np.outer(scale, scale))
    if values[0] < LEAST_EIGENVALUE:
        return None
    return vectors @ ((vectors.T @ (xy / scale)) / values) / scale


def new_household_forecast(frame: DataFrame, households: DataFrame) -> DataFrame:
    """Predict each household's test rows by least squares on the train rows of all other households.

    Only households with all four demographic scores take part. Where the other households don't
    determine every coefficient, ``predicted`` is null.
    """
    ship_package()
    scores = households.select("household_id", *PROFILE_REGRESSORS).dropna()
    rows = frame.join(broadcast_if_small(scores, PROFILE_MAX_ROWS), "household_id").withColumn("intercept", F.lit(1.0))
    names = [*REGRESSORS, "energy_sum"]
    pairs = [(i, j) for i in range(len(names)) for j in range(i, len(names))]
    product = [F.when(F.col("split") == "train", F.col(names[i]).cast("double") * F.col(names[j])).otherwise(0.0) for i, j in pairs]
    own = rows.groupBy("household_id").agg(F.array(*[F.sum(one) for one in product]).alias("own"))
    total = own.agg(F.array(*[F.sum(F.col("own")[i]) for i in range(len(pairs))]).alias("total"))
    at = tuple(np.array(pairs).T)

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for mine, everyone in zip(batch["own"], batch["total"]):
                moments = np.zeros((len(names), len(names)))
                moments[at] = np.asarray(everyone, float) - np.asarray(mine, float)
                found.append(solved(moments + np.triu(moments, 1).T))
            yield pd.DataFrame({"household_id": batch["household_id"], "beta": found})

    betas = own.join(F.broadcast(total)).mapInPandas(solve, "household_id string, beta array<double>")
    predicted = sum(F.col("beta")[i] * F.col(name) for i, name in enumerate(REGRESSORS))
    return (rows.filter(F.col("split") == "test").join(broadcast_if_small(betas, PROFILE_MAX_ROWS), "household_id")
            .select("household_id", "day", "energy_sum", predicted.alias("predicted")))
