"""Partitioning of grouped NumPy stages.

Adaptive execution merges shuffle partitions by bytes, which suits joins and
aggregations. A grouped stage that fits a model per household costs CPU per
group, not per byte: a few megabytes of rows can take minutes of fitting, and
merging them into one partition leaves the rest of the cluster idle. Such
stages hash their rows by the group key into a fixed number of partitions,
the session's shuffle partitions and one more, or twice the cores, whichever is larger.
A repartition with a stated count is kept as it is by adaptive execution, and
the grouping that follows reuses it without another shuffle. The count exceeds
the session's own: rows that a window or join has already hashed into an equal
number of partitions would not be dealt out again, and so would stay merged.

Kernels that work on many groups at once get them in runs of whole groups, see ``map_groups``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from wattcast.workers import ship_package

RUN_ROWS = 200_000  # rows of whole groups that a kernel gets at once (a larger group comes alone)


def grouped_partitions(spark: SparkSession) -> int:
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured + 1, 2 * spark.sparkContext.defaultParallelism)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash rows by ``keys`` into the partitions of a CPU-bound grouped stage."""
    return df.repartition(grouped_partitions(df.sparkSession), *keys)


def map_groups(df: DataFrame, keys: Sequence[str], function: Callable[[list[pd.DataFrame]], pd.DataFrame],
               schema: str | T.StructType, run_rows: int = RUN_ROWS) -> DataFrame:
    """Call ``function`` with lists of whole groups, each sorted by day, so that it can work on them together."""
    ship_package()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for groups in whole_groups(batches, keys, run_rows):
            yield function(groups)

    return spread(df, *keys).sortWithinPartitions(*keys, "day").mapInPandas(run, schema)


def whole_groups(batches: Iterator[pd.DataFrame], keys: Sequence[str], limit: int) -> Iterator[list[pd.DataFrame]]:
    """Cut rows sorted by ``keys`` into lists of whole groups with about ``limit`` rows; null keys are equal."""
    held, rows, enough = [], 0, limit
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows >= enough:
            *done, last = split_groups(pd.concat(held, ignore_index=True), keys)
            if done:
                yield done
            held, rows = [last], len(last)
            enough = max(limit, 2 * rows)
    if rows:
        yield split_groups(pd.concat(held, ignore_index=True), keys)


def split_groups(rows: pd.DataFrame, keys: Sequence[str]) -> list[pd.DataFrame]:
    first = np.zeros(len(rows), bool)
    first[0] = True
    for key in keys:
        codes = pd.factorize(rows[key])[0]
        first[1:] |= codes[1:] != codes[:-1]
    starts = np.flatnonzero(first).tolist()
    return [rows.iloc[start:end] for start, end in zip(starts, [*starts[1:], len(rows)])]
