"""Nearest vectors by inner product from a forest of sorted hash strings.

Each tree hashes every vector to a long string of bits, the signs of random projections, and keeps the
strings sorted. A query descends to the longest prefix that it shares with any string; from there
all trees ascend together, one bit at a time, and collect the vectors under ever shorter prefixes
until there are enough candidates. The vectors are dealt to shards of bounded size with a forest
each, and the queries visit every shard in blocks.

Hash strings tell angles, while an inner product also grows with a vector's length. So vectors of a shard are
ranged by length, each range with a forest of its own, and a query collects more from longer ranges. Within a
range, every vector gets one more component before it is hashed, which brings all to the same length; a query
gets 0 there. Then a smaller angle always means a larger inner product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattcast.llm.common import table, written
from wattcast.workers import ship_package

#: Vectors in a shard and queries in a block, on average.
SHARD_ROWS, BLOCK_QUERIES = 4_096, 4_096
TREES, HASH_BITS = 24, 48
#: Ranges of length in a shard, at most.
RANGES = 8
#: Candidates that a query collects, as a share of each shard's different vectors.
CANDIDATES = 0.65
TIE_DIGITS = 12


def usable(vectors: DataFrame) -> DataFrame:
    """``(vec_id, embedding)`` without null, zero or non-finite vectors."""
    embedding = F.col("embedding").cast("array<double>")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select("vec_id", embedding.alias("embedding"))
            .where(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists("embedding", lambda x: x != 0)))


def stacked(embeddings: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows of a matrix; shorter ones go on with zeros."""
    rows = np.zeros((len(embeddings), width))
    for row, values in zip(rows, embeddings):
        row[:len(values)] = values
    return rows


def of_equal_length(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled alike, with one more component that brings each to the length of the longest."""
    scaled = vectors / np.abs(vectors).max()
    squares = (scaled ** 2).sum(axis=1)
    return np.column_stack([scaled, np.sqrt(squares.max() - squares)])


def length_ranges(lengths: np.ndarray) -> list[np.ndarray]:
    """Positions of vectors by length, from the longest down, in ranges that each span a factor of about 1.4."""
    steps = np.minimum(2 * np.log2(lengths.max() / np.maximum(lengths, 1e-9)), RANGES - 1).astype(int)
    return [np.flatnonzero(steps == step) for step in np.unique(steps)]


def wanted_of(ranges: list[np.ndarray], lengths: np.ndarray, share: float) -> list[int]:
    """How many vectors to collect from each range: ``share`` of all, dealt by squared length."""
    sizes = np.array([len(one) for one in ranges])
    weights = np.square([max(lengths[one].max() / lengths.max(), 1e-9) for one in ranges])
    low, high = 0.0, 1 / weights.min()
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if (sizes * np.minimum(1, middle * weights)).sum() < share * sizes.sum() else (low, middle)
    return np.ceil(sizes * np.minimum(1, high * weights)).astype(int).tolist()


class Forest:
    """Sorted hash strings of some vectors in several trees."""

    def __init__(self, vectors: np.ndarray, seed: int = 11) -> None:
        rng = np.random.default_rng(seed)
        self.planes = rng.standard_normal((TREES, vectors.shape[1], HASH_BITS))
        self.order, self.keys = [], []
        for strings in self.strings(vectors):
            order = np.argsort(strings, kind="stable")
            self.order.append(order)
            self.keys.append(strings[order])

    def strings(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        places = np.int64(1) << np.arange(HASH_BITS - 1, -1, -1, dtype=np.int64)
        for planes in self.planes:
            yield (vectors @ planes > 0) @ places

    def candidates(self, queries: np.ndarray, wanted: int) -> np.ndarray:
        """For each query, which vectors it collects: at least ``wanted``, if there are as many.

        A vector is collected at the depth of the longest prefix that it shares with the query in any
        tree. Going up, each tree's vectors under a prefix are one stretch of its sorted array.
        """
        found = np.zeros((len(queries), len(self.order[0])), bool)
        strings = list(self.strings(queries))
        open_ = np.arange(len(queries))
        for cut in range(HASH_BITS + 1):
            for order, keys, own in zip(self.order, self.keys, strings):
                low = (own[open_] >> cut) << cut
                begin = np.searchsorted(keys, low)
                end = np.searchsorted(keys, low + (np.int64(1) << cut))
                for query, a, b in zip(open_.tolist(), begin.tolist(), end.tolist()):
                    if b > a:
                        found[query, order[a:b]] = True
            open_ = open_[found[open_].sum(axis=1) < wanted]
            if not len(open_):
                break
        return found


def without_noise(scores: np.ndarray) -> np.ndarray:
    """Scores rounded so that equal vectors tie; those too large to round stay."""
    with np.errstate(over="ignore"):
        rounded = np.round(scores, TIE_DIGITS)
    return np.where(np.isfinite(rounded), rounded, scores)


def search_shard(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                 top: int) -> pd.DataFrame:
    """The ``top`` best candidates of one shard for each query, by exact inner product."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    different, group = np.unique(vectors, axis=0, return_inverse=True)
    group = group.ravel()
    lengths = np.linalg.norm(different / np.abs(different).max(), axis=1)
    ranges = length_ranges(lengths)
    forests = [Forest(of_equal_length(different[one])) for one in ranges]
    share = min(1.0, max(4 * top / len(different), CANDIDATES))
    wanted = wanted_of(ranges, lengths, share)
    parts = []
    for at in range(0, len(queries), 256):
        mine = queries[at:at + 256]
        mine = np.column_stack([mine, np.zeros(len(mine))])
        collected = np.zeros((len(mine), len(different)), bool)
        for one, forest, most in zip(ranges, forests, wanted):
            collected[:, one] = forest.candidates(mine, most)
        for query, candidates in enumerate(collected, at):
            scores = np.full(len(different), -np.inf)
            scores[candidates] = without_noise(different[candidates] @ queries[query])
            scores = np.where(ids == query_ids[query], -np.inf, scores[group])
            kept = min(top, len(ids))
            least = -np.partition(-scores, kept - 1)[kept - 1]
            above, equal = np.flatnonzero(scores > least), np.flatnonzero(scores == least)
            best = np.concatenate([above, equal[:kept - len(above)]])
            best = best[scores[best] > -np.inf]
            parts.append((np.full(len(best), query), best))
    rows, best = (np.concatenate(side) for side in zip(*parts))
    return pd.DataFrame({"query_id": query_ids[rows], "vec_id": ids[best],
                         "score": (queries[rows] * vectors[best]).sum(axis=1)})


def nearest(vectors: DataFrame, queries: DataFrame, top: int = 20) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``top`` nearest vectors but its own.

    Scores are inner products in double precision; ties go to the smaller ``vec_id``. Unusable vectors
    (null, zero, or with null or non-finite parts) take no part on either side. Equal vectors stand in
    the forest once, so any number of copies costs no candidates. Where vectors differ in their number of
    components, the shorter ones count as if they went on with zeros.
    """
    ship_package()
    vectors, queries = written(usable(vectors), "vectors"), written(usable(queries), "queries")
    n_shards = -(-vectors.count() // SHARD_ROWS) or 1
    n_blocks = -(-queries.count() // BLOCK_QUERIES) or 1

    def dealt(rows: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return (rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n_own)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)))))

    def search(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if not len(shard) or not len(block):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype(
                {"query_id": "int64", "vec_id": "int64"})
        width = max(shard.embedding.map(len).max(), block.embedding.map(len).max())
        return search_shard(shard.vec_id.to_numpy(), stacked(shard.embedding, width), block.vec_id.to_numpy(),
                            stacked(block.embedding, width), top)

    shards = dealt(vectors, "shard", n_shards, "block", n_blocks).groupBy("shard", "block")
    blocks = dealt(queries, "block", n_blocks, "shard", n_shards).groupBy("shard", "block")
    found = shards.cogroup(blocks).applyInPandas(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, among all vectors."""
    vectors = table(spark, folder, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
