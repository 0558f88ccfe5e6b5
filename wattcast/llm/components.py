"""Connected components of a link table, as Spark joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattcast.llm.common import written


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For links ``(a, b)`` between ids: one row ``(id, component_id)`` per linked id.

    ``component_id`` is the smallest id reachable over the links, the id itself included. Each
    pass ties every id's neighbours to the smallest among them, first the larger neighbours and
    then the smaller ones, until each component is a star around its smallest id; the number of
    passes grows with the logarithm of the longest chain. Minima combine before the shuffle and
    the joins have a unique side, so an id with very many links is no bottleneck. Every pass is
    written to the shared folder, so a lost executor never replays earlier passes.

    Null ids and links of an id to itself are ignored; repeated links count once.
    """
    edges = (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .where("a > b").distinct())
    before = None
    while True:
        both = edges.union(edges.select("b", "a")).toDF("a", "b")
        hub = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("hub"))
        large = (both.where("b > a").join(hub, "a").select(F.col("b").alias("a"), F.col("hub").alias("b"))
                 .where("a > b").distinct())
        low = large.groupBy("a").agg(F.min("b").alias("hub"))
        small = (large.join(low, "a").select(F.col("b").alias("a"), F.col("hub").alias("b"))
                 .union(low.select("a", "hub")).where("a > b").distinct())
        edges = written(small, "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return (edges.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
            .union(edges.select("b", "b").distinct()))
