"""Households beside those with the most similar demographic scores.

Households with equal scores have the same neighbours, so the search runs per combination of scores. It looks in
cells of a grid around each combination and widens the cells only for combinations that have not yet found
enough households, which keeps dense regions cheap and gives exact results without comparing all pairs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattcast.operators.aggregates import MONTHLY_ENERGY_SQL
from wattcast.operators.ingest import HOUSEHOLDS_CTE
from wattcast.session import run_dir

SCORES = [f"acorn_value{i}" for i in range(1, 5)]
PEERS = 10
FIRST_WIDTH, WIDEN = 4, 4
SALTS = 64


def first_households(households: DataFrame, most: int) -> DataFrame:
    """The first ``most`` ids of every combination of scores; only they can be anyone's nearest.

    Ids are cut down within salted parts first, so a combination shared by very many households
    is never sorted in one task.
    """
    part = Window.partitionBy(*SCORES, F.pmod(F.xxhash64("household_id"), F.lit(SALTS))).orderBy("household_id")
    whole = Window.partitionBy(*SCORES).orderBy("household_id")
    for window in (part, whole):
        households = households.withColumn("place", F.row_number().over(window)).filter(F.col("place") <= most)
    return households.drop("place")


def _cells(width: int) -> list[Column]:
    return [F.floor(F.col(score) / width).alias(f"cell{i}") for i, score in enumerate(SCORES)]


def within_width(asking: DataFrame, firsts: DataFrame, width: int, most: int) -> DataFrame:
    """For each combination, its nearest households at most ``width`` away, as a sorted array ``near``."""
    around = asking.select(*SCORES, *_cells(width))
    for i in range(len(SCORES)):
        cell = F.col(f"cell{i}")
        around = around.withColumn(f"cell{i}", F.explode(F.array(cell - 1, cell, cell + 1)))
    others = firsts.select(*_cells(width), F.struct(*SCORES).alias("other"), "household_id")
    distance = reduce(lambda a, b: a + b, [F.abs(F.col(s).cast("long") - F.col(f"other.{s}")) for s in SCORES])
    found = (around.join(others, [f"cell{i}" for i in range(len(SCORES))])
             .select(*SCORES, distance.alias("distance"), "household_id").filter(F.col("distance") <= width))
    order = Window.partitionBy(*SCORES).orderBy("distance", "household_id")
    return (found.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= most)
            .groupBy(*SCORES).agg(F.sort_array(F.collect_list(F.struct("distance", "household_id"))).alias("near")))


def nearest_households(households: DataFrame, peers: int = PEERS) -> DataFrame:
    """``(household_id, peer_id)``: the ``peers`` others with the smallest sum of absolute score differences.

    ``households`` holds ids and complete scores; ties go to the smaller id. Each round's results are written,
    so a lost executor repeats one round at most.
    """
    spark, most = households.sparkSession, peers + 1
    folder = run_dir(spark, "peers")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    firsts = stored(first_households(households.select("household_id", *SCORES), most), "firsts")
    span = firsts.agg(reduce(lambda a, b: a + b, [F.max(s).cast("long") - F.min(s) for s in SCORES])).first()[0] or 0
    asking, width, done = firsts.select(*SCORES).distinct(), FIRST_WIDTH, []
    while True:
        found = stored(within_width(asking, firsts, width, most), f"within-{width}")
        if width >= span:
            done.append(found)
            break
        done.append(found.filter(F.size("near") == most))
        asking = found.filter(F.size("near") < most).select(*SCORES)
        if asking.isEmpty():
            break
        width *= WIDEN
    near = reduce(DataFrame.unionByName, done)
    others = F.slice(F.filter("near.household_id", lambda one: one != F.col("household_id")), 1, peers)
    return households.join(near, SCORES).select("household_id", F.explode(others).alias("peer_id"))


def peer_comparison(monthly: DataFrame, households: DataFrame, peers: int = PEERS) -> DataFrame:
    """Each household's monthly mean beside the mean of its peers' means in that month.

    Households take part with all four scores and a row in ``monthly``; peers are the same in every month.
    """
    taking_part = households.select("household_id", *SCORES).dropna().join(monthly, "household_id", "left_semi")
    means = monthly.select(F.col("household_id").alias("peer_id"), "year", "month", F.col("mean_energy").alias("other"))
    beside = nearest_households(taking_part, peers).join(means, "peer_id").groupBy("household_id", "year", "month").agg(
        F.count("*").alias("peers"), F.avg("other").alias("peer_mean"))
    return (monthly.join(taking_part, "household_id", "left_semi").join(beside, ["household_id", "year", "month"], "left")
            .select("household_id", "year", "month", "mean_energy", F.coalesce("peers", F.lit(0)).alias("peers"), "peer_mean",
                    F.when(F.col("peer_mean") != 0, F.col("mean_energy") / F.col("peer_mean")).alias("ratio")))


# Reference SQL (DuckDB dialect) over the raw tables: every pair of households is compared.

PEER_COMPARISON_SQL = f"""
WITH {HOUSEHOLDS_CTE}, monthly AS ({MONTHLY_ENERGY_SQL}),
part AS (SELECT * FROM profiles WHERE household_id IN (SELECT household_id FROM monthly)
         AND {" AND ".join(f"{s} IS NOT NULL" for s in SCORES)}),
near AS (SELECT a.household_id, b.household_id AS peer_id FROM part a JOIN part b ON a.household_id <> b.household_id
         QUALIFY row_number() OVER (PARTITION BY a.household_id
                                    ORDER BY {" + ".join(f"abs(a.{s} - b.{s})" for s in SCORES)}, b.household_id) <= {PEERS}),
beside AS (SELECT near.household_id, year, month, count(*) AS peers, avg(mean_energy) AS peer_mean
           FROM near JOIN monthly ON monthly.household_id = peer_id GROUP BY ALL)
SELECT household_id, year, month, mean_energy, coalesce(peers, 0) AS peers, peer_mean,
       CASE WHEN peer_mean <> 0 THEN mean_energy / peer_mean END AS ratio
FROM monthly LEFT JOIN beside USING (household_id, year, month) WHERE household_id IN (SELECT household_id FROM part)
"""
