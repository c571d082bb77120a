"""Connected components of a graph of links, worked out by joins on tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regimelens.session import run_folder

MAX_PASSES = 100


def connected_components(links: DataFrame, first: str = "a", second: str = "b") -> DataFrame:
    """Each linked node with the smallest node it can reach, as (node, component).

    Every pass hangs the neighbours of each node under the smallest of them, first the larger
    and then the smaller ones, until nothing changes; the number of passes grows with the
    logarithm of the longest chain. Links are two columns of longs; null links and links of a
    node to itself count for nothing. Each pass is written as a table, so a lost executor
    repeats one pass at most, and joins spread a node with very many links over several tasks.
    """
    spark = links.sparkSession
    folder = run_folder(spark, "components")
    edges = links.select(F.greatest(first, second).alias("high"), F.least(first, second).alias("low")).filter(
        "high > low").distinct()
    before = None
    for step in range(MAX_PASSES):
        edges.write.parquet(f"{folder}/{step}")
        edges = spark.read.parquet(f"{folder}/{step}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                edges.select("low", "low").distinct())
        before = now
        edges = _small_star(_large_star(edges))
    raise RuntimeError(f"components did not settle in {MAX_PASSES} passes")


def _large_star(edges: DataFrame) -> DataFrame:
    """Links the larger neighbours of each node to the smallest of its neighbours and itself."""
    both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).union(edges.select("low", "high"))
    least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    return both.filter("other > node").join(least, "node").select(
        F.col("other").alias("high"), F.col("least").alias("low")).filter("high > low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Links each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    hung = edges.join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return hung.union(least).filter("high > low").distinct()
