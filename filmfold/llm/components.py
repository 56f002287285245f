"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmfold.session import fresh_dir


def _stored(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def connected_components(edges: DataFrame, rounds: int = 60) -> DataFrame:
    """Return ``node, root`` for every node of ``edges`` (columns ``a``, ``b``); root is the component's smallest node.

    Alternates two steps until nothing changes: each node hands its larger neighbours to its
    smallest one, then its smaller ones. Both keep components whole and never add edges, and the
    number of rounds grows with the logarithm of the longest path. Each round is written to the shared
    folder, so a lost executor costs one round at most.
    """
    spark = edges.sparkSession
    work = fresh_dir(spark, "components")
    now = _stored(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                  f"{work}/0")
    before = None
    for n in range(1, rounds + 1):
        # Larger neighbours: every node v > u next to u is tied to the smallest of u and its neighbours.
        both = now.union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # Smaller neighbours: all of them, and the node itself, are tied to the smallest.
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = (larger.join(least, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                   .union(least.select("a", F.col("m").alias("b"))).distinct())
        now = _stored(smaller, f"{work}/{n}")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = state
    raise RuntimeError(f"components did not settle in {rounds} rounds")
