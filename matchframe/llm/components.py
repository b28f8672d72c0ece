"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.sources.storage import materialize


def _tally(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node that has a link: ``node`` and ``component`` (its smallest node).

    ``links`` has columns ``a`` and ``b``; loops are ignored. Each round hangs a
    node's larger neighbours, then its smaller ones, on the smallest of them,
    until nothing changes; rounds grow with the logarithm of the longest path.
    Every round is written to the checkpoint folder, so a lost executor costs
    at most one round.
    """
    stars = materialize(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    tally = _tally(stars)
    while tally[0]:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        hung = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = hung.groupBy("a").agg(F.min("b").alias("low"))
        pulled = hung.join(lowest, "a").select(F.explode(F.array(F.struct("a", "low"), F.struct(F.col("b").alias("a"), "low"))).alias("x"))
        stars = materialize(pulled.select("x.a", F.col("x.low").alias("b")).where("a != b").distinct())
        before, tally = tally, _tally(stars)
        if tally == before:
            break
    roots = stars.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
