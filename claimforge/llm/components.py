"""Connected components of a link table that never leaves the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimforge.llm.frames import stored


def _both_ways(links: DataFrame) -> DataFrame:
    return links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _least_neighbour(links: DataFrame) -> DataFrame:
    """Smallest of each vertex ``a`` and its neighbours ``b``; pre-aggregated before the shuffle."""
    return links.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked vertex: columns ``node`` and ``component`` (its smallest vertex).

    ``links`` has the columns ``a`` and ``b`` of one orderable type, in any
    direction, repeats allowed.  Each round points the larger neighbours of every
    vertex at its smallest one, then does the same among the smaller neighbours.
    The links shrink to one star per component in a logarithmic number of rounds.
    Every round is written to shared storage, so a lost executor costs one round
    at most.  An empty table gives no rows.
    """
    current = stored(links.filter("a > b").union(links.filter("a < b").select("b", "a")).distinct(), "links")
    state = None
    while True:
        both = _both_ways(current)
        larger = (
            both.join(_least_neighbour(both), "a").filter("b > a")
            .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        )
        least = _least_neighbour(larger)
        pointed = larger.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            least.select("a", F.col("low").alias("b"))
        )
        current = stored(pointed.filter("a <> b").distinct(), "links")
        seen = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                current.select("b", "b").distinct()
            )
        state = seen
