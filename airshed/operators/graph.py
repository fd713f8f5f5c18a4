"""Connected components of an edge table of any shape, by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.session import written


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (a, b) with the smallest node it reaches.

    Each step first links every larger neighbour of a node to the smallest
    one, then every smaller neighbour; long chains halve and hubs are never
    gathered in one place, since only minima are aggregated and the joins can
    split a hot key. The loop ends when a step changes nothing, so chains of
    any length come out whole. Self-links and null ends are ignored.
    Output: node, component; nodes without a link to another node are absent.
    """
    a, b = F.col("a"), F.col("b")
    links = _written(edges.where(a != b)
                     .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    seen = _state(links)
    while seen[0]:
        links = _written(_small_star(_large_star(links)))
        now = _state(links)
        if now == seen:
            break
        seen = now
    return links.select(a.alias("node"), b.alias("component"))


def _written(links: DataFrame) -> DataFrame:
    return written(links, "components")


def _state(links: DataFrame) -> tuple:
    """Row count and an order-free checksum of the links."""
    row = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.min("b").alias("low"))
    return (both.join(low, "a").where(F.col("b") > F.col("a"))
            .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    low = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = (links.join(low, "a").where(F.col("b") != F.col("low"))
             .select(F.col("b").alias("a"), F.col("low").alias("b")))
    return low.select("a", F.col("low").alias("b")).unionByName(moved).distinct()
