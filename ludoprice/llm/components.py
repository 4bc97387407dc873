"""Connected components of a graph, by alternating star steps.

Each round points every node at the smallest node in its neighbourhood, first
from the side of larger neighbours, then from the side of smaller ones, until
every component is a star around its smallest node.  The rounds grow with the
logarithm of a component's diameter.  Nothing but one checksum per round
reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import written


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
    least = both.groupBy("node").agg(F.least("node", F.min("root")).alias("least"))
    return (both.where("root > node").join(least, "node")
            .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("node").agg(F.min("root").alias("least"))
    moved = edges.join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
    return moved.where("node <> root").union(least.select("node", F.col("least").alias("root"))).distinct()


def _checksum(edges: DataFrame) -> tuple:
    total = F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))
    return tuple(edges.agg(F.count("*"), total).first())


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node that is not itself a root.

    ``edges`` has two columns of equal type, the ends of each edge; loops and
    repeated edges change nothing.  Without edges the result is empty.
    """
    a, b = (F.col(name) for name in edges.columns)
    stars = written(edges.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
                    .distinct(), "components")
    before = _checksum(stars)
    while before[0]:
        stars = written(_small_star(_large_star(stars)), "components")
        after = _checksum(stars)
        if after == before:
            break
        before = after
    return stars
