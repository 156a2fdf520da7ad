"""Connected components of a link table by alternating stars (Kiveris et al., 2014).

Every step is a grouped minimum and a join on one vertex column.  The minimum is
pre-aggregated and stored, so the join of a vertex with millions of links reads two
plain shuffles and Spark can split its partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tracelake.sources import sinks


def _stored(df: DataFrame, name: str) -> DataFrame:
    return sinks.staged(df.sparkSession, df, name)[0]


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a vertex under the smallest vertex it can see."""
    up = edges.select(F.col("v").alias("u"), F.col("u").alias("v"))
    lowest = edges.unionByName(up).groupBy("u").agg(F.min("v").alias("m"))
    lowest = _stored(lowest.select("u", F.least("u", "m").alias("m")), "lowest")
    return up.join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang the smaller neighbours of a vertex, and the vertex itself, under the smallest of them."""
    lowest = _stored(edges.groupBy("u").agg(F.min("v").alias("m")), "lowest")
    moved = edges.join(lowest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(lowest.select("u", F.col("m").alias("v"))).distinct()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(id, component_id)`` for every vertex of ``links`` that has a link to another vertex.

    ``component_id`` is the smallest id reachable.  Both columns have one type.  Links with a NULL
    end and links of a vertex to itself are ignored; repeated links and both directions count once.
    """
    pairs = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    edges = _stored(pairs.distinct(), "links")
    before = None
    while True:
        seen = Observation()
        step = _small_star(_stored(_large_star(edges), "links"))
        mark = F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
        edges = _stored(step.observe(seen, F.count("*").alias("n"), mark.alias("mark")), "links")
        now = (seen.get["n"], seen.get["mark"])
        if now == before:
            break
        before = now
    children = edges.select(F.col("u").alias("id"), F.col("v").alias("component_id"))
    roots = edges.select(F.col("v").alias("id")).distinct().select("id", F.col("id").alias("component_id"))
    return _stored(children.unionByName(roots), "components")
