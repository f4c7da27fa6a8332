"""Connected components of an undirected graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellflow.session import work_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest vertex reachable from each vertex of ``edges`` (src, dst).

    Alternates two re-linkings until the edges stop changing: every vertex
    first hands its larger neighbours, then its smaller ones, to the smallest
    neighbour it knows. Both keep the components and shorten all paths at
    once, so the rounds grow with the logarithm of a chain's length. A vertex
    with very many neighbours only meets them in joins, which adaptive
    execution can split. Each round is checkpointed to the shared checkpoint
    folder. Self-loops count as vertices; edges with a null end are left out.

    Returns ``vertex, component``, one row per vertex.
    """
    work_dir(edges.sparkSession)
    edges = edges.select("src", "dst").where("src is not null and dst is not null")
    edges = edges.select(F.greatest("src", "dst").alias("hi"),
                         F.least("src", "dst").alias("lo")).distinct().checkpoint()
    loops = edges.where("hi = lo").select(F.col("hi").alias("vertex"))
    links, seen = edges.where("hi > lo"), None
    while seen != (seen := _digest(links)):
        links = _link_smaller(_link_larger(links)).checkpoint()
    found = links.select(F.col("hi").alias("vertex"), F.col("lo").alias("component"))
    alone = found.select("vertex").union(found.select("component"))
    return (found.unionByName(found.select(F.col("component").alias("vertex"), "component")
                              .distinct())
            .unionByName(loops.join(alone, "vertex", "left_anti")
                         .select("vertex", F.col("vertex").alias("component"))))


def _link_larger(links: DataFrame) -> DataFrame:
    both = links.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        links.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m"))
    return (both.where("v > u").join(least, "u")
            .select(F.col("v").alias("hi"), F.least("u", "m").alias("lo")).distinct())


def _link_smaller(links: DataFrame) -> DataFrame:
    least = links.groupBy("hi").agg(F.min("lo").alias("m"))
    return (links.join(least, "hi").where("lo > m")
            .select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
            .unionByName(least.select("hi", F.col("m").alias("lo"))).distinct())


def _digest(links: DataFrame) -> tuple:
    """Row count and an order-free fingerprint, to tell whether edges changed."""
    h = F.xxhash64("hi", "lo")
    return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(hi, lo))"),
                           F.sum(F.shiftright(h, 20))).first())
