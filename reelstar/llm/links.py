"""Connected components of very large link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstar.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node, as ``node`` and ``component``.

    ``links`` has the id columns ``a`` and ``b``. Links are rewired in alternating steps, first
    larger then smaller neighbours to a node's smallest one, until every component is a star
    around its smallest node. Each step is cut off by a checkpoint in the shared folder.
    """
    shared_dir(links.sparkSession)
    edges = _directed(links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")))
    state = None
    while True:
        edges = edges.checkpoint()
        before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if before == state:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
            )
        edges = _small_star(_large_star(edges))


def _directed(edges: DataFrame) -> DataFrame:
    return edges.where(F.col("high") > F.col("low")).distinct()


def _lowest(edges: DataFrame, node: str, neighbour: str) -> DataFrame:
    """Smallest neighbour of each node; rebalanced so that a join may split a node with very many."""
    found = edges.groupBy(F.col(node).alias("centre")).agg(F.min(neighbour).alias("lowest"))
    return found.hint("rebalance")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("high", "low").unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    lowest = _lowest(both, "high", "low").select("centre", F.least("centre", "lowest").alias("lowest"))
    larger = both.where(F.col("low") > F.col("high"))
    return larger.join(lowest, F.col("high") == F.col("centre")).select(F.col("low").alias("high"), F.col("lowest").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    joined = edges.join(_lowest(edges, "high", "low"), F.col("high") == F.col("centre"))
    end = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(F.col("low"))
    return _directed(joined.select(end.alias("high"), F.col("lowest").alias("low")))
