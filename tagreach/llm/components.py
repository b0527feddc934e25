"""Connected components of a graph of ids, by alternating star contractions.

Every step replaces edges by edges to a smallest neighbour, so the edge table
never grows beyond its first size and no group is ever gathered in one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagreach.llm.tables import Stage


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _star(neighbours: DataFrame, only_larger: bool) -> DataFrame:
    """Tie the neighbours of each id to the smallest id around it."""
    least = neighbours.groupBy("u").agg(F.min("v").alias("m")).select(
        "u", F.least("u", "m").alias("m"))
    tied = neighbours.join(least, "u")
    if only_larger:
        out = tied.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        out = tied.select(F.col("v").alias("u"), F.col("m").alias("v")).union(
            least.select("u", F.col("m").alias("v")))
    return out.where("u != v").distinct()


def components(edges: DataFrame, stage: Stage) -> DataFrame:
    """Map every id on an edge ``(u, v)`` to the smallest id of its component.

    Returns ``id`` and ``root``; ids without an edge are absent, and so are the
    roots themselves.
    """
    edges = stage.keep(edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                       .where("u != v").distinct())
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("root"))
        seen = state
        large = _star(_both_ways(edges), only_larger=True)
        edges = stage.keep(_star(large.select(F.greatest("u", "v").alias("u"),
                                              F.least("u", "v").alias("v")), only_larger=False))
