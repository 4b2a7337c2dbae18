"""Connected components of a graph whose nodes are numbers, entirely in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collectra.session import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``edges`` (``a``, ``b``).

    Alternates two steps until nothing changes: every node points its larger
    neighbours, then itself and its smaller neighbours, to the smallest node
    it sees. Chains shorten by a constant factor each time. The smallest
    neighbour is a map-side aggregate, so a node with very many neighbours
    is never gathered in one task. Edges are undirected; loops and repeats
    are allowed, and no edges give no rows.
    """
    links = checkpointed(
        edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct()
    )
    before = None
    while (state := links.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()) != before:
        before = state
        both = links.unionByName(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
        raised = _point_to_smallest(both, "to > node", keep_self=False)
        links = checkpointed(_point_to_smallest(raised, "true", keep_self=True))
    own = links.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
    return links.select("node", F.col("to").alias("component")).unionByName(own)


def _point_to_smallest(links: DataFrame, moved: str, keep_self: bool) -> DataFrame:
    smallest = links.groupBy("node").agg(F.min("to").alias("smallest"))
    smallest = smallest.select("node", F.least("node", "smallest").alias("smallest"))
    out = links.where(moved).join(smallest, "node").select(F.col("to").alias("node"), F.col("smallest").alias("to"))
    if keep_self:
        out = out.unionByName(smallest.select("node", F.col("smallest").alias("to")))
    return out.where("node <> to").distinct()
