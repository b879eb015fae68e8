"""Connected components of a graph given as pairs of numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandscope.llm.frames import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest number each number can reach over ``links`` (columns ``a`` and ``b``).

    Returns ``node`` and ``component`` for every number that has a link.
    Alternating steps hang each node's larger neighbours, then its smaller
    ones, on the smallest neighbour, until every component is a star.  A step
    is a grouped minimum and a join on the node, so no task holds a node's
    neighbours together, and each step is written to shared storage.
    """
    edges = materialize(
        links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links"
    )
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        hung = both.join(smallest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        hung = materialize(hung, "large-star")
        smallest = hung.groupBy("u").agg(F.min("v").alias("m"))
        moved = hung.join(smallest, "u").select(F.greatest("v", "m").alias("x"), F.col("m").alias("v"), "u")
        edges = (
            moved.select(F.explode(F.array(F.struct("u", "v"), F.struct(F.col("x").alias("u"), "v"))).alias("e"))
            .select("e.u", "e.v")
            .where("u != v")
            .distinct()
        )
        edges = materialize(edges, "small-star")
        new_state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if new_state == state:
            break
        state = new_state
    roots = edges.select(F.col("v").alias("node")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )
