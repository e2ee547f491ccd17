"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.text import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every node that ``edges`` (a, b) links with another one;
    the component is the smallest id in it.  Ids may be of any type with an order.

    Links lead from the larger id to the smaller one.  Two steps alternate until
    every component is a star around its smallest id.  First each node hands its
    larger neighbours on to the smallest node it knows, then it links its smaller
    neighbours with that node.  A chain of n nodes takes about log n rounds,
    whatever the order of its ids.  Every step is written; nothing is collected.
    """
    links = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    while True:
        lowest = stored(links.groupBy(F.col("a").alias("id")).agg(
            F.min("b").alias("component"), F.count(F.lit(1)).alias("n")), "lowest")
        known = lowest.select("id", "component")
        if lowest.where("n > 1").isEmpty() and links.join(known, links.b == known.id, "left_semi").isEmpty():
            return known.unionAll(known.select(F.col("component").alias("id"), "component").distinct())
        links = stored(links.join(known, links.b == known.id, "left").select(
            "a", F.coalesce("component", "b").alias("b")).distinct(), "links")
        known = links.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("component"))
        # A node's link with its smallest neighbour stays; its others move there.
        links = stored(links.join(known, links.a == known.id).select(
            F.when(F.col("b") == F.col("component"), F.col("a")).otherwise(F.col("b")).alias("a"),
            F.col("component").alias("b")).distinct(), "links")
