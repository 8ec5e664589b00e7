"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanpanel.plans.sinks import stored


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of `links` (a, b): two nodes share a root exactly if links join them.

    In each round every node moves to the neighbour that comes first in a
    random but fixed order, or stays, and links are redrawn between the places
    moved to. That removes a fixed share of the nodes on average, whatever the
    graph looks like, so a long chain takes rounds in the logarithm of its
    length. Nodes with very many links are only ever reduced to a minimum.
    Links with a null end are left out. Each round is stored in the shared folder.
    """
    place = lambda c: F.struct(F.xxhash64(F.lit(7), c).alias("turn"), F.col(c).alias("node"))
    links = stored(links.where("a != b").select("a", "b").distinct(), "links")
    moves = []
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        move = both.groupBy("a").agg(F.min(F.least(place("a"), place("b")))["node"].alias("to"))
        moves.append(stored(move.select(F.col("a").alias("node"), F.col("to").alias("root")), "moves"))
        for end in ("a", "b"):
            links = links.join(moves[-1].withColumnRenamed("node", end), end).drop(end).withColumnRenamed("root", end)
        links = stored(links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    if not moves:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = moves[0]
    for move in moves[1:]:
        later = move.select(F.col("node").alias("root"), F.col("root").alias("next"))
        roots = roots.join(later, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
    return roots
