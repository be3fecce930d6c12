"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.common import materialise


def _toward_least(links: DataFrame) -> DataFrame:
    """Tie each larger neighbour of a node to the least node of its neighbourhood."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _among_lesser(links: DataFrame) -> DataFrame:
    """Tie each node and its lesser neighbours to the least of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    own = least.select("a", F.col("m").alias("b"))
    return links.join(least, "a").filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(own)


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) of every id in ``links`` (a, b) that is not the least of its component.

    Alternates two star operations, each one grouped minimum and one join, until
    every node is tied to the least id of its component.  Self-links and
    repeated or turned links change nothing.
    """
    now = materialise(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                      .distinct(), "links")
    state = None
    while True:
        # Every node tied once, and only to nodes that are not tied themselves: done.
        new = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state:
            return now.select(F.col("a").alias("id"), F.col("b").alias("component"))
        state = new
        now = materialise(_among_lesser(_toward_least(now).distinct()).distinct(), "links")
