"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.sources.sinks import save


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches.

    ``links`` has long columns ``a`` and ``b``; direction, repeats and loops do not matter, nor
    do null ends, which link nothing. Returns ``node`` and ``component``, one row for each node
    that reaches a smaller one. Large and small stars alternate until nothing changes, which takes
    about log(nodes) rounds; a node's links are only ever reduced to their minimum, never
    gathered, and each round is written to the shared folder.
    """
    links = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).where("a is not null and b is not null and a != b")
    links = save(links.distinct(), "links")
    before = None
    while (now := links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()) != before:
        before = now
        # Large stars: every larger neighbour of a node moves to the smallest one around it.
        both = links.union(links.select("other", "node"))
        nearest = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
        moved = both.where("other > node").join(nearest, "node").select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()
        # Small stars: a node and its smaller neighbours all move to the smallest of them.
        moved = save(moved, "links")
        nearest = moved.groupBy("node").agg(F.min("other").alias("least"))
        rest = moved.join(nearest, "node").where("other != least").select(F.col("other").alias("node"), F.col("least").alias("other"))
        links = save(rest.union(nearest.select("node", F.col("least").alias("other"))).distinct(), "links")
    return links.select("node", F.col("other").alias("component"))
