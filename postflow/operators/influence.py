"""Influence of authors that spreads through reactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.operators.posts import distinct_posts
from postflow.sources.sinks import save

DAMPING = 0.85


def support_weights(posts: DataFrame, reactions: DataFrame) -> DataFrame:
    """How many reactions each ``supporter`` gave to posts of each ``author`` (``weight``), own posts left out.

    A like and a recast of one post are two; repeated deliveries count once. Repeats are removed
    before the join, so a viral post meets the join with one row for each user and kind.
    """
    given = reactions.select(F.col("target_hash").alias("hash"), F.col("fid").alias("supporter"), "reaction_type").distinct()
    authors = distinct_posts(posts, ["hash", "fid"]).select("hash", F.col("fid").alias("author"))
    return given.join(authors, "hash").where("supporter != author").groupBy("supporter", "author").agg(F.count(F.lit(1)).alias("weight"))


def author_influence(weights: DataFrame, tolerance: float = 0.001, max_rounds: int = 200) -> DataFrame:
    """Influence of everyone who supports or is supported, adding up to 1.

    Each round, all hand on ``DAMPING`` of their influence to those they support, in proportion to
    the weights, and what is held by people who support nobody goes to all alike. Rounds go on
    until no value can be off by more than ``tolerance`` of itself. A round moves one row for each
    person; the links stay where the first round has put them, and its result is written to the
    shared folder, so a lost executor costs one round.
    """
    weights = save(weights, "support")
    ends = F.explode(F.array(F.struct(F.col("supporter").alias("fid"), F.lit(0).alias("supported")), F.struct(F.col("author").alias("fid"), F.lit(1).alias("supported"))))
    supporters = weights.select(ends.alias("end")).select("end.*").groupBy("fid").agg(F.sum("supported").alias("supporters"))
    given = weights.groupBy(F.col("supporter").alias("fid")).agg(F.sum("weight").alias("given"))
    people = save(supporters.join(given, "fid", "left"), "people")
    n = people.count()
    ranks = people.select("*", F.lit(1.0 / max(n, 1)).alias("influence"))
    # Kept by supporter, so that the joins below need not move the links again.
    links = weights.select("supporter", "author", "weight").repartition("supporter").persist()
    try:
        for _ in range(max_rounds if n else 0):
            idle = ranks.where("given is null").agg(F.coalesce(F.sum("influence"), F.lit(0.0))).first()[0]
            handed = (
                links.join(ranks.select(F.col("fid").alias("supporter"), (F.col("influence") / F.col("given")).alias("each")), "supporter")
                .groupBy(F.col("author").alias("fid")).agg(F.sum(F.col("each") * F.col("weight")).alias("handed"))
            )
            new = F.lit((1 - DAMPING) / n + DAMPING * idle / n) + DAMPING * F.coalesce("handed", F.lit(0.0))
            ranks = ranks.withColumnRenamed("influence", "before").join(handed, "fid", "left").withColumn("influence", new)
            ranks = save(ranks.drop("handed"), "influence")
            change = ranks.agg(F.max(F.abs(F.col("influence") - F.col("before")) / F.col("influence"))).first()[0]
            ranks = ranks.drop("before")
            # What is still to come shrinks by DAMPING a round, so it adds up to this much of the last change.
            if change * DAMPING / (1 - DAMPING) <= tolerance:
                break
    finally:
        links.unpersist()
    return ranks.select("fid", "influence", F.col("supporters").cast("bigint").alias("supporters"))
