"""Reply threads: the root and depth of every post, and per-thread sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.operators.posts import distinct_posts
from postflow.sources.sinks import save


def thread_roots(posts: DataFrame) -> DataFrame:
    """Root hash, depth and completeness of every post, by pointer doubling.

    Posts without a stored parent are the ends of all chains: complete with a null parent,
    else not. Every other post points up, first at its parent. In each round the posts that
    point at a finished one finish with it, and the others take over the pointer of the post
    they point at, which doubles the distance: a chain of length d needs about log2(d) rounds.
    Only unfinished posts are joined and written again. If a round finishes none, all that
    are left lead into a link cycle; these are walked link by link and stop before the first
    repeated post, with ``complete`` false.
    """
    links = save(distinct_posts(posts, ["hash", "parent_hash"]).select("hash", "parent_hash"), "thread_links")
    replies = links.where(F.col("parent_hash").isNotNull())
    moving = replies.join(links.select(F.col("hash").alias("parent_hash")), "parent_hash")
    moving = save(moving.select("hash", F.col("parent_hash").alias("up"), F.lit(1).cast("long").alias("depth")), "thread_steps")
    finished = links.join(moving, "hash", "left_anti").select(
        "hash", F.col("hash").alias("root_hash"), F.lit(0).cast("long").alias("depth"), F.col("parent_hash").isNull().alias("complete")
    )
    finished = save(finished, "thread_roots")
    while not moving.isEmpty():
        ends = finished.select(F.col("hash").alias("up"), "root_hash", F.col("depth").alias("more"), "complete")
        new = save(moving.join(ends, "up").select("hash", "root_hash", (F.col("depth") + F.col("more")).alias("depth"), "complete"), "thread_roots")
        if new.isEmpty():
            finished = finished.unionByName(_walk_cycles(moving.select("hash"), links))
            break
        steps = moving.select(F.col("hash").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"))
        rest = moving.join(new, "hash", "left_anti").join(steps, "up")
        moving = save(rest.select("hash", F.col("next").alias("up"), (F.col("depth") + F.col("more")).alias("depth")), "thread_steps")
        finished = finished.unionByName(new)
    return finished.withColumn("depth", F.col("depth").cast("int"))


def _walk_cycles(starts: DataFrame, posts: DataFrame) -> DataFrame:
    """Roots of posts whose parent links run into a cycle, one link per round.

    Only such posts (rare) are walked. Each row keeps the posts it has visited and
    stops before the first repeated post: that post's predecessor on the walk is
    the root, the links followed are the depth, and the thread is not complete.
    """
    parent = posts.select(F.col("hash").alias("cur"), F.col("parent_hash").alias("step"))
    walk = starts.select("hash", F.col("hash").alias("cur"), F.array("hash").alias("seen"), F.lit(0).alias("depth"))
    done = None
    while True:
        moved = walk.join(parent, "cur", "left")
        stop = F.col("step").isNull() | F.array_contains("seen", F.col("step"))
        ended = moved.where(stop).select(
            "hash", F.col("cur").alias("root_hash"), F.col("depth").cast("int").alias("depth"), F.lit(False).alias("complete")
        )
        done = ended if done is None else done.unionByName(ended)
        walk = (
            moved.where(~stop)
            .select("hash", F.col("step").alias("cur"), F.array_append("seen", F.col("step")).alias("seen"), (F.col("depth") + 1).alias("depth"))
            .checkpoint(eager=True)
        )
        if walk.isEmpty():
            return done.checkpoint(eager=True)
        done = done.checkpoint(eager=True)


def thread_sizes(posts: DataFrame, roots: DataFrame | None = None) -> DataFrame:
    """Per thread root: posts, distinct participants, deepest reply, latest post time."""
    roots = roots if roots is not None else thread_roots(posts)
    p = distinct_posts(posts, ["hash", "fid", "ts"])
    return (
        roots.join(p, "hash")
        .groupBy("root_hash")
        .agg(
            F.count(F.lit(1)).alias("n_posts"),
            F.count_distinct("fid").alias("participants"),
            F.max("depth").cast("int").alias("max_depth"),
            F.max("ts").alias("last_ts"),
            F.bool_and("complete").alias("complete"),
        )
    )
