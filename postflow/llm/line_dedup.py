"""Drop lines that an earlier document already holds, with DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.sources.sinks import save

WHITE_SPACE = " \t\n\u000b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """A line without white space at its ends and with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), UPPER, LOWER)


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Remove lines found in several documents from all but the one with the smallest id.

    A line counts if its key has at least ``min_chars`` characters. Within the document that
    keeps it, repeats of a line stay. ``text`` holds the lines left, joined by a newline;
    ``n_lines`` and ``n_dropped`` (long) are added and replace columns of that name.

    A null or empty text is one empty line; a null text stays null. Rows with equal ids are
    one document, each row cleaned on its own. Rows without an id neither claim lines nor
    lose any. Only hashes and positions are shuffled to find the lines, pre-aggregated by
    line, so a line that most documents hold costs no more than others.
    """
    docs = docs.drop("n_lines", "n_dropped")
    lines = (
        docs.where("doc_id is not null")
        # Hashed before the lines are exploded, or every line would hash the whole text.
        .select("doc_id", F.xxhash64("text").alias("text_hash"), F.split("text", "\n", -1).alias("lines"))
        .select("doc_id", "text_hash", F.posexplode("lines").alias("pos", "line"))
        .select("doc_id", "text_hash", "pos", line_key(F.col("line")).alias("key"))
        .where(F.char_length("key") >= min_chars)
        # Two hashes of 96 bits together: lines that only look equal are not to be expected.
        .select("doc_id", "text_hash", "pos", F.xxhash64("key").alias("h1"), F.hash("key").alias("h2"))
    )
    holders = lines.groupBy("h1", "h2").agg(F.min("doc_id").alias("keeper"), F.max("doc_id").alias("last"))
    # Written first: the join below can then split the rows of a line that very many documents hold.
    repeated = save(holders.where("keeper < last").select("h1", "h2", "keeper"), "repeated_lines")
    dropped = (
        lines.join(repeated, ["h1", "h2"])
        .where("doc_id > keeper")
        .groupBy(F.col("doc_id").alias("drop_id"), F.col("text_hash").alias("drop_hash"))
        .agg(F.collect_set("pos").alias("drop_lines"))
    )
    all_lines = F.split(F.coalesce("text", F.lit("")), "\n", -1)
    joined = docs.join(dropped, (docs.doc_id == dropped.drop_id) & (F.xxhash64(docs.text) == dropped.drop_hash), "left")
    return (
        joined.withColumns({
            "n_lines": F.size(all_lines).cast("long"),
            "n_dropped": F.coalesce(F.size("drop_lines"), F.lit(0)).cast("long"),
            "text": F.when(F.col("drop_lines").isNull(), F.col("text")).otherwise(_without_lines(all_lines, F.col("drop_lines"))),
        })
        .select(*[F.col(f"`{c}`") for c in docs.columns], "n_lines", "n_dropped")
    )


def _without_lines(lines: Column, positions: Column) -> Column:
    """The lines that do not stand at ``positions``, joined by a newline.

    The lines are bound as the one element of an array: the inner function then refers to them
    and not to the expression they come from, which would be computed anew for every line.
    """

    def join(bound: Column) -> Column:
        kept = F.array_sort(F.array_except(F.sequence(F.lit(0), F.size(bound) - 1), positions))
        return F.array_join(F.transform(kept, lambda i: F.get(bound, i)), "\n")

    return F.transform(F.array(lines), join)[0]


def line_report(docs: DataFrame) -> DataFrame:
    """Per document: its lines, how many were dropped, and a SHA-256 digest of what is left."""
    kept = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return drop_repeated_lines(docs.select("doc_id", "text")).select("doc_id", "n_lines", "n_dropped", kept.alias("kept_sha256"))
