"""Landed per-slice feature rows: typing, the per-slice publish gate, category counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postflow.functions.time import tag_to_start

# Decimal text as the feature files write numbers: optional sign, digits, optional fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# Decimal text whose fraction is all zeros, such as '3' or '3.0'.
INTEGRAL_TEXT = r"^[+-]?([0-9]+(\.0*)?|\.0+)$"


def _empty_to_null(c: str) -> F.Column:
    return F.when(F.col(c) == "", F.lit(None).cast("string")).otherwise(F.col(c))


def _integer_part(c: F.Column) -> F.Column:
    """Truncate decimal text toward zero by keeping its sign and integer digits."""
    sign = F.regexp_extract(c, r"^([+-]?)", 1)
    digits = F.regexp_extract(c, r"^[+-]?([0-9]*)", 1)
    return F.concat(sign, F.when(digits == "", F.lit("0")).otherwise(digits)).try_cast("bigint")


def coerce_feature_rows(rows: DataFrame) -> DataFrame:
    """Type every feature row and flag the problems that fail its slice.

    Adds typed ``fid``, ``category``, ``topic``, ``lang``, ``score`` and the flags
    ``null_fid`` (empty fid), ``fractional`` (category or topic not a whole number)
    and ``bad_text`` (fid, category or topic that is not decimal
    text, or beyond the range of a bigint).
    """
    fid, cat, top = (_empty_to_null(c) for c in ("fid", "category", "topic"))

    def is_bad(x: F.Column) -> F.Column:
        return x.isNotNull() & (~x.rlike(DECIMAL_TEXT) | _integer_part(x).isNull())

    def is_fraction(x: F.Column) -> F.Column:
        return x.isNotNull() & x.rlike(DECIMAL_TEXT) & ~x.rlike(INTEGRAL_TEXT)

    return rows.select(
        "slice",
        "hash",
        F.when(fid.rlike(DECIMAL_TEXT), _integer_part(fid)).alias("fid"),
        F.when(cat.rlike(INTEGRAL_TEXT), _integer_part(cat)).alias("category"),
        F.when(top.rlike(INTEGRAL_TEXT), _integer_part(top)).alias("topic"),
        _empty_to_null("lang").alias("lang"),
        _empty_to_null("score").try_cast("double").alias("score"),
        fid.isNull().alias("null_fid"),
        (is_fraction(cat) | is_fraction(top)).alias("fractional"),
        (is_bad(fid) | is_bad(cat) | is_bad(top)).alias("bad_text"),
    )


def slice_status(typed: DataFrame) -> DataFrame:
    """Per slice: stored rows and problem counts; ``passed`` when there are none."""
    return (
        typed.groupBy("slice")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if("null_fid").alias("null_fid"),
            F.count_if("fractional").alias("fractional"),
            F.count_if("bad_text").alias("bad_text"),
        )
        .withColumn("passed", (F.col("null_fid") + F.col("fractional") + F.col("bad_text")) == 0)
    )


def feature_coercion_errors(rows: DataFrame) -> DataFrame:
    """Slices that cannot be published, with their row count and problem counts."""
    return slice_status(coerce_feature_rows(rows)).where(~F.col("passed")).drop("passed")


FEATURE_COLUMNS = ["slice", "hash", "fid", "category", "topic", "lang", "score"]


def publishable_features(rows: DataFrame, slice_tag: str | None = None) -> DataFrame:
    """Typed rows of every slice that converts cleanly; repeated rows are kept as landed.

    A slice is all-or-nothing: its status comes from one aggregate per slice and is
    joined back (a semi join on the small per-slice table).
    """
    if slice_tag is not None:
        rows = rows.where(F.col("slice") == slice_tag)
    typed = coerce_feature_rows(rows)
    passing = slice_status(typed).where("passed").select("slice")
    return typed.join(passing, "slice", "left_semi").select(*FEATURE_COLUMNS)


def category_slice_counts(rows: DataFrame, slice_tag: str | None = None) -> DataFrame:
    """Distinct published posts per slice and non-null category."""
    return (
        publishable_features(rows, slice_tag)
        .where(F.col("category").isNotNull())
        .groupBy("slice", "category")
        .agg(F.count_distinct("hash").alias("num_casts"))
    )


def category_daily_trend(slice_counts: DataFrame) -> DataFrame:
    """Daily published posts per category with a trailing seven-day mean.

    Every day between the first and last published day is listed for every
    category (zeros filled): the day range is two scalars, expanded per category
    with ``sequence``; the trailing window runs per category over that range.
    """
    daily = slice_counts.groupBy("category", F.to_date(tag_to_start("slice")).alias("day")).agg(
        F.sum("num_casts").alias("n_posts")
    )
    lo, hi = daily.agg(F.min("day"), F.max("day")).first()
    if lo is None:
        return daily.select("category", "day", "n_posts", F.lit(None).cast("double").alias("avg7"))
    grid = daily.select("category").distinct().select(
        "category", F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("day")
    )
    w = Window.partitionBy("category").orderBy("day").rowsBetween(-6, Window.currentRow)
    filled = grid.join(daily, ["category", "day"], "left").withColumn(
        "n_posts", F.coalesce("n_posts", F.lit(0)).cast("bigint")
    )
    return filled.select("category", "day", "n_posts", (F.sum("n_posts").over(w) / F.lit(7.0)).alias("avg7"))
