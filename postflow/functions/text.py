"""Text statistics and tokens as column expressions (JVM-side, no UDF)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace, the characters Python's str.split() separates words on.
WHITESPACE = r"\t\n\x0b\x0c\r\x1c-\x1f \u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORD = f"[^{WHITESPACE}]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def words(text) -> Column:
    """Maximal runs of non-whitespace characters (empty array for null text)."""
    t = F.coalesce(_col(text), F.lit(""))
    return F.filter(F.split(t, f"[{WHITESPACE}]+"), lambda w: w != "")


def n_chars(text) -> Column:
    return F.char_length(F.coalesce(_col(text), F.lit(""))).cast("int")


def n_words(text) -> Column:
    return F.size(words(text)).cast("int")


def n_urls(text) -> Column:
    return F.size(F.filter(words(text), lambda w: w.startswith("http://") | w.startswith("https://"))).cast("int")


def n_mentions(text) -> Column:
    return F.size(F.filter(words(text), lambda w: w.rlike(r"^@[\p{L}\p{N}]"))).cast("int")


def n_lines(text) -> Column:
    t = F.coalesce(_col(text), F.lit(""))
    return F.when(t == "", F.lit(0)).otherwise(F.size(F.split(t, "\n", -1))).cast("int")


def has_letters(text) -> Column:
    return F.coalesce(_col(text).rlike(r"\p{L}"), F.lit(False))


def word_tokens(text) -> Column:
    """Lower-cased words with surrounding punctuation removed, empty ones dropped."""
    cleaned = F.transform(words(F.lower(_col(text))), lambda w: F.regexp_replace(w, r"^[^\p{L}\p{N}@#]+|[^\p{L}\p{N}]+$", ""))
    return F.filter(cleaned, lambda w: w != "")


def char_ngrams(text, n: int = 3) -> Column:
    """Character n-grams of each lower-cased word padded with spaces (word-boundary aware)."""
    padded = F.transform(word_tokens(text), lambda w: F.concat(F.lit(" "), w, F.lit(" ")))
    return F.flatten(
        F.transform(
            padded,
            lambda w: F.transform(
                F.sequence(F.lit(1), F.greatest(F.char_length(w) - n + 1, F.lit(1))),
                lambda i: F.substring(w, i, n),
            ),
        )
    )
