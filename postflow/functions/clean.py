"""Cleaning rules for warehouse cells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# The warehouse writes a missing value as this exact text; only whole cells match.
SENTINEL = "<nil>"


def nil_to_null(c) -> Column:
    """Null when the cell is exactly the sentinel, else the value (``a<nil>`` stays)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col == F.lit(SENTINEL), F.lit(None).cast("string")).otherwise(col)


def sentinel_to_null(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Apply :func:`nil_to_null` to every string column (or to ``columns``)."""
    names = columns or [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return df.withColumns({name: nil_to_null(name) for name in names})


def is_blank(c) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.isNull() | (F.trim(col) == "")
