"""Time buckets of the post pipeline: hours, two-hour slices and their text tags.

All functions take and return Columns; the session time zone must be UTC
(``postflow.session.ensure_utc``) because event times are UTC wall clock.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_HOURS = 2  # posts are processed in two-hour slices starting at even UTC hours
SLICE_TAG_FORMAT = "yyyy-MM-dd-HH"  # slice key in file names and feature rows
GRACE_MINUTES = 45  # a slice's run starts 45 minutes after the slice ends


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_floor(ts) -> Column:
    """Floor a wall-clock time to the hour, as ``timestamp_ntz``."""
    return F.date_trunc("hour", _col(ts)).cast("timestamp_ntz")


def add_hours(ts, hours) -> Column:
    """``ts`` shifted by a whole number of hours (negative goes back)."""
    h = hours if isinstance(hours, Column) else F.lit(int(hours))
    return _col(ts) + F.make_dt_interval(F.lit(0), h)


def add_minutes(ts, minutes) -> Column:
    m = minutes if isinstance(minutes, Column) else F.lit(int(minutes))
    return _col(ts) + F.make_dt_interval(F.lit(0), F.lit(0), m)


def slice_start(ts) -> Column:
    """Start of the two-hour slice holding ``ts``: the time floored to an even UTC hour."""
    t = _col(ts)
    return add_hours(hour_floor(t), -(F.hour(t) % SLICE_HOURS))


def slice_end(ts) -> Column:
    return add_hours(slice_start(ts), SLICE_HOURS)


def slice_deadline(ts) -> Column:
    """When a slice's run starts: slice end plus the grace for late rows."""
    return add_minutes(add_hours(slice_start(ts), SLICE_HOURS), GRACE_MINUTES)


def slice_tag(start) -> Column:
    """Text key of a slice start, ``yyyy-MM-dd-HH``."""
    return F.date_format(_col(start), SLICE_TAG_FORMAT)


def tag_to_start(tag) -> Column:
    """Inverse of :func:`slice_tag`."""
    return F.to_timestamp_ntz(_col(tag), F.lit(SLICE_TAG_FORMAT))


def epoch_micros(ts) -> Column:
    """Microseconds since the epoch of a UTC wall-clock or zoned time."""
    return F.unix_micros(_col(ts).cast("timestamp"))


def hours_between(start, end) -> Column:
    """``end - start`` in hours as a double (negative when end is earlier)."""
    return (epoch_micros(end) - epoch_micros(start)) / F.lit(3_600_000_000.0)


def days_between(start, end) -> Column:
    return (epoch_micros(end) - epoch_micros(start)) / F.lit(86_400_000_000.0)


def as_utc_instant(ntz) -> Column:
    """A UTC wall-clock time as a zoned timestamp (for comparing with arrival times)."""
    return _col(ntz).cast("timestamp")


def parse_wall_clock(text) -> Column:
    """ISO-8601 text to ``timestamp_ntz``; a zone suffix is ignored, bad text gives null."""
    return _col(text).try_cast("timestamp_ntz")
