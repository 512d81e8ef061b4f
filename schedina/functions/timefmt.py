"""Sale-time parsing.

Sale times arrive as text ``yyyyMMdd HH:mm:ss`` without a time zone. A value
is read only when, after ``clean``, it has exactly that shape with two-digit
fields and names a real calendar time; anything else is NULL. The result is a
``timestamp_ntz`` so no session time zone can shift it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from schedina.functions.text import clean

SALE_TIME_FORMAT = "yyyyMMdd HH:mm:ss"


_EPOCH = "1970-01-01 00:00:00"


def _has_shape(s: Column) -> Column:
    """``s`` is 14 ASCII digits laid out as yyyyMMdd HH:mm:ss (checked without a regular expression)."""
    return (F.length(s) == 17) & (F.translate(s, "0123456789", "") == F.lit(" ::")) & (
        F.substring(s, 9, 4) == F.concat(F.lit(" "), F.substring(s, 10, 2), F.lit(":"))
    )


def is_sale_time_text(c: str | Column) -> Column:
    """True when the cleaned text has the exact sale-time shape."""
    return _has_shape(clean(c))


def parse_sale_time(c: str | Column) -> Column:
    """Cleaned sale-time text as ``timestamp_ntz``, NULL when unreadable.

    A 17-character value is parsed with an explicit +0000 offset, so the
    session time zone (and its daylight-saving gaps) cannot shift it; the
    instant is then turned into the same wall-clock time without a zone.
    Anything shorter or longer cannot have the two-digit-field shape.
    """
    s = clean(c)
    instant = F.try_to_timestamp(F.concat(s, F.lit(" +0000")), F.lit("yyyyMMdd HH:mm:ss Z"))
    wall = F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.lit(_EPOCH).cast("timestamp_ntz"))
    return F.when(F.length(s) == 17, wall)


def ntz_literal(ts: _dt.datetime) -> Column:
    """A wall-clock time as a ``timestamp_ntz`` literal, independent of any time zone."""
    return F.lit(ts.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def parse_cutoff(text: str) -> _dt.datetime:
    """Parse a cutoff parameter given as ``yyyy-MM-dd HH:mm:ss`` (or ``yyyyMMdd HH:mm:ss``)."""
    t = text.strip()
    for fmt in ("%Y-%m-%d %H:%M:%S", "%Y%m%d %H:%M:%S"):
        try:
            return _dt.datetime.strptime(t, fmt)
        except ValueError:
            continue
    raise ValueError(f"cutoff {text!r} is not a yyyy-MM-dd HH:mm:ss time")
