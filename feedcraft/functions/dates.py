"""Date and time column functions that never throw on dirty text.

Spark's ANSI mode makes plain casts fail on a malformed value; feeds here are
dirty by nature, so every parser returns NULL instead.  Where a Spark pattern
is looser than the documented layout (``y`` also takes a two-digit year), a
regular expression pins the layout first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(column: Column | str, pattern: str, layout: str | None = None) -> Column:
    """Text to date by a datetime pattern, optionally only when it matches ``layout`` (a regex)."""
    col = _col(column)
    parsed = F.try_to_date(col, pattern)
    if layout is None:
        return parsed
    return F.when(col.rlike(layout), parsed)


# Month and day with one or two digits, a four-digit year: 4/5/2024, 04/05/2024.
SLASH_DATE_LAYOUT = r"^\d{1,2}/\d{1,2}/\d{4}$"


def parse_slash_date(column: Column | str) -> Column:
    """``M/d/y`` text to date, requiring a four-digit year."""
    return parse_date(column, "M/d/y", SLASH_DATE_LAYOUT)


def expand_short_year(year: Column | str, pivot: int = 20) -> Column:
    """Years below ``pivot`` gain 2000, other years below 100 gain 1900."""
    y = _col(year)
    return F.when(y < pivot, y + 2000).when(y < 100, y + 1900).otherwise(y)


def assemble_date(day: Column | str, month: Column | str, year: Column | str) -> Column:
    """Date from integer day, month and year; NULL when a part is NULL or the date does not exist."""
    d, m, y = _col(day), _col(month), _col(year)
    text = F.format_string("%04d-%02d-%02d", y, m, d)
    ok = d.isNotNull() & m.isNotNull() & y.between(1, 9999)
    return F.when(ok, F.try_to_date(text, "yyyy-MM-dd"))


def wall_clock_format(column: Column | str) -> Column:
    """Timestamp as ``yyyy-MM-dd'T'HH:mm:ss.SSS`` followed by a literal ``Z``."""
    return F.concat(F.date_format(_col(column), "yyyy-MM-dd'T'HH:mm:ss.SSS"), F.lit("Z"))
