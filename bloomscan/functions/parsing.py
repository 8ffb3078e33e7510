"""Tolerant text-to-value parsing for landed files and requests.

Every function returns NULL for text it cannot read; nothing raises under
ANSI mode, so a bad row never fails a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
_ISO_DAY = r"^(\d{4})-(\d{2})-(\d{2})( \d{2}:\d{2}:\d{2})?$"
_DAY_FIRST = r"^(\d{1,2})\.(\d{1,2})\.(\d{4})$"
_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"


# White space trimmed from both ends of text values (Java's \\s set).
WHITESPACE = " \t\n\r\f\u000b"


def strip_ws(text: Column) -> Column:
    """Trim leading and trailing white space (spaces, tabs, line breaks)."""
    return F.btrim(text, F.lit(WHITESPACE))


def iso_date(text: Column, with_time: bool = True) -> Column:
    """``yyyy-MM-dd``, optionally (``with_time``) followed by a space and ``HH:mm:ss``.

    Parsing is strict: impossible days (2023-02-29) give NULL.
    """
    day = F.try_to_timestamp(text, F.lit("yyyy-MM-dd"))
    if with_time:
        timed = F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss"))
        day = F.when(F.length(text) == 10, day).otherwise(timed)
        pattern = _ISO_DAY
    else:
        pattern = r"^\d{4}-\d{2}-\d{2}$"
    return F.when(text.rlike(pattern), day).cast("date")


def day_first_date(text: Column) -> Column:
    """``d.M.yyyy`` with one- or two-digit day and month (31.2. gives NULL)."""
    return F.when(text.rlike(_DAY_FIRST), F.try_to_timestamp(text, F.lit("d.M.yyyy"))).cast("date")


def observation_date(text: Column) -> Column:
    """Observation-file dates: ISO day (with optional time) or day-first."""
    t = strip_ws(text)
    return F.coalesce(iso_date(t), day_first_date(t))


# Accepted forecast-request date formats, tried in order: (Spark pattern,
# shape the trimmed text must have).  Day and month may have one or two digits.
REQUEST_DATE_FORMATS = (
    ("d.M.yyyy", r"^\d{1,2}\.\d{1,2}\.\d{4}$"),
    ("yyyy-MM-dd", r"^\d{4}-\d{2}-\d{2}$"),
)


def request_date(text: Column, formats=REQUEST_DATE_FORMATS) -> Column:
    """Forecast-request dates: the first of ``formats`` that reads the trimmed text.

    Each format is tried only on text of its shape and parsed strictly, so
    impossible days (31.2.2026) give NULL.
    """
    t = strip_ws(text)
    return F.coalesce(
        *[F.when(t.rlike(shape), F.try_to_timestamp(t, F.lit(pattern))).cast("date") for pattern, shape in formats]
    )


def severity_level(text: Column) -> Column:
    """Severity 0-3 from text trimmed of spaces and tabs; ``2.0`` reads as 2."""
    t = F.btrim(text, F.lit(" \t"))
    number = F.when(t.rlike(_NUMBER), t.try_cast("double"))
    return F.when(number.isin(0.0, 1.0, 2.0, 3.0), number.cast("int"))


def decimal_text(text: Column) -> Column:
    """Decimal degrees written with a point or a decimal comma."""
    t = F.regexp_replace(strip_ws(text), ",", ".")
    return F.when(t.rlike(_NUMBER), t.try_cast("double"))


def iso_instant(text: Column) -> Column:
    """ISO-8601 instant with ``Z`` or ``+hh:mm`` offset, optional fraction."""
    t = strip_ws(text)
    return F.when(t.rlike(_INSTANT), t.try_cast("timestamp"))
