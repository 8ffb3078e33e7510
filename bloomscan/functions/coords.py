"""Degree-minute-second coordinate text to decimal degrees, as column expressions.

Two rules exist because the observation files are read by two kinds of jobs:

* strict (analysis and storage): remove every double quote, split on commas,
  part 1 is latitude and part 2 longitude; each part needs a degree, minute,
  second and hemisphere letter separated by non-digits.
* lenient (hotspot map): split on commas first, drop quotes inside the part,
  accept degree signs, apostrophes or spaces as separators and an optional
  hemisphere letter.

Both give NULL where the text does not match or the seconds are not a number
(``1.2.3``), instead of raising.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hemisphere-required pattern of the analysis jobs (first match in the part).
STRICT_DMS = r"(\d+)\D+(\d+)\D+([\d.]+)\D+([NnSsEeWw])"
# Separator-tolerant pattern of the hotspot map; the letter is optional.
LENIENT_DMS = "(\\d+)[°\\s]+(\\d+)['\\s]+([\\d.]+)[\"\\s]*([NnSsEeWw]?)"


# Marks a part that matched; never part of a coordinate text.
_MATCHED = "\u0001"


def _dms_value(part: Column, pattern: str) -> Column:
    """deg + min/60 + sec/3600 of the first match of ``pattern`` in ``part``.

    One regex pass rewrites a matching part to ``<mark>deg|min|sec|letter``
    (a lazy prefix finds the leftmost match, exactly as a search would); a
    part without a match is left as it was and gives NULL.
    """
    rewritten = F.regexp_replace(part, f"(?s)^.*?{pattern}.*$", f"{_MATCHED}$1|$2|$3|$4")
    fields = F.split(F.substr(rewritten, F.lit(2)), "[|]")
    degrees = F.get(fields, 0).try_cast("double")
    minutes = F.get(fields, 1).try_cast("double")
    seconds = F.get(fields, 2).try_cast("double")
    letter = F.get(fields, 3)
    value = degrees + minutes / 60.0 + seconds / 3600.0
    signed = F.when(letter.isin("S", "s", "W", "w"), -value).otherwise(value)
    return F.when(F.startswith(rewritten, F.lit(_MATCHED)), signed)


def _part(text: Column, index: int) -> Column:
    return F.try_element_at(F.split(text, ","), F.lit(index + 1))


def strict_lat(coords: Column) -> Column:
    """Latitude by the strict rule (first comma part)."""
    return _dms_value(_part(F.regexp_replace(coords, '"', ""), 0), STRICT_DMS)


def strict_lon(coords: Column) -> Column:
    """Longitude by the strict rule (second comma part)."""
    return _dms_value(_part(F.regexp_replace(coords, '"', ""), 1), STRICT_DMS)


def lenient_lat(coords: Column) -> Column:
    """Latitude by the lenient rule (first comma part)."""
    return _dms_value(F.regexp_replace(_part(coords, 0), '"', ""), LENIENT_DMS)


def lenient_lon(coords: Column) -> Column:
    """Longitude by the lenient rule (second comma part)."""
    return _dms_value(F.regexp_replace(_part(coords, 1), '"', ""), LENIENT_DMS)


def _rewrite(part: Column, pattern: str) -> Column:
    return F.regexp_replace(part, f"(?s)^.*?{pattern}.*$", f"{_MATCHED}$1|$2|$3|$4")


def with_coordinates(df, coords: str = "coords", strict: tuple[str, str] | None = ("lat", "lon"),
                     lenient: tuple[str, str] | None = None):
    """Add strict and/or lenient (lat, lon) columns parsed from ``coords``.

    Same values as the column functions above, computed in stages: each
    stage is a projection whose expensive columns are used several times by
    the next, so Spark keeps the stages apart and every regex and split runs
    once per row.  Use this on large tables.
    """
    outputs = []
    stage1 = {}
    if strict:
        stage1["_cs"] = F.split(F.regexp_replace(F.col(coords), '"', ""), ",")
    if lenient:
        stage1["_cl"] = F.split(F.col(coords), ",")
    df = df.withColumns(stage1)
    stage2 = {}
    if strict:
        stage2["_r0"] = _rewrite(F.get(F.col("_cs"), 0), STRICT_DMS)
        stage2["_r1"] = _rewrite(F.get(F.col("_cs"), 1), STRICT_DMS)
        outputs += [("_r0", strict[0]), ("_r1", strict[1])]
    if lenient:
        stage2["_r2"] = _rewrite(F.regexp_replace(F.get(F.col("_cl"), 0), '"', ""), LENIENT_DMS)
        stage2["_r3"] = _rewrite(F.regexp_replace(F.get(F.col("_cl"), 1), '"', ""), LENIENT_DMS)
        outputs += [("_r2", lenient[0]), ("_r3", lenient[1])]
    df = df.withColumns(stage2)
    df = df.withColumns(
        {f"{r}_f": F.when(F.startswith(F.col(r), F.lit(_MATCHED)), F.split(F.substr(F.col(r), F.lit(2)), "[|]"))
         for r, _ in outputs}
    )
    finals = {}
    for r, name in outputs:
        f = F.col(f"{r}_f")
        value = F.get(f, 0).try_cast("double") + F.get(f, 1).try_cast("double") / 60.0 \
            + F.get(f, 2).try_cast("double") / 3600.0
        finals[name] = F.when(F.get(f, 3).isin("S", "s", "W", "w"), -value).otherwise(value)
    temps = [c for c in ("_cs", "_cl") if c in stage1] + [r for r, _ in outputs] + [f"{r}_f" for r, _ in outputs]
    return df.withColumns(finals).drop(*temps)
