"""Column expressions over free text and names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code_point_length(text="text") -> Column:
    """Number of Unicode code points; white space and emoji count like any character."""
    return F.length(_col(text)).cast("long")


def is_blank(value) -> Column:
    """True for text that is empty or only white space; null stays null."""
    return _col(value).rlike(r"^\s*$")


def city_key(city="city") -> Column:
    """Normal form of a city name: outer white space removed, inner runs of white space made one
    space, letters lower-cased by the Unicode default mapping; accents stay."""
    trimmed = F.regexp_replace(_col(city), r"^\s+|\s+$", "")
    return F.lower(F.regexp_replace(trimmed, r"\s+", " "))
