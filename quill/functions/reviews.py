"""Parsing of the review export's text fields.

``helpful`` holds votes as text such as ``[2, 13]``; ``reviewTime`` ends in a four-digit
year (``09 3, 2009``).  Malformed values give NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A bracketed pair of non-negative integers, comma separated, spaces allowed around it.
HELPFUL_PATTERN = r"^\[ *([0-9]+) *, *([0-9]+) *\]\z"
# Four ASCII digits at the very end of the string (``\\z``: no trailing line break).
YEAR_SUFFIX_PATTERN = r"[0-9]{4}\z"


def _vote(c: Column, group: int) -> Column:
    matched = c.rlike(HELPFUL_PATTERN)
    digits = F.regexp_extract(c, HELPFUL_PATTERN, group)
    return F.when(matched, digits.try_cast("bigint"))


def helpful_votes(c: Column) -> Column:
    """First integer of a well-formed ``[helpful, total]`` pair, else NULL."""
    return _vote(c, 1)


def total_votes(c: Column) -> Column:
    """Second integer of a well-formed ``[helpful, total]`` pair, else NULL."""
    return _vote(c, 2)


def votes_parse(c: Column) -> Column:
    """Both votes, NULL unless both parse (an overflowing number counts as malformed)."""
    h, t = helpful_votes(c), total_votes(c)
    return F.when(h.isNotNull() & t.isNotNull(), F.struct(h.alias("helpful"), t.alias("total")))


def review_year(c: Column) -> Column:
    """Year from the last four characters of ``reviewTime`` when they are digits."""
    return F.when(c.rlike(YEAR_SUFFIX_PATTERN), F.substring(c, -4, 4).cast("int"))


def epoch_day(c: Column) -> Column:
    """UTC calendar day of an epoch-seconds column, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(c / F.lit(86400)).cast("int"))


def epoch_seconds_ntz(c: Column) -> Column:
    """Seconds since 1970-01-01 of a ``timestamp_ntz`` column, as a double."""
    origin = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", origin, c) / F.lit(1_000_000.0)


def rating(c: Column) -> Column:
    """Star rating with NaN treated as missing."""
    return F.nanvl(c, F.lit(None).cast("double"))
