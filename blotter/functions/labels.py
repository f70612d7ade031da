"""Labels derived from single columns: parts of the day, descent groups, ages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions._util import col

# Parts of the day as half-open HHMM ranges; every other non-NULL time,
# including 2400 and negative values, is Night.
DAY_SEGMENTS = (
    ("Morning", 500, 1200),
    ("Afternoon", 1200, 1700),
    ("Evening", 1700, 2100),
)
NIGHT = "Night"

# Victim descent codes and the group each one is reported under.
DESCENT_CODES = {
    "White": ("W",),
    "Black": ("B",),
    "Hispanic/Latin/Mexican": ("H", "L", "M"),
    "Unknown": ("A", "C", "D", "F", "G", "I", "J", "K", "O", "P", "S", "U", "V", "X", "Z"),
}

# Victim sex codes that mark a recorded victim.
VICTIM_SEXES = ("F", "M", "X")


def in_time_range(c: Column | str, lo: int, hi: int) -> Column:
    """``lo <= c < hi``; a range with ``lo > hi`` wraps past midnight."""
    c = col(c)
    if lo <= hi:
        return (c >= lo) & (c < hi)
    return (c >= lo) | (c < hi)


def day_segment(hhmm: Column | str) -> Column:
    """Part of the day of an HHMM time; NULL time gives NULL."""
    t = col(hhmm)
    label = None
    for name, lo, hi in DAY_SEGMENTS:
        cond = in_time_range(t, lo, hi)
        label = F.when(cond, name) if label is None else label.when(cond, name)
    return label.when(t.isNotNull(), NIGHT)


def descent_group(code: Column | str, groups: dict = DESCENT_CODES) -> Column:
    """Descent group of a one-letter code; unlisted codes and NULL give NULL."""
    c = col(code)
    label = None
    for name, codes in groups.items():
        cond = c.isin(*codes)
        label = F.when(cond, name) if label is None else label.when(cond, name)
    return label


def has_victim(descent: Column | str, sex: Column | str) -> Column:
    """A recorded victim: a recognised descent group or a sex of F, M or X."""
    return F.coalesce(col(descent).isNotNull() | col(sex).isin(*VICTIM_SEXES), F.lit(False))


def age_band(age: Column | str, width: int = 10, top: int = 90) -> Column:
    """Lower bound of the ``width``-year band; ages from ``top`` up share one band."""
    a = col(age)
    return F.least(F.floor(a / width).cast("int") * width, F.lit(top))
