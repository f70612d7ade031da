"""Cleaning of code and amount columns exported as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions._util import col

# A whole number as the extracts export it: digits, optionally followed by
# '.0' ('102' and '102.0' are both 102).
WHOLE_NUMBER = r"\A([0-9]+)(?:\.0)?\z"


def code_to_int(c: Column | str) -> Column:
    """Code text to an integer; text that is not a whole number gives NULL."""
    return F.regexp_extract(col(c), WHOLE_NUMBER, 1).try_cast("int")


def has_prefix(code: Column | str, prefix: str = "1") -> Column:
    """True when the integer code's decimal text starts with ``prefix``."""
    return col(code).cast("string").startswith(prefix)


def is_firearm(weapon_code_text: Column | str) -> Column:
    """Firearm weapon: the code's integer text starts with '1'.

    This accepts 100-199 and also codes such as 15 or 1000; NULL and text
    that is not a whole number are not firearms.
    """
    return F.coalesce(has_prefix(code_to_int(weapon_code_text), "1"), F.lit(False))


def digits_to_int(c: Column | str) -> Column:
    """Keep only the digits of the text and read them as an integer.

    Meant for whole amounts such as '$52,310'; signs and decimal points are
    dropped too, so '$1,234.50' becomes 123450.  No digit gives NULL.
    """
    return F.regexp_replace(col(c), r"[^0-9]", "").try_cast("int")
