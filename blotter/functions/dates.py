"""Parsing of the extracts' date text and calendar parts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions._util import col

# How the extracts write dates: two-digit month and day, 12-hour clock.
DATE_FORMAT = "MM/dd/yyyy hh:mm:ss a"


def parse_timestamp(c: Column | str, fmt: str = DATE_FORMAT) -> Column:
    """Parse date text strictly; '12:00:00 AM' is midnight.

    Text in any other shape (such as an unpadded '1/8/2015 12:00:00 AM') and
    NULL give NULL instead of failing the job.
    """
    return F.try_to_timestamp(col(c), F.lit(fmt))


def parse_date(c: Column | str, fmt: str = DATE_FORMAT) -> Column:
    """Parse date text strictly to a calendar date (NULL when it does not parse)."""
    return F.to_date(parse_timestamp(c, fmt))


def with_calendar(df: DataFrame, date_col: str, prefix: str = "") -> DataFrame:
    """Add integer ``year`` and ``month`` columns of a date column."""
    d = F.col(date_col)
    return df.withColumns({f"{prefix}year": F.year(d), f"{prefix}month": F.month(d)})
