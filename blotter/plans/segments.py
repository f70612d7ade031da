"""Street incidents per part of the day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.dates import parse_date
from blotter.functions.labels import day_segment
from blotter.plans import duckdb_sql as sql

STREET = "STREET"


def on_premise(df: DataFrame, premise: str = STREET) -> DataFrame:
    """Rows whose premise description is exactly ``premise`` (case and spaces matter)."""
    return df.where(F.col("premis_desc") == premise)


def day_segment_counts(df: DataFrame, premise: str = STREET) -> DataFrame:
    """Rows at ``premise`` per part of the day, busiest first.

    Works on the enriched table or straight on the raw extracts; only
    ``premis_desc`` and ``time_occ`` are read.  A NULL time is its own group.
    """
    return (
        on_premise(df, premise)
        .groupBy(day_segment("time_occ").alias("segment"))
        .agg(F.count(F.lit(1)).alias("incident_count"))
        .orderBy(F.col("incident_count").desc(), F.col("segment").asc_nulls_first())
    )


def day_segment_counts_by_year(df: DataFrame, premise: str = STREET) -> DataFrame:
    """Rows at ``premise`` per occurrence year and part of the day.

    Shows whether the busiest part of the day shifts over the years; NULL
    years (unparsable dates) and NULL times are groups of their own.
    """
    return (
        on_premise(df, premise)
        .groupBy(
            F.year(parse_date("date_occ")).alias("year"), day_segment("time_occ").alias("segment")
        )
        .agg(F.count(F.lit(1)).alias("incident_count"))
    )


STREET_DAY_SEGMENTS_SQL = f"""
SELECT {sql.segment('time_occ')} AS segment, count(*) AS incident_count
FROM {sql.ENRICHED} WHERE premis_desc = 'STREET' GROUP BY 1 ORDER BY 2 DESC
"""

STREET_DAY_SEGMENTS_RAW_SQL = f"""
SELECT {sql.segment('time_occ')} AS segment, count(*) AS incident_count
FROM {sql.INCIDENTS} WHERE premis_desc = 'STREET' GROUP BY 1 ORDER BY 2 DESC
"""

STREET_DAY_SEGMENTS_BY_YEAR_SQL = f"""
SELECT CAST(year({sql.strict_date('date_occ')}) AS INTEGER) AS year, {sql.segment('time_occ')} AS segment,
       count(*) AS incident_count
FROM {sql.INCIDENTS} WHERE premis_desc = 'STREET' GROUP BY 1, 2
"""
