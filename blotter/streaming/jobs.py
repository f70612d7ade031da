"""Streaming versions of the incident jobs.

Each function takes an arriving stream of raw incident rows (see
``blotter.streaming.io.read_arriving``) and returns the streaming DataFrame
to run; ``run_*`` helpers start it against a sink and return the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.dates import parse_date, parse_timestamp
from blotter.functions.labels import day_segment
from blotter.plans import duckdb_sql as sql
from blotter.plans.incidents import enrich
from blotter.plans.segments import on_premise
from blotter.plans.stations import firearm_located
from blotter.operators.nearest import nearest_sites
from blotter.plans.versions import SLIM_ENRICHED


def enrich_stream(arriving: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Arriving rows typed and given the ZIP of every geocode row at their point.

    A stream-static left join: the geocode table is broadcast (after a size
    check), so arriving rows are enriched where they are read.
    """
    return enrich(arriving, geocodes).select(*SLIM_ENRICHED)


def monthly_counts_stream(arriving: DataFrame) -> DataFrame:
    """Running row count per occurrence (year, month); unparsable dates are one group."""
    d = parse_date("date_occ")
    return arriving.groupBy(F.year(d).alias("year"), F.month(d).alias("month")).agg(
        F.count(F.lit(1)).alias("incident_count")
    )


def street_day_segments_stream(arriving: DataFrame) -> DataFrame:
    """Running count of street rows per part of the day."""
    return (
        on_premise(arriving)
        .groupBy(day_segment("time_occ").alias("segment"))
        .agg(F.count(F.lit(1)).alias("incident_count"))
    )


def late_reports_stream(arriving: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Rows reported more than ``late_after_days`` days after they occurred."""
    rows = arriving.select(
        "dr_no",
        parse_date("date_occ").alias("occurred_on"),
        parse_date("date_rptd").alias("reported_on"),
        "area",
    ).withColumn("delay_days", F.datediff("reported_on", "occurred_on"))
    return rows.where(F.col("delay_days") > late_after_days)


def dedup_reports_stream(arriving: DataFrame) -> DataFrame:
    """Each report number's first arriving row, once.

    Streaming deduplication keeps every number seen in its state; for very
    many numbers run it with the RocksDB state store provider.
    """
    return arriving.select("dr_no", "date_rptd", "status").dropDuplicates(["dr_no"])


def nearest_distance_by_year_stream(arriving: DataFrame, stations: DataFrame) -> DataFrame:
    """Running mean nearest-station distance and pair count per report year."""
    rows = firearm_located(arriving).where(F.col("dr_no").isNotNull())
    pairs = nearest_sites(rows.select("date_rptd", "lat", "lon"), stations, "y", "x", ["prec"])
    return pairs.groupBy(F.year(parse_date("date_rptd")).alias("year")).agg(
        F.avg("distance_km").alias("avg_distance_km"), F.count(F.lit(1)).alias("incident_count")
    )


# Windows are aligned to the epoch (a Thursday); shifting by four days makes
# every week run Monday to Sunday.
MONDAY_OFFSET = "4 days"


def weekly_counts_stream(arriving: DataFrame, lateness: str = "30 days") -> DataFrame:
    """Weekly counts per area on occurrence time (Monday to Sunday), final after ``lateness``.

    A week is emitted once the watermark (latest occurrence seen minus
    ``lateness``) passes its end; rows arriving for a closed week are
    dropped as too late.  Rows without an occurrence date cannot be placed
    in a week and are skipped, as are occurrences dated after their report:
    one such slip would move the watermark and close weeks too early.  Without
    a readable report date, the present is the limit.
    """
    timed = arriving.withColumn("occurred_at", parse_timestamp("date_occ")).where(
        F.col("occurred_at") <= F.coalesce(parse_timestamp("date_rptd"), F.current_timestamp())
    )
    return (
        timed.withWatermark("occurred_at", lateness)
        .groupBy("area", F.window("occurred_at", "7 days", startTime=MONDAY_OFFSET).alias("week"))
        .agg(F.count(F.lit(1)).alias("incident_count"))
        .select(
            "area",
            F.col("week.start").alias("week_start"),
            F.col("week.end").alias("week_end"),
            "incident_count",
        )
    )


_CURRENT_TYPED = (
    "(SELECT {cols}, g.zipcode AS zipcode FROM incident_current i "
    "LEFT JOIN geocodes g ON i.lat = g.lat AND i.lon = g.lon)"
)

STREAM_ENRICH_CURRENT_SQL = (
    f"SELECT {', '.join(SLIM_ENRICHED)} FROM "
    + _CURRENT_TYPED.format(cols=sql.typed_select("i."))
)

STREAM_MONTHLY_COUNTS_SQL = f"""
SELECT CAST(year({sql.strict_date('date_occ')}) AS INTEGER) AS year,
       CAST(month({sql.strict_date('date_occ')}) AS INTEGER) AS month, count(*) AS incident_count
FROM incident_current GROUP BY ALL
"""

STREAM_STREET_DAY_SEGMENTS_SQL = f"""
SELECT {sql.segment('time_occ')} AS segment, count(*) AS incident_count
FROM incident_current WHERE premis_desc = 'STREET' GROUP BY 1
"""

STREAM_LATE_REPORTS_SQL = f"""
SELECT dr_no, occurred_on, reported_on, area, delay_days FROM (
  SELECT dr_no, {sql.strict_date('date_occ')} AS occurred_on, {sql.strict_date('date_rptd')} AS reported_on, area,
         CAST({sql.strict_date('date_rptd')} - {sql.strict_date('date_occ')} AS INTEGER) AS delay_days
  FROM incident_current
) WHERE delay_days > 30
"""

STREAM_NEAREST_DISTANCE_BY_YEAR_SQL = f"""
WITH f AS (SELECT *, row_number() OVER () AS rid FROM incident_current
           WHERE {sql.located()} AND {sql.firearm('weapon_used_cd')} AND dr_no IS NOT NULL),
d AS (SELECT f.rid, f.date_rptd, {sql.haversine('f.lat', 'f.lon', 's.y', 's.x')} AS dist FROM f, {sql.PLACED_STATIONS} s),
m AS (SELECT rid, min(dist) AS dmin FROM d GROUP BY 1)
SELECT CAST(year({sql.strict_date('d.date_rptd')}) AS INTEGER) AS year, avg(d.dist) AS avg_distance_km,
       count(*) AS incident_count
FROM d JOIN m ON d.rid = m.rid AND d.dist = m.dmin GROUP BY 1
"""
