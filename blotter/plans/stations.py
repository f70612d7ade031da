"""Distances from firearm incidents to police stations.

The station table is small and fixed (one row per division), so station
lists are computed once and shipped with the tasks: incidents are measured
where they are read and never shuffled to meet a station.  Only the final
aggregates shuffle, after partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.codes import is_firearm
from blotter.functions.dates import parse_date
from blotter.functions.geo import haversine_km, is_located
from blotter.operators.joins import lookup
from blotter.operators.nearest import (
    least_distance,
    nearest_sites,
    pair_with_sites,
    with_site_distances,
)
from blotter.operators.ranking import fill_missing
from blotter.plans import duckdb_sql as sql
from blotter.plans.calendar import ARREST_STATUSES

STATION_KEEP = ("prec", "division")
SAMPLE_COLUMNS = ("dr_no", "date_rptd", "area", "crm_cd", "weapon_used_cd", "lat", "lon")


def firearm_located(df: DataFrame) -> DataFrame:
    """Rows with a position and a firearm weapon code."""
    return df.where(is_located() & is_firearm("weapon_used_cd"))


def _report_year():
    return F.year(parse_date("date_rptd"))


def assigned_station_per_incident(
    history: DataFrame, stations: DataFrame, strategy: str | None = None
) -> DataFrame:
    """Each located firearm row with every station of its own area and the distance.

    Rows whose area has no station drop out.  ``strategy`` picks how the
    area-to-precinct join runs (see ``blotter.operators.joins.lookup``).
    """
    rows = firearm_located(history).select("dr_no", "date_rptd", "area", "lat", "lon")
    own = stations.select(
        F.col("prec").alias("area"), "division", F.col("y").alias("_s_lat"), F.col("x").alias("_s_lon")
    )
    paired = lookup(rows, own, ["area"], "inner", strategy)
    return paired.select(
        "dr_no",
        _report_year().alias("report_year"),
        "area",
        "division",
        haversine_km("lat", "lon", "_s_lat", "_s_lon").alias("distance_km"),
    )


def assigned_station_distance(
    history: DataFrame, stations: DataFrame, by: str = "year", strategy: str | None = None
) -> DataFrame:
    """Mean distance to the own station and the number of paired rows.

    ``by='year'`` groups by report year (rows without one are left out) and
    orders by year; ``by='division'`` groups by station division and orders
    by count, largest first.
    """
    paired = assigned_station_per_incident(history, stations, strategy)
    stats = [F.avg("distance_km").alias("avg_distance_km"), F.count("dr_no").alias("incident_count")]
    if by == "year":
        return (
            paired.where(F.col("report_year").isNotNull())
            .groupBy(F.col("report_year").alias("year"))
            .agg(*stats)
            .orderBy("year")
        )
    if by == "division":
        return paired.groupBy("division").agg(*stats).orderBy(
            F.col("incident_count").desc(), "division"
        )
    raise ValueError("by must be 'year' or 'division'")


def nearest_station_per_incident(history: DataFrame, stations: DataFrame) -> DataFrame:
    """Each located firearm row (with a report number) and its nearest station(s)."""
    rows = firearm_located(history).where(F.col("dr_no").isNotNull())
    found = nearest_sites(
        rows.select("dr_no", "date_rptd", "lat", "lon"), stations, "y", "x", STATION_KEEP
    )
    return found


def nearest_station_distance(
    history: DataFrame, stations: DataFrame, by: str = "year"
) -> DataFrame:
    """Mean nearest-station distance and pair count per report year or precinct.

    Equally near stations each count the row.  ``by='year'`` keeps a NULL
    report year as a group and orders by year; ``by='precinct'`` groups by
    the nearest station's precinct, largest count first.
    """
    pairs = nearest_station_per_incident(history, stations)
    stats = [F.avg("distance_km").alias("avg_distance_km"), F.count(F.lit(1)).alias("incident_count")]
    if by == "year":
        return pairs.groupBy(_report_year().alias("year")).agg(*stats).orderBy(
            F.col("year").asc_nulls_first()
        )
    if by == "precinct":
        return pairs.groupBy(F.col("prec").alias("precinct")).agg(*stats).orderBy(
            F.col("incident_count").desc(), "precinct"
        )
    raise ValueError("by must be 'year' or 'precinct'")


def station_closure_impact(history: DataFrame, stations: DataFrame) -> DataFrame:
    """Per station, the firearm rows it is nearest to and how much farther the next station is.

    Equally near stations each serve a row, which then has no extra way.  The
    mean is NULL for a station that serves no row or is the only one.  Every row
    measures all stations once, where it is read, and keeps the two least
    distances.
    """
    measured = with_site_distances(firearm_located(history).select("lat", "lon"), stations, "y", "x", ("fid",))
    ordered = measured.withColumn("_ordered", F.array_sort(F.transform("_sites", lambda s: s["distance_km"])))
    nearest = F.filter("_sites", lambda s: s["distance_km"] == F.get("_ordered", F.lit(0)))
    extra = F.get("_ordered", F.lit(1)) - F.get("_ordered", F.lit(0))
    served = ordered.select(F.inline(nearest), extra.alias("extra")).groupBy("fid").agg(
        F.count("*").alias("served_rows"), F.avg("extra").alias("avg_extra_km")
    )
    found = fill_missing(stations, served, ["fid"], "served_rows", {"served_rows": 0})
    return found.select("x", "y", "prec", "division", "served_rows", "avg_extra_km")


def incident_station_pairs(history: DataFrame, stations: DataFrame) -> DataFrame:
    """Every located firearm row paired with every station and the distance."""
    rows = firearm_located(history).select("dr_no", "lat", "lon")
    return pair_with_sites(rows, stations, "y", "x", STATION_KEEP)


def with_nearest_km(df: DataFrame, stations: DataFrame, out_col: str = "nearest_km") -> DataFrame:
    """Add the least distance from each row to any positioned station."""
    measured = with_site_distances(df, stations, "y", "x", ())
    return measured.withColumn(out_col, least_distance(F.col("_sites"))).drop("_sites")


def nearest_vs_assigned_mismatch(history: DataFrame, stations: DataFrame) -> DataFrame:
    """Per area: located firearm rows, and those nearer to another station than their own.

    A row mismatches when its nearest station is strictly nearer than the
    nearest station of its own area, or when its area has no station.
    """
    measured = with_site_distances(
        firearm_located(history).select("area", "lat", "lon"), stations, "y", "x", ("prec",)
    )
    own = F.filter("_sites", lambda m: m["prec"] == F.col("area"))
    nearest, assigned = least_distance(F.col("_sites")), least_distance(own)
    mismatch = assigned.isNull() | (nearest < assigned)
    return measured.groupBy("area").agg(
        F.count(F.lit(1)).alias("firearm_rows"),
        F.count_if(F.coalesce(mismatch, F.lit(False))).alias("mismatched_rows"),
    )


def distance_bands_to_nearest_station(history: DataFrame, stations: DataFrame) -> DataFrame:
    """Located firearm rows per whole-kilometre band of nearest-station distance."""
    rows = with_nearest_km(firearm_located(history).select("lat", "lon"), stations)
    return rows.groupBy(F.floor("nearest_km").cast("int").alias("band_km")).agg(
        F.count(F.lit(1)).alias("incident_count")
    )


def assigned_and_nearest_distance_by_year(history: DataFrame, stations: DataFrame) -> DataFrame:
    """Per report year: located firearm rows, mean distance to the own station and to the nearest.

    Both distances come from one measurement of every station per row (the
    station list shipped with the tasks), so no join is needed.  A row whose
    area has no station has no own-station distance and is left out of that
    mean only.  Rows without a report year form their own group.
    """
    measured = with_site_distances(
        firearm_located(history).select("date_rptd", "area", "lat", "lon"), stations, "y", "x", ("prec",)
    )
    own = least_distance(F.filter("_sites", lambda m: m["prec"] == F.col("area")))
    nearest = least_distance(F.col("_sites"))
    return (
        measured.select(_report_year().alias("year"), own.alias("_own"), nearest.alias("_near"))
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("incident_count"),
            F.avg("_own").alias("avg_assigned_km"),
            F.avg("_near").alias("avg_nearest_km"),
        )
        .orderBy(F.col("year").asc_nulls_first())
    )


def approx_distance_quantiles_by_division(
    history: DataFrame, stations: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Median and 90th percentile distance to the own station, per division.

    ``percentile_approx`` returns observed distances whose rank is within
    ``1/accuracy`` of the exact rank, from a bounded summary per division.
    """
    paired = assigned_station_per_incident(history, stations)
    q = F.percentile_approx("distance_km", [0.5, 0.9], accuracy)
    return (
        paired.groupBy("division")
        .agg(F.count("distance_km").alias("pairs"), q.alias("_q"))
        .select("division", "pairs", F.col("_q")[0].alias("p50_km"), F.col("_q")[1].alias("p90_km"))
    )


def area_monthly_dashboard(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Per area and occurrence month: incidents, firearm and arrest counts, mean nearest distance.

    Rows without an occurrence date are left out.  The nearest distance is
    computed only for located firearm rows.
    """
    d = parse_date("date_occ")
    firearm = is_firearm("weapon_used_cd")
    dated = incidents.select(
        "area", "status", "lat", "lon", d.alias("occurred_on"), firearm.alias("firearm")
    ).where(F.col("occurred_on").isNotNull())
    measured = with_site_distances(
        dated, stations, "y", "x", (), where=F.col("firearm") & is_located()
    ).withColumn("nearest_km", least_distance(F.col("_sites")))
    nearest = F.col("nearest_km")
    return (
        measured.drop("_sites").groupBy(
            "area", F.year("occurred_on").alias("year"), F.month("occurred_on").alias("month")
        )
        .agg(
            F.count(F.lit(1)).alias("incidents"),
            F.count_if("firearm").alias("firearm_incidents"),
            F.count_if(F.col("status").isin(*ARREST_STATUSES)).alias("arrests"),
            F.avg(nearest).alias("avg_nearest_km"),
        )
    )


def firearm_incident_sample(
    history: DataFrame, fraction: float = 0.001, seed: int = 42
) -> DataFrame:
    """A repeatable Bernoulli sample of located firearm rows, values unchanged.

    The same input, layout and seed give the same rows.
    """
    return firearm_located(history).select(*SAMPLE_COLUMNS).sample(
        withReplacement=False, fraction=fraction, seed=seed
    )


def firearm_incident_sample_by_area(history: DataFrame, one_in: int = 1000, seed: int = 42) -> DataFrame:
    """From each area, one in ``one_in`` of its located firearm rows at random, rounded up.

    Rows without an area are an area of their own.  Every row draws a number
    and the lowest ones of an area are taken.  Only rows that draw a number
    under about three times the area's share are ranked, so the ranking never
    sees a whole area; that fewer than needed do so has odds under 1 in 10^12.
    """
    rows = firearm_located(history).select(*SAMPLE_COLUMNS)
    sizes = rows.groupBy(F.col("area").alias("_area")).agg(F.count(F.lit(1)).alias("_n"))
    sizes = sizes.withColumn("_take", F.ceil(F.col("_n") / one_in))
    drawn = rows.withColumn("_draw", F.rand(seed)).join(sizes, F.col("area").eqNullSafe(F.col("_area")))
    low = drawn.where(F.col("_draw") * F.col("_n") < 3 * F.col("_take") + 30)
    place = F.row_number().over(Window.partitionBy("area").orderBy("_draw"))
    return low.withColumn("_place", place).where(F.col("_place") <= F.col("_take")).select(*SAMPLE_COLUMNS)


_ASSIGNED = (
    f"(SELECT f.dr_no, CAST(year(f.rptd) AS INTEGER) AS report_year, f.area, s.division, "
    f"{sql.haversine('f.lat', 'f.lon', 's.y', 's.x')} AS distance_km "
    f"FROM {sql.FIREARM_HISTORY} f JOIN police_stations s ON s.prec = f.area)"
)

ASSIGNED_STATION_PER_INCIDENT_SQL = f"SELECT * FROM {_ASSIGNED}"

ASSIGNED_STATION_DISTANCE_BY_YEAR_SQL = f"""
SELECT report_year AS year, avg(distance_km) AS avg_distance_km, count(dr_no) AS incident_count
FROM {_ASSIGNED} WHERE report_year IS NOT NULL GROUP BY 1 ORDER BY 1
"""

ASSIGNED_STATION_DISTANCE_BY_DIVISION_SQL = f"""
SELECT division, avg(distance_km) AS avg_distance_km, count(dr_no) AS incident_count
FROM {_ASSIGNED} GROUP BY 1 ORDER BY 3 DESC, 1
"""

NEAREST_STATION_PER_INCIDENT_SQL = f"""
SELECT dr_no, lat, lon, s_prec AS prec, s_division AS division, d AS distance_km FROM {sql.NEAREST_HISTORY}
"""

NEAREST_STATION_DISTANCE_BY_YEAR_SQL = f"""
SELECT CAST(year(rptd) AS INTEGER) AS year, avg(d) AS avg_distance_km, count(*) AS incident_count
FROM {sql.NEAREST_HISTORY} GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

NEAREST_STATION_DISTANCE_BY_PRECINCT_SQL = f"""
SELECT s_prec AS precinct, avg(d) AS avg_distance_km, count(*) AS incident_count
FROM {sql.NEAREST_HISTORY} GROUP BY 1 ORDER BY 3 DESC, 1
"""

INCIDENT_STATION_PAIRS_SQL = f"""
SELECT f.dr_no, f.lat, f.lon, s.prec, s.division, {sql.haversine('f.lat', 'f.lon', 's.y', 's.x')} AS distance_km
FROM {sql.FIREARM_HISTORY} f, police_stations s
"""

_LEAST = (
    f"(SELECT f.rid, min({sql.haversine('f.lat', 'f.lon', 's.y', 's.x')}) AS nearest "
    f"FROM (SELECT *, row_number() OVER () AS rid FROM {sql.FIREARM_HISTORY}) f, {sql.PLACED_STATIONS} s GROUP BY 1)"
)

NEAREST_VS_ASSIGNED_MISMATCH_SQL = f"""
WITH f AS (SELECT *, row_number() OVER () AS rid FROM {sql.FIREARM_HISTORY}),
near AS (SELECT f.rid, min({sql.haversine('f.lat', 'f.lon', 's.y', 's.x')}) AS d FROM f, {sql.PLACED_STATIONS} s GROUP BY 1),
own AS (SELECT f.rid, min({sql.haversine('f.lat', 'f.lon', 's.y', 's.x')}) AS d FROM f JOIN police_stations s ON s.prec = f.area GROUP BY 1)
SELECT f.area, count(*) AS firearm_rows,
       count(*) FILTER (WHERE own.d IS NULL OR near.d < own.d) AS mismatched_rows
FROM f LEFT JOIN near ON near.rid = f.rid LEFT JOIN own ON own.rid = f.rid GROUP BY 1
"""

DISTANCE_BANDS_TO_NEAREST_STATION_SQL = f"""
SELECT CAST(floor(nearest) AS INTEGER) AS band_km, count(*) AS incident_count FROM {_LEAST} GROUP BY 1
"""

AREA_MONTHLY_DASHBOARD_SQL = f"""
WITH i AS (SELECT *, {sql.strict_date('date_occ')} AS occ, row_number() OVER () AS rid FROM {sql.INCIDENTS}),
near AS (SELECT i.rid, min({sql.haversine('i.lat', 'i.lon', 's.y', 's.x')}) AS d
         FROM i, {sql.PLACED_STATIONS} s WHERE {sql.located('i.lat', 'i.lon')} AND {sql.firearm('i.weapon_used_cd')} GROUP BY 1)
SELECT area, CAST(year(occ) AS INTEGER) AS year, CAST(month(occ) AS INTEGER) AS month, count(*) AS incidents,
       count(*) FILTER (WHERE {sql.firearm('weapon_used_cd')}) AS firearm_incidents,
       count(*) FILTER (WHERE status IN ('AA', 'JA')) AS arrests,
       avg(near.d) AS avg_nearest_km
FROM i LEFT JOIN near ON near.rid = i.rid WHERE occ IS NOT NULL GROUP BY 1, 2, 3
"""

ASSIGNED_AND_NEAREST_DISTANCE_BY_YEAR_SQL = f"""
WITH f AS (SELECT *, row_number() OVER () AS rid FROM {sql.FIREARM_HISTORY}),
near AS (SELECT f.rid, min({sql.haversine('f.lat', 'f.lon', 's.y', 's.x')}) AS d FROM f, {sql.PLACED_STATIONS} s GROUP BY 1),
own AS (SELECT f.rid, min({sql.haversine('f.lat', 'f.lon', 's.y', 's.x')}) AS d
        FROM f JOIN {sql.PLACED_STATIONS} s ON s.prec = f.area GROUP BY 1)
SELECT CAST(year(f.rptd) AS INTEGER) AS year, count(*) AS incident_count,
       avg(own.d) AS avg_assigned_km, avg(near.d) AS avg_nearest_km
FROM f LEFT JOIN near ON near.rid = f.rid LEFT JOIN own ON own.rid = f.rid
GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

STATION_CLOSURE_IMPACT_SQL = f"""
WITH i AS (SELECT row_number() OVER () AS row_id, lat, lon FROM incident_history
           WHERE {sql.located()} AND {sql.firearm('weapon_used_cd')}),
d AS (SELECT i.row_id, s.fid, {sql.haversine('i.lat', 'i.lon', 's.y', 's.x')} AS km FROM i, police_stations s),
other AS (SELECT a.row_id, a.fid, any_value(a.km) AS km, min(b.km) AS next_km
          FROM d a LEFT JOIN d b ON a.row_id = b.row_id AND a.fid <> b.fid GROUP BY ALL),
served AS (SELECT fid, count(*) AS n, avg(next_km - km) AS extra FROM other WHERE next_km IS NULL OR km <= next_km GROUP BY fid)
SELECT x, y, prec, division, coalesce(n, 0) AS served_rows, extra AS avg_extra_km FROM police_stations LEFT JOIN served USING (fid)
"""
