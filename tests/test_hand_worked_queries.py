"""Small made-up reports with the rows that each query must return, worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from blotter.plans import calendar, demographics, incidents, offences, publication, stations, versions
from blotter.sources.schemas import RAW_INCIDENT_SCHEMA, STATION_SCHEMA

MIDNIGHT = " 12:00:00 AM"


def reports(spark, columns, rows):
    """Reports with the named columns (and any ``source``); the others are NULL.  Dates lack their time."""
    names = columns.split()
    fields = {f.name: f.dataType.simpleString() for f in RAW_INCIDENT_SCHEMA} | {"source": "string"}
    df = spark.createDataFrame(rows, ", ".join(f"{n} {fields[n]}" for n in names))
    for date in {"date_occ", "date_rptd"} & {*names}:
        df = df.withColumn(date, F.concat(date, F.lit(MIDNIGHT)))
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in RAW_INCIDENT_SCHEMA if f.name not in names]
    return df.select("*", *missing)


def as_set(df):
    rows = [tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


CASES = {
    "area names": (
        offences.area_name_conflicts,
        "area area_name",
        [(1, "Central"), (1, "CENTRAL"), (1, None), (2, "West"), (2, "West"), (2, None)],
        {(1, ("CENTRAL", "Central"), 3)},
    ),
    "offence descriptions": (
        offences.offence_code_description_conflicts,
        "crm_cd crm_cd_desc",
        [(310, "BURGLARY"), (310, "BURGLARY "), (624, "BATTERY"), (624, None)],
        {(310, ("BURGLARY", "BURGLARY "))},
    ),
    "repeated numbers": (
        versions.duplicate_report_numbers,
        "dr_no source status status_desc",
        [
            (1, "incident_history", "IC", None),
            (1, "incident_history", "IC", None),
            (1, "incident_current", "AA", None),
            (2, "incident_current", "IC", None),
            (3, "incident_history", "x", None),
            (3, "incident_history", None, "x"),
        ],
        {(1, 3, 2, 1, 2), (3, 2, 2, 0, 2)},
    ),
    "months by area": (
        calendar.monthly_counts_by_area,
        "area date_occ",
        [(1, "01/05/2015"), (1, "01/31/2015"), (1, None), (2, "01/05/2015")],
        {(1, 2015, 1, 2), (1, None, None, 1), (2, 2015, 1, 1)},
    ),
    "subtotals": (
        calendar.monthly_counts_rollup,
        "area date_occ",
        [(1, "01/05/2015"), (1, "02/05/2015"), (1, None)],
        {
            (0, 1, 2015, 1, 1), (0, 1, 2015, 2, 1), (0, 1, None, None, 1),
            (1, 1, 2015, None, 2), (1, 1, None, None, 1),
            (2, 1, None, None, 3), (3, None, None, None, 3),
        },
    ),
    "seven days": (
        calendar.daily_counts_rolling_7d,
        "area date_occ",
        [(1, "01/01/2015"), (1, "01/01/2015"), (1, "01/03/2015"), (1, "01/09/2015"), (1, None)],
        {
            (1, dt.date(2015, 1, 1), 2, 2 / 7),
            (1, dt.date(2015, 1, 3), 1, 3 / 7),
            (1, dt.date(2015, 1, 9), 1, 2 / 7),
        },
    ),
    "yearly change": (
        calendar.year_over_year_change_by_area,
        "area date_occ",
        [(1, f"01/01/{y}") for y in (2015, 2015, 2016, 2016, 2016, 2018)],
        {(1, 2015, 2, None, None), (1, 2016, 3, 2, 0.5), (1, 2018, 1, None, None)},
    ),
    "weekdays and hours": (
        calendar.weekday_hour_counts,
        "date_occ time_occ",
        [("01/05/2015", 930), ("01/12/2015", 959), ("01/05/2015", 2400), ("01/11/2015", 0)],
        {(1, 9, 2), (1, None, 1), (7, 0, 1)},
    ),
    "reporting delay": (
        calendar.report_delay_by_year,
        "date_occ date_rptd",
        [("01/01/2015", "01/01/2015"), ("01/01/2015", "02/01/2015"), (None, "02/01/2015")],
        {(2015, 2, 15.5, 31, 1)},
    ),
    "premises": (
        calendar.premise_trend_by_year,
        "premis_desc date_occ",
        [("STREET", "01/01/2015"), ("street", "01/01/2015"), ("STREET", "05/01/2015"), (None, None)],
        {("STREET", 2015, 2), ("street", 2015, 1), (None, None, 1)},
    ),
    "late reports": (
        calendar.late_report_adjusted_counts,
        "dr_no date_occ date_rptd",
        [
            (1, "01/05/2015", "01/05/2015"), (2, "01/05/2015", "01/06/2015"), (3, "01/05/2015", "01/31/2015"),
            (4, "01/31/2015", "02/01/2015"), (5, "02/05/2015", "02/05/2015"), (6, "02/05/2015", "03/01/2015"),
            (7, "03/05/2015", "03/05/2015"), (8, "03/05/2015", "03/05/2015"), (8, "03/06/2015", "03/07/2015"),
            (9, "03/05/2015", "02/05/2015"), (10, None, "03/05/2015"), (11, "03/05/2015", None),
        ],
        # After a month, 6 reports of January and February are in where 4 were in at once.
        {(dt.date(2015, 1, 1), 4, 4.0), (dt.date(2015, 2, 1), 2, 2.0), (dt.date(2015, 3, 1), 2, 3.0)},
    ),
    "code lists": (
        publication.code_lists,
        "area area_name status status_desc premis_cd premis_desc",
        [
            (1, "Central", "IC", None, "0101", "STREET"), (1, " CENTRAL ", "IC", "Open  case", "101.0", "ALLEY"),
            (1, None, None, None, "1O1", "ALLEY"), (2, " ", None, "Closed", None, None),
        ],
        {
            ("area", "1", "CENTRAL", 1, 3), ("area", "2", None, 0, 1), ("status", "IC", "OPEN CASE", 1, 2),
            ("premise", "101", "ALLEY", 2, 2),
        },
    ),
    "status mix": (
        calendar.status_mix_by_area_year,
        "area date_rptd status",
        [(1, "01/01/2016", "AA"), (1, "01/01/2016", "JA"), (1, "01/01/2016", "AO"), (1, "01/01/2016", None)],
        {(1, 2016, 4, 2, 0.5)},
    ),
    "firearm share": (
        calendar.firearm_share_by_area_year,
        "area date_occ weapon_used_cd",
        [(1, "01/01/2016", "102.0"), (1, "01/01/2016", "400"), (1, "01/01/2016", None), (1, "01/01/2016", "109")],
        {(1, 2016, 4, 2, 0.5)},
    ),
    "descent by area": (
        demographics.descent_pivot_by_area,
        "area vict_descent",
        [(1, d) for d in ("W", "H", "L", "O", "-", None)],
        {(1, 1, 0, 2, 1, 2)},
    ),
    "age bands": (
        demographics.victim_age_bands_by_sex,
        "vict_sex vict_age",
        [("F", 0), ("F", 20), ("F", 29), ("F", 95), ("F", 120), (None, 9)],
        {("F", 20, 2), ("F", 90, 2), (None, 0, 1)},
    ),
    "MO codes": (
        offences.mo_code_frequencies,
        "mocodes",
        [("0100 0344 0100",), ("0344",), (None,)],
        {("0100", 1, 2), ("0344", 2, 2)},
    ),
    "offence slots": (
        offences.secondary_offence_counts,
        "crm_cd_1 crm_cd_2",
        [("102", "102.0"), ("102\n", None), ("102", "x")],
        {(1, 102, 2), (2, 102, 1)},
    ),
    "top offences": (
        offences.top_offences_per_area,
        "area crm_cd",
        [(1, c) for c in (10, 10, 10, 20, 20, 30, 40)] + [(2, 50)],
        {(1, 10, 3, 1), (1, 20, 2, 2), (1, 30, 1, 3), (1, 40, 1, 3), (2, 50, 1, 1)},
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_reports(spark, name):
    query, columns, rows, expected = CASES[name]
    assert as_set(query(reports(spark, columns, rows))) == expected


def test_quality_summary(spark):
    rows = reports(spark, "date_occ premis_cd", [("1/8/2015", "101"), (None, "1O1"), ("01/08/2015", None)])
    got = {r.column_name: (r.rows, r.nulls, r.unparsable) for r in incidents.quality_summary({"x": rows}).collect()}
    assert got["date_occ"] == (3, 1, 1) and got["premis_cd"] == (3, 1, 1) and got["area"] == (3, 3, 0)


def test_descent_by_zip(spark):
    rows = reports(
        spark, "vict_descent vict_sex lat lon",
        [("W", "M", 34.0, -118.0), (None, "F", 34.0, -118.0), (None, None, 34.0, -118.0), ("W", "M", 1.0, 1.0)],
    )
    zips = spark.createDataFrame(
        [(34.0, -118.0, "90002"), (34.0, -118.0, "90001")], "lat double, lon double, zipcode string"
    )
    assert as_set(demographics.descent_by_zip(rows, zips)) == {("90001", "White", 1), ("90001", None, 1)}


def test_station_distances(spark):
    rows = reports(
        spark, "dr_no area weapon_used_cd lat lon",
        [(1, 1, "102", 0.0001, 10.0), (2, 2, "102", 0.0001, 10.0), (3, 1, "400", 0.0001, 10.0), (4, 1, "102", 0.0, 0.0)],
    )
    places = spark.createDataFrame(
        [(10.0, 0.0001, 1, "A", "", 1), (11.0, 0.0001, 2, "B", "", 2)], STATION_SCHEMA
    )
    assert as_set(stations.nearest_vs_assigned_mismatch(rows, places)) == {(1, 1, 0), (2, 1, 1)}
    assert as_set(stations.distance_bands_to_nearest_station(rows, places)) == {(0, 2)}
    assert as_set(stations.nearest_station_distance(rows, places, "precinct")) == {(1, 0.0, 2)}
    own = {r.division: r for r in stations.assigned_station_distance(rows, places, "division").collect()}
    assert (own["A"].avg_distance_km, own["A"].incident_count, own["B"].incident_count) == (0.0, 1, 1)
    assert own["B"].avg_distance_km == pytest.approx(111.2298, abs=1e-3)


def test_sample_takes_a_thousandth_of_every_area_rounded_up(spark):
    rows = reports(spark, "dr_no area weapon_used_cd lat lon", [(1, None, "102", 1.0, 1.0), (2, 3, "400", 1.0, 1.0)])
    many = spark.range(10, 3211).select(
        F.col("id").alias("dr_no"), F.when(F.col("id") < 3200, 1).otherwise(2).alias("area"),
        F.lit("102").alias("weapon_used_cd"), F.lit(1.0).alias("lat"), F.lit(1.0).alias("lon"),
    )
    rows = rows.unionByName(many, allowMissingColumns=True)
    got = [r.dr_no for r in stations.firearm_incident_sample_by_area(rows).collect()]
    assert len(got) == len(set(got)) == 6  # 4 of 3,190, 1 of 11 and 1 without an area
    assert 1 in got and 2 not in got and sum(d >= 3200 for d in got) == 1
    assert sorted(got) == sorted(r.dr_no for r in stations.firearm_incident_sample_by_area(rows).collect())


def test_levels_at_which_two_reports_look_alike(spark):
    rows = [
        (1, 1, 2015, 20, "F", "White"), (2, 1, 2015, 20, "F", "White"), (2, 1, 2015, 20, "F", "White"),
        (3, 1, 2015, 20, "F", "Black"), (4, 1, 2015, 20, "F", None),
        (5, 1, 2015, 30, "M", "White"), (6, 1, 2015, None, None, None),
        (7, 2, 2015, 20, "F", "White"), (7, 2, 2015, 20, "F", "White"),
    ]
    details = spark.createDataFrame(rows, "dr_no long, area int, year int, age_band int, sex string, descent string")
    assert as_set(publication.release_levels(details, min_reports=2)) == {
        (1, 2015, 20, "F", "White", 1),
        (1, 2015, 20, "F", "Black", 2), (1, 2015, 20, "F", None, 2),
        (1, 2015, 30, "M", "White", 3), (1, 2015, None, None, None, 3),
    }


def test_extracts_differ_by_sets_of_values(spark):
    columns = "dr_no status premis_cd weapon_desc area_name"
    old = reports(spark, columns, [(1, "IC", "101", None, "x"), (1, "AA", "101", None, "x"), (2, None, "102", "GUN", "x")])
    new = reports(spark, columns, [(1, "AA", "101.0", "GUN", "x"), (1, "IC", "101.0", None, "x"), (3, "IC", None, None, "y")])
    changes = {r[0]: tuple(r)[1:] for r in versions.compare_extracts(old, new).collect()}
    assert len(changes) == 27 and changes["status"] == changes["area_name"] == (1, 0, 0, 0)
    assert changes["premis_cd"] == (1, 0, 0, 1) and changes["weapon_desc"] == (1, 1, 0, 0)
    swapped = {r[0]: tuple(r)[1:] for r in versions.compare_extracts(new, old).collect()}
    assert swapped["weapon_desc"] == (1, 0, 1, 0)
    none_shared = versions.compare_extracts(old, new.where("dr_no = 3")).collect()
    assert len(none_shared) == 27 and all(tuple(r)[1:] == (0, 0, 0, 0) for r in none_shared)
