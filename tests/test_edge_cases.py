"""Hand-worked edge cases on small rows built by the tests."""

import datetime as dt
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from blotter.functions import (
    code_to_int,
    day_segment,
    descent_group,
    digits_to_int,
    has_victim,
    haversine_km,
    is_firearm,
    is_located,
    parse_timestamp,
)
from blotter.operators.joins import lookup, salted_join
from blotter.operators.nearest import nearest_sites, pair_with_sites
from blotter.operators.ranking import (
    extremes,
    fill_missing,
    first_per_key,
    top_n_per_group,
    top_n_with_ties,
)
from blotter.plans.incidents import enrich, type_incidents
from blotter.plans.stations import assigned_station_distance, nearest_station_distance
from blotter.sources.files import read_csv, write_csv
from blotter.sources.schemas import RAW_INCIDENT_SCHEMA


def _one_col(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_day_segment_boundaries(spark):
    times = [459, 500, 1159, 1200, 1659, 1700, 2059, 2100, 2400, -1, None]
    got = [r[0] for r in _one_col(spark, times, "t int").select(day_segment("t")).collect()]
    assert got == [
        "Night", "Morning", "Morning", "Afternoon", "Afternoon",
        "Evening", "Evening", "Night", "Night", "Night", None,
    ]


def test_descent_groups_and_victims(spark):
    codes = ["W", "B", "L", "A", "-", None]
    got = [r[0] for r in _one_col(spark, codes, "c string").select(descent_group("c")).collect()]
    assert got == ["White", "Black", "Hispanic/Latin/Mexican", "Unknown", None, None]
    rows = spark.createDataFrame(
        [("W", None), (None, "F"), ("-", "H"), (None, None)], "d string, s string"
    )
    kept = rows.select(has_victim(descent_group("d"), "s")).collect()
    assert [r[0] for r in kept] == [True, True, False, False]


def test_code_text_and_firearms(spark):
    df = _one_col(spark, ["100", "102.0", "15", "1000", "200", None, "102.5", "abc"], "c string")
    got = df.select(code_to_int("c"), is_firearm("c")).collect()
    assert [r[0] for r in got] == [100, 102, 15, 1000, 200, None, None, None]
    assert [r[1] for r in got] == [True, True, True, True, False, False, False, False]


def test_income_digits(spark):
    df = _one_col(spark, ["$52,310", "$1,234.50", "-5", "n/a", None], "c string")
    assert [r[0] for r in df.select(digits_to_int("c")).collect()] == [52310, 123450, 5, None, None]


def test_strict_dates(spark):
    df = _one_col(spark, ["01/02/2015 12:00:00 AM", "1/2/2015 12:00:00 AM", "junk", None], "c string")
    got = [r[0] for r in df.select(parse_timestamp("c")).collect()]
    assert got == [dt.datetime(2015, 1, 2), None, None, None]


def test_located(spark):
    rows = [(0.0, 0.0), (34.0, 0.0), (0.0, -118.0), (None, -118.0), (34.0, -118.0)]
    df = spark.createDataFrame(rows, "lat double, lon double")
    assert [r[0] for r in df.select(is_located()).collect()] == [False, False, False, False, True]


def test_haversine_known_distances(spark):
    rows = [(0.0, 0.0), (0.0, 1.0), (90.0, 0.0), (0.0, 180.0), (None, 0.0)]
    df = spark.createDataFrame(rows, "lat double, lon double")
    got = [r[0] for r in df.select(haversine_km(F.lit(0.0), F.lit(0.0), "lat", "lon")).collect()]
    assert got[0] == 0.0
    assert got[1] == pytest.approx(111.229833, abs=1e-6)
    assert got[2] == pytest.approx(10010.684991, abs=1e-6)
    assert got[3] == pytest.approx(20021.369981, abs=1e-6)
    assert got[4] is None


def test_rank_keeps_ties_and_gaps(spark):
    df = spark.createDataFrame([(2015, m, n) for m, n in enumerate([9, 7, 5, 5, 1], 1)], "year int, month int, n long")
    got = top_n_per_group(df, ["year"], "n", 3, "r").orderBy("month").collect()
    assert [(r.month, r.r) for r in got] == [(1, 1), (2, 2), (3, 3), (4, 3)]


def test_global_top_n_with_ties(spark):
    df = spark.createDataFrame([(c, n) for c, n in zip("abcdef", [5, 9, 5, 1, 7, 5])], "k string, n long")
    got = sorted((r.k, r.rank) for r in top_n_with_ties(df, "n", 3, "rank").collect())
    assert got == [("a", 3), ("b", 1), ("c", 3), ("e", 2), ("f", 3)]
    empty = df.where("n > 100")
    assert top_n_with_ties(empty, "n", 3, "rank").count() == 0


def test_first_per_key_keeps_ties_and_nulls(spark):
    rows = [(1.0, 1.0, "90002"), (1.0, 1.0, "90001"), (1.0, 1.0, "90001"), (2.0, 2.0, None), (2.0, 2.0, "90003")]
    df = spark.createDataFrame(rows, "lat double, lon double, zipcode string")
    got = sorted(tuple(r) for r in first_per_key(df, ["lat", "lon"], "zipcode").collect())
    assert got == [(1.0, 1.0, "90001"), (1.0, 1.0, "90001"), (2.0, 2.0, None)]


def test_extremes_with_null_and_ties(spark):
    df = spark.createDataFrame([("a", None), ("b", 10), ("c", 20), ("d", 20)], "z string, income int")
    got = sorted((r.band, r.z) for r in extremes(df, "income", ["z"], 1).collect())
    assert got == [("bottom", "a"), ("top", "c")]


def test_fill_missing_keeps_real_null_groups(spark):
    keys = spark.createDataFrame([("a",), ("b",)], "zip string")
    counts = spark.createDataFrame([("a", None, 1)], "zip string, descent string, n long")
    got = sorted(
        (tuple(r) for r in fill_missing(keys, counts, ["zip"], "n", {"descent": "none", "n": 0}).collect()),
        key=str,
    )
    assert got == [("a", None, 1), ("b", "none", 0)]


def test_every_join_strategy_gives_the_same_rows(spark):
    fact = spark.createDataFrame([(1, "x"), (1, "y"), (2, "z"), (3, "w")] * 5, "k int, v string")
    dim = spark.createDataFrame([(1, "one"), (1, "uno"), (2, "two")], "k int, name string")
    expected = sorted(tuple(r) for r in fact.join(dim, ["k"], "left").collect())
    for strategy in (None, "broadcast", "merge", "shuffle_hash"):
        got = sorted(tuple(r) for r in lookup(fact, dim, ["k"], "left", strategy).collect())
        assert got == expected, strategy
    salted = sorted(tuple(r) for r in salted_join(fact, dim, ["k"], "left", buckets=4).collect())
    assert salted == expected
    small_limit = sorted(tuple(r) for r in lookup(fact, dim, ["k"], "left", max_broadcast_rows=1).collect())
    assert small_limit == expected


def test_geocode_fan_out(spark):
    raw = spark.createDataFrame(
        [(1, 34.0, -118.0), (2, 35.0, -118.0), (3, None, -118.0)], "dr_no long, lat double, lon double"
    )
    incidents = raw.select(
        *[F.col(f.name) if f.name in raw.columns else F.lit(None).cast(f.dataType).alias(f.name)
          for f in RAW_INCIDENT_SCHEMA.fields]
    )
    geocodes = spark.createDataFrame(
        [(34.0, -118.0, "90001"), (34.0, -118.0, "90002")], "lat double, lon double, zipcode string"
    )
    got = sorted((r.dr_no, r.zipcode) for r in enrich(incidents, geocodes).collect())
    assert got == [(1, "90001"), (1, "90002"), (2, None), (3, None)]


def _stations(spark):
    return spark.createDataFrame(
        [
            (-118.0, 34.0, 1, "A", "a st", 1),
            (-118.0, 34.0, 2, "B", "b st", 2),
            (-118.5, 34.5, 3, "C", "c st", 3),
            (None, None, 4, "D", "d st", 4),
        ],
        "x double, y double, fid int, division string, location string, prec int",
    )


def test_nearest_keeps_ties_and_skips_unplaced_stations(spark):
    points = spark.createDataFrame([(7, 34.01, -118.01)], "dr_no long, lat double, lon double")
    direct = nearest_sites(points, _stations(spark), "y", "x", ["prec"])
    assert sorted(r.prec for r in direct.collect()) == [1, 2]
    grid = nearest_sites(points, _stations(spark), "y", "x", ["prec"], max_direct_sites=1)
    assert sorted(r.prec for r in grid.collect()) == [1, 2]
    pairs = pair_with_sites(points, _stations(spark), "y", "x", ["prec"])
    assert pairs.count() == 4 and pairs.where("distance_km IS NULL").count() == 1


def _rows(df):
    return sorted((r.lat, r.lon, r.zipcode, round(r.distance_km, 9)) for r in df.collect())


def test_grid_search_matches_direct_search(spark, sf001):
    geocodes = spark.read.parquet(f"{sf001}/geocodes.parquet").where("zipcode IS NOT NULL")
    points = spark.createDataFrame(
        [(33.80 + i * 0.013, -118.60 + i * 0.011) for i in range(30)]
        + [(40.0, -100.0), (34.05, 118.25), (-33.87, 151.21), (89.95, 10.0)],
        "lat double, lon double",
    )
    grid = nearest_sites(points, geocodes, "lat", "lon", ["zipcode"])
    direct = nearest_sites(points, geocodes, "lat", "lon", ["zipcode"], max_direct_sites=100_000)
    assert _rows(grid) == _rows(direct)


def _incidents(spark, rows):
    df = spark.createDataFrame(rows, "dr_no long, date_rptd string, area int, weapon_used_cd string, lat double, lon double")
    return df.select(
        *[F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
          for f in RAW_INCIDENT_SCHEMA.fields]
    )


def test_empty_and_null_year_inputs(spark):
    stations = _stations(spark)
    empty = _incidents(spark, [])
    assert assigned_station_distance(empty, stations, "year").count() == 0
    assert nearest_station_distance(empty, stations, "year").count() == 0
    one = _incidents(spark, [(1, None, 1, "102", 34.01, -118.01)])
    assert assigned_station_distance(one, stations, "year").count() == 0
    rows = nearest_station_distance(one, stations, "year").collect()
    assert [(r.year, r.incident_count) for r in rows] == [(None, 2)]


def test_csv_round_trip_keeps_commas_nulls_and_names(spark):
    raw = spark.createDataFrame(
        [(1, "01/30/2015 12:00:00 AM", 130, "STREET", "100 MAIN ST, REAR", None)],
        "dr_no long, date_occ string, time_occ int, premis_desc string, location string, cross_street string",
    )
    folder = tempfile.mkdtemp(prefix="blotter-csv-")
    path = os.path.join(folder, "enriched")
    write_csv(raw, path)
    back = read_csv(spark, path, raw.schema).collect()[0]
    assert back.location == "100 MAIN ST, REAR" and back.cross_street is None and back.time_occ == 130
    inferred = read_csv(spark, path).collect()[0]
    assert inferred.premis_desc == "STREET"
    reordered = raw.select("location", *[c for c in raw.columns if c != "location"])
    with pytest.raises(Exception):
        read_csv(spark, path, reordered.schema).collect()


def test_typing_keeps_every_row(spark):
    rows = _incidents(spark, [(1, "1/8/2015 12:00:00 AM", 1, "102.0", 0.0, 0.0)])
    typed = type_incidents(rows).collect()[0]
    assert typed.date_rptd is None and typed.weapon_used_cd == 102


def test_correlation_is_null_when_a_side_is_constant(spark):
    from blotter.plans.demographics import income_incident_correlation

    incidents = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0)], "lat double, lon double")
    geocodes = spark.createDataFrame(
        [(1.0, 1.0, "90001"), (2.0, 2.0, "90002")], "lat double, lon double, zipcode string"
    )
    income = spark.createDataFrame(
        [("90001", "A", "$10,000"), ("90002", "B", "$20,000")],
        "zip_code string, community string, median_income string",
    )
    row = income_incident_correlation(incidents, geocodes, income).collect()[0]
    assert row.zip_count == 2 and row.correlation is None


def _raw(spark, rows, ddl):
    df = spark.createDataFrame(rows, ddl)
    return df.select(
        *[F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
          for f in RAW_INCIDENT_SCHEMA.fields]
    )


def test_occurrence_year_and_report_year_are_kept_apart(spark):
    from blotter.plans.calendar import top_months_per_year
    from blotter.plans.stations import assigned_station_distance

    rows = _raw(
        spark,
        [(1, "01/02/2016 12:00:00 AM", "12/31/2015 12:00:00 AM", 1, "102", 34.01, -118.01)],
        "dr_no long, date_rptd string, date_occ string, area int, weapon_used_cd string, lat double, lon double",
    )
    geocodes = spark.createDataFrame([], "lat double, lon double, zipcode string")
    months = top_months_per_year(enrich(rows, geocodes)).collect()
    assert [(r.year, r.month) for r in months] == [(2015, 12)]
    years = assigned_station_distance(rows, _stations(spark), "year").collect()
    assert [r.year for r in years] == [2016]


def test_zip_twice_in_a_band_is_counted_once(spark):
    from blotter.plans.demographics import descent_by_income_extremes

    history = _raw(
        spark,
        [(1, "03/01/2015 12:00:00 AM", "W", "M", 34.0, -118.0)],
        "dr_no long, date_occ string, vict_descent string, vict_sex string, lat double, lon double",
    )
    geocodes = spark.createDataFrame([(34.0, -118.0, "90001")], "lat double, lon double, zipcode string")
    income = spark.createDataFrame(
        [("90001", "A", "$90,000"), ("90001", "B", "$80,000"), ("90002", "C", "$10,000")],
        "zip_code string, community string, median_income string",
    )
    got = sorted(
        (tuple(r) for r in descent_by_income_extremes(history, geocodes, income, k=2).collect()),
        key=str,
    )
    assert got == [
        ("bottom", "90001", "White", 1),
        ("bottom", "90002", "none", 0),
        ("top", "90001", "White", 1),
    ]


def test_empty_extract_still_reported(spark):
    from blotter.plans.incidents import quality_summary
    from blotter.plans.offences import report_number_checks

    empty = spark.createDataFrame([], RAW_INCIDENT_SCHEMA)
    summary = quality_summary({"incident_current": empty}).collect()
    assert len(summary) == 28 and all(r.rows == 0 and r.nulls == 0 for r in summary)
    checks = report_number_checks({"incident_current": empty}).collect()
    assert [tuple(r) for r in checks] == [("incident_current", 0, 0, 0)]


def test_salted_join_spreads_a_hot_key_and_keeps_every_row(spark):
    from blotter.operators.joins import hot_keys

    fact = spark.range(100_000).select(
        F.when(F.col("id") % 5 < 2, F.lit(1)).otherwise(F.col("id") % 997 + 2).alias("k"), "id"
    )
    dim = spark.range(1, 500).select(F.col("id").alias("k"), (F.col("id") * 10).alias("v"))
    hot = {r.k for r in hot_keys(fact, ["k"]).collect()}
    assert 1 in hot and len(hot) <= 1000
    for how in ("inner", "left"):
        expected = fact.join(dim, ["k"], how).groupBy().agg(F.count("*"), F.sum("id"), F.sum("v")).collect()
        got = salted_join(fact, dim, ["k"], how, buckets=8)
        assert got.groupBy().agg(F.count("*"), F.sum("id"), F.sum("v")).collect() == expected
