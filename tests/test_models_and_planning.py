"""Model and planning jobs: held-out quality, and brute-force checks of forecasts and sites."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from blotter import jobs
from blotter.plans import duckdb_sql as sql, models
from blotter.plans.planning import monthly_area_series, station_site_selection
from blotter.sources.schemas import RAW_INCIDENT_SCHEMA, STATION_SCHEMA
from tests.oracle import duck_rows


def _total_rows(folder):
    return duck_rows(folder, f"SELECT count(*) FROM {sql.INCIDENTS}")[1][0][0]


def test_firearm_model_beats_chance_on_held_out_rows(spark, sf001):
    r = jobs.firearm_involvement_model(spark, sf001).collect()[0]
    assert r.train_rows + r.test_rows == _total_rows(sf001)
    assert 0.0 <= r.accuracy <= 1.0 and r.auc > 0.6
    assert r.accuracy >= r.majority_accuracy - 0.01


def test_arrest_model_reports_held_out_quality(spark, sf001):
    r = jobs.arrest_outcome_model(spark, sf001).collect()[0]
    assert r.train_rows + r.test_rows == _total_rows(sf001)
    assert 0.0 <= r.accuracy <= 1.0 and 0.0 <= r.auc <= 1.0


def test_offence_model_reports_held_out_quality(spark, sf001):
    r = jobs.offence_from_mo_codes_model(spark, sf001).collect()[0]
    assert r.classes >= 2 and r.mo_codes >= 2
    assert 0.0 <= r.accuracy <= 1.0 and 0.0 <= r.majority_accuracy <= 1.0


def _made_up_incidents(spark, **columns):
    """2,000 invented reports with the given columns as expressions over ``id``; the rest is NULL."""
    rows = spark.range(2000)
    return rows.select(
        *[F.expr(columns.get(f.name, "NULL")).cast(f.dataType).alias(f.name) for f in RAW_INCIDENT_SCHEMA]
    )


def test_arrest_model_learns_a_plain_rule(spark):
    rows = _made_up_incidents(
        spark, dr_no="id", crm_cd="100 + id % 4", status="if(id % 4 = 0, 'AA', 'IC')", area="id % 3"
    )
    r = models.arrest_outcome_model(rows).collect()[0]
    assert r.auc > 0.99 and r.accuracy > 0.99 and r.majority_accuracy < 0.85


def test_offence_model_learns_a_plain_rule(spark):
    rows = _made_up_incidents(
        spark, dr_no="id", crm_cd="100 + id % 4", mocodes="concat('0', 100 + id % 4, ' 0', 200 + id % 3)"
    )
    r = models.offence_from_mo_codes_model(rows).collect()[0]
    assert (r.classes, r.mo_codes) == (4, 7)
    assert r.accuracy > 0.99 and r.majority_accuracy < 0.4


def test_imputation_learns_a_plain_rule_and_never_answers_unknown(spark):
    rows = _made_up_incidents(
        spark,
        dr_no="id",
        area="id % 2",
        vict_age="if(id < 20, 0, 30)",
        vict_descent="CASE WHEN id < 20 THEN NULL WHEN id < 40 THEN 'X' WHEN id < 60 THEN NULL "
        "WHEN id % 2 = 0 THEN 'W' ELSE 'B' END",
    )
    got = {r.dr_no: r.imputed_descent for r in models.victim_descent_imputation(rows).collect()}
    assert got == {i: "Black" if i % 2 else "White" for i in range(20, 60)}


def test_one_mistyped_coordinate_does_not_move_the_sites(spark):
    rows = _made_up_incidents(
        spark,
        dr_no="id",
        weapon_used_cd="'102'",
        lat="34 + id % 40 * 0.01",
        lon="if(id = 7, 118.2, -118.2 - id % 7 * 0.01)",
    )
    stations = spark.createDataFrame([(-118.2, 34.0, 1, "A", "a st", 1)], STATION_SCHEMA)
    got, good = (
        [tuple(r) for r in station_site_selection(x, stations).collect()] for x in (rows, rows.where("dr_no <> 7"))
    )
    assert len(good) == 3 and got == good


def test_imputation_fills_exactly_the_victims_without_descent(spark, sf001):
    got = jobs.victim_descent_imputation(spark, sf001).collect()
    expected = duck_rows(
        sf001,
        f"SELECT count(*) FROM {sql.INCIDENTS} "
        "WHERE (vict_sex IS NOT NULL OR vict_age > 0 OR vict_descent IS NOT NULL) "
        "AND NOT coalesce(vict_descent IN ('W','B','H','L','M'), false)",
    )[1][0][0]
    assert len(got) == expected
    groups = {"White", "Black", "Hispanic/Latin/Mexican"}
    assert all(r.imputed_descent in groups and 0 < r.confidence <= 1 for r in got)
    assert all(0 <= r.holdout_accuracy <= 1 for r in got)


def test_forecast_matches_seasonal_naive_with_trend(spark, sf001):
    _, rows = duck_rows(
        sf001,
        f"SELECT area, year({sql.strict_date('date_occ')}) * 12 + month({sql.strict_date('date_occ')}) - 1 AS m, "
        f"count(*) FROM {sql.INCIDENTS} WHERE {sql.strict_date('date_occ')} <= coalesce({sql.strict_date('date_rptd')}, "
        f"(SELECT max({sql.strict_date('date_rptd')}) FROM {sql.INCIDENTS})) GROUP BY 1, 2",
    )
    series = pd.DataFrame(rows, columns=["area", "m", "n"])
    last = series.m.max() - 1
    counts = {(a, m): n for a, m, n in rows}
    got = {(r.area, r.year * 12 + r.month - 1): r.forecast_count for r in jobs.monthly_count_forecast(spark, sf001).collect()}
    for area in series.area.unique():
        recent = series[(series.area == area) & (series.m > last - 12) & (series.m <= last)].n.sum()
        before = series[(series.area == area) & (series.m > last - 24) & (series.m <= last - 12)].n.sum()
        trend = min(max(recent / before, 0.5), 2.0) if before else 1.0
        for m in range(last + 1, last + 7):
            expected = counts.get((area, m - 12), 0) * trend
            assert abs(got[(area, m)] - expected) <= 0.05 + 1e-9, (area, m)


def test_series_keeps_incidents_without_a_readable_report_date(spark):
    midnight = " 12:00:00 AM"
    dates = [("03/01/2010", "03/29/2010"), ("03/02/2010", "3/29/2010"), ("03/03/2010", None)]
    dates += [("04/02/2010", "04/01/2010"), ("05/01/2030", None), ("5/1/2010", "05/02/2010")]
    rows = [(1, occ + midnight, rptd and rptd + midnight) for occ, rptd in dates]
    got = monthly_area_series(spark.createDataFrame(rows, "area int, date_occ string, date_rptd string")).collect()
    assert [tuple(r) for r in got] == [(1, 2010 * 12 + 2, 3)]


def _haversine(lat1, lon1, lat2, lon2):
    p1, p2, l1, l2 = map(np.radians, (lat1, lat2, lon1, lon2))
    h = np.sin((p2 - p1) / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin((l2 - l1) / 2) ** 2
    h = np.clip(h, 0, 1)
    return 6373.0 * 2 * np.arctan2(np.sqrt(h), np.sqrt(1 - h))


def test_first_site_is_the_best_single_candidate(spark, data_root):
    folder = f"{data_root}/sf0.001"
    _, pts = duck_rows(
        folder,
        f"SELECT lat, lon, count(*) FROM incident_history WHERE {sql.located()} "
        f"AND {sql.firearm('weapon_used_cd')} GROUP BY 1, 2",
    )
    _, st = duck_rows(folder, "SELECT y, x FROM police_stations WHERE x IS NOT NULL AND y IS NOT NULL")
    p = np.array(pts, dtype=float)
    s = np.array(st, dtype=float)
    d0 = _haversine(p[:, 0:1], p[:, 1:2], s[None, :, 0], s[None, :, 1]).min(axis=1)
    frame = pd.DataFrame({"lat": p[:, 0], "lon": p[:, 1], "w": p[:, 2]})
    frame["cy"], frame["cx"] = np.floor(frame.lat / 0.01), np.floor(frame.lon / 0.01)
    frame["wlat"], frame["wlon"] = frame.lat * frame.w, frame.lon * frame.w
    cells = frame.groupby(["cy", "cx"])[["wlat", "wlon", "w"]].sum()
    cand = np.stack([cells.wlat / cells.w, cells.wlon / cells.w], axis=1)
    dist = _haversine(p[:, 0:1], p[:, 1:2], cand[None, :, 0], cand[None, :, 1])
    gains = (np.clip(d0[:, None] - dist, 0, None) * p[:, 2:3]).sum(axis=0)
    best = int(np.argmax(gains))
    got = jobs.station_site_selection(spark, folder).collect()
    assert got[0].site_rank == 1
    assert math.isclose(got[0].site_lat, cand[best, 0], abs_tol=1e-9)
    assert math.isclose(got[0].site_lon, cand[best, 1], abs_tol=1e-9)
    assert math.isclose(got[0].mean_km_saved, gains[best] / p[:, 2].sum(), rel_tol=1e-6)
    assert [r.site_rank for r in got] == list(range(1, len(got) + 1))
