"""Linked and similar reports, close pairs and spikes on small rows made up for these tests."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from blotter.operators.components import connected_components
from blotter.plans import calendar, stations
from blotter.sources.schemas import STATION_SCHEMA
from blotter.sources.workspace import shared_root
from tests.test_hand_worked_queries import as_set, reports


def distance(a, b):
    p, q = math.radians(a[0]), math.radians(b[0])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 6373 * 2 * math.asin(math.sqrt(min(1, h)))


def similar(rows):
    found = []
    for dr_no, offence, status, codes in rows:
        own, best = set((codes or "").split()), None
        for other, its_offence, its_status, its_codes in rows:
            its = set((its_codes or "").split())
            if status == "IC" and its_status in ("AA", "JA") and its_offence == offence and other != dr_no and own & its:
                best = min(best or (0, 0), (-len(own & its) / len(own | its), other))
        if best:
            found.append((dr_no, offence, best[1], -best[0]))
    return sorted(found)


def test_closing_stations(spark):
    schema = {f.name: None for f in STATION_SCHEMA}

    def closed(places, rows):
        sites = [tuple((schema | p).values()) for p in places]
        df = spark.createDataFrame(sites, STATION_SCHEMA)
        found = stations.station_closure_impact(reports(spark, "lat lon weapon_used_cd", rows), df).collect()
        return {r.prec: (r.served_rows, r.avg_extra_km and round(r.avg_extra_km, 3)) for r in found}

    def at(prec, lon):
        return {"x": lon, "y": 0.0, "fid": prec + 10, "prec": prec, "division": "D", "location": "L"}

    degree = math.radians(1) * 6373
    rows = [(1e-9, 1.0, "102"), (1e-9, 1.0, "102"), (1e-9, 3.0, "102"), (1e-9, 1.0, "500"), (0.0, 1.0, "102")]
    assert closed([at(1, 1.0)], rows) == {1: (3, None)}
    assert closed([at(1, 1.0), at(2, 5.5), at(3, 60.0)], rows) == {1: (3, round(9.5 * degree / 3, 3)), 2: (0, None), 3: (0, None)}
    # Two stations at one place each serve every row, at no extra way.
    assert closed([at(1, 1.0), at(2, 1.0), at(3, 60.0)], rows) == {1: (3, 0.0), 2: (3, 0.0), 3: (0, None)}


def test_spikes_count_empty_weeks_as_zero(spark):
    monday = dt.date(2015, 1, 5)
    weeks = {0: 1, 7: 50, 8: 1, 9: 59, 30: 2, 31: 1}  # rows per week since the area's first
    rows = [(1, (monday + dt.timedelta(7 * w + i % 7)).strftime("%m/%d/%Y")) for w, n in weeks.items() for i in range(n)]
    got = calendar.weekly_spikes_by_area(reports(spark, "area date_occ", rows + [(1, None), (2, "01/05/2015")]))
    # Week 7 has seven earlier weeks only; week 9 would need 60; week 30 after eight empty ones.
    assert as_set(got) == {(1, monday + dt.timedelta(210), 2, 0.0)}


def test_components_of_any_graph(spark):
    shared_root(spark)
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, 90), (100, 95), (7, 7)]
    got = {tuple(r) for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {(i, 1) for i in range(1, 41)} | {(90, 90), (95, 90), (100, 90)}
    assert connected_components(spark.range(0).select(F.col("id").alias("a"), F.col("id").alias("b"))).count() == 0
