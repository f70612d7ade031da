"""Jobs whose result is not fixed by SQL: checked against exact answers or stated laws."""

import duckdb
import pytest
from blotter import jobs
from blotter.plans import duckdb_sql as sql
from tests.oracle import duck_rows


def _exact(folder, query):
    return {tuple(r[:-1]): r[-1] for r in duck_rows(folder, query)[1]}


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_approx_distinct_points_within_five_percent(spark, request, tables):
    sf001 = request.getfixturevalue(tables)
    exact = _exact(
        sf001,
        f"SELECT area, count(DISTINCT (lat, lon)) FROM {sql.INCIDENTS} WHERE {sql.located()} GROUP BY area",
    )
    got = {r.area: r.distinct_points for r in jobs.approx_distinct_points_by_area(spark, sf001).collect()}
    assert set(got) == {k[0] for k in exact}
    for (area,), n in exact.items():
        assert abs(got[area] - n) <= 0.05 * n


def _rank_ok(values, q, v):
    n = len(values)
    lo = sum(1 for x in values if x < v)
    hi = sum(1 for x in values if x <= v)
    return v in values and lo - 0.01 * n <= q * n <= hi + 0.01 * n


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_approx_delay_quantiles_are_observed_values_near_the_rank(spark, request, tables):
    sf001 = request.getfixturevalue(tables)
    _, rows = duck_rows(
        sf001,
        f"SELECT CAST(year({sql.strict_date('date_occ')}) AS INTEGER), "
        f"CAST({sql.strict_date('date_rptd')} - {sql.strict_date('date_occ')} AS INTEGER) "
        f"FROM {sql.INCIDENTS} WHERE {sql.strict_date('date_occ')} IS NOT NULL AND {sql.strict_date('date_rptd')} IS NOT NULL",
    )
    delays = {}
    for year, d in rows:
        delays.setdefault(year, []).append(d)
    got = jobs.approx_report_delay_quantiles(spark, sf001).collect()
    assert {r.year for r in got} == set(delays)
    for r in got:
        values = sorted(delays[r.year])
        assert r.rows == len(values)
        for q, v in ((0.5, r.p50_days), (0.9, r.p90_days), (0.99, r.p99_days)):
            assert _rank_ok(values, q, v), (r.year, q, v)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_approx_distance_quantiles(spark, request, tables):
    sf001 = request.getfixturevalue(tables)
    rows = jobs.assigned_station_per_incident(spark, sf001).collect()
    per = {}
    for r in rows:
        if r.distance_km is not None:
            per.setdefault(r.division, []).append(r.distance_km)
    got = jobs.approx_distance_quantiles_by_division(spark, sf001).collect()
    assert {r.division for r in got} == set(per)
    for r in got:
        values = sorted(per[r.division])
        assert r.pairs == len(values)
        assert _rank_ok(values, 0.5, r.p50_km) and _rank_ok(values, 0.9, r.p90_km)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_approx_top_addresses_meets_the_heavy_hitter_bounds(spark, request, tables):
    sf001 = request.getfixturevalue(tables)
    _, rows = duck_rows(
        sf001,
        f"SELECT upper(trim(regexp_replace(location, '\\s+', ' ', 'g'))) a, count(*) FROM {sql.INCIDENTS} "
        "WHERE a IS NOT NULL AND a <> '' GROUP BY a",
    )
    true = dict(rows)
    n = sum(true.values())
    got = {r.address: r.estimated_count for r in jobs.approx_top_addresses(spark, sf001).collect()}
    for a, c in true.items():
        if c >= 0.001 * n:
            assert a in got
    for a, est in got.items():
        assert true[a] >= 0.0005 * n
        assert abs(est - true[a]) <= 0.0005 * n


def test_latest_versions_pick_one_whole_row_from_the_preferred_extract(spark, odd):
    got = jobs.latest_report_versions(spark, odd).collect()
    con = duckdb.connect()
    for t in ("incident_history", "incident_current"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{odd}/{t}.parquet')")
    current = {r[0] for r in con.execute("SELECT DISTINCT dr_no FROM incident_current").fetchall()}
    every = {r[0] for r in con.execute(f"SELECT DISTINCT dr_no FROM {sql.INCIDENTS}").fetchall()}
    versions = dict(
        con.execute(
            f"SELECT dr_no, count(DISTINCT ({', '.join(sql.ALL_COLS)})) FROM {sql.INCIDENTS} GROUP BY 1"
        ).fetchall()
    )
    pairs = {
        (r[0], r[1], r[2], r[3])
        for r in con.execute(
            "SELECT dr_no, 'incident_current', date_rptd, status FROM incident_current UNION "
            "SELECT dr_no, 'incident_history', date_rptd, status FROM incident_history"
        ).fetchall()
    }
    assert len(got) == len(every) == len({r.dr_no for r in got})
    for r in got:
        assert r.source == ("incident_current" if r.dr_no in current else "incident_history")
        assert r.versions == versions[r.dr_no]
        assert (r.dr_no, r.source, r.date_rptd, r.status) in pairs


def test_stream_dedup_keeps_one_real_row_per_number(spark, odd):
    got = jobs.stream_dedup_reports(spark, odd).collect()
    raw = spark.read.parquet(f"{odd}/incident_current.parquet").select("dr_no", "date_rptd", "status")
    real = {tuple(r) for r in raw.collect()}
    numbers = {r.dr_no for r in raw.collect()}
    assert len(got) == len(numbers) == len({r.dr_no for r in got})
    assert all(tuple(r) in real for r in got)


def test_firearm_sample_is_repeatable_and_near_the_rate(spark, sf001):
    a = sorted(tuple(r) for r in jobs.firearm_incident_sample(spark, sf001).collect())
    b = sorted(tuple(r) for r in jobs.firearm_incident_sample(spark, sf001).collect())
    assert a == b
    n = jobs.incident_station_pairs(spark, sf001).select("dr_no", "lat", "lon").count() / 21
    assert abs(len(a) - 0.001 * n) <= 4 * (0.001 * n) ** 0.5 + 2


def test_hotspot_regions_match_brute_force_components(spark, sf001):
    got = {(r.cell_lat, r.cell_lon): (r.region_lat, r.region_lon) for r in jobs.hotspot_regions(spark, sf001).collect()}
    cells = {
        (r.cell_lat, r.cell_lon): r.incident_count
        for r in jobs.grid_cell_hotspots(spark, sf001).collect()
    }
    total = sum(cells.values())
    dense = {c for c, n in cells.items() if n >= 0.0005 * total}
    assert set(got) == dense
    parent = {c: c for c in dense}

    def find(c):
        while parent[c] != c:
            c = parent[c]
        return c

    neighbours = ((a, (a[0] + i, a[1] + j)) for a in dense for i in (-1, 0, 1) for j in (-1, 0, 1))
    for a, b in neighbours:
        if b in dense:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    for c in dense:
        members = [d for d in dense if find(d) == find(c)]
        assert got[c] == min(members)


def test_kmeans_counts_follow_nearest_centres(spark, sf001):
    got = jobs.kmeans_hotspots(spark, sf001).collect()
    centres = [(r.cluster, r.centre_lat, r.centre_lon) for r in got]
    _, points = duck_rows(
        sf001, f"SELECT lat, lon, count(*) FROM {sql.INCIDENTS} WHERE {sql.located()} GROUP BY 1, 2"
    )
    expected = {}
    for lat, lon, n in points:
        nearest = min(centres, key=lambda c: (c[1] - lat) ** 2 + (c[2] - lon) ** 2)[0]
        expected[nearest] = expected.get(nearest, 0) + n
    assert {r.cluster: r.incident_count for r in got if r.incident_count} == expected


def test_kmeans_centres_cover_all_located_rows(spark, sf001):
    got = jobs.kmeans_hotspots(spark, sf001).collect()
    located = (
        spark.read.parquet(f"{sf001}/incident_history.parquet")
        .unionByName(spark.read.parquet(f"{sf001}/incident_current.parquet"))
        .where("lat IS NOT NULL AND lon IS NOT NULL AND lat <> 0 AND lon <> 0")
        .count()
    )
    assert len(got) == 8
    assert sum(r.incident_count or 0 for r in got) == located


def test_weekly_counts_never_exceed_the_batch_counts(spark, sf001):
    got = jobs.stream_weekly_counts_watermarked(spark, sf001)
    assert got.columns == ["area", "week_start", "week_end", "incident_count"]
    rows = got.collect()
    assert rows
    assert len({(r.area, r.week_start) for r in rows}) == len(rows)
    total = spark.read.parquet(f"{sf001}/incident_current.parquet").count()
    assert sum(r.incident_count for r in rows) <= total


def test_near_repeat_pairs_are_ordered_and_within_limits(spark, sf001):
    rows = jobs.near_repeat_firearm_pairs(spark, sf001).collect()
    assert all(r.dr_no_a < r.dr_no_b and r.distance_km <= 0.2 and r.days_apart <= 7 for r in rows)
