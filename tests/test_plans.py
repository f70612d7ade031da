"""Physical plans chosen for the jobs, and equivalences between jobs."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from blotter import jobs
from blotter.operators.joins import lookup


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize(
    "strategy, operator",
    [("broadcast", "BroadcastHashJoin"), ("merge", "SortMergeJoin"), ("shuffle_hash", "ShuffledHashJoin")],
)
def test_join_strategies_choose_their_operator(spark, strategy, operator):
    fact = spark.range(1000).select((F.col("id") % 7).alias("k"), "id")
    dim = spark.range(7).select(F.col("id").alias("k"), (F.col("id") * 10).alias("v"))
    assert operator in plan_text(lookup(fact, dim, ["k"], "inner", strategy))


def test_no_job_evaluates_python_per_row(spark, sf001):
    for job in (
        jobs.enrich_incidents,
        jobs.top_months_per_year,
        jobs.street_day_segments,
        jobs.descent_by_income_extremes,
        jobs.assigned_station_distance_by_year,
        jobs.nearest_station_distance_by_year,
        jobs.area_monthly_dashboard,
        jobs.mo_code_pairs,
    ):
        text = plan_text(job(spark, sf001))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, job.__name__


def test_nearest_station_search_does_not_shuffle_incidents(spark, sf001):
    text = plan_text(jobs.nearest_station_distance_by_year(spark, sf001))
    main = text.split("===== Subqueries =====")[0]
    generate = main.index("Generate")
    first_exchange = main.index("Exchange")
    assert "Join" not in main.split("(1)")[0]
    assert first_exchange < generate, "the only exchanges sit above the station measurement"


def test_filters_reach_the_scan(spark, sf001):
    text = plan_text(jobs.street_day_segments_raw(spark, sf001))
    assert "PushedFilters: [IsNotNull(premis_desc), EqualTo(premis_desc,STREET)]" in text


def test_nearest_equals_least_of_all_pairs_and_never_exceeds_assigned(spark, sf001):
    pairs = jobs.incident_station_pairs(spark, sf001).where("dr_no IS NOT NULL")
    best = {}
    for r in pairs.collect():
        key = (r.dr_no, r.lat, r.lon)
        best.setdefault(key, []).append((r.distance_km, r.prec))
    expected = set()
    for key, options in best.items():
        least = min(d for d, _ in options if d is not None)
        expected.update((key, prec) for d, prec in options if d == least)
    nearest = jobs.nearest_station_per_incident(spark, sf001).collect()
    assert {((r.dr_no, r.lat, r.lon), r.prec) for r in nearest} == expected
    assigned = {
        r.dr_no: r.distance_km for r in jobs.assigned_station_per_incident(spark, sf001).collect()
    }
    for r in nearest:
        if r.dr_no in assigned:
            assert r.distance_km <= assigned[r.dr_no] + 1e-9


def test_sql_and_dataframe_top_months_agree(spark, sf001):
    a = jobs.top_months_per_year(spark, sf001).drop("month_rank")
    b = jobs.top_months_per_year_sql(spark, sf001)
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)


def test_raw_day_segments_never_exceed_enriched(spark, sf001):
    raw = {r.segment: r.incident_count for r in jobs.street_day_segments_raw(spark, sf001).collect()}
    enriched = {r.segment: r.incident_count for r in jobs.street_day_segments(spark, sf001).collect()}
    assert all(n <= enriched[s] for s, n in raw.items())
