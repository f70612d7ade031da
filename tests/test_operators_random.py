"""Operators against brute-force answers on small random tables built by the tests."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from blotter.operators.ranking import first_per_key, top_n_per_group, top_n_with_ties
from blotter.operators.regions import label_regions
from blotter.operators.sketches import heavy_hitters

SETTINGS = settings(
    max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture]
)


@SETTINGS
@given(st.lists(st.integers(0, 6), min_size=0, max_size=40), st.integers(1, 5))
def test_top_n_with_ties_matches_ranks(spark, values, n):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "k int, v long")
    got = sorted((r.k, r.rank) for r in top_n_with_ties(df, "v", n, "rank").collect())
    expected = []
    for i, v in enumerate(values):
        rank = 1 + sum(1 for w in values if w > v)
        if rank <= n:
            expected.append((i, rank))
    assert got == sorted(expected)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 5)), min_size=1, max_size=40))
def test_top_n_per_group_matches_ranks(spark, rows):
    df = spark.createDataFrame([(g, i, v) for i, (g, v) in enumerate(rows)], "g int, k int, v long")
    got = sorted((r.k, r.r) for r in top_n_per_group(df, ["g"], "v", 2, "r").collect())
    expected = []
    for i, (g, v) in enumerate(rows):
        rank = 1 + sum(1 for h, w in rows if h == g and w > v)
        if rank <= 2:
            expected.append((i, rank))
    assert got == sorted(expected)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 3), st.one_of(st.none(), st.sampled_from(["a", "b", "c"]))), min_size=1, max_size=30))
def test_first_per_key_matches_lowest_with_nulls_first(spark, rows):
    df = spark.createDataFrame(rows, "key int, z string")
    got = Counter(tuple(r) for r in first_per_key(df, ["key"], "z").collect())
    expected = Counter()
    for key in {k for k, _ in rows}:
        zs = [z for k, z in rows if k == key]
        lowest = None if None in zs else min(zs)
        expected.update((key, z) for z in zs if z == lowest)
    assert got == expected


@SETTINGS
@given(st.lists(st.sampled_from("abcdefghij"), min_size=1, max_size=60), st.sampled_from([2, 3]))
def test_heavy_hitters_bounds(spark, values, k):
    df = spark.createDataFrame([(v,) for v in values], "v string").repartition(3)
    share = 0.2
    got = {r.value: r.estimate for r in heavy_hitters(df, "v", share, k=k).collect()}
    true = Counter(values)
    n = len(values)
    for v, c in true.items():
        if c >= share * n + n / (k + 1):
            assert v in got
    for v, est in got.items():
        assert est <= true[v] and true[v] - est <= n / (k + 1)


@SETTINGS
@given(st.sets(st.tuples(st.integers(0, 6), st.integers(0, 6)), min_size=1, max_size=20))
def test_regions_match_union_find(spark, cells):
    df = spark.createDataFrame(sorted(cells), "cell_lat int, cell_lon int")
    got = {(r.cell_lat, r.cell_lon): (r.region_lat, r.region_lon) for r in label_regions(df).collect()}
    parent = {c: c for c in cells}

    def find(c):
        while parent[c] != c:
            c = parent[c]
        return c

    for a in cells:
        for b in cells:
            if abs(a[0] - b[0]) <= 1 and abs(a[1] - b[1]) <= 1:
                ra, rb = find(a), find(b)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    for c in cells:
        assert got[c] == min(d for d in cells if find(d) == find(c))
