"""Jobs that write tables: upserts are idempotent and partitioned exports read back by year."""

import os
import tempfile

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from blotter.plans.incidents import enrich
from blotter.plans.versions import SLIM_ENRICHED, export_by_year, latest_versions, merge_extract
from blotter.sources.files import write_parquet
from blotter.sources.tables import IncidentTables
from blotter.sources.versioned import VersionedTable, key_bounds
from blotter.sources.workspace import shared_root
from tests.test_hand_worked_queries import reports


def _rows(df):
    return sorted((tuple(r) for r in df.select(*SLIM_ENRICHED).collect()), key=str)


def test_a_merged_extract_is_applied_once(spark, odd, tmp_path):
    t = IncidentTables(spark, odd)
    table = VersionedTable(spark, f"file://{tmp_path}/merged", "dr_no")
    merged = merge_extract(table, t.history, t.current, t.geocodes, "a", "b")
    assert _rows(merge_extract(table, t.history, t.current, t.geocodes, "a", "b")) == _rows(merged)
    assert len(table.versions()) == 2
    table.upsert(enrich(t.current, t.geocodes))
    assert _rows(table.read()) == _rows(merged)
    history = enrich(t.history, t.geocodes)
    kept = history.join(t.current.select("dr_no").distinct(), "dr_no", "left_anti")
    assert _rows(merged) == _rows(kept.unionByName(enrich(t.current, t.geocodes)))


def test_upserts_rewrite_only_the_parts_they_touch(spark, tmp_path):
    shared_root(spark)
    table = VersionedTable(spark, f"file://{tmp_path}/t", "id")
    rows = [(i, f"v{i}") for i in range(100)] + [(7, "again"), (None, "no key")]
    df = spark.createDataFrame(rows, "id long, v string")
    first = table.write(df, key_bounds(df, "id", 10))
    assert len(first.folders) == 10 and sorted(map(tuple, table.read().collect()), key=str) == sorted(rows, key=str)
    batch = spark.createDataFrame([("new", 7), ("more", 7), ("added", 105)], "v string, id long")
    second = table.upsert(batch)
    assert len({*first.folders} & {*second.folders}) == 8
    want = [r for r in rows if r[0] != 7] + [(7, "new"), (7, "more"), (105, "added")]
    assert sorted(map(tuple, table.read().collect()), key=str) == sorted(want, key=str)
    assert table.read(first).count() == len(rows)


@pytest.mark.parametrize("stops_at", [1, 2, 3])
def test_a_stopped_upsert_leaves_the_earlier_version(spark, tmp_path, monkeypatch, stops_at):
    shared_root(spark)
    table = VersionedTable(spark, f"file://{tmp_path}/t", "id")
    table.write(spark.range(50), [10, 30])
    steps = iter(range(1, 9))

    def stopping(step):
        def run(*args):
            if next(steps) == stops_at:
                raise RuntimeError("stopped")
            return step(*args)

        return run

    with monkeypatch.context() as m:
        m.setattr(table, "_store", stopping(table._store))
        m.setattr(table, "_commit", stopping(table._commit))
        with pytest.raises(RuntimeError):
            table.upsert(spark.range(5, 60))
    assert sorted(r.id for r in table.read().collect()) == list(range(50))
    table.upsert(spark.range(5, 60))
    assert sorted(r.id for r in table.read().collect()) == list(range(60))


def test_year_partitions_read_back_exactly(spark, odd):
    t = IncidentTables(spark, odd)
    path = os.path.join(tempfile.mkdtemp(prefix="blotter-export-"), "by_year")
    written = export_by_year(t.incidents(), t.geocodes, path)
    back = spark.read.parquet(path)
    for year in (2012, 2021):
        one = back.where(F.col("occ_year") == year)
        expected = written.where(F.col("occ_year") == year)
        assert _rows(one) == _rows(expected)
        assert one.count() > 0
    assert back.where(F.col("occ_year").isNull()).count() == written.where("occ_year IS NULL").count()
    folders = {p for p in os.listdir(path) if p.startswith("occ_year=")}
    assert "occ_year=__HIVE_DEFAULT_PARTITION__" in folders


def test_validation_writes_quarantine_and_clean_tables_in_one_pass(spark, odd):
    from blotter.plans.incidents import quarantine, validate

    t = IncidentTables(spark, odd)
    rows = t.incidents(with_source=True)
    path = os.path.join(tempfile.mkdtemp(prefix="blotter-validate-"), "checked")
    reasons = quarantine(rows, path)
    failures, passing = validate(rows)
    key = ["dr_no", "source", "reason"]
    assert sorted(map(tuple, reasons.select(*key).collect()), key=str) == sorted(
        map(tuple, failures.select(*key).collect()), key=str
    )
    clean = spark.read.parquet(os.path.join(path, "passed=true"))
    assert clean.count() == passing.count()
    assert clean.where("size(reasons) > 0").count() == 0


def test_rows_are_not_sorted_to_write_two_folders(spark, monkeypatch, tmp_path):
    key, seen, write = "spark.sql.maxConcurrentOutputFileWriters", [], DataFrameWriter.parquet

    def watched(writer, path):
        seen.append(int(spark.conf.get(key)))
        write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", watched)
    before = spark.conf.get(key)
    path = f"file://{tmp_path}/halves"
    write_parquet(spark.range(10, numPartitions=1).selectExpr("id", "id % 2 = 0 AS even"), path, ("even",))
    assert seen[0] >= 2 and spark.conf.get(key) == before
    assert sorted(map(tuple, spark.read.schema("id long, even boolean").parquet(path).collect())) == [(i, i % 2 == 0) for i in range(10)]


def test_only_reports_filed_again_are_moved_to_find_the_latest(spark):
    rows = [(i, "incident_history", "IC") for i in range(200)]
    again = [(500, "incident_history", "AA"), (500, "incident_current", "IC"), (None, "incident_history", "IC"), (None, "incident_history", "IC")]
    got = latest_versions(reports(spark, "dr_no source status", rows + again)).select("dr_no", "source", "status", "versions").collect()
    assert [tuple(r) for r in got[:200]] == [(*r, 1) for r in rows]
    assert {tuple(r) for r in got[200:]} == {(500, "incident_current", "IC", 2), (None, "incident_history", "IC", 1)}


def test_command_line_runner_writes_a_job_result(spark, odd):
    from blotter.__main__ import available_jobs, main

    assert "top_months_per_year" in available_jobs()
    out = os.path.join(tempfile.mkdtemp(prefix="blotter-cli-"), "segments")
    assert main(["street_day_segments_raw", odd, "--output", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["segment", "incident_count"]
    assert written.count() >= 1
