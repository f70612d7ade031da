"""Written tables, streams and lookups over repeated runs, odd values and more sites.

All incident rows are made up for these tests.
"""

import shutil

import pytest
from pyspark.sql import functions as F

from blotter import jobs
from blotter.functions.codes import code_to_int
from blotter.operators.joins import salted_join
from blotter.operators.nearest import nearest_site_table
from blotter.sources.files import read_csv, write_csv
from blotter.sources.workspace import shared_root


@pytest.fixture()
def tables(spark, sf001, tmp_path):
    """A copy of the tables with the current extract as a folder of part files."""
    for name in ("incident_history", "geocodes", "zip_income", "police_stations"):
        shutil.copy(f"{sf001}/{name}.parquet", tmp_path / f"{name}.parquet")
    current = spark.read.parquet(f"{sf001}/incident_current.parquet").limit(600)
    current.repartition(3).write.parquet(f"{tmp_path}/incident_current.parquet")
    return str(tmp_path)


def test_streams_continue_where_they_stopped(spark, tables):
    current = spark.read.parquet(f"{tables}/incident_current.parquet")
    more = current.limit(50).cache()
    more.count()
    assert jobs.stream_monthly_counts(spark, tables).agg(F.sum("incident_count")).first()[0] == current.count()
    rows = jobs.stream_enrich_current(spark, tables).count()
    assert jobs.stream_enrich_current(spark, tables).count() == rows
    more.coalesce(1).write.mode("append").parquet(f"{tables}/incident_current.parquet")
    assert jobs.stream_monthly_counts(spark, tables).agg(F.sum("incident_count")).first()[0] == 650
    assert jobs.stream_enrich_current(spark, tables).count() > rows


def test_a_replaced_extract_is_streamed_anew(spark, sf001, tmp_path):
    current = spark.read.parquet(f"{sf001}/incident_current.parquet")
    shutil.copy(f"{sf001}/geocodes.parquet", tmp_path / "geocodes.parquet")
    for rows in (300, 700):
        current.limit(rows).coalesce(1).write.parquet(f"{tmp_path}/{rows}")
        (part,) = (tmp_path / str(rows)).glob("*.parquet")
        shutil.copy(part, tmp_path / "incident_current.parquet")
        for _ in range(2):
            counted = jobs.stream_monthly_counts(spark, str(tmp_path)).agg(F.sum("incident_count")).first()[0]
            assert counted == rows
            passed = jobs.stream_dedup_reports(spark, str(tmp_path))
            assert passed.count() == current.limit(rows).select("dr_no").distinct().count()


def test_the_stored_enriched_table_is_used_until_its_files_change(spark, tables):
    written = jobs.enrich_incidents(spark, tables).inputFiles()
    for job in (jobs.top_months_per_year, jobs.street_day_segments):
        assert set(job(spark, tables).inputFiles()) == set(written)
    before = jobs.top_months_per_year(spark, tables).count()
    current = spark.read.parquet(f"{tables}/incident_current.parquet")
    late = F.lit("01/02/2031 12:00:00 AM")
    current.limit(1).withColumn("date_occ", late).coalesce(1).write.mode("append").parquet(f"{tables}/incident_current.parquet")
    assert jobs.top_months_per_year(spark, tables).count() == before + 1


def test_a_second_run_replaces_the_enriched_table(spark, tables):
    first = jobs.enrich_incidents(spark, tables)
    files, count = set(first.inputFiles()), first.count()
    second = jobs.enrich_incidents(spark, tables)
    folders = {f.rsplit("/", 1)[0] for f in files | set(second.inputFiles())}
    assert len(folders) == 1 and second.count() == count and not files & set(second.inputFiles())


def test_three_hundred_stations(spark, tables):
    one = spark.read.parquet(f"{tables}/police_stations.parquet").limit(1)
    far = one.withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(300))))
    far = far.select((F.col("x") + 20 + F.col("k") / 100).alias("x"), "y", (F.col("fid") + 1000 + F.col("k")).alias("fid"),
                     "division", "location", (F.col("prec") + 1000 + F.col("k")).alias("prec"))
    stations = spark.read.parquet(f"{tables}/police_stations.parquet")
    jobs_of_stations = (jobs.nearest_vs_assigned_mismatch, jobs.distance_bands_to_nearest_station, jobs.stream_nearest_distance_by_year)
    before = [sorted(map(str, job(spark, tables).collect())) for job in jobs_of_stations[:2]]
    stations.unionByName(far.select(stations.columns)).write.parquet(f"{tables}/more")
    shutil.move(f"{tables}/police_stations.parquet", f"{tables}/few")
    shutil.move(f"{tables}/more", f"{tables}/police_stations.parquet")
    assert [sorted(map(str, job(spark, tables).collect())) for job in jobs_of_stations[:2]] == before
    assert jobs_of_stations[2](spark, tables).count() > 0


def test_sites_across_the_date_line(spark):
    shared_root(spark)
    points = spark.createDataFrame([(10.0, 179.999)], "lat double, lon double")
    sites = spark.createDataFrame([(1, 10.0, -179.999), (2, 10.0, 179.9)], "site int, y double, x double")
    found = nearest_site_table(points, sites, "y", "x", ["site"], max_direct_sites=1).collect()
    assert [r.site for r in found] == [1]


def test_rows_without_a_key_are_spread(spark):
    fact = spark.range(20_000, numPartitions=4).select("id", F.lit(None).cast("long").alias("k"))
    joined = salted_join(fact, spark.createDataFrame([(1, "a")], "k long, v string"), ["k"], "left")
    tasks = joined.groupBy(F.spark_partition_id()).count().collect()
    assert joined.count() == 20_000 and len(tasks) > 2


def test_text_survives_a_csv_round_trip(spark, tmp_path):
    rows = [('say "hi"', "two\nlines"), ("back\\slash", ' , "'), (None, "z")]
    df = spark.createDataFrame(rows, "a string, b string")
    write_csv(df, f"{tmp_path}/csv")
    assert sorted(map(str, read_csv(spark, f"{tmp_path}/csv", df.schema).collect())) == sorted(map(str, df.collect()))


def test_code_text(spark):
    df = spark.createDataFrame([("102",), ("102.0",), ("102\n",), ("x",), (None,), ("10.5",)], "c string")
    assert [r[0] for r in df.select(code_to_int("c")).collect()] == [102, 102, None, None, None, None]
