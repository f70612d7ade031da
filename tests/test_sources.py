"""Tables are read with declared schemas bound by column name."""

import os
import tempfile

import pytest

from blotter.__main__ import main
from blotter.plans.incidents import column_types
from blotter.sources.files import column_name, read_csv_text, read_extract_csv, write_csv
from blotter.sources.schemas import GEOCODES, STATIONS, TABLE_SCHEMAS
from blotter.sources.tables import read_table
from blotter.sources.workspace import run_folder


def test_declared_schema_binds_by_name(spark):
    folder = tempfile.mkdtemp(prefix="blotter-tables-")
    rows = spark.createDataFrame([("90001", -118.5, 34.1)], "zipcode string, lon double, lat double")
    rows.write.parquet(os.path.join(folder, f"{GEOCODES}.parquet"))
    got = read_table(spark, folder, GEOCODES).collect()[0]
    assert (got.lat, got.lon, got.zipcode) == (34.1, -118.5, "90001")


def test_missing_declared_column_reads_as_null(spark):
    folder = tempfile.mkdtemp(prefix="blotter-tables-")
    rows = spark.createDataFrame([(-118.2, 34.0, 1, "CENTRAL", 1)], "x double, y double, fid int, division string, prec int")
    rows.write.parquet(os.path.join(folder, f"{STATIONS}.parquet"))
    got = read_table(spark, folder, STATIONS).collect()[0]
    assert got.location is None and got.prec == 1 and got.division == "CENTRAL"


def test_csv_under_published_headers(spark, tmp_path):
    text = 'LON,Location ,LAT,Extra,ZIPcode\n-118.5,"a\nb, ""c""",34.1,x,90001\nwest,,34.2,,\n'
    (tmp_path / "extract.csv").write_text(text)
    schema = "lat double, lon double, zipcode string, location string"
    got = read_extract_csv(spark, f"file://{tmp_path}/extract.csv", spark.createDataFrame([], schema).schema)
    assert [tuple(r) for r in got.collect()] == [(34.1, -118.5, "90001", 'a\nb, "c"'), (34.2, None, None, None)]


def test_column_types_from_text(spark, tmp_path):
    columns = {
        "Whole": ["1", "-7", "2147483647", ""],
        "Long": ["1", "2147483648", "0", "3"],
        "Part 1-2": ["102", "7", "102.0", "9"],
        "Real": ["1e5", ".5", "-3.", ""],
        "Text": ["1", "2", "x", "3"],
        "Spaced": ["1", " 2", "3", "4"],
        "Empty": ["", "", "", ""],
        "Too long": ["9" * 20, "1", "2", "3"],
        "Not": ["NaN", "1", "2", "3"],
    }
    rows = [*zip(*columns.values())]
    want = dict(zip(map(column_name, columns), "int bigint double double string string string double string".split()))
    for name, some in (("a", rows), ("b", rows[::-1] * 2)):
        (tmp_path / f"{name}.csv").write_text("\n".join(map(",".join, [tuple(columns), *some])) + "\n")
        found = column_types(read_csv_text(spark, f"file://{tmp_path}/{name}.csv")).collect()
        assert {r.column_name: r.type for r in found} == want


@pytest.mark.parametrize("text", ["plain, with comma", "two\nlines"])
def test_large_csv_files_are_split_where_no_text_has_line_breaks(spark, tmp_path, text):
    rows = "".join(f'{i},"{text} ""{i}"""\n' for i in range(20_000))
    (tmp_path / "large.csv").write_text("N,Text\n" + rows)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        df = read_csv_text(spark, f"file://{tmp_path}/large.csv")
        tasks = df.rdd.getNumPartitions()
        assert {(int(r.n), r.text) for r in df.collect()} == {(i, f'{text} "{i}"') for i in range(20_000)}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert tasks == 1 if "\n" in text else tasks > 4


def test_published_tables_are_imported_once(spark, odd, tmp_path):
    for name in TABLE_SCHEMAS:
        write_csv(read_table(spark, odd, name), f"file://{tmp_path}/csv/{name}.csv")
    assert main(["import_csv_tables", f"file://{tmp_path}/csv", "--output", f"file://{tmp_path}/tables"]) == 0
    for name in TABLE_SCHEMAS:
        got, want = read_table(spark, f"file://{tmp_path}/tables", name), read_table(spark, odd, name)
        assert got.schema == want.schema and got.exceptAll(want.replace("", None)).count() == 0
        assert got.count() == want.count()


def test_each_run_gets_its_own_folder(spark):
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b and a.rsplit("/", 1)[0] == b.rsplit("/", 1)[0]
