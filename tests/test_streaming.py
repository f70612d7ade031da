"""Streaming jobs resume from their checkpoint without losing or repeating input."""

import os
import tempfile

from pyspark.sql import functions as F

from blotter.sources.schemas import RAW_INCIDENT_SCHEMA
from blotter.streaming import io as stream_io
from blotter.streaming import jobs as streams


def _arrive(spark, source, folder, part, fraction_ids):
    rows = source.where(F.col("_part").isin(*fraction_ids)).drop("_part")
    rows.coalesce(1).write.mode("append").parquet(folder)
    return rows


def test_running_counts_survive_a_stop(spark, odd):
    source = spark.read.schema(RAW_INCIDENT_SCHEMA).parquet(f"{odd}/incident_current.parquet")
    source = source.withColumn("_part", F.pmod(F.xxhash64("dr_no", "date_rptd", "status"), F.lit(3)))
    base = tempfile.mkdtemp(prefix="blotter-stream-")
    arriving = os.path.join(base, "arriving")
    results, checkpoint = os.path.join(base, "results"), os.path.join(base, "checkpoint")

    _arrive(spark, source, arriving, 0, [0])
    stream_io.update_result_table(
        streams.monthly_counts_stream(stream_io.read_arriving(spark, arriving)), results, checkpoint
    )
    _arrive(spark, source, arriving, 1, [1, 2])
    stream_io.update_result_table(
        streams.monthly_counts_stream(stream_io.read_arriving(spark, arriving)), results, checkpoint
    )
    got = sorted(
        (tuple(r) for r in stream_io.read_result_table(spark, results, ["year", "month"]).collect()),
        key=str,
    )
    expected = sorted(
        (tuple(r) for r in streams.monthly_counts_stream(source.drop("_part")).collect()), key=str
    )
    assert got == expected


def test_appended_alerts_are_not_repeated_after_a_stop(spark, odd):
    source = spark.read.schema(RAW_INCIDENT_SCHEMA).parquet(f"{odd}/incident_current.parquet")
    source = source.withColumn("_part", F.pmod(F.xxhash64("dr_no", "date_rptd", "status"), F.lit(2)))
    base = tempfile.mkdtemp(prefix="blotter-stream-")
    arriving = os.path.join(base, "arriving")
    sink, checkpoint = os.path.join(base, "sink"), os.path.join(base, "checkpoint")

    _arrive(spark, source, arriving, 0, [0])
    stream_io.append_to_table(streams.late_reports_stream(stream_io.read_arriving(spark, arriving)), sink, checkpoint)
    stream_io.append_to_table(streams.late_reports_stream(stream_io.read_arriving(spark, arriving)), sink, checkpoint)
    _arrive(spark, source, arriving, 1, [1])
    got = stream_io.append_to_table(
        streams.late_reports_stream(stream_io.read_arriving(spark, arriving)), sink, checkpoint
    )
    expected = streams.late_reports_stream(source.drop("_part"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)


def _raw_rows(spark, rows):
    df = spark.createDataFrame(rows, "dr_no long, date_occ string, area int")
    return df.select(
        *[F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
          for f in RAW_INCIDENT_SCHEMA.fields]
    )


def test_closed_weeks_ignore_rows_that_arrive_too_late(spark):
    base = tempfile.mkdtemp(prefix="blotter-weeks-")
    arriving = os.path.join(base, "arriving")
    sink, checkpoint = os.path.join(base, "sink"), os.path.join(base, "checkpoint")

    def run():
        stream = streams.weekly_counts_stream(stream_io.read_arriving(spark, arriving), lateness="7 days")
        return stream_io.append_to_table(stream, sink, checkpoint)

    # Monday 2024-01-01 opens the first week; a row five weeks later moves the watermark past it.
    _raw_rows(spark, [(1, "01/01/2024 12:00:00 AM", 1), (2, "01/03/2024 12:00:00 AM", 1),
                      (3, "02/05/2024 12:00:00 AM", 1)]).coalesce(1).write.mode("append").parquet(arriving)
    first = {(r.week_start.date().isoformat(), r.incident_count) for r in run().collect()}
    assert ("2024-01-01", 2) in first
    # A row for the closed first week arrives late and is dropped.
    _raw_rows(spark, [(4, "01/02/2024 12:00:00 AM", 1), (5, "03/11/2024 12:00:00 AM", 1)]).coalesce(
        1
    ).write.mode("append").parquet(arriving)
    second = {(r.week_start.date().isoformat(), r.incident_count) for r in run().collect()}
    assert ("2024-01-01", 2) in second
    assert not any(week == "2024-01-01" and n != 2 for week, n in second)
    assert ("2024-02-05", 1) in second
