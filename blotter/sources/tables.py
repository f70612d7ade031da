"""Readers for the incident tables kept as Parquet under one folder.

A folder holds ``incident_history.parquet``, ``incident_current.parquet``,
``geocodes.parquet``, ``zip_income.parquet`` and ``police_stations.parquet``
(each a file or a directory of part files).  Paths are plain strings, so any
Hadoop-compatible URI works.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.sources.files import read_extract_csv
from blotter.sources.schemas import (
    CURRENT,
    EXTRACTS,
    GEOCODES,
    HISTORY,
    INCOME,
    STATIONS,
    TABLE_SCHEMAS,
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table with its declared schema (columns bound by name)."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def read_extracts(
    spark: SparkSession,
    folder: str,
    extracts: tuple[str, ...] = EXTRACTS,
    with_source: bool = False,
) -> DataFrame:
    """Append the raw incident extracts, keeping repeated rows.

    ``with_source`` adds a ``source`` column naming the extract of each row.
    """
    parts = []
    for name in extracts:
        df = read_table(spark, folder, name)
        if with_source:
            df = df.withColumn("source", F.lit(name))
        parts.append(df)
    return append(*parts)


def import_csv_tables(spark: SparkSession, source: str, folder: str) -> None:
    """Turn the five tables as published, ``<table>.csv`` in ``source``, into a new folder of Parquet tables.

    Every job can then read ``folder``.  A table that is already there is an error.
    """
    for name, schema in TABLE_SCHEMAS.items():
        read_extract_csv(spark, f"{source.rstrip('/')}/{name}.csv", schema).write.parquet(table_path(folder, name))


def append(*frames: DataFrame) -> DataFrame:
    """Append any number of frames by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), frames)


class IncidentTables:
    """The five tables of one folder, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def history(self) -> DataFrame:
        return self.table(HISTORY)

    @property
    def current(self) -> DataFrame:
        return self.table(CURRENT)

    def incidents(self, with_source: bool = False) -> DataFrame:
        """Both extracts appended, repeated rows kept."""
        return read_extracts(self.spark, self.folder, EXTRACTS, with_source)

    @property
    def geocodes(self) -> DataFrame:
        return self.table(GEOCODES)

    @property
    def income(self) -> DataFrame:
        return self.table(INCOME)

    @property
    def stations(self) -> DataFrame:
        return self.table(STATIONS)
