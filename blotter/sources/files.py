"""Writers and the CSV readers used for exchange with other tools.

Parquet is the format between our own jobs: it is columnar, carries its
schema and lets scans prune columns and push filters.  CSV is kept for
exchange with tools that only read text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Published headers whose column has another name here.
HEADER_ALIASES = {"estimated_median_income": "median_income"}

# A task that writes to up to this many sub-folders keeps a file open in each.
OPEN_FILES = 4
_OPEN_FILES_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def _csv_reader(spark: SparkSession, path: str) -> DataFrameReader:
    """A reader of headed CSV that lets many tasks share a file where its text allows.

    Text in quotes may hold line breaks.  A line inside such text has an odd
    number of quotes, so a first pass over the lines tells whether there is one;
    only then must each file be read from start to end by one task.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    breaks = not spark.read.text(path).where(quotes % 2 == 1).isEmpty()
    return spark.read.option("header", True).option("multiLine", breaks).option("escape", '"')


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a headed CSV file or folder; quoted text may hold line breaks and doubled quotes.

    With ``schema`` the header must name the declared columns
    (``enforceSchema`` off), so a file whose columns are in another order or
    differently named is rejected instead of being bound by position.
    Without it, types are inferred, which costs an extra pass over the data.
    """
    reader = _csv_reader(spark, path)
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    return reader.option("enforceSchema", False).schema(schema).csv(path)


def column_name(header: str) -> str:
    """A published header as a column name: ``Date Rptd`` is ``date_rptd``, ``Part 1-2`` is ``part_1_2``."""
    name = re.sub(r"\W+", "_", header.strip()).lower()
    return HEADER_ALIASES.get(name, name)


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """A headed CSV file or folder with every column as text, named as in our tables.

    Text comes through unchanged, but empty text is NULL.
    """
    text = _csv_reader(spark, path).csv(path)
    named = text.toDF(*map(column_name, text.columns))
    return named.select(*(F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in named.columns))


def read_extract_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV extract under its published headers with the columns of ``schema``.

    Headers may come in any order and with padding; further columns are left
    out and a missing one is an error.  A value that does not fit its column's
    type becomes NULL.
    """
    named = read_csv_text(spark, path)
    return named.select(*(F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema))


def files_stamp(spark: SparkSession, *paths: str) -> str:
    """A text that changes when a file under one of the paths is added, removed or replaced.

    Only names, sizes and times of the files are read.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(list(paths))
    own = F.xxhash64("path", "length", "modificationTime")
    count, mixed = files.select(own.alias("own")).agg(F.count("*"), F.bit_xor("own")).first()
    return f"{count}-{(mixed or 0) & (1 << 64) - 1:016x}"


def write_csv(df: DataFrame, path: str) -> None:
    """Write a headed CSV folder, replacing earlier output at ``path``.

    Leading and trailing spaces of text are kept (Spark trims them by
    default), so padded values survive a round trip; NULL is an empty field
    and an empty string is written quoted.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


@contextmanager
def _several_open_files(spark: SparkSession) -> Iterator[None]:
    before = spark.conf.get(_OPEN_FILES_KEY, None)
    spark.conf.set(_OPEN_FILES_KEY, OPEN_FILES)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_OPEN_FILES_KEY)
        else:
            spark.conf.set(_OPEN_FILES_KEY, before)


def write_parquet(
    df: DataFrame, path: str, partition_by: tuple[str, ...] = ()
) -> None:
    """Write a Parquet folder, replacing earlier output at ``path``.

    ``partition_by`` lays the rows out in one sub-folder per value, so later
    readers that filter on those columns read only the matching folders.  Rows
    are sorted by these values only in tasks that meet more than OPEN_FILES of them.
    """
    writer = df.write.mode("overwrite")
    if not partition_by:
        writer.parquet(path)
        return
    with _several_open_files(df.sparkSession):
        writer.partitionBy(*partition_by).parquet(path)
