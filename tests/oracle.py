"""Run expected-result DuckDB SQL over the Parquet tables and compare with Spark output."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ("incident_history", "incident_current", "geocodes", "zip_income", "police_stations")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


# DuckDB result types and the Spark types they correspond to.
DUCK_TO_SPARK = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "DATE": "date",
    "TIMESTAMP": "timestamp",
    "BOOLEAN": "boolean",
    "VARCHAR[]": "array<string>",
}


def _connect(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def duck_rows(folder: str, query: str) -> tuple[list[str], list[tuple]]:
    cur = _connect(folder).execute(query)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def duck_types(folder: str, query: str) -> list[str]:
    rel = _connect(folder).sql(query)
    return [DUCK_TO_SPARK.get(str(t), str(t)) for t in rel.types]


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, list):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalise(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_same_rows(spark_df, folder: str, query: str, digits: int = 6) -> None:
    """The Spark result and the DuckDB result hold the same multiset of rows."""
    cols, expected = duck_rows(folder, query)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    spark_types = [f.dataType.simpleString() for f in spark_df.schema.fields]
    assert spark_types == duck_types(folder, query), (spark_types, duck_types(folder, query))
    got = [tuple(r) for r in spark_df.collect()]
    g, e = normalise(got, digits), normalise(expected, digits)
    if g != e:
        missing = list((e - g).items())[:5]
        extra = list((g - e).items())[:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(expected)} expected; missing {missing}; unexpected {extra}"
        )
