"""Parquet tables that change by whole versions, so a reader never meets a half-written one.

Rows lie in parts by ranges of their key.  A version is a small file that lists
the folders it consists of; it is written last, in one step, after all of its
data.  Until then readers see the version before it, also when a job stops half
way.  An upsert writes the new rows, and again only those parts that hold keys of
the batch; all other folders are shared between versions.

One job at a time may write to a table.  Data of earlier versions stays until
its owner removes it.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PARTS = 64

_VERSION = "number int, tag string, schema string, bounds array<bigint>, folders array<string>"


class Version(NamedTuple):
    number: int
    tag: str
    schema: str
    bounds: list[int]
    folders: list[str]


def key_bounds(keys: DataFrame, key: str, parts: int = PARTS) -> list[int]:
    """Keys that cut a table into about equal parts."""
    cuts = keys.approxQuantile(key, [i / parts for i in range(1, parts)], 1 / (4 * parts))
    return sorted({int(c) for c in cuts})


class VersionedTable:
    """The versions of the table under ``path``; its key is a whole number."""

    def __init__(self, spark: SparkSession, path: str, key: str):
        self.spark, self.path, self.key = spark, path.rstrip("/"), key

    def versions(self) -> list[Version]:
        """All complete versions, oldest first."""
        try:
            rows = self.spark.read.schema(_VERSION).json(f"{self.path}/versions/*").collect()
        except AnalysisException as e:
            if e.getCondition() == "PATH_NOT_FOUND":
                return []
            raise
        return sorted(Version(*r) for r in rows)

    def find(self, tag: str) -> Version | None:
        """The newest version with this tag."""
        return next((v for v in reversed(self.versions()) if v.tag == tag), None)

    def read(self, version: Version | None = None) -> DataFrame:
        """The rows of a version, by default the newest."""
        version = version or self.versions()[-1]
        return self._rows(version.folders, version.schema)

    def _rows(self, folders: Sequence[str], schema: str) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*(f"{self.path}/{f}" for f in folders))

    def write(self, rows: DataFrame, bounds: Sequence[int], tag: str = "") -> Version:
        """A new version that holds just ``rows``."""
        return self._commit(tag, _ddl(rows), bounds, self._store(rows, bounds))

    def upsert(self, batch: DataFrame, onto: Version | None = None, tag: str = "") -> Version:
        """A new version: ``onto`` with all rows of the batch's keys replaced by the batch.

        Rows with other keys stay, new keys are added and repeated rows stay
        repeated, so a second upsert of the same batch changes nothing.
        """
        base = onto or self.versions()[-1]
        layout = self.spark.createDataFrame([], base.schema)
        added = self._store(batch.select(*layout.columns), base.bounds)
        touched = {_part(f) for f in added}
        old = [f for f in base.folders if _part(f) in touched]
        keys = self._rows(added, base.schema).select(self.key).distinct()
        kept = self._store(self._rows(old, base.schema).join(keys, self.key, "left_anti"), base.bounds)
        same = [f for f in base.folders if _part(f) not in touched]
        return self._commit(tag, base.schema, base.bounds, [*same, *kept, *added])

    def _store(self, rows: DataFrame, bounds: Sequence[int]) -> list[str]:
        """Write rows by part and return the folders that got any."""
        name = f"data/{uuid.uuid4().hex}"
        placed = rows.withColumn("_part", _part_of(F.col(self.key), bounds)).hint("rebalance", "_part")
        placed.write.partitionBy("_part").parquet(f"{self.path}/{name}")
        parts = self.spark.read.schema(placed.schema).parquet(f"{self.path}/{name}").select("_part").distinct()
        return sorted(f"{name}/_part={r[0]}" for r in parts.collect())

    def _commit(self, tag: str, schema: str, bounds: Sequence[int], folders: Sequence[str]) -> Version:
        number = max((v.number for v in self.versions()), default=0) + 1
        version = Version(number, tag, schema, list(bounds), list(folders))
        one = self.spark.createDataFrame([version], _VERSION).coalesce(1)
        one.write.json(f"{self.path}/versions/{number}-{uuid.uuid4().hex}")
        return version


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)


def _part(folder: str) -> str:
    return folder.rsplit("=", 1)[1]


def _part_of(key: Column, bounds: Sequence[int]) -> Column:
    """How many bounds a key has reached; rows without a key are in part 0."""
    return sum((F.when(key >= b, 1).otherwise(0) for b in bounds), F.lit(0))
