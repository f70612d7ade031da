"""Exact largest inner products by norm-bucketed retrieval.

Vectors are grouped by length, and queries meet the groups in blocks.  A
query first gets a score that its k-th best cannot fall below, from the
longest vectors of all.  In a group that score means a least cosine.  If it is
high, one strong coordinate rules most vectors out; if not, their length does.
Only the rest are multiplied out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Groups by length, and vectors or queries that one task multiplies at a time.
LENGTH_GROUPS = 16
BLOCK = 4096

# The longest vectors that give every query its first bound.
SEEDS = 1024

# From this least cosine on, a coordinate prunes better than the length.
COORDINATE_COSINE = 0.5


def packed_vectors(vectors: DataFrame, scale: float, id_column: str, vector_column: str) -> DataFrame:
    """Usable vectors as ``id, vector (packed floor(scale * x)), length, dims``."""

    @F.pandas_udf("vector binary, length double, dims int")
    def pack(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            whole = [np.floor(scale * np.asarray(v, np.float64)) for v in batch]
            yield pd.DataFrame(
                {"vector": [v.tobytes() for v in whole], "length": [math.sqrt(v @ v) for v in whole], "dims": [len(v) for v in whole]}
            )

    x = F.col(vector_column)
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = vectors.where((F.size(x) > 0) & finite)
    return usable.select(F.col(id_column).alias("id"), pack(x).alias("p")).select("id", "p.*")


def _matrix(vectors, dims: int) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), np.float64).reshape(-1, dims)


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to the smaller id."""
    if len(scores) > k:
        least = np.partition(scores, -k)[-k]
        places = np.flatnonzero(scores >= least)
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((ids[places], -scores[places]))[:k]]


def candidates(query: np.ndarray, bound: float, vectors: np.ndarray, lengths: np.ndarray, unit: np.ndarray) -> np.ndarray:
    """Places of the vectors that may score ``bound`` or more; ``lengths`` descend.

    A unit vector within cosine c of the query has, in the query's strongest
    coordinate q, a value between q*c - r and q*c + r with r the product of
    both sines, or more if it is closer still.
    """
    size = math.sqrt(query @ query)
    if bound <= 0 or not size or not lengths[0]:
        return np.arange(len(vectors)) if bound <= 0 else np.empty(0, np.int64)
    cosine = bound / (size * lengths[0]) * (1 - 1e-9)
    if cosine > 1:
        return np.empty(0, np.int64)
    if cosine < COORDINATE_COSINE:
        return np.arange(np.searchsorted(-lengths, -bound / size * (1 - 1e-9), side="right"))
    at = int(np.abs(query).argmax())
    strong = abs(query[at]) / size
    low = strong * cosine - math.sqrt(max(0.0, (1 - strong**2) * (1 - cosine**2)))
    values = unit[:, at] if query[at] > 0 else -unit[:, at]
    return np.flatnonzero(values >= low - 1e-9)


def top_products(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    scale: float = 64.0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """The k highest inner products of each query with all other rows.

    Components count as floor(scale * x); products are exact below 2**53.
    Returns ``query_id``, ``rank`` from 1, the id and ``score``; ties go to the
    smaller id.  Rows whose vector is null, or holds a null or non-finite
    component or none at all, take no part.  Vectors of other dimensions than the query's are
    not compared with it.  Ids must be unique.
    """
    marked = vectors.select(id_column, vector_column, F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = packed_vectors(marked, scale, id_column, vector_column)
    rows = rows.join(marked.select(F.col(id_column).alias("id"), "asks"), "id").checkpoint()
    count = rows.count()
    seeds = rows.orderBy(F.desc("length"), "id").limit(SEEDS).select("id", "vector", "dims").toPandas()
    edges = rows.approxQuantile("length", [i / LENGTH_GROUPS for i in range(1, LENGTH_GROUPS)], 0.01) if count else []

    # Equal lengths share a group, so groups are split further by id.
    splits = -(-count // (LENGTH_GROUPS * BLOCK)) or 1
    group = sum((F.when(F.col("length") >= e, 1).otherwise(0) for e in edges), F.lit(0))
    part = F.pmod(F.xxhash64("id"), F.lit(splits))
    columns = [F.collect_list(c).alias(c + "s") for c in ("id", "vector")]
    stored = rows.groupBy("dims", group.alias("g"), part.alias("part")).agg(*columns)

    query_blocks = -(-count // BLOCK) or 1
    block = F.pmod(F.xxhash64("id"), F.lit(query_blocks)).alias("block")
    asking = rows.where("asks").groupBy("dims", block).agg(F.collect_list("id").alias("queries"), F.collect_list("vector").alias("asked"))
    meet = stored.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)).cast("array<bigint>")))
    pairs = meet.join(asking, ["dims", "block"]).repartition("g", "part", "block")
    first = {int(d): (s["id"].to_numpy(), _matrix(s["vector"], int(d))) for d, s in seeds.groupby("dims")}

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dims, ids, stored, queries, asked in batch.itertuples(index=False):
                yield _search_block(dims, np.asarray(ids), stored, queries, asked, first.get(dims), k)

    kind = rows.schema["id"].dataType.simpleString()
    blocks = pairs.select("dims", "ids", "vectors", "queries", "asked")
    found = blocks.mapInPandas(search, f"query_id {kind}, id {kind}, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_column), "score")


def _search_block(dims, ids, stored, queries, asked, seeds, k) -> pd.DataFrame:
    vectors = _matrix(stored, dims)
    lengths = np.sqrt((vectors * vectors).sum(axis=1))
    order = np.argsort(-lengths, kind="stable")
    ids, vectors, lengths = ids[order], vectors[order], lengths[order]
    unit = vectors / np.maximum(lengths, 1e-300)[:, None]
    out = []
    for own, query in zip(queries, _matrix(asked, dims)):
        bound = -math.inf
        if seeds is not None:
            first = (seeds[1] @ query)[seeds[0] != own]
            bound = np.partition(first, -k)[-k] if len(first) >= k else bound
        places = candidates(query, bound, vectors, lengths, unit)
        places = places[ids[places] != own]
        scores = vectors[places] @ query
        top = best(scores, ids[places], k)
        top = top[scores[top] >= bound]
        out.append((np.full(len(top), own), ids[places[top]], scores[top].astype(np.int64)))
    return pd.DataFrame(dict(zip(("query_id", "id", "score"), map(np.concatenate, zip(*out)))))
