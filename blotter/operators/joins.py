"""Lookup joins of a large fact table against a dimension table.

A dimension is broadcast only after its row count has been checked against
a bound, so the broadcast never grows with the data.  Beyond the bound the
join shuffles both sides, and hot keys of the fact side (found from a seeded
sample) are salted, so one key holding a large share of the rows (one
location may hold a tenth of all incidents) is spread over many tasks
instead of landing in one, while only that key's dimension rows are copied.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StructType,
    TimestampType,
)

# Dimensions up to this many rows are broadcast to every task.
BROADCAST_ROW_LIMIT = 2_000_000

# ... and up to about this many bytes, estimated from the row width.
BROADCAST_BYTE_LIMIT = 256 * 1024 * 1024

# Assumed width in bytes of values whose size varies (text, arrays, maps).
VARIABLE_WIDTH = 64

# Hot keys are spread over this many salt values when a join must shuffle.
SALT_BUCKETS = 32

# A key is hot when it holds this share of a sample of the fact rows ...
HOT_SHARE = 0.001

# ... drawn with this fraction and seed.
HOT_SAMPLE = 0.01
HOT_SEED = 17

# Join strategies a caller may ask for, as Spark join hints.
STRATEGIES = ("broadcast", "merge", "shuffle_hash")

_SALT = "_salt"


def row_width(schema: StructType) -> int:
    """Estimated bytes per row: fixed-size types at their size, others at VARIABLE_WIDTH."""
    total = 0
    for field in schema.fields:
        t = field.dataType
        if isinstance(t, StructType):
            total += row_width(t)
        elif isinstance(t, (BooleanType, ByteType)):
            total += 1
        elif isinstance(t, (ShortType,)):
            total += 2
        elif isinstance(t, (IntegerType, FloatType, DateType)):
            total += 4
        elif isinstance(t, (LongType, DoubleType, TimestampType)):
            total += 8
        else:
            total += VARIABLE_WIDTH
    return total + 8


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``max_rows`` rows and about BROADCAST_BYTE_LIMIT bytes.

    The row bound is lowered for wide rows (see ``row_width``).  Rows are
    counted where they are, so only one number per task is sent.
    """
    bound = min(max_rows, BROADCAST_BYTE_LIMIT // row_width(df.schema))
    return df.count() <= bound


def hot_keys(
    fact: DataFrame, keys: Sequence[str], share: float = HOT_SHARE, fraction: float = HOT_SAMPLE
) -> DataFrame:
    """Keys holding at least ``share`` of a seeded sample of ``fact``.

    At most 1/share keys can qualify, so the result is small enough to
    broadcast whatever the input size.  The sample only finds the hot keys;
    every row still takes part in the join.
    """
    sampled = fact.select(*keys).sample(fraction=fraction, seed=HOT_SEED)
    counts = sampled.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).scalar()
    return counts.where(F.col("_n") >= F.lit(share) * total).select(*keys)


def salted_join(
    fact: DataFrame,
    dim: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    buckets: int = SALT_BUCKETS,
) -> DataFrame:
    """Shuffle join that spreads each hot key of ``fact`` over ``buckets`` tasks.

    Hot keys (see ``hot_keys``) are salted: each fact row of a hot key takes
    a salt from its position in its input partition (stable when a lost task
    is recomputed from the same input), and each dimension row of a hot key
    is copied once per salt value.  Rows with a NULL key match nothing and are
    spread in the same way.  Other keys keep salt 0 and are neither
    spread nor copied.  Every fact row still meets every dimension row of its
    key exactly once, so the rows are those of the plain join.
    """
    hot = F.broadcast(hot_keys(fact, on).withColumn("_hot", F.lit(True)))
    no_key = reduce(or_, (F.col(k).isNull() for k in on))
    fact_salt = F.when(
        F.col("_hot") | no_key, F.pmod(F.monotonically_increasing_id(), F.lit(buckets))
    ).otherwise(F.lit(0))
    salted_fact = fact.join(hot, list(on), "left").withColumn(_SALT, fact_salt.cast("int")).drop("_hot")
    copies = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
    salted_dim = dim.join(hot, list(on), "left").withColumn(_SALT, F.explode(copies)).drop("_hot")
    return salted_fact.join(salted_dim, [*on, _SALT], how).drop(_SALT)


def lookup(
    fact: DataFrame,
    dim: DataFrame,
    on: Sequence[str] | Column,
    how: str = "inner",
    strategy: str | None = None,
    max_broadcast_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join ``fact`` to a dimension table, choosing how the join runs.

    ``strategy`` None broadcasts the dimension when it is within
    ``max_broadcast_rows`` and otherwise runs a shuffle join with hot keys
    salted (a join on a Column condition is left to adaptive execution's
    skew handling; a stream, which can't be sampled, is shuffled as it is).
    'broadcast' asks for the broadcast but still checks the size; 'merge' and
    'shuffle_hash' pass Spark's sort-merge and shuffled-hash hints on the
    dimension side.  Every strategy returns the same rows.  The size check
    computes ``dim``, so ``dim`` should be a table or cheap to derive (or
    checkpointed first); a dimension aggregated from a very large table
    would otherwise be computed twice.
    """
    if isinstance(on, str):
        on = [on]
    if strategy in ("merge", "shuffle_hash"):
        return fact.join(dim.hint(strategy), on, how)
    if strategy not in (None, "broadcast"):
        raise ValueError(f"unknown join strategy {strategy!r}; use one of {STRATEGIES}")
    if fits_broadcast(dim, max_broadcast_rows):
        return fact.join(F.broadcast(dim), on, how)
    if isinstance(on, Column) or fact.isStreaming:
        return fact.join(dim, on, how)
    return salted_join(fact, dim, on, how)
