"""Ranking, top-k and choosing rows per key.

Windows here always run over aggregated rows (one per group and key), never
over raw incident rows, so a hot key cannot pull a large share of the input
into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Copies of a row made from one array.
COPIES = 1000


def top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    n: int = 3,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows whose rank by ``value`` (largest first) within ``by`` is at most ``n``.

    The rank is 1 plus the number of rows of the group with a strictly larger
    value, so ties share a rank, leave gaps, and may give more than ``n``
    rows.  Spark pushes the limit into the window (``WindowGroupLimit``) so
    each group keeps only its leading rows while sorting.
    """
    w = Window.partitionBy(*by).orderBy(F.col(value).desc())
    return df.withColumn(rank_col, F.rank().over(w)).where(F.col(rank_col) <= n)


def top_n_with_ties(
    df: DataFrame, value: str, n: int = 20, rank_col: str = "rank"
) -> DataFrame:
    """Rows ranked at most ``n`` by ``value`` over the whole table, ties kept.

    A row's rank is 1 plus the number of rows with a strictly larger value.
    Instead of one global sort in a single task, the n-th largest value is
    found with a distributed top-n, rows below it are dropped in place, and
    ranks come from a table with one row per surviving distinct value (at
    most ``n`` of them).
    """
    v = F.col(value)
    cutoff = df.orderBy(v.desc()).limit(n).agg(F.min(value)).scalar()
    kept = df.where(v >= cutoff)
    earlier = Window.orderBy(F.col(value).desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = (
        kept.groupBy(value)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn(
            rank_col,
            (F.lit(1) + F.coalesce(F.sum("_rows").over(earlier), F.lit(0))).cast("int"),
        )
        .select(value, rank_col)
    )
    return kept.join(F.broadcast(ranks), value)


def repeat_rows(df: DataFrame, times: str) -> DataFrame:
    """Each row as often as its column ``times`` says, without that column.

    Copies come from two short arrays, so no row ever holds one as long as
    ``times``.
    """
    left = F.col(times) - F.col("_block") * COPIES
    blocks = df.withColumn("_block", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col(times) - 1) / COPIES))))
    copies = F.array_repeat(F.lit(0), F.least(left, F.lit(COPIES)).cast("int"))
    return blocks.withColumn("_copy", F.explode(copies)).drop(times, "_block", "_copy")


def first_per_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Rows holding the lowest ``order`` value of their key, ties all kept.

    NULL counts as lower than any value, so a key with a NULL keeps only its
    NULL rows.  Equal rows are counted first and repeated at the end, and map
    tasks pass on only what may be a key's lowest, so a hot key costs little.
    """
    lowest_first = Window.partitionBy(*keys).orderBy(F.col(order).asc_nulls_first())
    counted = df.groupBy(*df.columns).agg(F.count("*").alias("_times"))
    lowest = counted.withColumn("_rank", F.rank().over(lowest_first)).where(F.col("_rank") == 1)
    return repeat_rows(lowest.drop("_rank"), "_times")


def extremes(
    df: DataFrame,
    value: str,
    tiebreak: Sequence[str],
    k: int = 3,
    band_col: str = "band",
) -> DataFrame:
    """The ``k`` highest and ``k`` lowest rows of ``df`` by ``value``, tagged by band.

    'top' takes the highest non-NULL values; 'bottom' the lowest, NULL
    counting as lowest.  Ties are broken by ``tiebreak`` ascending.  Each
    side is a distributed top-k (``TakeOrderedAndProject``), never a full
    sort.  A row may appear in both bands when the table is small.
    """
    v = F.col(value)
    ties = [F.col(c).asc_nulls_first() for c in tiebreak]
    top = df.where(v.isNotNull()).orderBy(v.desc(), *ties).limit(k)
    bottom = df.orderBy(v.asc_nulls_first(), *ties).limit(k)
    return top.withColumn(band_col, F.lit("top")).unionByName(
        bottom.withColumn(band_col, F.lit("bottom"))
    )


def fill_missing(
    keys: DataFrame,
    counts: DataFrame,
    on: Sequence[str],
    marker: Column | str,
    defaults: dict,
) -> DataFrame:
    """Give every key a row, filling keys absent from ``counts`` with defaults.

    A key is missing when ``marker`` (a column of ``counts`` that is never
    NULL there, such as a count) is NULL after the left join, so genuine
    NULL values in ``counts`` stay NULL.
    """
    m = F.col(marker) if isinstance(marker, str) else marker
    joined = keys.join(counts, list(on), "left")
    filled = {c: F.when(m.isNull(), F.lit(v)).otherwise(F.col(c)) for c, v in defaults.items()}
    return joined.withColumns(filled)
