"""Frequent-item (heavy hitter) summaries that bound memory per task.

Each task keeps a Misra-Gries summary of at most ``k`` counters over its
rows: counts are added batch by batch, and whenever more than ``k`` values
are held, the (k+1)-th largest count is subtracted from all and values at
zero or below are dropped.  Every value's count is then under-estimated by
at most n_task / (k + 1).  Summaries of all tasks are summed by a shuffle
on the value, so the error over the whole input stays within n / (k + 1).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.sources.workspace import shared_root


def _misra_gries(column: str, k: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        rows = 0
        for batch in batches:
            values = batch[column].dropna()
            rows += len(values)
            counters = counters.add(values.value_counts(), fill_value=0)
            if len(counters) > k:
                cut = counters.nlargest(k + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        out = pd.DataFrame(
            {"value": counters.index.astype(str), "estimate": counters.to_numpy(dtype="int64")}
        )
        total = pd.DataFrame({"value": [None], "estimate": [rows]})
        yield pd.concat([out, total], ignore_index=True)

    return summarise


def heavy_hitters(df: DataFrame, column: str, share: float, k: int | None = None) -> DataFrame:
    """Values holding at least ``share`` of the non-NULL rows, with estimated counts.

    With ``k`` counters per task (default 4/share), every value with a true
    count of at least share·n is returned, none below share·n/2, and each
    estimate is within n/(k+1) below the true count.  One pass over the data:
    the merged summaries (at most k values per task) are checkpointed, and
    both the row total and the final filter read them.
    """
    k = k or int(4 / share)
    shared_root(df.sparkSession)
    summaries = df.select(column).mapInPandas(
        _misra_gries(column, k), "value string, estimate long"
    )
    merged = summaries.groupBy("value").agg(F.sum("estimate").alias("estimate")).checkpoint()
    n = merged.where(F.col("value").isNull()).select("estimate").scalar()
    threshold = (F.lit(share) - F.lit(1.0) / (k + 1)) * n
    return merged.where(F.col("value").isNotNull() & (F.col("estimate") >= threshold))
