"""Preparing columns of vectors for exact arithmetic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_usable(vector: Column) -> Column:
    """A vector that is not null or empty and holds no null or non-finite component."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def whole_numbers(vector: Column, scale: float, offset: int = 0) -> Column:
    """``floor(scale * x) + offset`` of every component, as longs."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * F.lit(scale)) + F.lit(offset).cast("long"))


def commonest_size(vectors: DataFrame, column: str) -> int:
    """How many components most vectors of the table have (the most, on ties); 0 for an empty table."""
    sizes = vectors.groupBy(F.size(column).alias("size")).count()
    first = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    return first["size"] if first else 0
