"""Whitening of embeddings with distributed block matrices.

The centred vectors become the rows of a block matrix.  Its product with its own
transpose is their scatter, small enough to take apart on the driver; a second
product with the whitening matrix projects all rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.vectors import commonest_size, is_usable, whole_numbers

# Numbers in a block, and its most columns.
BLOCK_NUMBERS = 250_000
BLOCK_COLUMNS = 1024

# Blocks whose products one task sums up.
BLOCKS_PER_TASK = 16

# Directions with less than this share of the largest variance are noise of the arithmetic.
NO_VARIANCE = 1e-12


def numbered(rows: DataFrame) -> DataFrame:
    """``rows`` with a gapless ``index`` from 0, in the order of their partitions.

    The rows must come from stored files (a checkpoint), so that a repeated
    task meets the same rows again.
    """
    placed = rows.withColumns({"_p": F.spark_partition_id(), "_i": F.monotonically_increasing_id()})
    sizes = placed.groupBy("_p").agg(F.count("*").alias("n"), F.min("_i").alias("first")).collect()
    spark, before, starts = rows.sparkSession, 0, []
    for p, n, first in sorted(sizes):
        starts.append((p, before - first))
        before += n
    shifts = spark.createDataFrame(starts, "_p int, _shift long")
    return placed.join(F.broadcast(shifts), "_p").withColumn("index", F.col("_i") + F.col("_shift")).drop("_p", "_i", "_shift")


def block_matrix(rows: DataFrame, n: int, size: int) -> BlockMatrix:
    """The block matrix of ``rows(index, values)``."""
    columns = min(size, BLOCK_COLUMNS)
    vectors = MLUtils.convertVectorColumnsFromML(rows.select("index", array_to_vector("values").alias("vector")), "vector")
    return IndexedRowMatrix(vectors, n, size).toBlockMatrix(max(1, BLOCK_NUMBERS // columns), columns)


def covariance(centred: BlockMatrix) -> np.ndarray:
    """The covariance of a matrix's rows, whose mean must be zero, with their number as divisor.

    The product is summed up in groups of blocks.  Python's own ``multiply``
    lacks that argument and would bring all blocks together in one task.
    """
    n = centred.numRows()
    groups = -(-n // (centred.rowsPerBlock * BLOCKS_PER_TASK))
    matrix = centred._java_matrix_wrapper
    product = matrix.call("transpose").multiply(matrix._java_model, groups)
    return BlockMatrix(product, centred.colsPerBlock, centred.colsPerBlock).toLocalMatrix().toArray() / n


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and their unit eigenvectors as columns."""
    values, vectors = np.linalg.eigh((covariance + covariance.T) / 2)
    return values[::-1], vectors[:, ::-1]


def project(rows: BlockMatrix, onto: np.ndarray) -> DataFrame:
    """The product of a block matrix with a small one, as ``index, values``."""
    spark, height = SparkSession.active(), rows.colsPerBlock
    parts = [onto[at : at + height] for at in range(0, len(onto), height)]
    blocks = [((i, 0), Matrices.dense(*p.shape, p.ravel(order="F"))) for i, p in enumerate(parts)]
    small = BlockMatrix(spark.sparkContext.parallelize(blocks, len(blocks)), height, onto.shape[1])
    product = rows.multiply(small).toIndexedRowMatrix().rows
    return spark.createDataFrame(product.map(lambda r: (r.index, r.vector.toArray().tolist())), "index long, values array<double>")


def column_sums(rows: DataFrame, column: str) -> list:
    """The sum of an array column at each of its places."""
    places = rows.select(F.posexplode(column).alias("place", "value")).groupBy("place").agg(F.sum("value").alias("sum"))
    return [r["sum"] for r in places.orderBy("place").collect()]


def whiten(
    vectors: DataFrame,
    most: int = 32,
    scale: float = 64.0,
    offset: int = 1_000_000,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Project all vectors on their first ``most`` principal components, each with variance 1.

    Components count as floor(scale * x) + offset.  Returns one row per vector
    and component (numbered from 1, by falling variance): ``n``, the vectors;
    ``deviation``, the exact squared distance of n times the vector from the sum
    of all; ``whitened``; ``explained``, the component's share of the variance;
    ``identity_error``, by how much the covariance of ``whitened`` differs from
    the identity.  A component without variance has a null ``whitened``.

    Vectors that are null or empty or hold null or non-finite components take no
    part, nor do those of another size than most have.  Ids must be unique.
    """
    x = F.col(vector_column)
    usable = vectors.select(F.col(id_column).alias("id"), x.alias("x")).where(is_usable(F.col("x")))
    size = commonest_size(usable, "x")
    whole = usable.where(F.size("x") == size).select("id", whole_numbers(F.col("x"), scale, offset).alias("x"))
    rows = numbered(whole.checkpoint())
    n, sums = rows.count(), column_sums(rows, "x")
    schema = (
        f"{id_column} {rows.schema['id'].dataType.simpleString()}, component int, n long, deviation decimal(38,0), "
        "whitened double, explained double, identity_error double"
    )
    if not n:
        return vectors.sparkSession.createDataFrame([], schema)

    off = F.zip_with("x", F.lit(sums), lambda v, s: v * F.lit(n) - s)
    centred = rows.select("index", F.transform(off, lambda d: d.cast("double") / n).alias("values"))
    matrix = block_matrix(centred, n, size)
    values, directions = principal_components(covariance(matrix))
    varied = min(most, int((values > NO_VARIANCE * values[0]).sum())) if values[0] > 0 else 0

    error, projected = None, None
    if varied:
        projected = project(matrix, directions[:, :varied] / np.sqrt(values[:varied])).checkpoint()
        means = [s / n for s in column_sums(projected, "values")]
        again = projected.select("index", F.zip_with("values", F.lit(means), lambda v, m: v - m).alias("values"))
        error = float(np.abs(covariance(block_matrix(again, n, varied)) - np.eye(varied)).max())
    else:
        projected = rows.select("index", F.array().cast("array<double>").alias("values"))

    exact = F.aggregate(
        F.transform(off, lambda d: d.cast("decimal(19,0)")), F.lit(0).cast("decimal(38,0)"), lambda total, d: total + d * d
    )
    total = float(values.sum())
    shares = [float(v) / total for v in values[:most]] if total > 0 else [None] * min(most, size)
    numbers = F.posexplode(F.lit(shares) if total > 0 else F.array_repeat(F.lit(None).cast("double"), len(shares)))
    joined = rows.select("index", "id", exact.alias("deviation")).join(projected, "index")
    return joined.select("id", "deviation", "values", numbers.alias("place", "explained")).select(
        F.col("id").alias(id_column),
        (F.col("place") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        F.get("values", F.col("place")).alias("whitened"),
        "explained",
        F.lit(error).cast("double").alias("identity_error"),
    )
