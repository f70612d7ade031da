"""Mining hard negatives: rows of another label that score almost as high as a positive.

An anchor's positives are its best rows of the same label.  Their scores are
upper limits that split all scores into slots, one below each limit down to the
next.  Every task keeps only the best rows per anchor and slot.  What a positive
asks for, the best rows up to its own score, is then found in its slot and
those below, so one pass over the rows serves all positives of an anchor.

Anchors and rows meet in blocks: an anchor's block and a row's block give the
task that multiplies them, so no task depends on how often a label occurs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.vectors import is_usable, whole_numbers

# Anchors and rows that one task multiplies, and products that it holds at a time.
ANCHOR_BLOCK = 4096
ROW_BLOCK = 16384
PRODUCTS = 4_000_000

# Products are exact in doubles below this.
EXACT = 2.0**53


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of integer vectors, rows of ``left`` by rows of ``right``, within 64 bits."""
    longest = [float(np.sqrt((m.astype(np.float64) ** 2).sum(axis=1).max(initial=0))) for m in (left, right)]
    if longest[0] * longest[1] < EXACT:
        return (left.astype(np.float64) @ right.astype(np.float64).T).astype(np.int64)
    return left @ right.T


def _matrix(table: pa.Table) -> np.ndarray:
    vectors = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return vectors.reshape(len(table), -1)


def best_per_slot(scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray, limits: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` best allowed rows of each slot of one anchor.

    ``limits`` fall.  A slot holds the scores from one limit down to above the
    next; higher scores than all limits have no slot.
    """
    chosen = []
    for high, low in zip(limits, [*limits[1:], None]):
        places = np.flatnonzero(allowed & (scores <= high) & (low is None or scores > low))
        if len(places) > k:
            least = np.partition(scores[places], -k)[-k]
            places = places[scores[places] >= least]
        chosen.append(places[np.lexsort((ids[places], -scores[places]))[:k]])
    return np.concatenate(chosen)


def _meet(rows: DataFrame, anchors: DataFrame, n_rows: int, n_anchors: int, task, schema: str) -> DataFrame:
    """Run ``task(anchors, rows)`` on every pair of an anchor block and a row block."""
    blocks = -(-n_anchors // ANCHOR_BLOCK) or 1
    parts = max(-(-n_rows // ROW_BLOCK), rows.sparkSession.sparkContext.defaultParallelism)

    def placed(df: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        mine = F.pmod(F.xxhash64("id", F.lit(own)), F.lit(own_count)).cast("int")
        return df.withColumn(own, mine).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_count - 1))))

    keys = ["size", "block", "part"]
    left = placed(anchors, "block", blocks, "part", parts).groupBy(*keys)
    right = placed(rows, "part", parts, "block", blocks).groupBy(*keys)
    return left.cogroup(right).applyInArrow(task, schema)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    k: int = 5,
    least_percent: int = 80,
    scale: float = 256.0,
    positives: int = 5,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """For each anchor and positive, the ``k`` best rows of other labels within the positive's window.

    Components count as floor(scale * x), and a score is the exact inner
    product with the anchor.  Higher scores come first, ties by the smaller id.
    A positive is one of the anchor's best ``positives`` other rows of the same
    label.  Its window holds the scores from ``least_percent`` of its own score
    up to its own, so a positive with a negative score has none.

    Returns ``anchor_id, positive_id, rank`` (from 1), ``negative_id,
    positive_score, negative_score``.  Rows with a null label or vector, or with
    a null or non-finite component or none at all, take no part.  Vectors of
    different sizes are not compared.  Ids must be unique.
    """
    x = F.col(vector_column)
    asks = F.coalesce(is_anchor, F.lit(False)).alias("asks")
    usable = vectors.select(F.col(id_column).alias("id"), F.col(label_column).alias("label"), x.alias("x"), asks).where(
        F.col("label").isNotNull() & is_usable(F.col("x"))
    )
    rows = usable.select("id", "label", "asks", F.size("x").alias("size"), whole_numbers(F.col("x"), scale).alias("vector"))
    rows = rows.checkpoint()
    n_rows, n_anchors = rows.agg(F.count("*"), F.count_if("asks")).first()
    others, anchors = rows.drop("asks"), rows.where("asks").drop("asks")
    anchors = anchors.toDF(*anchors.columns)  # columns of their own, as both sides meet
    kind = rows.schema["id"].dataType.simpleString()

    def search(anchors: pa.Table, rows: pa.Table, of_anchor) -> pa.Table:
        """The rows that ``of_anchor(place, scores, ids, same_label)`` picks for each anchor."""
        asked, picked, scores = [], [], []
        if len(anchors) and len(rows):
            ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
            own_ids, own_labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()
            matrix, queries = _matrix(rows), _matrix(anchors)
            step = max(1, PRODUCTS // len(rows))
            for at in range(0, len(queries), step):
                for i, line in enumerate(inner_products(queries[at : at + step], matrix), at):
                    places = of_anchor(i, line, ids, labels == own_labels[i])
                    places = places[ids[places] != own_ids[i]]
                    asked.append(np.full(len(places), i))
                    picked.append(places)
                    scores.append(line[places])
        none = [np.empty(0, np.int64)]
        asked, picked = np.concatenate(asked or none), np.concatenate(picked or none)
        return pa.table(
            {"anchor_id": anchors["id"].take(asked), "id": rows["id"].take(picked), "score": np.concatenate(scores or none)}
        )

    def same_label(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        highest = np.array([np.iinfo(np.int64).max])
        # One more, as the anchor itself may be among them.
        return search(anchors, rows, lambda _, scores, ids, same: best_per_slot(scores, ids, same, highest, positives + 1))

    first = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    found = _meet(others, anchors, n_rows, n_anchors, same_label, f"anchor_id {kind}, id {kind}, score long")
    chosen = found.withColumn("place", F.row_number().over(first)).where(F.col("place") <= positives).checkpoint()

    limits = chosen.groupBy(F.col("anchor_id").alias("id")).agg(F.sort_array(F.collect_list("score"), False).alias("limits"))

    def other_labels(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        limits = [np.array(x, np.int64) for x in anchors["limits"].to_pylist()]
        return search(anchors, rows, lambda i, scores, ids, same: best_per_slot(scores, ids, ~same, limits[i], k))

    near = _meet(others, anchors.join(limits, "id"), n_rows, n_anchors, other_labels, f"anchor_id {kind}, id {kind}, score long")
    near = near.join(limits.withColumnRenamed("id", "anchor_id"), "anchor_id")
    near = near.withColumn("slot", F.size(F.filter("limits", lambda limit: limit >= F.col("score"))))
    in_slot = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
    kept = near.withColumn("n", F.row_number().over(in_slot)).where(F.col("n") <= k)

    # A positive's window reaches over its own slot and all below it.
    asked = chosen.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"), "place")
    windows = kept.select("anchor_id", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"), "slot")
    windows = windows.join(asked, "anchor_id").where("place <= slot")
    ranked = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    share = F.lit(least_percent).cast("decimal(10,0)") * F.col("positive_score") <= F.lit(100).cast("decimal(10,0)") * F.col("negative_score")
    return (
        windows.where(share)
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= k)
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
