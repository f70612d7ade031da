"""Moving documents to new shards of equal bytes with the least traffic.

The old shards' sizes and the new shards' capacities form a flow problem whose
cost is the bytes that change shards.  Its solution says which stretch of each
old shard goes where; only shards that gain or lose rows are rewritten.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.joins import lookup

# Bytes that a row takes besides its text.
ROW_BYTES = 16

# Blocks that each shard is divided into, so no task orders a whole shard.
BLOCKS = 64

# Documents leave their shard from large to small; each of these sizes starts a
# new plan, which also evens out what the documents before left uneven.
TIERS = (1 << 14, 1 << 11, 0)


def plan_transfers(old: dict[int, int], room: dict[int, int]) -> list[tuple[int, int, int, int]]:
    """The cheapest flow from old sizes to new room, as (old, start, end, new) stretches.

    A byte costs nothing where it stays and the same wherever else it goes.
    So a flow is cheapest when every shard keeps what it has room for, and
    surplus fills the gaps in any order.  Rounding left over stays in the last gap.
    """
    plan, surplus, gaps = [], [], []
    for shard in sorted({*old, *room}):
        size, space = old.get(shard, 0), max(0, room.get(shard, 0))
        kept = min(size, space)
        if kept:
            plan.append((shard, 0, kept, shard))
        if size > kept:
            surplus.append([shard, kept, size])
        if space > kept:
            gaps.append([shard, space - kept])
    gaps = sorted(gaps, key=lambda gap: gap[1]) or [[min(room), 0]]
    for shard, at, end in surplus:
        while at < end:
            new, space = gaps[-1]
            step = end - at if len(gaps) == 1 else min(space, end - at)
            if step:
                plan.append((shard, at, at + step, new))
            at += step
            gaps[-1][1] -= step
            if gaps[-1][1] <= 0 and len(gaps) > 1:
                gaps.pop()
    return plan


def _block(column: str = "id") -> Column:
    return F.pmod(F.xxhash64(column, F.lit("block")), F.lit(BLOCKS)).cast("int")


def _tier(size: Column) -> Column:
    return sum((F.when(size < t, 1).otherwise(0) for t in TIERS), F.lit(0))


def tier_room(tier: dict[int, int], undecided: dict[int, int], now: dict[int, int], goal: dict[int, int]) -> dict[int, int]:
    """How many of a tier's bytes each shard should hold, given whole shard sizes and goals.

    Only shards above their goal give bytes away.  They take them in equal parts
    from this tier and the smaller documents still ``undecided``, so that some of
    every size are left to even out the new shards.
    """
    surplus = {s: max(0, n - goal.get(s, 0)) for s, n in now.items()}
    leaving = {s: min(n, surplus[s] * n // undecided[s]) for s, n in tier.items()}
    gaps = {s: max(0, n - now.get(s, 0)) for s, n in goal.items()}
    share = sum(leaving.values()) / max(1, sum(gaps.values()))
    return {s: tier.get(s, 0) - leaving.get(s, 0) + int(gaps[s] * share) for s in goal}


def place(rows: DataFrame, shards: int) -> DataFrame:
    """Give ``rows(id, size, old)`` the columns ``block``, ``shard`` and ``slot``.

    Shards end up within about the size of the smallest documents of each
    other, and documents leave only shards that hold too much.  Slots count from
    0 in each shard without gaps.
    """
    spark = rows.sparkSession
    rows = rows.withColumns({"block": _block(), "tier": _tier(F.col("size"))}).checkpoint()
    sizes = {tier: {} for tier in range(len(TIERS))}
    for r in rows.groupBy("old", "tier").agg(F.sum("size").alias("n")).collect():
        sizes[r["tier"]][r["old"]] = r["n"]
    undecided = sum((Counter(n) for n in sizes.values()), Counter())
    now, total, placed = Counter(undecided), sum(undecided.values()), []
    goal = {s: total * (s + 1) // shards - total * s // shards for s in range(shards)}
    for tier, old in sizes.items():
        part = rows.where(F.col("tier") == tier)
        blocks = part.groupBy("old", "block").agg(F.sum("size").alias("bytes"))
        before = F.sum("bytes").over(Window.partitionBy("old").orderBy("block")) - F.col("bytes")
        blocks = blocks.withColumn("before", before).drop("bytes").checkpoint()
        room = tier_room(old, undecided, now, goal)
        plan = spark.createDataFrame(plan_transfers(old, room), "old int, start long, end long, shard int")
        own = F.sum("size").over(Window.partitionBy("old", "block").orderBy("id"))
        middle = F.col("before") + own - F.ceil(F.col("size") / 2)
        ordered = part.join(blocks, ["old", "block"]).withColumn("at", middle)
        new = ordered.join(F.broadcast(plan), ["old"]).where("at >= start and at < end")
        new = new.select("id", "size", "old", "shard").checkpoint()
        now.subtract(old)
        undecided.subtract(old)
        for r in new.groupBy("shard").agg(F.sum("size").alias("n")).collect():
            now[r["shard"]] += r["n"]
        placed.append(new)
    placed = reduce(DataFrame.union, placed).withColumn("block", _block())
    counts = placed.groupBy("shard", "block").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("block")) - F.col("n")
    starts = counts.select("shard", "block", before.alias("before"))
    within = F.row_number().over(Window.partitionBy("shard", "block").orderBy("id")) - 1
    return placed.join(starts, ["shard", "block"]).select(
        "id", "size", "old", "block", "shard", (F.col("before") + within).cast("long").alias("slot")
    )


def reshard(
    docs: DataFrame,
    old_shard: Column,
    shards: int,
    folder: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    digest: Callable[[Column], Column] = lambda text: text,
) -> DataFrame:
    """Spread documents over ``shards`` shards of near equal bytes, moving as few as possible.

    ``old_shard`` is the number of the shard that holds a row now.  Rewritten
    shards are Parquet folders ``shard=N`` under ``folder``, which must be new;
    rows of shards that nothing enters or leaves stay where they are.
    Returns id, text (or ``digest`` of it), ``size``, ``shard`` and ``slot``,
    read from where each row now is.  A null text counts as empty.  Ids must be unique.
    """
    text = F.col(text_column)
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES
    old = old_shard.cast("int").alias("old")
    source = docs.select(F.col(id_column).alias("id"), text.alias("text"), size.alias("size"), old)
    placed = place(source.drop("text"), shards).checkpoint()
    moved = placed.where("old <> shard").select(F.explode(F.array("old", "shard")).alias("s")).distinct()
    touched = [r["s"] for r in moved.where(F.col("s") < shards).collect()]

    # In a block, each shard has one range of ids: texts find theirs without a join by id.
    cell = ["old", "tier", "block"]
    ranges = placed.groupBy("old", _tier(F.col("size")).alias("tier"), "block", "shard").agg(
        F.min("id").alias("low"), F.max("id").alias("high")
    )
    rows = lookup(source.withColumns({"tier": _tier(F.col("size")), "block": _block()}), ranges.checkpoint(), cell)
    rows = rows.where("id between low and high").select("id", "text", "size", "shard")
    rewritten = rows.where(F.col("shard").isin(touched))
    spread = rewritten.repartition("shard", F.pmod(F.xxhash64("id"), F.lit(4)))
    spread.write.partitionBy("shard").parquet(folder)
    written = docs.sparkSession.read.schema(rewritten.schema).parquet(folder)
    kept = rows.where(~F.col("shard").isin(touched))
    result = written.unionByName(kept) if placed.where(~F.col("shard").isin(touched)).limit(1).count() else written
    result = result.withColumn("text", digest(F.col("text"))).join(placed.select("id", "slot"), "id")
    return result.withColumnsRenamed({"id": id_column, "text": text_column})
