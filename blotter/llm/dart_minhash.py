"""Near-duplicate texts by weighted MinHash from thrown darts.

A text is a weighted set: its runs of five words, weighted by how often each
occurs.  The weight grows by one each time that number doubles, so a line that
fills half a text doesn't make it a copy of others with that line.  Every unit of weight is a strip into which hashed darts fall at
increasing ranks, the same darts in whichever text the strip occurs.  A dart
belongs to one of the signature's coordinates, and each coordinate keeps its
earliest dart.  Two texts agree in a coordinate with a probability equal to
their weighted Jaccard similarity.  Long texts need only the first ranks, so a
signature costs little more than one hash per word.

Texts that share a whole band of coordinates and have similar signatures are
candidates; their runs of words then decide.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType

from blotter.llm.memory import frugal
from blotter.operators.components import connected_components
from blotter.operators.joins import lookup

SHINGLE = 5
SIMILARITY = 0.8

# Coordinates of a signature, and how the first of them form bands.
COORDINATES = 256
BANDS, BAND_SIZE = 24, 5

# Candidates may be estimated this much below the limit (four standard errors).
MARGIN = 0.1

# Texts of a bucket are compared in blocks of about this many, and one with so many others at once.
BLOCK = 1024
AT_ONCE = 32

_WORD = re.compile(r"\w+")
_STEP = np.uint64(0x9E3779B97F4A7C15)
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def strips(texts: Sequence[list[str]]) -> tuple[np.ndarray, np.ndarray]:
    """A hash per unit of weight of all texts, and the text each belongs to.

    The first, second, fourth, eighth ... occurrence of a shingle is a strip of
    its own.  A text of fewer than five words is one shingle.
    """
    lengths = np.array([len(t) for t in texts])
    words = np.fromiter((xxhash.xxh3_64_intdigest(w) for t in texts for w in t), np.uint64, int(lengths.sum()))
    owner = np.repeat(np.arange(len(texts)), lengths)
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(words))  # words to the text's end
    padded, rolled = np.append(words, np.zeros(SHINGLE, np.uint64)), np.zeros(len(words), np.uint64)
    for k in range(SHINGLE):
        rolled = _mix(rolled * _STEP + np.where(left > k, padded[k : k + len(words)], np.uint64(k)))
    starts = (left >= SHINGLE) | (left == np.repeat(lengths, lengths))
    shingles, owner = rolled[starts], owner[starts]
    keys = _mix(shingles + owner.astype(np.uint64) * _STEP)
    order = np.argsort(keys)
    keys, place = keys[order], np.arange(len(keys))
    first = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
    earlier = place - np.maximum.accumulate(np.where(first, place, 0))
    counts = (earlier & (earlier + 1)) == 0
    return _mix(shingles[order] + earlier.astype(np.uint64) * _STEP)[counts], owner[order][counts]


def signatures(strip: np.ndarray, owner: np.ndarray, n: int, coordinates: int = COORDINATES) -> np.ndarray:
    """The earliest dart of every coordinate for ``n`` texts, as (text, coordinate) numbers."""
    weight = np.bincount(owner, minlength=n)
    best = np.full((n, coordinates), _EMPTY)
    todo, darts = weight > 0, coordinates * (math.log(coordinates) + 3)
    while todo.any():
        mine = todo[owner]
        _throw(best, strip[mine], owner[mine], darts / np.maximum(weight, 1))
        todo &= (best == _EMPTY).any(axis=1)
        darts *= 2
    return (best & np.uint64(0xFFFFFFFF)).astype(np.uint32)


def _throw(best: np.ndarray, strip: np.ndarray, owner: np.ndarray, height: np.ndarray) -> None:
    """Throw the darts that fall into each strip below its text's height."""
    flat, coordinates = best.reshape(-1), best.shape[1]
    rank, until, dart = np.zeros(len(strip), np.float32), height[owner].astype(np.float32), strip
    while len(dart):
        dart = _mix(dart + _STEP)
        rank = rank - np.log(((dart >> np.uint64(40)).astype(np.float32) + 1) / np.float32(1 << 24))
        inside = rank < until
        owner, rank, until, dart = (x[inside] for x in (owner, rank, until, dart))
        again = _mix(dart)
        place = owner * coordinates + (again >> np.uint64(32)).astype(np.int64) % coordinates
        packed = rank.view(np.uint32).astype(np.uint64) << np.uint64(32) | again & np.uint64(0xFFFFFFFF)
        np.minimum.at(flat, place, packed)


def sketch(texts: Sequence[str | None], block_words: int = 300_000) -> pd.DataFrame:
    """Content digest, one-byte signature and band keys of each text; null without words."""
    out: dict[str, list] = {"digest": [None] * len(texts), "signature": [None] * len(texts), "bands": [None] * len(texts)}
    block, places, n = [], [], 0
    for i, text in enumerate(texts):
        if text and (words := _WORD.findall(text.lower())):
            out["digest"][i] = xxhash.xxh3_128_digest(" ".join(words))
            block.append(words)
            places.append(i)
            n += len(words)
        if block and (n >= block_words or i == len(texts) - 1):
            found = signatures(*strips(block), len(block))
            keys = np.arange(BANDS, dtype=np.uint64) * _STEP
            for k in range(BAND_SIZE):
                keys = _mix(keys ^ found[:, k : BANDS * BAND_SIZE : BAND_SIZE]) + _STEP
            for place, own, bands in zip(places, found.astype(np.uint8), keys.view(np.int64)):
                out["signature"][place], out["bands"][place] = own.tobytes(), bands
            block, places, n = [], [], 0
    return pd.DataFrame(out)


def agreement(left: pd.Series, right: pd.Series) -> pd.Series:
    """Estimated similarity of pairs of one-byte signatures."""
    a, b = (np.frombuffer(b"".join(x), np.uint8).reshape(len(x), -1) for x in (left, right))
    return pd.Series(((a == b).mean(axis=1) - 1 / 256) / (1 - 1 / 256))


@F.pandas_udf(BinaryType())
@frugal
def runs_of_words(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The sorted strips of each text, packed."""
    for batch in batches:
        yield batch.map(lambda t: np.sort(strips([_WORD.findall(t.lower())])[0]).tobytes())


@F.pandas_udf(DoubleType())
@frugal
def exact_similarity(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    """Weighted Jaccard similarity of pairs of packed strips."""
    for left, right in batches:
        out = []
        for a, b in zip(left, right):
            both = np.sort(np.frombuffer(a + b, np.uint64), kind="stable")
            shared = int((both[1:] == both[:-1]).sum())
            out.append(shared / (len(both) - shared))
        yield pd.Series(out, dtype=float)


def joining_links(
    signatures: np.ndarray, runs: list[np.ndarray], roots: np.ndarray, similarity: float
) -> list[tuple[int, int]]:
    """Places of texts that link different groups of a bucket, decided by their exact similarity.

    ``roots`` says which group each text is in already.  Texts are compared
    across groups only, and groups become one with their first link, so there
    are always fewer links than groups.
    """
    links, roots = [], roots.copy()
    sizes = np.array([len(r) for r in runs])
    for i in range(len(runs) - 1):
        later = np.arange(i + 1, len(runs))
        apart = later[roots[later] != roots[i]]
        if not len(apart):
            continue
        alike = ((signatures[apart] == signatures[i]).mean(axis=1) - 1 / 256) / (1 - 1 / 256)
        order = np.argsort(-alike, kind="stable")
        close = apart[order][alike[order] >= similarity - MARGIN]
        for at in range(0, len(close), AT_ONCE):
            some = close[at : at + AT_ONCE]
            some = some[roots[some] != roots[i]]
            if not len(some):
                continue
            strip = np.concatenate([runs[j] for j in some])
            place = np.minimum(np.searchsorted(runs[i], strip), len(runs[i]) - 1)
            shared = np.add.reduceat(runs[i][place] == strip, np.cumsum(sizes[some]) - sizes[some], dtype=np.int64)
            for j in some[shared >= similarity * (sizes[i] + sizes[some] - shared)]:
                if roots[j] != roots[i]:
                    links.append((i, int(j)))
                    roots[roots == roots[j]] = roots[i]
    return links


def _linked_buckets(rows: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """The links within each bucket of some whole buckets, which follow each other."""
    ids, found = rows["id"].to_numpy(), []
    starts = np.flatnonzero(np.append(True, rows["bucket"].to_numpy()[1:] != rows["bucket"].to_numpy()[:-1]))
    signatures = np.frombuffer(b"".join(rows["signature"]), np.uint8).reshape(len(rows), -1)
    roots, runs = pd.factorize(rows["root"])[0], [np.frombuffer(r, np.uint64) for r in rows["runs"]]
    for start, end in zip(starts, [*starts[1:], len(rows)]):
        links = joining_links(signatures[start:end], runs[start:end], roots[start:end], similarity)
        found += [(ids[start + i], ids[start + j]) for i, j in links]
    return pd.DataFrame(found, columns=["a", "b"])


def near_duplicates(
    docs: DataFrame, similarity: float = SIMILARITY, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Group texts that are near copies of each other, directly or through others.

    Returns every id with ``class_id``, the smallest id of its group.  Texts
    that differ only in case, spacing or punctuation are copies.  A null text
    and one without words is a group of its own.  Ids must be unique.

    Copies are first reduced to one text.  In every bucket of a band, each
    text then meets two texts drawn by hash; its likeliest partner is checked,
    and so are all pairs of drawn texts that met.  This joins most of a large
    group with few comparisons.  After
    that, all texts of a bucket that are not yet in one group are compared where
    the bucket is, and only links that join two groups leave the task.
    Signatures only choose candidates: the exact similarity decides each link.
    Two texts at 0.8 share no band with a probability of 0.00007.
    """
    # The signature work runs once; what follows reads its small result.
    @F.pandas_udf("digest binary, signature binary, bands array<long>")
    @frugal
    def sketched(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield sketch(list(batch))

    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    rows = source.select("id", sketched("text").alias("s")).select("id", "s.*").checkpoint()
    texts = (
        rows.where("digest is not null")
        .groupBy("digest")
        .agg(F.min("id").alias("id"), F.first("signature").alias("signature"), F.first("bands").alias("bands"))
        .checkpoint()
    )
    least, kind = similarity - MARGIN, docs.schema[id_column].dataType.simpleString()

    def runs_of(pairs: DataFrame) -> DataFrame:
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
        return lookup(source, wanted, ["id"], "left_semi").select("id", runs_of_words("text").alias("runs")).checkpoint()

    def linked(pairs: DataFrame, runs: DataFrame) -> DataFrame:
        both = pairs.select("a", "b").join(runs.toDF("a", "left"), "a").join(runs.toDF("b", "right"), "b")
        return both.where(exact_similarity("left", "right") >= similarity).select("a", "b").checkpoint()

    members = texts.select("id", F.explode("bands").alias("band"))
    drawn = F.struct(F.xxhash64("id", "band"), F.col("id"))
    buckets = members.groupBy("band").agg(
        F.min(drawn)["id"].alias("one"), F.max(drawn)["id"].alias("other"), F.count("*").alias("n")
    )
    met = members.join(buckets.where("n > 1"), "band")
    pairs = met.select("id", F.explode(F.array("one", "other")).alias("with")).where("id <> with").distinct()
    own = texts.select("id", "signature")
    compared = pairs.join(own.toDF("id", "left"), "id").join(own.toDF("with", "right"), "with")
    alike = F.pandas_udf(agreement, "double")("left", "right").alias("alike")
    compared = compared.select("id", "with", alike).where(F.col("alike") >= least).checkpoint()
    likeliest = F.max_by("with", F.struct("alike", F.xxhash64("id", "with"))).alias("with")
    between = compared.join(compared.select(F.col("with").alias("id")).distinct(), "id", "left_semi")
    first = compared.groupBy("id").agg(likeliest).union(between.select("id", "with"))
    first = first.select(F.least("id", "with").alias("a"), F.greatest("id", "with").alias("b")).distinct().checkpoint()
    links = linked(first, runs_of(first))
    roots = connected_components(links).toDF("id", "root").checkpoint()

    # What shares a bucket but no group yet, in blocks, so no task compares a whole bucket.
    # A bucket's largest group meets only the others, so a few strangers in it cost little.
    placed = texts.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
    places = placed.select("id", "root", F.explode("bands").alias("band"))
    groups = places.groupBy("band", "root").agg(F.count("*").alias("n")).groupBy("band")
    mixed = groups.agg(
        F.count("*").alias("groups"),
        F.max_by("root", F.struct("n", "root")).alias("main"),
        F.ceil(F.max("n") / BLOCK).cast("int").alias("mains"),
        F.ceil((F.sum("n") - F.max("n")) / BLOCK).cast("int").alias("others"),
    ).where("groups > 1")
    split, in_main = places.join(mixed, "band"), F.col("root") == F.col("main")
    hashed = F.xxhash64("id", F.lit("part"))
    part = F.when(in_main, F.col("others") + F.pmod(hashed, "mains")).otherwise(F.pmod(hashed, "others"))
    # One block of others and one of the main group are compared at once; more meet two at a time.
    few = (F.col("others") == 1) & (F.col("mains") == 1)
    meets = F.col("others") + F.when(in_main, 0).otherwise(F.col("mains")) - 1
    partners = F.when(few, F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), meets))
    split = split.select("id", "root", "band", F.when(few, 0).otherwise(part).cast("int").alias("part"), F.explode(partners).alias("with"))
    bucket = F.xxhash64("band", F.least("part", "with"), F.greatest("part", "with")).alias("bucket")
    split = split.select("id", "root", bucket).checkpoint()
    runs = runs_of(split.select(F.col("id").alias("a"), F.col("id").alias("b")))

    @frugal
    def join_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting = []
        for batch in batches:
            for at in range(0, len(batch), 2 * BLOCK):
                waiting.append(batch.iloc[at : at + 2 * BLOCK])
                last = waiting[-1]["bucket"].iloc[-1]
                if waiting[0]["bucket"].iloc[0] == last:
                    continue
                rows = pd.concat(waiting)
                goes_on = (rows["bucket"] == last).to_numpy()
                yield _linked_buckets(rows[~goes_on], similarity)
                waiting = [rows[goes_on]]
        if waiting:
            yield _linked_buckets(pd.concat(waiting), similarity)

    compared = split.join(own, "id").join(runs, "id").repartition("bucket").sortWithinPartitions("bucket")
    links = links.union(compared.mapInPandas(join_groups, f"a {kind}, b {kind}")).checkpoint()
    roots = connected_components(links).toDF("id", "root").checkpoint()

    classes = texts.select("digest", "id").join(roots, "id", "left")
    classes = classes.select("digest", F.coalesce("root", "id").alias("class_id"))
    return rows.select("id", "digest").join(classes, "digest", "left").select(
        F.col("id").alias(id_column), F.coalesce("class_id", "id").alias("class_id")
    )
