"""Near-duplicate texts by SimHash fingerprints that differ in few bits.

Every run of four words votes with its hash on each of 64 bits.  A fingerprint
is cut into six pieces.  Two fingerprints that differ in at most four bits have
at least two pieces in common, so fingerprints are joined on every pair of
pieces, and what meets is verified by its Hamming distance.

Texts with one fingerprint count once.  A bucket never becomes a list of all its
pairs: each task returns only links that join fingerprints not yet joined
within it, and large buckets are dealt out in parts that meet two at a time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.components import connected_components
from blotter.operators.joins import lookup

SHINGLE = 4
SEED = 42
MAX_DISTANCE = 4

# First bit and width of the pieces; two more than the bits that may differ.
PIECES = ((0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10))

# Fingerprints of a bucket that one task compares with as many others.
PART = 8192

# Hashes whose bits are counted at a time.
HASHES = 50_000


def shingle_hashes(text: str | None, size: int = SHINGLE, seed: int = SEED) -> np.ndarray:
    """XXH64 of every run of ``size`` words, A-Z lower-cased, words joined by one space.

    Words end at ASCII white space.  A text of fewer words is one run; a text
    without words has none.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words], dtype=np.int64) - 1
    if len(words) <= size:
        runs = [joined] if words else []
    else:
        starts = [0, *(ends[:-size] + 1).tolist()]
        runs = [joined[a:b] for a, b in zip(starts, ends[size - 1 :].tolist())]
    return np.fromiter((xxhash.xxh64_intdigest(r, seed) for r in runs), np.uint64, len(runs))


def fingerprints(texts: Sequence[str | None]) -> np.ndarray:
    """The 64-bit fingerprint of each text: the bits that over half of its runs' hashes have."""
    votes, sizes = np.zeros((len(texts), 64), np.int64), np.zeros(len(texts), np.int64)
    waiting, owner, n = [], [], 0

    def count() -> None:
        hashes = np.concatenate(waiting)
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        starts = np.cumsum([0, *map(len, waiting[:-1])])
        np.add.at(votes, owner, np.add.reduceat(bits, starts, axis=0, dtype=np.int64))

    for i, text in enumerate(texts):
        hashes = shingle_hashes(text)
        sizes[i] = len(hashes)
        for at in range(0, len(hashes), HASHES):
            waiting.append(hashes[at : at + HASHES])
            owner.append(i)
            n += len(waiting[-1])
            if n >= HASHES:
                count()
                waiting, owner, n = [], [], 0
    if waiting:
        count()
    packed = np.packbits(2 * votes > sizes[:, None], axis=1, bitorder="little")
    return packed.view("<u8").reshape(-1).astype(np.uint64)


def spanning_links(prints: np.ndarray, distance: int = MAX_DISTANCE) -> tuple[np.ndarray, np.ndarray]:
    """Places of links that join all fingerprints within ``distance``, directly or through others.

    Every fingerprint is compared with those that nothing has reached yet, so
    a group of near copies costs little more than one comparison each and gives
    one link less than it has members.
    """
    left, right, rest = [], [], np.arange(len(prints))
    while len(rest) > 1:
        waiting, rest = [rest[0]], rest[1:]
        while waiting and len(rest):
            at = waiting.pop()
            near = np.bitwise_count(prints[rest] ^ prints[at]) <= distance
            if near.any():
                found, rest = rest[near], rest[~near]
                waiting += found.tolist()
                left.append(np.full(len(found), at))
                right.append(found)
    none = [np.empty(0, np.int64)]
    return np.concatenate(left or none), np.concatenate(right or none)


def piece_keys(print_column: str) -> F.Column:
    """One number for each pair of pieces, which says which pair it is and what they hold."""
    value = F.col(print_column)

    def piece(k: int) -> F.Column:
        first, width = PIECES[k]
        return F.shiftrightunsigned(value, first).bitwiseAND((1 << width) - 1)

    pairs = combinations(range(len(PIECES)), 2)
    return F.array(*(piece(i) * (1 << 11) + piece(j) + F.lit(n << 22) for n, (i, j) in enumerate(pairs)))


def close_links(prints: DataFrame, distance: int = MAX_DISTANCE, part: int = PART) -> DataFrame:
    """Links ``a, b`` that join all rows of ``prints(id, fingerprint)`` within ``distance`` bits.

    Fingerprints must be distinct, and ``distance`` at most 4.
    """
    kind = prints.schema["id"].dataType.simpleString()
    keyed = prints.select("id", "fingerprint", F.explode(piece_keys("fingerprint")).alias("key"))
    shared = keyed.groupBy("key").agg(F.ceil(F.count("*") / part).cast("int").alias("parts"), F.count("*").alias("n"))
    placed = keyed.join(shared.where("n > 1"), "key")
    own = F.pmod(F.xxhash64("id"), "parts").cast("int")
    placed = placed.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    meeting = placed.select(
        "id", "fingerprint", F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("bucket")
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            kept = rows if kept is None else pa.concat_tables([kept, rows])
            buckets = kept["bucket"].to_numpy()
            if len(kept) < part or buckets[0] == buckets[-1]:
                continue
            whole = int(np.searchsorted(buckets, buckets[-1]))  # the last bucket may go on
            yield from _linked(kept[:whole], distance)
            kept = kept[whole:].combine_chunks()
        if kept is not None:
            yield from _linked(kept, distance)

    dealt = meeting.repartition("bucket").sortWithinPartitions("bucket")
    return dealt.mapInArrow(link, f"a {kind}, b {kind}").distinct()


def _linked(rows: pa.Table, distance: int) -> Iterator[pa.RecordBatch]:
    """The links within each bucket of some whole buckets, which follow each other."""
    buckets, prints = rows["bucket"].to_numpy(), rows["fingerprint"].to_numpy().view(np.uint64)
    starts = np.flatnonzero(np.append(True, buckets[1:] != buckets[:-1]))
    ends = np.append(starts[1:], len(buckets))
    left, right = [], []
    pairs = ends - starts == 2
    close = starts[pairs][np.bitwise_count(prints[starts[pairs]] ^ prints[starts[pairs] + 1]) <= distance]
    left.append(close)
    right.append(close + 1)
    for start, end in zip(starts[~pairs], ends[~pairs]):
        a, b = spanning_links(prints[start:end], distance)
        left.append(a + start)
        right.append(b + start)
    ids = rows["id"]
    found = pa.table({"a": ids.take(np.concatenate(left)), "b": ids.take(np.concatenate(right))})
    yield from found.combine_chunks().to_batches()


def fingerprint_components(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group texts whose fingerprints differ in at most four bits, directly or through others.

    Returns every id with ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest id of its group.  Null texts and texts without words have the
    fingerprint zero and are linked like any other.  Ids must be unique.
    """

    @F.pandas_udf("long")
    def fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(fingerprints(list(batch)).view(np.int64))

    rows = docs.select(F.col(id_column).alias("id"), fingerprint(text_column).alias("fingerprint")).checkpoint()
    prints = rows.groupBy("fingerprint").agg(F.min("id").alias("id")).checkpoint()
    roots = connected_components(close_links(prints)).toDF("id", "root")
    classes = prints.join(roots, "id", "left").select("fingerprint", F.coalesce("root", "id").alias("component_id"))
    return lookup(rows, classes.checkpoint(), ["fingerprint"]).select(
        F.col("id").alias(id_column),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
