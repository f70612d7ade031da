"""Removing passages that an earlier document already has, byte for byte.

Every string of 50 bytes belongs to the shard of its smallest hashed 16-byte
substring, so equal strings meet in one shard wherever they come from.  Most
of these anchors are in one document only, and so are their strings.  Hashes
of all anchors are compared first, and only text around the others is sent on.
A shard gets stretches of text that cover its strings, sorts their suffixes by
induced sorting, and finds repeats as neighbours with a long common prefix.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from blotter.llm.memory import release_unused
from blotter.llm.suffix_array import common_prefixes, suffix_array

# Bytes that must repeat, and the bytes whose hash decides a string's shard.
LENGTH, ANCHOR = 50, 16

# Stretches are grouped into this many shards per partition's worth of text.
SHARD_BYTES = 4_000_000

# Bytes of text in a chunk, whose documents are cut together.
CHUNK_BYTES = 8_000_000

_SEPARATOR = 0xFF  # never in UTF-8


def stretches(text: bytes, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut a text's strings into runs with the same smallest anchor.

    Returns the anchor hash, first start and number of strings of each run.
    """
    n = len(text) - length + 1
    if n < 1:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    # An anchor is two words of 8 bytes, and a word starts at every byte.
    words = np.ndarray(len(text) - 7, "<u8", text, strides=(1,)) * np.uint64(0x9E3779B97F4A7C15)
    words ^= words >> np.uint64(32)
    least = (words[:-8] * np.uint64(0xD6E8FEB86659FD93) + words[8:]) * np.uint64(0xBF58476D1CE4E5B9)
    least ^= least >> np.uint64(32)
    reach, need = 1, length - ANCHOR + 1
    while reach < need:
        step = min(reach, need - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    first = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    return least[first], first, np.diff(np.append(first, n))


def repeated_strings(docs: np.ndarray, texts: pd.Series, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Runs of strings of ``length`` bytes that also start in a text of a smaller document.

    Returns the number of the text, and the first and last start of each run (the last one excluded).
    """
    number, different = pd.factorize(texts)
    owner = np.full(len(different), np.iinfo(np.int64).max)
    np.minimum.at(owner, number, docs)
    joined = np.frombuffer(b"".join(t + b"\xff" for t in different), np.uint8)
    sizes = np.fromiter(map(len, different), np.int64, len(different)) + 1
    begin = np.cumsum(sizes) - sizes
    left = np.repeat(begin + sizes, sizes) - np.arange(len(joined)) - 1
    order = suffix_array(joined)
    opens = common_prefixes(joined, order) < length
    opens[0] = True
    least = np.minimum.reduceat(
        np.where(left >= length, np.repeat(owner, sizes), np.iinfo(np.int64).max)[order], np.flatnonzero(opens)
    )
    first = np.empty(len(joined), np.int64)
    first[order] = least[np.cumsum(opens) - 1]
    # The strings of all texts in a row; after each text's last one comes one that is cut short and never repeats.
    counts = sizes[number] - length + 1
    row = np.cumsum(counts) - counts
    place = np.arange(counts.sum()) + np.repeat(begin[number] - row, counts)
    runs = _runs(first[place] < np.repeat(docs, counts))
    text = np.searchsorted(row, runs[:, 0], "right") - 1
    return text, runs - row[text][:, None]


def _runs(flags: np.ndarray) -> np.ndarray:
    """Starts and ends of the runs of true values, as pairs."""
    return np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]))).reshape(-1, 2)


def shared_stretches(texts: GroupedData, chunks: int, length: int = LENGTH) -> DataFrame:
    """The stretches of ``texts(chunk, id, text)`` whose anchor is in another document too.

    ``texts`` are grouped by chunk.  Returns ``key`` (the anchor's hash), ``id``, ``at`` and ``part``.
    """
    groups = chunks // 8 + 1

    def list_anchors(chunk: pa.Table) -> pa.Table:
        """The anchors of a chunk, dealt into groups by their hash."""
        release_unused()
        keys = [stretches(t.as_py().encode(), length)[0] for t in chunk["text"]]
        names = np.unique(_dealt(np.concatenate(keys), groups))
        found, first = np.unique(names >> np.uint64(32), return_index=True)
        parts = [p.astype(np.uint32).tobytes() for p in np.split(names, first)[1:]]
        return _packed_anchors(np.full(len(found), chunk["chunk"][0].as_py()), found, parts)

    def keep_shared(group: pa.Table) -> pa.Table:
        """Of each chunk's anchors, those that another chunk has too."""
        lists = [np.frombuffer(a.as_py(), np.uint32) for a in group["anchors"]]
        found = np.sort(np.concatenate(lists))
        shared = np.unique(found[1:][found[1:] == found[:-1]])
        parts = [a[_among(a, shared)].tobytes() for a in lists]
        return _packed_anchors(group["chunk"], group["group"], parts)

    def cut(chunk: pa.Table, shared: pa.Table) -> pa.Table:
        """The wanted stretches of a chunk."""
        release_unused()
        texts = [t.as_py().encode() for t in chunk["text"]]
        found = [stretches(t, length) for t in texts]
        keys, starts, counts = (np.concatenate(column) for column in zip(*found))
        owner = np.repeat(np.arange(len(texts)), [len(f[0]) for f in found])
        known = [
            np.frombuffer(a.as_py(), np.uint32) + (np.uint64(g.as_py()) << np.uint64(32))
            for g, a in zip(shared["group"], shared["anchors"])
        ]
        elsewhere = _among(_dealt(keys, groups), np.sort(np.concatenate([np.empty(0, np.uint64), *known])))
        wanted = np.flatnonzero(elsewhere | _of_several(keys, owner))
        keys, starts, ends, owner = keys[wanted], starts[wanted], (starts + counts)[wanted] + length - 1, owner[wanted]
        columns = {
            "key": (keys >> np.uint64(1)).astype(np.int64),
            "id": chunk["id"].to_numpy()[owner],
            "at": starts,
            "part": pa.array([texts[o][a:b] for o, a, b in zip(owner, starts, ends)], pa.binary()),
        }
        return pa.table(columns)

    anchors = "chunk int, group int, anchors binary"
    shared = texts.applyInArrow(list_anchors, anchors).groupBy("group").applyInArrow(keep_shared, anchors)
    return texts.cogroup(shared.groupBy("chunk")).applyInArrow(cut, "key long, id long, at long, part binary")


def without_repeats(
    docs: DataFrame,
    length: int = LENGTH,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Texts without the bytes of any ``length``-byte string that a smaller id's text also has.

    Returns the id with ``kept`` (binary), ``n_bytes``, ``n_removed`` and
    ``n_spans``, the removed runs.  What repeats is judged on the whole input,
    within and across the id order; matches never cross documents.  Null texts
    count as empty.  Ids must be unique integers.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = max(size // CHUNK_BYTES, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    chunk_of_id = F.pmod(F.xxhash64("id"), F.lit(chunks)).cast("int").alias("chunk")
    texts = rows.select(chunk_of_id, "id", "text").groupBy("chunk")

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Search the stretches shard by shard; they come ordered by key, then id."""
        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch.assign(known=False))
            size += int(batch["part"].map(len).sum())
            if size > shard_bytes:
                rows = pd.concat(waiting)
                last = rows["key"] == rows["key"].iloc[-1]  # this key may go on
                if last.all():
                    # What follows has larger ids, so it only needs each different stretch once.
                    yield _found(rows, length)
                    rows = rows.drop_duplicates("part").assign(known=True)
                else:
                    yield _found(rows[~last], length)
                    rows = rows[last]
                waiting, size = [rows], 0 if last.all() else int(rows["part"].map(len).sum())
        if waiting:
            yield _found(pd.concat(waiting), length)

    def remove(chunk: pa.Table, spans: pa.Table) -> pa.Table:
        """The texts of a chunk without the spans found in them."""
        release_unused()
        owner, first, end = (spans[c].to_numpy() for c in ("id", "first", "end"))
        order = np.argsort(owner)
        owner, first, end = owner[order], first[order], end[order]
        ids, out = chunk["id"].to_numpy(), []
        bounds = zip(np.searchsorted(owner, ids), np.searchsorted(owner, ids, "right"))
        for doc, text, (a, b) in zip(ids, chunk["text"], bounds):
            data = np.frombuffer(text.as_py().encode(), np.uint8)
            change = np.zeros(len(data) + 1, np.int64)
            np.add.at(change, first[a:b], 1)
            np.add.at(change, end[a:b], -1)
            gone = np.cumsum(change[:-1]) > 0
            out.append((doc, data[~gone].tobytes(), len(data), int(gone.sum()), len(_runs(gone))))
        return pa.table(dict(zip([id_column, "kept", "n_bytes", "n_removed", "n_spans"], map(list, zip(*out)))))

    shards = shared_stretches(texts, chunks, length).repartition("key").sortWithinPartitions("key", "id")
    spans = shards.mapInPandas(find, "id long, first int, end int").select(chunk_of_id, "id", "first", "end")
    return texts.cogroup(spans.groupBy("chunk")).applyInArrow(
        remove, f"`{id_column}` long, kept binary, n_bytes long, n_removed long, n_spans long"
    )


def _dealt(keys: np.ndarray, groups: int) -> np.ndarray:
    """Short names of anchor hashes: the group in the high half, what tells them apart in it in the low half."""
    # The smallest of many hashes has small high bits, so these are mixed with the others.
    rest = (keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
    return ((keys & np.uint64(0xFFFFFFFF)) % np.uint64(groups) << np.uint64(32)) + rest


def _packed_anchors(chunks, groups, anchors: list[bytes]) -> pa.Table:
    columns = [pa.array(chunks, pa.int32()), pa.array(groups, pa.int32()), pa.array(anchors, pa.binary())]
    return pa.table(columns, ["chunk", "group", "anchors"])


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are among the known ones, which ascend."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _of_several(keys: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Which keys have more than one owner; owners ascend."""
    if not len(keys):
        return np.empty(0, bool)
    order = np.argsort(keys, kind="stable")
    first = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0))
    last = np.append(first[1:], len(keys)) - 1
    several = np.empty(len(keys), bool)
    several[order] = np.repeat(owner[order[first]] != owner[order[last]], last - first + 1)
    return several


def _found(rows: pd.DataFrame, length: int) -> pd.DataFrame:
    """The removed byte ranges of each document from one shard's stretches that are not known yet."""
    part, runs = repeated_strings(rows["id"].to_numpy(), rows["part"], length)
    runs = runs + rows["at"].to_numpy()[part][:, None]
    spans = pd.DataFrame({"id": rows["id"].to_numpy()[part], "first": runs[:, 0], "end": runs[:, 1] + length - 1})
    return spans[~rows["known"].to_numpy()[part]]
