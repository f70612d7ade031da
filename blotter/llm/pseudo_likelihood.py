"""Scoring texts by masked pseudo-likelihood.

Every word is predicted from the words around it; a text's score is the sum of
the log-probabilities.  A small network reads two words on either side and
predicts the word's class: the commonest words have one each, others share one
by their ending.  The word's share of its class completes the guess.  What the
corpus has after the word before, and before the word after, then corrects it,
the more so the more often those words occur.

All words and all pairs of neighbours are counted.  Each chunk of texts sends the
sorted keys of its words and pairs, packed and cut into ranges.  One task adds up
a range over all chunks and answers each with the totals alone, in the order of its
keys, which the chunk knows.  Every task trains a copy of the network on all words of
its texts, and the copies are averaged.
"""

from __future__ import annotations

import re
import sys
import zlib
from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from blotter.llm.memory import release_unused

# Classes: 0 stands for what lies beyond a text, then common words, then endings.
COMMON, ENDINGS = 47, 16
CLASSES = 1 + COMMON + ENDINGS

# Hidden units, and rounds of averaging.
HIDDEN = 16
ROUNDS = 2

# The guess from classes counts as much as this many occurrences of a neighbour.
PRIOR = 20

# Bytes of text in a chunk, which takes some 25 times as many in a worker's memory.
CHUNK_BYTES = 5_000_000

# Chunks for each range of keys; the keys of a range are added up in one worker's memory.
CHUNKS_PER_RANGE = 4

_WORD = re.compile(r"\w+")
_OFFSETS = (-2, -1, 1, 2)
_EDGE = np.uint64(0)  # the key of what lies beyond a text
_BASE = np.uint64(0xD1342543DE82EF95)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


class WordClasses(NamedTuple):
    """The keys of common words, ascending, with their classes; occurrences per class."""

    common: np.ndarray
    numbers: np.ndarray
    sizes: np.ndarray

    def of(self, keys: np.ndarray, endings: np.ndarray) -> np.ndarray:
        """The class of each word."""
        if not len(self.common):
            return endings + 1 + COMMON
        at = np.minimum(np.searchsorted(self.common, keys), len(self.common) - 1)
        return np.where(self.common[at] == keys, self.numbers[at], endings + 1 + COMMON)


class Network:
    """Scores of all classes from the classes two places to either side."""

    def __init__(self, values: np.ndarray | None = None):
        sizes = [(len(_OFFSETS), CLASSES, HIDDEN), (HIDDEN, CLASSES), (CLASSES,)]
        ends = np.cumsum([int(np.prod(s)) for s in sizes])
        if values is None:
            values = np.random.default_rng(5).normal(0, 0.1, ends[-1])
        self.values = np.array(values, np.float32)
        self.inputs, self.outputs, self.bias = (
            self.values[e - int(np.prod(s)) : e].reshape(s) for e, s in zip(ends, sizes)
        )

    def forward(self, around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hidden units and scores of all classes for rows of surrounding classes."""
        hidden = self.inputs[0].take(around[:, 0], axis=0)
        for j in range(1, len(_OFFSETS)):
            hidden += self.inputs[j].take(around[:, j], axis=0)
        raw = np.tanh(hidden, out=hidden) @ self.outputs
        raw += self.bias
        return hidden, np.clip(raw, -40, 40, out=raw)

    def log_probabilities(self, around: np.ndarray, truth: np.ndarray) -> np.ndarray:
        """The log-probability of each true class."""
        raw = self.forward(around)[1]
        own = raw[np.arange(len(truth)), truth]
        return own - np.log(np.exp(raw, out=raw).sum(axis=1))

    def train(self, around: np.ndarray, truth: np.ndarray, squares: np.ndarray, rate: float = 0.1) -> None:
        """One step (Adagrad) on a batch of masked words."""
        hidden, miss = self.forward(around)
        np.exp(miss, out=miss)
        miss /= miss.sum(axis=1, keepdims=True)
        miss[np.arange(len(truth)), truth] -= 1
        miss /= len(truth)
        slope = Network(np.zeros_like(self.values))
        slope.outputs[:], slope.bias[:] = hidden.T @ miss, miss.sum(axis=0)
        back = (miss @ self.outputs.T) * (1 - hidden**2)
        cells = np.arange(HIDDEN)
        for j in range(len(_OFFSETS)):
            at = around[:, j, None] * HIDDEN + cells
            slope.inputs[j] = np.bincount(at.ravel(), back.ravel(), CLASSES * HIDDEN).reshape(CLASSES, HIDDEN)
        squares += slope.values**2
        self.values -= rate * slope.values / np.sqrt(squares + 1e-8)


def _mixed(numbers: np.ndarray) -> np.ndarray:
    """Spread numbers evenly over 64 bits, each to a different one (SplitMix64)."""
    numbers = (numbers ^ (numbers >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    numbers = (numbers ^ (numbers >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return numbers ^ (numbers >> np.uint64(31))


@cache
def _letters() -> np.ndarray:
    """A number for each character that words are made of, 0 for all others."""
    numbers = np.zeros(sys.maxunicode + 1, np.uint64)
    for run in _WORD.finditer("".join(map(chr, range(len(numbers))))):
        numbers[run.start() : run.end()] = _mixed(np.arange(*run.span(), dtype=np.uint64))
    return numbers


def _words(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The key of each word of a text in lower case, and its last two characters as one number.

    A key is the sum of the word's letters, each times a power of ``_BASE`` for its place.
    """
    codes = np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)
    letters = np.zeros(len(codes) + 2, np.uint64)
    _letters().take(codes, out=letters[1:-1], mode="clip")
    inside = letters != 0
    starts, ends = np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2).T
    letters[1:-1] *= np.cumprod(np.full(len(codes), _BASE))
    sums = np.cumsum(letters)
    back = np.cumprod(np.full(len(codes), _INVERSE))
    last, one = codes[ends - 1].astype(np.int64), ends - starts == 1
    return _mixed((sums[ends] - sums[starts]) * back[starts]), last + np.where(one, 0, codes[ends - 2].astype(np.int64) << 21)


def _endings(pairs: np.ndarray) -> np.ndarray:
    """The ending of words with these last two characters."""
    found, place = np.unique(pairs, return_inverse=True)
    ends = ((chr(p >> 21) if p >> 21 else "") + chr(p & 0x1FFFFF) for p in found.tolist())
    return np.array([zlib.crc32(e.encode()) % ENDINGS for e in ends], np.int64)[place]


class _Block(NamedTuple):
    """Some texts' words in a row, with two gaps (number 0) around each text."""

    texts: list[int]
    lengths: np.ndarray
    row: np.ndarray
    places: np.ndarray
    keys: np.ndarray
    endings: np.ndarray

    def classes(self, words: WordClasses) -> np.ndarray:
        """The class of each number."""
        return np.append(0, words.of(self.keys[1:], self.endings[1:]))

    def pairs(self) -> np.ndarray:
        """The key of each place of the row together with the next."""
        keys = self.keys[self.row]
        return keys[:-1] * np.uint64(0x9E3779B97F4A7C15) + keys[1:]

    def neighbours(self) -> np.ndarray:
        """The keys of all pairs with a word in them."""
        return self.pairs()[(self.row[:-1] > 0) | (self.row[1:] > 0)]


def _blocks(texts: Sequence[str | None], size: int = 500_000) -> Iterator[_Block]:
    block, n = [], 0
    for i, text in enumerate(texts):
        if text and len((found := _words(text))[0]):
            block.append((i, *found))
            n += len(found[0])
        if block and (n >= size or i == len(texts) - 1):
            lengths = np.array([len(keys) for _, keys, _ in block])
            keys, first, number = np.unique(
                np.concatenate([keys for _, keys, _ in block]), return_index=True, return_inverse=True
            )
            places = np.arange(n) + np.repeat(2 * np.arange(1, len(block) + 1), lengths)
            row = np.zeros(n + 2 * len(block) + 2, np.int64)
            row[places] = number + 1
            endings = _endings(np.concatenate([pairs for _, _, pairs in block])[first])
            yield _Block([i for i, *_ in block], lengths, row, places, np.append(_EDGE, keys), np.append(-1, endings))
            block, n = [], 0


def _around(row: np.ndarray, places: np.ndarray) -> np.ndarray:
    return np.stack([row[places + o] for o in _OFFSETS], axis=1)


def _packed(numbers: np.ndarray) -> bytes:
    """Whole numbers byte by byte, all lowest bytes first, so that unused bytes cost nothing."""
    return zstandard.compress(numbers.astype(np.uint64).view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpacked(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return np.frombuffer(planes.T.tobytes(), np.uint64)


def _distinct(keys: Sequence[np.ndarray]) -> np.ndarray:
    """All keys once, ascending."""
    found = np.sort(np.concatenate([np.empty(0, np.uint64), *keys]))
    return found[np.append(True, found[1:] != found[:-1])[: len(found)]]


def _find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The place of each wanted key among ascending keys; searched in order, which is faster."""
    order, places = np.argsort(wanted), np.empty(len(wanted), np.int64)
    places[order] = np.searchsorted(keys, wanted[order])
    return places


def _count(chunk: pa.Table, ranges: int) -> pa.Table:
    """How often a chunk has each word, text edge and pair of neighbours, by range of keys."""
    release_unused()
    none, words, endings, sizes, pairs = np.empty(0, np.uint64), [], [], [], []
    for block in _blocks(chunk["text"].to_pylist()):
        n = np.bincount(block.row, minlength=len(block.keys))
        n[0] = len(block.texts)
        words.append(block.keys)
        endings.append(block.endings + 1)
        sizes.append(n)
        pairs.append(block.neighbours())
    keys, first, place = np.unique(np.concatenate([none, *words]), return_index=True, return_inverse=True)
    endings = np.concatenate([none, *endings])[first]
    n = np.bincount(place, np.concatenate([none, *sizes]), len(keys))
    pairs, n_pairs = np.unique(np.concatenate([none, *pairs]), return_counts=True)
    limits = np.array([(i << 64) // ranges for i in range(1, ranges)], np.uint64)
    word_cuts, pair_cuts = np.searchsorted(keys, limits), np.searchsorted(pairs, limits)
    columns = {
        "range": np.arange(ranges, dtype=np.int32),
        "chunk": np.full(ranges, chunk["chunk"][0].as_py(), np.int32),
        "words": [_packed(np.diff(k, prepend=np.uint64(0))) for k in np.split(keys, word_cuts)],
        "endings": [_packed(e) for e in np.split(endings, word_cuts)],
        "n_words": [_packed(x) for x in np.split(n, word_cuts)],
        "pairs": [_packed(np.diff(k, prepend=np.uint64(0))) for k in np.split(pairs, pair_cuts)],
        "n_pairs": [_packed(x) for x in np.split(n_pairs, pair_cuts)],
    }
    return pa.table(columns)


def _totals(keys: pa.ChunkedArray, counts: pa.ChunkedArray) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
    """Sums over all chunks for the keys of each, packed; and the distinct keys, their first places and sums."""
    parts = [np.cumsum(_unpacked(k.as_py()), dtype=np.uint64) for k in keys]
    found, first, place = np.unique(np.concatenate(parts), return_index=True, return_inverse=True)
    sums = np.bincount(place, np.concatenate([_unpacked(n.as_py()) for n in counts]), len(found))
    ends = np.cumsum([len(p) for p in parts])[:-1]
    return [_packed(sums[p]) for p in np.split(place, ends)], found, first, sums


def _add_up(rows: pa.Table) -> pa.Table:
    """The totals of one range of keys for each chunk; the first row also has the range's commonest words."""
    release_unused()
    words, keys, first, n = _totals(rows["words"], rows["n_words"])
    endings = np.concatenate([_unpacked(e.as_py()) for e in rows["endings"]])[first].astype(np.int64) - 1
    keys, endings, n = keys[endings >= 0].view(np.int64), endings[endings >= 0], n[endings >= 0]
    top = [
        {"n": int(n[i]), "key": int(keys[i]), "ending": int(endings[i])} for i in np.lexsort((keys, -n))[:COMMON]
    ]
    sizes = np.bincount(endings, n, ENDINGS).astype(np.int64).tolist()
    rest = [None] * (len(rows) - 1)
    columns = {
        "chunk": rows["chunk"],
        "range": rows["range"],
        "words": words,
        "pairs": _totals(rows["pairs"], rows["n_pairs"])[0],
        "common": pa.array([top, *rest], pa.list_(pa.struct({"n": pa.int64(), "key": pa.int64(), "ending": pa.int32()}))),
        "sizes": pa.array([sizes, *rest], pa.list_(pa.int64())),
    }
    return pa.table(columns)


def corpus_counts(texts: DataFrame, ranges: int) -> DataFrame:
    """Occurrences in all ``texts(chunk, text)`` of what each chunk has, by range of keys.

    ``words`` and ``pairs`` are packed totals in the order of the chunk's sorted
    keys.  One row of each range also has its ``common`` words and the ``sizes``
    of all endings.
    """
    packed = "words binary, endings binary, n_words binary, pairs binary, n_pairs binary"
    counts = texts.groupBy("chunk").applyInArrow(lambda t: _count(t, ranges), f"range int, chunk int, {packed}")
    common = "common array<struct<n: long, key: long, ending: int>>, sizes array<long>"
    totals = f"chunk int, range int, words binary, pairs binary, {common}"
    return counts.groupBy("range").applyInArrow(_add_up, totals).checkpoint()


def word_classes(counts: DataFrame) -> WordClasses:
    """Give the commonest words classes of their own, and sum up all classes."""
    top = counts.select(F.inline("common")).orderBy(F.desc("n"), "key").limit(COMMON).collect()
    sizes = np.zeros(CLASSES)
    for r in counts.select(F.posexplode("sizes").alias("ending", "n")).groupBy("ending").agg(F.sum("n").alias("n")).collect():
        sizes[1 + COMMON + r["ending"]] = r["n"]
    for i, r in enumerate(top):
        sizes[1 + i] = r["n"]
        sizes[1 + COMMON + r["ending"]] -= r["n"]
    keys = np.array([r["key"] for r in top], np.int64).view(np.uint64)
    order = np.argsort(keys)
    return WordClasses(keys[order], order + 1, sizes)


def train(texts: DataFrame, words: WordClasses, rounds: int = ROUNDS) -> Network:
    """Train copies of the network where the texts are, and average them, ``rounds`` times.

    Each round takes its share of the texts, so every word is used once.
    """
    network = Network()
    for turn in range(rounds):
        start = network.values

        def fit(batches: Iterator[pd.DataFrame], start=start, turn=turn) -> Iterator[pd.DataFrame]:
            own, squares, seen = Network(start), np.zeros_like(start), 0
            for batch in batches:
                for block in _blocks(list(batch["text"][turn::rounds])):
                    row = block.classes(words)[block.row]
                    for at in range(0, len(block.places), 2048):
                        part = block.places[at : at + 2048]
                        own.train(_around(row, part), row[part], squares)
                        seen += len(part)
            if seen:
                yield pd.DataFrame({"place": np.arange(len(start)), "value": own.values * float(seen), "seen": seen})

        copies = texts.mapInPandas(fit, "place int, value double, seen long")
        mean = copies.groupBy("place").agg((F.sum("value") / F.sum("seen")).alias("value")).toPandas()
        if len(mean):
            network = Network(mean.sort_values("place")["value"].to_numpy())
    return network


def _log_probabilities(
    block: _Block, network: Network, words: WordClasses, own: np.ndarray, pairs: np.ndarray
) -> np.ndarray:
    """The log-probability of each word of a block, whose words and pairs have these corpus totals."""
    classes = block.classes(words)
    within = np.log(own / np.maximum(words.sizes[classes], 1))
    row = classes[block.row]
    parts = np.array_split(block.places, len(block.places) // 4096 + 1)
    guess = np.concatenate([network.log_probabilities(_around(row, p), row[p]) for p in parts])
    guess = PRIOR * np.exp(guess + within[block.row[block.places]])
    # The word itself is masked, so its own occurrence doesn't count.
    near = [
        (pairs[block.places + min(o, 0)] - 1 + guess) / (own[block.row[block.places + o]] - 1 + PRIOR) for o in (-1, 1)
    ]
    return np.log((near[0] + near[1]) / 2)


def score_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Learn from all texts, then score each of them.

    Returns the id with ``n_words``, ``log_likelihood`` (the sum over all
    words, higher for likelier texts) and ``per_word`` (its mean).  Null texts
    and texts without words have 0 words, a sum of 0 and a null mean.  ``docs`` is
    read several times and must have the same texts each time.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = max(size // CHUNK_BYTES, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    chunked = texts.withColumn("chunk", F.pmod(F.xxhash64("id"), F.lit(chunks)).cast("int"))
    counts = corpus_counts(chunked.select("chunk", "text"), -(-chunks // CHUNKS_PER_RANGE))
    words = word_classes(counts)
    network = train(texts.select("text"), words).values

    def score(chunk: pa.Table, known: pa.Table) -> pa.Table:
        release_unused()
        own, n = Network(network), len(chunk)
        blocks, known = list(_blocks(chunk["text"].to_pylist())), known.sort_by("range")
        keys, pairs = _distinct([b.keys for b in blocks]), _distinct([b.neighbours() for b in blocks])
        of_words, of_pairs = (
            np.concatenate([np.empty(0), *(_unpacked(t.as_py()) for t in known[c])]) for c in ("words", "pairs")
        )
        if (len(keys), len(pairs)) != (len(of_words), len(of_pairs)):
            raise ValueError("the texts have changed since their words were counted")
        lengths, sums = np.zeros(n, np.int64), np.zeros(n)
        for block in blocks:
            # Pairs without a word have no total; whatever stands in their place is not read.
            near = of_pairs[np.minimum(_find(pairs, block.pairs()), len(pairs) - 1)]
            logs = _log_probabilities(block, own, words, of_words[_find(keys, block.keys)], near)
            lengths[block.texts] = block.lengths
            sums[block.texts] = np.add.reduceat(logs, np.cumsum(block.lengths) - block.lengths)
        return pa.table({id_column: chunk["id"], "n_words": lengths, "log_likelihood": sums})

    schema = StructType(
        [
            StructField(id_column, docs.schema[id_column].dataType),
            StructField("n_words", LongType()),
            StructField("log_likelihood", DoubleType()),
        ]
    )
    known = counts.select("chunk", "range", "words", "pairs")
    scored = chunked.groupBy("chunk").cogroup(known.groupBy("chunk")).applyInArrow(score, schema)
    return scored.withColumn("per_word", F.try_divide("log_likelihood", "n_words"))
