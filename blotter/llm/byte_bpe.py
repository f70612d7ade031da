"""Byte-level BPE encoding and decoding from a file of token ranks.

Text is split into pre-tokens.  A pre-token that is itself in the vocabulary
is resolved by one probe of a minimal perfect hash table; any other is
merged from its bytes, lowest rank first, with a heap over linked parts.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import struct
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import regex
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.memory import release_unused
from blotter.llm.text import SPLIT_PATTERN, TextEncoder

_LOW = (1 << 64) - 1


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file (``base64 rank`` lines), by rank."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks[i] for i in range(len(ranks))]


class PerfectHash:
    """A table with one slot per token, found by one probe.

    Tokens fall into small buckets; each bucket stores the displacement that
    sends its tokens to slots of their own, or for a lone token the slot
    itself (as a negative number).
    """

    def __init__(self, tokens: Sequence[bytes]):
        self.size = len(tokens)
        self.shifts = [0] * (self.size // 2 + 1)
        self.ids = [0] * self.size
        self.tokens: list[bytes | None] = [None] * self.size
        buckets = defaultdict(list)
        for i, token in enumerate(tokens):
            h = xxhash.xxh3_128_intdigest(token)
            buckets[(h >> 64) % len(self.shifts)].append((h & _LOW, (h >> 80) | 1, i))
        free = None
        for b, members in sorted(buckets.items(), key=lambda x: -len(x[1])):
            if len(members) == 1:
                if free is None:
                    free = [s for s in range(self.size) if self.tokens[s] is None]
                slots = [free.pop()]
                self.shifts[b] = -slots[0] - 1
            else:
                shift = 0
                while True:
                    slots = [(h + shift * step) % self.size for h, step, _ in members]
                    if len({*slots}) == len(slots) and all(self.tokens[s] is None for s in slots):
                        break
                    shift += 1
                self.shifts[b] = shift
            for slot, (_, _, i) in zip(slots, members):
                self.tokens[slot], self.ids[slot] = tokens[i], i

    def get(self, token: bytes) -> int | None:
        """The id of ``token``, or None if it is not in the vocabulary."""
        h = xxhash.xxh3_128_intdigest(token)
        shift = self.shifts[(h >> 64) % len(self.shifts)]
        slot = -shift - 1 if shift < 0 else ((h & _LOW) + shift * ((h >> 80) | 1)) % self.size
        return self.ids[slot] if self.tokens[slot] == token else None


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merge the bytes of ``piece``, always the leftmost pair of lowest rank.

    Parts are linked by their end and by the start of the part before.  The
    heap may hold pairs that an earlier merge has taken apart; they are
    skipped when they come up.
    """
    n, rank = len(piece), ranks.get
    end, before = list(range(1, n + 1)), list(range(-1, n))
    heap = [(r, i, i + 2) for i in range(n - 1) if (r := rank(piece[i : i + 2])) is not None]
    heapq.heapify(heap)
    pop, push = heapq.heappop, heapq.heappush
    while heap:
        _, i, stop = pop(heap)
        middle = end[i]
        if not middle or middle >= n or end[middle] != stop:
            continue
        end[i], end[middle], before[stop] = stop, 0, i
        if stop < n and (r := rank(piece[i : end[stop]])) is not None:
            push(heap, (r, i, end[stop]))
        if i and (r := rank(piece[before[i] : stop])) is not None:
            push(heap, (r, before[i], stop))
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i : end[i]]])
        i = end[i]
    return ids


class BytePairCodec:
    """Encodes text to ids, packed as little-endian 32-bit integers, and back.

    ``known`` words are remembered with their ids, which costs memory and saves time.
    """

    def __init__(self, tokens: Sequence[bytes], known: int = 250_000):
        self.tokens, self.known = list(tokens), known
        self.whole = PerfectHash(self.tokens)
        self.ranks = {t: i for i, t in enumerate(self.tokens)}
        self._prepare()

    def _prepare(self) -> None:
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.encode = TextEncoder(lambda texts: map(self._encode_short, texts), self.known)

    def __getstate__(self):
        return self.tokens, self.known, self.whole, self.ranks

    def __setstate__(self, tables):
        self.tokens, self.known, self.whole, self.ranks = tables
        self._prepare()

    def _encode_short(self, text: str) -> bytes:
        ids = []
        for piece in self.split(text):
            token = piece.encode()
            i = self.whole.get(token)
            if i is None:
                ids += merge_bytes(token, self.ranks)
            else:
                ids.append(i)
        return struct.pack(f"<{len(ids)}I", *ids)

    def decode(self, packed: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(packed, "<u4").tolist()))


def encoded(spark: SparkSession, text: Column, ranks_path: str) -> Column:
    """The token ids of a text column, as binary (little-endian 32-bit ids).

    Null and empty texts have no ids.  The vocabulary is read once where the
    job starts and sent to each worker, which keeps its tables between tasks.
    """
    codec = spark.sparkContext.broadcast(BytePairCodec(read_ranks(ranks_path), known=60_000))

    @F.pandas_udf("binary")
    def encode(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        release_unused()
        for batch in texts:
            yield batch.map(codec.value.encode)
            release_unused()

    return encode(text)


def round_trip(docs: DataFrame, ranks_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every text, decode the ids again, and digest both.

    Returns the id column with ``n_tokens``, ``ids_sha256`` and
    ``decoded_sha256``.  A null text counts as empty: no tokens.  Repeated
    rows each get their own row; other columns are not read.
    """
    codec = docs.sparkSession.sparkContext.broadcast(BytePairCodec(read_ranks(ranks_path)))

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            rows = []
            for text in batch:
                packed = codec.value.encode(text)
                decoded = codec.value.decode(packed)
                rows.append(
                    (len(packed) // 4, hashlib.sha256(packed).hexdigest(), hashlib.sha256(decoded).hexdigest())
                )
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(id_column, digests(F.col(text_column)).alias("_r")).select(id_column, "_r.*")
