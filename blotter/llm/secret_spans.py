"""Finding secrets in text: fixed forms, and strings that nothing around explains.

Three forms are matched by pattern: values assigned to sensitive names,
cloud access keys, and long hex numbers.  Besides these, a string near a
sensitive word, on either side, is reported when it is novel: compressed after the
text around it, with a dictionary of program identifiers, it still costs most of its own
length.  Names, paths and repeated text compress away; random keys don't.
"""

from __future__ import annotations

import builtins
import hashlib
import http
import json
import keyword
import logging
import os
import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.memory import frugal

KINDS = ("assign", "access", "hex", "novel")

_ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")  # runs are maximal, so short ones need no match
_LEAST = {"assign": 12, "access": 18}

SENSITIVE_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key", "credential", "bearer", "private")
_SENSITIVE = re.compile("(?ai:" + "|".join(SENSITIVE_WORDS) + ")")
_STRING = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
# Words are letters in one case, at most with a capital first; keys mix digits or cases.
_MIXED = re.compile(r"[0-9].*[A-Za-z]|[A-Za-z].*[0-9]|[a-z].*[A-Z]|[A-Z].*[A-Z].*[a-z]")

# How far from a sensitive word, before or behind it, a string may be, in characters.
REACH = 256

# The text on either side of a string that it is compressed after, in characters.
CONTEXT = 256

# Novel: costs at least this share of its length when compressed.
NOVELTY = 0.7

# Texts of a batch that are redacted together.
AT_ONCE = 256


class Span(NamedTuple):
    """A secret at ``start`` to ``end`` (exclusive, in characters); its value from ``value`` on."""

    start: int
    kind: int
    end: int
    value: int


def identifier_dictionary() -> bytes:
    """Names that program text is full of: keywords, built-ins and common modules' names."""
    names = {*keyword.kwlist, *SENSITIVE_WORDS}
    for module in (builtins, str, dict, os, re, json, http, logging, logging.Logger):
        names.update(dir(module))
    return " ".join(sorted(names)).encode()


class SecretScanner:
    """Finds the secrets of a text; built once and sent to the tasks."""

    def __init__(self, dictionary: bytes | None = None, novelty: float = NOVELTY):
        self.dictionary, self.novelty = dictionary or identifier_dictionary(), novelty
        self._prepare()

    def _prepare(self) -> None:
        primed = zstandard.ZstdCompressionDict(self.dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.compress = zstandard.ZstdCompressor(level=3, dict_data=primed).compress

    def __getstate__(self):
        return self.dictionary, self.novelty

    def __setstate__(self, state):
        self.dictionary, self.novelty = state
        self._prepare()

    def find(self, text: str | None) -> list[Span]:
        """All secrets by start and kind.  Novel strings that a pattern also found are left out."""
        if not text:
            return []
        found = [Span(m.start(), 2, m.end(), m.start()) for m in _HEX.finditer(text)]
        if "AKIA" in text:
            matches = _ACCESS.finditer(text)
            found += [Span(m.start(), 1, m.end(), m.start()) for m in matches if len(m[0]) >= _LEAST["access"]]
        lower = text.lower()
        if any(word in lower for word in SENSITIVE_WORDS):
            matches = _ASSIGN.finditer(text)
            found += [Span(m.start(), 0, m.end(), m.start(1)) for m in matches if len(m[1]) >= _LEAST["assign"]]
            found += self._novel(text, found)
        return sorted(found)

    def _novel(self, text: str, known: list[Span]) -> list[Span]:
        covered, words = sorted((s.start, s.end) for s in known), _SENSITIVE.finditer(text)
        novel, near = [], next(words, None)
        for m in _STRING.finditer(text):
            while near and near.end() < m.start() - REACH:
                near = next(words, None)
            if not near:
                break
            if near.start() > m.end() + REACH or not _MIXED.search(m[0]):
                continue
            if any(a < m.end() and m.start() < b for a, b in covered):
                continue
            around = text[max(0, m.start() - CONTEXT) : m.start()] + text[m.end() : m.end() + CONTEXT]
            if self.cost(around, m[0]) >= self.novelty * len(m[0]):
                novel.append(Span(m.start(), 3, m.end(), m.start()))
        return novel

    def cost(self, context: str, string: str) -> int:
        """The bytes that ``string`` adds to its compressed context."""
        before = context.encode()
        return len(self.compress(before + string.encode())) - len(self.compress(before))

    def redact(self, text: str | None, mark: str) -> str | None:
        """``text`` with the value of each secret replaced by ``mark``."""
        spans = self.find(text)
        if not spans:
            return text
        parts, at = [], 0
        for start, end in sorted((s.value, s.end) for s in spans):
            if start >= at:
                parts += [text[at:start], mark]
            at = max(at, end)
        return "".join([*parts, text[at:]])


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[s.kind]}:{s.start}:{s.end}" for s in spans)


def secret_spans(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Secrets of every text: counts per pattern and the places of all.

    Returns the id with ``n_assign``, ``n_access``, ``n_hex``,
    ``base_sha256`` (digest of the spans found by pattern) and ``spans``
    (``kind:start:end``, comma-joined).  A null or empty text has none, so
    its ``spans`` is the empty string.
    """
    scanner = docs.sparkSession.sparkContext.broadcast(SecretScanner())

    @F.pandas_udf("n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
    def scan(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            rows = []
            for text in batch:
                spans = scanner.value.find(text)
                base = [s for s in spans if s.kind < 3]
                counts = [sum(s.kind == k for s in base) for k in range(3)]
                rows.append((*counts, hashlib.sha256(_joined(base).encode()).hexdigest(), _joined(spans)))
            yield pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return docs.select(id_column, scan(F.col(text_column)).alias("_r")).select(id_column, "_r.*")


def redact_batch(texts: pa.Array, scanner: SecretScanner, mark: str) -> pa.Array:
    """Redact the texts of a batch some at a time, so that few are held as Python strings at once."""
    parts = (texts.slice(at, AT_ONCE).to_pylist() for at in range(0, len(texts), AT_ONCE))
    done = [pa.array([scanner.redact(t, mark) for t in part], texts.type) for part in parts]
    return pa.concat_arrays(done) if done else texts


def redacted(spark: SparkSession, text: Column, mark: str = "[SECRET]") -> Column:
    """A text column with the values of its secrets replaced; nulls stay null."""
    scanner = spark.sparkContext.broadcast(SecretScanner())

    @F.arrow_udf("string")
    @frugal
    def redact(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield redact_batch(batch, scanner.value, mark)

    return redact(text)
