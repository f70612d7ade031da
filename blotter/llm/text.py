"""Cutting text where byte-level tokenizers always cut it as well."""

from __future__ import annotations

from collections.abc import Iterable

import regex

# What a byte-level tokenizer splits text into before it merges bytes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Chunks encoded in one call; each takes about a kilobyte while the call lasts.
PER_CALL = 4096

_RUNS = regex.compile(r"\s*\S+|\s+")


class IrregularSpacing(Exception):
    """A piece starts or ends in white space, so a space beside it is no safe cut."""


class ChunkCodes(dict):
    """Remembers the packed token ids of ``prefix + chunk`` for chunks met.

    Text is cut before a space that follows a visible character; no token
    spans such a cut, so chunks can be encoded apart and joined.
    ``encode_many`` turns short strings into packed ids.  Once ``limit``
    chunks are known, which the commonest soon are, newer ones are forgotten
    again; that changes the speed only.
    """

    def __init__(self, prefix: str, encode_many, limit: int = 250_000):
        super().__init__()
        self.prefix, self.encode_many, self.limit = prefix, encode_many, limit
        self.passing: list[str] = []

    def __missing__(self, chunk: str) -> bytes:
        if not _regular(chunk):
            raise IrregularSpacing
        if len(self.passing) > self.limit // 4:
            self._forget()
        self._add([chunk])
        return self[chunk]

    def learn(self, chunks: list[str]) -> None:
        """Encode chunks ahead of their use, some thousands at a time."""
        self._forget()
        new = [c for c in chunks if c not in self]
        for at in range(0, len(new), PER_CALL):
            self._add(new[at : at + PER_CALL])

    def _add(self, chunks: list[str]) -> None:
        self.update(zip(chunks, self.encode_many([self.prefix + c for c in chunks])))
        if len(self) > self.limit:
            self.passing += chunks

    def _forget(self) -> None:
        for chunk in self.passing:
            del self[chunk]
        self.passing = []


def _regular(chunk: str) -> bool:
    return bool(chunk) and not (chunk[0].isspace() or chunk[-1].isspace())


class TextEncoder:
    """Encodes whole texts chunk by chunk with an encoder for short strings."""

    def __init__(self, encode_many, limit: int = 250_000):
        self.encode_many = encode_many
        self.first = ChunkCodes("", encode_many, limit)
        self.later = ChunkCodes(" ", encode_many, limit)

    def __call__(self, text: str | None) -> bytes:
        """The packed token ids of ``text``; none for null and empty text."""
        if not text:
            return b""
        chunks = text.split(" ")
        try:
            first = self.first[chunks.pop(0)]
            return first + b"".join(map(self.later.__getitem__, chunks))
        except IrregularSpacing:
            return b"".join(self.encode_many(_RUNS.findall(text)))

    def learn(self, texts: Iterable[str | None]) -> None:
        """Encode the new chunks of some texts, which stay known until the next call."""
        chunks = set().union(*(t.split(" ")[1:] for t in texts if t))
        self.later.learn([c for c in chunks if _regular(c)])
