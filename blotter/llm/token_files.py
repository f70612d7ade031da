"""Token ids in Arrow files of equal-length sequences with random access.

A folder holds one Arrow file per range of documents, in ascending id order.
Every record batch has two fixed-size-list columns: ``ids`` (the running
token ids cut into sequences of one length) and ``mask`` (false for the
padding that ends a file).  Batches are of one size, so the batch, row and
column of any token follow from its position, and a memory-mapped file gives
them without a copy.  ``index`` beside the files says where each document is.
"""

from __future__ import annotations

import os
import uuid
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from blotter.llm.memory import release_unused
from blotter.llm.text import TextEncoder

SEQUENCE_LENGTH = 1024
SEQUENCES_PER_BATCH = 256

# Texts whose new words are encoded together, and words kept between texts.
TEXTS_AT_A_TIME = 1000
KNOWN_WORDS = 400_000


def library_encoder(tokenizer_json: str) -> TextEncoder:
    """An encoder that gives the ids of the tokenizers library, without special tokens."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True

    def encode_many(texts: list[str]) -> list[bytes]:
        found = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in found]

    return TextEncoder(encode_many, KNOWN_WORDS)


class TokenFileWriter:
    """Packs token ids into equal-length sequences and writes them as one Arrow file.

    The file gets its name only when it is complete, so a repeated or
    abandoned task leaves no half-written file under it.
    """

    def __init__(self, folder: str, name: str, dtype: np.dtype, length: int, per_batch: int):
        self.store, root = fs.FileSystem.from_uri(folder)
        self.path, self.partial = f"{root}/{name}", f"{root}/_{name}-{uuid.uuid4().hex}"
        self.length, self.per_batch, self.dtype = length, per_batch, dtype
        self.schema = pa.schema(
            {"ids": pa.list_(pa.from_numpy_dtype(dtype), length), "mask": pa.list_(pa.bool_(), length)}
        )
        self.out = self.store.open_output_stream(self.partial)
        self.writer = pa.ipc.new_file(self.out, self.schema)
        self.waiting: list[np.ndarray] = []
        self.n_waiting = 0

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        size = self.length * self.per_batch
        if self.n_waiting >= size:
            ids = np.concatenate(self.waiting)
            whole = len(ids) // size * size
            for at in range(0, whole, size):
                self._write(ids[at : at + size], size)
            self.waiting, self.n_waiting = [ids[whole:]], len(ids) - whole

    def _write(self, ids: np.ndarray, real: int) -> None:
        columns = [pa.array(ids), pa.array(np.arange(len(ids)) < real)]
        lists = [pa.FixedSizeListArray.from_arrays(c, self.length) for c in columns]
        self.writer.write_batch(pa.record_batch(lists, schema=self.schema))

    def close(self) -> None:
        if self.n_waiting:
            ids = np.concatenate(self.waiting)
            self._write(np.pad(ids, (0, -len(ids) % self.length)), len(ids))
        self.writer.close()
        self.out.close()
        self.store.move(self.partial, self.path)


class TokenFile:
    """Random access to the tokens of one file; local files are memory-mapped."""

    def __init__(self, folder: str, name: str):
        store, root = fs.FileSystem.from_uri(folder)
        path = f"{root}/{name}"
        local = isinstance(store, fs.LocalFileSystem)
        self.reader = pa.ipc.open_file(pa.memory_map(path) if local else store.open_input_file(path))
        self.size = self.reader.get_batch(0).num_rows * self.reader.schema.field("ids").type.list_size

    def tokens(self, start: int, count: int) -> np.ndarray:
        """The ``count`` ids from position ``start`` on; within one batch without a copy."""
        parts = []
        while count:
            batch, at = divmod(start, self.size)
            ids = self.reader.get_batch(batch).column("ids").flatten().to_numpy(zero_copy_only=True)
            parts.append(ids[at : at + count])
            start, count = start + len(parts[-1]), count - len(parts[-1])
        return parts[0] if len(parts) == 1 else np.concatenate(parts or [np.empty(0, "u2")])


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int = 0,
    sequence_length: int = SEQUENCE_LENGTH,
    sequences_per_batch: int = SEQUENCES_PER_BATCH,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Encode every text and write the ids, ``end_id`` after each document.

    ``folder`` must be new and on storage that all executors share.  Null and
    empty texts are documents of the end id alone; repeated ids are kept as
    documents of their own, side by side.  An empty table gives an empty
    index and no token file.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer_json = f.read()
    small = Tokenizer.from_str(tokenizer_json).get_vocab_size() <= 1 << 16
    dtype = np.dtype("u2" if small else "u4")
    source = spark.sparkContext.broadcast(tokenizer_json)
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        release_unused()
        name, encoder, out, position = f"part-{TaskContext.get().partitionId():05d}.arrow", None, None, 0
        for batch in batches:
            if encoder is None:
                encoder = _encoder(source.value)
                out = TokenFileWriter(folder, name, dtype, sequence_length, sequences_per_batch)
            counts = []
            for at in range(0, len(batch), TEXTS_AT_A_TIME):
                texts = batch["text"].iloc[at : at + TEXTS_AT_A_TIME]
                encoder.learn(texts)
                for text in texts:
                    ids = np.frombuffer(encoder(text), "<u4")
                    out.add(np.append(ids, end_id).astype(dtype))
                    counts.append(len(ids) + 1)
            ends = position + np.cumsum(counts)
            yield pd.DataFrame({"id": batch["id"], "file": name, "position": ends - counts, "n_tokens": counts})
            position = int(ends[-1])
        if out:
            out.close()

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id")
    ordered.mapInPandas(write, _index_schema(rows.schema["id"].dataType)).write.parquet(f"{folder}/index")


_encoders: dict[int, TextEncoder] = {}


def _encoder(tokenizer_json: str) -> TextEncoder:
    """One encoder for each worker process and tokenizer, kept between tasks."""
    key = zlib.crc32(tokenizer_json.encode())
    if key not in _encoders:
        _encoders[key] = library_encoder(tokenizer_json)
    return _encoders[key]


def _index_schema(id_type: T.DataType) -> T.StructType:
    return (
        T.StructType().add("id", id_type).add("file", "string").add("position", "long").add("n_tokens", "long")
    )


def document_checksums(
    spark: SparkSession, folder: str, id_type: T.DataType = T.LongType(), id_column: str = "doc_id"
) -> DataFrame:
    """Read every document's ids back from the token files.

    Returns the id with ``start`` (tokens of all documents before it),
    ``n_tokens`` and ``ids_crc32`` (unsigned, over little-endian 32-bit ids).
    """
    index = spark.read.schema(_index_schema(id_type)).parquet(f"{folder}/index")
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("n"))
    offsets = files.select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))

    @F.pandas_udf("long")
    def checksum(parts: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        name, tokens = None, None
        for files, positions, counts in parts:
            sums = []
            for file, position, count in zip(files, positions, counts):
                if file != name:
                    name, tokens = file, TokenFile(folder, file)
                sums.append(zlib.crc32(tokens.tokens(position, count).astype("<u4").tobytes()))
            yield pd.Series(sums, dtype="int64")

    summed = index.withColumn("ids_crc32", checksum("file", "position", "n_tokens"))
    return summed.join(F.broadcast(offsets), "file").select(
        F.col("id").alias(id_column), (F.col("before") + F.col("position")).alias("start"), "n_tokens", "ids_crc32"
    )
