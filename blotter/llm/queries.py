"""The corpus operators applied to the tables of one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm import (
    byte_bpe,
    dart_minhash,
    language,
    norm_search,
    pseudo_likelihood,
    repeats,
    resharding,
    secret_spans,
    simhash,
    templates,
    token_files,
    whitening,
)
from blotter.operators.joins import lookup
from blotter.sources.workspace import run_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the folder, in a session whose Python workers can import this package."""
    source = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    spark.sparkContext.environment.setdefault("PYTHONPATH", source)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as Arrow token files and read each one back."""
    docs = table(spark, folder, "documents")
    out = run_folder(spark, "token_sequences")
    token_files.write_token_files(docs, out, tokenizer_file("byte_bpe_50k.json"))
    return token_files.document_checksums(spark, out, docs.schema["doc_id"].dataType)


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents with byte-level BPE and decode them again."""
    return byte_bpe.round_trip(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of all documents, learned from four fifths of the labelled ones.

    ``held_out`` marks the fifth whose labels the model has not seen.
    """
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    sample = language.training_sample(docs.where(~held_out))
    model = language.fit(sample["passage"], sample["language"])
    found = language.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return found.drop("text")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with the group of near copies they belong to."""
    return dart_minhash.near_duplicates(table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in all documents."""
    return secret_spans.secret_spans(table(spark, folder, "documents"))


def leaked_questions(spark: SparkSession, folder: str) -> DataFrame:
    """All documents that hold benchmark questions."""
    return templates.benchmark_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For every twentieth embedding, the twenty others with the highest inner product."""
    return norm_search.top_products(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How likely all documents are under a masked model of the same corpus."""
    return pseudo_likelihood.score_texts(table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """Move all documents from the table's files, taken as old shards, to 40 equal ones."""
    docs = table(spark, folder, "documents").select("doc_id", "text", F.col("_metadata.file_path").alias("file"))
    files = docs.select("file").distinct()
    files = files.withColumn("old", F.row_number().over(Window.orderBy("file")) - 1)
    placed = resharding.reshard(
        lookup(docs, files, ["file"]),
        F.col("old"),
        shards,
        run_folder(spark, "document_shards"),
        digest=lambda text: F.crc32(F.coalesce(text, F.lit("")).cast("binary")),
    )
    return placed.select(
        "doc_id",
        "size",
        F.col("text").alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with the 50-byte passages removed that an earlier document has."""
    cleaned = repeats.without_repeats(table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings on their 32 strongest directions, each scaled to variance 1.

    ``deviation`` is null where it exceeds 64 bits.
    """
    found = whitening.whiten(table(spark, folder, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))


def fingerprint_components(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with their SimHash fingerprint and the group of close fingerprints."""
    return simhash.fingerprint_components(table(spark, folder, "documents"))
