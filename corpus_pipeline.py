"""Turn a folder of raw documents into token ids for training, stage by stage.

Each stage takes (spark, docs, tables_folder) and returns a table, which is
written as Parquet and read again as the next stage's docs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import byte_bpe, dart_minhash, language, secret_spans, templates
from blotter.llm.queries import table, tokenizer_file
from blotter.operators.joins import lookup
from blotter.sources.workspace import run_folder


def keep_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts that are in no language (null or without letters); fill in missing ``lang``."""
    sample = language.training_sample(docs)
    model = language.fit(sample["passage"], sample["language"])
    found = language.identify(docs.select(F.struct("*").alias("row"), "text"), model).where("score > 0")
    columns = {c: F.col("row")[c] for c in docs.columns}
    columns["lang"] = F.coalesce(columns["lang"], "lang_pred")
    return found.select(*(value.alias(c) for c, value in columns.items()))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of every group of near copies; null and empty texts have no copies."""
    first = dart_minhash.near_duplicates(docs).where("class_id = doc_id").select("doc_id").checkpoint()
    return lookup(docs, first, ["doc_id"], "left_semi")


def drop_leaked_questions(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a question of the benchmark; null and empty texts stay."""
    leaks = templates.benchmark_leaks(docs, table(spark, folder, "benchmark"))
    return docs.join(leaks, "doc_id", "left_anti")


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the text by a mark and correct ``n_chars``, if there is one; null texts stay null."""
    clean = docs.withColumn("text", secret_spans.redacted(spark, F.col("text")))
    if "n_chars" not in docs.columns:
        return clean
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every text, packed as little-endian 32-bit integers; none for null and empty texts."""
    ids = byte_bpe.encoded(spark, F.col("text"), tokenizer_file("byte_bpe_50k.tiktoken"))
    encoded = docs.select("doc_id", "lang", "source", ids.alias("token_ids"))
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("keep_languages", keep_languages),
    ("drop_near_duplicates", drop_near_duplicates),
    ("drop_leaked_questions", drop_leaked_questions),
    ("redact_secrets", redact_secrets),
    ("encode_tokens", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages over the ``documents`` of a folder and return the last one's table."""
    docs, out = table(spark, folder, "documents"), run_folder(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
