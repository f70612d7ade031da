"""Streaming sources and sinks with checkpointed, exactly-once progress.

* ``read_arriving`` watches a folder of Parquet files; each trigger takes the
  files that arrived since the last one, tracked in the checkpoint.
* ``append_to_table`` appends rows to a Parquet sink whose commit log makes
  a replayed trigger write nothing twice.
* ``update_result_table`` keeps a running aggregate: every trigger writes
  its updated groups under its own batch id (rewriting that batch on
  replay), and ``read_result_table`` returns the latest row of every group.

All of them run a query until the input present at start is processed
(``availableNow``), so a job can be run again later, or after a failure,
with the same checkpoint and continue where it stopped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.sources.schemas import RAW_INCIDENT_SCHEMA

BATCH_COL = "batch_id"


def read_arriving(
    spark: SparkSession,
    folder: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the raw incident files arriving in ``folder`` (optionally those matching ``file_glob``)."""
    reader = spark.readStream.schema(RAW_INCIDENT_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def append_to_table(stream: DataFrame, sink: str, checkpoint: str, query_name: str | None = None) -> DataFrame:
    """Append the stream's rows to the Parquet table at ``sink`` and return the table."""
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    if query_name:
        writer = writer.queryName(query_name)
    writer.start(sink).awaitTermination()
    return stream.sparkSession.read.parquet(sink)


def update_result_table(aggregated: DataFrame, sink: str, checkpoint: str) -> None:
    """Run a streaming aggregation, writing each trigger's updated groups to ``sink``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/{BATCH_COL}={batch_id}")

    (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def read_result_table(spark: SparkSession, sink: str, keys: Sequence[str]) -> DataFrame:
    """The latest row of every group of a result table written by ``update_result_table``."""
    log = spark.read.parquet(sink)
    values = [c for c in log.columns if c not in (*keys, BATCH_COL)]
    latest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(BATCH_COL)).alias("_latest")
    )
    return latest.select(*keys, *[F.col(f"_latest.{v}").alias(v) for v in values])
