"""Sinks for streaming jobs: an idempotent upsert log for running aggregates.

``foreachBatch`` writes each micro-batch's changed rows into its own
``batch_id=<n>`` partition, replacing that partition if the batch is replayed
after a failure, so every batch lands exactly once.  The current table is the
latest row per key across the log.

Compaction writes the current table to a folder of its own and then adds one line to a list
of finished ones.  Only that line makes readers start from there and skip earlier batches,
so a compaction that stops halfway changes nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from sparkmine.config import run_path

_FINISHED = "batch_id long, folder string"


def upsert_log_writer(path: str, keys: list[str] | None = None, compact_every: int | None = None):
    """A ``foreachBatch`` function appending changed rows to the upsert log at ``path``.

    With ``compact_every``, the log of rows with these ``keys`` is compacted after every so many batches.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.write.mode("overwrite")
              .parquet(f"{path.rstrip('/')}/batch_id={batch_id}"))
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact(batch.sparkSession, path, keys)
    return write


def _finished_list(path: str) -> str:
    return f"{path.rstrip('/')}-compacted"


def last_compaction(spark: SparkSession, path: str) -> Row | None:
    """The last finished compaction of a log: its ``folder`` and the last ``batch_id`` in it."""
    try:
        finished = spark.read.schema(_FINISHED).parquet(_finished_list(path))
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return finished.orderBy(F.col("batch_id").desc(), "folder").first()


def _log(spark: SparkSession, path: str) -> DataFrame:
    """The rows that readers of the log need: the last compaction and the batches after it."""
    log, last = spark.read.parquet(path), last_compaction(spark, path)
    if last is None:
        return log
    compacted = spark.read.parquet(last["folder"]).withColumn("batch_id", F.lit(last["batch_id"]))
    return log.where(F.col("batch_id") > last["batch_id"]).unionByName(compacted)


def current_rows(spark: SparkSession, path: str, keys: list[str], values: list[str]) -> DataFrame:
    """The latest value of every key in the upsert log."""
    log = _log(spark, path)
    latest = F.max_by(F.struct(*values), F.col("batch_id")).alias("v")
    return log.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def compact(spark: SparkSession, path: str, keys: list[str]) -> None:
    """Store one current row per key of the upsert log at ``path``, for readers to start from.

    Run it between batches.  Nothing happens if no batch has come since the last compaction.
    Batches that readers no longer need stay where they are, for the caller to delete.
    """
    log, last = spark.read.parquet(path), last_compaction(spark, path)
    newest = log.agg(F.max("batch_id")).first()[0]
    if newest is None or last is not None and newest <= last["batch_id"]:
        return
    folder = run_path(spark, "compacted_counts")
    current_rows(spark, path, keys, [c for c in log.columns if c not in (*keys, "batch_id")]).write.parquet(folder)
    finished = spark.createDataFrame([(int(newest), folder)], _FINISHED)
    finished.coalesce(1).write.mode("append").parquet(_finished_list(path))
