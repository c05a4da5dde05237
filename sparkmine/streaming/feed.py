"""Streaming jobs over the landed tweet feed.

The feed is read with the file stream source, oldest files first, so batches
follow arrival (and ``msg_id``) order.  Every job keeps its progress in a
checkpoint folder: a stopped job resumes where it left off, and sinks are
idempotent per batch, so no row is lost or counted twice.

* ``ingest_feed``      parses lines into user and text and appends them.
* ``user_counts``      keeps a running count of lines per user.
* ``hashtag_counts``   keeps a running count of hashtag occurrences.
* ``hourly_hashtags``  counts hashtags per hour of tweet creation; each batch's
                       counts are kept and added up on reading, so no line is too late.
* ``first_deliveries`` keeps only the first delivery of every distinct line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sparkmine.operators.social import hashtags
from sparkmine.sources.tweets import created_at, feed_text, feed_user, scan_quoted_feed
from sparkmine.streaming.sinks import current_rows, upsert_log_writer

FEED_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("shard", T.IntegerType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line", T.StringType()),
])


def read_feed_stream(spark: SparkSession, folder: str, file_pattern: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed feed files in ``folder`` (optionally only names matching ``file_pattern``)."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _parsed(feed: DataFrame) -> DataFrame:
    return scan_quoted_feed(feed, keep=("msg_id", "landed_at"))


def ingest_feed(feed: DataFrame) -> DataFrame:
    """``msg_id, landed_at, user, text, fields`` (number of fields) of every line."""
    p = _parsed(feed)
    return p.select("msg_id", "landed_at", feed_user("fields").alias("user"),
                    feed_text("fields").alias("text"), F.size("fields").cast("int").alias("fields"))


def user_counts(feed: DataFrame) -> DataFrame:
    p = _parsed(feed).select(feed_user("fields").alias("user"))
    return p.groupBy("user").agg(F.count(F.lit(1)).alias("n"))


def hashtag_counts(feed: DataFrame) -> DataFrame:
    texts = _parsed(feed).select(feed_text("fields").alias("text"))
    return hashtags(texts).groupBy("hashtag").agg(F.count(F.lit(1)).alias("n"))


def hourly_hashtags(feed: DataFrame) -> DataFrame:
    """Hashtag counts per hour of tweet creation, of the lines in ``feed``."""
    p = _parsed(feed).select(created_at("fields").alias("created_at"),
                             feed_text("fields").alias("text"))
    tags = hashtags(p.where(F.col("created_at").isNotNull()), keep=("created_at",))
    return (tags.groupBy(F.date_trunc("hour", "created_at").alias("window_start"), "hashtag")
                .agg(F.count(F.lit(1)).alias("n")))


def first_deliveries(feed: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """``key, msg_id, landed_at, line`` of the lines in ``feed`` whose ``key`` is not in ``earlier``.

    The key is the line's SHA-256.  Of several copies the one with the smallest
    ``msg_id`` stays; copies are reduced before the shuffle.
    """
    keyed = feed.select(F.unhex(F.sha2("line", 256)).alias("key"), F.struct("msg_id", "landed_at", "line").alias("row"))
    first = keyed.groupBy("key").agg(F.min("row").alias("row")).select("key", "row.*")
    return first if earlier is None else first.join(earlier.select("key"), "key", "left_anti")


# ---------------------------------------------------------------- running the jobs

def run_append(stream: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Process everything available, appending to the Parquet ``table``, then stop."""
    q = (stream.writeStream.format("parquet").outputMode("append")
               .option("checkpointLocation", checkpoint)
               .trigger(availableNow=True).start(table))
    q.awaitTermination()
    return q


def run_per_batch(stream: DataFrame, table: str, checkpoint: str, job) -> StreamingQuery:
    """Write ``job(rows, earlier)`` of every micro-batch to its own partition of ``table``, then stop.

    ``earlier`` is what previous batches wrote, or None for the first.  A replayed batch
    sees the same earlier ones and replaces its own partition.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        earlier = None
        if batch_id:
            earlier = batch.sparkSession.read.parquet(table).where(F.col("batch_id") < batch_id)
        job(batch, earlier).write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")

    q = (stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
               .trigger(availableNow=True).start())
    q.awaitTermination()
    return q


def run_upsert(stream: DataFrame, table: str, checkpoint: str, keys: list[str] | None = None,
               compact_every: int | None = None) -> StreamingQuery:
    """Process everything available, upserting changed aggregates into ``table``, then stop.

    With ``compact_every``, the table of rows with these ``keys`` is compacted after every so many batches.
    """
    q = (stream.writeStream.outputMode("update")
               .option("checkpointLocation", checkpoint)
               .foreachBatch(upsert_log_writer(table, keys, compact_every))
               .trigger(availableNow=True).start())
    q.awaitTermination()
    return q


def read_counts(spark: SparkSession, table: str, keys: list[str], value: str = "n") -> DataFrame:
    return current_rows(spark, table, keys, [value])
