"""Streaming jobs over the feed table of a data folder.

Each job streams ``tweet_feed`` (a folder of landed files, or a single file)
to completion with an ``availableNow`` trigger, keeping its checkpoint and its
output table in the shared output folder, and returns the output table.  Run
again over the same input, a job resumes from its checkpoint and only
processes files that arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.config import is_single_file, run_path, state_path
from sparkmine.sources.tables import table_path
from sparkmine.streaming import feed as streams
from sparkmine.streaming.sinks import compact
from sparkmine.plans import tweets


def _source(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None):
    """The feed as a stream.  A folder of landed files is read as it is; a single
    file makes a single input split, so its rows are dealt over the cores."""
    path = table_path(data_dir, "tweet_feed")
    if not is_single_file(spark, path):
        return path, streams.read_feed_stream(spark, path, None, max_files_per_trigger)
    folder, name = path.rsplit("/", 1)
    feed = streams.read_feed_stream(spark, folder, name, max_files_per_trigger)
    return path, feed.repartition(spark.sparkContext.defaultParallelism)


def _locations(spark: SparkSession, job: str, source: str) -> tuple[str, str]:
    base = state_path(spark, job, source)
    return f"{base}/table", f"{base}/checkpoint"


def stream_feed_ingest(spark: SparkSession, data_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Append parsed feed lines (user, text, field count) to a table as they land."""
    source, feed = _source(spark, data_dir, max_files_per_trigger)
    table, checkpoint = _locations(spark, "stream_feed_ingest", source)
    streams.run_append(streams.ingest_feed(feed), table, checkpoint)
    return spark.read.parquet(table)


def stream_user_counts(spark: SparkSession, data_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Running count of feed lines per user, upserted by user."""
    source, feed = _source(spark, data_dir, max_files_per_trigger)
    table, checkpoint = _locations(spark, "stream_user_counts", source)
    streams.run_upsert(streams.user_counts(feed), table, checkpoint)
    return streams.read_counts(spark, table, ["user"])


def stream_hashtag_counts(spark: SparkSession, data_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Running occurrence count per hashtag, upserted by hashtag."""
    source, feed = _source(spark, data_dir, max_files_per_trigger)
    table, checkpoint = _locations(spark, "stream_hashtag_counts", source)
    streams.run_upsert(streams.hashtag_counts(feed), table, checkpoint)
    return streams.read_counts(spark, table, ["hashtag"])


def _in_files(spark: SparkSession, data_dir: str, files: int) -> str:
    """A folder with the feed in at least ``files`` files, rising by ``msg_id``: its own if it has that many."""
    path = table_path(data_dir, "tweet_feed")
    feed = spark.read.parquet(path)
    if len(feed.inputFiles()) >= files:
        return path
    landed = run_path(spark, "landed_feed")
    feed.repartitionByRange(files, "msg_id").write.parquet(landed)
    return landed


def compact_stream_counts(spark: SparkSession, data_dir: str, batches: int = 4, compact_every: int = 2) -> DataFrame:
    """Running counts per user and per hashtag, compacted as the stream goes on and once more at its end.

    The feed is read in about ``batches`` batches, whatever its size; a feed in fewer files is dealt out first.
    """
    source = _in_files(spark, data_dir, batches)
    files = len(spark.read.parquet(source).inputFiles())
    base, kinds = run_path(spark, "compact_stream_counts"), []
    for kind, job in (("user", streams.user_counts), ("hashtag", streams.hashtag_counts)):
        table = f"{base}/{kind}/table"
        feed = streams.read_feed_stream(spark, source, None, -(-files // batches))
        streams.run_upsert(job(feed), table, f"{base}/{kind}/checkpoint", [kind], compact_every)
        compact(spark, table, [kind])
        kinds.append(streams.read_counts(spark, table, [kind]).select(F.lit(kind).alias("kind"), F.col(kind).alias("value"), "n"))
    return kinds[0].union(kinds[1])


def stream_hourly_hashtags(spark: SparkSession, data_dir: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Hashtag counts per hour of tweet creation, however late they land."""
    source, feed = _source(spark, data_dir, max_files_per_trigger)
    table, checkpoint = _locations(spark, "stream_hourly_hashtags", source)
    streams.run_per_batch(feed, table, checkpoint, lambda batch, _: streams.hourly_hashtags(batch))
    return (spark.read.parquet(table).groupBy("window_start", "hashtag")
            .agg(F.sum("n").alias("n")))


def stream_dedupe_feed(spark: SparkSession, data_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Append the first delivery of every distinct feed line as lines arrive."""
    source, feed = _source(spark, data_dir, max_files_per_trigger)
    table, checkpoint = _locations(spark, "stream_dedupe_feed", source)
    streams.run_per_batch(feed, table, checkpoint, streams.first_deliveries)
    return spark.read.parquet(table).select("msg_id", "landed_at", "line")


# ---------------------------------------------------------------- SQL statements

STREAM_FEED_INGEST_SQL = tweets.FEED_SQL + """
SELECT f.msg_id, t.landed_at, f."user", f.text, len(f.fields)::INT AS fields
FROM feed f JOIN tweet_feed t ON f.msg_id = t.msg_id"""
STREAM_USER_COUNTS_SQL = tweets.TWEET_COUNTS_BY_USER_SQL
STREAM_HASHTAG_COUNTS_SQL = tweets.HASHTAG_COUNTS_SQL
STREAM_HOURLY_HASHTAGS_SQL = tweets.FEED_SQL + r""",
created AS (
  SELECT msg_id, text,
         CASE WHEN len(fields) >= 2 AND regexp_matches(fields[2], '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
              THEN try_strptime(fields[2], '%Y-%m-%d %H:%M:%S') END AS created_at
  FROM feed
)
SELECT date_trunc('hour', created_at) AS window_start, hashtag, count(*)::BIGINT AS n
FROM (SELECT created_at, unnest(list_filter(string_split_regex(text, '[ .,?!:"]'),
                                            lambda t: starts_with(t, '#'))) AS hashtag
      FROM created WHERE created_at IS NOT NULL)
GROUP BY 1, 2"""
STREAM_DEDUPE_FEED_SQL = """
SELECT msg_id, landed_at, line FROM (
  SELECT *, row_number() OVER (PARTITION BY line ORDER BY msg_id) AS r FROM tweet_feed)
WHERE r = 1"""
COMPACT_STREAM_COUNTS_SQL = f"""
SELECT 'user' AS kind, "user" AS value, n FROM ({STREAM_USER_COUNTS_SQL})
UNION ALL SELECT 'hashtag', hashtag, n FROM ({STREAM_HASHTAG_COUNTS_SQL})"""
