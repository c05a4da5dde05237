"""Tweet feed and retweet export jobs.

The feed (``tweet_feed``) holds raw quoted lines as they landed; the retweet
export (``retweet_log``) holds raw unquoted ``tweeter,text,retweet`` lines.
Each ``*_SQL`` constant states, in DuckDB SQL over the same tables, what the
job of the same name returns; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.config import run_path
from sparkmine.operators import social, sketches
from sparkmine.operators.influence import page_rank
from sparkmine.operators.relational import computed_once
from sparkmine.sources.sinks import read_lines, stored, write_report, write_table, write_tsv
from sparkmine.sources.tables import read_table
from sparkmine.sources.tweets import (created_at, feed_text, feed_user, feed_user_text, scan_quoted_feed,
                                      scan_retweets, typed_tweets)


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tweet_feed")


def _texts(spark: SparkSession, data_dir: str, keep=("msg_id",)) -> DataFrame:
    return feed_user_text(_feed(spark, data_dir), keep)


# ---------------------------------------------------------------- parsing

def scan_quoted_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed line split into its quote-aware fields."""
    return scan_quoted_feed(_feed(spark, data_dir))


def tweet_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user field of every feed line; short records give the empty user."""
    return _texts(spark, data_dir).select("msg_id", "user")


def tweet_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text field of every feed line; short records give the empty text."""
    return _texts(spark, data_dir).select("msg_id", "text")


def tweet_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every feed text, cut at the tweet delimiters, empty pieces kept."""
    return social.tweet_tokens(_texts(spark, data_dir)).select("msg_id", "tokens")


def scan_delimited_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The retweet export as typed ``tweeter, text, retweet`` columns."""
    return scan_retweets(read_table(spark, data_dir, "retweet_log"))


# ---------------------------------------------------------------- counting

def tweet_counts_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines per user value, for every user value including the empty one."""
    return social.tweet_counts_by_user(_texts(spark, data_dir, keep=()))


def tweet_counts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines per user value and UTC creation day; lines without a valid time are skipped."""
    split = scan_quoted_feed(_feed(spark, data_dir), keep=())
    # A valid creation time is a UTC 'YYYY-MM-DD HH:MM:SS'; its first ten characters are the day.
    day = F.when(created_at("fields").isNotNull(),
                 F.to_date(F.substring(F.get(F.col("fields"), 1), 1, 10)))
    dated = computed_once(split.select(feed_user("fields").alias("user"), day.alias("day")), "day")
    return dated.where(F.col("day").isNotNull()).groupBy("user", "day") \
        .agg(F.count(F.lit(1)).alias("n"))


def hashtag_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hashtag piece of every feed text with its line and piece number."""
    return social.hashtag_occurrences(_texts(spark, data_dir))


def hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every hashtag over all feed texts."""
    return social.hashtag_counts(_texts(spark, data_dir, keep=()))


def hashtag_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences and distinct writers of every hashtag."""
    return social.hashtag_reach(_texts(spark, data_dir, keep=()))


# ---------------------------------------------------------------- reports

def top_users(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """The ``k`` most active user values, written as ``user<TAB>n`` lines in rank order."""
    ranked = social.top_users(_texts(spark, data_dir, keep=()), k)
    return write_report(ranked, run_path(spark, "top_users"), single_file=True)


def top_hashtags(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent hashtags, written as ``hashtag<TAB>n`` lines in rank order."""
    ranked = social.top_hashtags(_texts(spark, data_dir, keep=()), k)
    return write_report(ranked, run_path(spark, "top_hashtags"), single_file=True)


def retweet_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total retweets per tweeter, written as ``tweeter<TAB>retweets`` lines, nulls empty."""
    totals = social.retweet_totals(scan_retweets(read_table(spark, data_dir, "retweet_log")))
    return write_report(totals, run_path(spark, "retweet_totals"))


def top_users_normalized(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """The ``k`` most active people once user names are trimmed and lower-cased."""
    return social.top_normalized_users(_texts(spark, data_dir, keep=()), k)


def retweet_totals_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total retweets per tweeter once names are trimmed and lower-cased."""
    return social.normalized_retweet_totals(scan_retweets(read_table(spark, data_dir, "retweet_log")))


def export_hashtag_counts_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """All hashtag counts written as a folder of ``hashtag<TAB>n`` lines, read back."""
    counts = social.hashtag_counts(_texts(spark, data_dir, keep=()))
    path = run_path(spark, "hashtag_counts_tsv")
    write_tsv(counts, path, ["hashtag", "n"])
    return read_lines(spark, path).withColumnRenamed("value", "line")


# ---------------------------------------------------------------- re-deliveries

def redelivered_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines that arrived more than once, with first and last delivery."""
    return social.redelivered_lines(_feed(spark, data_dir))


def dedupe_tweet_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first delivery of every distinct feed line, written as a table."""
    first = social.first_deliveries(_feed(spark, data_dir))
    path = run_path(spark, "deduped_feed")
    write_table(first, path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- approximations

def approx_top_hashtags(spark: SparkSession, data_dir: str, k: int = 100,
                        capacity: int = 10000) -> DataFrame:
    """Approximate ``k`` most frequent hashtags, from sketches of at most ``capacity`` counters."""
    tags = social.hashtags(_texts(spark, data_dir, keep=()))
    return sketches.frequent_items(tags, "hashtag", k, capacity)


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct user values (HyperLogLog++, 0.5% relative error)."""
    return sketches.approx_distinct(_texts(spark, data_dir, keep=()), "user", 0.005, "users")


def clean_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per tweet, from its first good delivery.

    Writes the tweets to a ``table`` and every bad record, with its ``msg_id`` and unchanged
    line, to a ``quarantine`` table beside it.
    """
    path = run_path(spark, "clean_tweets")
    records = stored(typed_tweets(_feed(spark, data_dir)), "typed_tweets")
    # Only bad records have no id; asking for the whole tweet would read all of its columns.
    write_table(records.where("tweet.tweet_id IS NULL").select("msg_id", "line"), f"{path}/quarantine")
    first = records.where("tweet IS NOT NULL").groupBy(F.col("tweet.tweet_id").alias("id")).agg(
        F.min(F.struct("msg_id", "tweet")).alias("first"))
    write_table(first.select("first.tweet.*", "first.msg_id"), f"{path}/table")
    return spark.read.parquet(f"{path}/table")


def hashtag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of hashtags used in the same tweet, with the number of feed rows that hold both."""
    return social.hashtag_pairs(_texts(spark, data_dir, keep=()))


def trending_hashtags(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every day of tweet creation, the ``k`` hashtags whose use rose most over the day before."""
    fields = scan_quoted_feed(_feed(spark, data_dir), keep=())
    dated = fields.select(created_at("fields").alias("created_at"), F.substring(F.get("fields", 1), 1, 10).alias("day"),
                          feed_text("fields").alias("text"))
    return social.trending_hashtags(dated.where("created_at IS NOT NULL").select(F.to_date("day").alias("day"), "text"), k)


def influential_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of every user who mentions or is mentioned, with the number of users who mention them."""
    whole = scan_quoted_feed(_feed(spark, data_dir), keep=()).where("size(fields) >= 7")
    links = social.mentions(whole.select(feed_user("fields").alias("user"), feed_text("fields").alias("text")))
    path = run_path(spark, "mentions")
    write_table(links, path)
    return page_rank(spark.read.parquet(path)).select(F.col("node").alias("user"), "score", F.col("linked_by").alias("mentioned_by"))


# ---------------------------------------------------------------- SQL statements

# The feed's quote-aware fields, user and text.  A comma after piece i splits
# when the pieces after it hold an even number of double quotes.
FEED_SQL = r"""
WITH feed_pieces AS (
  SELECT msg_id, unnest(p) AS piece, generate_subscripts(p, 1) AS i, len(p) AS np
  FROM (SELECT msg_id, string_split(regexp_replace(line, ',+$', ''), ',') AS p FROM tweet_feed)
), feed_marks AS (
  SELECT msg_id, i, piece, np,
         coalesce(sum(length(piece) - length(replace(piece, '"', ''))) OVER (
           PARTITION BY msg_id ORDER BY i ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 0) AS q_after
  FROM feed_pieces
), feed_groups AS (
  SELECT msg_id, i, piece,
         coalesce(sum(CASE WHEN i < np AND q_after % 2 = 0 THEN 1 ELSE 0 END) OVER (
           PARTITION BY msg_id ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS f
  FROM feed_marks
), feed_field_rows AS (
  SELECT msg_id, f, string_agg(piece, ',' ORDER BY i) AS field
  FROM feed_groups GROUP BY msg_id, f
), feed_fields AS (
  SELECT msg_id, list(field ORDER BY f) AS fields FROM feed_field_rows GROUP BY msg_id
), feed AS (
  SELECT msg_id, fields,
         CASE WHEN len(fields) < 7 THEN '' ELSE fields[3] END AS "user",
         CASE WHEN len(fields) < 7 THEN '' ELSE fields[7] END AS text
  FROM feed_fields
), feed_tags AS (
  SELECT msg_id, "user", unnest(list_filter(string_split_regex(text, '[ .,?!:"]'),
                                            lambda t: starts_with(t, '#'))) AS hashtag
  FROM feed
)
"""

SCAN_QUOTED_TWEETS_SQL = FEED_SQL + "SELECT msg_id, fields FROM feed"
TWEET_USERS_SQL = FEED_SQL + 'SELECT msg_id, "user" FROM feed'
TWEET_TEXTS_SQL = FEED_SQL + "SELECT msg_id, text FROM feed"
TWEET_TOKENS_SQL = FEED_SQL + """SELECT msg_id, string_split_regex(text, '[ .,?!:"]') AS tokens FROM feed"""
TWEET_COUNTS_BY_USER_SQL = FEED_SQL + 'SELECT "user", count(*)::BIGINT AS n FROM feed GROUP BY "user"'
TWEET_COUNTS_BY_DAY_SQL = FEED_SQL + r"""
SELECT "user", CAST(try_strptime(fields[2], '%Y-%m-%d %H:%M:%S') AS DATE) AS day, count(*)::BIGINT AS n
FROM feed
WHERE len(fields) >= 2
  AND regexp_matches(fields[2], '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
  AND try_strptime(fields[2], '%Y-%m-%d %H:%M:%S') IS NOT NULL
GROUP BY 1, 2"""
HASHTAG_OCCURRENCES_SQL = FEED_SQL + """
SELECT msg_id, (i - 1)::INT AS position, t AS hashtag
FROM (SELECT msg_id, unnest(tok) AS t, generate_subscripts(tok, 1) AS i
      FROM (SELECT msg_id, string_split_regex(text, '[ .,?!:"]') AS tok FROM feed))
WHERE starts_with(t, '#')"""
HASHTAG_COUNTS_SQL = FEED_SQL + "SELECT hashtag, count(*)::BIGINT AS n FROM feed_tags GROUP BY hashtag"
HASHTAG_REACH_SQL = FEED_SQL + """
SELECT hashtag, count(*)::BIGINT AS n, count(DISTINCT "user")::BIGINT AS users
FROM feed_tags GROUP BY hashtag"""
TOP_USERS_SQL = FEED_SQL + """
SELECT "user", count(*)::BIGINT AS n FROM feed GROUP BY "user"
ORDER BY n DESC, "user" COLLATE "C" ASC LIMIT 50"""
TOP_HASHTAGS_SQL = FEED_SQL + """
SELECT hashtag, count(*)::BIGINT AS n FROM feed_tags GROUP BY hashtag
ORDER BY n DESC, hashtag COLLATE "C" ASC LIMIT 100"""
TOP_USERS_NORMALIZED_SQL = FEED_SQL + r"""
SELECT lower(regexp_replace("user", '^\s+|\s+$', '', 'g')) AS "user", count(*)::BIGINT AS n,
       count(DISTINCT "user")::BIGINT AS spellings
FROM feed GROUP BY 1 ORDER BY n DESC, 1 COLLATE "C" ASC LIMIT 50"""
EXPORT_HASHTAG_COUNTS_TSV_SQL = FEED_SQL + """
SELECT hashtag || chr(9) || CAST(count(*) AS VARCHAR) AS line FROM feed_tags GROUP BY hashtag"""

# The retweet export: fields cut at every comma; strict 32-bit integers.
RETWEETS_SQL = r"""
WITH retweet_fields AS (
  SELECT string_split(line, ',') AS p FROM retweet_log
), retweets AS (
  SELECT nullif(p[1], '') AS tweeter,
         CASE WHEN len(p) >= 2 THEN nullif(p[2], '') END AS text,
         CASE WHEN len(p) >= 3 AND regexp_matches(p[3], '^[+-]?[0-9]+$')
              THEN TRY_CAST(p[3] AS INTEGER) END AS retweet
  FROM retweet_fields
)
"""
SCAN_DELIMITED_TWEETS_SQL = RETWEETS_SQL + "SELECT tweeter, text, retweet FROM retweets"
RETWEET_TOTALS_SQL = RETWEETS_SQL + """
SELECT tweeter, CAST(sum(retweet) AS BIGINT) AS retweets FROM retweets GROUP BY tweeter"""

RETWEET_TOTALS_NORMALIZED_SQL = RETWEETS_SQL + r"""
SELECT lower(regexp_replace(tweeter, '^\s+|\s+$', '', 'g')) AS tweeter,
       CAST(sum(retweet) AS BIGINT) AS retweets, count(DISTINCT tweeter)::BIGINT AS spellings
FROM retweets GROUP BY 1"""

REDELIVERED_FEED_LINES_SQL = """
SELECT line, count(*)::BIGINT AS copies, min(msg_id) AS first_msg_id, max(msg_id) AS last_msg_id,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM tweet_feed GROUP BY line HAVING count(*) >= 2"""
DEDUPE_TWEET_FEED_SQL = """
SELECT msg_id, shard, landed_at, file_name, line FROM (
  SELECT *, row_number() OVER (PARTITION BY line ORDER BY msg_id) AS r FROM tweet_feed)
WHERE r = 1"""
HASHTAG_COOCCURRENCE_SQL = FEED_SQL + """, tagged AS (SELECT DISTINCT msg_id, hashtag FROM feed_tags)
SELECT a.hashtag AS hashtag_a, b.hashtag AS hashtag_b, count(*)::BIGINT AS n
FROM tagged a JOIN tagged b ON a.msg_id = b.msg_id AND a.hashtag < b.hashtag GROUP BY 1, 2"""
TRENDING_HASHTAGS_SQL = FEED_SQL + r""", daily AS (
  SELECT CAST(CASE WHEN regexp_matches(fields[2], '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
                   THEN TRY_CAST(fields[2] AS TIMESTAMP) END AS DATE) AS day, t.hashtag, count(*)::BIGINT AS n
  FROM feed JOIN feed_tags t USING (msg_id) GROUP BY 1, 2
)
SELECT a.day, a.hashtag, a.n, coalesce(b.n, 0)::BIGINT AS previous_n
FROM daily a LEFT JOIN daily b ON b.hashtag = a.hashtag AND b.day = a.day - 1
WHERE a.day IS NOT NULL AND a.n > coalesce(b.n, 0)
QUALIFY row_number() OVER (PARTITION BY a.day ORDER BY a.n - coalesce(b.n, 0) DESC, a.hashtag) <= 10"""
# The same fields with empty ones at the end of a line kept.
CLEAN_TWEETS_SQL = FEED_SQL.replace("regexp_replace(line, ',+$', '')", "line") + r""", typed AS (
  SELECT CASE WHEN regexp_matches(fields[1], '^[0-9]+$') THEN TRY_CAST(fields[1] AS BIGINT) END AS tweet_id,
         CASE WHEN regexp_matches(fields[2], '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
              THEN TRY_CAST(fields[2] AS TIMESTAMP) END AS created_at,
         list_transform([fields[3], fields[4], fields[5], fields[7]], lambda v:
           CASE WHEN length(v) >= 2 AND starts_with(v, '"') AND ends_with(v, '"')
                THEN replace(substring(v, 2, length(v) - 2), '""', '"') ELSE v END) AS v,
         CASE WHEN regexp_matches(fields[6], '^[0-9]+$') THEN TRY_CAST(fields[6] AS INTEGER) END AS retweets, msg_id
  FROM feed WHERE len(fields) >= 7
)
SELECT tweet_id, created_at, v[1] AS "user", v[2] AS lang, v[3] AS place, retweets, v[4] AS text, msg_id
FROM typed WHERE tweet_id IS NOT NULL AND created_at IS NOT NULL AND retweets IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY msg_id) = 1"""
