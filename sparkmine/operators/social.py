"""Tweet analytics: users, tokens, hashtags, retweet totals, re-deliveries.

Inputs are DataFrames with the feed's ``msg_id`` and ``line`` (and its other
columns where used) or the parsed retweet export.  Counting is by occurrence:
every row counts, repeats included, and case and white space matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkmine.functions.strings import TWEET_DELIMITERS, pieces_from, split_keep_empty
from sparkmine.operators.relational import computed_once, count_by_key, sum_by_key, top_k


def tweet_tokens(texts: DataFrame, text: str = "text", out: str = "tokens") -> DataFrame:
    """Cut each text at the tweet delimiters, keeping empty pieces."""
    return texts.withColumn(out, split_keep_empty(text, TWEET_DELIMITERS))


def _is_hashtag(token):
    return token.startswith("#")


def hashtag_occurrences(texts: DataFrame, keep: tuple[str, ...] = ("msg_id",),
                        text: str = "text") -> DataFrame:
    """One row per hashtag piece: ``keep`` columns, ``position`` (piece number) and ``hashtag``.

    Only hashtag pieces are exploded, so rows without hashtags add no rows.
    """
    pieces = split_keep_empty(text, TWEET_DELIMITERS)
    numbered = F.transform(pieces, lambda t, i: F.struct(i.alias("position"), t.alias("hashtag")))
    tags = F.filter(numbered, lambda s: _is_hashtag(s["hashtag"]))
    return (texts.select(*keep, F.explode(tags).alias("h"))
                 .select(*keep, F.col("h.position").cast("int").alias("position"),
                         F.col("h.hashtag").alias("hashtag")))


def hashtags(texts: DataFrame, keep: tuple[str, ...] = (), text: str = "text") -> DataFrame:
    """One row per hashtag occurrence (``keep`` columns and ``hashtag``)."""
    tags = computed_once(texts.select(*keep, pieces_from(text, "#", TWEET_DELIMITERS).alias("_tags")), "_tags")
    return tags.select(*keep, F.explode("_tags").alias("hashtag"))


def hashtag_counts(texts: DataFrame, text: str = "text") -> DataFrame:
    return count_by_key(hashtags(texts, text=text), "hashtag")


def hashtag_reach(texts: DataFrame) -> DataFrame:
    """Per hashtag: occurrences ``n`` and the number of distinct ``users`` who wrote it.

    Counted in two partial-aggregated steps, per (hashtag, user) and then per
    hashtag, so neither a hot hashtag nor a hot user becomes one large group.
    """
    per_user = hashtags(texts, keep=("user",)).groupBy("hashtag", "user") \
        .agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("hashtag").agg(F.sum("n").alias("n"),
                                           F.count(F.lit(1)).alias("users"))


def top_hashtags(texts: DataFrame, k: int = 100) -> DataFrame:
    return top_k(hashtag_counts(texts), "n", k, "hashtag")


def tweet_counts_by_user(users: DataFrame) -> DataFrame:
    return count_by_key(users, "user")


def top_users(users: DataFrame, k: int = 50) -> DataFrame:
    return top_k(tweet_counts_by_user(users), "n", k, "user")


def normalized_user(user: str = "user") -> F.Column:
    """A user name with surrounding white space removed and lower-cased.

    The feed spells one person's name with varying case and leading spaces;
    this merges those spellings.
    """
    return F.lower(F.regexp_replace(F.col(user), r"^\s+|\s+$", ""))


def top_normalized_users(users: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` most active people after merging the spellings of their names.

    ``spellings`` counts the distinct raw spellings merged into each name.
    """
    named = users.select(normalized_user().alias("user"), F.col("user").alias("raw"))
    per_spelling = named.groupBy("user", "raw").agg(F.count(F.lit(1)).alias("n"))
    merged = per_spelling.groupBy("user").agg(F.sum("n").alias("n"),
                                              F.count(F.lit(1)).alias("spellings"))
    return top_k(merged, "n", k, "user")


def retweet_totals(retweets: DataFrame) -> DataFrame:
    """Total retweets per tweeter as BIGINT; null when a tweeter has no parsable value."""
    return sum_by_key(retweets, "tweeter", "retweet", out="retweets")


def normalized_retweet_totals(retweets: DataFrame) -> DataFrame:
    """Retweet totals per tweeter after merging the spellings of a name.

    Names are trimmed and lower-cased; a missing name stays its own (null)
    group.  ``spellings`` counts the distinct raw names merged.  Both steps
    aggregate partially, so a tweeter with a large share of rows is no hot group.
    """
    named = retweets.select(normalized_user("tweeter").alias("name"), "tweeter", "retweet")
    per_spelling = named.groupBy("name", "tweeter").agg(F.sum(F.col("retweet").cast("long")).alias("r"))
    return (per_spelling.groupBy("name")
            .agg(F.sum("r").alias("retweets"), F.count("tweeter").alias("spellings"))
            .select(F.col("name").alias("tweeter"), "retweets", "spellings"))


def redelivered_lines(feed: DataFrame) -> DataFrame:
    """Lines held by two or more rows, with their first and last delivery."""
    return (feed.groupBy("line")
                .agg(F.count(F.lit(1)).alias("copies"),
                     F.min("msg_id").alias("first_msg_id"),
                     F.max("msg_id").alias("last_msg_id"),
                     F.min("landed_at").alias("first_landed_at"),
                     F.max("landed_at").alias("last_landed_at"))
                .where(F.col("copies") >= 2))


def first_deliveries(feed: DataFrame, columns: tuple[str, ...] = (
        "msg_id", "shard", "landed_at", "file_name", "line")) -> DataFrame:
    """The copy with the smallest ``msg_id`` of every distinct line.

    ``min`` over a struct led by ``msg_id`` is a partial aggregate, so a line
    repeated in a third of all rows still reaches the shuffle as one row per task.
    """
    rest = [c for c in columns if c not in ("msg_id", "line")]
    first = F.min(F.struct("msg_id", *rest)).alias("first")
    return (feed.groupBy("line").agg(first)
                .select(*[F.col(f"first.{c}") if c != "line" else F.col("line")
                          for c in columns]))


def mentions(tweets: DataFrame) -> DataFrame:
    """Who mentions whom, as distinct ``src`` and ``dst`` names, trimmed and in lower case.

    ``tweets`` has ``user`` and ``text``.  A piece of the text that starts with ``@`` mentions the
    user named by the rest of it; users don't mention themselves.
    """
    pieces = computed_once(tweets.select("user", pieces_from("text", "@", TWEET_DELIMITERS).alias("pieces")), "pieces")
    srcs = computed_once(pieces.where("size(pieces) > 0").select(normalized_user().alias("src"), "pieces"), "src")
    names = srcs.select("src", F.explode("pieces").alias("piece")).selectExpr("src", "substring(piece, 2) AS dst")
    named = computed_once(names.select("src", normalized_user("dst").alias("dst")), "dst")
    return named.where("src <> '' AND dst <> '' AND src <> dst").distinct()


def hashtag_pairs(texts: DataFrame, text: str = "text") -> DataFrame:
    """``hashtag_a``, ``hashtag_b`` (the larger) and ``n``, the texts that hold both.

    Pairs are made row by row and counted before the shuffle, so a text with very many
    hashtags is never held as a list of pairs.
    """
    tags = F.array_sort(F.array_distinct(pieces_from(text, "#", TWEET_DELIMITERS)))
    first = computed_once(texts.select(tags.alias("tags")), "tags").where("size(tags) > 1").select("tags", F.posexplode("tags").alias("place", "hashtag_a"))
    later = F.slice("tags", F.col("place") + 2, F.size("tags"))
    pairs = first.select("hashtag_a", F.explode(later).alias("hashtag_b"))
    return pairs.groupBy("hashtag_a", "hashtag_b").agg(F.count("*").alias("n"))


def trending_hashtags(tweets: DataFrame, k: int = 10) -> DataFrame:
    """Per ``day``, the ``k`` hashtags whose count ``n`` rose most over the calendar day before.

    ``tweets`` has ``day`` and ``text``.  ``previous_n`` is 0 for a hashtag not used the day before.
    """
    counts = hashtags(tweets, keep=("day",)).groupBy("day", "hashtag").agg(F.count("*").alias("n"))
    # A day's count is also the next day's previous one: one grouping instead of a join.
    both = counts.select("hashtag", F.explode(F.array(
        F.struct("day", "n", F.lit(0).cast("long").alias("previous_n")),
        F.struct(F.date_add("day", 1).alias("day"), F.lit(0).cast("long").alias("n"), F.col("n").alias("previous_n")))).alias("c"))
    change = both.groupBy("c.day", "hashtag").agg(F.sum("c.n").alias("n"), F.sum("c.previous_n").alias("previous_n"))
    rise = Window.partitionBy("day").orderBy((F.col("n") - F.col("previous_n")).desc(), "hashtag")
    return (change.where("n > previous_n").withColumn("place", F.row_number().over(rise))
            .where(F.col("place") <= k).select("day", "hashtag", "n", "previous_n"))
