"""Parsers for the two tweet exports.

* The quoted feed: comma-separated lines where commas inside double quotes do
  not separate fields.  Records shorter than seven fields map to the empty
  user and the empty text.
* The unquoted retweet export ``tweeter,text,retweet``: split at every comma,
  quotes are plain characters, so a comma in the text shifts the columns.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmine.functions.strings import field_or_default, split_quoted, strict_int
from sparkmine.operators.relational import computed_once

# Field positions of the quoted feed.
USER_FIELD = 2
TEXT_FIELD = 6
CREATED_FIELD = 1
MIN_FIELDS = 7

RETWEET_SCHEMA = T.StructType([
    T.StructField("tweeter", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("retweet", T.IntegerType()),
])


def quoted_fields(df: DataFrame, line: str = "line", out: str = "fields") -> DataFrame:
    """Add the quote-aware fields of ``line``."""
    return df.withColumn(out, split_quoted(line))


def feed_user(fields: str | Column = "fields") -> Column:
    return field_or_default(fields, USER_FIELD, MIN_FIELDS, "")


def feed_text(fields: str | Column = "fields") -> Column:
    return field_or_default(fields, TEXT_FIELD, MIN_FIELDS, "")


_CREATED = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"


def created_at(fields) -> Column:
    """Field 1 as a UTC timestamp when it is a valid ``YYYY-MM-DD HH:MM:SS``, else null.

    The value is parsed with an explicit zero offset, so the result does not
    depend on the session time zone; impossible dates give null.
    """
    raw = F.get(F.col(fields) if isinstance(fields, str) else fields, CREATED_FIELD)
    ts = F.try_to_timestamp(F.concat(raw, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))
    return F.when(raw.rlike(_CREATED), ts)


def scan_quoted_feed(feed: DataFrame, keep: tuple[str, ...] = ("msg_id",)) -> DataFrame:
    """``keep`` columns plus ``fields``, the quote-aware split of each line."""
    return computed_once(feed.select(*keep, split_quoted("line").alias("fields")), "fields")


def feed_user_text(feed: DataFrame, keep: tuple[str, ...] = ("msg_id",)) -> DataFrame:
    """``keep`` columns plus ``user`` and ``text`` of each feed line.

    The fields are split once in their own projection; user and text are then
    picked from them, so the split is not evaluated twice per line.
    """
    split = feed.select(*keep, split_quoted("line").alias("_fields"))
    return split.select(*keep, feed_user("_fields").alias("user"), feed_text("_fields").alias("text"))


def parse_delimited(df: DataFrame, schema: T.StructType, line: str = "line",
                    sep: str = ",") -> DataFrame:
    """Typed load of delimited lines that ignores quotes.

    Fields are cut at every ``sep``; missing and empty fields are null and
    fields past the schema are ignored.  Integer columns take a value only
    when the field is an optional sign then ASCII digits within the type's
    range; anything else is null, as a typed loader of this export does.
    """
    struct = schema
    parts = F.split(F.col(line), re.escape(sep), len(struct.fields) + 1)
    cols = []
    for i, f in enumerate(struct.fields):
        field = F.get(parts, i)
        raw = F.when(field != "", field)
        if isinstance(f.dataType, T.IntegerType):
            cols.append(strict_int(raw).alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            cols.append(raw.alias(f.name))
        else:
            cols.append(raw.try_cast(f.dataType).alias(f.name))
    return df.select(*cols)


def scan_retweets(retweet_log: DataFrame) -> DataFrame:
    """The retweet export as ``tweeter STRING, text STRING, retweet INT``."""
    return parse_delimited(retweet_log, RETWEET_SCHEMA)


def _unquoted(field: Column) -> Column:
    """A field without the double quotes around it, and with each doubled quote inside made one."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    return F.when(quoted, F.replace(F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))).otherwise(field)


def typed_tweets(feed: DataFrame) -> DataFrame:
    """``msg_id``, ``line`` and ``tweet``, the typed record of a feed line, or null where it is bad.

    A good record has at least seven fields, a ``tweet_id`` and ``retweets`` of ASCII digits that fit 64
    and 32 bits, and a real creation time.  Fields after the seventh are ignored.
    """
    # Splitting drops empty fields at the end of a line, so the line gets a mark, and the last field loses it.
    rows = feed.select("msg_id", "line", split_quoted(F.concat("line", F.lit("."))).alias("f"))
    last = F.get("f", TEXT_FIELD)
    text = F.when(F.size("f") == MIN_FIELDS, F.substr(last, F.lit(1), F.length(last) - 1)).otherwise(last)
    digits = lambda i, kind: F.when(F.get("f", i).rlike(r"^[0-9]+\z"), F.get("f", i).try_cast(kind))
    # These have a projection of their own, as the record and the test of it would each work them out anew.
    rows = rows.select("msg_id", "line", "f", digits(0, "long").alias("tweet_id"), created_at("f").alias("created_at"),
                       digits(5, "int").alias("retweets"), text.alias("text"))
    good = (F.size("f") >= MIN_FIELDS) & F.expr("tweet_id IS NOT NULL AND retweets IS NOT NULL AND created_at IS NOT NULL")
    tweet = F.struct("tweet_id", "created_at", _unquoted(F.get("f", USER_FIELD)).alias("user"),
                     _unquoted(F.get("f", 3)).alias("lang"), _unquoted(F.get("f", 4)).alias("place"),
                     "retweets", _unquoted(F.col("text")).alias("text"))
    return rows.select("msg_id", "line", F.when(good, tweet).alias("tweet"))
