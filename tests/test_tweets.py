"""Tweet operators on small hand-made rows, and the approximate tweet jobs."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from sparkmine.operators import sketches, social
from sparkmine.plans import tweets
from sparkmine.sources.sinks import write_table
from sparkmine.sources.tweets import feed_text, feed_user, feed_user_text, scan_quoted_feed, scan_retweets, typed_tweets
from sparkmine.streaming import feed


def _feed(spark, lines):
    return spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "msg_id long, line string")


# Made-up export lines with a shifted comma, a bad count, a short row, an empty
# tweeter and an extra field.
RETWEET_LINES = ["ann,hi,3", 'ann,"a,b",4', "bo,x,oops", "cy,y", ",z,2", "ann,w,5,extra"]

# Made-up feed lines: a quoted text with a comma, hashtag edge cases, a short
# record, a record cut inside an open quote and one with an eighth field.
FEED_LINES = [
    '1,x,u1,x,x,x,"hi, #nyc! #NYC"',
    "2,x,u1,x,x,x,#nyc #nyc a#b # #a#b",
    "3,x,u2,x,x,x,",
    "4,x,u3",
    '5,x,u4,x,x,x,"open #nyc',
    "6,x,u2,x,x,x,#nyc;x,#late",
]


def test_retweet_totals_fixture(spark):
    log = spark.createDataFrame([(line,) for line in RETWEET_LINES], "line string")
    got = {r["tweeter"]: r["retweets"] for r in social.retweet_totals(scan_retweets(log)).collect()}
    assert got == {"ann": 8, "bo": None, "cy": None, None: 2}


def test_users_and_hashtags_fixture(spark):
    texts = feed_user_text(_feed(spark, FEED_LINES))
    users = {r["user"]: r["n"] for r in social.tweet_counts_by_user(texts).collect()}
    assert users == {"": 3, "u1": 2, "u2": 1}
    top = [(r["hashtag"], r["n"]) for r in social.top_hashtags(texts, 100).collect()]
    assert top == [("#nyc", 3), ("#", 1), ("#NYC", 1), ("#a#b", 1), ("#nyc;x", 1)]
    ranked = [(r["user"], r["n"]) for r in social.top_users(texts, 2).collect()]
    assert ranked == [("", 3), ("u1", 2)]


def test_hashtag_positions_fixture(spark):
    texts = feed_user_text(_feed(spark, FEED_LINES[:2]))
    got = sorted(tuple(r) for r in social.hashtag_occurrences(texts).collect())
    assert got == [(0, 3, "#nyc"), (0, 5, "#NYC"), (1, 0, "#nyc"), (1, 1, "#nyc"),
                   (1, 3, "#"), (1, 4, "#a#b")]


def test_first_deliveries_keep_smallest_id(spark):
    feed = spark.createDataFrame(
        [(5, 0, "f1", "a"), (3, 1, "f2", "a"), (9, 2, "f3", "b"), (4, 0, "f4", "a")],
        "msg_id long, shard int, file_name string, line string") \
        .withColumn("landed_at", F.timestamp_seconds("msg_id"))
    got = sorted((r["line"], r["msg_id"], r["file_name"])
                 for r in social.first_deliveries(feed).collect())
    assert got == [("a", 3, "f2"), ("b", 9, "f3")]
    red = {r["line"]: (r["copies"], r["first_msg_id"], r["last_msg_id"])
           for r in social.redelivered_lines(feed).collect()}
    assert red == {"a": (3, 3, 5)}


def test_frequent_items_on_skew(spark):
    # One value holds a third of the rows; a long tail of rare values follows.
    values = ["hot"] * 3000 + [f"v{i % 700}" for i in range(6000)]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "hashtag string").repartition(4)
    found = sketches.frequent_items(df, "hashtag", 5).collect()
    assert len(found) == 5
    assert max((r["n"], r["hashtag"]) for r in found) == (3000, "hot")


def test_approx_top_hashtags_error_bounds(spark, sf001):
    texts = feed_user_text(spark.read.parquet(f"{sf001}/tweet_feed.parquet"), ())
    exact = {r["hashtag"]: r["n"] for r in social.hashtag_counts(texts).collect()}
    total = sum(exact.values())
    c100 = sorted(exact.values(), reverse=True)[99]
    got = {r["hashtag"]: r["n"] for r in tweets.approx_top_hashtags(spark, sf001).collect()}
    assert len(got) <= 100
    for h, n in got.items():
        assert abs(n - exact[h]) <= 0.001 * total
    for h, c in exact.items():
        if c >= c100 + 0.002 * total:
            assert h in got


def test_approx_distinct_users_within_two_percent(spark, sf001):
    texts = feed_user_text(spark.read.parquet(f"{sf001}/tweet_feed.parquet"), ())
    exact = texts.select("user").distinct().count()
    est = tweets.approx_distinct_users(spark, sf001).first()["users"]
    assert abs(est - exact) <= 0.02 * exact


def test_reports_round_trip(spark, sf0001):
    top = tweets.top_hashtags(spark, sf0001).collect()
    assert len(top) == 100
    assert [r["n"] for r in top] == sorted((r["n"] for r in top), reverse=True)
    exported = [r["line"] for r in tweets.export_hashtag_counts_tsv(spark, sf0001).collect()]
    counts = tweets.hashtag_counts(spark, sf0001)
    assert sorted(exported) == sorted(f"{r['hashtag']}\t{r['n']}" for r in counts.collect())
    # A rerun overwrites the folder instead of adding to it.
    again = tweets.export_hashtag_counts_tsv(spark, sf0001)
    assert again.count() == len(exported)


def test_report_values_with_tabs_and_carriage_returns(spark, tmp_path):
    from pyspark.sql import types as T

    from sparkmine.sources.sinks import read_tsv, write_tsv

    # Made-up values holding a tab, a carriage return, a leading '#' and an empty name.
    rows = [("#a\tb", 3), ("x\ry", 2), ("", 1), (None, None)]
    df = spark.createDataFrame(rows, "user string, n long")
    path = str(tmp_path / "report")
    write_tsv(df, path, ["user", "n"])
    schema = T.StructType([T.StructField("user", T.StringType()), T.StructField("n", T.LongType())])
    back = sorted(read_tsv(spark, path, schema).collect(), key=lambda r: (r[0], r[1] or 0))
    assert [tuple(r) for r in back] == [("", None), ("", 1), ("#a\tb", 3), ("x\ry", 2)]


def test_normalized_names_merge_spellings(spark):
    # Made-up export lines: one person spelled three ways, and an empty name.
    log = spark.createDataFrame([(line,) for line in ["Ann,a,3", " ann,b,4", "ANN ,c,x", ",d,2", "bo,e,1"]],
                                "line string")
    got = {r["tweeter"]: (r["retweets"], r["spellings"])
           for r in social.normalized_retweet_totals(scan_retweets(log)).collect()}
    assert got == {"ann": (7, 3), None: (2, 0), "bo": (1, 1)}
    users = spark.createDataFrame([("Ann",), (" ann",), ("ann",), ("bo",)], "user string")
    top = [tuple(r) for r in social.top_normalized_users(users, 1).collect()]
    assert top == [("ann", 3, 3)]


@pytest.mark.parametrize("job", [
    tweets.tweet_counts_by_day,
    lambda spark, folder: feed.hourly_hashtags(spark.read.parquet(f"{folder}/tweet_feed.parquet").withColumn("landed_at", F.now())),
    lambda spark, folder: social.mentions(scan_quoted_feed(spark.read.parquet(f"{folder}/tweet_feed.parquet")).where("size(fields) >= 7").select(
        feed_user("fields").alias("user"), feed_text("fields").alias("text"))),
    tweets.trending_hashtags,
    tweets.hashtag_cooccurrence,
])
def test_no_filter_splits_lines_anew(spark, tmp_path, capsys, job):
    _feed(spark, FEED_LINES).write.parquet(f"{tmp_path}/tweet_feed.parquet")
    job(spark, str(tmp_path)).explain()
    plan = capsys.readouterr().out.splitlines()
    assert any("regexp_extract_all" in line for line in plan)
    assert not any("regexp_extract_all" in line for line in plan if "Filter " in line)


@pytest.mark.parametrize("job", [tweets.trending_hashtags, tweets.influential_users])
def test_texts_are_cut_once(spark, tmp_path, monkeypatch, capsys, job):
    _feed(spark, FEED_LINES).write.parquet(f"{tmp_path}/tweet_feed.parquet")
    monkeypatch.setattr(tweets, "write_table", lambda df, path: (df.explain(), write_table(df, path)))
    job(spark, str(tmp_path)).explain()
    plan = capsys.readouterr().out.splitlines()
    costly = ("split(", "regexp_replace(", "regexp_extract_all(")
    assert any(name in line for line in plan for name in costly)
    assert not any(name in line for line in plan if "Filter " in line for name in costly)


def test_clean_tweets_parses_each_field_once_and_keeps_odd_rows(spark, tmp_path, monkeypatch, capsys):
    # Made-up deliveries: a repeated tweet, quoted fields, an empty text, an eighth field, a bad date and id, and no line.
    lines = {5: '7,2026-01-02 03:04:05,"a ""b""",en,,3,"x, y"', 4: "7,2026-01-02 03:04:05,ann,en,Rome,4,first", 6: "8,2026-01-02 03:04:05,bo,,,0,",
             7: "9,2026-01-02 03:04:05,cy,en,,1,text,more", 8: "1,2026-02-30 03:04:05,dee,en,,1,text", 9: "x,2026-01-02 03:04:05,dee,en,,1,text", 10: None,
             11: '10,2026-01-02 03:04:05,"a ""b""",en,,3,"x, y"'}
    spark.createDataFrame([*lines.items()], "msg_id long, line string").write.parquet(f"{tmp_path}/tweet_feed.parquet")
    written = {}
    monkeypatch.setattr(tweets, "write_table", lambda df, path: (written.update({path.rpartition("/")[2]: df}), write_table(df, path)))
    got = tweets.clean_tweets(spark, str(tmp_path)).select("tweet_id", "user", "lang", "place", "retweets", "text", "msg_id")
    assert sorted(map(tuple, got.collect())) == [
        (7, "ann", "en", "Rome", 4, "first", 4), (8, "bo", "", "", 0, "", 6), (9, "cy", "en", "", 1, "text", 7), (10, 'a "b"', "en", "", 3, "x, y", 11)]
    assert sorted(map(tuple, written["quarantine"].collect())) == [(i, lines[i]) for i in (8, 9, 10)]
    capsys.readouterr()
    written["quarantine"].explain()
    assert "tweet:struct<tweet_id:bigint>" in capsys.readouterr().out
    typed_tweets(spark.read.parquet(f"{tmp_path}/tweet_feed.parquet")).explain()
    plan = capsys.readouterr().out
    assert plan.count("gettimestamp(") == 1 and plan.count("try_cast(") == 2
