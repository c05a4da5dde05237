"""Results stay readable and right when other jobs run, inputs change or lines are odd."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sparkmine.functions.strings import split_quoted, strict_int
from sparkmine.plans import graph, papers, streams, tweets
from sparkmine.sources.tweets import scan_retweets
from sparkmine.sources.vectors import scan_vectors


@pytest.mark.parametrize("job", [graph.triangles, tweets.top_users, tweets.retweet_totals, papers.tf_idf])
def test_first_result_survives_a_second_call(spark, sf0001, job):
    first = job(spark, sf0001)
    assert job(spark, sf0001).count() == first.count() > 0


def test_a_hashtag_with_a_line_break_comes_back_whole(spark, tmp_path):
    # Made-up line whose hashtag holds a line break.
    line = "1,2026-01-01 00:00:00,ann,en,here,3,see #a\nb"
    spark.createDataFrame([(1, line)], "msg_id long, line string").write.parquet(f"{tmp_path}/tweet_feed.parquet")
    assert [tuple(r) for r in tweets.top_hashtags(spark, str(tmp_path)).collect()] == [("#a\nb", 1)]


def test_a_final_line_end_is_no_part_of_a_number_or_of_trailing_commas(spark):
    df = spark.createDataFrame([("12\r", "a,b,,\r"), ("12\n", "a,,"), ("12", 'a,"b,c"')], "n string, line string")
    rows = df.select(strict_int("n"), split_quoted("line")).collect()
    assert [tuple(r) for r in rows] == [(None, ["a", "b", "", "\r"]), (None, ["a"]), (12, ["a", '"b,c"'])]


def test_a_line_with_very_many_commas_is_loaded(spark):
    df = spark.createDataFrame([("ann,hi,7" + "," * 25_000,), ("bob",)], "line string")
    assert [tuple(r) for r in scan_retweets(df).collect()] == [("ann", "hi", 7), ("bob", None, None)]


def test_a_bad_sample_fails_a_count_too(spark):
    df = spark.createDataFrame([(1, "1,2,3,4"), (2, "1,x,3,4")], "line_id long, line string")
    with pytest.raises(PySparkException, match="line 2 has no number in field 1"):
        scan_vectors(df).count()


def test_hourly_counts_include_late_lines_after_one_from_the_future(spark, tmp_path):
    # Made-up feed in three files; the first holds a line dated far ahead.
    dates = ["2099-01-01 00:00:00", "2026-01-09 10:30:00", "2026-01-03 10:59:59"]
    for i, date in enumerate(dates):
        row = spark.createDataFrame([(i, 0, f"{i},{date},ann,en,x,0,#tag")], "msg_id long, shard int, line string")
        row = row.select("msg_id", "shard", F.current_timestamp().alias("landed_at"), F.lit("f").alias("file_name"), "line")
        row.coalesce(1).write.mode("append").parquet(f"{tmp_path}/tweet_feed.parquet")
        got = streams.stream_hourly_hashtags(spark, str(tmp_path)).collect()
        assert sorted(r.window_start.strftime("%Y-%m-%d %H") for r in got) == sorted(d[:13] for d in dates[:i + 1])
