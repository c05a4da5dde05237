"""Streaming jobs: results equal the batch jobs, and a stopped job resumes exactly."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from sparkmine.config import run_path
from sparkmine.plans import streams as stream_jobs
from sparkmine.plans import tweets
from sparkmine.streaming import feed as streams
from sparkmine.streaming import sinks
from tests.compare import assert_same_rows, rows_of_spark


def _landing(spark, sf0001, parts=3):
    """Split the feed into ``parts`` files by arrival order, in a fresh folder."""
    feed = spark.read.parquet(f"{sf0001}/tweet_feed.parquet")
    bounds = feed.approxQuantile("msg_id", [i / parts for i in range(1, parts)], 0.0)
    edges = [None] + bounds + [None]
    folder = tempfile.mkdtemp(prefix="sparkmine-landing-")
    chunks = []
    for i in range(parts):
        part = feed
        if edges[i] is not None:
            part = part.where(F.col("msg_id") > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col("msg_id") <= edges[i + 1])
        chunks.append(part)
    return folder, chunks


def test_resume_after_stop(spark, sf0001):
    folder, chunks = _landing(spark, sf0001)
    out = tempfile.mkdtemp(prefix="sparkmine-stream-")
    checkpoints = {name: os.path.join(out, name, "checkpoint") for name in ("users", "dedupe")}
    tables = {name: os.path.join(out, name, "table") for name in ("users", "dedupe")}
    for i, chunk in enumerate(chunks):
        chunk.coalesce(1).write.parquet(os.path.join(folder, f"landed-{i}"))
        # Each run stops after the files that have landed so far; the next run resumes.
        src = streams.read_feed_stream(spark, os.path.join(folder, "*"), None, 1)
        streams.run_upsert(streams.user_counts(src), tables["users"], checkpoints["users"])
        src = streams.read_feed_stream(spark, os.path.join(folder, "*"), None, 1)
        streams.run_per_batch(src, tables["dedupe"], checkpoints["dedupe"], streams.first_deliveries)
    counts = streams.read_counts(spark, tables["users"], ["user"])
    assert_same_rows(rows_of_spark(counts), rows_of_spark(tweets.tweet_counts_by_user(spark, sf0001)))
    firsts = spark.read.parquet(tables["dedupe"]).select("msg_id", "landed_at", "line")
    expected = tweets.dedupe_tweet_feed(spark, sf0001).select("msg_id", "landed_at", "line")
    assert_same_rows(rows_of_spark(firsts), rows_of_spark(expected))


def test_rerun_processes_nothing_new(spark, sf0001):
    first = rows_of_spark(stream_jobs.stream_hashtag_counts(spark, sf0001))
    second = rows_of_spark(stream_jobs.stream_hashtag_counts(spark, sf0001))
    assert_same_rows(first, second)
    assert_same_rows(first, rows_of_spark(tweets.hashtag_counts(spark, sf0001)))


def test_created_at_parsing(spark):
    df = spark.createDataFrame([(["1", "2026-01-02 03:04:05"],), (["1", "2026-02-30 00:00:00"],),
                                (["1", "2026-01-02T03:04:05"],), (["1"],)], "fields array<string>")
    got = [r[0] for r in df.select(streams.created_at("fields")).collect()]
    assert got[0] is not None and got[0].strftime("%Y-%m-%d %H:%M:%S") == "2026-01-02 03:04:05"
    assert got[1:] == [None, None, None]


def test_compaction_between_batches(spark, sf0001, monkeypatch):
    folder, chunks = _landing(spark, sf0001, 4)
    out = tempfile.mkdtemp(prefix="sparkmine-stream-")
    table, counts = os.path.join(out, "table"), lambda: rows_of_spark(streams.read_counts(spark, table, ["user"]))
    for i, chunk in enumerate(chunks):
        chunk.coalesce(1).write.parquet(os.path.join(folder, f"landed-{i}"))
        source = streams.read_feed_stream(spark, os.path.join(folder, "*"), None, 1)
        streams.run_upsert(streams.user_counts(source), table, os.path.join(out, "checkpoint"))
        before = counts()
        if i == 1:
            # A compaction that stops after writing its rows, before it is listed as finished.
            last, listed = sinks.last_compaction(spark, table), sinks._finished_list
            with monkeypatch.context() as stops:
                stops.setattr(sinks, "run_path", lambda *a: stops.setattr(sinks, "_finished_list", None) or run_path(*a))
                with pytest.raises(TypeError):
                    sinks.compact(spark, table, ["user"])
            assert sinks._finished_list is listed and sinks.last_compaction(spark, table) == last
        elif i != 2:
            sinks.compact(spark, table, ["user"])
            last = sinks.last_compaction(spark, table)
            assert last["batch_id"] == i and spark.read.parquet(last["folder"]).count() == len(before)
            sinks.compact(spark, table, ["user"])
            assert sinks.last_compaction(spark, table) == last
        assert_same_rows(counts(), before)
    assert_same_rows(counts(), rows_of_spark(tweets.tweet_counts_by_user(spark, sf0001)))
