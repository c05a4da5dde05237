"""Influence in a directed graph: PageRank by iterated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.sources.sinks import stored


def page_rank(links: DataFrame, damping: float = 0.85, tolerance: float = 1e-9, max_rounds: int = 200) -> DataFrame:
    """``node``, ``score`` and ``linked_by`` for every end of the distinct directed ``links`` (``src``, ``dst``).

    Jumps are uniform, and nodes without outgoing links spread their score over all nodes, so
    scores sum to 1.  As both reach all nodes alike, they only scale the scores: every node starts with
    1, what it has is passed on along the links round by round, and the sums are scaled at the end.
    After the first round only nodes with links in both directions pass anything on, so only
    their links are read again.  Rounds end once what is passed on is below ``tolerance`` of the whole;
    running out of rounds is an error.  Pass ``links`` as a stored table; each round is written to
    the shared output folder.
    """
    ends = links.selectExpr("src AS node", "1L AS out", "0L AS linked_by").union(links.selectExpr("dst", "0L", "1L"))
    nodes = stored(ends.groupBy("node").agg(F.sum("out").alias("out"), F.sum("linked_by").alias("linked_by")), "page_rank")
    size = nodes.count()
    if not size:
        return nodes.select("node", F.lit(0.0).alias("score"), "linked_by")

    def passed_on(along: DataFrame, having: DataFrame) -> DataFrame:
        shares = having.where("out > 0").select(F.col("node").alias("src"), (damping * F.col("gain") / F.col("out")).alias("share"))
        return along.join(shares, "src").groupBy(F.col("dst").alias("node")).agg(F.sum("share").alias("gain"))

    reached = nodes.where("linked_by > 0")
    first = passed_on(links, nodes.withColumn("gain", F.lit(1.0)))
    scores = stored(reached.join(first, "node").withColumn("score", 1 + F.col("gain")), "page_rank")
    again = stored(links.join(reached.where("out > 0").select(F.col("node").alias("src")), "src", "left_semi"), "page_rank")
    for _ in range(max_rounds):
        gain, total = scores.agg(F.sum("gain"), F.sum(F.col("score") - 1)).first()
        if gain < tolerance * size:
            whole = size + total
            unreached = nodes.where("linked_by = 0").select("node", F.lit(1 / whole).alias("score"), "linked_by")
            return scores.select("node", (F.col("score") / whole).alias("score"), "linked_by").union(unreached)
        gains = passed_on(again, scores)
        scores = stored(scores.drop("gain").join(gains, "node", "left").withColumn("gain", F.coalesce("gain", F.lit(0.0)))
                        .withColumn("score", F.col("score") + F.col("gain")), "page_rank")
    raise RuntimeError(f"scores still grow by {gain / size} after {max_rounds} rounds")
