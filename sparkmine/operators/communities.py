"""Communities of a simple graph, by moving nodes and contracting communities in turn.

As in the Louvain method, every node moves to the neighbouring community that raises
modularity most; communities then become the nodes of a smaller graph, and so on until
nothing gets better.  All nodes choose at once, but only about half of them may move in a
round, so that neighbours don't keep swapping places.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.operators.graph import symmetric_edges
from sparkmine.sources.sinks import stored

_JOB = "communities"
#: Rounds of moves on one graph, at most, and the share of nodes that must move for another one.
MAX_ROUNDS = 12
WORTHWHILE = 0.03


def modularity(simple: DataFrame, communities: DataFrame) -> float:
    """The share of links inside communities minus the share expected from the nodes' degrees."""
    ends = symmetric_edges(simple).join(communities, "node")
    near = communities.select(F.col("node").alias("neighbor"), F.col("community").alias("other"))
    sums = ends.join(near, "neighbor").groupBy("community").agg(
        F.count("*").alias("degree"), F.count(F.when(F.col("community") == F.col("other"), 1)).alias("inside"))
    total = F.sum("degree").cast("double")
    row = sums.select((F.sum("inside") / total - F.sum(F.col("degree").cast("double") ** 2) / (total * total)).alias("q"))
    return row.first()["q"] or 0.0


def detect_communities(simple: DataFrame, seed: int = 42) -> DataFrame:
    """``node`` and ``community``, the smallest node of its community, for every linked node.

    ``simple`` holds each link once as ``lo`` and ``hi``.  Every round is written to the
    shared output folder.  The result repeats for the same links and ``seed``.
    """
    links = stored(symmetric_edges(simple).withColumn("weight", F.lit(1.0)), _JOB)
    nodes = stored(links.groupBy("node").agg(F.sum("weight").alias("degree")), _JOB)
    total = nodes.agg(F.sum("degree")).first()[0]
    members = nodes.select("node", F.col("node").alias("community"))
    size = nodes.count()
    while size:
        placed = _settled(links, nodes, total, size, seed)
        found = placed.select("community").distinct().count()
        if found == size:
            break
        step = placed.select(F.col("node").alias("community"), F.col("community").alias("next"))
        members = stored(members.join(step.hint("merge"), "community").select("node", F.col("next").alias("community")), _JOB)
        ends = links.join(placed.select("node", "community").hint("merge"), "node").join(
            placed.select(F.col("node").alias("neighbor"), F.col("community").alias("other")).hint("merge"), "neighbor")
        between = ends.where("community <> other").groupBy(F.col("community").alias("node"), F.col("other").alias("neighbor"))
        links = stored(between.agg(F.sum("weight").alias("weight")), _JOB)
        nodes = stored(placed.groupBy(F.col("community").alias("node")).agg(F.sum("degree").alias("degree")), _JOB)
        size = found
    names = members.groupBy("community").agg(F.min("node").alias("name"))
    return members.join(names.hint("merge"), "community").select("node", F.col("name").alias("community"))


def _settled(links: DataFrame, nodes: DataFrame, total: float, size: int, seed: int) -> DataFrame:
    """``node``, ``degree`` and ``community`` once hardly any node would move."""
    placed = nodes.withColumn("community", F.col("node"))
    for turn in range(MAX_ROUNDS):
        placed = stored(_moved(links, placed, total, F.xxhash64(F.lit(seed + turn), "node") % 2 == 0), _JOB)
        if placed.where("moved").count() <= WORTHWHILE * size and turn:
            break
    return placed.drop("moved")


def _moved(links: DataFrame, placed: DataFrame, total: float, free: F.Column) -> DataFrame:
    """Every ``free`` node in the neighbouring community where it adds most to modularity."""
    sizes = placed.groupBy("community").agg(F.sum("degree").alias("size"))
    # Tables of all nodes pack so well on disk that Spark would send them whole to every task: hence the hints.
    there = placed.select(F.col("node").alias("neighbor"), "community").hint("merge")
    near = links.where(free).join(there, "neighbor").groupBy("node", "community").agg(F.sum("weight").alias("weight"))
    own = placed.select("node", "degree", F.col("community").alias("own"))
    others = F.col("size") - F.when(F.col("community") == F.col("own"), F.col("degree")).otherwise(0.0)
    choices = near.join(sizes.hint("merge"), "community").join(own.hint("merge"), "node").select(
        "node", "own", "community", (F.col("weight") - F.col("degree") * others / total).alias("gain"))
    best = choices.groupBy("node").agg(
        F.max(F.struct("gain", (-F.col("community")).alias("id"))).alias("best"),
        F.max(F.when(F.col("community") == F.col("own"), F.col("gain"))).alias("stay"))
    better = best.where(F.col("best.gain") > F.greatest(F.coalesce("stay", F.lit(0.0)), F.lit(0.0)) + 1e-9)
    moves = better.select("node", (-F.col("best.id")).alias("next"))
    return placed.drop("moved").join(moves.hint("merge"), "node", "left").select(
        "node", "degree", F.coalesce("next", "community").alias("community"), F.col("next").isNotNull().alias("moved"))
