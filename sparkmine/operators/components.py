"""Connected components of a link table, by iterated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.sources.sinks import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Every linked node with the smallest node it reaches, as ``node`` and ``component``.

    ``links`` has two whole-number columns, one for each end.  Large-star and small-star steps
    alternate until every node hangs on the smallest one of its component, which takes few
    rounds however long the paths are.  Each round is written to the shared output folder, so the
    plan stays short and a lost executor costs no more than one round.
    """
    a, b = links.columns
    hung = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
    hung = stored(hung.where("node > component").distinct(), "components")
    before = None
    while True:
        hung = stored(_small_star(_large_star(hung)), "components")
        state = hung.agg(F.count("*"), F.sum(F.col("component").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = hung.select(F.col("component").alias("node"), "component").distinct()
    return hung.union(roots)


def _large_star(hung: DataFrame) -> DataFrame:
    """Hang each larger neighbour of a node on the node's smallest neighbour, or on the node itself."""
    both = hung.union(hung.select("component", "node")).toDF("hub", "other")
    least = both.groupBy("hub").agg(F.least("hub", F.min("other")).alias("least"))
    return (both.where("other > hub").join(least, "hub")
            .select(F.col("other").alias("node"), F.col("least").alias("component")).distinct())


def _small_star(hung: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    least = hung.groupBy("node").agg(F.min("component").alias("least"))
    moved = hung.join(least, "node").select(F.col("component").alias("node"), "least")
    return moved.union(least).toDF("node", "component").where("node > component").distinct()
