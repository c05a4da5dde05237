"""Core numbers of a simple graph, by iterated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkmine.operators.graph import degrees, symmetric_edges
from sparkmine.sources.sinks import stored


def core_numbers(simple: DataFrame) -> DataFrame:
    """``node`` and ``core``: the most neighbours that every node keeps in some part of the graph around it.

    ``simple`` holds each link once, as ``lo`` and ``hi``.  Every node starts with its degree and
    then takes the largest c for which c neighbours still have c or more, until nothing changes.
    Dense networks settle in a few dozen rounds; a chain needs one for every two of its links.  Each
    round is written to the shared output folder.
    """
    ends = stored(symmetric_edges(simple), "core_links")
    cores = stored(degrees(simple).select("node", F.col("degree").cast("long").alias("core")), "cores")
    state = cores.agg(F.sum("core")).first()
    # A table of all nodes packs so well on disk that Spark would send it whole to every task: hence the hint.
    # Counts per value come first, so that a node with very many neighbours has few rows in the window.
    falling = Window.partitionBy("node").orderBy(F.desc("core")).rowsBetween(Window.unboundedPreceding, 0)
    while True:
        counts = (ends.join(cores.withColumnRenamed("node", "neighbor").hint("merge"), "neighbor")
                  .groupBy("node", "core").agg(F.count("*").alias("n")))
        reached = counts.select("node", F.least("core", F.sum("n").over(falling)).alias("core"))
        cores = stored(reached.groupBy("node").agg(F.max("core").alias("core")), "cores")
        before, state = state, cores.agg(F.sum("core")).first()
        if state == before:
            return cores
