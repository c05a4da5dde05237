"""Link suggestions: for every node, the unlinked nodes with which it shares most neighbours.

Listing all pairs of a node's neighbours is quadratic in its links, and a hub can be linked
to a large share of all nodes.  The few nodes with most links are therefore never listed:
each node keeps a bit for each hub it is linked to, and two nodes share as many hubs as they
have bits in common.  Pairs that share nothing but hubs are taken from lists, one for each
combination of hubs, of the nodes that share most of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkmine.operators.graph import degrees, symmetric_edges
from sparkmine.operators.relational import spread_join, top_k, with_rank_in_group
from sparkmine.sources.sinks import stored

#: Nodes whose neighbours are never paired: 15 combinations at most.
HUBS = 4
#: Neighbours of one node that are paired in one task.
BLOCK = 1000
#: Candidates that one task compares, so that its memory doesn't grow with the graph.
ROWS = 500_000
#: Candidates that one task makes: it holds them until they are sorted for the tasks that compare them.
MADE = 1_000_000
#: Places of each list of a combination of hubs that every task gets.
TOP = 1000


def suggest_links(simple: DataFrame, k: int = 10) -> DataFrame:
    """``node``, ``suggestion`` and ``shared``, the number of common neighbours: ``k`` rows per node at most.

    ``simple`` holds each link once as ``lo`` and ``hi``; pass a stored table, as it is read often.
    Every common neighbour counts, hubs too.  Ties go to the smaller suggestion.
    """
    links = symmetric_edges(simple)
    hubs = [r["node"] for r in top_k(degrees(simple), "degree", HUBS, "node").collect()]
    if not hubs:
        return links.selectExpr("node", "neighbor AS suggestion", "node AS shared")
    bit = F.coalesce(*[F.when(F.col("neighbor") == hub, 1 << i) for i, hub in enumerate(hubs)], F.lit(0))
    nodes = stored(links.groupBy("node").agg(F.bit_or(bit).alias("hubs"), F.count("*").alias("degree")), "suggestions")
    others, size = nodes.agg(F.sum(F.when(~F.col("node").isin(hubs), F.col("degree") * F.col("degree"))), F.count("*")).first()
    others = others or 0
    tasks = -(-(others + k * size) // ROWS)
    nodes = nodes.drop("degree")

    known = links.union(nodes.select("node", "node")).toDF("node", "suggestion")
    rows = _through_others(links, hubs, nodes, 1 + others // MADE).union(
        _through_hubs(nodes, known, k, 1 + k * size // MADE).selectExpr("node", "suggestion", "0L AS others", "shared AS hubs", "false AS known")).union(
        known.selectExpr("node", "suggestion", "0L", "0L", "true"))
    # A hub has a large share of all nodes as candidates, so many tasks compare them.
    part = F.when(F.col("node").isin(hubs), F.pmod(F.xxhash64("suggestion"), F.lit(tasks))).otherwise(0)
    found = rows.withColumn("part", part).repartition(tasks, "node", "part").groupBy("node", "part", "suggestion").agg(
        (F.sum("others") + F.max("hubs")).alias("shared"), F.max("known").alias("known")).where("NOT known").drop("known")
    order = [F.col("shared").desc(), "suggestion"]
    for group in (["node", "part"], ["node"]):
        best = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
        found = found.withColumn("place", best).where(F.col("place") <= k).drop("place")
    return found.select("node", "suggestion", "shared")


def _through_others(links: DataFrame, hubs: list[int], nodes: DataFrame, tasks: int) -> DataFrame:
    """A row for every common neighbour that is no hub, both ways round, with the number of common hubs."""
    middle = links.where(~F.col("node").isin(hubs))
    ends = nodes.select(F.col("node").alias("neighbor"), "hubs")
    # The hubs' own bits are written into the query: joined, all links of a hub would meet in one task.
    own = {r["neighbor"]: r["hubs"] for r in ends.where(F.col("neighbor").isin(hubs)).collect()}
    of_hub = F.coalesce(*[F.when(F.col("neighbor") == hub, bits) for hub, bits in own.items()])
    middle = stored(middle.where(~F.col("neighbor").isin(hubs)).join(ends, "neighbor").select("node", "neighbor", "hubs").union(
        middle.where(F.col("neighbor").isin(hubs)).select("node", "neighbor", of_hub)), "suggestions")
    pairs = spread_join(middle.toDF("node", "a", "hubs_a"), middle.toDF("node", "b", "hubs_b"), "node", BLOCK, tasks).where("a <> b")
    return pairs.selectExpr("a AS node", "b AS suggestion", "1L AS others", "CAST(bit_count(hubs_a & hubs_b) AS LONG) AS hubs", "false AS known")


def _through_hubs(nodes: DataFrame, known: DataFrame, k: int, tasks: int) -> DataFrame:
    """For every node linked to hubs, at least ``k`` nodes it isn't linked to that share most hubs with it."""
    kinds = nodes.where("hubs > 0").select(F.col("hubs").alias("kind")).distinct()
    common = F.bit_count(F.col("kind").bitwiseAND(F.col("hubs"))).cast("long")
    lists = nodes.where("hubs > 0").crossJoin(F.broadcast(kinds)).select(
        "kind", F.col("node").alias("suggestion"), common.alias("shared")).where("shared > 0")
    lists = stored(with_rank_in_group(lists, "kind", [(-F.col("shared")).alias("less"), "suggestion"]), "suggestions")

    asking = nodes.where("hubs > 0").withColumnRenamed("hubs", "kind")
    # A node reads its list until it has met k others; those it knows already make that longer.
    met = known.join(asking, "node").join(lists, ["kind", "suggestion"]).select("node", "rank")
    met = with_rank_in_group(met, "node", ["rank"], out="nth")
    skipped = met.where(F.col("rank") - F.col("nth") < k).groupBy("node").agg(F.count("*").alias("skipped"))
    asked = stored(asking.join(skipped, "node", "left").select(
        "node", "kind", (F.lit(k) + F.coalesce("skipped", F.lit(0))).alias("last")), "suggestions")
    # Nearly all nodes read the tops of the few lists, so these go to every task; only nodes that know many read on.
    tops = asked.repartition(tasks, "node").select(
        "node", "kind", F.explode(F.sequence(F.lit(1).cast("long"), F.least("last", F.lit(TOP)))).alias("rank"))
    rest = asked.where(F.col("last") > TOP).select("node", "kind", F.explode(F.sequence(F.lit(TOP + 1).cast("long"), "last")).alias("rank"))
    found = tops.join(F.broadcast(lists.where(F.col("rank") <= TOP)), ["kind", "rank"]).select("node", "suggestion", "shared")
    return found.union(rest.join(lists.where(F.col("rank") > TOP), ["kind", "rank"]).select("node", "suggestion", "shared"))
