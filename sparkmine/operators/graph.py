"""Undirected graph analytics: simple graph, degrees, wedges, triangles, clustering.

The simple graph is one table of distinct links ``(lo, hi)`` with ``lo < hi``.
Degrees and corner counts are grouped counts, aggregated partially on the map
side, so a hub joined to a large share of all nodes never forms one big group.

Triangles are found by the degree-ordered method (Suri and Vassilvitskii,
"Counting Triangles and the Curse of the Last Reducer", WWW 2011): every link
is pointed from its lower-ranked end to its higher-ranked end, ranking by
(degree, id), and pairs of out-links of the same node are closed by a third
link.  A node's out-degree in that order is at most sqrt(2m), so no node, hub
or not, makes more than O(m) candidate pairs and the total work is O(m^1.5).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmine.operators.relational import spread_join
from sparkmine.sources.sinks import stored


def drop_self_loops(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    return edges.where(F.col(src) != F.col(dst))


def orient_edges(edges: DataFrame, src: str = "src", dst: str = "dst",
                 keep: tuple[str, ...] = (), descending: bool = False) -> DataFrame:
    """``keep`` columns plus ``lo`` and ``hi`` (BIGINT), the smaller and larger end.

    With ``descending`` the link points the other way: ``src`` is the larger
    end and ``dst`` the smaller.
    """
    s, d = F.col(src).cast("long"), F.col(dst).cast("long")
    if descending:
        return edges.select(*keep, F.greatest(s, d).alias("src"), F.least(s, d).alias("dst"))
    return edges.select(*keep, F.least(s, d).alias("lo"), F.greatest(s, d).alias("hi"))


def distinct_edges(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """The simple undirected graph: each link once as ``(lo, hi)``, self-loops dropped."""
    return orient_edges(drop_self_loops(edges, src, dst), src, dst).distinct()


def symmetric_edges(simple: DataFrame) -> DataFrame:
    """Both orientations ``(node, neighbor)`` of every link."""
    forward = simple.select(F.col("lo").alias("node"), F.col("hi").alias("neighbor"))
    backward = simple.select(F.col("hi").alias("node"), F.col("lo").alias("neighbor"))
    return forward.unionByName(backward)


def adjacency_lists(simple: DataFrame, side: str = "both") -> DataFrame:
    """``(node, neighbors)`` with the neighbours in ascending order.

    ``side`` picks all neighbours (``'both'``), only those with a higher id
    (``'higher'``) or only those with a lower id (``'lower'``).
    """
    if side == "both":
        pairs = symmetric_edges(simple)
    elif side == "higher":
        pairs = simple.select(F.col("lo").alias("node"), F.col("hi").alias("neighbor"))
    elif side == "lower":
        pairs = simple.select(F.col("hi").alias("node"), F.col("lo").alias("neighbor"))
    else:
        raise ValueError(f"side must be 'both', 'higher' or 'lower', not {side!r}")
    return pairs.groupBy("node").agg(F.sort_array(F.collect_list("neighbor")).alias("neighbors"))


def degrees(simple: DataFrame) -> DataFrame:
    """``(node, degree)``: the number of distinct neighbours of every node with a link."""
    return symmetric_edges(simple).groupBy("node").agg(F.count(F.lit(1)).alias("degree"))


def wedges(simple: DataFrame) -> DataFrame:
    """Every two-link path ``lo - mid - hi`` with ``lo < mid < hi``; many tasks share a hub's paths."""
    a = simple.select(F.col("lo"), F.col("hi").alias("mid"))
    b = simple.select(F.col("lo").alias("mid"), F.col("hi"))
    return spread_join(a, b, "mid").select("lo", "mid", "hi")


def hot_nodes(simple: DataFrame, deg: DataFrame, partitions: int | None = None) -> list[tuple[int, int]]:
    """``(node, degree)`` of the nodes with more links than one shuffle partition's share.

    A node is hot when its degree exceeds 2m / partitions (m links).  Degrees
    sum to 2m, so there are fewer hot nodes than partitions: the list has a
    proven size bound whatever the data, and is empty when no node is skewed.
    """
    spark = simple.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    links = simple.count()
    threshold = 2 * links / max(parts, 1)
    rows = deg.where(F.col("degree") > threshold).select("node", "degree").collect()
    return [(int(r["node"]), int(r["degree"])) for r in rows]


def attach_degree(edges: DataFrame, deg: DataFrame, node: str, out: str,
                  hot: list[tuple[int, int]] | None = None) -> DataFrame:
    """Add the degree of ``node`` as ``out`` to every link.

    A hub can own a large share of all links.  The degrees of the ``hot``
    nodes (see :func:`hot_nodes`) are attached with a broadcast join; only the
    links of the other nodes go through the shuffle join, so no hub key
    reaches it.  Without hot nodes this is a plain join.
    """
    keyed = deg.select(F.col("node").alias(node), F.col("degree").alias(out))
    if not hot:
        return edges.join(keyed, node)
    spark = edges.sparkSession
    small = spark.createDataFrame(hot, f"{node} BIGINT, {out} BIGINT")
    tagged = edges.join(F.broadcast(small), node, "left")
    hot_links = tagged.where(F.col(out).isNotNull())
    cold_links = tagged.where(F.col(out).isNull()).drop(out).join(keyed, node)
    return hot_links.unionByName(cold_links)


def _ranked_edges(simple: DataFrame, deg: DataFrame) -> DataFrame:
    """Links pointed from the lower to the higher (degree, id) end: ``(u, v, dv)``."""
    hot = hot_nodes(simple, deg)
    e = attach_degree(attach_degree(simple, deg, "lo", "d_lo", hot), deg, "hi", "d_hi", hot)
    lo_first = F.struct("d_lo", "lo") < F.struct("d_hi", "hi")
    return e.select(
        F.when(lo_first, F.col("lo")).otherwise(F.col("hi")).alias("u"),
        F.when(lo_first, F.col("hi")).otherwise(F.col("lo")).alias("v"),
        F.when(lo_first, F.col("d_hi")).otherwise(F.col("d_lo")).alias("dv"))


def triangles(simple: DataFrame, deg: DataFrame | None = None) -> DataFrame:
    """Every triangle once, corners ordered ``lo < mid < hi``."""
    deg = degrees(simple) if deg is None else deg
    ranked = _ranked_edges(simple, deg)
    first = ranked.select("u", F.col("v").alias("v"), F.col("dv").alias("dv"))
    second = ranked.select("u", F.col("v").alias("w"), F.col("dv").alias("dw"))
    pairs = (first.join(second, "u")
                  .where(F.struct("dv", "v") < F.struct("dw", "w"))
                  .select("u", "v", "w"))
    closing = ranked.select(F.col("u").alias("v"), F.col("v").alias("w"))
    closed = pairs.join(closing, ["v", "w"], "left_semi")
    lo = F.least("u", "v", "w")
    hi = F.greatest("u", "v", "w")
    return closed.select(lo.alias("lo"), (F.col("u") + F.col("v") + F.col("w") - lo - hi).alias("mid"),
                         hi.alias("hi"))


def triangle_counts(tri: DataFrame) -> DataFrame:
    """``(node, triangles)`` for every node in at least one triangle."""
    corners = tri.select(F.explode(F.array("lo", "mid", "hi")).alias("node"))
    return corners.groupBy("node").agg(F.count(F.lit(1)).alias("triangles"))


def node_stats(tri_counts: DataFrame, deg: DataFrame) -> DataFrame:
    """``(node, triangles, degree)`` for every node; no triangle counts as 0."""
    return (deg.join(tri_counts, "node", "left")
               .select("node", F.coalesce("triangles", F.lit(0)).cast("long").alias("triangles"),
                       "degree"))


def local_coefficient(triangles_col: str = "triangles", degree_col: str = "degree") -> F.Column:
    """t / (d(d-1)/2), computed in 64 bits; 0.0 for a node in no triangle."""
    d = F.col(degree_col).cast("long")
    pairs = (d * (d - 1)) / 2
    t = F.col(triangles_col)
    return F.when(t == 0, F.lit(0.0)).otherwise(t.cast("double") / pairs.cast("double"))


def clustering_coefficients(stats: DataFrame) -> DataFrame:
    """``(node, triangles, coefficient)`` for every node."""
    return stats.select("node", "triangles", local_coefficient().alias("coefficient"))


def clustering_summary(stats: DataFrame) -> DataFrame:
    """One row: nodes, links, triangles, connected triples, transitivity, mean coefficient."""
    d = F.col("degree").cast("long")
    agg = stats.agg(
        F.count(F.lit(1)).alias("nodes"),
        F.sum(d).alias("degree_sum"),
        F.sum("triangles").alias("corner_sum"),
        F.sum((d * (d - 1)) / 2).cast("long").alias("triples"),
        F.avg(local_coefficient()).alias("mean_coefficient"))
    return agg.select(
        "nodes",
        (F.col("degree_sum") / 2).cast("long").alias("links"),
        (F.col("corner_sum") / 3).cast("long").alias("triangles"),
        "triples",
        F.when(F.col("triples") == 0, F.lit(0.0))
         .otherwise(F.col("corner_sum").cast("double") / F.col("triples")).alias("transitivity"),
        F.coalesce("mean_coefficient", F.lit(0.0)).alias("mean_coefficient"))


def approx_triangle_count(simple: DataFrame, seed: int = 42, error: float = 0.05, pilot: int = 50_000,
                          deg: DataFrame | None = None) -> DataFrame:
    """One row with an estimate of the number of ``triangles`` and the ``seed``, which alone decides it.

    Each triangle closes one pair of links that leave its lowest corner in the degree order.  The
    number of such pairs is known from the out-degrees, but only a sample is looked up.  About
    ``pilot`` pairs tell which share closes; the final sample is then chosen so that ``error``, a share of
    the count, is four standard deviations.  It never holds all pairs, and grows with the
    share of open pairs rather than with the graph.
    """
    ranked = stored(_ranked_edges(simple, degrees(simple) if deg is None else deg), "ranked_links")
    # In the degree order no node has more than sqrt(2 x links) out-links, so the lists stay short.
    near = ranked.groupBy("u").agg(F.array_sort(F.collect_list(F.struct("dv", "v"))).alias("near"))
    n = F.size("near").cast("long")
    near = stored(near.where("size(near) > 1").withColumn("pairs", (n * (n - 1) / 2).cast("long")), "link_pairs")
    total = near.agg(F.sum("pairs")).first()[0] or 0
    closing = ranked.select(F.col("u").alias("v"), F.col("v").alias("w"))

    def closed(rate: float, salt: str) -> int:
        return _some_pairs(near, rate, f"{seed}:{salt}").join(closing, ["v", "w"], "left_semi").count()

    estimate = 0.0
    if total:
        rate = pilot / (pilot + total)
        share = (closed(rate, "pilot") + 1) / (rate * total + 1)
        wanted = (4 / error) ** 2 / min(share, 1.0)
        rate = wanted / (wanted + total)
        estimate = closed(rate, "final") / rate
    return simple.sparkSession.range(1).select(
        F.lit(estimate).alias("triangles"), F.lit(seed).cast("long").alias("seed"))


def _some_pairs(near: DataFrame, rate: float, salt: str) -> DataFrame:
    """A sample of the pairs (``v``, ``w``) in each list, holding each with probability ``rate``.

    A list's pairs are numbered and cut into stretches of 1 / ``rate``; a hash picks one from each.
    """
    def pick(i: Column) -> Column:
        unit = F.pmod(F.xxhash64(F.lit(salt), "u", i), F.lit(1 << 30)) / float(1 << 30)
        number = F.floor((i + unit) / rate)
        upper = F.floor((1 + F.sqrt(1 + 8 * number)) / 2)
        lower = number - upper * (upper - 1) / 2
        return F.when(number < F.col("pairs"), F.struct(
            F.get("near", lower.cast("int"))["v"].alias("v"), F.get("near", upper.cast("int"))["v"].alias("w")))

    stretches = F.sequence(F.lit(0).cast("long"), F.ceil(F.col("pairs") * rate) - 1)
    picked = near.select(F.explode(F.transform(stretches, pick)).alias("pair"))
    return picked.where("pair IS NOT NULL").select("pair.v", "pair.w")
