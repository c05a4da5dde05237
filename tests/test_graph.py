"""Graph operators on a small hand-made link list, graph properties and the estimators."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from sparkmine.operators import graph
from sparkmine.plans import graph as graph_jobs
from sparkmine.sources.edges import quarantined_edges, scan_edges

# Made-up link lines: a header, a reversed repeat, a self-loop, a bad node
# field, a short line and a padded node field.
EDGE_LINES = ["id,src,dst", "0,1,2", "1,2,1", "2,2,3", "3,1,3", "4,3,4", "5,5,5",
              "6,x,4", "7,4", "8, 2,4"]


def _lines(spark, lines):
    return spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_id long, line string")


def test_fixture_coefficients(spark):
    lines = _lines(spark, EDGE_LINES)
    simple = graph.distinct_edges(scan_edges(lines))
    assert sorted(tuple(r) for r in simple.collect()) == [(1, 2), (1, 3), (2, 3), (3, 4)]
    assert sorted(tuple(r) for r in graph.wedges(simple).collect()) == [(1, 2, 3), (1, 3, 4), (2, 3, 4)]
    assert [tuple(r) for r in graph.triangles(simple).collect()] == [(1, 2, 3)]
    deg = graph.degrees(simple)
    stats = graph.node_stats(graph.triangle_counts(graph.triangles(simple, deg)), deg)
    got = {r["node"]: (r["triangles"], round(r["coefficient"], 6))
           for r in graph.clustering_coefficients(stats).collect()}
    assert got == {1: (1, 1.0), 2: (1, 1.0), 3: (1, 0.333333), 4: (0, 0.0)}
    bad = sorted(r["line"] for r in quarantined_edges(lines).collect())
    assert bad == sorted(["id,src,dst", "6,x,4", "7,4", "8, 2,4"])


def _random_graph(spark, seed=7, nodes=300, links=2500, hub=0):
    rnd = random.Random(seed)
    lines = []
    for i in range(links):
        a = hub if i % 3 == 0 else rnd.randrange(nodes)
        b = rnd.randrange(nodes)
        lines.append(f"{i},{a},{b},2026-01-01")
    return _lines(spark, lines)


def _brute_triangles(edges):
    adj = {}
    for a, b in edges:
        adj.setdefault(a, set()).add(b)
        adj.setdefault(b, set()).add(a)
    out = set()
    for a, b in edges:
        for c in adj[a] & adj[b]:
            out.add(tuple(sorted((a, b, c))))
    return out


def test_triangles_match_brute_force_with_hub(spark):
    simple = graph.distinct_edges(scan_edges(_random_graph(spark))).cache()
    edges = [(r["lo"], r["hi"]) for r in simple.collect()]
    got = {tuple(r) for r in graph.triangles(simple).collect()}
    assert got == _brute_triangles(edges)
    deg = graph.degrees(simple)
    assert deg.agg(F.sum("degree")).first()[0] == 2 * len(edges)
    corners = graph.triangle_counts(graph.triangles(simple)).agg(F.sum("triangles")).first()[0]
    assert corners == 3 * len(got)
    stats = graph.node_stats(graph.triangle_counts(graph.triangles(simple, deg)), deg)
    coeffs = [r["coefficient"] for r in graph.clustering_coefficients(stats).collect()]
    assert all(0.0 <= c <= 1.0 for c in coeffs)
    assert sorted(tuple(r) for r in graph.triangles(simple.repartition(5)).collect()) == sorted(got)


def test_approx_triangles_sampled(spark):
    simple = graph.distinct_edges(scan_edges(_random_graph(spark, nodes=120, links=4000))).cache()
    exact = graph.triangles(simple).count()
    estimates = [graph.approx_triangle_count(simple, seed=s, pilot=2000).first()["triangles"] for s in (3, 3, 4, 5)]
    assert estimates[0] == estimates[1] and len(set(estimates)) > 1
    assert all(abs(e - exact) <= 0.05 * exact for e in estimates)
    star = spark.createDataFrame([(0, i) for i in range(1, 50)], "lo long, hi long")
    assert [graph.approx_triangle_count(g).first()["triangles"] for g in (star, star.limit(0))] == [0.0, 0.0]


def test_sampled_pairs_are_even(spark):
    near = spark.range(400).select(F.col("id").alias("u"), F.transform(
        F.sequence(F.lit(0), F.lit(9)), lambda v: F.struct(F.lit(1).alias("dv"), v.cast("long").alias("v"))).alias("near"))
    near = near.withColumn("pairs", F.lit(45).cast("long"))
    drawn = {(r.v, r.w): r["count"] for r in graph._some_pairs(near, 0.5, "s").groupBy("v", "w").count().collect()}
    assert len(drawn) == 45 and all(v < w for v, w in drawn)
    assert all(140 <= n <= 260 for n in drawn.values())  # 200 are expected of each


def test_approx_triangle_job_within_five_percent(spark, sf001):
    exact = graph_jobs.triangles(spark, sf001).count()
    est = graph_jobs.approx_triangle_count(spark, sf001).first()
    assert abs(est["triangles"] - exact) <= 0.05 * exact and est["seed"] == 42


def test_degree_quantiles_rank_bounds(spark, sf001):
    degs = sorted(r["degree"] for r in graph_jobs.node_degrees(spark, sf001).collect())
    n = len(degs)

    def share_at_most(x):
        return sum(1 for d in degs if d <= x) / n

    rows = graph_jobs.approx_degree_quantiles(spark, sf001).collect()
    assert [r["quantile"] for r in rows] == [0.5, 0.9, 0.99, 0.999]
    for r in rows:
        q, d = r["quantile"], r["degree"]
        assert d in degs
        assert share_at_most(d) >= q - 0.01 and share_at_most(d - 1) <= q + 0.01


def test_clustering_report_sorted(spark, sf0001, tmp_path):
    from sparkmine.config import OUTPUT_DIR_CONF, output_root
    from sparkmine.sources.sinks import read_lines

    before = output_root(spark)
    spark.conf.set(OUTPUT_DIR_CONF, str(tmp_path))  # so that only this run's report is there
    try:
        rows = graph_jobs.clustering_coefficients(spark, sf0001).collect()
    finally:
        spark.conf.set(OUTPUT_DIR_CONF, before)
    nodes = [r["node"] for r in rows]
    assert nodes == sorted(nodes)
    written = sorted(r["value"] for r in read_lines(spark, f"{tmp_path}/clustering_coefficients/*/report").collect())
    assert written == sorted(f"{r['node']}\t{r['triangles']}\t{r['coefficient']}" for r in rows)


def test_orientation_and_one_sided_adjacency(spark):
    edges = spark.createDataFrame([(3, 1), (1, 2), (2, 3)], "src int, dst int")
    down = sorted(tuple(r) for r in graph.orient_edges(edges, descending=True).collect())
    assert down == [(2, 1), (3, 1), (3, 2)]
    simple = graph.distinct_edges(edges)
    higher = {r["node"]: r["neighbors"] for r in graph.adjacency_lists(simple, "higher").collect()}
    lower = {r["node"]: r["neighbors"] for r in graph.adjacency_lists(simple, "lower").collect()}
    assert higher == {1: [2, 3], 2: [3]} and lower == {2: [1], 3: [1, 2]}


def test_attach_degree_splits_hot_and_cold(spark):
    # Made-up graph: hub 0 linked to nodes 1..600, which also form a ring.
    lines = [f"{i},0,{i}" for i in range(1, 601)] + [f"{600 + i},{i},{i % 600 + 1}" for i in range(1, 601)]
    simple = graph.distinct_edges(scan_edges(_lines(spark, lines))).cache()
    deg = graph.degrees(simple)
    expected = {r["node"]: r["degree"] for r in deg.collect()}
    # The hub holds half of all links, so it is hot for 8 partitions.
    hot = graph.hot_nodes(simple, deg, partitions=8)
    assert [n for n, _ in hot] == [0] and len(graph.hot_nodes(simple, deg, partitions=1)) == 0
    for chosen in ([], hot, [(n, d) for n, d in expected.items()][:5]):
        got = graph.attach_degree(simple, deg, "lo", "d_lo", chosen).collect()
        assert len(got) == simple.count()
        assert all(r["d_lo"] == expected[r["lo"]] for r in got)
