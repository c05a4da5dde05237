"""Components, communities, influence and link suggestions against plain versions on made-up graphs."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sparkmine.operators import communities, cores, influence, suggestions
from sparkmine.operators.communities import detect_communities, modularity
from sparkmine.operators.components import connected_components
from sparkmine.operators.cores import core_numbers
from sparkmine.operators.influence import page_rank
from sparkmine.operators.relational import spread_join, with_rank_in_group
from sparkmine.operators.social import mentions
from sparkmine.plans import graph as graph_jobs


def _links(spark, pairs):
    return spark.createDataFrame(sorted({(min(p), max(p)) for p in pairs}), "lo long, hi long")


def test_components_of_a_long_chain_a_star_and_a_loop(spark):
    links = [(i, i + 1) for i in range(300)] + [(1000, i) for i in range(1001, 1200)] + [(2000, 1999), (1999, 1998), (7, 7)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    expected = {i: 0 for i in range(301)} | {i: 1000 for i in range(1000, 1200)} | {i: 1998 for i in (1998, 1999, 2000)}
    assert len(found) == len(expected) and {r.node: r.component for r in found} == expected
    assert connected_components(spark.createDataFrame([], "a long, b long")).isEmpty()


def _louvain(pairs):
    """The same method one node at a time; the modularity of what it finds."""
    near, links = defaultdict(Counter), len(pairs)
    for a, b in pairs:
        near[a][b] += 1
        near[b][a] += 1
    place, degree = {n: n for n in near}, {n: sum(x.values()) for n, x in near.items()}
    first = dict(degree)
    while True:
        group, size, moved = {n: n for n in near}, Counter(degree), False
        again = True
        while again:
            again = False
            for n in near:
                own, weights = group[n], Counter()
                size[own] -= degree[n]
                for other, weight in near[n].items():
                    if other != n:
                        weights[group[other]] += weight
                gain = lambda c: weights[c] - degree[n] * size[c] / (2 * links)
                best = max([own, *weights], key=lambda c: (gain(c), c == own))
                group[n] = best
                size[best] += degree[n]
                again |= best != own
                moved |= best != own
        place = {n: group[c] for n, c in place.items()}
        if not moved:
            break
        merged, sums = defaultdict(Counter), Counter()
        for n in near:
            sums[group[n]] += degree[n]
            merged[group[n]].update({})
            for other, weight in near[n].items():
                merged[group[n]][group[other]] += weight
        near, degree = merged, dict(sums)
    sizes = Counter()
    for n, c in place.items():
        sizes[c] += first[n]
    inside = sum(place[a] == place[b] for a, b in pairs)
    return inside / links - sum((s / (2 * links)) ** 2 for s in sizes.values())


def test_communities_are_nearly_as_good_as_louvains(spark, sf0001):
    simple = graph_jobs.distinct_edges(spark, sf0001).cache()
    found = detect_communities(simple).cache()
    rows = {r.node: r.community for r in found.collect()}
    pairs = [(r.lo, r.hi) for r in simple.collect()]
    assert set(rows) == {n for p in pairs for n in p} and found.count() == len(rows)
    groups = defaultdict(list)
    for node, community in rows.items():
        groups[community].append(node)
    assert all(c == min(nodes) for c, nodes in groups.items())
    assert modularity(simple, found) >= 0.9 * _louvain(pairs)


def test_communities_of_cliques_and_of_nothing(spark):
    cliques = [(a, b) for s in (0, 10, 20) for a in range(s, s + 6) for b in range(a + 1, s + 6)]
    found = detect_communities(_links(spark, [*cliques, (0, 10), (10, 20)])).collect()
    assert {r.node: r.community for r in found} == {n: s for s in (0, 10, 20) for n in range(s, s + 6)}
    assert detect_communities(spark.createDataFrame([], "lo long, hi long")).isEmpty()


def test_page_rank_equals_power_iteration(spark):
    pick = random.Random(1)
    links = sorted({(pick.randrange(40), pick.choice([0, pick.randrange(60)])) for _ in range(150)})
    nodes = sorted({n for p in links for n in p})
    out, score = Counter(a for a, _ in links), dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(300):
        lost = sum(s for n, s in score.items() if n not in out)
        new = dict.fromkeys(nodes, (0.15 + 0.85 * lost) / len(nodes))
        for a, b in links:
            new[b] += 0.85 * score[a] / out[a]
        score = new
    got = {r.node: r.score for r in page_rank(spark.createDataFrame(links, "src long, dst long")).collect()}
    assert got == pytest.approx(score, abs=1e-8) and sum(got.values()) == pytest.approx(1)
    assert page_rank(spark.createDataFrame([], "src long, dst long")).isEmpty()


def test_page_rank_rounds_read_only_links_of_nodes_linked_both_ways(spark, monkeypatch):
    write, sizes = influence.stored, []

    def recorded(df, name):
        table = write(df, name)
        sizes.extend([table.count()] if table.columns == ["src", "dst"] else [])
        return table

    monkeypatch.setattr(influence, "stored", recorded)
    links = [(i, 0) for i in range(2, 50)] + [(0, 1), (1, 0), (1, 99)]
    got = {r.node: r.linked_by for r in page_rank(spark.createDataFrame(links, "src long, dst long")).collect()}
    assert sizes == [3]
    assert got == {0: 49, 1: 1, 99: 1} | dict.fromkeys(range(2, 50), 0)


def test_mentions_merge_spellings_and_skip_oneself(spark):
    # Made-up tweets.
    rows = [(" Ann", "hi @BOB, and @bob: @ @ann"), ("ann", "@bob's @Cy?"), ("", "@ann"), ("bob", None), (None, "@ann")]
    got = mentions(spark.createDataFrame(rows, "user string, text string")).collect()
    assert {tuple(r) for r in got} == {("ann", "bob"), ("ann", "bob's"), ("ann", "cy")} and len(got) == 3


@pytest.mark.parametrize("block", [1000, 3])
def test_suggestions_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(suggestions, "BLOCK", block)
    pick = random.Random(6)
    # Six hubs, one of them linked to nearly everyone, and some nodes that only hubs join.
    pairs = {(h, n) for h in range(6) for n in range(10, 90) if pick.random() < (0.95 if h == 0 else 0.3)}
    pairs |= {(a, b) for a in range(10, 60) for b in range(a + 1, 60) if pick.random() < 0.05} | {(0, 1), (1, 2)}
    near = defaultdict(set)
    for a, b in pairs:
        near[a].add(b)
        near[b].add(a)
    expected = set()
    for n in near:
        shared = Counter(m for other in near[n] for m in near[other] if m != n and m not in near[n])
        expected |= {(n, m, c) for m, c in sorted(shared.items(), key=lambda x: (-x[1], x[0]))[:4]}
    got = [tuple(r) for r in suggestions.suggest_links(_links(spark, pairs), k=4).collect()]
    assert len(got) == len(set(got)) and set(got) == expected


@pytest.mark.parametrize("top", [1000, 2])
def test_candidates_are_dealt_by_their_number(spark, monkeypatch, capsys, top):
    monkeypatch.setattr(suggestions, "ROWS", 100)
    monkeypatch.setattr(suggestions, "TOP", top)
    pairs = {(h, n) for h in range(4) for n in range(10, 70) if n % (h + 1) == 0} | {(n, n + 1) for n in range(10, 70)}
    near = defaultdict(set)
    for a, b in pairs:
        near[a].add(b)
        near[b].add(a)
    expected = set()
    for n in near:
        shared = Counter(m for other in near[n] for m in near[other] if m != n and m not in near[n])
        expected |= {(n, m, c) for m, c in sorted(shared.items(), key=lambda x: (-x[1], x[0]))[:10]}
    found = suggestions.suggest_links(_links(spark, pairs))
    assert {tuple(r) for r in found.collect()} == expected and found.count() == len(expected)
    capsys.readouterr()
    found.explain()
    # 64 nodes with ten candidates each, and more through common neighbours.
    dealt = re.findall(r"hashpartitioning\(node#\d+L?, part#\d+L?, (\d+)\)", capsys.readouterr().out)
    assert dealt and all(int(n) > 6 for n in dealt)


def test_candidates_are_made_in_tasks_of_a_bounded_size(spark, monkeypatch, capsys):
    monkeypatch.setattr(suggestions, "MADE", 50)
    # Four hubs linked to everyone, and a ring: 40 nodes with six links each, so 40 * 36 pairs.
    pairs = {(h, n) for h in range(4) for n in range(10, 50)} | {(n, n + 1) for n in range(10, 49)} | {(10, 49)}
    found = suggestions.suggest_links(_links(spark, pairs))
    capsys.readouterr()
    found.explain()
    plan = capsys.readouterr().out
    paired = re.findall(r"hashpartitioning\(node#\d+L?, _block#\d+L?, (\d+)\)", plan)
    assert paired and all(int(n) > 40 * 36 // 50 for n in paired)
    # Each of the 44 nodes reads ten places of its list at least.
    assert any(int(n) > 44 * 10 // 50 for n in re.findall(r"hashpartitioning\(node#\d+L?, (\d+)\), REPARTITION_BY_NUM", plan))


def test_no_suggestions_without_links(spark):
    assert suggestions.suggest_links(spark.createDataFrame([], "lo long, hi long")).isEmpty()


def test_rank_in_group_spans_tasks(spark):
    rows = spark.range(500).selectExpr("id % 3 AS g", "(id * 37) % 500 AS v").where("g < 1 OR v < 9")
    got = with_rank_in_group(rows.repartition(7), "g", ["v"]).collect()
    for g in (0, 1, 2):
        ordered = sorted((r.v, r["rank"]) for r in got if r.g == g)
        assert [rank for _, rank in ordered] == list(range(1, len(ordered) + 1))


def test_spread_join_deals_a_hubs_pairs_over_tasks(spark):
    # Made-up hub 500 with 400 lower and 40 higher neighbours, beside a short path.
    links = [(i, 500) for i in range(400)] + [(500, i) for i in range(600, 640)] + [(700, 701), (701, 702)]
    simple = spark.createDataFrame(links, "lo long, hi long")
    a, b = simple.selectExpr("lo", "hi AS mid"), simple.selectExpr("lo AS mid", "hi")
    found = spread_join(a, b, "mid", rows=50)
    whole = sorted(tuple(r) for r in a.join(b, "mid").select("lo", "mid", "hi").collect())
    assert sorted(tuple(r) for r in found.select("lo", "mid", "hi").collect()) == whole
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert spread_join(a, b.hint("shuffle_merge"), "mid", rows=50).where("mid = 500").select(F.spark_partition_id()).distinct().count() > 3
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def _peeled(pairs):
    """Core numbers by taking away the node with the fewest neighbours left, one at a time."""
    near, cores, depth = defaultdict(set), {}, 0
    for a, b in pairs:
        near[a].add(b)
        near[b].add(a)
    while near:
        node = min(near, key=lambda n: len(near[n]))
        depth = max(depth, len(near[node]))
        cores[node] = depth
        for other in near.pop(node):
            near[other].discard(node)
    return cores


def test_core_numbers_equal_peeling(spark):
    draw = random.Random(5)
    pairs = {tuple(sorted(draw.sample(range(40), 2))) for _ in range(220)}
    pairs |= {(0, i) for i in range(100, 160)} | {(200 + i, 201 + i) for i in range(9)}  # a hub and a chain
    found = core_numbers(_links(spark, pairs)).collect()
    assert {r.node: r.core for r in found} == _peeled(pairs) and len(found) == len(_peeled(pairs))
    assert core_numbers(spark.createDataFrame([], "lo long, hi long")).isEmpty()


@pytest.mark.parametrize("module, job", [
    (cores, cores.core_numbers),
    (communities, communities.detect_communities),
])
def test_rounds_send_no_table_of_all_nodes_to_every_task(spark, monkeypatch, capsys, module, job):
    write, plans = module.stored, []

    def recorded(df, name):
        capsys.readouterr()
        df.explain()
        plans.append(capsys.readouterr().out)
        return write(df, name)

    monkeypatch.setattr(module, "stored", recorded)
    job(spark.createDataFrame([(1, 2), (2, 3), (1, 3), (3, 4)], "lo long, hi long"))
    assert any("Join" in plan for plan in plans)
    assert not any("Broadcast" in plan for plan in plans)
