"""Related papers against all pairs: exact similarities, and nearly the best choice."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from sparkmine.plans import papers as paper_jobs


def _vectors(papers: dict[int, list[str]]) -> dict[int, dict[str, float]]:
    spread = Counter(t for terms in papers.values() for t in set(terms))
    vectors = {}
    for paper, terms in papers.items():
        weights = {t: n * math.log((len(papers) + 1) / (spread[t] + 1)) for t, n in Counter(terms).items()}
        length = math.sqrt(sum(w * w for w in weights.values()))
        vectors[paper] = {t: w / length for t, w in weights.items() if w}
    return vectors


def _check(papers, rows, top, share):
    vectors, found = _vectors(papers), defaultdict(dict)
    similarity = lambda a, b: sum(w * vectors[b].get(t, 0.0) for t, w in vectors[a].items())
    for paper, other, value in rows:
        assert value == pytest.approx(similarity(paper, other), abs=1e-9) and paper != other and value > 0
        found[paper][other] = value
    assert sum(map(len, found.values())) == len(rows)
    good = 0
    for paper in papers:
        best = sorted((similarity(paper, other) for other in papers if other != paper), reverse=True)[:top]
        assert len(found[paper]) <= top
        good += sum(found[paper].values()) >= 0.9 * sum(best) - 1e-12
    assert good >= share * len(papers)


def test_listed_similarities_are_exact_and_nearly_the_largest(spark, sf001):
    lines = paper_jobs.abstract_terms(spark, sf001).join(
        spark.read.parquet(f"{sf001}/paper_lines.parquet"), "line_id").collect()
    first: dict[str, int] = {}
    for row in lines:
        first[row.line] = min(row.line_id, first.get(row.line, row.line_id))
    papers = {row.line_id: [t for t in row.terms if t] for row in lines if first[row.line] == row.line_id}
    _check(papers, [tuple(r) for r in paper_jobs.related_papers(spark, sf001).collect()], 10, 0.95)
