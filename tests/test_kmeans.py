"""Lloyd k-means on small hand-made samples, run properties and the sample loader."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkmine.operators import kmeans
from sparkmine.operators.relational import with_row_index
from sparkmine.plans import kmeans as km_jobs
from sparkmine.sources.vectors import scan_vectors


def _samples(spark, rows):
    return spark.createDataFrame(rows, "id long, features array<double>")


FOUR = [(0, [0.0, 0.0, 0.0, 0.0]), (1, [2.0, 0.0, 0.0, 0.0]),
        (2, [4.0, 0.0, 0.0, 0.0]), (3, [6.0, 0.0, 0.0, 0.0])]
START = {0: [0.0, 0.0, 0.0, 0.0], 1: [4.0, 0.0, 0.0, 0.0], 2: [100.0, 0.0, 0.0, 0.0]}


def test_one_step_fixture(spark):
    samples = _samples(spark, FOUR)
    labels = {r["id"]: r["cluster"] for r in kmeans.assign(samples, START).collect()}
    assert labels == {0: 0, 1: 0, 2: 1, 3: 1}  # sample 1 is a tie and goes to cluster 0
    dropped, sizes = kmeans.lloyd_step(samples, START, on_empty="drop")
    assert dropped == {0: [1.0, 0.0, 0.0, 0.0], 1: [5.0, 0.0, 0.0, 0.0]}
    assert sizes == {0: 2, 1: 2}
    reseeded, _ = kmeans.lloyd_step(samples, START, on_empty="reseed")
    assert reseeded[2] in [f for _, f in FOUR]


def test_dimension_mismatch_raises(spark):
    samples = _samples(spark, FOUR)
    with pytest.raises(Exception):
        kmeans.assign(samples, {0: [0.0, 0.0, 0.0]}).collect()
    with pytest.raises(ValueError):
        kmeans.run_lloyd(samples, [kmeans.Run("r", {0: [0.0] * 4, 1: [0.0] * 3})])


def test_distances_and_cost(spark):
    samples = _samples(spark, FOUR)
    d = {(r["id"], r["cluster"]): r["distance"]
         for r in kmeans.centroid_distances(samples, START).collect()}
    assert d[(3, 2)] == 94.0 and d[(1, 1)] == 2.0
    cost = kmeans.kmeans_cost(samples, START).first()
    assert (cost["k"], cost["samples"], cost["cost"]) == (3, 4, 0.0 + 4.0 + 0.0 + 4.0)


def test_runs_converge_and_cover_all_samples(spark):
    # Two made-up blobs plus a far start centroid that never gets members.
    rows = [(i, [float(i % 5), 0.0, 0.0, 0.0]) for i in range(40)] + \
           [(100 + i, [50.0 + i % 7, 1.0, 0.0, 0.0]) for i in range(40)]
    samples = _samples(spark, rows)
    start = {0: [0.0, 0.0, 0.0, 0.0], 1: [10.0, 0.0, 0.0, 0.0], 2: [1000.0, 0.0, 0.0, 0.0]}
    drop, reseed = kmeans.Run("d", dict(start), "drop"), kmeans.Run("r", dict(start), "reseed", seed=5)
    kmeans.run_lloyd(samples, [drop, reseed], max_iter=100)
    for run in (drop, reseed):
        assert run.steps < 100
        assert sum(run.sizes.values()) == len(rows)
        again, sizes = kmeans.lloyd_step(samples, run.centroids, on_empty="drop")
        assert sizes == {c: n for c, n in run.sizes.items() if n}
        for c, v in again.items():
            assert v == pytest.approx(run.centroids[c], abs=1e-9)
    assert 2 not in drop.centroids
    assert sorted(reseed.centroids) == [0, 1, 2]


def test_sweep_and_runs_on_tables(spark, sf0001):
    sweep = km_jobs.kmeans_sweep(spark, sf0001).collect()
    total = km_jobs.scan_vectors(spark, sf0001).count()
    for k in (3, 6, 9):
        for policy in ("drop", "reseed"):
            rows = [r for r in sweep if r["k"] == k and r["on_empty"] == policy]
            assert sum(r["n"] for r in rows) == total
            assert len(rows) <= k and (policy == "drop" or len(rows) == k)
    reseed = km_jobs.kmeans_run_reseed(spark, sf0001).collect()
    assert len(reseed) == 9 and sum(r["n"] for r in reseed) == total
    drop = km_jobs.kmeans_run_drop(spark, sf0001).collect()
    assert len(drop) < 9 and sum(r["n"] for r in drop) == total


def test_vector_loader_skips_blank_and_fails_on_bad_lines(spark):
    lines = spark.createDataFrame(
        [(1, "5.1,3.5,1.4,0.2,kind-a"), (2, "  "), (3, ""), (4, "5,5.140,5.14e+00,1e1"),
         (5, "1,2,3,4,x,,")], "line_id long, line string")
    got = {r["id"]: r["features"] for r in scan_vectors(lines).collect()}
    assert got == {1: [5.1, 3.5, 1.4, 0.2], 4: [5.0, 5.14, 5.14, 10.0], 5: [1.0, 2.0, 3.0, 4.0]}
    for bad in ("1,2,3", "1,2,x,4", "a,b,c,d,e"):
        df = spark.createDataFrame([(9, bad)], "line_id long, line string")
        with pytest.raises(Exception):
            scan_vectors(df).collect()


def test_row_index_is_dense_in_order(spark):
    df = spark.range(0, 2000, 3).select((F.col("id") * 7 % 5003).alias("id")).repartition(7)
    got = sorted((r["row_index"], r["id"]) for r in with_row_index(df, "id", num_partitions=5).collect())
    ids = sorted(r["id"] for r in df.collect())
    assert got == list(enumerate(ids))


def test_seeded_draws_repeat(spark, sf0001):
    a = km_jobs.seed_centroids(spark, sf0001, k=3, seed=9).collect()
    b = km_jobs.seed_centroids(spark, sf0001, k=3, seed=9).collect()
    assert a == b and [r["cluster"] for r in a] == [0, 1, 2]
    n = km_jobs.sampled_vectors(spark, sf0001, n=50, seed=1)
    assert n.count() == 50 and n.select("id").distinct().count() == 50
    every = km_jobs.sampled_vectors(spark, sf0001, n=10**6, seed=1).count()
    assert every == km_jobs.scan_vectors(spark, sf0001).count()


def test_run_costs_match_sql_cost(spark, sf0001):
    samples = km_jobs.scan_vectors(spark, sf0001)
    sets = {"a": km_jobs._given(spark, sf0001, 3), "b": km_jobs._given(spark, sf0001, 9)}
    costs = kmeans.run_costs(samples, sets)
    for name, cents in sets.items():
        assert costs[name] == pytest.approx(kmeans.kmeans_cost(samples, cents).first()["cost"], rel=1e-12)
    rows = km_jobs.kmeans_sweep_costs(spark, sf0001).collect()
    assert len(rows) == 6 and all(r["cost"] >= 0 for r in rows)


def test_seeding_methods_and_library_kmeans(spark):
    samples = _samples(spark, FOUR)
    uniform = kmeans.seed_centroids(samples, 3, seed=4, method="uniform")
    assert sorted(uniform) == [0, 1, 2] and all(0 <= x < 1 for v in uniform.values() for x in v)
    assert uniform == kmeans.seed_centroids(samples, 3, seed=4, method="uniform")
    assert kmeans.seed_centroids(samples, 2, 0, method="given", given=START) == START
    # Two made-up, well separated blobs.
    blobs = _samples(spark, [(i, [float(i % 3), 0.0, 0.0, 0.0]) for i in range(10)]
                     + [(100 + i, [90.0 + i % 3, 0.0, 0.0, 0.0]) for i in range(10)])
    model = kmeans.kmeans_fit(blobs, k=2, seed=1)
    labels = {r["id"]: r["cluster"] for r in kmeans.kmeans_predict(model, blobs).collect()}
    assert len({labels[i] for i in range(10)}) == 1 and len({labels[100 + i] for i in range(10)}) == 1
    assert labels[0] != labels[100]
    assert len(kmeans.model_centroids(model)) == 2


def _lloyd_by_hand(points, start, max_iter=100):
    """Plain Lloyd iterations with dropping of empty clusters, stopping on a stable assignment."""
    import numpy as np

    cents = {c: np.array(v) for c, v in start.items()}
    previous, steps = None, 0
    while steps < max_iter:
        steps += 1
        ids = sorted(cents)
        dist = np.stack([np.sqrt(((points - cents[c]) ** 2).sum(axis=1)) for c in ids], axis=1)
        labels = np.array(ids)[np.argmin(dist, axis=1)]
        cents = {c: points[labels == c].mean(axis=0) for c in ids if (labels == c).any()}
        if previous is not None and (labels == previous).all():
            break
        previous = labels
    sizes = {c: int((labels == c).sum()) for c in cents}
    return cents, sizes, steps


def test_runs_match_lloyd_by_hand(spark, sf0001):
    import numpy as np

    rows = km_jobs.scan_vectors(spark, sf0001).collect()
    points = np.array([r["features"] for r in rows])
    for k in (3, 9):
        start = km_jobs._given(spark, sf0001, k)
        cents, sizes, steps = _lloyd_by_hand(points, start)
        got = {r["cluster"]: r for r in km_jobs.kmeans_run_drop(spark, sf0001, k=k).collect()}
        assert sorted(got) == sorted(cents)
        for c in cents:
            assert got[c]["centroid"] == pytest.approx(list(cents[c]), abs=1e-9)
            assert got[c]["n"] == sizes[c] and got[c]["steps"] == steps
    # With no empty cluster on the way, reseeding and dropping agree.
    start = km_jobs._given(spark, sf0001, 3)
    drop = {r["cluster"]: r["centroid"] for r in km_jobs.kmeans_run_drop(spark, sf0001, k=3).collect()}
    reseed = {r["cluster"]: r["centroid"] for r in km_jobs.kmeans_run_reseed(spark, sf0001, k=3).collect()}
    if len(drop) == len(start):
        assert drop == reseed


def test_cluster_agreement_equals_pair_counting(spark):
    import itertools
    import random

    pick = random.Random(8)
    runs = {1: [(pick.randrange(3), pick.choice("xyz")) for _ in range(60)], 2: [(i % 3, "xyz"[i % 3]) for i in range(30)],
            3: [(0, "x")] * 5, 4: [(0, "x")]}
    rows = [(k, c, kind) for k, run in runs.items() for c, kind in run]
    got = {r.k: r for r in kmeans.cluster_agreement(spark.createDataFrame(rows, "k int, cluster int, kind string")).collect()}
    for k, run in runs.items():
        pairs = list(itertools.combinations(run, 2))
        both = sum(a == b for a, b in pairs)
        clusters, kinds = (sum(a[i] == b[i] for a, b in pairs) for i in (0, 1))
        expected = clusters * kinds / len(pairs) if pairs else 0
        spread = (clusters + kinds) / 2 - expected
        assert got[k].scored == len(run)
        assert got[k].agreement == pytest.approx((both - expected) / spread if spread else 1.0)


def test_clusters_scored_by_kind(spark, sf0001):
    rows = {r.k: r for r in km_jobs.score_clusters_by_kind(spark, sf0001).collect()}
    assert sorted(rows) == [3, 6, 9]
    for k, r in rows.items():
        run = km_jobs.kmeans_run_drop(spark, sf0001, k=k)
        assert r.clusters == run.count() and 0 < r.scored <= run.agg({"n": "sum"}).first()[0]
        assert 0.2 < r.agreement <= 1.0


def test_centroid_sets_of_any_size(spark):
    """A set too large for SQL text gives the same labels, distances and cost as plain NumPy."""
    draw = np.random.default_rng(3)
    points, centres = draw.integers(0, 40, (60, 3)).astype(float), draw.integers(0, 40, (40_000, 3)).astype(float)
    far = np.sqrt(((points[:, None] - centres[None]) ** 2).sum(axis=2))
    samples = spark.createDataFrame([(i, p.tolist(), "x") for i, p in enumerate(points)], "id long, features array<double>, cluster string")
    centroids = {i: c.tolist() for i, c in enumerate(centres)}
    labels = {r.id: r.cluster for r in kmeans.assign(samples, centroids).collect()}
    assert labels == dict(enumerate(far.argmin(axis=1).tolist()))
    row = kmeans.kmeans_cost(samples, centroids).first()
    assert (row.k, row.samples) == (40_000, 60) and np.isclose(row.cost, (far.min(axis=1) ** 2).sum())
    found = kmeans.centroid_distances(samples.limit(2), centroids).where("cluster % 9999 = 0").collect()
    assert len(found) == 10 and all(np.isclose(r.distance, far[r.id, r.cluster]) for r in found)
