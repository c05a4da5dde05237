"""Lloyd k-means over ``(id, features ARRAY<DOUBLE>)`` samples.

Centroid sets have k rows, so they live on the driver between steps.
One-shot jobs (distances, assignment, means, cost) inline them as SQL
literals: every sample finds its nearest centroid inside its own row, with no
join and no shuffle.  Sets too large for SQL text are shipped to the tasks, which
compare one centroid at a time and keep the nearest so far.  Iterated runs ship them in the closure of a vectorised
step over the cached samples instead, so every step runs the same code; each
task returns one summary row per cluster, and only those k-bounded summaries
reach the driver.  Every step starts a fresh plan from the cached samples, so
the plan does not grow with the iterations, and one job per step serves all
runs and all k.

Distances are Euclidean; a tie goes to the lowest cluster id.  Random draws
(seeding, reseeding empty clusters) rank samples by an MD5 hash of the seed,
a salt and the sample id, which is repeatable and independent of partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmine.operators.relational import cache_compact, sample_rows

# Largest centroid set inlined as literals (clusters x dimensions); larger ones are shipped as arrays.
MAX_INLINE_VALUES = 5_000
# Samples per task while iterating; the NumPy step handles this many in tens of milliseconds.
SAMPLES_PER_TASK = 250_000

CENTROID_SCHEMA = T.StructType([
    T.StructField("cluster", T.IntegerType()),
    T.StructField("centroid", T.ArrayType(T.DoubleType())),
])
RUN_SCHEMA = T.StructType([
    T.StructField("cluster", T.IntegerType()),
    T.StructField("centroid", T.ArrayType(T.DoubleType())),
    T.StructField("n", T.LongType()),
    T.StructField("steps", T.IntegerType()),
])

Centroids = dict  # cluster id -> list of floats


def centroids_of(df: DataFrame, cluster: str = "cluster", vector: str = "features") -> Centroids:
    """Collect a centroid table (k rows) into a ``{cluster: values}`` dict."""
    rows = df.select(cluster, vector).collect()
    return {int(r[0]): [float(x) for x in r[1]] for r in rows}


def given_centroids(start_centroids: DataFrame, k: int) -> Centroids:
    """The rows of a start-centroid table whose set size is ``k``."""
    return centroids_of(start_centroids.where(F.col("k") == k))


def _check(centroids: Centroids) -> int:
    if not centroids:
        raise ValueError("no centroids")
    dims = {len(v) for v in centroids.values()}
    if len(dims) != 1:
        raise ValueError(f"centroids have different dimensions: {sorted(dims)}")
    return dims.pop()


def _is_large(centroids: Centroids) -> bool:
    return _check(centroids) * len(centroids) > MAX_INLINE_VALUES


def squared_distance(features: Column, centroid: list[float]) -> Column:
    """Sum over dimensions of (x_i - c_i)^2, left to right; fails on a dimension mismatch."""
    total = None
    for i, c in enumerate(centroid):
        diff = F.get(features, i) - F.lit(float(c))
        term = diff * diff
        total = term if total is None else total + term
    mismatch = F.concat(F.lit(f"sample dimension differs from centroid dimension {len(centroid)}: "),
                        F.size(features).cast("string"))
    return F.when(F.size(features) == len(centroid), total).otherwise(F.raise_error(mismatch))


def distance(features: Column, centroid: list[float]) -> Column:
    return F.sqrt(squared_distance(features, centroid))


def nearest(features: Column, centroids: Centroids) -> Column:
    """Struct ``(distance, cluster)`` of the nearest centroid; ties go to the lowest cluster."""
    _check(centroids)
    options = [F.struct(distance(features, v).alias("distance"), F.lit(c).alias("cluster"))
               for c, v in sorted(centroids.items())]
    return F.array_min(F.array(*options))


def _kernel(dim: int):
    """Functions for use inside tasks, nested so that they ship to the workers by value.

    The first turns a batch's features into a matrix; the second gives the distances to each centroid in
    turn, summed over dimensions left to right; the third the place and distance of the nearest, the first on a tie.
    """
    import numpy as np

    def matrix_of(batch):
        feats = batch.column(batch.schema.get_field_index("features"))
        lengths = feats.value_lengths().to_numpy(zero_copy_only=False)
        if len(lengths) and (lengths != dim).any():
            raise ValueError(f"sample dimension differs from centroid dimension {dim}")
        return feats.flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)

    def distances(x, centres):
        for centre in centres:
            total = 0.0
            for i in range(dim):
                diff = x[:, i] - centre[i]
                total = total + diff * diff
            yield np.sqrt(total)

    def nearest_of(x, centres):
        best, place = np.full(len(x), np.inf), np.zeros(len(x), np.int64)
        for j, far in enumerate(distances(x, centres)):
            closer = far < best
            best[closer], place[closer] = far[closer], j
        return place, best

    return matrix_of, distances, nearest_of


def _arrays(centroids: Centroids):
    import numpy as np

    ids = sorted(centroids)
    return np.array(ids, np.int32), np.array([centroids[c] for c in ids], float)


def _with_nearest(samples: DataFrame, centroids: Centroids, out: str) -> DataFrame:
    """``samples`` with the nearest centroid's id as ``out``, for sets of any size."""
    matrix_of, _, nearest_of = _kernel(_check(centroids))
    ids, centres = _arrays(centroids)
    source = samples.select(*[c for c in samples.columns if c != out])

    def label(batches):
        import pyarrow as pa

        for batch in batches:
            nearest_ids = pa.array(ids[nearest_of(matrix_of(batch), centres)[0]])
            yield pa.RecordBatch.from_arrays([*batch.columns, nearest_ids], [*batch.schema.names, out])

    return source.mapInArrow(label, T.StructType([*source.schema.fields, T.StructField(out, T.IntegerType())]))


def _all_distances(samples: DataFrame, centroids: Centroids) -> DataFrame:
    matrix_of, distances, _ = _kernel(_check(centroids))
    ids, centres = _arrays(centroids)

    def measure(batches):
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            for cluster, far in zip(ids, distances(matrix_of(batch), centres)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(np.full(len(far), cluster)), pa.array(far)], ["id", "cluster", "distance"])

    source = samples.select("id", "features")
    return source.mapInArrow(measure, T.StructType([
        source.schema["id"], T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.DoubleType())]))


def centroid_distances(samples: DataFrame, centroids: Centroids) -> DataFrame:
    """``(id, cluster, distance)`` for every sample and centroid."""
    if _is_large(centroids):
        return _all_distances(samples, centroids)
    f = F.col("features")
    pairs = F.array(*[F.struct(F.lit(c).alias("cluster"), distance(f, v).alias("distance"))
                      for c, v in sorted(centroids.items())])
    return samples.select("id", F.explode(pairs).alias("p")).select("id", "p.cluster", "p.distance")


def assign(samples: DataFrame, centroids: Centroids, out: str = "cluster") -> DataFrame:
    """Add the nearest centroid's id as ``out``."""
    if _is_large(centroids):
        return _with_nearest(samples, centroids, out)
    return samples.withColumn(out, nearest(F.col("features"), centroids)["cluster"])


def _sums(dim: int) -> list[Column]:
    return [F.sum(F.get(F.col("features"), i)).alias(f"s{i}") for i in range(dim)]


def cluster_means(labelled: DataFrame, dim: int) -> DataFrame:
    """``(cluster, centroid, n)``: element-wise mean and size of every non-empty cluster."""
    agg = labelled.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), *_sums(dim))
    mean = F.array(*[F.col(f"s{i}") / F.col("n") for i in range(dim)])
    return agg.select("cluster", mean.alias("centroid"), "n")


def cluster_sizes(labelled: DataFrame) -> DataFrame:
    return labelled.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"))


def kmeans_cost(samples: DataFrame, centroids: Centroids) -> DataFrame:
    """One row: k, sample count and the sum of squared distances to the nearest centroid."""
    if _is_large(centroids):
        cost = run_costs(samples, {"all": centroids})["all"]
        return samples.agg(F.lit(len(centroids)).alias("k"), F.count(F.lit(1)).alias("samples"), F.lit(cost).alias("cost"))
    f = F.col("features")
    best = F.least(*[squared_distance(f, v) for _, v in sorted(centroids.items())]) \
        if len(centroids) > 1 else squared_distance(f, next(iter(centroids.values())))
    return samples.agg(F.lit(len(centroids)).alias("k"),
                       F.count(F.lit(1)).alias("samples"),
                       F.sum(best).alias("cost"))


def draw_samples(samples: DataFrame, n: int, seed: int, salt: str = "") -> list[list[float]]:
    """Features of ``n`` distinct samples in seeded random order (n is at most k)."""
    rows = (sample_rows(samples, n, "id", seed, salt)
            .select("features").collect())
    return [[float(x) for x in r[0]] for r in rows]


def seed_centroids(samples: DataFrame, k: int, seed: int, method: str = "sample",
                   given: Centroids | None = None, dim: int | None = None) -> Centroids:
    """Starting centroids, clusters 0 upward.

    ``'sample'``: ``min(k, count)`` distinct samples drawn for ``seed``.
    ``'given'``: the caller's centroids.  ``'uniform'``: k points with
    coordinates uniform in [0, 1), from a seeded generator on the driver (k x
    dim values, no data read).
    """
    if method == "sample":
        return {i: v for i, v in enumerate(draw_samples(samples, k, seed, "seed"))}
    if method == "given":
        if not given:
            raise ValueError("method 'given' needs the centroids")
        _check(given)
        return dict(given)
    if method == "uniform":
        import random

        if dim is None:
            first = samples.select(F.size("features")).first()
            if first is None:
                return {}
            dim = int(first[0])
        rnd = random.Random(seed)
        return {i: [rnd.random() for _ in range(dim)] for i in range(k)}
    raise ValueError(f"method must be 'sample', 'given' or 'uniform', not {method!r}")


def kmeans_fit(vectors: DataFrame, k: int, max_iter: int = 100, seed: int = 42,
               tol: float = 1e-4, features: str = "features"):
    """MLlib k-means (k-means|| seeding, convergence tolerance) on an array or vector column."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector
    from pyspark.sql.types import ArrayType

    if isinstance(vectors.schema[features].dataType, ArrayType):
        vectors = vectors.withColumn(features, array_to_vector(features))
    km = KMeans(featuresCol=features, predictionCol="cluster", k=k, maxIter=max_iter, tol=tol,
                seed=seed, initMode="k-means||")
    return km.fit(vectors)


def kmeans_predict(model, vectors: DataFrame, key: str = "id", features: str = "features") -> DataFrame:
    """``(key, cluster)`` for every vector under a fitted MLlib k-means model."""
    from pyspark.ml.functions import array_to_vector
    from pyspark.sql.types import ArrayType

    if isinstance(vectors.schema[features].dataType, ArrayType):
        vectors = vectors.withColumn(features, array_to_vector(features))
    return model.transform(vectors).select(key, F.col("cluster").cast("int"))


def model_centroids(model) -> Centroids:
    """The k centres of a fitted MLlib k-means model (k rows, on the driver)."""
    return {i: [float(x) for x in c] for i, c in enumerate(model.clusterCenters())}


def empty_clusters(centroids: Centroids, sizes: dict[int, int]) -> list[int]:
    return sorted(c for c in centroids if sizes.get(c, 0) == 0)


def reseed(samples: DataFrame, clusters: list[int], seed: int, salt: str) -> Centroids:
    """One distinct random sample for each cluster in ``clusters``, in cluster order."""
    if not clusters:
        return {}
    drawn = draw_samples(samples, len(clusters), seed, salt)
    return dict(zip(clusters, drawn))


def to_frame(spark: SparkSession, centroids: Centroids, sizes: dict[int, int] | None = None,
             steps: int | None = None) -> DataFrame:
    """A small DataFrame of a centroid set (k rows, built on the driver)."""
    if sizes is None:
        return spark.createDataFrame(
            [(c, v) for c, v in sorted(centroids.items())], CENTROID_SCHEMA)
    rows = [(c, v, int(sizes.get(c, 0)), steps) for c, v in sorted(centroids.items())]
    schema = RUN_SCHEMA if steps is not None else T.StructType(RUN_SCHEMA.fields[:3])
    if steps is None:
        rows = [r[:3] for r in rows]
    return spark.createDataFrame(rows, schema)


@dataclass
class Run:
    """State of one Lloyd run."""
    name: str
    centroids: Centroids
    on_empty: str = "drop"
    seed: int = 42
    previous: Centroids | None = None
    steps: int = 0
    sizes: dict = field(default_factory=dict)
    done: bool = False


def _partial_step(specs, dim: int):
    """Per-task Lloyd partials for several runs: members, changed labels and sums per cluster.

    The samples of a task arrive as Arrow batches; assignment and sums are
    vectorised with NumPy, and each task emits at most (runs x k) rows.
    """
    matrix_of, _, nearest_of = _kernel(dim)

    def fn(batches):
        import numpy as np
        import pyarrow as pa

        acc = {}
        for batch in batches:
            x = matrix_of(batch)
            for name, ids, cur, prev_ids, prev in specs:
                lab = nearest_of(x, cur)[0]
                if prev is None:
                    changed = np.ones(len(lab), dtype=np.int64)
                else:
                    changed = (np.asarray(prev_ids)[nearest_of(x, prev)[0]]
                               != np.asarray(ids)[lab]).astype(np.int64)
                k = len(ids)
                n = np.bincount(lab, minlength=k)
                ch = np.bincount(lab, weights=changed, minlength=k)
                sums = [np.bincount(lab, weights=x[:, i], minlength=k) for i in range(dim)]
                for j in np.nonzero(n)[0]:
                    row = acc.setdefault((name, ids[j]), [0, 0, [0.0] * dim])
                    row[0] += int(n[j])
                    row[1] += int(ch[j])
                    row[2] = [a + float(b[j]) for a, b in zip(row[2], sums)]
        keys = list(acc)
        cols = {"run": [k[0] for k in keys], "cluster": [int(k[1]) for k in keys],
                "n": [acc[k][0] for k in keys], "changed": [acc[k][1] for k in keys]}
        for i in range(dim):
            cols[f"s{i}"] = [acc[k][2][i] for k in keys]
        schema = pa.schema([("run", pa.string()), ("cluster", pa.int32()), ("n", pa.int64()),
                            ("changed", pa.int64())]
                           + [(f"s{i}", pa.float64()) for i in range(dim)])
        yield pa.RecordBatch.from_pydict(cols, schema=schema)
    return fn


def run_costs(samples: DataFrame, sets: dict[str, Centroids]) -> dict[str, float]:
    """Sum of squared distances to the nearest centroid, for several centroid sets in one pass."""
    import numpy as np

    dims = {_check(c) for c in sets.values()}
    if len(dims) != 1:
        raise ValueError("centroid sets have different dimensions")
    dim = dims.pop()
    names = sorted(sets)
    matrices = [np.array([sets[n][c] for c in sorted(sets[n])], dtype=float) for n in names]

    def fn(batches):
        import numpy as np
        import pyarrow as pa

        totals = [0.0] * len(matrices)
        for batch in batches:
            feats = batch.column(batch.schema.get_field_index("features"))
            lengths = feats.value_lengths().to_numpy(zero_copy_only=False)
            if len(lengths) and (lengths != dim).any():
                raise ValueError(f"sample dimension differs from centroid dimension {dim}")
            x = feats.flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)
            for r, m in enumerate(matrices):
                best = None
                for j in range(m.shape[0]):
                    total = None
                    for i in range(dim):
                        diff = x[:, i] - m[j, i]
                        total = diff * diff if total is None else total + diff * diff
                    best = total if best is None else np.minimum(best, total)
                totals[r] += float(best.sum()) if best is not None else 0.0
        yield pa.RecordBatch.from_pydict(
            {"run": list(range(len(matrices))), "cost": totals},
            schema=pa.schema([("run", pa.int32()), ("cost", pa.float64())]))

    schema = T.StructType([T.StructField("run", T.IntegerType()), T.StructField("cost", T.DoubleType())])
    rows = samples.select("features").mapInArrow(fn, schema).groupBy("run") \
        .agg(F.sum("cost").alias("cost")).collect()
    by_run = {int(r["run"]): float(r["cost"]) for r in rows}
    return {n: by_run.get(i, 0.0) for i, n in enumerate(names)}


def _step_stats(samples: DataFrame, runs: list[Run], dim: int) -> dict[str, dict[int, tuple]]:
    """One job for all active runs: per run and cluster, members, sums and changed labels.

    Centroids travel inside the task closure, so the code of every step is the
    same; inlining them as SQL literals would make Spark compile new code for
    every step, which costs more than the step itself on small inputs.
    """
    import numpy as np

    specs = []
    for r in runs:
        ids = sorted(r.centroids)
        cur = np.array([r.centroids[c] for c in ids], dtype=float)
        if r.previous is None:
            specs.append((r.name, ids, cur, None, None))
        else:
            pids = sorted(r.previous)
            specs.append((r.name, ids, cur, pids,
                          np.array([r.previous[c] for c in pids], dtype=float)))
    schema = T.StructType([T.StructField("run", T.StringType()),
                           T.StructField("cluster", T.IntegerType()),
                           T.StructField("n", T.LongType()),
                           T.StructField("changed", T.LongType())]
                          + [T.StructField(f"s{i}", T.DoubleType()) for i in range(dim)])
    partial = samples.select("features").mapInArrow(_partial_step(specs, dim), schema)
    out: dict[str, dict[int, tuple]] = {r.name: {} for r in runs}
    rows = partial.groupBy("run", "cluster").agg(
        F.sum("n").alias("n"), F.sum("changed").alias("changed"), *[F.sum(f"s{i}").alias(f"s{i}") for i in range(dim)])
    for row in rows.collect():
        out[row["run"]][int(row["cluster"])] = (
            int(row["n"]), int(row["changed"]), [row[f"s{i}"] for i in range(dim)])
    return out


def run_lloyd(samples: DataFrame, runs: list[Run], max_iter: int = 100) -> list[Run]:
    """Iterate Lloyd steps for several independent runs at once, one job per step.

    A step assigns every sample to its nearest centroid and moves each centroid
    with members to their mean.  ``on_empty='drop'`` removes a centroid without
    members for good; ``'reseed'`` gives it the features of a random sample.  A
    run stops after a step that changes no assignment (and, when reseeding,
    reseeds nothing), or after ``max_iter`` steps.
    """
    for r in runs:
        if r.on_empty not in ("drop", "reseed"):
            raise ValueError(f"on_empty must be 'drop' or 'reseed', not {r.on_empty!r}")
    dims = {_check(r.centroids) for r in runs}
    if len(dims) != 1:
        raise ValueError("runs have different dimensions")
    dim = dims.pop()
    cached, held, _ = cache_compact(samples.select("id", "features"), SAMPLES_PER_TASK)
    try:
        while True:
            active = [r for r in runs if not r.done and r.steps < max_iter]
            if not active:
                break
            stats = _step_stats(cached, active, dim)
            for r in active:
                r.steps += 1
                members = stats[r.name]
                changed = sum(v[1] for v in members.values())
                moved = {c: [s / n for s in sums] for c, (n, _, sums) in members.items()}
                empties = [c for c in sorted(r.centroids) if c not in members]
                if r.on_empty == "reseed" and empties:
                    moved.update(reseed(cached, empties, r.seed, f"{r.name}:{r.steps}"))
                r.sizes = {c: v[0] for c, v in members.items()}
                r.previous, r.centroids = r.centroids, moved
                stable = r.steps > 1 and changed == 0
                if stable and (r.on_empty == "drop" or not empties):
                    r.done = True
    finally:
        held.unpersist()
    return runs


def lloyd_step(samples: DataFrame, centroids: Centroids, seed: int = 42,
               on_empty: str = "reseed") -> tuple[Centroids, dict[int, int]]:
    """One Lloyd step: new centroids and member counts (empty clusters reseeded or dropped)."""
    dim = _check(centroids)
    labelled = assign(samples, centroids)
    agg = labelled.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), *_sums(dim)).collect()
    sizes = {int(r["cluster"]): int(r["n"]) for r in agg}
    moved = {int(r["cluster"]): [r[f"s{i}"] / r["n"] for i in range(dim)] for r in agg}
    if on_empty == "reseed":
        moved.update(reseed(samples, empty_clusters(centroids, sizes), seed, "step:1"))
    return moved, sizes


def cluster_agreement(labelled: DataFrame, run: str = "k", kind: str = "kind") -> DataFrame:
    """``run``, ``scored`` and ``agreement``, the adjusted Rand index between ``cluster`` and ``kind`` in each run.

    1.0 means that both divide the samples alike, 0.0 no more than chance would; where the index is
    undefined, as with a single cluster and kind, it is 1.0.  Only counts per cluster and kind are shuffled.
    """
    cells = labelled.groupBy(run, "cluster", kind).agg(F.count("*").alias("n"))
    pairs = lambda n: n.cast("double") * (n - 1) / 2
    # Cells, clusters and kinds are summed in one pass: the part that doesn't count is left out.
    parts = F.explode(F.array(*[F.struct(F.lit(part).alias("part"), cluster.alias("c"), named.alias("d")) for part, cluster, named in (
        ("both", F.col("cluster"), F.col(kind)), ("cluster", F.col("cluster"), F.lit(None).cast("string")),
        ("kind", F.lit(None).cast("int"), F.col(kind)), ("all", F.lit(None).cast("int"), F.lit(None).cast("string")))]))
    groups = cells.select(run, "n", parts.alias("p")).groupBy(run, "p").agg(F.sum("n").alias("n"))
    sums = groups.groupBy(run).agg(
        F.sum(F.when(F.col("p.part") == "all", F.col("n"))).alias("scored"),
        *[F.sum(F.when(F.col("p.part") == part, pairs(F.col("n")))).alias(part) for part in ("both", "cluster", "kind", "all")])
    expected = F.try_divide(F.col("cluster") * F.col("kind"), F.col("all"))
    index = F.try_divide(F.col("both") - expected, (F.col("cluster") + F.col("kind")) / 2 - expected)
    return sums.select(run, "scored", F.coalesce(index, F.lit(1.0)).alias("agreement"))
