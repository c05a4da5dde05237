"""Measurement jobs: sample loading, nearest-centroid assignment, Lloyd k-means.

``measurement_lines`` holds raw ``v0,v1,v2,v3,kind-<name>`` lines and
``start_centroids`` the given starting centroid sets (k = 3, 6 and 9).  Each
``*_SQL`` constant states in DuckDB SQL what the job of the same name returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmine.config import run_path
from sparkmine.operators import kmeans
from sparkmine.operators.relational import sample_rows, with_row_index
from sparkmine.sources.sinks import write_centroids, write_coordinate_lines
from sparkmine.sources.tables import read_table
from sparkmine.sources.vectors import scan_vectors as parse_vectors

DEFAULT_SEED = 42


def _samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_vectors(read_table(spark, data_dir, "measurement_lines"))


def _given(spark: SparkSession, data_dir: str, k: int) -> kmeans.Centroids:
    return kmeans.given_centroids(read_table(spark, data_dir, "start_centroids", spread=False), k)


def scan_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-blank measurement lines as 4-value samples keyed by line id."""
    return _samples(spark, data_dir)


def indexed_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples numbered densely from 0 in line order."""
    return with_row_index(_samples(spark, data_dir), "id").select("row_index", "id", "features")


def centroid_distances(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    return kmeans.centroid_distances(_samples(spark, data_dir), _given(spark, data_dir, k))


def _labelled(spark: SparkSession, data_dir: str, k: int) -> DataFrame:
    return kmeans.assign(_samples(spark, data_dir), _given(spark, data_dir, k))


def nearest_centroid(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    return _labelled(spark, data_dir, k).select("id", "cluster")


def labelled_samples(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    return _labelled(spark, data_dir, k).select("id", "cluster", "features")


def cluster_members(spark: SparkSession, data_dir: str, k: int = 3, c: int = 0) -> DataFrame:
    return _labelled(spark, data_dir, k).where(F.col("cluster") == c).select("id", "features")


def cluster_means(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    return kmeans.cluster_means(_labelled(spark, data_dir, k), dim=4)


def cluster_sizes(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    return kmeans.cluster_sizes(_labelled(spark, data_dir, k))


def kmeans_cost(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    return kmeans.kmeans_cost(_samples(spark, data_dir), _given(spark, data_dir, k))


def seed_centroids(spark: SparkSession, data_dir: str, k: int = 3,
                   seed: int = DEFAULT_SEED) -> DataFrame:
    """``min(k, samples)`` starting centroids drawn from distinct samples."""
    return kmeans.to_frame(spark, kmeans.seed_centroids(_samples(spark, data_dir), k, seed))


def sampled_vectors(spark: SparkSession, data_dir: str, n: int = 1000,
                    seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly ``min(n, samples)`` samples drawn without replacement."""
    return sample_rows(_samples(spark, data_dir), n, "id", seed)


def reseed_empty_clusters(spark: SparkSession, data_dir: str, k: int = 9,
                          seed: int = DEFAULT_SEED) -> DataFrame:
    """A random distinct sample for every given centroid that gets no members."""
    samples = _samples(spark, data_dir)
    given = _given(spark, data_dir, k)
    sizes = {int(r["cluster"]): int(r["n"])
             for r in kmeans.cluster_sizes(kmeans.assign(samples, given)).collect()}
    drawn = kmeans.reseed(samples, kmeans.empty_clusters(given, sizes), seed, "reseed")
    return kmeans.to_frame(spark, drawn)


def kmeans_step(spark: SparkSession, data_dir: str, k: int = 3,
                seed: int = DEFAULT_SEED) -> DataFrame:
    """One Lloyd step from the given centroids, empty clusters reseeded.

    The new centroids are also written as ``cluster<TAB>value`` lines, one per
    coordinate, clusters in order.
    """
    moved, sizes = kmeans.lloyd_step(_samples(spark, data_dir), _given(spark, data_dir, k), seed)
    result = kmeans.to_frame(spark, moved, sizes)
    path = run_path(spark, f"kmeans_step_k{k}")
    write_coordinate_lines(result, path)
    return result


def _run(spark: SparkSession, data_dir: str, k: int, on_empty: str, max_iter: int,
         seed: int) -> DataFrame:
    run = kmeans.Run("run", _given(spark, data_dir, k), on_empty, seed)
    kmeans.run_lloyd(_samples(spark, data_dir), [run], max_iter)
    return kmeans.to_frame(spark, run.centroids, run.sizes, run.steps)


def kmeans_run_drop(spark: SparkSession, data_dir: str, k: int = 9, max_iter: int = 100,
                    seed: int = DEFAULT_SEED) -> DataFrame:
    """Lloyd k-means from the given centroids; centroids that lose all members are dropped."""
    return _run(spark, data_dir, k, "drop", max_iter, seed)


def kmeans_run_reseed(spark: SparkSession, data_dir: str, k: int = 9, max_iter: int = 100,
                      seed: int = DEFAULT_SEED) -> DataFrame:
    """Lloyd k-means from the given centroids; empty clusters get a random sample."""
    return _run(spark, data_dir, k, "reseed", max_iter, seed)


def score_clusters_by_kind(spark: SparkSession, data_dir: str, max_iter: int = 100) -> DataFrame:
    """How well the clusters of every given set of centroids match the samples' own kinds.

    The runs drop clusters that lose all members.  Samples without a kind are clustered, not scored.
    """
    sets = read_table(spark, data_dir, "start_centroids", spread=False).select("k").distinct().collect()
    runs = [kmeans.Run(str(k), _given(spark, data_dir, k)) for k in sorted(r["k"] for r in sets)]
    samples = _samples(spark, data_dir)
    kmeans.run_lloyd(samples, runs, max_iter)
    kinds = read_table(spark, data_dir, "measurement_lines").select(
        F.col("line_id").alias("id"), F.get(F.split("line", ","), 4).alias("kind")).where("kind <> ''")
    placed = F.explode(F.array(*[F.struct(F.lit(int(r.name)).alias("k"), kmeans.nearest(F.col("features"), r.previous)["cluster"].alias("cluster"))
                                 for r in runs]))
    labelled = samples.join(kinds, "id").select("kind", placed.alias("p")).select("kind", "p.*")
    left = spark.createDataFrame([(int(r.name), len(r.sizes)) for r in runs], "k int, clusters int")
    return left.join(kmeans.cluster_agreement(labelled), "k", "left").select(
        "k", "clusters", F.coalesce("scored", F.lit(0)).cast("long").alias("scored"), F.coalesce("agreement", F.lit(1.0)).alias("agreement"))


_SWEEP_SCHEMA = T.StructType([
    T.StructField("k", T.IntegerType()),
    T.StructField("on_empty", T.StringType()),
    T.StructField("cluster", T.IntegerType()),
    T.StructField("centroid", T.ArrayType(T.DoubleType())),
    T.StructField("n", T.LongType()),
    T.StructField("steps", T.IntegerType()),
])


def kmeans_sweep(spark: SparkSession, data_dir: str, ks: tuple[int, ...] = (3, 6, 9),
                 max_iter: int = 100, seed: int = DEFAULT_SEED) -> DataFrame:
    """Independent runs for every k, each with dropping and with reseeding of empty clusters.

    Every k starts from its own sampled centroids, shared by its two variants.
    All six runs advance together, one aggregation job per step for all of
    them.  The final centroids are written as coordinate rows partitioned by
    k and variant.
    """
    samples = _samples(spark, data_dir)
    runs = []
    for k in ks:
        start = kmeans.seed_centroids(samples, k, seed + k)
        for policy in ("drop", "reseed"):
            runs.append(kmeans.Run(f"{k}:{policy}", dict(start), policy, seed + k))
    kmeans.run_lloyd(samples, runs, max_iter)
    rows = []
    for r in runs:
        k, policy = r.name.split(":")
        for c, v in sorted(r.centroids.items()):
            rows.append((int(k), policy, c, v, int(r.sizes.get(c, 0)), r.steps))
    result = spark.createDataFrame(rows, _SWEEP_SCHEMA)
    path = run_path(spark, "kmeans_sweep")
    write_centroids(result, path, keys=("k", "on_empty", "cluster"), partition_by="k")
    return result


def kmeans_sweep_costs(spark: SparkSession, data_dir: str, ks: tuple[int, ...] = (3, 6, 9),
                       max_iter: int = 100, seed: int = DEFAULT_SEED) -> DataFrame:
    """Within-cluster cost of every sweep run, to compare k and the empty-cluster policies.

    One row per run: k, policy, clusters left, steps, and the sum of squared
    distances of all samples to their nearest final centroid.  The costs of all
    runs come from one pass over the samples.
    """
    sweep = kmeans_sweep(spark, data_dir, ks, max_iter, seed).collect()
    runs: dict[tuple[int, str], dict] = {}
    for r in sweep:
        run = runs.setdefault((r["k"], r["on_empty"]), {"centroids": {}, "steps": r["steps"]})
        run["centroids"][r["cluster"]] = list(r["centroid"])
    costs = kmeans.run_costs(_samples(spark, data_dir),
                             {f"{k}:{p}": run["centroids"] for (k, p), run in runs.items()})
    rows = [(k, policy, len(run["centroids"]), run["steps"], costs[f"{k}:{policy}"])
            for (k, policy), run in sorted(runs.items())]
    return spark.createDataFrame(rows, "k INT, on_empty STRING, clusters INT, steps INT, cost DOUBLE")


def write_centroid_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """All given centroid sets as ``(k, cluster, dim, value)`` rows, written partitioned by k."""
    given = read_table(spark, data_dir, "start_centroids", spread=False)
    path = run_path(spark, "centroid_coordinates")
    write_centroids(given, path, vector="features", keys=("k", "cluster"), partition_by="k")
    return spark.read.parquet(path).select(F.col("k").cast("int"), "cluster", "dim", "value")


# ---------------------------------------------------------------- SQL statements

SAMPLES_SQL = r"""
WITH samples AS (
  SELECT line_id AS id,
         [CAST(p[1] AS DOUBLE), CAST(p[2] AS DOUBLE), CAST(p[3] AS DOUBLE), CAST(p[4] AS DOUBLE)] AS features
  FROM (SELECT line_id, string_split(line, ',') AS p FROM measurement_lines
        WHERE NOT regexp_matches(line, '^\s*$'))
)
"""


def _assignment_sql(k: int) -> str:
    return SAMPLES_SQL + f""",
centroids AS (SELECT cluster, features AS c FROM start_centroids WHERE k = {k}),
dist AS (
  SELECT s.id, s.features, c.cluster,
         sqrt((s.features[1] - c.c[1]) * (s.features[1] - c.c[1])
            + (s.features[2] - c.c[2]) * (s.features[2] - c.c[2])
            + (s.features[3] - c.c[3]) * (s.features[3] - c.c[3])
            + (s.features[4] - c.c[4]) * (s.features[4] - c.c[4])) AS distance,
         (s.features[1] - c.c[1]) * (s.features[1] - c.c[1])
            + (s.features[2] - c.c[2]) * (s.features[2] - c.c[2])
            + (s.features[3] - c.c[3]) * (s.features[3] - c.c[3])
            + (s.features[4] - c.c[4]) * (s.features[4] - c.c[4]) AS d2
  FROM samples s CROSS JOIN centroids c
),
labelled AS (
  SELECT id, cluster, features, d2 FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY distance, cluster) AS r FROM dist)
  WHERE r = 1
),
means AS (
  SELECT cluster, [avg(features[1]), avg(features[2]), avg(features[3]), avg(features[4])] AS centroid,
         count(*)::BIGINT AS n
  FROM labelled GROUP BY cluster
)
"""


def _draw_sql(seed: int, salt: str) -> str:
    return f"md5('{seed}:{salt}:' || CAST(id AS VARCHAR))"


SCAN_VECTORS_SQL = SAMPLES_SQL + "SELECT id, features FROM samples"
INDEXED_SAMPLES_SQL = SAMPLES_SQL + """
SELECT (row_number() OVER (ORDER BY id) - 1)::BIGINT AS row_index, id, features FROM samples"""
CENTROID_DISTANCES_SQL = _assignment_sql(3) + "SELECT id, cluster, distance FROM dist"
NEAREST_CENTROID_SQL = _assignment_sql(3) + "SELECT id, cluster FROM labelled"
LABELLED_SAMPLES_SQL = _assignment_sql(3) + "SELECT id, cluster, features FROM labelled"
CLUSTER_MEMBERS_SQL = _assignment_sql(3) + "SELECT id, features FROM labelled WHERE cluster = 0"
CLUSTER_MEANS_SQL = _assignment_sql(3) + "SELECT cluster, centroid, n FROM means"
CLUSTER_SIZES_SQL = _assignment_sql(3) + "SELECT cluster, count(*)::BIGINT AS n FROM labelled GROUP BY cluster"
KMEANS_COST_SQL = _assignment_sql(3) + """
SELECT 3 AS k, count(*)::BIGINT AS samples, sum(d2) AS cost FROM labelled"""
SEED_CENTROIDS_SQL = SAMPLES_SQL + f"""
SELECT (row_number() OVER (ORDER BY {_draw_sql(DEFAULT_SEED, 'seed')}, id) - 1)::INT AS cluster,
       features AS centroid
FROM samples ORDER BY {_draw_sql(DEFAULT_SEED, 'seed')}, id LIMIT 3"""
SAMPLED_VECTORS_SQL = SAMPLES_SQL + f"""
SELECT id, features FROM samples ORDER BY {_draw_sql(DEFAULT_SEED, '')}, id LIMIT 1000"""
RESEED_EMPTY_CLUSTERS_SQL = _assignment_sql(9) + f""",
empty AS (
  SELECT cluster, row_number() OVER (ORDER BY cluster) AS r FROM centroids
  WHERE cluster NOT IN (SELECT cluster FROM labelled)
),
drawn AS (
  SELECT features, row_number() OVER (ORDER BY {_draw_sql(DEFAULT_SEED, 'reseed')}, id) AS r FROM samples
)
SELECT e.cluster, d.features AS centroid FROM empty e JOIN drawn d ON e.r = d.r"""
KMEANS_STEP_SQL = _assignment_sql(3) + f""",
empty AS (
  SELECT cluster, row_number() OVER (ORDER BY cluster) AS r FROM centroids
  WHERE cluster NOT IN (SELECT cluster FROM labelled)
),
drawn AS (
  SELECT features, row_number() OVER (ORDER BY {_draw_sql(DEFAULT_SEED, 'step:1')}, id) AS r FROM samples
)
SELECT cluster, centroid, n FROM means
UNION ALL
SELECT e.cluster, d.features, 0::BIGINT FROM empty e JOIN drawn d ON e.r = d.r"""
WRITE_CENTROID_COORDINATES_SQL = """
SELECT k, cluster, (i - 1)::INT AS dim, v AS value
FROM (SELECT k, cluster, unnest(features) AS v, generate_subscripts(features, 1) AS i FROM start_centroids)"""
