"""Link-list jobs: validation, the simple graph, degrees, triangles, clustering.

``network_edges`` holds raw ``edge_id,src,dst,since`` lines.  Each ``*_SQL``
constant states in DuckDB SQL what the job of the same name returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.config import run_path
from sparkmine.operators import communities, components, cores, graph, sketches, suggestions
from sparkmine.operators.relational import top_k
from sparkmine.sources.edges import quarantined_edges
from sparkmine.sources.edges import scan_edges as parse_edges
from sparkmine.sources.sinks import write_table, write_tsv
from sparkmine.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "network_edges")


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_edges(_lines(spark, data_dir))


def _simple(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.distinct_edges(_edges(spark, data_dir))


def _simple_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """The simple graph, written once as a table in the shared output folder.

    Triangle jobs read it five times over (degrees, both ends of the ranking
    join, the pair join and the closing join); the written table parses and
    deduplicates the link lines once and cuts the lineage, so a lost executor
    re-reads the table instead of re-parsing the input.
    """
    path = run_path(spark, "simple_graph")
    write_table(_simple(spark, data_dir), path)
    return spark.read.parquet(path)


def scan_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid link lines as ``line_id, src, dst``; self-loops and repeats kept."""
    return _edges(spark, data_dir)


def quarantine_edge_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link lines that fail validation, written to a quarantine table and read back."""
    bad = quarantined_edges(_lines(spark, data_dir))
    path = run_path(spark, "edge_quarantine")
    write_table(bad, path)
    return spark.read.parquet(path)


def edges_without_self_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.drop_self_loops(_edges(spark, data_dir))


def oriented_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid links without self-loops as ``line_id, lo, hi``; repeats kept."""
    return graph.orient_edges(graph.drop_self_loops(_edges(spark, data_dir)), keep=("line_id",))


def distinct_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return _simple(spark, data_dir)


def symmetric_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.symmetric_edges(_simple(spark, data_dir))


def adjacency_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.adjacency_lists(_simple(spark, data_dir))


def node_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.degrees(_simple(spark, data_dir))


def wedges(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.wedges(_simple(spark, data_dir))


def triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.triangles(_simple_once(spark, data_dir))


def triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.triangle_counts(graph.triangles(_simple_once(spark, data_dir)))


def _stats(spark: SparkSession, data_dir: str) -> DataFrame:
    simple = _simple_once(spark, data_dir)
    deg = graph.degrees(simple)
    return graph.node_stats(graph.triangle_counts(graph.triangles(simple, deg)), deg)


def node_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stats(spark, data_dir)


def clustering_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triangles and local clustering coefficient per node, sorted by node.

    The report has ``node<TAB>triangles<TAB>coefficient`` lines from a
    range-partitioned sort, so its part files concatenate in node order.
    """
    path = run_path(spark, "clustering_coefficients")
    write_table(graph.clustering_coefficients(_stats(spark, data_dir)), f"{path}/table")
    coeffs = spark.read.parquet(f"{path}/table").orderBy("node")
    write_tsv(coeffs, f"{path}/report", ["node", "triangles", "coefficient"])
    return coeffs


def top_degree_nodes(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    return top_k(graph.degrees(_simple(spark, data_dir)), "degree", k, "node")


def clustering_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.clustering_summary(_stats(spark, data_dir))


def approx_triangle_count(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """An estimate of the number of triangles, within 5 %, from a sample of link pairs."""
    return graph.approx_triangle_count(_simple_once(spark, data_dir), seed=seed)


def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How deep every node lies in the densely linked core of the network."""
    return cores.core_numbers(_simple_once(spark, data_dir))


def approx_degree_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate node degree at the 50th, 90th, 99th and 99.9th percentiles."""
    deg = graph.degrees(_simple(spark, data_dir))
    q = sketches.approx_quantiles(deg, "degree", [0.5, 0.9, 0.99, 0.999], accuracy=10000)
    return q.select("quantile", F.col("value").cast("long").alias("degree"))


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every node with the smallest node id that a path of links joins to it."""
    return components.connected_components(_simple(spark, data_dir))


def detect_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every node with its community, a group of nodes with many links among them."""
    return communities.detect_communities(_simple(spark, data_dir))


def suggest_links(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every node, the ``k`` unlinked nodes with which it shares the most neighbours."""
    return suggestions.suggest_links(_simple_once(spark, data_dir), k)


# ---------------------------------------------------------------- SQL statements

GRAPH_SQL = r"""
WITH edge_parts AS (
  SELECT line_id, line, string_split(line, ',') AS p FROM network_edges
), parsed AS (
  SELECT line_id, line,
         CASE WHEN len(p) >= 3 AND regexp_matches(p[2], '^[+-]?[0-9]+$') THEN TRY_CAST(p[2] AS INTEGER) END AS src,
         CASE WHEN len(p) >= 3 AND regexp_matches(p[3], '^[+-]?[0-9]+$') THEN TRY_CAST(p[3] AS INTEGER) END AS dst
  FROM edge_parts
), valid AS (
  SELECT line_id, src, dst FROM parsed WHERE src IS NOT NULL AND dst IS NOT NULL
), simple AS (
  SELECT DISTINCT least(src, dst)::BIGINT AS lo, greatest(src, dst)::BIGINT AS hi FROM valid WHERE src <> dst
), sym AS (
  SELECT lo AS node, hi AS neighbor FROM simple UNION ALL SELECT hi, lo FROM simple
), deg AS (
  SELECT node, count(*)::BIGINT AS degree FROM sym GROUP BY node
), tri AS (
  SELECT a.lo AS lo, a.hi AS mid, b.hi AS hi
  FROM simple a JOIN simple b ON a.hi = b.lo JOIN simple c ON c.lo = a.lo AND c.hi = b.hi
), tri_counts AS (
  SELECT node, count(*)::BIGINT AS triangles
  FROM (SELECT lo AS node FROM tri UNION ALL SELECT mid FROM tri UNION ALL SELECT hi FROM tri)
  GROUP BY node
), stats AS (
  SELECT d.node, coalesce(t.triangles, 0)::BIGINT AS triangles, d.degree
  FROM deg d LEFT JOIN tri_counts t ON d.node = t.node
), coefficients AS (
  SELECT node, triangles,
         CASE WHEN triangles = 0 THEN 0.0
              ELSE triangles::DOUBLE / ((degree * (degree - 1)) / 2)::DOUBLE END AS coefficient,
         degree
  FROM stats
)
"""

SCAN_EDGES_SQL = GRAPH_SQL + "SELECT line_id, src, dst FROM valid"
QUARANTINE_EDGE_ROWS_SQL = GRAPH_SQL + """
SELECT line_id, line FROM parsed WHERE src IS NULL OR dst IS NULL"""
EDGES_WITHOUT_SELF_LOOPS_SQL = GRAPH_SQL + "SELECT line_id, src, dst FROM valid WHERE src <> dst"
ORIENTED_EDGES_SQL = GRAPH_SQL + """
SELECT line_id, least(src, dst)::BIGINT AS lo, greatest(src, dst)::BIGINT AS hi FROM valid WHERE src <> dst"""
DISTINCT_EDGES_SQL = GRAPH_SQL + "SELECT lo, hi FROM simple"
SYMMETRIC_EDGES_SQL = GRAPH_SQL + "SELECT node, neighbor FROM sym"
ADJACENCY_LISTS_SQL = GRAPH_SQL + "SELECT node, list(neighbor ORDER BY neighbor) AS neighbors FROM sym GROUP BY node"
NODE_DEGREES_SQL = GRAPH_SQL + "SELECT node, degree FROM deg"
WEDGES_SQL = GRAPH_SQL + "SELECT a.lo AS lo, a.hi AS mid, b.hi AS hi FROM simple a JOIN simple b ON a.hi = b.lo"
TRIANGLES_SQL = GRAPH_SQL + "SELECT lo, mid, hi FROM tri"
TRIANGLE_COUNTS_SQL = GRAPH_SQL + "SELECT node, triangles FROM tri_counts"
NODE_STATS_SQL = GRAPH_SQL + "SELECT node, triangles, degree FROM stats"
CLUSTERING_COEFFICIENTS_SQL = GRAPH_SQL + "SELECT node, triangles, coefficient FROM coefficients ORDER BY node"
TOP_DEGREE_NODES_SQL = GRAPH_SQL + "SELECT node, degree FROM deg ORDER BY degree DESC, node ASC LIMIT 100"
CLUSTERING_SUMMARY_SQL = GRAPH_SQL + """
SELECT count(*)::BIGINT AS nodes,
       (sum(degree) / 2)::BIGINT AS links,
       (sum(triangles) / 3)::BIGINT AS triangles,
       sum((degree * (degree - 1)) / 2)::BIGINT AS triples,
       CASE WHEN sum((degree * (degree - 1)) / 2) = 0 THEN 0.0
            ELSE sum(triangles)::DOUBLE / sum((degree * (degree - 1)) / 2)::DOUBLE END AS transitivity,
       coalesce(avg(coefficient), 0.0) AS mean_coefficient
FROM coefficients"""
SUGGEST_LINKS_SQL = GRAPH_SQL + """, shared AS (
  SELECT a.node AS node, b.neighbor AS suggestion, count(*)::BIGINT AS shared
  FROM sym a JOIN sym b ON a.neighbor = b.node WHERE a.node <> b.neighbor GROUP BY ALL
)
SELECT node, suggestion, shared FROM shared s
WHERE NOT EXISTS (SELECT 1 FROM sym WHERE sym.node = s.node AND sym.neighbor = s.suggestion)
QUALIFY row_number() OVER (PARTITION BY node ORDER BY shared DESC, suggestion) <= 10"""
CONNECTED_COMPONENTS_SQL = GRAPH_SQL.replace("WITH edge_parts", "WITH RECURSIVE edge_parts") + """, reached AS (
  SELECT node, node AS origin FROM deg
  UNION
  SELECT s.neighbor, r.origin FROM reached r JOIN sym s ON s.node = r.node WHERE s.neighbor > r.origin
)
SELECT node, min(origin) AS component FROM reached GROUP BY node"""
