"""Paper jobs: tagged records, abstract terms, hashed TF-IDF and document clustering.

``paper_lines`` holds raw tagged records.  Papers are the records with an
abstract (``A``) field; a paper's id is its ``line_id``.  Each ``*_SQL``
constant states in DuckDB SQL what the job of the same name returns.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.config import run_path
from sparkmine.functions.stopwords import STOP_WORDS
from sparkmine.operators import documents as docs
from sparkmine.operators import related
from sparkmine.sources.papers import keep_tagged, scan_tagged_records, tagged_values
from sparkmine.sources.sinks import write_table, write_tsv
from sparkmine.sources.tables import read_table

NUM_CLUSTERS = 30
MAX_ITER = 100
TOLERANCE = 1e-4
SEED = 42


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_tagged_records(read_table(spark, data_dir, "paper_lines"))


def _papers(spark: SparkSession, data_dir: str) -> DataFrame:
    return keep_tagged(_records(spark, data_dir), "A")


def _abstracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tagged_values(read_table(spark, data_dir, "paper_lines"), "A", out="abstracts")


def _terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return docs.remove_stop_words(docs.abstract_tokens(_abstracts(spark, data_dir)))


def scan_tagged_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every paper line as a map from tag to its lower-cased values."""
    return _records(spark, data_dir)


def papers_with_abstract(spark: SparkSession, data_dir: str) -> DataFrame:
    return _papers(spark, data_dir)


def paper_abstracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _abstracts(spark, data_dir)


def abstract_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return _terms(spark, data_dir).select("line_id", "tokens")


def abstract_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return _terms(spark, data_dir).select("line_id", "terms")


def hashed_term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return docs.hashed_term_frequency(_terms(spark, data_dir))


def _tf_and_idf(spark: SparkSession, data_dir: str):
    """Term counts and idf, with the papers parsed once.

    The term counts are written as a table, a paper without terms keeping one
    row with a null bucket; the paper count, the idf and the weights all read
    that table instead of parsing the papers again.
    """
    path = run_path(spark, "paper_term_frequency")
    write_table(docs.hashed_term_frequency(_terms(spark, data_dir), keep_empty=True), path)
    counted = spark.read.parquet(path)
    paper_count = counted.select(F.count_distinct("line_id")).first()[0]
    tf = counted.where(F.col("bucket").isNotNull())
    return tf, docs.inverse_document_frequency(tf, int(paper_count))


def inverse_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tf_and_idf(spark, data_dir)[1]


def tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    tf, idf = _tf_and_idf(spark, data_dir)
    return docs.tf_idf(tf, idf)


def top_abstract_terms(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    return docs.top_terms_by_papers(_terms(spark, data_dir), k)


def coauthor_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of authors with the number of papers that they wrote together; a paper listed twice is one."""
    record = lambda tag: F.try_element_at("record", F.lit(tag))
    papers = _records(spark, data_dir).select(
        F.get(record("I"), 0).alias("paper"), F.filter(record("N"), lambda name: name != "").alias("authors"))
    return docs.coauthors(papers.where("paper IS NOT NULL"))


# ---------------------------------------------------------------- clustering

def related_papers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every paper, up to ``k`` others with similar abstracts; a line listed twice is one paper."""
    lines = read_table(spark, data_dir, "paper_lines").groupBy("line").agg(F.min("line_id").alias("line_id"))
    terms = docs.remove_stop_words(docs.abstract_tokens(tagged_values(lines, "A", out="abstracts")))
    worded = terms.select("line_id", F.filter("terms", lambda t: t != "").alias("terms"))
    return related.related_papers(worded, k).withColumnRenamed("id", "line_id")


def _fit(spark: SparkSession, terms: DataFrame) -> PipelineModel:
    """Fit the document model to the given papers and save it in a folder of its own."""
    model = docs.fit_documents(terms, NUM_CLUSTERS, MAX_ITER, TOLERANCE, SEED)
    model.write().save(run_path(spark, "document_model"))
    return model


def cluster_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster papers into 30 groups by TF-IDF; write labels and ``cluster<TAB>n`` sizes.

    Fits and saves the model, writes ``(line_id, cluster)`` labels as a table and
    the cluster sizes as a report, and returns the labels read back.
    """
    terms = _terms(spark, data_dir)
    model = _fit(spark, terms)
    labels = docs.predict_documents(model, terms)
    base = run_path(spark, "document_clusters")
    write_table(labels, f"{base}/labels")
    written = spark.read.parquet(f"{base}/labels")
    sizes = written.groupBy("cluster").agg(F.count(F.lit(1)).alias("n")).orderBy("cluster")
    write_tsv(sizes, f"{base}/sizes", ["cluster", "n"], single_file=True)
    return written


def document_top_terms_per_cluster(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` terms that best describe each document cluster, from the labels that the clustering writes."""
    return docs.top_terms_per_cluster(_terms(spark, data_dir).join(cluster_documents(spark, data_dir), "line_id"), k)


def document_cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Papers per non-empty cluster of a model fitted to them."""
    terms = _terms(spark, data_dir)
    labels = docs.predict_documents(_fit(spark, terms), terms)
    return labels.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"))


def kmeans_fit_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the 30 document centres and return them as non-zero ``(cluster, bucket, value)``."""
    terms = _terms(spark, data_dir)
    model = _fit(spark, terms)
    labels = docs.predict_documents(model, terms)
    tf, idf = _tf_and_idf(spark, data_dir)
    return docs.centres_long(labels, docs.tf_idf(tf, idf))


def kmeans_predict_documents(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Label every paper with the nearest centre of the model saved at ``model_path``.

    Without a path, a model is first fitted to these papers.
    """
    terms = _terms(spark, data_dir)
    model = PipelineModel.load(model_path) if model_path else _fit(spark, terms)
    return docs.predict_documents(model, terms)


# ---------------------------------------------------------------- SQL statements

def _sql_list(words) -> str:
    return "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in words) + "]"


PAPERS_SQL = r"""
WITH paper_fields AS (
  SELECT line_id, list_filter(string_split(line, ','), lambda f: length(f) >= 2) AS fs FROM paper_lines
), records AS (
  SELECT line_id, fs,
         list_distinct_ordered AS tags
  FROM (SELECT line_id, fs,
               list_transform(list_filter(list_transform(fs, lambda f, i: {'t': substring(f, 1, 1), 'i': i}),
                                          lambda s: NOT list_contains(
                                            list_transform(list_slice(fs, 1, s.i - 1), lambda g: substring(g, 1, 1)), s.t)),
                              lambda s: s.t) AS list_distinct_ordered
        FROM paper_fields)
), record_maps AS (
  SELECT line_id,
         map(tags, list_transform(tags, lambda t: list_transform(
               list_filter(fs, lambda f: substring(f, 1, 1) = t), lambda f: lower(substring(f, 3))))) AS record,
         list_transform(list_filter(fs, lambda f: substring(f, 1, 1) = 'A'), lambda f: lower(substring(f, 3))) AS abstracts,
         list_contains(tags, 'A') AS has_abstract
  FROM records
), papers AS (
  SELECT line_id, record, abstracts,
         flatten(list_transform(abstracts, lambda a: string_split_regex(a, '[ ,.;()]'))) AS tokens
  FROM record_maps WHERE has_abstract
), paper_terms AS (
  SELECT line_id, record, abstracts, tokens,
         list_filter(tokens, lambda t: NOT list_contains(STOP_LIST, t)) AS terms
  FROM papers
), term_rows AS (
  SELECT line_id, unnest(terms) AS term FROM paper_terms
), bucket_rows AS (
  SELECT line_id, term,
         list_reduce(list_transform(range(1, length(term) + 1), lambda i: unicode(substring(term, i, 1))::BIGINT),
                     lambda h, c: CASE WHEN c < 65536 THEN (h * 31 + c) % 1048576
                                       ELSE (((h * 31 + 55296 + ((c - 65536) >> 10)) % 1048576) * 31
                                             + 56320 + ((c - 65536) & 1023)) % 1048576 END,
                     0::BIGINT)::INT AS bucket
  FROM term_rows
), tf AS (
  SELECT line_id, bucket, count(*)::BIGINT AS tf FROM bucket_rows GROUP BY line_id, bucket
), idf AS (
  SELECT bucket, count(*)::BIGINT AS df,
         ln(((SELECT count(*) FROM paper_terms) + 1)::DOUBLE / (count(*) + 1)::DOUBLE) AS idf
  FROM tf GROUP BY bucket
)
""".replace("STOP_LIST", _sql_list(STOP_WORDS))

SCAN_TAGGED_PAPERS_SQL = PAPERS_SQL + "SELECT line_id, record FROM record_maps"
PAPERS_WITH_ABSTRACT_SQL = PAPERS_SQL + "SELECT line_id, record FROM papers"
PAPER_ABSTRACTS_SQL = PAPERS_SQL + "SELECT line_id, abstracts FROM papers"
ABSTRACT_TOKENS_SQL = PAPERS_SQL + "SELECT line_id, tokens FROM papers"
ABSTRACT_TERMS_SQL = PAPERS_SQL + "SELECT line_id, terms FROM paper_terms"
HASHED_TERM_FREQUENCY_SQL = PAPERS_SQL + "SELECT line_id, bucket, tf FROM tf"
INVERSE_DOCUMENT_FREQUENCY_SQL = PAPERS_SQL + "SELECT bucket, df, idf FROM idf"
TF_IDF_SQL = PAPERS_SQL + """
SELECT tf.line_id, tf.bucket, tf.tf * idf.idf AS weight FROM tf JOIN idf ON tf.bucket = idf.bucket"""
TOP_ABSTRACT_TERMS_SQL = PAPERS_SQL + """
SELECT term, count(DISTINCT line_id)::BIGINT AS df FROM term_rows GROUP BY term
ORDER BY df DESC, term COLLATE "C" ASC LIMIT 100"""
COAUTHOR_NETWORK_SQL = PAPERS_SQL + """, authors AS (
  SELECT DISTINCT paper, unnest(names) AS author, line_id FROM (
    SELECT line_id, list_transform(list_filter(fs, lambda f: f[1] = 'I'), lambda f: lower(substring(f, 3)))[1] AS paper,
           list_transform(list_filter(fs, lambda f: f[1] = 'N'), lambda f: lower(substring(f, 3))) AS names
    FROM paper_fields)
  WHERE paper IS NOT NULL
)
SELECT a.author AS author_a, b.author AS author_b, count(DISTINCT a.paper)::BIGINT AS papers
FROM authors a JOIN authors b ON a.line_id = b.line_id AND a.author < b.author
WHERE a.author <> '' GROUP BY ALL"""
