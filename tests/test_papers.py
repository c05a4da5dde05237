"""Paper parsing and TF-IDF on hand-made records; document clustering checks."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F
from sparkmine.plans import papers as paper_jobs
from sparkmine.sources.papers import keep_tagged, scan_tagged_records

# Made-up records: authors, an abstract cut by a comma, an abstract of stop
# words only and a record without an abstract.
PAPER_LINES = ["I:1,N:Ann,N:Bo,A:The cell (cell) gene.", "I:2,A:Cell 10, then die",
               "I:3,A:the of", "I:4,N:Cy", ",x,,A"]


def _papers(spark):
    lines = spark.createDataFrame([(i + 1, line) for i, line in enumerate(PAPER_LINES)],
                                  "line_id long, line string")
    return scan_tagged_records(lines)


def test_tagged_records_fixture(spark):
    records = {r["line_id"]: r["record"] for r in _papers(spark).collect()}
    assert records[1] == {"I": ["1"], "N": ["ann", "bo"], "A": ["the cell (cell) gene."]}
    assert records[2] == {"I": ["2"], "A": ["cell 10"], " ": ["hen die"]}
    assert records[5] == {}
    kept = sorted(r["line_id"] for r in keep_tagged(_papers(spark)).collect())
    assert kept == [1, 2, 3]


def test_document_clustering_checks(spark, sf0001):
    labels = paper_jobs.cluster_documents(spark, sf0001)
    rows = labels.collect()
    papers = paper_jobs.papers_with_abstract(spark, sf0001).count()
    assert len(rows) == papers and all(0 <= r["cluster"] < 30 for r in rows)
    again = paper_jobs.kmeans_predict_documents(spark, sf0001)
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in rows)
    sizes = paper_jobs.document_cluster_sizes(spark, sf0001).collect()
    assert sum(r["n"] for r in sizes) == papers and len(sizes) <= 30

    # With each cluster's mean vector, at most 1% of papers have a strictly nearer other mean.
    weights = paper_jobs.tf_idf(spark, sf0001).toPandas()
    label = {r["line_id"]: r["cluster"] for r in rows}
    buckets = {b: i for i, b in enumerate(sorted(weights["bucket"].unique()))}
    ids = sorted(label)
    index = {p: i for i, p in enumerate(ids)}
    x = np.zeros((len(ids), len(buckets)))
    for p, b, w in weights[["line_id", "bucket", "weight"]].itertuples(index=False):
        x[index[p], buckets[b]] = w
    clusters = sorted(set(label.values()))
    means = {c: x[[index[p] for p in ids if label[p] == c]].mean(axis=0) for c in clusters}
    nearer = 0
    for p in ids:
        own = np.linalg.norm(x[index[p]] - means[label[p]])
        if any(np.linalg.norm(x[index[p]] - m) < own - 1e-12 for c, m in means.items() if c != label[p]):
            nearer += 1
    assert nearer <= 0.01 * len(ids)

    centres = paper_jobs.kmeans_fit_documents(spark, sf0001)
    assert centres.where(F.col("value") == 0).count() == 0
    per_cluster = {}
    for r in centres.collect():
        per_cluster.setdefault(r["cluster"], {})[r["bucket"]] = r["value"]
    signatures = {tuple(sorted(v.items())) for v in per_cluster.values()}
    assert len(signatures) == len(per_cluster)
