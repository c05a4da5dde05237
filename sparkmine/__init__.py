"""sparkmine: social, graph and text analytics as Spark DataFrame jobs.

The package is organised by layer:

* ``sources``   – readers that turn raw landed text lines into typed DataFrames,
                  and writers for reports and tables.
* ``functions`` – column expressions (quote-aware splitting, strict integer
                  parsing, string hashing, distances) shared by the operators.
* ``operators`` – DataFrame-to-DataFrame building blocks: counting, ranking,
                  graph triangles, Lloyd k-means, TF-IDF, sketches.
* ``plans``     – end-to-end jobs that read named tables from a folder, run the
                  operators and write their reports.
* ``streaming`` – Structured Streaming versions of the feed jobs.
"""

__version__ = "0.1.0"
