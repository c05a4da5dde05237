"""Writers for tab-separated reports, coordinate files and tables.

Reports are written with the text writer: no header, no quoting and no
escaping, nulls as empty fields, one part file per partition.  Every writer
overwrites its target folder, so a rerun replaces the previous output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmine.config import run_path


def tsv_line(*cols) -> F.Column:
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols]
    return F.concat_ws("\t", *parts).alias("value")


def write_tsv(df: DataFrame, path: str, columns: list[str] | None = None,
              single_file: bool = False) -> None:
    """Write ``columns`` of ``df`` as tab-separated lines in ``path``.

    Rows keep the order of their partitions, so a sorted DataFrame gives part
    files that concatenate in order.  ``single_file`` is for bounded results
    such as a top-k report.
    """
    columns = columns or df.columns
    out = df.select(tsv_line(*columns))
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").text(path)


def read_tsv(spark: SparkSession, path: str, schema: T.StructType,
             empty_as_null: tuple[str, ...] = ()) -> DataFrame:
    """Read a report written by :func:`write_tsv` back into typed columns.

    The first column may itself hold tabs; the others are split off the end.
    Empty fields become null for numeric columns and for ``empty_as_null``.
    """
    struct = schema
    n = len(struct.fields)
    pattern = "(?s)^(.*)" + r"\t([^\t]*)" * (n - 1) + "$"
    lines = read_lines(spark, path)
    cols = []
    for i, f in enumerate(struct.fields, start=1):
        raw = F.regexp_extract("value", pattern, i)
        if isinstance(f.dataType, T.StringType):
            val = F.when(raw != "", raw) if f.name in empty_as_null else raw
        else:
            val = F.when(raw != "", raw).cast(f.dataType)
        cols.append(val.alias(f.name))
    return lines.select(*cols)


def write_report(df: DataFrame, path: str, single_file: bool = False) -> DataFrame:
    """Write ``df`` as a table and as a tab-separated report beside it; return the table."""
    table = df.coalesce(1) if single_file else df
    write_table(table, f"{path}/table")
    written = df.sparkSession.read.parquet(f"{path}/table")
    write_tsv(written, f"{path}/report", single_file=single_file)
    return written


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a written text folder; only ``\\n`` ends a line, as the writer wrote them."""
    return spark.read.option("lineSep", "\n").text(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new folder of ``job`` and read back.

    For the rounds of iterated jobs.  The plan starts afresh, as after a checkpoint, and Spark knows
    the table's true size; after a checkpoint it goes on multiplying estimates from round to
    round, until planning takes longer than running.
    """
    path = run_path(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def coordinate_rows(centroids: DataFrame, vector: str = "centroid",
                    keys: tuple[str, ...] = ("cluster",)) -> DataFrame:
    """One row per vector element: ``keys``, ``dim`` (0-based) and ``value``."""
    return centroids.select(*keys, F.posexplode(vector).alias("dim", "value")) \
        .withColumn("dim", F.col("dim").cast("int"))


def write_centroids(centroids: DataFrame, path: str, vector: str = "centroid",
                    keys: tuple[str, ...] = ("k", "cluster"), partition_by: str = "k") -> None:
    """Write centroid sets as one row per coordinate, partitioned by ``partition_by``."""
    rows = coordinate_rows(centroids, vector, keys)
    write_table(rows, path, [partition_by])


def write_coordinate_lines(centroids: DataFrame, path: str, vector: str = "centroid") -> None:
    """Write ``cluster<TAB>value`` per coordinate, clusters in order, as one file.

    Centroid sets hold k rows, so a single ordered file is bounded by k x dim.
    """
    rows = coordinate_rows(centroids, vector).orderBy("cluster", "dim")
    write_tsv(rows, path, ["cluster", "value"], single_file=True)
