"""Named Parquet tables inside a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, spread: bool = True) -> DataFrame:
    """Read the table ``name`` of ``data_dir``; column pruning and filters reach the scan.

    With ``spread``, a table of one small file is dealt round-robin over the
    cores, so that the parsing that follows runs in parallel.  Tables of several
    files are never shuffled.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    return spread_partitions(df) if spread and len(df.inputFiles()) == 1 else df


def spread_partitions(df: DataFrame) -> DataFrame:
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files as one row per line, in a ``value`` column."""
    return spark.read.text(path)
