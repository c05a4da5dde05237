"""Bounded-memory approximations: frequent items, distinct counts and quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_items(df: DataFrame, value: str, k: int = 100, capacity: int = 10000) -> DataFrame:
    """Estimated counts ``(value, n)`` of the ``k`` most frequent values of a column.

    Spark merges sketches of at most ``capacity`` counters, whatever the skew.
    """
    top = df.where(F.col(value).isNotNull()).agg(F.expr(f"approx_top_k(`{value}`, {k}, {capacity})").alias("top"))
    return top.select(F.explode("top").alias("t")).select(F.col("t.item").alias(value), F.col("t.count").alias("n"))


def approx_distinct(df: DataFrame, value: str, relative_error: float = 0.005,
                    out: str = "n") -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct ``value`` (one row)."""
    return df.agg(F.approx_count_distinct(value, rsd=relative_error).alias(out))


def approx_quantiles(df: DataFrame, value: str, quantiles: list[float],
                     accuracy: int = 10000) -> DataFrame:
    """One row per quantile: ``quantile`` and ``value`` from a Greenwald-Khanna summary.

    The rank error is at most 1 / ``accuracy`` of the row count.
    """
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    est = F.percentile_approx(value, qs, accuracy)
    return (df.agg(est.alias("v"))
              .select(F.posexplode("v").alias("i", "value"))
              .select(F.get(qs, F.col("i")).alias("quantile"), "value"))
