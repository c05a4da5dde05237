"""Grouping, ranking, sampling and numbering.

All grouped counts and sums are written so that Spark aggregates partially on
the map side: a hot key (one user or hashtag holding a large share of rows)
reaches the shuffle as one partial row per task, never as a whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparkmine.config import ensure_checkpoint_dir


def count_by_key(df: DataFrame, key: str, out: str = "n") -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(out))


def sum_by_key(df: DataFrame, key: str, value: str, out: str = "total") -> DataFrame:
    """Grouped sum as BIGINT; nulls are skipped and an all-null group sums to null."""
    return df.groupBy(key).agg(F.sum(F.col(value).cast("long")).alias(out))


def computed_once(df: DataFrame, column: str) -> DataFrame:
    """``df`` with ``column`` worked out once per row, whatever is done with it later.

    Spark copies an expression into each filter that uses it, and there evaluates every use anew.  It
    never does that with what a generator returns.
    """
    return df.select(*[F.explode(F.array(c)).alias(c) if c == column else c for c in df.columns])


def top_k(df: DataFrame, by: str, k: int, tie_break: str | list[str]) -> DataFrame:
    """The ``k`` rows with the largest ``by``, ties broken by ascending ``tie_break``.

    Planned as a bounded per-task heap (TakeOrderedAndProject), not a full sort.
    """
    ties = [tie_break] if isinstance(tie_break, str) else list(tie_break)
    return df.orderBy(F.col(by).desc(), *[F.col(t).asc() for t in ties]).limit(k)


def sort_rows(df: DataFrame, by: str | list[str], ascending: bool = True) -> DataFrame:
    return df.orderBy(by, ascending=ascending)


def seeded_rank(key: str | Column, seed: int, salt: str = "") -> Column:
    """A repeatable pseudo-random order over ``key``, independent of partitioning."""
    k = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(F.lit(f"{seed}:{salt}:"), k.cast("string")))


def sample_rows(df: DataFrame, n: int, key: str, seed: int, salt: str = "") -> DataFrame:
    """Exactly ``min(n, count)`` rows drawn without replacement, repeatably for ``seed``.

    Each row gets a hash of the seed and its key; the ``n`` smallest win.  Every
    row has the same chance, and the draw does not depend on how the data is
    partitioned.
    """
    return (df.withColumn("_rank", seeded_rank(key, seed, salt))
              .orderBy("_rank", key).limit(n).drop("_rank"))


def cache_compact(df: DataFrame, rows_per_partition: int) -> tuple[DataFrame, DataFrame, int]:
    """Cache ``df`` for repeated passes, with about ``rows_per_partition`` rows per task.

    Iterative jobs pay a scheduling cost per task on every pass, so a small
    input is packed into fewer partitions; a large input keeps its own.
    Returns the DataFrame to iterate over, the cached one to release
    afterwards, and the row count.
    """
    from pyspark import StorageLevel

    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    rows = cached.count()
    parts = cached.rdd.getNumPartitions()
    wanted = max(1, -(-rows // rows_per_partition))
    return (cached.coalesce(wanted) if wanted < parts else cached), cached, rows


def with_row_index(df: DataFrame, order_by: str, out: str = "row_index",
                   num_partitions: int | None = None) -> DataFrame:
    """Add a dense 0-based number in ``order_by`` order, without a single-partition window.

    The rows are range-partitioned and sorted, then checkpointed so that every
    row keeps its partition and position.  Per-partition counts (one row per
    partition) are prefix-summed and joined back by partition.
    """
    spark: SparkSession = df.sparkSession
    ensure_checkpoint_dir(spark)
    # Without a number, Spark deals as many partitions as the data needs, up to its shuffle setting.
    ranged = (df.repartitionByRange(*[num_partitions] if num_partitions else [], order_by)
                .sortWithinPartitions(order_by)
                .withColumn("_pos", F.monotonically_increasing_id())
                .checkpoint())
    low_bits = (1 << 33) - 1
    ranged = (ranged.withColumn("_part", F.shiftright("_pos", 33))
                    .withColumn("_pos", F.col("_pos").bitwiseAND(low_bits)))
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a single-partition window over it is bounded.
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"))
    return (ranged.join(F.broadcast(offsets), "_part")
                  .withColumn(out, F.col("_offset") + F.col("_pos"))
                  .drop("_part", "_pos", "_offset"))


def with_rank_in_group(df: DataFrame, group: str, order: list[str | Column], out: str = "rank") -> DataFrame:
    """Add each row's place in its ``group``, from 1 in ``order``; a group may be spread over many tasks."""
    indexed = with_row_index(df.withColumn("_order", F.struct(group, *order)), "_order", out="_index").drop("_order")
    first = indexed.groupBy(group).agg(F.min("_index").alias("_first"))
    return indexed.join(first, group).withColumn(out, F.col("_index") - F.col("_first") + 1).drop("_index", "_first")


def spread_join(left: DataFrame, right: DataFrame, key: str, rows: int = 1000, tasks: int | None = None) -> DataFrame:
    """The inner join on ``key`` of two tables without nulls there, for keys with very many pairs.

    The ``left`` rows of a key are dealt into blocks of about ``rows`` and its ``right`` rows are sent to each
    of them, so the pairs of a frequent key come from many tasks.  Spark sizes tasks by what they read; give
    the number of ``tasks`` where they make far more than that.
    """
    blocks = left.groupBy(key).agg(F.ceil(F.count("*") / rows).cast("long").alias("_blocks")).where("_blocks > 1")
    dealt = left.join(blocks, key, "left").withColumn(
        "_block", F.coalesce(F.pmod(F.xxhash64(*left.columns), F.col("_blocks")), F.lit(0))).drop("_blocks")
    last = F.coalesce(F.col("_blocks") - 1, F.lit(0))
    sent = right.join(blocks, key, "left").withColumn(
        "_block", F.explode(F.sequence(F.lit(0).cast("long"), last))).drop("_blocks")
    if tasks:
        dealt, sent = (side.repartition(tasks, key, "_block") for side in (dealt, sent))
    return dealt.join(sent, [key, "_block"]).drop("_block")
