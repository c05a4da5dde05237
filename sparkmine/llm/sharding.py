"""Even shards that keep linked documents together, by balanced label propagation.

A group that fills whole shards gets these for itself; its rest is a group like others.
All other documents start on the remaining shards by a hash of their ids.  In each round, documents of a
group ask to move to the shard that holds most of the group, and each shard
lets in no more of them than it has room for.  A last step evens out the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmine.config import ensure_checkpoint_dir
from sparkmine.sources.tables import read_table

SHARDS = 16
ROUNDS = 3
#: Rows of a shard are numbered in so many cells of each kind of document, squared.
CELLS = 64
#: Share of its size by which a shard may outgrow its quota until the last step.
SLACK = 0.1


def assign_shards(docs: DataFrame, key: str, group: str, shards: int = SHARDS,
                  rounds: int = ROUNDS) -> DataFrame:
    """``docs`` with a ``shard`` and a gapless ``slot`` in it; shard sizes differ by one row at most.

    Documents with the same ``group`` are linked; those with a null group are linked with none.
    Groups larger than a shard are split over as few shards as can hold them, but for a few rows that
    even out the sizes.  Repeated rows are placed like different ones.
    Columns called ``shard`` or ``slot`` are replaced.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    # The caller's columns travel inside one, so that none can clash with those used here.
    others = [c for c in docs.columns if c not in ("shard", "slot")]
    placed = docs.select(F.struct(*others).alias("row"), F.col(key).alias("key"), F.col(group).alias("group")).checkpoint()
    key, group = "key", "group"
    total = placed.count()
    placed = _start(placed, key, group, shards, total)
    for step in range(rounds):
        asked = _wishes(placed, group)
        asks = F.col("wish") != F.col("shard")
        flows = asked.groupBy("shard", "wish").agg(F.count("*").alias("n"))
        out = flows.groupBy("shard").agg(F.sum("n").alias("size"),
                                         F.sum(F.when(asks, F.col("n")).otherwise(0)).alias("leaving"))
        into = flows.where(asks).groupBy(F.col("wish").alias("to")).agg(F.sum("n").alias("coming"))
        room = (into.join(out, F.col("to") == F.col("shard"), "left").select(
            F.col("to").alias("wish"),
            ((total / shards * (1 + SLACK) - F.coalesce("size", F.lit(0)) + F.coalesce("leaving", F.lit(0)))
             / F.col("coming")).alias("share")))
        chance = F.pmod(F.xxhash64(key, F.lit(step)), 1 << 20) / float(1 << 20)
        placed = asked.join(F.broadcast(room), "wish", "left").withColumn(
            "shard", F.when(asks & (chance < F.col("share")), F.col("wish")).otherwise(F.col("shard"))
        ).drop("wish", "share").checkpoint()
    return _even_out(placed, key, group, shards, total).select("row.*", "shard", "slot")


def _start(placed: DataFrame, key: str, group: str, shards: int, total: int) -> DataFrame:
    """The first ``shard`` of each row; a ``group`` larger than a shard becomes parts of a shard's size and a rest."""
    sizes = placed.where(F.col(group).isNotNull()).groupBy(F.col(group).alias("of")).agg(F.count("*").alias("n"))
    # At most as many groups as there are shards fill one.
    large = (sizes.where(F.col("n") * shards > total)
             .select("of", (F.col("n") * shards / total).alias("needs")).withColumn("whole", F.floor("needs")))
    before = Window.orderBy("whole", F.xxhash64("of"), "of").rowsBetween(Window.unboundedPreceding, -1)
    large = large.withColumn("first", F.coalesce(F.sum("whole").over(before), F.lit(0))).checkpoint()
    taken = large.agg(F.coalesce(F.sum("whole"), F.lit(0))).first()[0]
    place = F.pmod(F.xxhash64(key, F.lit("part")), 1 << 30) / float(1 << 30)
    part = F.floor(place * F.col("needs"))
    others = taken + F.pmod(F.xxhash64(key), max(shards - taken, 1))
    return (placed.join(F.broadcast(large), F.col(group) == F.col("of"), "left")
            .withColumn("shard", F.when(part < F.col("whole"), F.col("first") + part).otherwise(others).cast("int"))
            .withColumn(group, F.when(F.col(group).isNotNull(), F.struct(group, part.alias("part"))))
            .drop("of", "needs", "whole", "first"))


def _wishes(placed: DataFrame, group: str) -> DataFrame:
    """Each row with the shard that holds most of its group as its ``wish``; rows without links wish to stay."""
    held = (placed.where(F.col(group).isNotNull()).groupBy(F.col(group).alias("of"), "shard")
            .agg(F.count("*").alias("n")))
    most = held.groupBy("of").agg(
        F.max_by("shard", F.struct("n", F.xxhash64("of", "shard"))).alias("most"), F.sum("n").alias("n"))
    return (placed.join(most.where("n > 1").select("of", "most"), F.col(group) == F.col("of"), "left")
            .withColumn("wish", F.coalesce("most", "shard")).drop("of", "most"))


def _even_out(placed: DataFrame, key: str, group: str, shards: int, total: int) -> DataFrame:
    """Number the rows of each shard and give those beyond its quota to shards with room."""
    def cell(column: Column) -> Column:
        return F.pmod(F.xxhash64(column), CELLS)

    # Rows beyond the quota are the last ones, unlinked if there are any.
    placed = placed.withColumn("cell", F.struct(F.col(group).isNull().alias("free"),
                                                cell(F.col(group)).alias("g"),
                                                cell(F.col(key)).alias("k")))
    cells = placed.groupBy("shard", "cell").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = cells.select("shard", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("shard", "cell").orderBy(group, key)
    numbered = (placed.withColumn("slot", F.row_number().over(inside) - 1)
                .join(offsets, ["shard", "cell"]).withColumn("slot", F.col("slot") + F.col("offset"))
                .drop("offset", "cell"))

    sizes = dict(cells.groupBy("shard").agg(F.sum("n")).collect())
    quotas = [total // shards + (s < total % shards) for s in range(shards)]
    extra_before, room_before, moves = {}, 0, []
    extra = 0
    for s in range(shards):
        size = sizes.get(s, 0)
        extra_before[s] = extra
        extra += max(0, size - quotas[s])
        if size < quotas[s]:
            moves.append((room_before, room_before + quotas[s] - size, s, size))
            room_before += quotas[s] - size
    quota = F.element_at(F.lit(quotas), F.col("shard") + 1)
    position = F.element_at(F.lit([extra_before[s] for s in range(shards)]), F.col("shard") + 1)
    position = position + F.col("slot") - quota
    stays = F.col("slot") < quota
    shard, slot = F.col("shard"), F.col("slot")
    for first, end, to, size in moves:
        here = ~stays & (position >= first) & (position < end)
        shard = F.when(here, F.lit(to)).otherwise(shard)
        slot = F.when(here, position - first + size).otherwise(slot)
    return numbered.select(*[c for c in numbered.columns if c not in ("shard", "slot")],
                           shard.cast("int").alias("shard"), slot.cast("long").alias("slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents spread over shards of equal row counts, with equal texts on the same shard where they fit."""
    text = F.col("text").cast("binary")
    docs = read_table(spark, data_dir, "documents", spread=False).select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.coalesce(F.crc32(text), F.lit(0)).cast("long").alias("text_crc32"),
        F.when(F.col("text").isNotNull(), F.xxhash64("text", F.crc32(text))).alias("same_text"))
    return assign_shards(docs, "doc_id", "same_text").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
