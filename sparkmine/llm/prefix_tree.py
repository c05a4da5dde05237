"""The tree of beginnings that conversations share, with totals for every subtree.

A node stands for one sequence of first turns, and its members are the conversations that
start with it.  What a subtree adds up to is found by parallel tree contraction: each round
rakes off all leaves and takes every other node out of chains without branches, so even a
conversation of thousands of turns needs few rounds.  Then the rounds are undone in
reverse order, and every node that was taken out gets its total from the one below it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmine.config import ensure_checkpoint_dir
from sparkmine.sources.sinks import stored

#: Characters of a text that decide which task sorts it; texts that agree so far meet in one task.
_SORT_CHARACTERS = 64
_WORDS = r"[^\x20\x09-\x0D]+"


def _in_order(turns: DataFrame, *columns: str | Column) -> DataFrame:
    """``columns`` of all turns in order of conversation and turn, with a rising ``_place``.

    A conversation may be spread over several tasks.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    clean = turns.where("conv_id IS NOT NULL").withColumns(
        {c: F.coalesce(c, F.lit("")) for c in ("role", "text")})
    dealt = clean.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, _SORT_CHARACTERS))
    return (dealt.sortWithinPartitions("conv_id", "turn", "role", "text")
            .select("conv_id", *columns, F.monotonically_increasing_id().alias("_place")).checkpoint())


def _running(rows: DataFrame, fold: Callable, join: Callable, **values: Column) -> DataFrame:
    """``rows`` of :func:`_in_order` with running totals of ``values`` within each conversation.

    Every task adds up its own rows; a conversation that goes on from earlier tasks, one
    per task at most, starts from their totals.
    """
    rows = rows.withColumn("_task", F.shiftright("_place", 33)).withColumns({f"_{n}": v for n, v in values.items()})
    ends = rows.groupBy("_task").agg(F.array_distinct(F.array(F.min("conv_id"), F.max("conv_id"))).alias("ends"))
    spread = ends.select(F.explode("ends").alias("conv_id")).groupBy("conv_id").count().where("count > 1")
    totals = (rows.join(F.broadcast(spread.select("conv_id")), "conv_id")
              .groupBy("conv_id", "_task").agg(*[fold(f"_{n}").alias(f"_{n}") for n in values]))
    earlier = Window.partitionBy("conv_id").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select("conv_id", "_task", *[fold(f"_{n}").over(earlier).alias(f"_{n}_before") for n in values])
    so_far = Window.partitionBy("conv_id", "_task").orderBy("_place").rowsBetween(Window.unboundedPreceding, 0)
    summed = rows.join(F.broadcast(before), ["conv_id", "_task"], "left").withColumns(
        {n: join(fold(f"_{n}").over(so_far), F.coalesce(f"_{n}_before", F.lit(0))) for n in values})
    return summed.drop("_task", *[f"_{n}" for n in values], *[f"_{n}_before" for n in values])


def _counted(rows: DataFrame) -> DataFrame:
    return _running(rows, F.sum, lambda a, b: a + b, position=F.lit(1).cast("long"))


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``role``, ``text`` and ``position``, from 1 within each conversation.

    Turns are ordered by ``turn`` (null first), then by role and text; null roles and texts are
    empty, repeated rows are turns of their own, and rows without a ``conv_id`` are left out.
    """
    return _counted(_in_order(turns, "role", "text")).drop("_place")


def shared_beginnings(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Every node of the tree of first turns, and the node at which each conversation ends; both checkpointed.

    ``turns`` has ``conv_id`` (a whole number), ``turn``, ``role`` and ``text``, read as in
    :func:`numbered_turns`; ``conversations`` may name more ids, of conversations without turns.
    A node is known by its smallest member ``conv_id`` and its ``depth``.  It has its parent's
    ``parent_conv_id`` (null for the root), ``n_convs`` members, ``n_words`` in its last
    text, and 128 bits, ``a`` and ``b``, that stand for its turns; the second table has ``conv_id``
    and the ``depth``, ``a`` and ``b`` of its last node.  Without conversations there are no
    nodes, not even a root.
    """
    words = F.size(F.regexp_extract_all("text", F.lit(f"({_WORDS})"), 1)).cast("long")
    placed = _counted(_in_order(turns, words.alias("n_words"), *[
        F.xxhash64(F.lit(seed), "role", "text").alias(name) for name, seed in (("x", 1), ("y", 2))]))
    placed = placed.withColumns({"x": F.xxhash64("x", "position"), "y": F.xxhash64("y", "position")})
    # A set of numbered turns is a sequence, so the order of adding them up doesn't matter.
    path = _running(placed, F.bit_xor, lambda a, b: a.bitwiseXOR(b), a=F.col("x"), b=F.col("y"))
    path = path.select("conv_id", F.col("position").alias("depth"), "a", "b", "n_words",
                       F.col("a").bitwiseXOR(F.col("x")).alias("up_a"), F.col("b").bitwiseXOR(F.col("y")).alias("up_b"))
    known = path.select("conv_id").distinct()
    if conversations is not None:
        known = known.union(conversations.select(F.col("conv_id").cast("long")).where("conv_id IS NOT NULL")).distinct()
    none = F.lit(0).cast("long")
    roots = known.select("conv_id", *[none.alias(c) for c in path.columns[1:]])
    path = path.union(roots).checkpoint()

    nodes = path.groupBy("depth", "a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        *[F.max(c).alias(c) for c in ("n_words", "up_a", "up_b")]).checkpoint()
    up = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"),
                      F.col("conv_id").alias("parent_conv_id"))
    below = nodes.where("depth > 0").join(up, ["depth", "up_a", "up_b"])
    last = path.groupBy("conv_id").agg(F.max(F.struct("depth", "a", "b")).alias("last")).select("conv_id", "last.*")
    return (below.unionByName(nodes.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long")))
            .drop("up_a", "up_b").checkpoint(), last.checkpoint())


def digests_of_ends(nodes: DataFrame, last: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each node, ascending and joined by commas.

    One node may end very many conversations.  Tasks join the ids of their range into texts first,
    and the digest then runs over these texts in order, holding one at a time.
    """
    ends = last.join(nodes.select("depth", "a", "b", F.col("conv_id").alias("node")), ["depth", "a", "b"])
    dealt = ends.repartitionByRange("node", "depth", "conv_id").withColumn("_task", F.spark_partition_id())
    joined = dealt.groupBy("node", "depth", "_task").agg(F.array_sort(F.collect_list("conv_id")).alias("ids"))
    texts = joined.select("node", "depth", "_task", F.concat_ws(",", F.col("ids").cast("array<string>")).alias("ids"))
    ordered = texts.repartition("node", "depth").sortWithinPartitions("node", "depth", "_task")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, running, done = None, None, []
        for batch in batches:
            for node, depth, ids in zip(*(batch.column(i).to_pylist() for i in (0, 1, 3))):
                if (node, depth) == at:
                    running.update(b"," + ids.encode())
                    continue
                if at:
                    done.append((*at, running.hexdigest()))
                at, running = (node, depth), hashlib.sha256(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["conv_id", "depth", "ends_sha256"])
                done = []
        if at:
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*at, running.hexdigest())],
                                             ["conv_id", "depth", "ends_sha256"])

    return ordered.mapInArrow(digest, "conv_id long, depth long, ends_sha256 string")


def subtree_totals(nodes: DataFrame, **values: Column) -> DataFrame:
    """``nodes`` with ``n_children`` and, for each of ``values``, its total over the node's subtree.

    A node is known by ``conv_id`` and ``depth``, its parent by ``parent_conv_id`` and a depth one
    less.  ``values`` are whole numbers, which may use ``n_children``.
    """
    link = F.struct(F.col("parent_conv_id").alias("c"), (F.col("depth") - 1).alias("d"))
    own = nodes.withColumn("id", F.struct(F.col("conv_id").alias("c"), F.col("depth").alias("d")))
    own = own.withColumn("up", F.when(F.col("parent_conv_id").isNotNull(), link))
    children = own.where("up IS NOT NULL").groupBy(F.col("up").alias("id")).agg(
        F.count("*").alias("n_children"), F.bit_xor("id.c").alias("kid_c"), F.bit_xor("id.d").alias("kid_d"))
    own = stored(own.join(children, "id", "left").fillna(0, ["n_children", "kid_c", "kid_d"]), "prefix_tree")

    # ``here`` adds up what has been taken out below a node, ``link`` what has been taken out
    # between it and its parent.  The exclusive or of the children's ids is the last one's id.
    names = list(values)
    tree = own.select("id", "up", F.col("n_children").alias("kids"), "kid_c", "kid_d",
                      *[v.cast("long").alias(f"here_{n}") for n, v in values.items()],
                      *[F.lit(0).cast("long").alias(f"link_{n}") for n in names])
    deepest = own.agg(F.max("depth")).first()[0] or 0
    rounds = []
    while not tree.isEmpty():
        chosen = _every_other(tree, len(rounds), deepest, names)
        rounds.append((tree, chosen))
        tree = stored(_contracted(tree, chosen, names), "prefix_tree")

    totals = None
    for tree, chosen in reversed(rounds):
        known = tree.where("kids = 0").select("id", *[F.col(f"here_{n}").alias(n) for n in names])
        if totals is not None:
            passed = chosen.join(totals.withColumnRenamed("id", "kid"), "kid")
            known = known.union(totals).union(passed.select(
                "id", *[(F.col(n) + F.col(f"here_{n}") + F.col(f"kid_link_{n}")).alias(n) for n in names]))
        totals = stored(known, "prefix_tree")
    own = own.drop("up", "kid_c", "kid_d")
    return (own if totals is None else own.drop(*names).join(totals, "id")).drop("id")


def _every_other(tree: DataFrame, turn: int, deepest: int, names: list[str]) -> DataFrame:
    """Nodes with one child and a parent to take out in this round, no two of them next to each other.

    In a chain that nothing has joined, depths differ in bit ``turn`` from node to node, so half
    of it goes; once depths have no more bits, a hash of the node decides.
    """
    bit = F.shiftright("id.d", turn) if turn < deepest.bit_length() else F.xxhash64(F.lit(turn), "id.c", "id.d")
    marked = tree.withColumn("out", (F.col("kids") == 1) & F.col("up").isNotNull() & (bit.bitwiseAND(1) == 1))
    kid = F.struct(F.col("kid_c").alias("c"), F.col("kid_d").alias("d"))
    above = marked.where("out").select("id", "up", kid.alias("kid"), *[f"{p}_{n}" for n in names for p in ("here", "link")])
    below = marked.where("kids > 0 AND NOT out").select(
        F.col("id").alias("kid"), *[F.col(f"link_{n}").alias(f"kid_link_{n}") for n in names])
    return above.join(below, "kid")


def _contracted(tree: DataFrame, chosen: DataFrame, names: list[str]) -> DataFrame:
    """``tree`` without its leaves and the ``chosen`` nodes, whose totals stay with their neighbours."""
    none, no_link = F.lit(0).cast("long"), F.lit(None).cast("struct<c: bigint, d: bigint>")

    def change(rows: DataFrame, target: str, **given: Column) -> DataFrame:
        first = {"gone": none, "new_up": no_link, "less": none, "flip_c": none, "flip_d": none}
        first |= {f"add_{p}_{n}": none for n in names for p in ("here", "link")}
        return rows.select(F.col(target).alias("id"), *[c.alias(k) for k, c in (first | given).items()])

    leaves = tree.where("kids = 0 AND up IS NOT NULL")
    changes = change(leaves, "up", less=F.lit(1).cast("long"), flip_c=F.col("id.c"), flip_d=F.col("id.d"),
                     **{f"add_here_{n}": F.col(f"here_{n}") + F.col(f"link_{n}") for n in names})
    changes = changes.union(change(chosen, "id", gone=F.lit(1).cast("long")))
    changes = changes.union(change(chosen, "up", flip_c=F.col("id.c").bitwiseXOR(F.col("kid.c")),
                                   flip_d=F.col("id.d").bitwiseXOR(F.col("kid.d"))))
    changes = changes.union(change(chosen, "kid", new_up=F.col("up"), **{
        f"add_link_{n}": F.col(f"here_{n}") + F.col(f"link_{n}") for n in names}))
    sums = ["gone", "less", *[f"add_{p}_{n}" for n in names for p in ("here", "link")]]
    merged = changes.groupBy("id").agg(*[F.sum(c).alias(c) for c in sums], F.max("new_up").alias("new_up"),
                                       *[F.bit_xor(c).alias(c) for c in ("flip_c", "flip_d")])
    left = tree.where("kids > 0").join(merged, "id", "left").where("coalesce(gone, 0) = 0")
    plus = lambda c, d: (F.col(c) + F.coalesce(d, none)).alias(c)
    return left.select(
        "id", F.coalesce("new_up", "up").alias("up"), (F.col("kids") - F.coalesce("less", none)).alias("kids"),
        *[F.col(f"kid_{x}").bitwiseXOR(F.coalesce(f"flip_{x}", none)).alias(f"kid_{x}") for x in ("c", "d")],
        *[plus(f"here_{n}", f"add_here_{n}") for n in names], *[plus(f"link_{n}", f"add_link_{n}") for n in names])


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of :func:`shared_beginnings` with what each subtree adds up to.

    ``n_children`` nodes follow directly, ``n_leaves`` nodes of the subtree have none, and
    ``saved_tokens`` words needn't be read again if what members share is read once.
    ``ends_sha256`` is the SHA-256 digest of the ids of the members that end there.
    """
    nodes, last = shared_beginnings(turns, conversations)
    totals = subtree_totals(nodes, n_leaves=F.when(F.col("n_children") == 0, 1).otherwise(0),
                            saved_tokens=(F.col("n_convs") - 1) * F.col("n_words"))
    ended = digests_of_ends(nodes, last)
    return (totals.join(ended, ["conv_id", "depth"], "left")
            .fillna(hashlib.sha256().hexdigest(), ["ends_sha256"]).drop("a", "b", "n_words"))
