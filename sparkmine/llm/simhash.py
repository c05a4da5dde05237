"""Near-duplicate documents by SimHash fingerprints.

Pairs of fingerprints within a few bits are found by the general pigeonhole
principle: the 64 bits are split into parts, each part gets an allowance of
differing bits, and near pairs must meet the allowance of at least one part.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.config import ensure_checkpoint_dir
from sparkmine.llm.texts import annotate
from sparkmine.operators.components import connected_components
from sparkmine.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
#: XXH64 seed of the shingle hashes.
SEED = 42
#: Buckets above this many fingerprints are divided again before they are compared.
BUCKET_ROWS = 1024


def fingerprint(text: bytes, size: int = SHINGLE_WORDS) -> int:
    """The SimHash of a UTF-8 text as a signed 64-bit integer: a bit is set if over half the shingles set it."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    count = max(1, len(words) - size + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in
                          zip(starts[:count].tolist(), ends[len(words) - count:].tolist())),
                         np.uint64, count)
    set_in = np.zeros(64, np.int64)
    for start in range(0, count, 4096):
        bits = np.unpackbits(hashes[start:start + 4096].astype(">u8").view(np.uint8))
        set_in += bits.reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * set_in > count).view(">i8")[0])


def bit_statistics(codes: DataFrame, column: str) -> tuple[int, np.ndarray]:
    """The number of codes, and how many of them set each pair of bits (64 x 64)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros((64, 64)), 0
        for batch in batches:
            bits = _bits(batch.column(0).to_numpy()).astype(np.float32)
            total += bits.T @ bits
            rows += len(bits)
        yield pa.RecordBatch.from_pydict(
            {"cell": np.arange(4097), "n": np.append(total.ravel(), rows).astype(np.int64)})

    cells = (codes.select(column).mapInArrow(count, "cell long, n long")
             .groupBy("cell").agg(F.sum("n").alias("n")).collect())
    values = np.zeros(4097, np.int64)
    for cell, n in cells:
        values[cell] = n
    return int(values[-1]), values[:-1].reshape(64, 64)


def _bits(codes: np.ndarray) -> np.ndarray:
    """One row of 64 zeros and ones for each code, lowest bit first."""
    return np.unpackbits(codes.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1,
                         bitorder="little")


def _correlated_parts(rows: int, together: np.ndarray, parts: int) -> list[list[int]]:
    """The 64 bits in ``parts`` groups of even size, each filled with bits that vary together."""
    share = np.diag(together) / max(rows, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs(together / max(rows, 1) - np.outer(share, share)) / np.outer(spread, spread)
    free, groups = set(range(64)), []
    for k in range(parts):
        group = [max(free, key=lambda b: (related[b, sorted(free)].sum(), b))]
        free.discard(group[0])
        while len(group) < (64 + k) // parts and free:
            best = max(free, key=lambda b: (related[b, group].sum(), b))
            group.append(best)
            free.discard(best)
        groups.append(group)
    groups[-1] += sorted(free)
    return groups


def allocate(rows: int, together: np.ndarray, distance: int = MAX_DISTANCE,
             part_counts: tuple[int, ...] = (2, 3, 4)) -> list[tuple[list[int], int]]:
    """Parts of the 64 bits with the differing bits each may have, cheapest first choice overall.

    For ``m`` parts the allowances sum to ``distance - m + 1`` (-1: the part is not
    probed), which finds every pair within ``distance``.  Dynamic programming over the
    parts picks the allowances with the fewest expected candidates and probe rows.
    """
    share = np.diag(together) / max(rows, 1)
    differ = 2 * share * (1 - share)
    best: tuple[float, list[tuple[list[int], int]]] = (np.inf, [])
    for m in part_counts:
        plans = {0: (0.0, [])}  # allowance used so far, counted from -1 per part -> cost, choice
        for group in _correlated_parts(rows, together, m):
            chance = np.zeros(distance + 2)
            chance[0] = 1.0
            for b in group:
                chance[1:] = chance[1:] * (1 - differ[b]) + chance[:-1] * differ[b]
                chance[0] *= 1 - differ[b]
            longer: dict[int, tuple[float, list[tuple[list[int], int]]]] = {}
            for used, (cost, chosen) in plans.items():
                for allowed in range(-1, distance + 1):
                    probes = sum(_choose(len(group), k) for k in range(allowed + 1))
                    more = cost + rows * probes * (1 + rows * chance[:allowed + 1].sum() / 2)
                    at = used + allowed + 1
                    if at <= distance + 1 and more < longer.get(at, (np.inf,))[0]:
                        longer[at] = (more, [*chosen, (group, allowed)])
            plans = longer
        best = min(best, plans[distance + 1], key=lambda p: p[0])
    return [(group, allowed) for group, allowed in best[1] if allowed >= 0]


def _choose(n: int, k: int) -> int:
    return len(list(combinations(range(n), k)))


def _signed(bits: tuple[int, ...] | list[int]) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << 64) if value >= 1 << 63 else value


def near_links(codes: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links between near codes that keep every group of near codes connected.

    ``codes`` has a distinct 64-bit ``code`` and an ``id`` on each row.  The result
    (``a``, ``b``) holds verified links only; where many codes lie close together it
    holds enough of them to connect these, not every pair.
    """
    plan = allocate(*bit_statistics(codes, "code"), distance)
    keys = []
    for part, (group, allowed) in enumerate(plan):
        mask = F.lit(_signed(group))
        for k in range(allowed + 1):
            for flip in combinations(group, k):
                keys.append(F.struct(F.lit(part).alias("part"), F.col("code").bitwiseXOR(
                    F.lit(_signed(flip))).bitwiseAND(mask).alias("value")))
    probes = codes.select("code", "id", F.explode(F.array(*keys)).alias("key"))
    probes = (probes.select("key.part", "key.value", "code", "id")
              .repartition("part", "value").sortWithinPartitions("part", "value"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, value, code, node in _whole_buckets(batches):
            links = _bucket_links(part, value, code, node, distance)
            yield pa.RecordBatch.from_pydict({"a": links[0], "b": links[1]})

    return probes.mapInArrow(verify, "a long, b long").distinct()


def _whole_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """The sorted columns in pieces that never cut through a bucket."""
    kept: list[np.ndarray] | None = None
    for batch in batches:
        now = [c.to_numpy() for c in batch.columns]
        kept = [np.concatenate(p) for p in zip(kept, now)] if kept else now
        last = np.flatnonzero((kept[0] != kept[0][-1]) | (kept[1] != kept[1][-1]))
        if len(last):
            cut = last[-1] + 1
            yield [c[:cut] for c in kept]
            kept = [c[cut:] for c in kept]
    if kept and len(kept[0]):
        yield kept


def _bucket_links(part, value, code, node, distance) -> tuple[np.ndarray, np.ndarray]:
    edge = np.flatnonzero((part[1:] != part[:-1]) | (value[1:] != value[:-1])) + 1
    starts = np.concatenate([[0], edge])
    sizes = np.diff(np.append(starts, len(code)))
    found = []
    small = np.repeat(np.where(sizes <= 16, starts, -1), sizes)
    for step in range(1, min(16, len(code))):
        near = (small[step:] == small[:-step]) & (small[step:] >= 0)
        at = np.flatnonzero(near)
        at = at[np.bitwise_count((code[at] ^ code[at + step]).view(np.uint64)) <= distance]
        found.append((node[at], node[at + step]))
    for start, size in zip(starts[sizes > 16], sizes[sizes > 16]):
        found += _connect(code[start:start + size].view(np.uint64), node[start:start + size], distance)
    a, b = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2
    return a[a != b], b[a != b]


def _connect(code: np.ndarray, node: np.ndarray, distance: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect the near codes of one bucket."""
    varying = np.bitwise_or.reduce(code ^ code[0])
    bits = [b for b in range(64) if int(varying) >> b & 1]
    if len(code) > BUCKET_ROWS and len(bits) > distance:
        found = []
        for k in range(distance + 1):
            # Near codes agree on all varying bits of at least one of distance + 1 parts.
            key = code & np.uint64(sum(1 << b for b in bits[k::distance + 1]))
            order = np.argsort(key, kind="stable")
            cuts = np.flatnonzero(np.diff(key[order])) + 1
            for group in np.split(order, cuts):
                if len(group) > 1:
                    found += _connect(code[group], node[group], distance)
        return found
    found, left = [], np.arange(len(code))
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            here = reached.pop()
            near = np.bitwise_count(code[left] ^ code[here]) <= distance
            found.append((np.full(near.sum(), node[here]), node[left[near]]))
            reached += left[near].tolist()
            left = left[~near]
    return found


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id",
                    size: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """One row per document: ``key``, the text's ``fingerprint`` and its ``component``.

    Documents whose fingerprints differ in at most ``distance`` bits are linked; the
    component is the smallest ``key`` (an integer column) reachable over links, the
    document's own included.  Texts without words, null ones too, share the fingerprint
    zero and are linked like any others.  Repeated rows stay, each with its component.
    Rows without a ``key`` are linked with none and have a null component.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    hashed = annotate(docs, "found", "code long",
                      lambda texts: ((fingerprint(t, size),) for t in texts), text, [key])
    codes = hashed.select(F.col(key).alias("id"), "found.code").checkpoint()
    first = codes.where("id IS NOT NULL").groupBy("code").agg(F.min("id").alias("id")).checkpoint()
    parts = connected_components(near_links(first, distance))
    least = (first.join(parts, first.id == parts.node, "left")
             .select("code", F.coalesce("component", "id").alias("component")))
    return codes.join(least, "code", "left").select(
        F.col("id").alias(key), F.col("code").alias("fingerprint"),
        F.when(F.col("id").isNotNull(), F.col("component")).alias("component"))


def drop_near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", size: int = SHINGLE_WORDS,
                         distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest ``key``.

    Rows without a ``key`` all stay.
    """
    found = near_duplicates(docs, text, key, size, distance)
    first = found.where(F.col(key) == F.col("component")).groupBy(key).agg(F.count("*").alias("n"))
    kept = docs.join(first.select(key), key, "left_semi").select(*docs.columns)
    unique = first.where("n > 1").isEmpty()
    return (kept if unique else kept.dropDuplicates([key])).union(docs.where(F.col(key).isNull()))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its SimHash fingerprint and the smallest document it is linked with, directly or not."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))
