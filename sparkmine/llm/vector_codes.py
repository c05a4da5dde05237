"""Vector compression: parts of vectors become indexes into learned codebooks.

The nearest entry of a codebook is found by equal-average search.  Two vectors of d
components whose sums differ by g are at least g * g / d apart (squared), so with the
entries sorted by sum, the search starts at a part's own sum and moves outwards
until that bound exceeds the best distance so far.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmine.config import ensure_checkpoint_dir
from sparkmine.sources.tables import read_table

PARTS = 4
ENTRIES = 256
ROUNDS = 4
#: Parts that are searched together, few enough to stay in a processor's cache.
SEARCH_ROWS = 2048


def nearest_entries(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of ``book`` for each of ``parts`` and its squared distance; ties go to the lower index."""
    n, size = parts.shape
    sums = book.sum(1)
    order = np.argsort(sums, kind="stable")
    sums, entries = sums[order], book[order]
    found = np.zeros(n, np.int64)
    gaps = np.full(n, -1).astype(parts.dtype)  # below 0: no entry met yet
    own = parts.sum(1)
    above = np.searchsorted(sums, own)
    for step, first in ((1, above), (-1, above - 1)):
        rows, at = np.arange(n), first
        while True:
            inside = (at >= 0) & (at < len(book))
            rows, at = rows[inside], at[inside]
            apart = sums[at] - own[rows]
            near = (gaps[rows] < 0) | (apart * apart <= gaps[rows] * size)
            rows, at = rows[near], at[near]
            if not len(rows):
                break
            apart = parts[rows] - entries[at]
            gap = (apart * apart).sum(1)
            best = gaps[rows]
            better = (best < 0) | (gap < best) | (gap == best) & (order[at] < found[rows])
            gaps[rows[better]] = gap[better]
            found[rows[better]] = order[at[better]]
            at = at + step
    return found, gaps


def _exact(vectors: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both as 64-bit integers if squared sums fit these, else as Python's unbounded ones."""
    top = max(int(vectors.max(initial=0)), -int(vectors.min(initial=0)), int(books.max()), -int(books.min()))
    kind = np.int64 if (2 * top * max(1, books.shape[2])) ** 2 < 2 ** 63 else object
    return vectors.astype(kind), books.astype(kind)


def _assigned(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[tuple]:
    """Blocks of rows with their vectors, cut into parts, and each part's nearest entry and distance."""
    parts, _, size = books.shape
    for batch in batches:
        for start in range(0, batch.num_rows, SEARCH_ROWS):
            block = batch.slice(start, SEARCH_ROWS)
            if set(pc.unique(pc.list_value_length(block.column("vector"))).to_pylist()) != {parts * size}:
                raise ValueError(f"vectors to encode together need {parts * size} components each")
            flat = block.column("vector").flatten().to_numpy().reshape(-1, parts, size)
            vectors, exact = _exact(flat, books)
            found = [nearest_entries(vectors[:, p], exact[p]) for p in range(parts)]
            yield block, flat, np.stack([f for f, _ in found], 1), np.stack([g for _, g in found], 1)


def _improved(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the rounded-down means of the parts nearest to them."""
    parts, entries, size = books.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros(books.shape, np.int64), np.zeros((parts, entries), np.int64)
        for _, flat, found, _ in _assigned(batches, books):
            for p in range(parts):
                np.add.at(totals[p], found[:, p], flat[:, p])
                counts[p] += np.bincount(found[:, p], minlength=entries)
        used = np.flatnonzero(counts)
        rows = totals.reshape(-1, size)[used]
        yield pa.RecordBatch.from_pydict({
            "entry": np.repeat(used, size + 1), "place": np.tile(np.arange(size + 1), len(used)),
            "total": np.concatenate([rows, counts.reshape(-1)[used][:, None]], 1).ravel()})

    # As many rows as the codebooks have components, whatever the number of vectors.
    summed = (vectors.select("vector").mapInArrow(sums, "entry long, place long, total long")
              .groupBy("entry", "place").agg(F.sum("total").alias("total")).toPandas())
    if summed.empty:
        return books
    table = summed.pivot(index="entry", columns="place", values="total").sort_index()
    means = table.to_numpy()
    new = books.reshape(-1, size).copy()
    new[table.index.to_numpy()] = means[:, :size] // means[:, size:]
    return new.reshape(books.shape)


def learn_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
                    rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks for the ``parts`` equal parts of integer vectors, shaped parts x entries x components.

    Each starts with the parts of the vectors with the smallest ids (fewer entries if there are
    fewer vectors; ties by vector, null ids last) and improves over ``rounds``.  Unused entries
    stay as they are.  Without vectors the codebooks have no entries.
    """
    first = vectors.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).select("vector").toPandas()
    if first.empty:
        return np.zeros((parts, 0, 0), np.int64)
    books = np.stack(first["vector"].to_numpy()).astype(np.int64)
    books = books.reshape(len(books), parts, -1).swapaxes(0, 1).copy()
    for _ in range(rounds):
        books = _improved(vectors, books)
    return books


def encode_vectors(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """``vectors`` without ``vector``, with ``code`` (an index for each part) and the squared ``error``."""
    kept = [c for c in vectors.columns if c not in ("vector", "code", "error")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, _, found, gaps in _assigned(batches, books):
            code = pa.FixedSizeListArray.from_arrays(pa.array(found.ravel().astype(np.int32)), len(books))
            yield pa.RecordBatch.from_arrays([*block.select(kept).columns, code.cast(pa.list_(pa.int32())),
                                              pa.array(gaps.sum(1).tolist(), pa.int64())], [*kept, "code", "error"])

    schema = T.StructType([*vectors.select(*kept).schema, *T.StructType.fromDDL("code array<int>, error long")])
    return vectors.select(*kept, "vector").mapInArrow(encode, schema)


def decode_vectors(codes: DataFrame, books: np.ndarray) -> DataFrame:
    """``codes`` with the ``vector`` that each ``code`` stands for."""
    schema = T.StructType([*codes.drop("vector").schema, *T.StructType.fromDDL("vector array<long>")])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column("code").flatten().to_numpy().reshape(-1, len(books))
            vectors = np.concatenate([books[p][found[:, p]] for p in range(len(books))], 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(vectors), pa.list_(pa.int64()))], schema.names)

    return codes.drop("vector").mapInArrow(decode, schema)


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's code in steps of 1/1024, with its error and that of all embeddings with its label."""
    ensure_checkpoint_dir(spark)
    rows = read_table(spark, data_dir, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = rows.where(finite).select(F.col("vec_id").alias("id"), "label", F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * 1024)).alias("vector")).checkpoint()
    books = learn_codebooks(vectors)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    coded = encode_vectors(vectors, books).checkpoint()
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    code = F.concat_ws("", F.transform("code", lambda i: F.lpad(F.lower(F.hex(i)), 2, "0")))
    return (coded.join(by_label, F.col("label").eqNullSafe(F.col("_label")))
            .select(F.col("id").alias("vec_id"), code.alias("code"), "error", "label_error",
                    F.lit(digest).alias("codebooks_sha256")))
