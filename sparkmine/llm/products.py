"""Exact search for the largest inner products, with vectors bucketed by length.

Each bucket is searched with the cosine that a vector of its length would need to
reach a query's running threshold: where that cosine is high, one coordinate rules out
most vectors, elsewhere their length does, and the rest are multiplied out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmine.config import ensure_checkpoint_dir
from sparkmine.sources.tables import read_table

TOP = 20
#: Vectors of neighbouring lengths that are stored and searched together.
BUCKET_ROWS = 4096
#: Queries that are searched together.
QUERY_ROWS = 4096
#: From this local cosine threshold on, a coordinate prunes more than lengths do.
COORDINATE_COSINE = 0.4
_BLOCK = "size int, block long, ids binary, vectors binary, longest double"


def _blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Pack ``id``, ``vector``, ``size`` and ``length`` rows, longest first, into blocks of one size."""
    spread = vectors.repartitionByRange(F.col("size"), F.col("length").desc(), F.col("id"))
    ordered = spread.sortWithinPartitions("size", F.col("length").desc(), "id")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(2).to_numpy()
            cuts = np.flatnonzero(np.diff(sizes)) + 1
            for first, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(sizes)]):
                for start in range(first, end, rows):
                    part = batch.slice(start, min(rows, end - start))
                    flat = part.column(1).flatten().to_numpy()
                    yield pa.RecordBatch.from_pydict({
                        "size": pa.array([sizes[first]], pa.int32()), "block": [0],
                        "ids": [part.column(0).to_numpy().tobytes()], "vectors": [flat.tobytes()],
                        "longest": [float(part.column(3)[0].as_py())]})

    return ordered.select("id", "vector", "size", "length").mapInArrow(pack, _BLOCK)


def _is_exact(vectors: np.ndarray, queries: np.ndarray) -> bool:
    top = max(1, vectors.shape[1]) * float(np.abs(vectors).max(initial=0)) * float(np.abs(queries).max(initial=0))
    return top < 2 ** 53


def _best(scores: np.ndarray, ids: np.ndarray, top: int) -> np.ndarray:
    """Places of the best scores, ties to the smaller id."""
    if len(scores) > top:
        least = np.partition(scores, -top)[-top]
        at = np.flatnonzero(scores >= least)
        return at[np.lexsort((ids[at], -scores[at]))[:top]]
    return np.lexsort((ids, -scores))


def _search(queries, query_ids, thresholds, vectors, ids, top) -> Iterator[tuple]:
    """Per query, the ids and scores in one bucket that may belong to its overall best."""
    exact = _is_exact(vectors, queries)
    values = vectors.astype(float) if exact else vectors
    lengths = np.sqrt((vectors.astype(float) ** 2).sum(1))
    longest = lengths.max(initial=0)
    unit = vectors / np.maximum(lengths, 1e-300)[:, None]
    for query, own, least in zip(queries, query_ids, thresholds):
        length = np.sqrt((query.astype(float) ** 2).sum())
        at = slice(None)
        if least > 0:
            cosine = least / max(length * longest, 1e-300) * (1 - 1e-9)
            if cosine > 1:
                continue
            if cosine >= COORDINATE_COSINE:
                axis = np.abs(query).argmax()
                share = query[axis] / length
                reach = np.sqrt(max(0.0, (1 - cosine ** 2) * (1 - share ** 2))) + 1e-9
                # A cosine above the threshold keeps this coordinate close to the query's; where the
                # query's share is above the threshold, nothing bounds it from the far side.
                low = share * cosine - reach if abs(share) < cosine or share > 0 else -1.0
                high = share * cosine + reach if abs(share) < cosine or share < 0 else 1.0
                at = np.flatnonzero((unit[:, axis] >= low) & (unit[:, axis] <= high))
            else:
                at = np.flatnonzero(lengths * length >= least * (1 - 1e-9))
        scores = values[at] @ (query.astype(float) if exact else query)
        found = ids[at]
        good = (scores >= least) & (found != own)
        scores, found = scores[good].astype(np.int64), found[good]
        chosen = _best(scores, found, top)
        yield own, found[chosen], scores[chosen]


def _unpack(row: dict, ids: str, vectors: str) -> tuple[np.ndarray, np.ndarray]:
    numbers = np.frombuffer(row[ids], np.int64)
    return numbers, np.frombuffer(row[vectors], np.int64).reshape(len(numbers), row["size"])


def top_products(vectors: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` largest inner products of each query with the vectors of other ids.

    Both tables have an integer ``id`` and ``vector``, an array of integers.  Vectors
    meet only queries of their own size.  The result has ``query_id``, ``rank``
    from 1, ``id`` and ``score``; ties go to the smaller id.  Null vectors, and vectors
    with nulls, take no part; a query without candidates has no rows.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    stored = _blocks(_measured(vectors), BUCKET_ROWS).checkpoint()
    asked = _blocks(_measured(queries), QUERY_ROWS)
    asked = asked.withColumn("block", F.monotonically_increasing_id()).checkpoint()
    head = stored.groupBy("size").agg(F.max_by(F.struct("ids", "vectors"), "longest").alias("head"))

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            query_ids, query_vectors = _unpack(row, "ids", "vectors")
            ids, values = _unpack(row, "head_ids", "head_vectors")
            least = np.full(len(query_ids), -np.inf)
            none = np.full(len(query_ids), -np.inf)
            for i, (_, _, scores) in enumerate(_search(query_vectors, query_ids, none, values, ids, top)):
                if len(scores) == top:
                    least[i] = scores[-1]
            lengths = np.sqrt((query_vectors.astype(float) ** 2).sum(1))
            need = np.where(least > 0, least / np.maximum(lengths, 1e-300), 0).min() * (1 - 1e-9)
            yield pa.RecordBatch.from_pydict({
                "size": pa.array([row["size"]], pa.int32()), "block": [row["block"]], "ids": [row["ids"]],
                "vectors": [row["vectors"]], "least": [least.tobytes()], "need": [float(need)]})

    asked = (asked.join(head, "size").select("size", "block", "ids", "vectors", F.col("head.ids").alias("head_ids"),
                                             F.col("head.vectors").alias("head_vectors"))
             .mapInArrow(start, "size int, block long, ids binary, vectors binary, least binary, need double")
             .checkpoint())
    # Which query blocks a bucket can matter to follows from lengths alone.
    wanted = asked.groupBy("size").agg(F.collect_list(F.struct("block", "need")).alias("wanted"))
    sent = (stored.drop("block").join(wanted, "size")
            .select("size", "ids", "vectors", F.explode(F.filter("wanted", lambda w: w["need"] <= F.col("longest"))).alias("w"))
            .select("size", F.col("ids").alias("stored_ids"), F.col("vectors").alias("stored_vectors"), "w.block"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for i in range(b.num_rows) for r in b.slice(i, 1).to_pylist()):
            query_ids, query_vectors = _unpack(row, "ids", "vectors")
            ids, values = _unpack(row, "stored_ids", "stored_vectors")
            found = list(_search(query_vectors, query_ids, np.frombuffer(row["least"]), values, ids, top))
            if found:
                owner, near, scores = zip(*found)
                yield pa.RecordBatch.from_pydict({
                    "query_id": np.repeat(owner, [len(x) for x in near]).astype(np.int64),
                    "id": np.concatenate(near), "score": np.concatenate(scores)})

    found = sent.join(asked.drop("need", "size"), "block").mapInArrow(search, "query_id long, id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("query_id", "rank", "id", "score"))


def _measured(vectors: DataFrame) -> DataFrame:
    vector = F.col("vector").cast("array<long>")
    whole = vectors.where(F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull()))
    squares = F.aggregate(vector, F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    return whole.select(F.col("id").cast("long").alias("id"), vector.alias("vector"),
                        F.size("vector").alias("size"), F.sqrt(squares).alias("length"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every twentieth embedding, the 20 others with the largest inner product, in 1/64 steps."""
    rows = read_table(spark, data_dir, "embeddings", spread=False)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = rows.where(finite).select(F.col("vec_id").alias("id"), F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * 64)).alias("vector"))
    found = top_products(scaled, scaled.where(F.col("id") % 20 == 0))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
