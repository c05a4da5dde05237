"""A class-based word bigram model that scores texts.

Exchange clustering puts all words that occur often enough into classes so that the
classes of neighbouring words predict each other well.  A text's probability multiplies, per
word, the chance of its class after the class before and of the word within its class.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.config import ensure_checkpoint_dir
from sparkmine.llm.texts import annotate
from sparkmine.sources.tables import read_table

#: Occurrences from which a word's neighbours tell its class; rarer words share one class.
#: Every task holds the words that have a class of their own; the counts of the others are joined.
MIN_COUNT = 10
CLASSES = 32
ROUNDS = 8
#: Distinct words that a task counts before it hands them on.
COUNTED = 400_000
#: Words whose pairs a task counts at a time.
PAIRED = 1 << 22
#: Added to every count of one class after another.
SMOOTHING = 0.5
#: Words whose neighbours are kept in one row.
_ROW_WORDS = 128
#: A neighbour of a word: the word's place in its row, doubled, plus one if the neighbour comes after it.
_PART = np.dtype([("side", "u1"), ("neighbour", "<i4"), ("n", "<i4")])
_SUM = np.dtype([("side", "u1"), ("neighbour", "<i4"), ("n", "<i8")])
#: The end of a text, a word of its own.
END = b""
#: Texts for training: all but one fold of so many.
FOLDS, HELD_OUT = 7, 2


def words(text: bytes) -> list[bytes]:
    """The words of a text, A-Z in lower case, and its end."""
    return [*text.lower().split(), END]


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            for raw in batch.column(0).slice(start, 256).cast(pa.binary()).to_pylist():
                yield raw or b""


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """How often each ``word`` (in bytes) occurs in the texts, as ``n``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for raw in _texts(batches):
            counts.update(words(raw))
            if len(counts) > COUNTED:
                yield pack(counts)
                counts = Counter()
        if counts:
            yield pack(counts)

    def pack(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"word": list(counts), "n": list(counts.values())})

    return docs.select(text).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _with_context(ids: np.ndarray, classed: int, end: int) -> np.ndarray:
    """For each word, the nearest word before it that has a class; at the start, the end of a text."""
    last = np.maximum.accumulate(np.where(ids < classed, np.arange(1, len(ids) + 1), 0))
    return np.concatenate([[end], ids])[np.concatenate([[0], last[:-1]])]


def _row_count(size: int) -> int:
    """Rows for the neighbours of ``size`` words; word ``w`` is in row ``w`` modulo their number."""
    return -(-size // _ROW_WORDS)


def neighbour_counts(docs: DataFrame, index: dict[bytes, int], text: str = "text") -> DataFrame:
    """How often each word stands before and after each classed word: per ``row`` of words, its ``cells``."""
    size, rows = len(index), _row_count(len(index))
    width = size + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for raw in _texts(batches):
            ids = np.fromiter((index.get(w, size) for w in words(raw)), np.int64)
            held.append(_with_context(ids, size, index[END]) * width + ids)
            n += len(ids)
            if n >= PAIRED:
                yield pack(held)
                held, n = [], 0
        if held:
            yield pack(held)

    def pack(held: list[np.ndarray]) -> pa.RecordBatch:
        pairs, n = np.unique(np.concatenate(held), return_counts=True)
        before, after = pairs // width, pairs % width
        back = after < size  # the shared class of other words keeps no neighbours of its own
        word = np.concatenate([before, after[back]])
        cells = np.empty(len(word), _PART)
        cells["side"] = word // rows * 2
        cells["side"][:len(before)] += 1
        cells["neighbour"] = np.concatenate([after, before[back]])
        cells["n"] = np.concatenate([n, n[back]])
        row = word % rows
        order = np.argsort(row, kind="stable")
        starts = np.flatnonzero(np.diff(row[order], prepend=-1))
        ends = np.append(starts, len(row)) * _PART.itemsize
        packed = pa.Array.from_buffers(pa.large_binary(), len(starts), [
            None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(cells[order].tobytes())])
        return pa.RecordBatch.from_arrays([pa.array(row[order][starts], pa.int32()), packed.cast(pa.binary())],
                                          ["row", "cells"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, parts = None, []
        for batch in batches:
            for row, cells in zip(*(c.to_pylist() for c in batch.columns)):
                if row != now and parts:
                    yield total(now, parts)
                    parts = []
                now = row
                parts.append(cells)
        if parts:
            yield total(now, parts)

    def total(row: int, parts: list[bytes]) -> pa.RecordBatch:
        cells = np.frombuffer(b"".join(parts), _PART)
        key = cells["side"].astype(np.int64) * width + cells["neighbour"]
        order = np.argsort(key)
        starts = np.flatnonzero(np.diff(key[order], prepend=-1))
        sums = np.empty(len(starts), _SUM)
        sums["side"], sums["neighbour"] = np.divmod(key[order][starts], width)
        sums["n"] = np.add.reduceat(cells["n"][order], starts, dtype=np.int64)
        return pa.RecordBatch.from_pydict({"row": pa.array([row], pa.int32()), "cells": [sums.tobytes()]})

    return (docs.select(text).mapInArrow(count, "row int, cells binary")
            .repartition("row").sortWithinPartitions("row").mapInArrow(merge, "row int, cells binary"))


def _sums_by_class(raw: bytes, classes: np.ndarray, total: int) -> np.ndarray:
    """Per word of a row: how often each class comes before it, and after it."""
    cells = np.frombuffer(raw, _SUM)
    at = cells["side"].astype(np.int64) * total + classes[cells["neighbour"]]
    return np.bincount(at, cells["n"], _ROW_WORDS * 2 * total).reshape(_ROW_WORDS, 2, total)


def _gain(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def _gains(table: np.ndarray, own: np.ndarray, other: np.ndarray, now: np.ndarray) -> np.ndarray:
    """Per word and class: what the cells of the class's row gain by the word's counts ``own``.

    The word is first taken out of its class ``now``: ``own`` from that row, ``other`` from that column.
    The cell of a class with itself is left out.
    """
    word, column = np.nonzero(own)
    n = own[word, column][:, None]
    cells = table.T[column]
    cells[np.arange(len(word)), now[word]] -= n[:, 0]
    home = column == now[word]
    cells[home] -= other[word[home]]
    cells = np.maximum(cells, 0)
    gained = _gain(cells + n) - _gain(cells)
    gained[np.arange(len(word)), column] = 0
    sums = np.zeros(own.shape)
    starts = np.flatnonzero(np.diff(word, prepend=-1))
    if len(starts):
        sums[word[starts]] = np.add.reduceat(gained, starts)
    return sums


def _best_classes(table: np.ndarray, before: np.ndarray, after: np.ndarray, now: np.ndarray,
                  choices: int) -> np.ndarray:
    """For each word, the class that makes the class table most likely once the word is moved there."""
    each = np.arange(len(now))
    value = _gains(table, after, before, now) + _gains(table.T, before, after, now)
    own = np.tile(np.diag(table), (len(now), 1))
    own[each, now] -= before[each, now] + after[each, now]
    own = np.maximum(own, 0)
    value += _gain(own + after + before) - _gain(own)
    for margin, mine in ((table.sum(1), after), (table.sum(0), before)):
        n = mine.sum(1)
        left = np.tile(margin, (len(now), 1))
        left[each, now] -= n
        value -= _gain(left + n[:, None]) - _gain(left)
    return value[:, :choices].argmax(1)


def exchange_classes(neighbours: DataFrame, size: int, choices: int = CLASSES,
                     rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """The class of each of ``size`` words (and of all others together, the last), and the class table.

    In every round each half of the words in turn moves to the class that suits it best.
    """
    classes = np.append(np.arange(size) % choices, choices).astype(np.int16)
    rows = _row_count(size)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for batch in batches:
            for row, raw in zip(*(c.to_pylist() for c in batch.columns)):
                word = np.arange(row, size, rows)
                found = _sums_by_class(raw, classes, choices + 1)[:len(word)]
                yield word, found[:, 0], found[:, 1]

    def class_table() -> np.ndarray:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            part = np.zeros((choices + 1, choices + 1))
            for word, _, after in sums(batches):
                np.add.at(part, classes[word], after)
            yield pa.RecordBatch.from_pydict({"at": np.arange(part.size), "value": part.ravel()})

        cells = neighbours.mapInArrow(run, "at long, value double").groupBy("at").agg(F.sum("value")).collect()
        return np.array([value for _, value in sorted(cells)]).reshape(choices + 1, -1)

    def moves(turn: int, table: np.ndarray) -> pa.Table:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for word, before, after in sums(batches):
                moving = word // rows % 2 == turn
                best = _best_classes(table, before[moving], after[moving], classes[word[moving]], choices)
                yield pa.RecordBatch.from_pydict({"word": pa.array(word[moving], pa.int32()),
                                                  "best": pa.array(best, pa.int16())})

        return neighbours.mapInArrow(run, "word int, best short").toArrow()

    table = class_table()
    for turn in range(rounds):
        moved = moves(turn % 2, table)
        classes[moved["word"].to_numpy()] = moved["best"].to_numpy()
        table = class_table()
    return classes, table


@dataclass
class ClassModel:
    """Everything that scoring needs but the counts of rare words: those in ``index`` have a class."""

    tokens: int
    types: int
    index: dict[bytes, int]
    counts: np.ndarray
    classes: np.ndarray
    follows: np.ndarray
    other: float

    def held_part(self, text: bytes) -> tuple[int, int, float, float, list[tuple[bytes, int]]]:
        """Number of words, of held ones, their part of both scores, and the other words with their counts."""
        found = words(text)
        classed = len(self.classes) - 1
        ids = np.fromiter((self.index.get(w, classed) for w in found), np.int64, len(found))
        held = ids < classed
        rare = {} if held.all() else Counter(w for w, h in zip(found, held.tolist()) if not h)
        context = self.classes[_with_context(ids, classed, self.index.get(END, classed))]
        kinds, counts = self.classes[ids], self.counts[ids[held]]
        score = self.follows[context, kinds].sum() + (np.log10(counts) - self.class_sizes[kinds[held]]).sum()
        base = np.log10(counts + 1).sum() - len(ids) * np.log10(self.tokens + self.types + 1)
        return len(ids), int(held.sum()), float(base), float(score), list(rare.items())

    def __post_init__(self) -> None:
        classed = len(self.classes) - 1
        sizes = np.bincount(self.classes[:classed], self.counts[:classed], len(self.follows))
        self.class_sizes = np.log10(np.maximum(sizes, 1))


def fit(docs: DataFrame, counts: DataFrame, text: str = "text", least: int = MIN_COUNT,
        choices: int = CLASSES) -> ClassModel:
    """Learn classes and their order from the texts of ``docs``, whose ``word_counts`` are ``counts``.

    Words that occur ``least`` times get a class, as does the end of a text.
    """
    tokens, types = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = counts.where((F.col("n") >= least) | (F.octet_length("word") == 0)).select("word", "n").toArrow()
    frequent = frequent.sort_by([("n", "descending"), ("word", "ascending")])
    numbers = frequent["n"].to_numpy().astype(float)
    index = {w: i for i, w in enumerate(frequent["word"].to_pylist())}
    size = len(index)
    if not size:
        return ClassModel(0, 0, {}, np.zeros(1), np.array([0]), np.zeros((1, 1)), 0.0)
    neighbours = neighbour_counts(docs, index, text).checkpoint()
    classes, table = exchange_classes(neighbours, size, choices)
    # Classes that lost all their words get no part of the chances.
    used = np.isin(np.arange(len(table)), classes)
    follows = np.where(used, table + SMOOTHING, 0)
    chances = np.log10(np.maximum(follows, 1e-300) / follows.sum(1, keepdims=True))
    rest = tokens - numbers.sum() + (types - size) + 1
    return ClassModel(tokens, types, index, numbers, classes, chances, float(np.log10(rest)))


def score_texts(docs: DataFrame, counts: DataFrame, model: ClassModel, key: str = "doc_id",
                text: str = "text") -> DataFrame:
    """Per document, log10 probabilities of its whole text under the model and under single word counts.

    Returns ``key``, ``n_tokens``, ``n_known`` (seen in training), ``base_score`` and ``score``.  Null and empty
    texts consist of their end alone.  Each row of ``docs`` gives one row, also if its ``key`` is null or repeats.
    """
    held = annotate(docs, "held", "n long, known long, base double, score double, "
                    "rare array<struct<word: binary, times: long>>",
                    lambda texts: ((*p[:4], [{"word": w, "times": n} for w, n in p[4]])
                                   for p in map(model.held_part, texts)), text, [key])
    # One pass over the texts: a document's own row and those of its rare words part afterwards.
    numbered = held.withColumn("at", F.monotonically_increasing_id())
    rows = numbered.select(F.struct("at", F.col(key).alias("key")).alias("doc"), F.explode(F.concat(
        F.array(F.struct(F.lit(None).cast("binary").alias("word"), F.lit(1).cast("long").alias("times"))),
        "held.rare")).alias("w"), F.struct("held.n", "held.known", "held.base", "held.score").alias("own"))
    # A document's own row looks for a word with a blank inside, which is never found and never common.
    own = F.col("w.word").isNull()
    nowhere = F.concat(F.lit(" "), F.col("doc.at").cast("string")).cast("binary")
    rows = rows.select("doc", F.coalesce("w.word", nowhere).alias("word"), F.when(~own, F.col("w.times")).alias("times"),
                       F.when(own, F.col("own")).alias("own"))
    seen = rows.join(counts, "word", "left")
    count = F.coalesce("n", F.lit(0))
    rare = F.col("times")
    share = rare * F.log10(count + 1)
    return seen.groupBy("doc").agg(
        F.max("own.n").alias("n_tokens"),
        (F.max("own.known") + F.coalesce(F.sum(F.when(count > 0, rare)), F.lit(0))).alias("n_known"),
        (F.max("own.base") + F.coalesce(F.sum(share), F.lit(0.0))).alias("base_score"),
        (F.max("own.score") + F.coalesce(F.sum(share - rare * model.other), F.lit(0.0))).alias("score")
    ).select(F.col("doc.key").alias(key), "n_tokens", "n_known", "base_score", "score")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how probable a model of most other documents finds its text."""
    ensure_checkpoint_dir(spark)
    docs = read_table(spark, data_dir, "documents")
    training = docs.where(~_held_out())
    counts = word_counts(training).checkpoint()
    model = fit(training, counts)
    scored = score_texts(docs, counts, model)
    return scored.select("doc_id", _held_out().alias("held_out"), "n_tokens", "n_known",
                         F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == HELD_OUT
