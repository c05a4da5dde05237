"""A document quality classifier on learned subword vectors.

Words, pairs of neighbouring words and character n-grams are hashed to rows of
one table of learned vectors; a document is the average of its rows, and a
softmax layer turns that average into class probabilities.
"""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.llm.texts import annotate
from sparkmine.sources.tables import read_table

BUCKETS = 1 << 17
DIMENSIONS = 12
EPOCHS = 4
RATE = 0.3
#: Labelled documents that the classifier is fitted on, the first by a hash of their ids.
TRAINING_DOCUMENTS = 2500
#: Lengths of the character n-grams of a word in its boundary marks.
GRAMS = (3, 4)
#: Every fold but this one of ``HELD_OUT_OF`` trains the model of the quality job.
HELD_OUT_OF, HELD_OUT_FOLD = 5, 0
#: Score from which a document counts as good.
GOOD = 0.3
MEMORY_WORDS = 300_000
#: The row that every repetition of the word before shares, so that repetition is learned as such.
_REPEAT = 0
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(hashes: np.ndarray) -> np.ndarray:
    """Table rows for 64-bit hashes; row 0 is left out."""
    return 1 + (hashes * _MIX >> np.uint64(20)).astype(np.int64) % (BUCKETS - 1)


def _word_rows(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of the words and their character n-grams, the word that each row is of, and word hashes."""
    hashes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    letters = np.frombuffer(b"<" + b"><".join(words) + b">", np.uint8).astype(np.uint64)
    sizes = np.array([len(w) + 2 for w in words])
    word_of, end_of = (np.repeat(x, sizes) for x in (np.arange(len(words)), np.cumsum(sizes)))
    rows, owners = [_mixed(hashes)], [np.arange(len(words))]
    for n in GRAMS:
        at = np.flatnonzero(np.arange(len(letters)) + n <= end_of)
        gram = np.full(len(at), n, np.uint64)
        for k in range(n):
            gram = gram * np.uint64(257) + letters[at + k]
        rows.append(_mixed(gram))
        owners.append(word_of[at])
    return np.concatenate(rows), np.concatenate(owners), hashes


def _pair_rows(hashes: np.ndarray) -> np.ndarray:
    """Rows of neighbouring words; a word that follows itself gives the shared repetition row."""
    rows = _mixed(hashes[:-1] * _MIX + hashes[1:])
    return np.where(hashes[:-1] == hashes[1:], _REPEAT, rows)


def features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows of a text and the share of the text that each makes up."""
    words = text.split()
    if not words:
        return np.zeros(0, np.int32), np.zeros(0, np.float32)
    times = Counter(words)
    rows, owners, _ = _word_rows(list(times))
    pairs = _pair_rows(np.fromiter(map(zlib.crc32, words), np.uint64, len(words)))
    weight = np.concatenate([np.fromiter(times.values(), float)[owners], np.ones(len(pairs))])
    used, at = np.unique(np.concatenate([rows, pairs]), return_inverse=True)
    return used.astype(np.int32), (np.bincount(at, weight) / weight.sum()).astype(np.float32)


class Classifier:
    """Probability of class 1 from the share that each row has in a document.

    With two classes, the softmax of a document depends only on the average of one
    number per row, so ``row_scores`` and ``bias`` are all that scoring needs.
    """

    def __init__(self, row_scores: np.ndarray, bias: float):
        self.row_scores, self.bias = row_scores, bias
        self._forget()

    def _forget(self) -> None:
        self._index: dict[bytes, int] = {}
        self._sums, self._counts, self._hashes = np.zeros(0), np.zeros(0), np.zeros(0, np.uint64)

    def scores(self, texts: list[bytes]) -> list[float]:
        """The probability of class 1 for each text."""
        split = [t.split() for t in texts]
        if len(self._index) > MEMORY_WORDS:
            self._forget()
        if new := list(set().union(*split).difference(self._index)):
            rows, owners, hashes = _word_rows(new)
            self._index.update(zip(new, range(len(self._index), len(self._index) + len(new))))
            self._sums = np.append(self._sums, np.bincount(owners, self.row_scores[rows]))
            self._counts = np.append(self._counts, np.bincount(owners))
            self._hashes = np.append(self._hashes, hashes)
        return [self._score(words) for words in split]

    def _score(self, words: list[bytes]) -> float:
        value = self.bias
        if words:
            at = np.fromiter(map(self._index.__getitem__, words), np.int64, len(words))
            pairs = _pair_rows(self._hashes[at])
            total = self._sums[at].sum() + self.row_scores[pairs].sum(dtype=float)
            value += total / (self._counts[at].sum() + len(pairs))
        return float(1 / (1 + np.exp(-np.clip(value, -60, 60))))


def train(examples: list[tuple[np.ndarray, np.ndarray, int]], seed: int = 1) -> Classifier:
    """Fit row vectors and the softmax layer by stochastic gradient descent.

    Without examples of both classes, every text scores the share of class 1
    among the examples, or one half when there are none.
    """
    labels = np.array([y for _, _, y in examples])
    share = labels.mean() if len(labels) else 0.5
    prior = float(np.clip(np.log(max(share, 1e-9) / max(1 - share, 1e-9)), -20, 20))
    if share in (0, 1) or not len(labels):
        return Classifier(np.zeros(BUCKETS, np.float32), prior)
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1, 1, (BUCKETS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    layer, bias = np.zeros((DIMENSIONS, 2), np.float32), np.array([-prior / 2, prior / 2], np.float32)
    steps, step = EPOCHS * len(examples), 0
    for _ in range(EPOCHS):
        for i in random.permutation(len(examples)):
            rows, weights, label = examples[i]
            rate = RATE * (1 - step / steps)
            step += 1
            if not len(rows):
                continue
            average = weights @ vectors[rows]
            odds = average @ layer + bias
            error = np.exp(odds - odds.max())
            error /= error.sum()
            error[label] -= 1
            back = layer @ error / max(1, (layer * layer).sum())
            layer -= rate * np.outer(average, error)
            bias -= 0.1 * rate * error
            # Scaled so that the document's average moves by one full step, however many rows it has.
            vectors[rows] -= rate * np.outer(weights / (weights @ weights), back)
    toward = layer[:, 1] - layer[:, 0]
    return Classifier(vectors @ toward, float(bias[1] - bias[0]))


def training_examples(docs: DataFrame, labels: DataFrame, label: str, limit: int,
                      key: str = "doc_id", text: str = "text") -> list[tuple[np.ndarray, np.ndarray, int]]:
    """Features and 0/1 labels of at most ``limit`` labelled documents."""
    chosen = (labels.where(F.col(label).isin(0, 1)).select(key, F.col(label).cast("int").alias("y"))
              .dropDuplicates([key]).orderBy(F.xxhash64(key), key).limit(limit))
    found = annotate(docs.select(key, text).join(F.broadcast(chosen), key), "f",
                     "rows binary, weights binary",
                     lambda texts: (tuple(a.tobytes() for a in features(t)) for t in texts),
                     text, [key, "y"])
    rows = found.select("y", "f.rows", "f.weights", key).collect()
    return [(np.frombuffer(r.rows, np.int32), np.frombuffer(r.weights, np.float32), r.y)
            for r in sorted(rows, key=lambda r: r[3])]


def score_texts(docs: DataFrame, model: Classifier, name: str = "quality", text: str = "text",
                keep: list[str] | None = None) -> DataFrame:
    """``docs`` with a struct ``name`` holding the ``score`` of each text between 0 and 1.

    Null and empty texts score by the classes' shares alone.
    """
    return annotate(docs, name, "score double", lambda texts: zip(model.scores(texts)),
                    text, keep)


def train_quality(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> Classifier:
    """A classifier for the ``quality`` labels of every fold but the held-out one."""
    return train(training_examples(docs, labels.where(~_held_out()), "quality", limit))


def _held_out() -> F.Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % HELD_OUT_OF == HELD_OUT_FOLD


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how likely it is to be of good quality, judged by its text alone."""
    docs = read_table(spark, data_dir, "documents")
    model = train_quality(docs, read_table(spark, data_dir, "labels", spread=False))
    scored = score_texts(docs, model, "found", keep=["doc_id"])
    return scored.select("doc_id", _held_out().alias("held_out"), "found.score",
                         (F.col("found.score") >= GOOD).cast("int").alias("predicted"))
