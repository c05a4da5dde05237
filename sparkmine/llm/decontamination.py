"""Finding benchmark questions and answers inside training documents.

Every benchmark text is cut into windows of consecutive words, and one
Aho-Corasick automaton over all windows scans each document once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.llm.texts import annotate
from sparkmine.sources.tables import read_table

WINDOW_WORDS = 10
#: Benchmark text that one automaton may hold; it is shipped to every task.
MAX_BENCHMARK_BYTES = 64 << 20

#: Lower-cases A-Z, keeps a-z, 0-9 and all bytes of non-ASCII characters, blanks the rest.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
              for b in range(256))

FIELDS = ("n_words long, n_hit long, n_items long, items array<string>, "
          "spans array<struct<start: long, end: long>>")


def words(text: bytes) -> list[bytes]:
    """The normalised words of a UTF-8 text."""
    return text.translate(_FOLD).split()


def _windows(item: list[bytes], size: int) -> Iterator[list[bytes]]:
    """The windows of an item's words: all words at once when there are fewer than ``size``."""
    if item:
        for start in range(max(1, len(item) - size + 1)):
            yield item[start:start + size]


def _patterns(items: Iterable[tuple[str, bytes]], size: int) -> dict[str, tuple[int, list[str]]]:
    """Spaced window text -> (its number of words, the ids of the items that hold it)."""
    found: dict[bytes, set[str]] = defaultdict(set)
    for item_id, text in items:
        for window in _windows(words(text), size):
            found[b" " + b" ".join(window) + b" "].add(item_id)
    return {k.decode("latin-1"): (k.count(b" ") - 1, sorted(v)) for k, v in found.items()}


def _scan(text: bytes, automaton: ahocorasick.Automaton) -> tuple:
    folded = text.translate(_FOLD)
    found = folded.split()
    hits = []
    if found and len(automaton):
        spaced = b" " + b" ".join(found) + b" "
        hits = list(automaton.iter(spaced.decode("latin-1")))
    if not hits:
        return len(found), 0, 0, [], []
    # A hit ends at the blank after its last word; blanks before it count the words.
    blanks = np.flatnonzero(np.frombuffer(spaced, np.uint8) == 32)
    last = np.searchsorted(blanks, [end for end, _ in hits])
    edges = np.zeros(len(found) + 1, np.int64)
    np.add.at(edges, last - [n for _, (n, _) in hits], 1)
    np.add.at(edges, last, -1)
    hit = np.cumsum(edges)[:-1] > 0
    items = sorted(set().union(*(ids for _, (_, ids) in hits)))
    return len(found), int(hit.sum()), len(items), items, _original_spans(text, folded, hit)


def _original_spans(text: bytes, folded: bytes, hit: np.ndarray) -> list[dict]:
    """Runs of hit words as code point offsets into the original text."""
    inside = np.concatenate([[0], (np.frombuffer(folded, np.uint8) != 32).view(np.int8), [0]])
    turns = np.diff(inside)
    starts, ends = np.flatnonzero(turns == 1), np.flatnonzero(turns == -1)
    runs = np.diff(np.concatenate([[0], hit.view(np.int8), [0]]))
    points = np.concatenate([[0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)])
    return [{"start": int(points[a]), "end": int(points[b])}
            for a, b in zip(starts[runs[:-1] == 1], ends[np.flatnonzero(runs == -1) - 1])]


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, name: str = "found",
                        text: str = "text", keep: list[str] | None = None,
                        window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with a struct ``name`` telling which words also stand in a benchmark text.

    ``benchmark`` has ``item_id`` and ``text``.  The struct holds the number of
    words, of words inside any occurrence of an item's window, and of items
    found; the item ids sorted as strings; and the hit passages as code point
    offsets into the original text.  Null and empty texts have no words; items
    without id or words take no part; repeated items count once.  A benchmark
    above ``MAX_BENCHMARK_BYTES`` is refused: pass it in parts.
    """
    rows = benchmark.where("item_id is not null and text is not null").select(
        F.col("item_id").cast("string"), F.col("text").cast("binary"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > MAX_BENCHMARK_BYTES:
        raise ValueError(f"benchmark texts take {size} bytes, more than {MAX_BENCHMARK_BYTES}; "
                         "search for them in several parts")
    patterns = _patterns(((i, bytes(t)) for i, t in rows.collect()), window)

    def search(texts: list[bytes]) -> Iterator[tuple]:
        if not built:
            automaton = ahocorasick.Automaton()
            for pattern, value in patterns.items():
                automaton.add_word(pattern, value)
            if patterns:
                automaton.make_automaton()
            built.append(automaton)
        return (_scan(t, built[0]) for t in texts)

    built: list[ahocorasick.Automaton] = []
    return annotate(docs, name, FIELDS, search, text, keep)


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its words repeat a benchmark text and a digest of the items found."""
    found = find_benchmark_text(read_table(spark, data_dir, "documents"),
                                read_table(spark, data_dir, "benchmark", spread=False),
                                keep=["doc_id"])
    return found.select(
        "doc_id", "found.n_words", "found.n_hit", "found.n_items",
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"), "found.spans")
