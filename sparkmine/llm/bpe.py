"""Byte-level BPE encoding and decoding with a published vocabulary.

Words that a task has not met before are merged together: the symbols of all of
them lie in one flat array, and every round finds each word's lowest-ranked pair
by binary search in the sorted pair keys.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
from collections.abc import Iterator

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession

from sparkmine.llm.texts import annotate
from sparkmine.sources.tables import read_table

#: How byte-level vocabularies cut a text into words before merging.
_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Words a task remembers before it starts afresh.
MEMORY_WORDS = 400_000
_NO_RANK = np.iinfo(np.int64).max


def _byte_characters() -> dict[str, int]:
    """The character that stands for each byte in vocabulary files -> the byte.

    Printable Latin-1 characters stand for themselves, the other bytes for U+0100 onwards.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """Tokens and merge rules of a tokenizer file, with word-wise encoding and decoding."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        byte_of = _byte_characters()
        ids = spec["model"]["vocab"]
        self.bytes_of = {i: bytes(byte_of[c] for c in token) for token, i in ids.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of |= {i: token.encode() for token, i in self.special.items()}
        self.byte_ids = np.zeros(256, np.int64)
        for character, byte in byte_of.items():
            self.byte_ids[byte] = ids[character]
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in merges], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([ids[a + b] for a, b in merges], np.int64)

    def _pair_ranks(self, symbols: np.ndarray, owner: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The rank of the pair that starts at each position ``at``, or ``_NO_RANK``."""
        after = np.minimum(at + 1, len(symbols) - 1)
        keys = symbols[at] << 32 | symbols[after]
        found = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        known = (self.keys[found] == keys) & (owner[at] == owner[after]) & (at < after)
        return np.where(known, self.ranks[found], _NO_RANK)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """The token ids of each word (none of them empty), as packed 32-bit integers."""
        symbols = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
        rank = self._pair_ranks(symbols, owner, np.arange(len(symbols)))
        done = []
        while len(symbols):
            starts = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            lowest = np.repeat(np.minimum.reduceat(rank, starts),
                               np.diff(np.append(starts, len(symbols))))
            drop = lowest == _NO_RANK
            done.append((owner[drop], symbols[drop]))
            left = np.flatnonzero((rank == lowest) & ~drop)
            left = left[_every_other(left)]
            symbols[left] = self.merged[rank[left]]
            changed = np.zeros(len(symbols), bool)
            changed[left] = True
            drop[left + 1] = True
            symbols, owner, rank, changed = (x[~drop] for x in (symbols, owner, rank, changed))
            changed[:-1] |= changed[1:]
            at = np.flatnonzero(changed)
            rank[at] = self._pair_ranks(symbols, owner, at)
        owner = np.concatenate([o for o, _ in done])
        ids = np.concatenate([s for _, s in done])[np.argsort(owner, kind="stable")]
        packed = ids.astype(np.int32).tobytes()
        ends = (4 * np.cumsum(np.bincount(owner, minlength=len(words)))).tolist()
        return [packed[a:b] for a, b in zip([0, *ends], ends)]

    def pieces(self, text: str) -> list[str]:
        """The words of a text; special tokens are pieces of their own."""
        if not any(s in text for s in self.special):
            return _WORDS.findall(text)
        parts = regex.split("(" + "|".join(map(regex.escape, self.special)) + ")", text)
        return [w for p in parts for w in ([p] if p in self.special else _WORDS.findall(p))]

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace")


def _every_other(positions: np.ndarray) -> np.ndarray:
    """Of runs of neighbouring positions, the first, third, fifth and so on: pairs must not overlap."""
    fresh = np.concatenate([[True], np.diff(positions) != 1]) if len(positions) else np.zeros(0, bool)
    index = np.arange(len(positions))
    first = np.maximum.accumulate(np.where(fresh, index, 0)) if len(positions) else index
    return (index - first) % 2 == 0


class Encoder:
    """A vocabulary with a memory of the words met so far."""

    def __init__(self, path: str):
        self.vocabulary = Vocabulary(path)
        self.memory: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The token ids of every text."""
        if len(self.memory) > MEMORY_WORDS:
            self.memory.clear()
        split = [self.vocabulary.pieces(t) for t in texts]
        new = set().union(*split).difference(self.memory)
        special = self.vocabulary.special
        self.memory.update({w: np.int32(special[w]).tobytes() for w in new.intersection(special)})
        if plain := list(new.difference(special)):
            self.memory.update(zip(plain, self.vocabulary.merge([w.encode() for w in plain])))
        return (np.frombuffer(b"".join(map(self.memory.__getitem__, words)), np.int32)
                for words in split)


@functools.lru_cache(maxsize=2)
def _encoder(path: str) -> Encoder:
    return Encoder(path)


def default_vocabulary() -> str:
    """The byte-level vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode_texts(docs: DataFrame, name: str = "tokens", vocabulary: str | None = None,
                 text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with a struct ``name``: the text's token ``ids`` and the text ``decoded`` from them.

    The file ``vocabulary`` must lie at the same path on every executor.  A
    special token written in a text becomes that token.  Null and empty texts
    have no ids and decode to an empty text.
    """
    path = vocabulary or default_vocabulary()

    def encode(texts: list[bytes]) -> Iterator[tuple]:
        encoder = _encoder(path)
        for ids in encoder.encode([t.decode("utf-8", "replace") for t in texts]):
            yield ids, encoder.vocabulary.decode(ids)

    return annotate(docs, name, "ids array<int>, decoded string", encode, text, keep)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the number of tokens and digests of its token ids and of the text decoded from them."""
    path = default_vocabulary()

    def digest(texts: list[bytes]) -> Iterator[tuple]:
        encoder = _encoder(path)
        for ids in encoder.encode([t.decode("utf-8", "replace") for t in texts]):
            yield (len(ids), hashlib.sha256(",".join(map(str, ids.tolist())).encode()).hexdigest(),
                   hashlib.sha256(encoder.vocabulary.decode(ids).encode()).hexdigest())

    docs = read_table(spark, data_dir, "documents")
    found = annotate(docs, "found", "n_tokens long, ids_sha256 string, decoded_sha256 string",
                     digest, keep=["doc_id"])
    return found.select("doc_id", "found.*")
