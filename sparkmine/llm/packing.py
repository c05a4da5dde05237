"""Training sequences that never cross documents, by power-of-two decomposition.

A document's tokens are cut into full sequences and, for what is left, into one piece
for each binary digit of its length.  Every piece is a sequence of its own, so no
sequence needs padding, and sequences are numbered by length: those of one
length follow each other and can be batched together.
"""

from __future__ import annotations

import functools
import os
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer, pre_tokenizers

from sparkmine.config import ensure_checkpoint_dir
from sparkmine.llm.texts import TEXTS_PER_CALL
from sparkmine.sources.tables import read_table

MAX_TOKENS = 2048
#: The id that ends every document.
END_ID = 1
#: Stretches of text between spaces that a task remembers before it starts afresh.
MEMORY_STRETCHES = 1_500_000
#: Stretches of visible ASCII and the accented letters of western European languages.
_PLAIN = re.compile(r"[!-~À-ÖØ-öø-ÿ]*")
#: How the vocabulary's file cuts such a stretch into words, once it is in lower case.
_WORDS = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class _Words(dict):
    """Lower-case words -> packed token ids, looked up in the vocabulary when first asked for."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.model = tokenizer.model
        self.spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str

    def __missing__(self, word: str) -> bytes:
        spelt = word if word.isascii() else self.spell(word)[0][0]
        self[word] = ids = _packed([t.id for t in self.model.tokenize(spelt)])
        return ids


class StretchEncoder(dict):
    """Stretches of text without spaces -> packed token ids, for a tokenizer that drops white space.

    Plain stretches are put together from their words; those with special tokens or
    other characters go through the whole tokenizer.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.words = _Words(self.tokenizer)

    def __missing__(self, stretch: str) -> bytes:
        if _PLAIN.fullmatch(stretch) and "<|" not in stretch:
            ids = b"".join(map(self.words.__getitem__, _WORDS.findall(stretch.lower())))
        else:
            ids = _packed(self.tokenizer.encode(stretch, add_special_tokens=False).ids)
        self[stretch] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The token ids of a text, as little-endian 32-bit integers."""
        if len(self) > MEMORY_STRETCHES:
            self.clear()
            self.words.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@functools.lru_cache(maxsize=2)
def _encoder(path: str) -> StretchEncoder:
    return StretchEncoder(path)


def default_vocabulary() -> str:
    """The vocabulary of lower-case words in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def piece_lengths(tokens: int, longest: int = MAX_TOKENS) -> list[int]:
    """Powers of two that add up to ``tokens``, largest first and none above ``longest``."""
    full, rest = divmod(tokens, longest)
    return [longest] * full + [1 << b for b in range(longest.bit_length() - 2, -1, -1) if rest >> b & 1]


def cut_documents(docs: DataFrame, longest: int = MAX_TOKENS, vocabulary: str | None = None,
                  text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """One row per piece: the ``keep`` columns of its document (all by default) and a struct ``piece``.

    ``piece`` has ``start`` (the document's tokens before it), ``length``, ``doc_tokens``,
    ``ids`` (little-endian 32-bit integers) and ``nth``, its place among the pieces
    of its length in the same task.  ``longest`` is a power of two.  Null and empty texts hold
    nothing but the end token; repeated rows are cut like any other; a column already
    called ``piece`` is replaced.  Nothing is shuffled.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError(f"the longest piece must be a power of two, not {longest}")
    path = vocabulary or default_vocabulary()
    kept = [c for c in (docs.columns if keep is None else keep) if c != "piece"]
    source = docs.select(*kept, F.col(text).alias("piece"))
    piece = T.StructType.fromDDL("start long, length int, doc_tokens long, ids binary, nth long")
    schema = T.StructType([*docs.select(*kept).schema, T.StructField("piece", piece)])
    end = np.array([END_ID], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, seen = _encoder(path), dict.fromkeys(piece_lengths(2 * longest - 1, longest), 0)
        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS_PER_CALL):
                part = batch.slice(first, TEXTS_PER_CALL)
                owner, rows = [], []
                for i, body in enumerate(part.column(len(kept)).to_pylist()):
                    ids, start = encoder.encode(body or "") + end, 0
                    for length in piece_lengths(len(ids) // 4, longest):
                        owner.append(i)
                        rows.append((start, length, len(ids) // 4, ids[4 * start:4 * (start + length)], seen[length]))
                        start, seen[length] = start + length, seen[length] + 1
                types = [pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.int64()]
                made = pa.StructArray.from_arrays([pa.array(v, t) for v, t in zip(zip(*rows), types)], piece.names)
                chosen = part.select(kept).take(pa.array(owner, pa.int64())).columns if kept else []
                yield pa.RecordBatch.from_arrays([*chosen, made], [*kept, "piece"])

    return source.mapInArrow(run, schema)


def number_sequences(pieces: DataFrame) -> DataFrame:
    """Rows of :func:`cut_documents` with a ``sequence_id``, gapless from 0, the longest sequences first.

    ``pieces`` may have lost fields of ``piece`` that aren't needed, but for ``length`` and ``nth``.
    The rows are written to the checkpoint folder; the numbers then follow from how
    many pieces of each length each task made, one small row per task and length.
    """
    ensure_checkpoint_dir(pieces.sparkSession)
    placed = pieces.withColumn("_task", F.spark_partition_id()).checkpoint()
    made = placed.groupBy(F.col("piece.length").alias("_length"), F.col("_task").alias("_from")).count()
    order = Window.orderBy(F.col("_length").desc(), "_from")
    before = made.select("_length", "_from", (F.sum("count").over(order) - F.col("count")).alias("_before"))
    same = (F.col("piece.length") == F.col("_length")) & (F.col("_task") == F.col("_from"))
    return (placed.join(F.broadcast(before), same)
            .withColumn("sequence_id", F.col("_before") + F.col("piece.nth"))
            .drop("_task", "_length", "_from", "_before"))


def pack_documents(docs: DataFrame, longest: int = MAX_TOKENS, vocabulary: str | None = None,
                   text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """All tokens of ``docs`` as sequences whose lengths are powers of two, one row each.

    See :func:`cut_documents` for the columns and for odd rows; ``sequence_id`` is added.
    """
    return number_sequences(cut_documents(docs, longest, vocabulary, text, keep))


def write_by_length(sequences: DataFrame, path: str) -> None:
    """Write packed sequences with one folder per length, so that a training job can batch equal ones."""
    sequences.withColumn("length", F.col("piece.length")).write.partitionBy("length").parquet(path)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its token ids."""
    pieces = cut_documents(read_table(spark, data_dir, "documents"), keep=["doc_id"])
    small = pieces.select("doc_id", F.crc32("piece.ids").alias("ids_crc32"), F.col("piece").dropFields("ids").alias("piece"))
    return number_sequences(small).select(
        "doc_id", "piece.start", F.col("piece.length").cast("long").alias("length"), "ids_crc32",
        "piece.doc_tokens", "sequence_id", F.lit(0).cast("long").alias("offset"))
