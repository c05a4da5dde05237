"""Packing, vector codes and the tree of conversations against brute-force versions on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sparkmine.llm import packing, prefix_tree, vector_codes

# Made-up texts: null, empty, long, repeated and with characters beyond ASCII.
TEXTS = [None, "", " \n\t", "a", "word " * 5000, "same text", "same text", "é ü 漢字 🙂 ΑΣ",
         "Don't!! I'LL go\x1c<|endoftext|><|ENDOFTEXT|> 12,5", "x" * 3000 + " y"]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i % 8, t, "x", 7) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, piece string, sequence int").repartition(3)


def test_packed_documents_hold_every_token_once_without_padding(spark, documents, tmp_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    packed = packing.pack_documents(documents, longest=64)
    rows = packed.collect()
    assert sorted(r.sequence_id for r in rows) == list(range(len(rows)))
    by_id = sorted(rows, key=lambda r: r.sequence_id)
    assert [r.piece.length for r in by_id] == sorted((r.piece.length for r in rows), reverse=True)
    assert {r.piece.length for r in rows} <= {1, 2, 4, 8, 16, 32, 64}
    expected = Counter()
    for i, text in enumerate(TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        start = 0
        for length in packing.piece_lengths(len(ids), 64):
            expected[i % 8, start, len(ids), tuple(ids[start:start + length])] += 1
            start += length
        assert start == len(ids)
    found = Counter((r.doc_id, r.piece.start, r.piece.doc_tokens, tuple(np.frombuffer(r.piece.ids, "<u4").tolist()))
                    for r in rows)
    assert found == expected
    packing.write_by_length(packed, f"{tmp_path}/sequences")
    again = spark.read.parquet(f"{tmp_path}/sequences").where("length = 64")
    assert again.count() == sum(r.piece.length == 64 for r in rows)
    assert packing.pack_documents(documents.limit(0)).isEmpty()


def test_piece_checksums(spark, documents, tmp_path):
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    rows = packing.packed_pieces(spark, str(tmp_path)).collect()
    ends = [r for r in rows if r.doc_tokens == 1]
    assert len(ends) == 3 and {r.ids_crc32 for r in ends} == {zlib.crc32(b"\1\0\0\0")}
    assert {r.offset for r in rows} == {0} and max(r.length for r in rows) == packing.MAX_TOKENS


@pytest.mark.parametrize("kind", [np.int64, object])
def test_equal_average_search_finds_the_first_nearest_entry(kind):
    pick = np.random.default_rng(3)
    for size, spread in ((1, 5), (4, 3), (16, 900)):
        book = pick.integers(-spread, spread, (40, size))
        parts = pick.integers(-2 * spread, 2 * spread, (300, size))
        gaps = ((parts[:, None] - book) ** 2).sum(2)
        found, gap = vector_codes.nearest_entries(parts.astype(kind), book.astype(kind))
        assert found.tolist() == gaps.argmin(1).tolist() and gap.tolist() == gaps.min(1).tolist()


def _codes(vectors: dict[int, list[int]], rounds: int = 4):
    """The same compression without Spark and without the search's shortcuts."""
    parts = {i: np.array(v).reshape(4, -1) for i, v in vectors.items()}
    books = np.stack([parts[i] for i in sorted(parts)[:256]], 1)
    for turn in range(rounds + 1):
        near = {i: [((books[p] - v[p]) ** 2).sum(1) for p in range(4)] for i, v in parts.items()}
        if turn == rounds:
            return books, {i: ([int(g.argmin()) for g in x], sum(int(g.min()) for g in x)) for i, x in near.items()}
        new = books.copy()
        for p in range(4):
            for e in range(books.shape[1]):
                if own := [parts[i][p] for i in parts if near[i][p].argmin() == e]:
                    new[p, e] = np.sum(own, 0) // len(own)
        books = new


def test_compressed_embeddings_equal_brute_force(spark, tmp_path):
    pick = random.Random(4)
    rows = [(i, [pick.uniform(-0.01, 0.01) for _ in range(8)], i % 3 or None, "x") for i in range(700)]
    # Made-up odd rows: no vector, nulls and values that aren't finite within, and a repeated vector.
    odd = [(-1, None, 1, "x"), (-2, [None] * 8, 1, "x"), (-3, [float("nan")] * 8, None, "x"), (-4, [float("inf")] * 8, 2, "x")]
    rows += [*odd, (700, rows[5][1], None, "x")]
    schema = "vec_id long, embedding array<float>, label int, error string"
    spark.createDataFrame(rows, schema).repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    vectors = {i: np.floor(np.array(v, np.float32).astype(float) * 1024).astype(int).tolist() for i, v, *_ in rows if i >= 0}
    books, codes = _codes(vectors)
    labels = {i: label for i, _, label, _ in rows if i >= 0}
    sums = Counter()
    for i, (_, error) in codes.items():
        sums[labels[i]] += error
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    got = vector_codes.compressed_embeddings(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got)) == sorted(
        (i, "".join(f"{e:02x}" for e in code), error, sums[labels[i]], digest) for i, (code, error) in codes.items())


def test_codes_of_few_huge_or_no_vectors(spark):
    huge = 3 * 2 ** 28
    vectors = spark.createDataFrame([(1, [huge, -huge]), (2, [5, 5]), (2, [5, 6])], "id long, vector array<long>")
    books = vector_codes.learn_codebooks(vectors, parts=2, entries=9)
    coded = vector_codes.encode_vectors(vectors, books)
    back = vector_codes.decode_vectors(coded, books)
    assert {tuple(r.vector) for r in back.collect()} == {(huge, -huge), (5, 5), (5, 6)}
    assert {r.error for r in coded.collect()} == {0}
    none = vector_codes.learn_codebooks(vectors.limit(0), parts=2)
    assert none.size == 0 and vector_codes.encode_vectors(vectors.limit(0), none).isEmpty()
    with pytest.raises(PySparkException, match="need 2 components"):
        vector_codes.encode_vectors(vectors.select("id", F.array(F.lit(1).cast("long")).alias("vector")), books).count()


def _tree(turns: list[tuple], more: set[int]) -> set[tuple]:
    own = defaultdict(list, {c: [] for c in more})
    for conv, turn, role, text in turns:
        if conv is not None:
            own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: tuple(x[2:] for x in sorted(v)) for c, v in own.items()}
    members, below, totals, nodes = defaultdict(list), defaultdict(list), {}, set()
    for conv, path in own.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    for path in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        leaves = sum(totals[k][0] for k in below[path]) or 1
        totals[path] = leaves, (len(members[path]) - 1) * words + sum(totals[k][1] for k in below[path])
        if path:
            below[path[:-1]].append(path)
        ends = ",".join(str(c) for c in sorted(members[path]) if own[c] == path)
        nodes.add((min(members[path]), len(path), min(members[path[:-1]]) if path else None, len(members[path]),
                   len(below[path]), *totals[path], hashlib.sha256(ends.encode()).hexdigest()))
    return nodes


def test_tree_of_conversations_equals_brute_force(spark):
    pick = random.Random(2)
    # Made-up turns: few different ones, so that many conversations begin alike, and two very long conversations.
    turns = [(c, t, pick.choice(["user", None]), pick.choice(["hi you", "no", None, ""]))
             for c in range(60) for t in range(pick.randint(0, 5))]
    turns += [(c, t, "user", f"turn {t}" if t < 150 or c == 70 else "other") for c in (70, 71) for t in range(210)]
    turns += [turns[0], turns[0], (3, None, "user", "first"), (None, 1, "user", "nobody's")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(4)
    ids = spark.createDataFrame([(c,) for c in [*range(61), None]], "conv_id long")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    got = [tuple(r) for r in prefix_tree.prefix_tree(table, ids).select(columns).collect()]
    assert len(got) == len(set(got)) and set(got) == _tree(turns, set(range(61)))


def test_tree_without_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_tree.prefix_tree(none).isEmpty()
