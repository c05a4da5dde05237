"""Whole corpus jobs, digests included, against plain Python over small tables that the tests write."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from sparkmine.llm import decontamination, repeats, simhash


def _sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.fixture
def folder(spark, tmp_path):
    """Writes tables to a folder of their own and returns it."""
    def write(**tables):
        for name, (rows, schema) in tables.items():
            spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)
    return write


def _made_up_texts(count: int, seed: int) -> list[str | None]:
    """Made-up texts of few words, so that long passages repeat; null, empty and odd ones among them."""
    draw = random.Random(seed)
    words = ["Alpha", "beta", "né", "x1", "the", "Q", "delta-nine", "zz"]
    passages = [" ".join(draw.choices(words, k=draw.randint(5, 30))) for _ in range(8)]
    texts = [draw.choice([" ", "\n", "; "]).join(draw.choices(passages, k=draw.randint(1, 3)) + draw.choices(words, k=6))
             for _ in range(count)]
    return [None, "", " \t", *texts, texts[0]]


def _benchmark_hits(texts, items, size=10):
    def words(text):
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)

    windows = {}
    for item, text in items:
        found = words(text)
        windows[item] = {tuple(found[i:i + size]) for i in range(max(1, len(found) - size + 1))} - {()}
    for doc, text in enumerate(texts):
        mine = words(text)
        hit, held = set(), set()
        for item, wanted in windows.items():
            for window in wanted:
                for i in range(len(mine) - len(window) + 1):
                    if tuple(mine[i:i + len(window)]) == window:
                        hit |= set(range(i, i + len(window)))
                        held.add(item)
        yield doc, len(mine), len(hit), len(held), _sha(",".join(sorted(held)).encode()), bool(hit)


def test_benchmark_hits_equal_every_window(spark, folder):
    texts = _made_up_texts(60, seed=1)
    items = [(f"i{n}", t) for n, t in enumerate(_made_up_texts(12, seed=1))] + [("short", "né x1 the Q"), ("none", "..")]
    path = folder(documents=(list(enumerate(texts)), "doc_id long, text string"), benchmark=(items, "item_id string, text string"))
    found = decontamination.benchmark_hits(spark, path).drop("spans").collect()
    expected = list(_benchmark_hits(texts, items))
    assert sorted(tuple(r) for r in found) == expected and any(e[-1] for e in expected)


def test_repeat_removal_equals_every_string(spark, folder):
    texts = _made_up_texts(80, seed=2)
    raw, first, expected = [(t or "").encode() for t in texts], {}, []
    for doc, text in enumerate(raw):
        gone = bytearray(len(text))
        for i in range(len(text) - 49):
            if first.setdefault(text[i:i + 50], doc) < doc:
                gone[i:i + 50] = b"\1" * 50
        kept = bytes(c for c, g in zip(text, gone) if not g)
        expected.append((doc, len(text), sum(gone), len(re.findall(b"\1+", gone)), _sha(kept)))
    unnamed = (None, len(raw[3]), 0, 0, _sha(raw[3]))  # without an id it is compared with no other
    path = folder(documents=([*enumerate(texts), (None, texts[3])], "doc_id long, text string"))
    found = [tuple(r) for r in repeats.repeat_removal(spark, path).collect()]
    assert unnamed in found and len(found) == len(expected) + 1
    assert sorted(r for r in found if r != unnamed) == expected and any(e[2] for e in expected)


def test_near_duplicates_go_wherever_the_key_stands(spark):
    rows = [("one two three four", 5), ("one two three four", 2), ("something else entirely here", 3), ("one two three four", None)]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "text string, doc_id long"))
    assert kept.columns == ["text", "doc_id"]
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, rows[0][0]), (2, rows[0][0]), (3, rows[2][0])]
