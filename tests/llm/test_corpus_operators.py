"""Corpus operators against brute-force versions, on small made-up rows with odd ones among them."""

from __future__ import annotations

import os
import random
import re
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkmine.llm import (bpe, class_model, decontamination, products, quality, repeats, revisits, sanitising,
                           sharding, simhash)

SCHEMA = "doc_id long, text string, score double, n_words string"


def _docs(spark, texts):
    """Documents with two extra columns that share names with results."""
    return spark.createDataFrame([(i, t, 0.5, "x") for i, t in enumerate(texts)], SCHEMA).repartition(3)


ODD = [None, "", " \n\t", "a", "word " * 5000, "same text", "same text", "é ü 漢字 🙂"]


def test_benchmark_windows(spark):
    item = "One two three four five six seven eight nine ten eleven"
    docs = _docs(spark, [f"Hey! {item.upper()}, you", "one two three", "é short ANSWER, indeed", *ODD])
    benchmark = spark.createDataFrame([(1, item), (1, item), (20, "short answer"), (3, None), (4, "?!"), (None, "a")],
                                      "item_id long, text string")
    found = {r.doc_id: r.found for r in decontamination.find_benchmark_text(docs, benchmark).collect()}
    assert (found[0].n_words, found[0].n_hit, found[0]["items"]) == (13, 11, ["1"])
    assert found[0].spans[0].asDict() == {"start": 5, "end": 5 + len(item)}
    assert found[1].n_hit == 0 and found[2]["items"] == ["20"] and found[2].spans[0].start == 2
    assert [found[i].n_hit for i in range(3, 11)] == [0] * 8
    none = decontamination.find_benchmark_text(docs, benchmark.limit(0), keep=["doc_id"])
    assert none.where("found.n_hit > 0").isEmpty()


def test_tokens_equal_the_tokenizers_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = [*ODD, "It's  3<|endoftext|> o'clock\n\n now", "zq" * 3000, "aaaa" * 99 + "  \n x"]
    for row in bpe.encode_texts(_docs(spark, texts)).collect():
        expected = tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert row.tokens.ids == expected
        assert row.tokens.decoded == (row.text or "") == tokenizer.decode(expected, skip_special_tokens=False)


def test_near_duplicates_equal_all_pairs(spark):
    pick = random.Random(5)
    base = [pick.choice("abcdefghij") * 3 for _ in range(400)]
    texts = [*ODD]
    for _ in range(150):
        words = list(base)
        for _ in range(pick.randint(0, 3)):
            words[pick.randrange(400)] = "new"
        texts.append(" ".join(words))
    rows = {r.doc_id: r for r in simhash.near_duplicates(_docs(spark, texts)).collect()}
    codes = [simhash.fingerprint((t or "").encode()) for t in texts]
    component = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(codes):
            near = [component[j] for j, b in enumerate(codes) if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2]
            component[i] = min(near)
    assert [rows[i].fingerprint for i in range(len(texts))] == codes
    assert [rows[i].component for i in range(len(texts))] == component


def test_near_duplicates_keep_rows_without_a_key(spark):
    rows = [(1, "same text"), (2, "same text"), (None, "same text"), (None, "quite another one")]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([rows[0], *rows[2:]], key=str)


def test_every_row_is_masked_by_its_own_text(spark):
    # Made-up addresses; rows without a key, with one key for two texts, repeated, and columns that share names.
    rows = [(None, "to a@b.org now", 1, 2), (None, None, 1, 2), (7, "a manager text before me@home.org", 3, 4),
            (7, "write me@home.org", 5, 6), (7, "write me@home.org", 5, 6), (8, "", 7, 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _spans int, _masked int").repartition(3)
    want = [(k, t and t.replace("a@b.org", "<EMAIL>").replace("me@home.org", "<EMAIL>"), *more) for k, t, *more in rows]
    assert sorted(map(tuple, sanitising.mask_personal_data(docs).collect()), key=str) == sorted(want, key=str)
    assert sanitising.mask_personal_data(docs.limit(0)).isEmpty()


def test_repeats_equal_all_windows(spark):
    pick = random.Random(3)
    shared = ["".join(pick.choice("abé \n") for _ in range(pick.randint(40, 200))) for _ in range(12)]
    texts = [*ODD, "x" * 300, "y" + "x" * 200, "ab" * 100, "ab" * 70 + "c"]
    texts += ["".join(pick.choice(shared)[pick.randint(0, 20):] if pick.random() < .5 else
                      "".join(pick.choices("abcdefgh ", k=60)) for _ in range(6)) for _ in range(150)]
    raw, first = [(t or "").encode() for t in texts], {}
    for i, t in enumerate(raw):
        for s in range(len(t) - 49):
            first.setdefault(t[s:s + 50], i)
    for row in repeats.remove_repeats(_docs(spark, texts)).collect():
        text = raw[row.doc_id]
        gone = bytearray(len(text))
        for s in range(len(text) - 49):
            if first[text[s:s + 50]] < row.doc_id:
                gone[s:s + 50] = b"\1" * 50
        assert bytes(row.kept) == bytes(c for c, g in zip(text, gone) if not g)
        assert sum(s.end - s.start for s in row.removed) == sum(gone)


def test_a_repeated_passage_is_compared_in_one_place(spark):
    # Made-up texts: one long passage between words of each document's own.
    pick = random.Random(4)
    words = lambda n: " ".join("".join(pick.choices("abcdefgh", k=7)) for _ in range(n))
    passage = words(200)
    docs = spark.createDataFrame([(i, f"{words(20)} {passage} {words(20)}".encode()) for i in range(100)], "id long, text binary")
    slots, groups = 8, 8 * repeats.GROUPS_PER_PARTITION
    shared = repeats._shared_anchors(docs, slots, groups, 50)
    assert 0 < shared.count() <= slots * slots
    spans = repeats._repeated_spans(docs, shared, groups, 50).collect()
    assert len(spans) == len({r.doc for r in spans}) == 99


def test_repeats_in_empty_tables_and_repeated_rows(spark):
    docs = _docs(spark, ["x y " * 30, "before " + "x y " * 30, "short"])
    assert repeats.remove_repeats(docs.limit(0)).isEmpty()
    kept = sorted((r.doc_id, bytes(r.kept)) for r in repeats.remove_repeats(docs.union(docs)).collect())
    assert kept == 2 * [(0, b"x y " * 30)] + 2 * [(1, b"before")] + 2 * [(2, b"short")]


def test_personal_data_and_terms_that_give_it_away(spark):
    # Made-up addresses and numbers.
    texts = ["mail a.b@c.org_x@d.org now", "at 1.2.3.4 not 1.2.3.999", "card 4111 1111 1111 1111, not 4111 1111 1111 1112",
             "call +49 (30) 1234-567 or +1 2", "7" * 20_000, *ODD]
    texts += [f"{w} zorblax ann@host.org {w}er end" for w in ("one", "two", "six", "ten")] + ["plain words"] * 200
    texts += ["mail now at not card call or"] * 20  # words that stand in many texts tell nothing
    docs = _docs(spark, texts)
    found = {r.doc_id: [(sanitising.KINDS[s.kind], texts[r.doc_id][s.start:s.end]) for s in r.spans]
             for r in sanitising.find_personal_data(docs).collect()}
    assert found[0] == [("email", "a.b@c.org"), ("email", "_x@d.org")]
    assert found[1] == [("ip", "1.2.3.4")] and found[2] == [("card", "4111 1111 1111 1111")]
    assert found[3] == [("phone", "+49 (30) 1234-567")]
    assert not any(found[i] for i in range(4, 13)) and found[20] == []
    assert ("term", "zorblax") in found[13]
    masked = {r.doc_id: r.text for r in sanitising.mask_personal_data(docs).collect()}
    assert masked[1] == "at <IP> not 1.2.3.999" and masked[5] is None
    assert not re.search("zorblax|ann@", masked[13]) and masked[20] == "plain words"


def test_a_name_beside_an_address_in_a_single_text_is_masked(spark):
    # A made-up name and address.
    docs = _docs(spark, ["write to zorblax at zb@host.org today", *["write to us at noon today"] * 200])
    masked = sanitising.mask_personal_data(docs).where("doc_id < 2").orderBy("doc_id").collect()
    assert [r.text for r in masked] == ["write to <TERM> at <EMAIL> today", "write to us at noon today"]


def test_texts_are_not_joined_by_key_to_find_terms_unless_keys_repeat(spark, capsys):
    # A made-up name, in one place spelled with a long s, and a made-up address.
    texts = [(0, "write to smithx at sx@host.org today"), (1, "\u017fmithx is out"), (None, "ask smithx at sx@host.org"), *[(i, "write to us at noon today") for i in range(2, 200)]]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    terms = lambda df: sorted((r.doc_id, s.start, s.end) for r in df.where("doc_id < 2").collect() for s in r.spans if sanitising.KINDS[s.kind] == "term")
    found = sanitising.find_personal_data(docs)
    assert terms(found) == [(0, 9, 15)] and [s.kind for s in found.where("doc_id IS NULL").first().spans] == [0]
    capsys.readouterr()
    found.explain()
    assert "Inner" not in capsys.readouterr().out
    # Texts with one key share their terms, in any spelling.
    again = sanitising.find_personal_data(docs.withColumn("doc_id", F.expr("if(doc_id = 1, 0, doc_id)")))
    assert terms(again) == [(0, 0, 6), (0, 9, 15)]


def test_a_word_often_beside_an_address_in_one_text_is_no_telling_term(spark):
    # A made-up address.
    texts = [" ".join(f"gateway 10.1.2.3 {a}{b}x" for a in "abcdefgh" for b in "abcdefgh")]
    texts += ["the gateway is open"] * 100 + ["plain words"] * 200
    found = sanitising.find_personal_data(_docs(spark, texts)).where("doc_id between 1 and 100")
    assert found.where(F.size("spans") > 0).isEmpty()


@pytest.mark.parametrize("dimensions", [1, 4])
def test_products_equal_all_products(spark, dimensions):
    random_ = np.random.default_rng(2)
    vectors = random_.integers(-40, 40, (300, dimensions)) * random_.integers(0, 9, (300, 1))
    vectors[100:200] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows + [(900, None), (901, [None] * dimensions), (902, [1] * 7)],
                                  "id long, vector array<long>")
    found = products.top_products(table, table.where("id % 20 = 0"), 5).collect()
    expected = []
    for q in range(0, 300, 20):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        expected += [(q, rank, int(i), int(scores[i])) for rank, i in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == expected


def test_shards_are_even_and_keep_groups(spark):
    rows = [(i, "hot" if i % 3 == 0 else f"g{i // 4}" if i < 400 else None) for i in range(1001)]
    placed = sharding.assign_shards(spark.createDataFrame(rows, "id long, of string"), "id", "of", 4).collect()
    slots = [sorted(r.slot for r in placed if r.shard == s) for s in range(4)]
    assert sorted(map(len, slots)) == [250, 250, 250, 251] and all(s == list(range(len(s))) for s in slots)
    groups = {}
    for r in placed:
        groups.setdefault(r.of, set()).add(r.shard)
    assert sum(len(v) > 1 for k, v in groups.items() if k and k != "hot") <= 10


@pytest.mark.parametrize("hot, needed", [(2700, 6), (520, 2)])
def test_groups_larger_than_a_shard_fill_few_shards(spark, hot, needed):
    rows = [(i, "hot" if i < hot else f"g{i // 4}") for i in range(8000)]
    placed = sharding.assign_shards(spark.createDataFrame(rows, "id long, of string"), "id", "of", 16).collect()
    sizes = [sum(r.shard == s for r in placed) for s in range(16)]
    assert sizes == [500] * 16
    held = sorted((sum(r.shard == s and r.of == "hot" for r in placed) for s in range(16)), reverse=True)
    assert sum(held[:needed]) > 0.95 * hot


def test_class_model_predicts_held_out_texts_better_than_single_words(spark):
    pick = random.Random(1)
    kinds = [[f"{k}{i}" for i in range(30)] for k in "abc"]
    texts = [" ".join(pick.choice(kinds[i % 3]) for i in range(60)) for _ in range(300)]
    counts = class_model.word_counts(_docs(spark, texts[:250])).cache()
    model = class_model.fit(_docs(spark, texts[:250]), counts, choices=4)
    held = class_model.score_texts(_docs(spark, texts[250:] + ODD), counts, model).collect()
    assert len(held) == 50 + len(ODD)
    assert all(r.score > r.base_score + 10 for r in held if r.doc_id < 50)
    assert all(r.n_tokens == 1 and r.n_known == 1 for r in held if r.doc_id in (50, 51, 52))
    empty = _docs(spark, texts[:1]).limit(0)
    assert class_model.fit(empty, class_model.word_counts(empty)).tokens == 0


def test_every_word_with_enough_occurrences_gets_a_class_of_its_kind(spark):
    pick = random.Random(6)
    kinds = [[f"{k}{i}" for i in range(1500)] * 20 for k in "ab"]
    for kind in kinds:
        pick.shuffle(kind)
    # Words of one kind always follow those of the other.
    pairs = [f"{a} {b}" for a, b in zip(*kinds)]
    docs = _docs(spark, [" ".join(pairs[i:i + 100]) for i in range(0, len(pairs), 100)] + ["seldom"])
    model = class_model.fit(docs, class_model.word_counts(docs).cache(), choices=4)
    assert len(model.index) == 3001 and b"seldom" not in model.index
    found = {k: {int(model.classes[i]) for w, i in model.index.items() if w[:1] == k} for k in (b"a", b"b")}
    assert not found[b"a"] & found[b"b"]


def test_class_model_scores_each_of_repeated_rows(spark):
    docs = _docs(spark, ["often " * 20 + "rare words", "often rare"])
    counts = class_model.word_counts(docs).cache()
    model = class_model.fit(docs, counts)
    once = class_model.score_texts(docs, counts, model).collect()
    twice = class_model.score_texts(docs.union(docs), counts, model).collect()
    assert sorted(twice) == sorted(once + once)


def test_quality_scores_separate_made_up_kinds(spark):
    pick = random.Random(4)
    good = [" ".join(pick.choices(["calm", "river", "stone", "green", "walk"], k=40)) for _ in range(120)]
    bad = [" ".join([pick.choice(["buy", "cheap", "win"])] * 40) for _ in range(120)]
    docs = _docs(spark, [t for pair in zip(good, bad) for t in pair] + ODD)
    labels = docs.where("doc_id < 160").select("doc_id", (1 - F.col("doc_id") % 2).alias("quality"))
    model = quality.train_quality(docs, labels)
    scores = {r.doc_id: r.quality.score for r in quality.score_texts(docs, model).collect()}
    assert all((scores[i] > 0.5) == (i % 2 == 0) for i in range(160, 240))
    assert scores[240] == scores[241] and all(0 <= s <= 1 for s in scores.values())
    assert quality.train_quality(docs, labels.limit(0)).scores([b"any"]) == [0.5]


def test_revisits_take_the_latest_earlier_response(spark):
    day = lambda d, h=0: datetime(2026, 1, d, h)
    rows = [(1, "HTTP://A.org:80", day(1), 200, {"ETag": '"1"', "Content-Type": "text/html"}, "old"),
            (2, "http://a.org/", day(3, 5), 200, {"ETag": '"2"', "Content-Type": "text/html"}, "new"),
            (3, "http://a.org/#x", day(2), 304, {"etag": 'W/"1"', "Content-Type": "no", "Age": "3"}, None),
            (4, "http://a.org/", day(3, 5), 304, {"etag": '"1"'}, None), (5, "http://a.org/", day(3, 6), 304, {}, None),
            (6, "http://a.org/", day(9), 304, {"etag": '"1"'}, None), (7, "http://b.org/", day(9), 304, None, None),
            (8, None, day(9), 304, {}, None)]
    records = spark.createDataFrame(rows, "record_id long, url string, fetched_at timestamp, status int, "
                                          "headers map<string,string>, body string")
    found = {r.record_id: r for r in revisits.resolve_revisits(records).collect()}
    assert {i: (r.response_id, r.outcome, r.body) for i, r in found.items()} == {
        3: (1, "resolved", "old"), 4: (1, "resolved", "old"), 5: (2, "resolved", "new"), 6: (2, "changed", None),
        7: (None, "missing", None), 8: (None, "missing", None)}
    assert found[3].headers == {"etag": 'W/"1"', "content-type": "text/html", "age": "3"}
