"""Personal data in texts, and the terms that give it away.

Addresses and numbers are found by their form.  Words that stand beside one of
them, and hardly anywhere else, tell a reader whose it is: how much they tell is
estimated from counts over the whole corpus, and words that tell too much are
marked as well.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.config import ensure_checkpoint_dir
from sparkmine.sources.tables import read_table

# The guards before the first character keep long runs from being tried again at each position.
_LOCAL = "A-Za-z0-9._%+-"
#: Kind -> the form of its matches, in the order in which kinds are reported.
PATTERNS = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = (*PATTERNS, "term")
#: Words on either side of personal data that may give it away.
CONTEXT_WORDS = 4
#: Documents with a word, but without the personal data, that are added to its counts: chance weighs
#: most on rare words, yet one that stands in a single document, beside the data, still tells enough.
UNSEEN = 0.5
#: A word tells too much if it leaves at most so many bits open about whose data it stands beside ...
MAX_BITS_LEFT = 1.0
#: ... and tells at least so many.
MIN_BITS_TOLD = 5.0
SPAN = "struct<kind: int, start: int, end: int, value: string>"
#: As many terms at most are sent to every task.
FEW_TERMS = 100_000


def _spans(text: Column, kind: int, pattern: Column) -> Column:
    """All matches as spans of code points: what lies between the matches gives their places."""
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, pattern, F.lit(0)).alias("hit"))

    def add(done: Column, part: Column) -> Column:
        start = done["end"] + F.length(part["gap"])
        end = start + F.length(part["hit"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"),
                        part["hit"].alias("value"))
        return F.struct(end.alias("end"), F.concat(done["spans"], F.array(span)).alias("spans"))

    begin = F.struct(F.lit(0).alias("end"), F.array().cast(f"array<{SPAN}>").alias("spans"))
    found = F.filter(parts, lambda p: p["hit"].isNotNull())
    return F.aggregate(found, begin, add, lambda done: done["spans"])


def _passing(spans: Column, check: Callable[[Column], Column]) -> Column:
    return F.filter(spans, lambda s: check(s["value"]))


def _count(spans: Column, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_address(value: Column) -> Column:
    """Whether all four parts of an IP address are at most 255."""
    def small(part: Column) -> Column:
        plain = F.regexp_replace(part, "^0+(?=[0-9])", "")
        return (F.length(plain) <= 3) & (F.substring(plain, 1, 3).cast("int") <= 255)
    return F.forall(F.split(value, r"\."), small)


def _is_card(value: Column) -> Column:
    """Whether 13 to 19 digits pass the Luhn check."""
    digits = _digits(value)

    def add(total: Column, place: Column) -> Column:
        digit = F.substr(digits, -place, F.lit(1)).cast("int") * (F.lit(2) - place % 2)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add)
    return F.when(F.length(digits).between(13, 19), total % 10 == 0).otherwise(False)


def personal_spans(text: Column) -> Column:
    """Spans of e-mail addresses, IP addresses, card and phone numbers, by kind and place."""
    none = F.array().cast(f"array<{SPAN}>")
    worth_a_look = (F.contains(text, F.lit("@")), text.rlike(r"[0-9]\.[0-9]"),
                    text.rlike("[0-9](?:[ -]?[0-9]){12}"), F.contains(text, F.lit("+")))
    checks = (None, _is_address, _is_card, lambda v: F.length(_digits(v)).between(9, 15))
    found = []
    for kind, (pattern, look, check) in enumerate(zip(PATTERNS.values(), worth_a_look, checks)):
        spans = _spans(text, kind, F.lit(pattern))
        if check:
            spans = _passing(spans, check)
        found.append(F.when(look, spans).otherwise(none))
    return F.concat(*found)


def _surroundings(text: Column, span: Column) -> Column:
    """The words next to a span, lower-cased; words of digits or with marks inside are left out."""
    def words(part: Column) -> Column:
        return F.filter(F.split(F.lower(part), r"[^\p{L}\p{N}@]+"), lambda w: w.rlike(r"^\p{L}{2,}$"))
    reach = 24 * CONTEXT_WORDS
    first = F.greatest(span["start"] - reach, F.lit(0))
    before = words(F.substring(text, first + 1, span["start"] - first))
    after = words(F.substring(text, span["end"] + 1, F.lit(reach)))
    return F.concat(F.slice(before, F.greatest(F.size(before) - CONTEXT_WORDS, F.lit(0)) + 1, CONTEXT_WORDS),
                    F.slice(after, 1, CONTEXT_WORDS))


def telling_terms(found: DataFrame, docs: DataFrame, key: str, text: str) -> DataFrame:
    """Pairs (``key``, ``term``): the documents in which a term stands that gives personal data away.

    Unless there are very many such terms, each pair comes with the ``text`` that holds the term.
    ``found`` has ``row``, a number for each row of ``docs``, ``entity`` and ``near``, the words around each
    piece of personal data.
    """
    pairs = (found.select("row", "entity", F.explode("near").alias("term")).distinct()
             .groupBy("entity", "term").agg(F.count("*").alias("together")).checkpoint())
    words = F.array_distinct(F.split(F.lower(text), r"[^\p{L}\p{N}@]+"))
    holders = docs.select(key, text, F.explode(words).alias("term"))
    with_term = holders.groupBy("term").agg(F.count("*").alias("with_term"))
    with_entity = found.select("row", "entity").distinct().groupBy("entity").agg(F.count("*").alias("with_entity"))
    total = docs.count()
    told = F.col("together") / (F.col("with_term") + UNSEEN)
    telling = (with_term.join(pairs, "term").join(with_entity, "entity")
               .where((-F.log2(told) <= MAX_BITS_LEFT)
                      & (F.log2(told * total / F.col("with_entity")) >= MIN_BITS_TOLD))
               .select("term").distinct().checkpoint())
    # Few terms go to every task, so that no other word of any document is shuffled; many are joined.
    if telling.count() <= FEW_TERMS:
        return holders.join(F.broadcast(telling), "term", "left_semi")
    return holders.drop(text).join(telling, "term", "left_semi")


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key`` and ``spans``, all personal data and the terms that give it away.

    Spans are ordered by kind and start, and count code points.  Null and empty texts
    have none.  A key may repeat or be null: spans belong to a row's own text, whose XXH64 value is
    in ``text_hash``.  Terms are looked up by key, so texts without one lose only what these add.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col(key).alias(key), F.coalesce(F.col(text), F.lit("")).alias("text"))
    spans = docs.select(key, "text", personal_spans(F.col("text")).alias("spans"))
    spans = spans.select(key, F.xxhash64("text").alias("text_hash"), F.transform("spans", lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
        F.concat(s["kind"].cast("string"), F.lit(":"), F.lower(s["value"])).alias("entity"),
        _surroundings(F.col("text"), s).alias("near"))).alias("spans")).checkpoint()
    found = (spans.select(F.monotonically_increasing_id().alias("row"), "spans")
             .select("row", F.explode("spans").alias("s")).select("row", "s.entity", "s.near"))
    terms = telling_terms(found, docs, key, "text")
    repeats = _repeats(spans, key)
    if "text" in terms.columns and not repeats:
        # Only the few texts that hold a term are shuffled.
        marked = terms.groupBy(key, "text").agg(F.collect_set("term").alias("terms")).withColumn("text_hash", F.xxhash64("text"))
    else:
        # Texts with the same key share their terms.
        marked = docs.withColumn("text_hash", F.xxhash64("text"))
        marked = marked.dropDuplicates([key, "text_hash"]) if repeats else marked
        marked = marked.join(terms.groupBy(key).agg(F.collect_set("term").alias("terms")), key)
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}@])(?:"), F.array_join("terms", "|"), F.lit(r")(?![\p{L}\p{N}@])"))
    marked = marked.select(key, "text_hash", _spans(F.col("text"), len(PATTERNS), pattern).alias("more"))
    place = lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
    return spans.join(marked, [key, "text_hash"], "left").select(key, "text_hash", F.concat(
        F.transform("spans", place),
        F.coalesce(F.transform("more", place), F.array().cast("array<struct<kind: int, start: int, end: int>>"))
    ).alias("spans"))


def _repeats(rows: DataFrame, key: str) -> bool:
    return not rows.groupBy(key).count().where("count > 1").isEmpty()


def mask(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    names = F.lit([f"<{k.upper()}>" for k in KINDS])

    def add(done: Column, span: Column) -> Column:
        fresh = span["start"] >= done["end"]
        gap = F.substring(text, done["end"] + 1, span["start"] - done["end"])
        return F.struct(F.greatest(done["end"], span["end"]).alias("end"), F.when(fresh, F.concat(
            done["parts"], F.array(gap, F.element_at(names, span["kind"] + 1)))).otherwise(done["parts"]).alias("parts"))

    begin = F.struct(F.lit(0).alias("end"), F.array().cast("array<string>").alias("parts"))
    return F.aggregate(ordered, begin, add, lambda done: F.concat(
        F.array_join(done["parts"], ""), F.substring(text, done["end"] + 1, F.length(text))))


def mask_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with personal data, and the terms that give it away, replaced by their kinds in the text."""
    found = find_personal_data(docs, key, text).where(F.size("spans") > 0).dropDuplicates([key, "text_hash"])
    found = found.select(F.col(key).alias("key"), "text_hash", "spans")
    body = F.col("doc").getField(text)
    rows = docs.select(F.struct("*").alias("doc"))
    same = F.col("doc").getField(key).eqNullSafe(F.col("key")) & (F.xxhash64(body) == F.col("text_hash"))
    masked = F.when(F.col("spans").isNull(), body).otherwise(mask(body, F.col("spans")))
    return rows.join(found, same, "left").select(
        *[(masked if c == text else F.col("doc").getField(c)).alias(c) for c in docs.columns])


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how much personal data of each kind it holds and where."""
    found = find_personal_data(read_table(spark, data_dir, "documents", spread=False))
    names = F.lit(list(KINDS))

    def told(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")

    counts = [_count(F.col("spans"), k).alias(f"n_{name}")
              for k, name in enumerate(PATTERNS)]
    base = F.filter("spans", lambda s: s["kind"] < len(PATTERNS))
    return found.select("doc_id", *counts, F.sha2(told(base), 256).alias("base_sha256"),
                        told(F.col("spans")).alias("spans"))
