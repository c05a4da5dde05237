"""Removal of byte strings that an earlier document already holds.

Anchors, picked by content alone so that every string of the given length holds
one, tell which parts of the corpus can repeat.  Their surroundings meet by anchor;
there, an enhanced suffix array gives the tree of common-prefix intervals, whose
left-diverse intervals are the maximal repeats with all their occurrences.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.sources.tables import read_table

LENGTH = 50
#: Bytes whose hash decides where an anchor lies.
ANCHOR = 16
#: Anchors or surroundings that a task gathers before it hands them on.
HELD_ANCHORS, HELD_PLACES = 2_000_000, 150_000
#: Groups of anchors within each shuffle partition; a task unpacks and compares one at a time.
GROUPS_PER_PARTITION = 8
_MIX = 0x9E3779B97F4A7C15
_LOW = np.uint64(0xFFFFFFFF)
#: Strings by group, each with its smallest document and where it starts there.
Held = dict[tuple[int, bytes], tuple[int, list[int]]]


def _sliding(values: np.ndarray, width: int, join) -> np.ndarray:
    """``join`` (minimum or maximum) over every ``width`` neighbouring values."""
    done = 1
    while 2 * done <= width:
        values = join(values[:-done], values[done:])
        done *= 2
    return join(values[:len(values) - (width - done)], values[width - done:]) if width > done else values


def _rolling(data: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every ``width`` neighbouring bytes."""
    def power(n: int) -> np.uint64:
        return np.uint64(pow(_MIX, n, 1 << 64))

    total, covered = None, 0
    block, size = data.astype(np.uint64) + np.uint64(1), 1
    while size <= width:
        if width & size:
            ahead = block[covered:]
            total = ahead if total is None else total[:len(ahead)] * power(size) + ahead
            covered += size
        block = block[:-size] * power(size) + block[size:] if len(block) > size else block[:0]
        size *= 2
    total = total[:max(0, len(data) - width + 1)]
    return (total ^ total >> np.uint64(31)) * np.uint64(_MIX)


def anchors(texts: list[bytes], length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """The anchors of some texts: text number, hash, and the first and last window that each stands for.

    The place of least hash in a window of ``length`` bytes, the leftmost of several, and the
    longer side beside it make up the window's anchor, so equal windows have equal anchors at
    the same distance.  Windows are numbered by the byte of their text that they start at.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    begins = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"".join(texts), np.uint8)
    hashes = _rolling(data, ANCHOR)
    if len(hashes) < length - ANCHOR + 1:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    ranked = hashes & ~_LOW | np.arange(len(hashes), dtype=np.uint64)
    place = (_sliding(ranked, length - ANCHOR + 1, np.minimum) & _LOW).astype(np.int64)
    windows = np.maximum(sizes - length + 1, 0)
    owner = np.repeat(np.arange(len(texts)), windows)
    start = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    window = begins[owner] + start
    place = place[window]
    side = (length - ANCHOR) // 2
    place -= side * (place - window >= side)
    change = np.flatnonzero((np.diff(place) != 0) | (np.diff(owner) != 0))
    first, last = np.append(0, change + 1)[:len(owner)], np.append(change, len(owner) - 1)[:len(owner)]
    return owner[first], _rolling(data, ANCHOR + side)[place[first]], start[first], start[last]


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            yield from zip(*(c.to_pylist() for c in batch.slice(start, 256).columns))


def _some_texts(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Rows whose second column is a text, in short lists, whose arrays stay in the cache of a core."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[1])
        if size > 100_000:
            yield held
            held, size = [], 0
    if held:
        yield held


def _keys(hashes: np.ndarray, slots: int) -> np.ndarray:
    """What anchors meet by: a slot in the upper half, 32 bits of the hash in the lower one."""
    return (hashes >> np.uint64(32)) % np.uint64(slots) << np.uint64(32) | hashes & _LOW


def _shared_anchors(docs: DataFrame, slots: int, groups: int, length: int) -> DataFrame:
    """Anchors that stand in several documents, packed for each slot of documents (``part``, ``hashes``, ``docs``).

    Each comes with the group, one of ``groups``, where its surroundings meet.  The first document that holds
    an anchor decides its group, so the anchors of a passage go to one group together.
    """
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        count = 0
        for rows in _some_texts(_rows(batches)):
            ids, texts = zip(*rows)
            owner, hashes, _, _ = anchors(list(texts), length)
            held.append((_keys(hashes, slots), np.array(ids, np.int64)[owner]))
            count += len(hashes)
            if count > HELD_ANCHORS:
                yield from hand_on(held)
                held, count = [], 0
        if count:
            yield from hand_on(held)

    def hand_on(held: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        keys, docs_of = (np.concatenate(x) for x in zip(*held))
        order = np.lexsort((docs_of, keys))
        keys, docs_of = keys[order], docs_of[order]
        new = np.append(True, (keys[1:] != keys[:-1]) | (docs_of[1:] != docs_of[:-1]))
        keys, docs_of = keys[new], docs_of[new]
        cuts = np.searchsorted(keys, np.arange(slots + 1, dtype=np.uint64) << np.uint64(32))
        lows = (keys & _LOW).astype(np.uint32)
        for slot in np.flatnonzero(np.diff(cuts)).tolist():
            part = slice(cuts[slot], cuts[slot + 1])
            yield _packed(slot, lows[part], docs_of[part])

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, now, found, count = [], None, [], 0
        for slot, hashes, docs_of in _rows(batches):
            if slot != now:
                found.append(in_several(held))
                count += len(found[-1][0])
                held, now = [], slot
                if count > HELD_ANCHORS:
                    yield from to_documents(found)
                    found, count = [], 0
            held.append((np.frombuffer(hashes, np.uint32), _unpacked_ids(docs_of, len(hashes) // 4)))
        yield from to_documents([*found, in_several(held)])

    def to_documents(found: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        shared, docs_of = (np.concatenate(x) for x in zip(*found))
        slot = _slot(docs_of, slots)
        order = np.lexsort((docs_of, slot))
        cuts = np.searchsorted(slot[order], np.arange(slots + 1))
        for n in np.flatnonzero(np.diff(cuts)).tolist():
            part = order[cuts[n]:cuts[n + 1]]
            yield _packed(n, shared[part], docs_of[part])

    def in_several(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        if not held:
            return np.zeros(0, meeting), np.zeros(0, np.int64)
        hashes, docs_of = (np.concatenate(x) for x in zip(*held))
        order = np.argsort(hashes)
        hashes, docs_of = hashes[order], docs_of[order]
        starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
        counts = np.diff(np.append(starts, len(hashes)))
        first = np.minimum.reduceat(docs_of, starts).astype(np.uint64) * np.uint64(_MIX) >> np.uint64(32)
        shared = np.repeat(counts > 1, counts)
        found = np.zeros(np.count_nonzero(shared), meeting)
        found["hash"] = hashes[shared]
        found["group"] = np.repeat(first % np.uint64(groups), counts)[shared]
        return found, docs_of[shared]

    meeting = _meeting(groups)
    packed = "part int, hashes binary, docs binary"
    return (docs.mapInArrow(gather, packed).repartition("part").sortWithinPartitions("part")
            .mapInArrow(settle, packed))


def _slot(ids, slots: int):
    """The slot of a document, from a column or an array of ids; regular ids are spread evenly, too."""
    prime = (1 << 31) - 1
    return (ids % prime + prime) % prime * 1_583_458_089 % prime % slots


def _meeting(groups: int) -> np.dtype:
    """A shared anchor: 32 bits of its hash, and its group in as few bytes as the number of groups needs."""
    return np.dtype([("hash", np.uint32), ("group", np.min_scalar_type(groups))])


def _packed(slot: int, hashes: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
    """Ids are kept as distances from the least one, in as few bytes as these need."""
    least = ids.min()
    far = ids - least
    short = far.astype(np.min_scalar_type(far.max()))
    return pa.RecordBatch.from_pydict({
        "part": pa.array([slot], pa.int32()),
        "hashes": [hashes.tobytes()], "docs": [np.int64(least).tobytes() + short.tobytes()]})


def _unpacked_ids(raw: bytes, count: int) -> np.ndarray:
    width = f"u{(len(raw) - 8) // count}"
    return np.frombuffer(raw, np.int64, 1)[0] + np.frombuffer(raw, width, offset=8).astype(np.int64)


def _bytes_by_document(ids: np.ndarray, values: np.ndarray, name: str) -> pa.RecordBatch:
    """One row for each run of equal ids, with the bytes of its values."""
    starts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
    width = values.nbytes // len(ids)
    offsets = pa.py_buffer((width * np.append(starts, len(ids))).astype(np.int32).tobytes())
    packed = pa.Array.from_buffers(pa.binary(), len(starts), [None, offsets, pa.py_buffer(values.tobytes())])
    return pa.RecordBatch.from_arrays([pa.array(ids[starts]), packed], ["doc", name])


def _union(spans: np.ndarray) -> np.ndarray:
    """Rows of document, start and end, sorted, with touching spans of a document joined."""
    spans = spans[np.lexsort((spans[:, 1], spans[:, 0]))]
    number = np.cumsum(np.append(0, np.diff(spans[:, 0]) != 0)) << 32
    reach = np.maximum.accumulate(number + spans[:, 2])
    first = np.flatnonzero(np.append(True, (number + spans[:, 1])[1:] > reach[:-1]))
    last = np.append(first[1:], len(spans)) - 1
    return np.column_stack([spans[first, 0], spans[first, 1], (reach - number)[last]])


def _spans(found: list[tuple[int, int, int]]) -> pa.RecordBatch:
    """One row per document, with starts and ends in four bytes each."""
    spans = _union(np.array(found, np.int64))
    return _bytes_by_document(spans[:, 0], spans[:, 1:].astype(np.int32), "spans")


def _repeated_spans(docs: DataFrame, shared: DataFrame, groups: int, length: int) -> DataFrame:
    """Packed spans (``doc``, ``spans``) that repeat strings of documents with smaller ids."""
    def surround(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Held = {}
        settled: list[tuple[int, int, int, int]] = []
        for rows in _some_texts(with_shared(batches)):
            ids, texts, lists = zip(*rows)
            for doc, own in zip(ids, wanted_strings(texts, lists)):
                for key, starts in own.items():
                    settled += [(key[0], *span) for span in _meet(held, key, (doc, starts))]
            if len(settled) > HELD_PLACES:
                yield from _settled(settled)
                settled = []
            if len(held) > HELD_PLACES:
                yield from _places(held)
                held = {}
        yield from _places(held)
        yield from _settled(settled)

    def with_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bytes, np.ndarray]]:
        """Documents with their shared anchors, which come before the texts of their slot."""
        now, waiting, cuts = None, [], None
        for part, doc, text, hashes, docs_of in _rows(batches):
            if part != now:
                now, waiting, cuts = part, [], None
            if doc is None:
                found = np.frombuffer(hashes, meeting)
                waiting.append((found, _unpacked_ids(docs_of, len(found))))
                continue
            if cuts is None:
                cuts = {}
                if waiting:
                    every, owners = (np.concatenate(x) for x in zip(*waiting))
                    order = np.argsort(owners, kind="stable")
                    every, owners = every[order], owners[order]
                    starts = np.flatnonzero(np.append(True, owners[1:] != owners[:-1]))
                    ends = np.append(starts[1:], len(owners))
                    cuts = dict(zip(owners[starts].tolist(), zip(starts.tolist(), ends.tolist())))
            if doc in cuts:
                yield doc, text, every[slice(*cuts[doc])]

    def wanted_strings(texts: tuple[bytes], shared: tuple[np.ndarray]) -> list[dict[tuple[int, bytes], list[int]]]:
        """Per text, the strings that the windows of its shared anchors cover, by group, with their starts."""
        owner, hashes, first, last = anchors(list(texts), length)
        number = np.repeat(np.arange(len(texts), dtype=np.uint64), [len(x) for x in shared]) << np.uint64(32)
        every = np.concatenate(shared)
        known = number | every["hash"]
        order = np.argsort(known)
        known, groups_of = known[order], every["group"][order]
        # Anchors of one text whose 32 bits agree go to the groups of both.
        own = owner.astype(np.uint64) << np.uint64(32) | hashes & _LOW
        begin, end = np.searchsorted(known, own), np.searchsorted(known, own, "right")
        wanted = np.repeat(np.arange(len(own)), end - begin)
        nth = np.arange(len(wanted)) - np.repeat(np.cumsum(end - begin) - (end - begin), end - begin)
        group = groups_of[begin[wanted] + nth].tolist()
        found: list[dict[tuple[int, bytes], list[int]]] = [{} for _ in texts]
        ends = last[wanted] + length
        for n, start, end, part in zip(owner[wanted].tolist(), first[wanted].tolist(), ends.tolist(), group):
            found[n].setdefault((part, texts[n][start:end]), []).append(start)
        return found

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, waiting = None, []
        for part, places in _rows(batches):
            if part != now:
                yield from repeats_of(waiting)
                now, waiting = part, []
            waiting.append(places)
        yield from repeats_of(waiting)

    def repeats_of(waiting: list[list[bytes | None]]) -> Iterator[pa.RecordBatch]:
        """Unpack one group of a part at a time."""
        found: list[tuple[int, int, int]] = []
        for group in range(GROUPS_PER_PARTITION):
            held: Held = {}
            for packed in (places[group] for places in waiting if places[group]):
                strings, docs_of, starts = _received(packed)
                if strings[0] is None:
                    found += [(d, a, b) for d, s in zip(docs_of, starts) for a, b in zip(s[::2], s[1::2])]
                    continue
                for string, doc, places_of in zip(strings, docs_of, starts):
                    found += _meet(held, (group, string), (doc, places_of))
            found += repeats_in(held)
            if len(found) > HELD_ANCHORS:
                yield _spans(found)
                found = []
        if found:
            yield _spans(found)

    def repeats_in(held: Held) -> Iterator[tuple[int, int, int]]:
        owners = list(held.values())
        for i, at, size in earlier_repeats([string for _, string in held], [doc for doc, _ in owners], length):
            yield from ((owners[i][0], s + at, s + at + size) for s in owners[i][1])

    meeting = _meeting(groups)
    slot = _slot(F.col("id"), groups // GROUPS_PER_PARTITION).cast("int").alias("part")
    return (shared.select("part", F.lit(None).cast("long").alias("id"), F.lit(None).cast("binary").alias("text"), "hashes", "docs")
            .union(docs.select(slot, "id", "text", F.lit(None).cast("binary"), F.lit(None).cast("binary")))
            .repartition("part").sortWithinPartitions("part", "id")
            .mapInArrow(surround, "part int, places array<binary>")
            .repartition("part").sortWithinPartitions("part")
            .mapInArrow(compare, "doc long, spans binary"))


def _meet(held: Held, key: tuple[int, bytes], mine: tuple[int, list[int]]) -> list[tuple[int, int, int]]:
    """Hold a string for its smallest document; return the spans of a later one, which repeats all of it."""
    other = held.setdefault(key, mine)
    if other is mine:
        return []
    if other[0] == mine[0]:
        held[key] = mine[0], other[1] + mine[1]
        return []
    held[key], late = (mine, other) if mine[0] < other[0] else (other, mine)
    return [(late[0], start, start + len(key[1])) for start in late[1]]


def _places(held: Held) -> Iterator[pa.RecordBatch]:
    """The gathered strings, one row for each part with its groups compressed; neighbours in order share much."""
    by_part: dict[int, dict[int, list[tuple[int, bytes]]]] = {}
    for key in sorted(held):
        part, group = divmod(key[0], GROUPS_PER_PARTITION)
        by_part.setdefault(part, {}).setdefault(group, []).append(key)
    for part, groups in by_part.items():
        yield _sent(part, {group: _compressed([s for _, s in keys], *map(list, zip(*(held[k] for k in keys))))
                           for group, keys in groups.items()})


def _settled(spans: list[tuple[int, int, int, int]]) -> Iterator[pa.RecordBatch]:
    """Finished spans (group, document, start, end) travel with the rest of their passage, joined and without strings."""
    by_part: dict[int, list[tuple[int, int, int]]] = {}
    for group, *span in spans:
        by_part.setdefault(group // GROUPS_PER_PARTITION, []).append(span)
    for part, some in by_part.items():
        by_doc: dict[int, list[int]] = {}
        for doc, start, end in _union(np.array(some, np.int64)).tolist():
            by_doc.setdefault(doc, []).extend((start, end))
        yield _sent(part, {0: _compressed(None, list(by_doc), list(by_doc.values()))})


def _sent(part: int, places: dict[int, bytes]) -> pa.RecordBatch:
    every = [places.get(group) for group in range(GROUPS_PER_PARTITION)]
    return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([every], pa.list_(pa.binary()))],
                                      ["part", "places"])


def _compressed(strings: list[bytes] | None, docs: list[int], starts: list[list[int]]) -> bytes:
    table = pa.RecordBatch.from_arrays(
        [pa.array(strings or [None] * len(docs), pa.binary()), pa.array(docs, pa.int64()),
         pa.array(starts, pa.list_(pa.int32()))], ["string", "doc", "starts"])
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(table)
    return sink.getvalue().to_pybytes()


def _received(places: bytes) -> tuple[list[bytes | None], list[int], list[list[int]]]:
    batch = pa.ipc.open_stream(places).read_next_batch()
    cuts, flat = batch.column(2).offsets.to_pylist(), batch.column(2).values.to_pylist()
    return batch.column(0).to_pylist(), batch.column(1).to_pylist(), [flat[a:b] for a, b in zip(cuts, cuts[1:])]


def earlier_repeats(strings: list[bytes], docs: list[int], length: int) -> Iterator[tuple[int, int, int]]:
    """Maximal repeats of at least ``length`` bytes: (string number, offset, size) of each occurrence
    that another one in a document with a smaller id precedes.
    """
    if len(strings) < 2:
        return
    sizes = np.array([len(s) for s in strings])
    data = np.frombuffer(b"".join(strings), np.uint8)
    begins = np.cumsum(sizes) - sizes
    windows = np.maximum(sizes - length + 1, 0)
    owner = np.repeat(np.arange(len(strings)), windows)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    at = begins[owner] + offset
    doc = np.array(docs)[owner]
    before = np.where(offset > 0, data[at - 1].astype(np.int16), 256)
    prefix = _rolling(data, length)[at]
    order = np.argsort(prefix, kind="stable")
    starts = np.flatnonzero(np.concatenate([[True], np.diff(prefix[order]) != 0]))
    counts = np.diff(np.append(starts, len(order)))

    def varied(values: np.ndarray) -> np.ndarray:
        return np.minimum.reduceat(values, starts) != np.maximum.reduceat(values, starts)

    # A string whose occurrences all follow the same byte is part of a longer repeat.
    diverse = varied(before[order]) | (np.maximum.reduceat(before[order], starts) == 256)
    for i in np.flatnonzero(varied(doc[order]) & diverse):
        some = order[starts[i]:starts[i] + counts[i]].tolist()
        suffixes = sorted((strings[owner[s]][offset[s]:], int(doc[s]), int(owner[s]), int(offset[s])) for s in some)
        yield from _scan_intervals(suffixes, length)


def _common(a: bytes, b: bytes) -> int:
    if a == b:
        return len(a)
    size = min(len(a), len(b))
    differ = int.from_bytes(a[:size]) ^ int.from_bytes(b[:size])
    return size - (differ.bit_length() + 7) // 8


def _scan_intervals(suffixes: list[tuple[bytes, int, int, int]], length: int) -> Iterator[tuple[int, int, int]]:
    """Walk the common-prefix intervals of sorted suffixes, closing the longest prefixes first.

    Each occurrence is reported when the first interval closes that holds an earlier document.
    """
    stack: list[tuple[int, int, list[tuple]]] = []  # common prefix, least document, occurrences to report
    for suffix, following in zip(suffixes, [*suffixes[1:], None]):
        common = _common(suffix[0], following[0]) if following else 0
        least, waiting = suffix[1], [suffix]
        while stack and stack[-1][0] >= common:
            size, other, more = stack.pop()
            least, waiting = min(least, other), more + waiting
            if size == common:
                break
            for _, doc, owner, offset in waiting:
                if doc > least and size >= length:
                    yield owner, offset, size
            waiting = [s for s in waiting if s[1] == least]
        stack.append((common, least, waiting))


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """One row per document: ``key``, its bytes without repeats as ``kept``, and the ``removed`` spans.

    A byte goes if a string of ``length`` bytes around it also starts in a document with a
    smaller ``key`` (an integer column); what is left is not judged again.  Null and empty
    texts keep nothing and lose nothing; rows without ``key`` keep their whole text and take none
    from others, and rows that repeat a key are not compared with each other.
    """
    docs = docs.select(
        F.col(key).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    spans_type = "array<struct<start: long, end: long>>"
    unkeyed = docs.where("id IS NULL").select("id", "text", F.array().cast(spans_type))
    docs = docs.where("id IS NOT NULL")
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = partitions * GROUPS_PER_PARTITION
    spans = _repeated_spans(docs, _shared_anchors(docs, partitions, groups, length), groups, length)
    spans = spans.groupBy("doc").agg(F.collect_list("spans").alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                found = [(doc, *_without(raw, spans)) for doc, raw, spans in _rows([batch.slice(start, 256)])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v, t) for v, t in zip(zip(*found), types)], ["id", "kept", "removed"])

    types = (pa.int64(), pa.binary(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
    return (docs.join(spans, docs.id == spans.doc, "left").select("id", "text", "spans")
            .mapInArrow(cut, f"id long, kept binary, removed {spans_type}")
            .union(unkeyed).withColumnRenamed("id", key))


def _without(text: bytes, spans: list[bytes] | None) -> tuple[bytes, list[dict]]:
    pairs = np.frombuffer(b"".join(spans or []), np.int32).reshape(-1, 2).astype(np.int64)
    merged = _union(np.insert(pairs, 0, 0, axis=1))[:, 1:].tolist() if len(pairs) else []
    edges = [0, *(edge for span in merged for edge in span), len(text)]
    kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
    return kept, [{"start": start, "end": end} for start, end in merged]


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its bytes repeat earlier documents, and a digest of the others."""
    found = remove_repeats(read_table(spark, data_dir, "documents", spread=False))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", (F.octet_length("kept") + removed).cast("long").alias("n_bytes"),
                        removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))
