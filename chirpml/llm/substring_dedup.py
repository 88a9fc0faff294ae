"""Removal of passages that an earlier document already holds, to the byte.

Every string of ``LENGTH`` bytes has a key: the least hash among its short substrings.
Neighbouring strings mostly share one, so a text falls into pieces, and equal strings lie
in pieces of equal key.  Runs of pieces form segments.  A first exchange of keys and
segment digests tells which segments an earlier document holds whole, and which keys
several documents have.  Only pieces with such a key in other segments are compared as
text: equal pieces once, and different ones on a Burrows-Wheeler transform, where
intervals of equal prefixes are extended backwards, breadth first.  That yields the common
prefixes of neighbouring suffixes by increasing length.  The search stops at ``LENGTH``;
suffixes that are not separated by then share that much.

A key that very many documents have is no hot spot: holders are combined before they are
exchanged, and strings that a task cannot settle alone are settled by digest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpml.llm.common import (
    BASE,
    INVERSE,
    arrow_schema,
    ddl,
    document_key,
    flat_map,
    mixed,
    range_hashes,
    record_batch,
    stored,
)
from chirpml.session import estimated_bytes

LENGTH = 50

#: Length of the substrings whose least hash is a string's key; they are hashed as two words of eight bytes.
ANCHOR = 16

#: Mean number of pieces in a segment.
PIECES = 12

#: Keys combined before they are sent, and bytes of pieces put into one transform.
KEYS = 2**21
BLOCK = 2**19

HOLDERS = {"range": "int", "keys": "binary", "docs": "binary", "several": "binary"}
SHARED = {"doc": "long", "key": "long"}
PLACES = {"key": "long", "part": "binary", "doc": "long", "version": "long", "start": "long", "end": "long"}
FOUND = {"doc": "long", "version": "long", "start": "long", "end": "long", "digest": "long"}

#: Bytes of input for each range of keys, and the most ranges; a range is put in order by one task at once.
RANGE_BYTES, MOST_RANGES = 2**22, 2**20


def least(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of ``width`` values."""
    size, best, n = 1, x, len(x) - width + 1
    while 2 * size <= width:
        best = np.minimum(best[:-size], best[size:])
        size *= 2
    return np.minimum(best[:n], best[width - size : width - size + n])


def short_hashes(data: bytes) -> np.ndarray:
    """A hash of the ``ANCHOR`` bytes from each position on."""
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = eight[:-8] * np.uint64(BASE) + eight[8:] * np.uint64(INVERSE)
    return hashes ^ (hashes >> np.uint64(32))


def pieces(data: bytes) -> tuple[np.ndarray, ...]:
    """(bounds, keys, segments, digests) of a text of at least ``LENGTH`` bytes.

    Piece k has the strings that start from bounds[k] to bounds[k + 1]; segment k has the
    pieces from segments[k] to segments[k + 1].  Keys are odd and digests are even.
    """
    hashes = short_hashes(data)
    lowest = least(hashes, LENGTH - ANCHOR + 1)
    starts = np.concatenate(([0], np.flatnonzero(lowest[1:] != lowest[:-1]) + 1))
    keys = lowest[starts]
    bounds = np.append(starts, len(lowest))
    segments = np.flatnonzero(keys % np.uint64(PIECES) == 0)
    segments = np.concatenate(([0], segments[segments > 0], [len(keys)]))
    edges = bounds[segments].tolist()
    digests = [xxhash.xxh3_64_intdigest(data[low : high + LENGTH - 1]) for low, high in zip(edges, edges[1:])]
    digests = np.array(digests, np.uint64) & ~np.uint64(1)
    return bounds, (keys | np.uint64(1)).view(np.int64), segments, digests.view(np.int64)


def table_of(columns: list[np.ndarray], fields: dict[str, str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], schema=arrow_schema(fields))


def combine(batches: Iterator[pa.RecordBatch], ranges: int) -> Iterator[pa.RecordBatch]:
    """From (doc, text): the keys and digests of each document, in blocks by range of keys.

    Of the documents seen together, only the first holder of a key has to be compared
    with others: the block says for each key whether there are ``several``.  What
    the other holders share is settled, and is returned as a block without a range.
    """
    keys, docs, size = [], [], 0

    def done() -> pa.RecordBatch:
        key, doc = np.concatenate(keys), np.concatenate(docs)
        order = np.argsort(key, kind="stable")
        key, doc = key[order], doc[order]
        new = np.concatenate(([True], key[1:] != key[:-1]))
        fresh = new | np.concatenate(([True], doc[1:] != doc[:-1]))  # a document may have a key several times
        key, doc, begins = key[fresh], doc[fresh], np.flatnonzero(new[fresh])
        sizes = np.diff(np.append(begins, len(key)))
        first = np.minimum.reduceat(doc, begins)
        later = doc > np.repeat(first, sizes)
        several = np.logical_or.reduceat(later, begins)
        own = key[begins]
        cuts = np.searchsorted(range_of(own, ranges), np.arange(ranges + 1))
        rows = [
            (k, own[low:high].tobytes(), first[low:high].tobytes(), several[low:high].tobytes())
            for k, (low, high) in enumerate(zip(cuts.tolist(), cuts[1:].tolist())) if high > low
        ]
        rows.append((None, key[later].tobytes(), doc[later].tobytes(), None))
        return record_batch(rows, arrow_schema(HOLDERS))

    for batch in batches:
        for doc, text in zip(*batch.columns):
            data = (text.as_py() or "").encode()
            if len(data) >= LENGTH:
                _, anchors, _, digests = pieces(data)
                keys.append(np.concatenate((anchors, digests)))
                docs.append(np.full(len(keys[-1]), doc.as_py()))
                size += len(keys[-1])
            if size > KEYS:
                yield done()
                keys, docs, size = [], [], 0
    if keys:
        yield done()


def range_of(keys: np.ndarray, ranges: int) -> np.ndarray:
    """The range of each key, which grows with the key; ``ranges`` is a power of two."""
    return (keys >> (64 - ranges.bit_length() + 1)) + ranges // 2


def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From ``HOLDERS`` in order of ranges: keys that several documents have, and digests that a smaller document has."""
    blocks: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    current = None

    def chosen() -> pa.RecordBatch:
        key, doc, several = (np.concatenate(column) for column in zip(*blocks))
        order = np.argsort(key)
        key, doc, several = key[order], doc[order], several[order]
        begins = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
        sizes = np.diff(np.append(begins, len(key)))
        later = doc > np.repeat(np.minimum.reduceat(doc, begins), sizes)
        common = np.repeat(np.logical_or.reduceat(later | several, begins), sizes)
        kept = later | (common & (key & 1 == 1))
        return table_of([doc[kept], key[kept]], SHARED)

    for batch in batches:
        for number, key, doc, several in zip(*batch.columns):
            key, doc = (np.frombuffer(x.as_buffer(), np.int64) for x in (key, doc))
            if not number.is_valid:
                yield table_of([doc, key], SHARED)
                continue
            if blocks and number != current:
                yield chosen()
                blocks.clear()
            current = number
            blocks.append((key, doc, np.frombuffer(several.as_buffer(), bool)))
    if blocks:
        yield chosen()


def cyclic_order(text: np.ndarray) -> np.ndarray:
    """Start positions ordered by more than ``LENGTH`` values (0 to 256) from there, wrapping around."""
    key, size = text.astype(np.int64), 7
    for k in range(1, size):
        key = key * 512 + np.roll(text, -k)
    while True:
        order = np.argsort(key)
        if size > LENGTH:
            return order
        ordered = key[order]
        rank = np.empty(len(text), np.int64)
        rank[order] = np.cumsum(np.concatenate(([0], ordered[1:] != ordered[:-1])))
        key = rank * len(text) + np.roll(rank, -size)
        size *= 2


def separated(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each place in ``order``: whether the suffix there differs from the one before within ``LENGTH`` values."""
    n = len(text)
    before = text[order - 1]
    step_back = np.empty(n, np.int64)
    step_back[np.argsort(before.astype(np.uint16), kind="stable")] = np.arange(n)
    found = np.zeros(n + 1, bool)
    found[[0, n]] = True
    low, high = np.array([0]), np.array([n])
    for _ in range(LENGTH):
        sizes = high - low
        interval = np.repeat(np.arange(len(low)), sizes)
        members = np.arange(sizes.sum()) + np.repeat(low - np.cumsum(sizes) + sizes, sizes)
        back = step_back[members]
        by_symbol = np.argsort(back)
        back, symbol, interval = back[by_symbol], before[members[by_symbol]], interval[by_symbol]
        ends = np.flatnonzero(np.concatenate(((symbol[1:] != symbol[:-1]) | (interval[1:] != interval[:-1]), [True])))
        starts = np.concatenate(([0], ends[:-1] + 1))
        new = ~found[back[ends] + 1]
        low, high = back[starts][new], back[ends][new] + 1
        if not len(low):
            break
        found[high] = True
    return found[:n]


def repeated(parts: list[bytes], docs: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """(part, start) of each string of ``LENGTH`` bytes that is also in a part of a smaller document, in order."""
    lengths = np.array([len(p) for p in parts])
    text = np.frombuffer(b"\0".join(parts) + b"\0", np.uint8).astype(np.int64) + 1
    begins = np.cumsum(lengths + 1) - lengths - 1
    text[begins + lengths] = 0
    owner = np.repeat(np.arange(len(parts)), lengths + 1)
    order = cyclic_order(text)
    whole = np.arange(len(text)) + LENGTH <= (begins + lengths)[owner]
    holders = np.where(whole, np.array(docs)[owner], np.iinfo(np.int64).max)[order]
    runs = separated(text, order)
    smallest = np.minimum.reduceat(holders, np.flatnonzero(runs))[np.cumsum(runs) - 1]
    hits = np.sort(order[(holders > smallest) & whole[order]])
    return owner[hits], hits - begins[owner[hits]]


def worth_comparing(parts: list[bytes], keys: list[int]) -> np.ndarray:
    """Whether each part may share a string of ``LENGTH`` bytes with another.

    Such a string goes on for half of what it has besides the substring that gave the key, on one side at least.
    """
    reach = (LENGTH - ANCHOR) // 2
    hashes = short_hashes(b"".join(parts))
    ends = np.cumsum([len(p) for p in parts])
    owner = np.repeat(np.arange(len(parts)), np.diff(ends, prepend=0))[: len(hashes)]
    at = np.flatnonzero((hashes | np.uint64(1)).view(np.int64) == np.array(keys)[owner])
    found, holders = [], []
    for side, start in enumerate((at - reach, at)):
        inside = (start >= np.concatenate(([0], ends[:-1]))[owner[at]]) & (start + reach + ANCHOR <= ends[owner[at]])
        start = start[inside]
        whole = hashes[start] * np.uint64(BASE) + hashes[start + reach] + np.uint64(side)
        if reach > ANCHOR:  # the bytes between the two substrings
            whole = mixed(whole) + hashes[start + reach - ANCHOR]
        found.append(whole)
        holders.append(owner[at][inside])
    _, number, count = np.unique(np.concatenate(found), return_inverse=True, return_counts=True)
    worth = np.zeros(len(parts), bool)
    worth[np.concatenate(holders)[count[number] > 1]] = True
    return worth


def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From ``PLACES`` in order: the bytes covered by strings that smaller documents hold.

    Other tasks may have more pieces of the first and the last key, and a long list of
    pieces is compared in blocks.  There, strings without a smaller holder so far are
    returned with their digest.
    """
    block: list[tuple] = []  # (key, part, doc, version, start, whether its key may go on elsewhere)
    group: list[tuple] = []
    size, key, previous, unsettled = 0, None, None, True

    def close(goes_on: bool) -> None:
        if goes_on or len(group) > 1:
            block.extend((key, *row, goes_on) for row in group)
        group.clear()

    def done() -> pa.RecordBatch:
        keys, parts, docs, versions, starts, open_ = zip(*block)
        chosen = np.flatnonzero(worth_comparing(parts, keys))
        owner, at = chosen, chosen
        if len(chosen):
            owner, at = repeated([parts[k] for k in chosen], [docs[k] for k in chosen])
            owner = chosen[owner]
        doc, version, start = np.array(docs), np.array(versions), np.array(starts)
        breaks = np.flatnonzero((owner[1:] != owner[:-1]) | (at[1:] != at[:-1] + 1))
        low, high = np.concatenate(([0], breaks + 1))[: len(at)], np.append(breaks, len(at) - 1)[: len(at)]
        who = owner[low]
        rows = list(zip(
            doc[who].tolist(), version[who].tolist(), (start[who] + at[low]).tolist(),
            (start[who] + at[high] + LENGTH).tolist(), [None] * len(who),
        ))
        for k in np.flatnonzero(open_).tolist():
            data = np.frombuffer(parts[k], np.uint8)
            left = np.setdiff1d(np.arange(len(data) - LENGTH + 1), at[np.searchsorted(owner, k) : np.searchsorted(owner, k, "right")])
            digests = range_hashes(data, left, left + LENGTH).view(np.int64).tolist()
            rows += [(docs[k], versions[k], starts[k] + i, starts[k] + i + LENGTH, d) for i, d in zip(left.tolist(), digests)]
        block.clear()
        return record_batch(rows, arrow_schema(FOUND))

    for batch in batches:
        whole = []
        for k, part, doc, version, start, end in zip(*(c.to_pylist() for c in batch.columns)):
            if k != key:
                close(unsettled)
                unsettled = key is None
                if size > BLOCK and block:
                    yield done()
                    size = 0
                key, previous = k, None
            elif previous and part == previous[0] and doc > previous[1]:
                whole.append((doc, version, start, end, None))
                continue
            elif size > 2 * BLOCK:
                unsettled = True
                close(True)
                yield done()
                size = 0
            if not previous or part != previous[0]:
                previous = part, doc
            group.append((part, doc, version, start))
            size += len(part)
        yield record_batch(whole, arrow_schema(FOUND))
    close(True)
    if block:
        yield done()


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or touching (start, end) pairs as one."""
    joined: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if joined and start <= joined[-1][1]:
            joined[-1] = joined[-1][0], max(end, joined[-1][1])
        else:
            joined.append((start, end))
    return joined


def repeated_spans(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc, version, starts, ends): for each document the bytes covered by strings that a smaller one holds.

    ``version`` is a hash of the text, which tells rows of one id apart.
    """
    texts = docs.select(document_key(id_column).alias("doc"), F.col(text_column).alias("text"))
    ranges = 2 ** max(min(estimated_bytes(texts) // RANGE_BYTES, MOST_RANGES - 1).bit_length(), 3)
    holders = texts.mapInArrow(lambda batches: combine(batches, ranges), ddl(HOLDERS))
    # blocks without a range are settled and go anywhere
    place = F.coalesce("range", F.pmod(F.xxhash64("docs"), F.lit(ranges)).cast("int"))
    known = holders.repartition(place).sortWithinPartitions("range").mapInArrow(shared, ddl(SHARED))
    by_document = known.groupBy("doc").agg(F.collect_list("key").alias("known"))

    def places(doc: int, version: int, known: list[int], text: str | None) -> Iterator[tuple]:
        data = (text or "").encode()
        if len(data) < LENGTH:
            return
        bounds, keys, segments, digests = pieces(data)
        wanted = np.array(known)
        held = np.isin(digests, wanted)
        for k in np.flatnonzero(held).tolist():
            yield None, None, doc, version, int(bounds[segments[k]]), int(bounds[segments[k + 1]]) + LENGTH - 1
        chosen = np.flatnonzero(np.isin(keys, wanted) & ~np.repeat(held, np.diff(segments)))
        for key, start, end in zip(keys[chosen].tolist(), bounds[chosen].tolist(), bounds[chosen + 1].tolist()):
            yield key, data[start : end + LENGTH - 1], doc, version, start, end + LENGTH - 1

    rows = texts.join(by_document, "doc").select("doc", F.xxhash64("text").alias("version"), "known", "text")
    placed = stored(flat_map(rows, PLACES, places), "passages")
    order = ["key", "part", "doc"]
    unsure = placed.where("key is not null").repartitionByRange(*order).sortWithinPartitions(*order)
    found = stored(unsure.mapInArrow(compare, ddl(FOUND)), "passages")
    strings = found.where("digest is not null")
    smallest = strings.groupBy("digest").agg(F.min("doc").alias("first"))
    spans = (
        placed.where("key is null").select("doc", "version", "start", "end")
        .union(found.where("digest is null").drop("digest"))
        .union(strings.join(smallest, "digest").where("doc > first").select("doc", "version", "start", "end"))
    )
    by_text = spans.groupBy("doc", "version").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return by_text.select("doc", "version", F.col("spans.start").alias("starts"), F.col("spans.end").alias("ends"))


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, n_bytes, n_removed, n_spans and ``kept``, the bytes that remain.

    A byte goes if a string of ``LENGTH`` bytes around it also starts in a document
    with a smaller id; all texts are compared as they came in.  A null text is empty.
    Rows with the same id are never compared with each other, and rows without an id
    form one document that precedes all others.
    """
    spans = repeated_spans(docs, id_column, text_column)
    texts = docs.select(
        document_key(id_column).alias("doc"), F.xxhash64(text_column).alias("version"),
        F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"),
    )

    def keep(doc_id: int | None, text: str | None, starts: list[int] | None, ends: list[int] | None) -> list[tuple]:
        data, gone, kept, at = (text or "").encode(), merged(list(zip(starts or [], ends or []))), [], 0
        for start, end in gone:
            kept.append(data[at:start])
            at = end
        kept.append(data[at:])
        return [(doc_id, len(data), sum(b - a for a, b in gone), len(gone), b"".join(kept))]

    return flat_map(
        texts.join(spans, ["doc", "version"], "left").select("doc_id", "text", "starts", "ends"),
        {"doc_id": "long", "n_bytes": "long", "n_removed": "long", "n_spans": "long", "kept": "binary"},
        keep,
    )
