"""Packing of tokenized documents into training sequences of one length.

Every document is cut into full windows and one remainder.  How the remainders
share windows depends only on how many there are of each length: combinations of
at most two different lengths that fill a window exactly are given repeat counts
by non-negative least squares against the histogram of lengths, the counts are
rounded down to what is there, and the few remainders left over are packed
greedily, longest first.  The plan is a table of slots by length, whose size depends on the
window and not on the corpus; the n-th piece of a length takes the n-th slot.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chirpml.llm.common import cut, flat_map, replace_columns
from chirpml.llm.tokens import WordTokenizer

#: Most often that one length is repeated in a combination.
DEPTH = 12

PIECES = {
    "doc_id": "long", "start": "long", "length": "long", "ids_crc32": "long", "doc_tokens": "long",
}


def pieces(docs: DataFrame, tokenizer: str, window: int, end_id: int, id_column: str, text_column: str) -> DataFrame:
    """The pieces of each document: full windows, then what remains of its ids and the end id."""
    encoder = WordTokenizer(tokenizer)
    end = np.array([end_id], "<u4").tobytes()

    def split(doc_id: int | None, text: str | None) -> Iterator[tuple]:
        ids = encoder.encode(text or "") + end
        total = len(ids) // 4
        for start in range(0, total, window):
            piece = ids[4 * start : 4 * (start + window)]
            yield doc_id, start, len(piece) // 4, zlib.crc32(piece), total

    return flat_map(docs.select(F.col(id_column).cast("long"), text_column), PIECES, split)


def combinations(window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(a, times, b): ``times`` pieces of length a and one of length b fill the window; b is 0 if a does it alone."""
    found = [(a, n, window - n * a) for n in range(1, DEPTH + 1) for a in range(1, window // n + 1)]
    return tuple(np.array(column) for column in zip(*found))


def repeat_counts(histogram: np.ndarray, window: int, steps: int = 400) -> np.ndarray:
    """Non-negative least squares by accelerated projected gradient: how often to use each combination.

    histogram[n]: pieces of length n.  Minimises the squared difference between
    the pieces that the combinations use and those that there are.
    """
    a, times, b = combinations(window)

    def used(counts: np.ndarray) -> np.ndarray:
        total = np.bincount(a, counts * times, window + 1) + np.bincount(b, counts, window + 1)
        total[0] = 0
        return total

    target = histogram.astype(float)
    target[0] = 0
    # The largest eigenvalue of A'A is at most the largest product of a row sum and a column sum.
    rows = used(np.ones(len(a)))
    step = 1 / (rows.max() * (DEPTH + 1))
    counts = ahead = np.zeros(len(a))
    momentum = 1.0
    for _ in range(steps):
        missing = used(ahead) - target
        moved = np.maximum(ahead - step * (times * missing[a] + np.where(b > 0, missing[b], 0)), 0)
        faster = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = moved + (momentum - 1) / faster * (moved - counts)
        counts, momentum = moved, faster
    return counts


def plan(histogram: np.ndarray, window: int) -> Iterator[tuple[int, dict[int, int]]]:
    """(repeats, {length: times}) for sequences that together hold every piece exactly once."""
    left = histogram.copy()
    a, times, b = combinations(window)
    counts = np.rint(repeat_counts(histogram, window)).astype(int)
    for k in np.argsort(-counts, kind="stable"):
        if not counts[k]:
            break
        lengths = {int(a[k]): int(times[k])}
        if b[k]:
            lengths[int(b[k])] = lengths.get(int(b[k]), 0) + 1
        repeats = min(int(counts[k]), *(int(left[n]) // m for n, m in lengths.items()))
        if repeats:
            yield repeats, lengths
            for n, m in lengths.items():
                left[n] -= repeats * m
    yield from greedy(left, window)


def greedy(left: np.ndarray, window: int) -> Iterator[tuple[int, dict[int, int]]]:
    """Longest first, each window filled up with the longest pieces that still fit; equal windows are planned at once."""

    def longest(room: int) -> int:
        there = np.flatnonzero(left[: room + 1])
        return int(there[-1]) if len(there) else 0

    left[0] = 0
    while n := longest(window):
        lengths, room = {}, window
        while n:
            lengths[n] = min(room // n, int(left[n]))
            room -= n * lengths[n]
            n = longest(min(room, n - 1))
        repeats = min(int(left[n]) // m for n, m in lengths.items())
        yield repeats, lengths
        for n, m in lengths.items():
            left[n] -= repeats * m


def slots(histogram: np.ndarray, window: int) -> np.ndarray:
    """Rows (length, rank, sequence, offset), sorted.

    The pieces of a length from this rank to the next row's go to consecutive sequences, each at that offset.
    """
    taken, sequence, rows = np.zeros(window + 1, np.int64), 0, []
    for repeats, lengths in plan(histogram, window):
        offset = 0
        for n in sorted(lengths, reverse=True):
            for _ in range(lengths[n]):
                rows.append((n, int(taken[n]), sequence, offset))
                taken[n] += repeats
                offset += n
        sequence += repeats
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def ranked(table: DataFrame) -> DataFrame:
    """``table`` with ``rank``, from 0 within each length.

    Ranks are counted within the parts that ``part`` tells apart, so that a very
    common length is no single group, and then moved on by what the parts before hold.
    """
    counts = table.groupBy("length", "part").count()
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    own = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "start")) - 1
    return (
        table.withColumn("own", own)
        .join(offsets, ["length", "part"])
        .withColumn("rank", (F.col("own") + F.col("before")).cast("long"))
    )


def pack(
    docs: DataFrame,
    tokenizer: str,
    window: int = 4096,
    end_id: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per piece of a document, with its place in a sequence of ``window`` tokens.

    ``tokenizer`` is the path of a tokenizer file that every executor can open.
    Columns: doc_id, start (ids of the document before the piece), length,
    ids_crc32 (of the little-endian 32-bit ids), doc_tokens, sequence_id and
    offset.  Each document ends with ``end_id``; a null or empty text has that id
    only.  Pieces in a sequence follow each other without gaps.  Repeated rows
    are packed as often as they occur.
    """
    table = cut(
        pieces(docs, tokenizer, window, end_id, id_column, text_column).withColumn("part", F.spark_partition_id())
    )
    histogram = np.zeros(window + 1, np.int64)
    for r in table.groupBy("length").count().collect():  # at most one row per length up to the window
        histogram[r["length"]] = r["count"]
    places = slots(histogram, window)
    keys = (places[:, 0] << 44) + places[:, 1]

    def place(length: int, rank: int) -> tuple[int, int]:
        _, first, sequence, offset = places[np.searchsorted(keys, (length << 44) + rank, side="right") - 1].tolist()
        return sequence + rank - first, offset

    fields = {"sequence_id": "long", "offset": "long"}
    packed = replace_columns(ranked(table).select(*PIECES, "rank"), ["length", "rank"], fields, place)
    return packed.select(*PIECES, *fields)
