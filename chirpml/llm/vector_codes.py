"""Compression of vectors to a few bytes: each part of a vector becomes the number of a codebook entry.

Codebooks are learned by Lloyd's rounds over integers, so results do not depend on
the order of rows.  Each round goes through two trees at once, one over a block of
vectors and one over the codebook.  Bounds on the distances between two of their
boxes rule entries out for all vectors in a box.  Where one entry is left, the box is
assigned as a whole by its stored sum; only undecided leaves compute distances.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from chirpml.llm.common import arrow_schema, ddl, record_batch, stored

#: Vectors in a leaf at least, and in a tree at most.
LEAF, BLOCK = 16, 8192

TREES = {"part": "int", "points": "binary", "boxes": "binary"}
TOTALS = {"slot": "int", "total": "long"}


class Tree:
    """Boxes over rows of integers; node k of a level holds the rows bounds(level)[k] to bounds(level)[k + 1].

    ``boxes`` has the lowest and highest values and the sum of each node, level after level.
    """

    def __init__(self, points: np.ndarray, boxes: np.ndarray, leaf: int):
        self.points, self.boxes, self.depth = points, boxes, max(len(points) // leaf, 1).bit_length() - 1

    @staticmethod
    def plant(points: np.ndarray, leaf: int) -> tuple[Tree, np.ndarray]:
        """The tree and the row of ``points`` that each of its rows was."""
        tree, order = Tree(points, np.empty(0), leaf), np.arange(len(points))
        boxes = []
        for level in range(tree.depth + 1):
            starts, rows = tree.bounds(level)[:-1], points[order]
            boxes.append([f.reduceat(rows, starts, axis=0) for f in (np.minimum, np.maximum, np.add)])
            if level < tree.depth:
                node = np.repeat(np.arange(len(starts)), np.diff(tree.bounds(level)))
                widest = (boxes[-1][1] - boxes[-1][0]).argmax(axis=1)[node]
                order = order[np.lexsort((rows[np.arange(len(rows)), widest], node))]
        return Tree(points[order], np.concatenate(boxes, axis=1), leaf), order

    def bounds(self, level: int) -> np.ndarray:
        return len(self.points) * np.arange(2**level + 1) // 2**level

    def level(self, level: int) -> np.ndarray:
        level = min(level, self.depth)
        return self.boxes[:, 2**level - 1 : 2 ** (level + 1) - 1]

    def rows(self, level: int, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows of the nodes, and how many each has."""
        starts = self.bounds(level)
        sizes = starts[nodes + 1] - starts[nodes]
        return np.repeat(starts[nodes] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum()), sizes


def nearest(tree: Tree, entries: np.ndarray) -> Iterator[tuple[int | None, np.ndarray, np.ndarray]]:
    """(level, nodes, entry of each) for boxes with one nearest entry, then (None, rows, entry of each) for what is left.

    The first of equally near entries is taken.
    """
    full = 2 ** (len(entries) - 1).bit_length()
    book, order = Tree.plant(np.concatenate([entries, np.repeat(entries[-1:], full - len(entries), axis=0)]), 1)
    nodes, maybe = np.zeros(1, np.int64), np.ones((1, 1), bool)
    for level in range(max(tree.depth, book.depth) + 1):
        if 0 < level <= book.depth:
            maybe = np.repeat(maybe, 2, axis=1)
        if 0 < level <= tree.depth:
            nodes, maybe = (2 * nodes[:, None] + [0, 1]).ravel(), np.repeat(maybe, 2, axis=0)
        low, high, _ = tree.level(level)[:, nodes, None]
        entry_low, entry_high, _ = book.level(level)
        apart = np.maximum(np.maximum(low - entry_high, entry_low - high), 0)
        across = np.maximum(high - entry_low, entry_high - low)
        bound = np.where(maybe, (across**2).sum(axis=2), FAR).min(axis=1)
        maybe &= (apart**2).sum(axis=2) <= bound[:, None]
        settled = maybe.sum(axis=1) == 1
        if level >= book.depth and settled.any():
            yield min(level, tree.depth), nodes[settled], order[maybe[settled].argmax(axis=1)]
            nodes, maybe = nodes[~settled], maybe[~settled]
        if not len(nodes):
            return
    rows, sizes = tree.rows(tree.depth, nodes)
    in_order = np.empty_like(maybe)
    in_order[:, order] = maybe
    distances = np.stack([((tree.points[rows] - entry) ** 2).sum(axis=1) for entry in entries], axis=1)
    yield None, rows, np.where(np.repeat(in_order[:, : len(entries)], sizes, axis=0), distances, FAR).argmin(axis=1)


FAR = np.iinfo(np.int64).max


def whole_numbers(vectors: pa.ListArray, width: int, scale: int) -> np.ndarray:
    """Rows of floor(scale * component), filled up with zeros to ``width``."""
    lengths = np.diff(vectors.offsets.to_numpy())
    row = np.repeat(np.arange(len(vectors)), lengths)
    at = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    most = isqrt(2**62 // width) // 2  # so that a squared distance fits into 64 bits
    found = np.zeros((len(vectors), width), np.int64)
    found[row, at] = np.clip(np.floor(vectors.flatten().to_numpy().astype(float) * scale), -most, most)
    return found


def in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            yield batch.slice(start, BLOCK)


def usable(vector: str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))


def learn(
    vectors: DataFrame,
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    scale: int = 4096,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> np.ndarray:
    """Codebooks as integers, by part, entry and component; without usable vectors there are no entries.

    They start as the vectors with the smallest ids.  In each round every part of
    every vector goes to its nearest entry, and each entry becomes the floor of
    the mean of what it got; entries that got nothing stay.
    """
    known = vectors.where(usable(vector_column)).select(id_column, F.col(vector_column).alias("vector"))
    length = known.agg(F.max(F.size("vector"))).first()[0] or 1
    part_width = -(-length // parts)
    width = parts * part_width
    start = known.orderBy(F.col(id_column).asc_nulls_last(), "vector").limit(entries).collect()
    first = pa.array([r["vector"] for r in start], pa.list_(pa.float64()))
    books = whole_numbers(first, width, scale).reshape(len(start), parts, part_width).swapaxes(0, 1)
    if not start:
        return books

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in in_blocks(batches):
            points = whole_numbers(block.column(0), width, scale)
            trees = [Tree.plant(p, LEAF)[0] for p in np.split(points, parts, axis=1)]
            rows = [(k, t.points.tobytes(), t.boxes.tobytes()) for k, t in enumerate(trees)]
            yield record_batch(rows, arrow_schema(TREES))

    trees = stored(known.select("vector").mapInArrow(plant, ddl(TREES)), "trees")
    for _ in range(rounds):
        totals = np.zeros((parts, len(start), part_width + 1), np.int64)
        found = trees.mapInArrow(assign_with(books), ddl(TOTALS)).groupBy("slot").agg(F.sum("total").alias("total"))
        for r in found.collect():  # as many rows as the codebooks have numbers
            totals.flat[r["slot"]] = r["total"]
        members = totals[:, :, :1]
        books = np.where(members > 0, totals[:, :, 1:] // np.maximum(members, 1), books)
    return books


def assign_with(books: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """From ``TREES``: how many vectors each entry gets in a task, and their sums."""
    parts, entries, width = books.shape

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            for part, points, boxes in zip(*batch.columns):
                part = part.as_py()
                points, boxes = (np.frombuffer(x.as_buffer(), np.int64) for x in (points, boxes))
                tree = Tree(points.reshape(-1, width), boxes.reshape(3, -1, width), LEAF)
                for level, where, entry in nearest(tree, books[part]):
                    if level is None:
                        sizes, sums = np.ones(len(where), np.int64), tree.points[where]
                    else:
                        sizes, sums = tree.rows(level, where)[1], tree.level(level)[2, where]
                    np.add.at(totals[part], entry, np.column_stack([sizes, sums]))
        slots = np.flatnonzero(totals)
        yield record_batch(list(zip(slots.tolist(), totals.flat[slots].tolist())), arrow_schema(TOTALS))

    return assign


def encode(
    vectors: DataFrame,
    books: np.ndarray,
    scale: int = 4096,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """(vec_id, the columns ``keep``, code, error) for each usable vector.

    ``code`` has two hexadecimal digits for each part, the number of its entry,
    and ``error`` is the squared distance from the entries, in integers.  Vectors
    that are null or hold a null, an infinity or no number are left out.  Shorter vectors
    count as filled up with zeros and longer ones as cut off, and components too large for
    64-bit distances as the largest that fit.
    """
    parts, entries, width = books.shape
    kept = vectors.where(usable(vector_column) if entries else F.lit(False)).select(
        F.col(id_column).cast("long").alias("vec_id"), *keep,
        F.slice(vector_column, 1, parts * width).alias("vector"),
    )
    schema = StructType(kept.schema.fields[:-1]).add("code", StringType()).add("error", LongType())

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in in_blocks(batches):
            points = whole_numbers(block.column("vector"), parts * width, scale)
            numbers, error = np.empty((len(points), parts), np.uint8), np.zeros(len(points), np.int64)
            for k, own in enumerate(np.split(points, parts, axis=1)):
                tree, order = Tree.plant(own, LEAF)
                for level, where, entry in nearest(tree, books[k]):
                    if level is not None:
                        where, sizes = tree.rows(level, where)
                        entry = np.repeat(entry, sizes)
                    numbers[order[where], k] = entry
                error += ((own - books[k][numbers[:, k]]) ** 2).sum(axis=1)
            digits = [row.tobytes().hex() for row in numbers]
            columns = [*block.columns[:-1], pa.array(digits), pa.array(error)]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return kept.mapInArrow(code, schema)


def digest(books: np.ndarray) -> str:
    """SHA-256 of all components in order, as decimal numbers with commas between."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
