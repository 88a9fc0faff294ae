"""Documents with almost the same words, found by comparing 64-bit fingerprints tile by tile.

1. A fingerprint holds, for each bit, what most of the document's word shingles have there.
2. Fingerprints are cut into parts, more of them than bits may differ, so that two similar
   ones agree in some of the parts.  Each is filed once under every such choice of parts.
3. What is filed together is sorted by population count and compared exactly, in tiles:
   exclusive-or and bit counts for all pairs of two tiles at once.  Pairs of tiles whose
   population counts differ by more than the radius are skipped.  Files are cut by range, so
   a very large one is spread over tasks, and its tiles meet in pairs.
4. Only links that connect something are returned; components are resolved over them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpml.llm.common import arrow_schema, cut, ddl, document_key, flat_map, record_batch, word_lists
from chirpml.llm.near_dup import components
from chirpml.operators.joins import lookup

BITS = 64
SEED = 42

#: Shingle hashes counted at once.
HASHES = 2**16

#: Fingerprints in a tile, in a tile that travels to other tasks, and most that should share a file.
TILE, LARGE_TILE, FILED = 512, 8192, 4096

TILES = {
    "a": "long", "b": "long", "choice": "int", "file": "long", "task": "int", "number": "int", "least": "int",
    "most": "int", "tile": "binary",
}


def fingerprint(text: str | None, size: int) -> int:
    """The majority of each bit over the hashes of all runs of ``size`` words, as a signed integer; 0 without words."""
    ones, n = np.zeros(BITS, np.int64), 0
    for words in word_lists(text, size):
        joined = b" ".join(words)
        ends = np.cumsum([len(w) + 1 for w in words]) - 1
        starts = np.concatenate(([0], ends[:-1] + 1))[: max(len(words) - size + 1, 1)]
        ends = ends[min(size, len(words)) - 1 :]
        for k in range(0, len(ends), HASHES):
            spans = zip(starts[k : k + HASHES].tolist(), ends[k : k + HASHES].tolist())
            hashes = b"".join([xxhash.xxh64_digest(joined[a:b], SEED) for a, b in spans])
            ones += np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.uint32)
        n += len(ends)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), signed=True)


def choices(n: int, radius: int) -> list[int]:
    """Masks of the parts in which fingerprints must agree to share a file.

    Fingerprints that differ in at most ``radius`` bits agree outside of some
    ``radius`` parts.  More and smaller parts are taken until ``n`` evenly spread
    fingerprints make files of at most ``FILED``.
    """
    parts = radius + 1
    while parts < BITS and n / 2 ** (BITS * (parts - radius) / parts) > FILED:
        parts += 1
    edges = [BITS * k // parts for k in range(parts + 1)]
    masks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    chosen = (sum(some) for some in combinations(masks, parts - radius))
    return [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in chosen]


class Groups:
    """Which fingerprints are connected so far."""

    def __init__(self):
        self.above: dict[int, int] = {}

    def of(self, fingerprints: np.ndarray) -> np.ndarray:
        found = []
        for x in fingerprints.tolist():
            while x in self.above:
                x = self.above[x]
            found.append(x)
        return np.array(found, np.uint64)

    def links(self, a: np.ndarray, b: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
        """Pairs of a tile ``a`` and a tile ``b`` within the radius, as few as connect what was not connected."""
        rows, columns = np.nonzero(np.bitwise_count(a[:, None] ^ b) <= radius)
        apart = a[rows] != b[columns]
        rows, columns = rows[apart], columns[apart]
        if not len(rows):
            return
        of_a, of_b = self.of(a), self.of(b)
        while len(rows := rows[apart := of_a[rows] != of_b[columns]]):
            columns = columns[apart]
            yield int(a[rows[0]]), int(b[columns[0]])
            old, new = of_b[columns[0]], of_a[rows[0]]
            self.above[int(old)] = int(new)
            of_a[of_a == old] = new
            of_b[of_b == old] = new


def signed(links: Iterator[tuple[int, int]]) -> list[tuple[int, int]]:
    return [(a - (a >> 63 << 64), b - (b >> 63 << 64)) for a, b in links]


def ones(x: np.ndarray) -> np.ndarray:
    return np.bitwise_count(x).astype(np.int64)


def compare_files(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """From (choice, file, ones, fingerprint) in order: links within the task's files.

    The first and the last file may go on in other tasks; their tiles are returned too.
    """
    task, schema, groups = TaskContext.get().partitionId(), arrow_schema(TILES), Groups()
    held: list[np.ndarray] = []  # of the open file, by population count
    key, first_key = None, None

    def travelling() -> pa.RecordBatch:
        whole, rows = np.concatenate(held), []
        for k in range(0, len(whole), LARGE_TILE):
            tile = whole[k : k + LARGE_TILE]
            count = ones(tile)
            rows.append((None, None, *key, task, k // LARGE_TILE, int(count.min()), int(count.max()), tile.tobytes()))
        return record_batch(rows, schema)

    for batch in batches:
        choice, file, fingerprints = (batch.column(c).to_numpy() for c in ("choice", "file", "fingerprint"))
        fingerprints = fingerprints.view(np.uint64)
        new_file = np.flatnonzero((file[1:] != file[:-1]) | (choice[1:] != choice[:-1])) + 1
        found = []
        # neighbouring small files share a tile: a pair across them is as good a link as any
        tiles = np.arange(0, len(file), TILE)
        for low in tiles.tolist():
            tile = fingerprints[low : low + TILE]
            found += signed(groups.links(tile, tile, radius))
        for low, high in zip([0, *new_file.tolist()], [*new_file.tolist(), len(file)]):
            if low == high:
                continue
            own = int(choice[low]), int(file[low])
            if own != key:
                if key is not None and key == first_key:
                    yield travelling()
                held, key = [], own
                first_key = first_key or own
            inner = tiles[(tiles > low) & (tiles < high)].tolist()
            for start, end in zip([low, *inner], [*inner, high]):
                tile = fingerprints[start:end]
                least = int(ones(tile[:1])[0])
                for earlier in reversed(held):
                    if least - int(ones(earlier[-1:])[0]) > radius:
                        break
                    found += signed(groups.links(earlier, tile, radius))
                held.append(tile)
        yield record_batch([(a, b, *[None] * 7) for a, b in found], schema)
    if held:
        yield travelling()


def links(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect every two of the distinct ``fingerprints`` within the radius."""
    own = F.col("fingerprint")
    masks = choices(fingerprints.count(), radius)
    filed = fingerprints.select(
        F.posexplode(F.array(*[own.bitwiseAND(F.lit(m).cast("long")) for m in masks])).alias("choice", "file"),
        F.bit_count(own).alias("ones"),
        own,
    )
    order = ["choice", "file", "ones", "fingerprint"]
    ordered = filed.repartitionByRange(*order).sortWithinPartitions(*order)
    found = cut(ordered.mapInArrow(lambda batches: compare_files(batches, radius), ddl(TILES)))

    tiles = found.where("tile IS NOT NULL")
    ends = tiles.select("choice", "file", "task", "number", "least", "most")
    later = ends.toDF("choice", "file", "later_task", "later_number", "later_least", "later_most")
    pairs = (
        ends.join(later, ["choice", "file"])
        .where((F.col("task") < F.col("later_task")) & (F.col("later_least") - F.col("most") <= radius))
        .select("choice", "file", "task", "number", "later_task", "later_number")
    )
    mine = tiles.select("choice", "file", "task", "number", F.col("tile").alias("one"))
    other = tiles.select("choice", "file", F.col("task").alias("later_task"), F.col("number").alias("later_number"), "tile")
    met = pairs.join(mine, ["choice", "file", "task", "number"]).join(
        other, ["choice", "file", "later_task", "later_number"]
    )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = Groups()
        for batch in batches:
            for one, two in zip(*batch.columns):
                a, b = (np.frombuffer(x.as_py(), np.uint64) for x in (one, two))
                for i in range(0, len(a), TILE):
                    for j in range(0, len(b), TILE):
                        if int(ones(b[j : j + 1])[0]) - int(ones(a[i : i + TILE][-1:])[0]) <= radius:
                            rows = signed(groups.links(a[i : i + TILE], b[j : j + TILE], radius))
                            yield record_batch(rows, arrow_schema({"a": "long", "b": "long"}))

    crossing = met.select("one", "tile").mapInArrow(compare_tiles, "a long, b long")
    return found.where("tile IS NULL").select("a", "b").unionByName(crossing)


def similar_documents(
    docs: DataFrame, size: int = 5, radius: int = 4, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: doc_id, fingerprint (16 hexadecimal digits) and component_id.

    Texts are lower-cased (A-Z) and split at ASCII white space; runs of ``size``
    words, repeats included, vote on each bit.  Documents are linked if their
    fingerprints differ in at most ``radius`` bits, and ``component_id`` is the
    smallest id reachable over links.  A text with fewer words votes as one run;
    without words, null or empty, it has fingerprint zero and is linked like any
    other.  Repeated rows give repeated rows; rows without an id count as one
    document that precedes all others.
    """
    signs = cut(
        flat_map(
            docs.select(document_key(id_column), text_column),
            {"doc": "long", "fingerprint": "long"},
            lambda doc, text: [(doc, fingerprint(text, size))],
        )
    )
    classes = cut(signs.groupBy("fingerprint").agg(F.min("doc").alias("first"), F.count("*").alias("members")))
    found = components(links(classes.select("fingerprint"), radius)).toDF("fingerprint", "component")
    grouped = cut(
        classes.join(found, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    )
    smallest = cut(grouped.groupBy("component").agg(F.min("first").alias("smallest"), F.count("*").alias("fingerprints")))
    labels = cut(lookup(grouped.drop("first"), smallest, "component", "fingerprints"))
    labelled = lookup(signs, labels.select("fingerprint", "smallest", "members"), "fingerprint")
    return labelled.select(
        F.nullif("doc", F.lit(-(2**63))).alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.nullif("smallest", F.lit(-(2**63))).alias("component_id"),
    )
