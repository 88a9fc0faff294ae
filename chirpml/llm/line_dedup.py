"""Lines that several documents share are kept only in the first of them.

Line hashes are range-partitioned and sorted by hash, document and position, so
each task streams over runs of equal lines and marks all but the first
document's.  Only marks travel on: they become one compressed bitmap of kept
lines per document, which is applied to the texts at the end.  Ranges are cut by
hash and document, so a line found in a large share of all documents is spread
over many tasks; what such a run needs to know from the task before it is one
row per task.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpml.llm.common import arrow_schema, cut, ddl, document_key, flat_map, record_batch, replace_columns, unused

#: Shorter lines (in characters, without outer white space) are never removed.
LEAST_CHARACTERS = 10

MARKS = {"doc": "long", "version": "long", "position": "long", "line": "binary", "task": "int"}


def line_hashes(doc: int, version: int, text: str | None) -> Iterator[tuple]:
    """(hash, document, version, position) of each line long enough to be compared."""
    for position, line in enumerate((text or "").encode().split(b"\n")):
        key = line.strip().lower()
        if len(key) >= LEAST_CHARACTERS and len(key.decode()) >= LEAST_CHARACTERS:
            yield xxhash.xxh3_128_digest(key), doc, version, position


def repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by line, document and position: the rows of later documents.

    The first run of a task may continue an earlier task's run.  Its would-be
    first document is therefore returned with the line, and so is, without a
    document, the last line of the task.
    """
    task, schema = TaskContext.get().partitionId(), arrow_schema(MARKS)
    line = owner = None
    opening = True
    for batch in batches:
        marks = []
        for key, doc, version, position in zip(*(c.to_pylist() for c in batch.columns)):
            if key != line:
                opening = line is None
                line, owner = key, doc
            if doc != owner:
                marks.append((doc, version, position, None, task))
            elif opening:
                marks.append((doc, version, position, line, task))
        yield record_batch(marks, schema)
    if line is not None:
        yield record_batch([(None, None, None, line, task)], schema)


def keep_bitmap(positions: list[int]) -> bytes:
    """Compressed bits, 0 at each position to drop; later lines than the last one dropped have no bit."""
    keep = np.ones(8 * (max(positions) // 8 + 1), bool)
    keep[positions] = False
    return zlib.compress(np.packbits(keep).tobytes())


def dropped(bitmap: bytes | None) -> np.ndarray:
    """The positions that a bitmap drops."""
    if bitmap is None:
        return np.empty(0, np.int64)
    return np.flatnonzero(np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8)) == 0)


def keyed(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Rows with a document key and a hash of the text, which tells rows of one id apart."""
    return docs.select(
        document_key(id_column).alias("doc"), F.xxhash64(text_column).alias("version"), F.col(text_column).alias("text")
    )


def keep_bitmaps(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc, version, bitmap) for each document that loses lines."""
    lines = flat_map(
        keyed(docs, id_column, text_column),
        {"line": "binary", "doc": "long", "version": "long", "position": "long"},
        line_hashes,
    )
    ordered = lines.repartitionByRange("line", "doc").sortWithinPartitions("line", "doc", "position")
    marks = cut(ordered.mapInArrow(repeats, ddl(MARKS)))
    ends = marks.where("doc IS NULL").select("line", F.col("task").alias("earlier"))
    continued = marks.where("doc IS NOT NULL AND line IS NOT NULL").join(ends, "line").where("earlier < task")
    drops = marks.where("line IS NULL").unionByName(continued.select(*MARKS))
    by_document = drops.groupBy("doc", "version").agg(F.collect_set("position").alias("positions"))
    return flat_map(
        by_document,
        {"doc": "long", "version": "long", "bitmap": "binary"},
        lambda doc, version, positions: [(doc, version, keep_bitmap(positions))],
    )


def kept_lines(text: str | None, bitmap: bytes | None) -> tuple[str, int, int]:
    """The text without its dropped lines, the number of lines before, and how many went."""
    lines = (text or "").split("\n")
    gone = dropped(bitmap)
    gone = gone[gone < len(lines)]
    if len(gone):
        keep = np.ones(len(lines), bool)
        keep[gone] = False
        text = "\n".join([lines[i] for i in np.flatnonzero(keep)])
    return text or "", len(lines), len(gone)


def dedup_lines(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", counts: tuple[str, str] | None = None
) -> DataFrame:
    """All columns of ``docs``, with the text freed of lines that an earlier document has.

    Two lines are the same if they are equal without outer ASCII white space and
    with A-Z in lower case.  A line of at least ten characters found in several
    documents stays, with all its repeats there, only in the document with the
    smallest id.  A null or empty text is one empty line.  Rows with the same id
    are one document; those without an id precede all others.  ``counts`` names
    two more columns: lines before, and lines dropped.
    """
    doc, version, bitmap, *own = unused(docs, "_doc", "_version", "_bitmap", "_before", "_gone")
    bitmaps = keep_bitmaps(docs, id_column, text_column).toDF(doc, version, bitmap)
    same = (document_key(id_column) == F.col(doc)) & (F.xxhash64(text_column) == F.col(version))
    before, gone = counts or own
    kept = replace_columns(
        docs.join(bitmaps, same, "left").select(*docs.columns, bitmap),
        [text_column, bitmap],
        {text_column: "string", before: "long", gone: "long"},
        kept_lines,
    ).drop(bitmap)
    return kept if counts else kept.drop(before, gone)
