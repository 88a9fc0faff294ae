"""Fill-in-the-middle training texts: a document cut in three, with the middle moved to the end.

Where to cut and in which order to put the pieces follows from a hash of the document's
id, so it repeats.  The cutting runs on whole Arrow batches: texts become lists of
characters, which are numbered, filtered by the piece they belong to and joined again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirpml.llm.common import arrow_schema, ddl

#: Marks in front of prefix, suffix and middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

#: Bytes of text turned into lists of characters at once.
PART = 2**20

ARRANGED = {
    "doc_id": "long", "n": "long", "form": "string", "prefix_chars": "long", "middle_chars": "long", "output": "string",
}


def characters(texts: pa.StringArray) -> pa.ListArray:
    """Each text as the list of its characters, over the same bytes."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    starts = np.flatnonzero((data & 0xC0) != 0x80).astype(np.int32)
    ends = np.append(starts, np.int32(len(data)))
    units = pa.StringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data)))
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(starts, offsets - offsets[0]), pa.int32()), units)


def cut_texts(texts: pa.StringArray, first: np.ndarray, second: np.ndarray) -> list[pa.StringArray]:
    """Prefixes, middles and suffixes of texts cut after ``first`` and ``second`` characters."""
    lists = characters(texts)
    units, parents = pc.list_flatten(lists), pc.list_parent_indices(lists).to_numpy()
    ordinals = np.arange(len(units)) - lists.offsets.to_numpy()[parents]
    role = (ordinals >= first[parents]).view(np.int8) + (ordinals >= second[parents])
    pieces = []
    for k in range(3):
        own = role == k
        ends = np.concatenate(([0], np.cumsum(np.bincount(parents[own], minlength=len(texts)))))
        chosen = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pc.filter(units, pa.array(own)))
        pieces.append(pc.binary_join(chosen, ""))
    return pieces


def bounded(texts: pa.StringArray) -> Iterator[tuple[int, int]]:
    """(start, end) of runs of texts of at most ``PART`` bytes together; a longer text is alone."""
    sizes, start, size = pc.binary_length(texts).to_pylist(), 0, 0
    for k, own in enumerate(sizes):
        if size + own > PART and k > start:
            yield start, k
            start, size = k, 0
        size += own
    if start < len(sizes):
        yield start, len(sizes)


def cut_long(text: str, first: int, second: int) -> list[pa.StringArray]:
    """``cut_texts`` for one text of any length, part by part."""
    pieces = []
    for k in range(0, len(text), PART // 4):
        part = pa.array([text[k : k + PART // 4]])
        pieces.append([p[0].as_py() for p in cut_texts(part, np.array([first - k]), np.array([second - k]))])
    return [pc.binary_join(pa.array([own]), "") for own in zip(*pieces)]


def rearrange(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """From (doc_id, n, form, first, second, text): ``ARRANGED`` for each row."""
    for start, end in bounded(batch.column("text")):
        rows = batch.slice(start, end - start)
        texts, form = rows.column("text"), rows.column("form")
        first, second = (rows.column(c).to_numpy() for c in ("first", "second"))
        if len(texts) == 1 and len(texts[0].as_buffer() or b"") > PART:
            pieces = cut_long(texts[0].as_py(), int(first[0]), int(second[0]))
        else:
            pieces = cut_texts(texts, first, second)
        prefix, middle, suffix = pieces
        output = pc.case_when(
            pc.make_struct(pc.equal(form, "psm"), pc.equal(form, "spm")),
            pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, ""),
            pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, ""),
            texts,
        )
        plain = pc.equal(form, "plain")
        chars = [pc.if_else(plain, None, pa.array(x)) for x in (first, second - first)]
        columns = [rows.column("doc_id"), rows.column("n"), form, *chars, output]
        yield pa.RecordBatch.from_arrays(columns, schema=arrow_schema(ARRANGED))


def fill_in_middle(
    docs: DataFrame,
    seed: int = 1,
    percent: int = 90,
    suffix_first_percent: int = 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per row of ``docs``: doc_id, n (characters), form, prefix_chars, middle_chars and ``output``.

    ``percent`` % of the texts are cut in two random places: form ``psm`` has
    prefix, suffix and middle in this order, and ``spm``, taken by
    ``suffix_first_percent`` % of them, has the suffix first.  The others, empty
    and null texts, and texts that hold one of the marks stay as they are (form
    ``plain``, numbers of characters null).  Pieces may be empty.  The choice
    depends on ``seed`` and the id alone, so repeated rows give repeated rows; a
    missing id counts as an empty one.
    """
    text, n = F.coalesce(F.col(text_column), F.lit("")), F.col("n")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    chance = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]
    drawn = docs.select(
        F.col(id_column).cast("long").alias("doc_id"), text.alias("text"), F.length(text).cast("long").alias("n"),
        *[c.alias(f"h{k}") for k, c in enumerate(chance)],
    )
    plain = (n == 0) | F.col("text").rlike(f"{PREFIX}|{SUFFIX}|{MIDDLE}") | (F.col("h2") % 100 >= percent)
    places = F.col("h0") % (n + 1), F.col("h1") % (n + 1)
    cuts = drawn.select(
        "doc_id", "n",
        F.when(plain, "plain").when(F.col("h3") % 100 < suffix_first_percent, "spm").otherwise("psm").alias("form"),
        F.least(*places).alias("first"), F.greatest(*places).alias("second"), "text",
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from rearrange(batch)

    return cuts.mapInArrow(run, ddl(ARRANGED))


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made of."""
    pieces = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (
        F.when(form == "plain", output)
        .when(form == "psm", F.concat(pieces[1], pieces[3], pieces[2]))
        .otherwise(F.concat(pieces[2], pieces[3], pieces[1]))
    )
