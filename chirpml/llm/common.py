"""Helpers shared by the document operators: row-wise Arrow maps, lineage cuts, word hashes."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chirpml.session import new_work_folder, shared_folder

#: Bytes of a text split into words at once.
TEXT_PART = 2**20

WHITE_SPACE = re.compile(rb"[\x20\x09-\x0D]")

#: Documents turned into Python objects at once, so a task holds few long texts.
ROWS_AT_ONCE = 256

ARROW_TYPES = {
    "long": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<long>": pa.list_(pa.int64()),
    "array<double>": pa.list_(pa.float64()),
}


def arrow_schema(fields: dict[str, str]) -> pa.Schema:
    return pa.schema([(name, ARROW_TYPES[kind]) for name, kind in fields.items()])


def ddl(fields: dict[str, str]) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in fields.items())


def flat_map(df: DataFrame, fields: dict[str, str], function: Callable[..., Iterable[tuple]]) -> DataFrame:
    """Rows that ``function`` makes of each row's values, streamed in Arrow batches.

    ``fields`` names the output columns and their types (keys of ``ARROW_TYPES``).
    """
    schema = arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                columns = [c.to_pylist() for c in batch.slice(start, ROWS_AT_ONCE).columns]
                yield record_batch([out for values in zip(*columns) for out in function(*values)], schema)

    return df.mapInArrow(run, ddl(fields))


def replace_columns(
    df: DataFrame, inputs: list[str], fields: dict[str, str], function: Callable[..., tuple]
) -> DataFrame:
    """All rows of ``df`` with the columns in ``fields`` set to what ``function`` makes of the ``inputs``."""
    others = [c for c in df.columns if c not in fields]
    kinds, new = StructType([f for f in df.schema if f.name in others]), arrow_schema(fields)
    for name, kind in fields.items():
        kinds.add(name, kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                made = record_batch([function(*v) for v in zip(*(part.column(c).to_pylist() for c in inputs))], new)
                kept = [part.column(c) for c in others]
                yield pa.RecordBatch.from_arrays([*kept, *made.columns], names=[*others, *fields])

    order = list(dict.fromkeys([*df.columns, *fields]))
    return df.mapInArrow(run, kinds).select(order)


def unused(df: DataFrame, *names: str) -> list[str]:
    """The names, each with as many underscores behind as it takes to differ from all columns of ``df``."""
    taken, found = {c.lower() for c in df.columns}, []
    for name in names:
        while name.lower() in taken:
            name += "_"
        found.append(name)
    return found


def record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def cut(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so that lost executors cost no rework."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as a compressed table in the shared folder, and read from there."""
    path = new_work_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def document_key(id_column: str) -> Column:
    """The id as a long that is never null: rows without an id form one document that precedes all others."""
    return F.coalesce(F.col(id_column).cast("long"), F.lit(-(2**63)))


def word_lists(text: str | None, size: int) -> Iterator[list[bytes]]:
    """The words of a text in lists of bounded length: each run of ``size`` words is in exactly one.

    Words are lower-cased (A-Z) and stand between ASCII white space.  A text of
    fewer words makes one list, and one without words none.
    """
    data = (text or "").encode().lower()
    start, words, told = 0, [], False
    while start < len(data):
        gap = WHITE_SPACE.search(data, start + TEXT_PART)
        end = gap.start() if gap else len(data)
        words += data[start:end].split()
        start = end
        if len(words) >= size:
            yield words
            words, told = words[len(words) - size + 1 :], True
    if words and not told:
        yield words


#: Multiplier of the polynomial hash (odd, so it has an inverse modulo 2**64).
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
_powers = {BASE: np.ones(1, np.uint64), INVERSE: np.ones(1, np.uint64)}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; grown by doubling and kept for later calls."""
    known = _powers[base]
    while len(known) < n:
        known = np.concatenate([known, known * np.uint64(pow(base, len(known), 2**64))])
    _powers[base] = known
    return known[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, so that any of their bits can serve as a hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def range_hashes(data: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
    """A 64-bit hash of data[start:end] for each range of a byte array, equal wherever the bytes are equal.

    Slices choose among the positions 0 to len(data).
    """
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data)), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * powers(INVERSE, len(data) + 1)[starts])


def word_ranges(is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], is_word.view(np.int8), [0]))))
    return edges[::2], edges[1::2]


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of n consecutive word hashes, in order."""
    if len(words) < n:
        return np.empty(0, np.uint64)
    total = np.zeros(len(words) - n + 1, np.uint64)
    for k in range(n):
        total = total * np.uint64(BASE) + words[k : len(words) - n + 1 + k]
    return mixed(total)
