"""Benchmark decontamination: documents that hold a benchmark item, exactly or with some words edited.

Edit distance is turned into Hamming distance: a random walk over an item's words
repeats or advances each word by a random bit that depends on the word and the
step, so two texts that differ by few edits soon walk in step again.  Equal words
at a few sampled steps are then a hash for similar texts.  Windows of a document
as long as an item are hashed like the item, several times over, and those that
agree at least once are confirmed by their exact edit distance.

1. Items are cut into parts of at most ``PART_WORDS`` words, because walks lose step for good
   after many edits.  Of an item with few enough edits, one part at least has no more than its share.
2. A part of n words with at most k edits keeps an unbroken run of (n - k) / (k + 1) words.
   The runs of all items are one table, and a bitmap of them tells in one pass over the documents
   which runs there are worth joining with it.
3. Each shared run gives a window, which is hashed and confirmed as said.
"""

from __future__ import annotations

import math
import sys
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpml.llm.common import (
    ROWS_AT_ONCE,
    arrow_schema,
    ddl,
    flat_map,
    gram_hashes,
    mixed,
    range_hashes,
    record_batch,
    stored,
)
from chirpml.operators.joins import lookup

#: Words in a part of an item, and in a run, at most.
PART_WORDS, RUN_WORDS = 60, 4

#: Sampled steps per hash, the share of steps at which the walks of a part and of its edited copy
#: may differ, and the chance to find such a copy; they set the number of repetitions.
SAMPLES, DIFFERING, RECALL = 2, 0.5, 0.9999
REPETITIONS = math.ceil(math.log(1 - RECALL) / math.log(1 - (1 - DIFFERING) ** SAMPLES))

#: Bits of the bitmap: so many for each run of the items, and most in all (as powers of two).
BITS_PER_RUN, MOST_BITS = 12, 28

#: Windows hashed at once.
WINDOWS = 1024

#: Tasks over which the documents that hold a very common run or item are spread.
SPREAD = 16

MATCHES = {"doc_id": "long", "item_id": "long", "first_word": "long", "n_words": "long", "edits": "long"}

#: First and last characters of scripts written without spaces between words.
UNSPACED = (
    (0x0E00, 0x0EFF),  # Thai, Lao
    (0x1000, 0x109F),  # Myanmar
    (0x1780, 0x17FF),  # Khmer
    (0x1950, 0x19DF),  # Tai Le, New Tai Lue
    (0x1A20, 0x1AAF),  # Tai Tham
    (0x3005, 0x312F),  # Hiragana, Katakana, Bopomofo
    (0x31A0, 0x31FF),
    (0x3400, 0x4DBF),  # Han
    (0x4E00, 0x9FFF),
    (0xA000, 0xA48F),  # Yi
    (0xA9E0, 0xA9FF),  # Myanmar
    (0xAA60, 0xAADF),  # Myanmar, Tai Viet
    (0xF900, 0xFAFF),  # Han
    (0xFF66, 0xFF9F),  # Katakana
    (0x1AFF0, 0x1B16F),  # Hiragana, Katakana
    (0x20000, 0x3FFFF),  # Han
)


@cache
def kinds() -> np.ndarray:
    """For each character: 1 if it is part of a word, 2 if it is a word alone, 0 if it is in none."""
    found = np.array([unicodedata.category(chr(c))[0] in "LMN" for c in range(sys.maxunicode + 1)], np.int8)
    for first, last in UNSPACED:
        found[first : last + 1] *= 2
    return found


def words_of(text: str | None) -> np.ndarray:
    """A hash per lower-cased word: a run of letters or digits, or one character of a script without spaces."""
    data = np.frombuffer((text or "").lower().encode("utf-32-le"), np.uint32)
    kind = np.concatenate(([0], kinds()[data], [0]))
    edge = (kind[1:] != kind[:-1]) | (kind[1:] == 2)
    return range_hashes(data, np.flatnonzero(edge[:-1] & (kind[1:-1] > 0)), np.flatnonzero(edge[1:] & (kind[1:-1] > 0)) + 1)


def edits(item: np.ndarray, words: np.ndarray) -> tuple[int, int, int]:
    """(distance, start, end) of the part of ``words`` closest to ``item``, in inserted, deleted or replaced words."""
    columns = np.arange(len(words) + 1)
    row, starts = np.zeros(len(columns), np.int64), columns.copy()
    for k, word in enumerate(item):
        diagonal = row[:-1] + (words != word)
        best = np.concatenate(([k + 1], np.minimum(row[1:] + 1, diagonal)))
        origin = np.concatenate(([0], np.where(diagonal <= row[1:] + 1, starts[:-1], starts[1:])))
        # a run of inserted words continues the cheapest column before it
        reach = best - columns
        least = np.minimum.accumulate(reach)
        source = np.maximum.accumulate(np.where(reach == least, columns, 0))
        row, starts = least + columns, origin[source]
    end = int(row.argmin())
    return int(row[end]), int(starts[end]), end


def parts_of(n: int, allowed: int) -> Iterator[tuple[int, int, int]]:
    """(first word, end, words in an unbroken run) of each part of an item with ``allowed`` edits."""
    parts = -(-n // PART_WORDS)
    for k in range(parts):
        first, end = n * k // parts, n * (k + 1) // parts
        own = (end - first) * allowed // n
        yield first, end, min(-(-(end - first - own) // (own + 1)), RUN_WORDS)


def run_keys(words: np.ndarray, n: int) -> np.ndarray:
    """A hash for each run of n words; runs of different lengths have different ones."""
    return mixed(gram_hashes(words, n) + np.uint64(n))


def walk_hashes(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``REPETITIONS`` hashes for each row of word hashes, of which the first ``lengths`` count."""
    rows, repetition = np.arange(len(words))[:, None], np.arange(REPETITIONS, dtype=np.uint64)[None]
    at = np.zeros((len(words), REPETITIONS), np.int64)
    total = np.zeros((len(words), REPETITIONS), np.uint64)
    # the same share of the way is sampled for every length
    draws = np.random.default_rng(0).random((SAMPLES, REPETITIONS))
    steps = (draws[:, None, :] * (2 * lengths[None, :, None])).astype(np.int64)
    for step in range(2 * int(lengths.max(initial=0))):
        here = np.where(at < lengths[:, None], words[rows, np.minimum(at, words.shape[1] - 1)], np.uint64(0))
        for k in range(SAMPLES):
            total += np.where(steps[k] == step, mixed(here + np.uint64(k + 1)), np.uint64(0))
        at += (mixed(here ^ mixed(repetition * np.uint64(1 << 20) + np.uint64(step + 1))) & np.uint64(1)).astype(np.int64)
    return total


def padded(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The parts as rows of one matrix, and their lengths."""
    lengths = np.array([len(p) for p in parts], np.int64)
    matrix = np.zeros((len(parts), lengths.max(initial=1)), np.uint64)
    for row, part in zip(matrix, parts):
        row[: len(part)] = part
    return matrix, lengths


def hash_of(words: np.ndarray) -> int:
    return int(range_hashes(words.view(np.uint8), np.array([0]), np.array([8 * len(words)])).view(np.int64)[0])


class Item:
    """A benchmark item with the walk hashes of its parts."""

    def __init__(self, words: bytes, hashes: bytes, percent: int):
        self.words = np.frombuffer(words, np.uint64)
        self.allowed = len(self.words) * (100 - percent) // 100
        self.parts = list(parts_of(len(self.words), self.allowed))
        self.hashes = np.frombuffer(hashes, np.uint64).reshape(-1, REPETITIONS)


def walking_alike(windows: list[tuple[np.ndarray, np.ndarray]]) -> list[bool]:
    """For pairs of a window's words and a part's walk hashes: whether the window agrees with one of them."""
    found: list[bool] = []
    for k in range(0, len(windows), WINDOWS):
        cut_out, own = zip(*windows[k : k + WINDOWS])
        found += (walk_hashes(*padded(list(cut_out))) == np.stack(own)).any(axis=1).tolist()
    return found


def confirm(rows: list[tuple[int | None, bytes, list[dict]]], percent: int) -> Iterator[tuple]:
    """From (doc_id, words, items with their windows): ``MATCHES`` for the items that are held."""
    places, windows = [], []
    for doc_id, words, items in rows:
        words = np.frombuffer(words, np.uint64)
        for found in items:
            item = Item(found["item_words"], found["hashes"], percent)
            for w in found["windows"]:
                first, end, _ = item.parts[w["part"]]
                start = w["start"]
                windows.append((words[max(start, 0) : max(start + end - first, 0)], item.hashes[w["part"]]))
                places.append((doc_id, words, found["item_id"], item, start - first))
    starts: dict[tuple[int, int], list] = {}
    for place, alike in zip(places, walking_alike(windows)):
        if alike:
            starts.setdefault((id(place[1]), id(place[3])), []).append(place)
    for own in starts.values():
        doc_id, words, item_id, item, _ = own[0]
        if held := closest(item.words, item.allowed, np.unique([p[4] for p in own]), words):
            distance, first, length = held
            yield doc_id, item_id, first, length, distance


def closest(item: np.ndarray, allowed: int, starts: np.ndarray, words: np.ndarray) -> tuple[int, int, int] | None:
    """(edits, first word, number of words) of the part closest to ``item`` that starts near one of the sorted ``starts``."""
    lows, ends = np.maximum(starts - allowed, 0), starts + len(item) + allowed
    apart = np.flatnonzero(lows[1:] > ends[:-1])
    found = []
    for low, end in zip(lows[np.concatenate(([0], apart + 1))].tolist(), ends[np.concatenate((apart, [-1]))].tolist()):
        part = words[low:end]
        if np.isin(item, part).sum() >= len(item) - allowed:
            distance, first, last = edits(item, part)
            if distance <= allowed:
                found.append((distance, low + first, last - first))
    return min(found, default=None)


class RunFilter:
    """Tells which runs of words may be in a benchmark: a bitmap with two bits for each of its runs.

    Its length is a power of two that ``MOST_BITS`` limits; false alarms cost a join, not correctness.
    """

    def __init__(self, runs: DataFrame):
        self.size = min(max(math.ceil(math.log2(runs.count() + 1)) + BITS_PER_RUN, 15), MOST_BITS)
        both = [F.shiftrightunsigned(key, 64 - self.size) + 1 for key in (F.col("key"), F.shiftleft("key", 32))]
        places = runs.select(F.explode(F.array(*both)).alias("place"))
        pages = places.groupBy(F.bitmap_bucket_number("place").alias("page")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")
        )
        bitmap = np.zeros((2**self.size // 2**15, 2**12), np.uint8)
        for r in pages.collect():  # 4 KB for each of at most 2**MOST_BITS / 2**15 pages
            bitmap[r["page"] - 1] = np.frombuffer(r["bits"], np.uint8)
        self.bitmap = bitmap.ravel()

    def passing(self, keys: np.ndarray) -> np.ndarray:
        """Positions of the keys that may be there."""
        first = np.flatnonzero(self.bits(keys))
        return first[self.bits(keys[first] << np.uint64(32))]

    def bits(self, keys: np.ndarray) -> np.ndarray:
        place = keys >> np.uint64(64 - self.size)
        return (self.bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def find_items(
    docs: DataFrame,
    items: DataFrame,
    percent: int = 80,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """(doc_id, item_id, first_word, n_words, edits) for every document that holds an item.

    An item (item_id, text) is held if some part of the document differs from it by
    at most (100 - ``percent``) % of the item's words, counting inserted, deleted
    and replaced words; the closest part is returned.  Case and punctuation do
    not count.  So items of fewer words than one edit needs (5 by default) are
    held where they stand word for word.  Scripts without spaces are compared by
    character.  Null texts hold nothing; items without words are held by nothing.  Repeated rows give repeated rows.
    """

    benchmark = items.select(F.col("item_id").cast("long"), "text")

    def parts(text: str | None) -> Iterator[tuple]:
        words = words_of(text)
        for part, (first, end, run) in enumerate(parts_of(len(words), len(words) * (100 - percent) // 100)):
            for offset, key in enumerate(run_keys(words[first:end], run).view(np.int64).tolist()):
                yield key, run, hash_of(words), part, offset

    def whole(item_id: int | None, text: str | None) -> list[tuple]:
        words = words_of(text)
        own = [words[first:end] for first, end, _ in parts_of(len(words), len(words) * (100 - percent) // 100)]
        return [(item_id, hash_of(words), words.tobytes(), walk_hashes(*padded(own)).tobytes())] if own else []

    posting = {"key": "long", "run": "int", "item": "long", "part": "int", "offset": "long"}
    postings = stored(flat_map(benchmark.select("text"), posting, parts).distinct(), "runs")
    described = {"item_id": "long", "item": "long", "item_words": "binary", "hashes": "binary"}
    described = stored(flat_map(benchmark, described, whole).distinct(), "items")
    lengths = [r["run"] for r in postings.select("run").distinct().collect()]  # at most RUN_WORDS
    known = RunFilter(postings)

    def look(doc_id: int | None, text: str | None) -> list[tuple]:
        words, keys, places = words_of(text), [], []
        for n in lengths:
            own = run_keys(words, n)
            here = known.passing(own)
            keys += own[here].view(np.int64).tolist()
            places += here.tolist()
        return [(doc_id, hash_of(words), words.tobytes(), keys, places)] if keys else []

    seen = {"doc_id": "long", "doc": "long", "words": "binary", "keys": "array<long>", "places": "array<long>"}
    touched = stored(flat_map(docs.select(F.col(id_column).cast("long"), text_column), seen, look), "documents")

    copies = F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("spread")
    texts = touched.groupBy("doc").agg(F.first(F.struct("keys", "places")).alias("at"), F.count("*").alias("members"))
    runs = texts.select("doc", "members", "at.*").select("doc", "members", F.explode(F.arrays_zip("keys", "places")).alias("at"))
    window = F.struct("part", (F.col("at.places") - F.col("offset")).alias("start"))
    by_item = (
        runs.withColumns({"key": F.col("at.keys"), "spread": F.pmod("doc", F.lit(SPREAD)).cast("int")})
        .join(postings.select("*", copies), ["key", "spread"])
        .groupBy("doc", "spread", "item")
        .agg(F.max("members").alias("members"), F.collect_set(window).alias("windows"))
    )
    by_text = (
        by_item.join(described.select("*", copies), ["item", "spread"])
        .groupBy("doc")
        .agg(F.max("members").alias("members"), F.collect_list(F.struct("item_id", "item_words", "hashes", "windows")).alias("items"))
    )
    unsure = lookup(touched.select("doc_id", "doc", "words"), stored(by_text, "candidates"), "doc").where("items is not null")
    schema = arrow_schema(MATCHES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = list(zip(*(c.to_pylist() for c in batch.slice(start, ROWS_AT_ONCE).columns)))
                yield record_batch(list(confirm(rows, percent)), schema)

    return unsure.select("doc_id", "words", "items").mapInArrow(run, ddl(MATCHES))
