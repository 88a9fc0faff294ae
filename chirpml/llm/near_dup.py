"""Near-duplicate documents: MinHash signatures joined through an inverted index of their coordinates.

1. Each text becomes the set of its word shingles and a signature of minima, and
   equal sets are reduced to the smallest document holding them.
2. Signatures are posted under their first coordinates.  Two documents that are
   similar enough miss each other in all of these only with probability
   (1 - similarity) ** POSTED.  Lists with the same members are read once.
3. Within a list, signatures are merged by counting equal coordinates, and members
   without a partner above the match threshold are skipped.  What is left is
   confirmed on the full shingle sets, except for pairs already connected.  Long
   lists are cut into blocks that have a few members in common, which connects
   most of what is alike in time proportional to the list.  Members that are still
   apart from the list's largest component then meet all others, block by block.
   Only links that connect something are returned, never all pairs.
4. Links are resolved to components by distributed label propagation.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirpml.llm.common import (
    arrow_schema,
    cut,
    ddl,
    document_key,
    flat_map,
    gram_hashes,
    mixed,
    range_hashes,
    record_batch,
    word_ranges,
)

#: Coordinates of a signature, and how many of them are posted.
COORDINATES = 32
POSTED = 8

#: Accepted probability that a pair just similar enough has fewer equal coordinates than are asked for.
MISSED = 1e-6

#: Members of a posting list that are compared with one another at once, and the shingles that they may have.
BLOCK = 2048
BLOCK_SHINGLES = 2**22

#: The part of each block that is made of members which all blocks of the list have, to connect what is alike.
IN_ALL_BLOCKS = 1 / 64

#: Bits of the bitmap that tells whose texts are compared: for each document, and at most (32 MB).
BITS_PER_DOC, MOST_BITS = 32, 2**28

LINKS = {"a": "long", "b": "long"}
ASCII_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
SEEDS = mixed(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of ``size`` words; of the whole text if it has fewer words."""
    data = np.frombuffer((text or "").encode().lower(), np.uint8)
    starts, ends = word_ranges(~ASCII_SPACE[data])
    if not len(starts):
        return np.empty(0, np.uint64)
    words = range_hashes(data, starts, ends)
    return np.unique(gram_hashes(words, min(size, len(words))))


def signature(hashes: np.ndarray) -> np.ndarray:
    """The least value of the set under each of the scramblings, as 32 bits."""
    least = np.full(COORDINATES, 2**64 - 1, np.uint64)
    for start in range(0, len(hashes), 4096):
        part = hashes[None, start : start + 4096] * SEEDS[:, None]
        np.minimum(least, (part ^ (part >> np.uint64(32))).min(axis=1), out=least)
    return mixed(least).astype(np.uint32)


def signatures(docs: DataFrame, size: int, id_column: str, text_column: str) -> DataFrame:
    """(doc, n_shingles, same, signature) per row; ``same`` is a digest of the shingle set."""

    def sign(doc: int, text: str | None) -> list[tuple]:
        found = shingles(text, size)
        if not len(found):
            return [(doc, 0, None, None)]
        return [(doc, len(found), hashlib.blake2b(found.tobytes(), digest_size=16).digest(), signature(found).tobytes())]

    fields = {"doc": "long", "n_shingles": "long", "same": "binary", "signature": "binary"}
    return flat_map(docs.select(document_key(id_column), text_column), fields, sign)


def least_matches(percent: int) -> int:
    """Equal coordinates that a pair of this similarity has, but for a probability of ``MISSED``."""
    differ, tail = 1 - percent / 100, 0.0
    for n in range(COORDINATES, 0, -1):
        tail += math.comb(COORDINATES, n) * differ**n * (1 - differ) ** (COORDINATES - n)
        if tail > MISSED:
            return COORDINATES - n
    return COORDINATES


def postings(sets: DataFrame) -> DataFrame:
    """(list, doc, size) for each of the posted coordinates; a list stands for one value of one coordinate."""
    numbers = np.arange(1, POSTED + 1, dtype=np.uint64) << np.uint64(32)

    def post(doc: int, signed: bytes, size: int) -> list[tuple]:
        keys = mixed(np.frombuffer(signed, np.uint32)[:POSTED] + numbers)
        return [(key, doc, size) for key in keys.view(np.int64).tolist()]

    fields = {"list": "long", "doc": "long", "size": "long"}
    return flat_map(sets.select("doc", "signature", "size"), fields, post).distinct()


def shared(rows: DataFrame, *keys: str) -> DataFrame:
    """Of groups (by ``keys``) of rows, those with several members, and of groups with equal members one.

    ``members`` is their number and ``weight`` that of their shingles.
    """
    who = F.xxhash64("doc", "side") if "side" in rows.columns else F.xxhash64("doc")
    groups = rows.groupBy(*keys).agg(
        F.count("*").alias("members"), F.sum("size").alias("weight"), F.bit_xor(who).alias("who"), F.min("doc").alias("first")
    )
    same = groups.where("members > 1").groupBy("members", "weight", "who", "first")
    return rows.join(same.agg(F.min(F.struct(*keys)).alias("key")).select("members", "weight", "key.*"), [*keys])


def partners(signed: np.ndarray, sides: np.ndarray, least: int) -> np.ndarray:
    """Whether each member has one on the other side (or any other, with one side) with enough equal coordinates."""
    found, crossing = np.zeros(len(signed), bool), sides.min() != sides.max()
    for i in range(len(signed) - 1):
        alike = (signed[i + 1 :] == signed[i]).sum(axis=1) >= least
        if crossing:
            alike &= sides[i + 1 :] != sides[i]
        if alike.any():
            found[i] = True
            found[i + 1 :] |= alike
    return found


def connected(parts: list[tuple[int, bytes, bytes, int]], percent: int, least: int) -> list[tuple[int, int]]:
    """Links between similar members of one list, as few as connect all that are connected.

    parts: (document, signature, shingle set, side).  With two sides, only pairs across them are compared.
    """
    docs, sides = np.array([p[0] for p in parts]), np.array([p[3] for p in parts])
    signed = np.frombuffer(b"".join(p[1] for p in parts), np.uint32).reshape(len(parts), -1)
    sizes = np.array([len(p[2]) // 8 for p in parts])
    distinct, numbered = np.unique(np.frombuffer(b"".join(p[2] for p in parts), np.uint64), return_inverse=True)
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    group, found = np.arange(len(parts)), []
    crossing, in_own = sides.min() != sides.max(), np.zeros(len(distinct), np.int8)
    for i in range(len(parts) - 1):
        rest = slice(i + 1, None)
        # a set that is much smaller or larger cannot be similar enough
        fits = 100 * np.minimum(sizes[rest], sizes[i]) >= percent * np.maximum(sizes[rest], sizes[i])
        later = i + 1 + np.flatnonzero(fits & (group[rest] != group[i]))
        if crossing:
            later = later[sides[later] != sides[i]]
        later = later[(signed[later] == signed[i]).sum(axis=1) >= least]
        if not len(later):
            continue
        own = numbered[offsets[i] : offsets[i + 1]]
        in_own[own] = 1
        common = np.add.reduceat(in_own[numbered[offsets[i + 1] :]], offsets[i + 1 : -1] - offsets[i + 1], dtype=np.int64)
        in_own[own] = 0
        common = common[later - i - 1]
        for j in later[100 * common >= percent * (sizes[i] + sizes[later] - common)]:
            if group[j] != group[i]:
                group[group == group[j]] = group[i]
                found.append((int(docs[i]), int(docs[j])))
    return found


def mostly_in(texts: DataFrame, chosen: DataFrame) -> DataFrame:
    """All rows of ``texts`` whose ``doc`` is among the distinct ones of ``chosen``, and a few others.

    A bitmap of hashed documents tells them apart where they are read, so texts are
    not shuffled; joins on ``doc`` drop the others.
    """
    size = min(max(chosen.count() * BITS_PER_DOC, 1), MOST_BITS)
    place = F.pmod(F.xxhash64("doc"), F.lit(size)) + 1
    position = F.bitmap_bit_position(place)
    pages = chosen.groupBy(F.bitmap_bucket_number(place).alias("page")).agg(
        F.bitmap_construct_agg(position).alias("bits")
    )
    byte = F.conv(F.hex(F.substring("bits", F.shiftright(position, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.getbit(byte, F.pmod(position, F.lit(8)).cast("int")) == 1
    return texts.join(F.broadcast(pages), (F.bitmap_bucket_number(place) == F.col("page")) & is_set, "left_semi")


def confirmed(docs: DataFrame, members: DataFrame, size: int, percent: int, id_column: str, text_column: str) -> DataFrame:
    """Links (a, b) that connect every two similar documents of each group of ``members``.

    members: (list, x, y, doc, side, signature, size), grouped by the first three.
    """
    least, schema = least_matches(percent), arrow_schema(LINKS)

    def skip(table: pa.Table) -> pa.Table:
        signed = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint32).reshape(table.num_rows, -1)
        return table.filter(pa.array(partners(signed, table.column("side").to_numpy(), least)))

    def compare(table: pa.Table) -> pa.Table:
        rows = sorted(zip(*(table.column(c).to_pylist() for c in ("doc", "signature", "shingles", "side"))))
        return pa.Table.from_batches([record_batch(connected(rows, percent, least), schema)])

    alike = cut(members.groupBy("list", "x", "y").applyInArrow(skip, members.schema))
    texts = docs.select(document_key(id_column).alias("doc"), F.col(text_column).alias("text"))
    full = flat_map(
        mostly_in(texts, alike.select("doc").distinct()),
        {"doc": "long", "shingles": "binary"},
        lambda doc, text: [(doc, shingles(text, size).tobytes())],
    )
    compared = shared(alike, "list", "x", "y").join(full, "doc")
    return compared.groupBy("list", "x", "y").applyInArrow(compare, ddl(LINKS))


def blocks_for(members: str, weight: str) -> Column:
    """How many blocks hold so many members with so many shingles."""
    return F.greatest(F.ceil(F.col(members) / BLOCK), F.ceil(F.col(weight) / BLOCK_SHINGLES)).cast("int")


def block_of(blocks: Column) -> Column:
    """The block of a document, one of ``blocks``."""
    return F.pmod(F.xxhash64("doc"), F.greatest(blocks, F.lit(1))).cast("int")


def first_groups(lists: DataFrame) -> DataFrame:
    """Every list as its blocks; a list of several blocks has a few members that are in all of them."""
    blocks, chance = blocks_for("members", "weight"), F.pmod(F.xxhash64("doc", F.lit("in all")), F.col("members"))
    in_all = chance < F.greatest(F.lit(1.0), F.col("members") / blocks * IN_ALL_BLOCKS)
    everywhere = F.when(in_all, F.sequence(F.lit(0), blocks - 1)).otherwise(F.array(block_of(blocks)))
    return lists.select("list", F.explode(everywhere).alias("x"), F.lit(0).alias("y"), "doc", F.lit(0).alias("side"))


def other_groups(lists: DataFrame, found: DataFrame) -> DataFrame:
    """Pairs of blocks (x, y) in which members of a list meet that may be similar but are not connected yet.

    The members in the list's largest component need no comparison with one
    another.  The others have the first ``p`` blocks, which meet all blocks.
    """
    known = lists.join(found, "doc", "left").withColumn("component", F.coalesce("component", "doc"))
    parts = known.groupBy("list", "component").agg(F.count("*").alias("n"), F.sum("size").alias("w"))
    most = parts.groupBy("list").agg(
        F.max(F.struct("n", "w", "component")).alias("most"), F.sum("n").alias("n"), F.sum("w").alias("w")
    )
    left = most.where("n > most.n").select(
        "list",
        F.col("most.component").alias("largest"),
        blocks_for("most.n", "most.w").alias("q"),
        F.expr("n - most.n").alias("n"),
        F.expr("w - most.w").alias("w"),
    ).withColumn("p", blocks_for("n", "w"))
    is_other, p, q = F.col("component") != F.col("largest"), F.col("p"), F.col("q")
    block = F.when(is_other, block_of(p)).otherwise(p + block_of(q))
    partner = F.sequence(F.lit(0), F.when(is_other, p + q).otherwise(p) - 1)
    return (
        known.join(left, "list")
        .select("list", "doc", block.alias("block"), F.explode(partner).alias("partner"))
        .select(
            "list",
            F.least("block", "partner").alias("x"),
            F.greatest("block", "partner").alias("y"),
            "doc",
            F.when(F.expr("block = partner"), 0).otherwise(F.col("block")).alias("side"),
        )
    )


def linked(docs: DataFrame, sets: DataFrame, size: int, percent: int, id_column: str, text_column: str) -> DataFrame:
    """(doc, component) for every document of ``sets`` that is connected with another over similar documents."""

    def links(groups: DataFrame) -> DataFrame:
        return confirmed(docs, groups.join(sets, "doc"), size, percent, id_column, text_column)

    lists = cut(shared(postings(sets), "list"))
    found = components(links(first_groups(lists)))
    long = lists.where(blocks_for("members", "weight") > 1).select("list", "doc", "size")
    if long.isEmpty():
        return found
    apart = cut(other_groups(long, found))
    if apart.isEmpty():
        return found
    return components(links(apart).unionByName(found.toDF("a", "b")))


def components(edges: DataFrame) -> DataFrame:
    """(doc, component) for every document with a link: the smallest document that it is connected with.

    Every round hangs each document's larger neighbours, then its smaller ones,
    below its smallest neighbour, which roughly halves the depth; rounds end when
    nothing moves.
    """
    edges = cut(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
        moved = cut(small.unionByName(least.toDF("a", "b")).distinct())
        if moved.count() == edges.count() and not moved.join(edges, ["a", "b"], "left_anti").head(1):
            return moved.toDF("doc", "component")
        edges = moved


def near_duplicates(
    docs: DataFrame, size: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id and kept.

    Texts are lower-cased (A-Z) and split at ASCII white space.  Documents are
    linked if the Jaccard similarity of their sets of ``size``-word shingles is
    at least ``percent`` / 100.  ``component_id`` is the smallest id reachable
    over links, and ``kept`` tells whether it is the document's own.  Null and
    empty texts have no shingles and no links.  Repeated rows give repeated rows;
    rows without an id count as one document that precedes all others.
    """
    signed = cut(signatures(docs, size, id_column, text_column))
    classes = signed.where("same IS NOT NULL").groupBy("same").agg(
        F.min("doc").alias("first"), F.first("signature").alias("signature"), F.first("n_shingles").alias("size")
    )
    sets = classes.select(F.col("first").alias("doc"), "signature", "size")
    found = linked(docs, sets, size, percent, id_column, text_column)
    labels = classes.join(found, F.col("first") == F.col("doc"), "left").select(
        "same", F.coalesce("component", "first").alias("component")
    )
    return signed.join(labels, "same", "left").select(
        F.nullif("doc", F.lit(-(2**63))).alias("doc_id"),
        "n_shingles",
        F.nullif(F.coalesce("component", "doc"), F.lit(-(2**63))).alias("component_id"),
        (F.coalesce("component", "doc") == F.col("doc")).alias("kept"),
    )
