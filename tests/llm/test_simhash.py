"""Fingerprints and their groups against a plain version."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import xxhash
from pyspark.sql import functions as F

from chirpml.llm import common, simhash

FIRST = -(2**63)


def plain_fingerprint(text: str | None, size: int) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def grouped(fingerprints: list[int], radius: int) -> list[int]:
    """The number of the first fingerprint that each one is connected with."""
    group = list(range(len(fingerprints)))
    for i, a in enumerate(fingerprints):
        for j, b in enumerate(fingerprints[:i]):
            if (a ^ b).bit_count() <= radius and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def test_groups_match_all_pairs(documents, no_documents):
    rows = sorted((FIRST if r["doc_id"] is None else r["doc_id"], r["text"]) for r in documents.fillna("", "text").collect())
    for size, radius in ((4, 4), (2, 20)):
        prints = [plain_fingerprint(text, size) for _, text in rows]
        expected = Counter(
            (doc, f"{x:016x}", rows[g][0]) for (doc, _), x, g in zip(rows, prints, grouped(prints, radius))
        )
        found = simhash.similar_documents(documents, size, radius).collect()
        assert Counter(tuple(FIRST if v is None else v for v in r) for r in found) == expected
    assert simhash.similar_documents(no_documents).count() == 0


def test_long_texts_are_read_in_parts(monkeypatch):
    text = "  ".join(f"Word{i % 97}" for i in range(3000))
    monkeypatch.setattr(common, "TEXT_PART", 100)
    monkeypatch.setattr(simhash, "HASHES", 64)
    for n in (0, 1, 3, 4, 5, 3000):
        part = "  ".join(text.split()[:n])
        assert simhash.fingerprint(part, 4) % 2**64 == plain_fingerprint(part, 4)


def test_one_large_group_is_compared_across_tasks(spark, monkeypatch):
    rng = np.random.default_rng(0)
    centre = int(rng.integers(2**62))
    near = [centre ^ (1 << a) ^ (1 << b) for a in range(56, 62) for b in range(a)]
    far = [int(x) for x in rng.integers(2**62, size=500)]
    monkeypatch.setattr(simhash, "TILE", 32)
    monkeypatch.setattr(simhash, "LARGE_TILE", 64)
    table = spark.createDataFrame([(x,) for x in {*near, *far}], "fingerprint long").repartition(3)
    edges = [tuple(r) for r in simhash.links(table, 4).collect()]
    assert all((a ^ b).bit_count() <= 4 for a, b in edges)
    reached, todo = {near[0]}, [near[0]]
    while todo:
        x = todo.pop()
        new = {a if b == x else b for a, b in edges if x in (a, b)} - reached
        reached |= new
        todo += new
    assert reached == set(near)


def test_similar_fingerprints_share_a_file():
    rng = np.random.default_rng(1)
    for n in (10, 10**9, 10**12):
        masks = [m % 2**64 for m in simhash.choices(n, 4)]
        for _ in range(200):
            change = sum(1 << int(b) for b in rng.choice(64, 4, replace=False))
            assert any(change & m == 0 for m in masks)


def test_hashes_are_those_of_spark(spark):
    text = "four common words here"
    expected = spark.range(1).select(F.xxhash64(F.lit(text))).first()[0]
    assert simhash.fingerprint(text, 4) == expected
