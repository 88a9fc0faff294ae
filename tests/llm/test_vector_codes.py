"""Vector compression against plain rounds over all pairs of parts and entries."""

from __future__ import annotations

import math
import random

import numpy as np

from chirpml.llm import vector_codes


def plain(rows: list[tuple[int, list[float]]], parts: int, entries: int, rounds: int) -> dict[int, tuple[str, int]]:
    rows = sorted(r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1]))
    width = len(rows[0][1]) // parts
    own = {i: [[math.floor(4096 * x) for x in v[p * width : (p + 1) * width]] for p in range(parts)] for i, v in rows}
    found = {i: ["", 0] for i in own}
    for p in range(parts):
        book = [own[i][p] for i in list(own)[:entries]]

        def nearest(x: list[int]) -> tuple[int, int]:
            return min((sum((a - b) ** 2 for a, b in zip(x, e)), k) for k, e in enumerate(book))

        for _ in range(rounds):
            members = [[] for _ in book]
            for v in own.values():
                members[nearest(v[p])[1]].append(v[p])
            book = [[sum(c) // len(m) for c in zip(*m)] if m else e for m, e in zip(members, book)]
        for i, v in own.items():
            distance, k = nearest(v[p])
            found[i][0] += f"{k:02x}"
            found[i][1] += distance
    return {i: tuple(v) for i, v in found.items()}


def test_codes_match_plain_rounds(spark):
    rng = random.Random(0)
    centres = [[rng.uniform(-1, 1) for _ in range(8)] for _ in range(9)]
    rows = [(k, [x + rng.gauss(0, 0.02) for x in centres[k % 9]]) for k in range(700)]
    rows += [(k, list(rows[3][1])) for k in range(700, 760)]
    rows += [(900, None), (901, [None] * 8), (902, [math.nan] * 8), (903, [math.inf] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    for entries in (16, 5, 1):
        books = vector_codes.learn(table, 4, entries, 3)
        found = {r["vec_id"]: (r["code"], r["error"]) for r in vector_codes.encode(table, books).collect()}
        assert found == plain(rows, 4, entries, 3)


def test_boxes_are_assigned_whole():
    rng = np.random.default_rng(0)
    centres = rng.integers(-3000, 3000, (8, 4))
    points = np.repeat(centres, 200, axis=0) + rng.integers(-20, 20, (1600, 4))
    tree, order = vector_codes.Tree.plant(points, 16)
    assert np.array_equal(tree.points, points[order])
    whole = sum(tree.rows(level, where)[1].sum() for level, where, _ in vector_codes.nearest(tree, centres) if level is not None)
    assert whole > 1200


def test_odd_vectors(spark):
    kind = "vec_id long, embedding array<double>, code string"
    empty = spark.createDataFrame([], kind)
    assert vector_codes.encode(empty, vector_codes.learn(empty)).count() == 0
    odd = spark.createDataFrame([(1, [], "x"), (None, [1e300, 0.5], "y"), (1, [0.5], None), (2, None, "z")], kind)
    found = vector_codes.encode(odd, vector_codes.learn(odd), keep=()).collect()
    assert sorted((r["vec_id"] or 0, r["error"]) for r in found) == [(0, 0), (1, 0), (1, 0)]
