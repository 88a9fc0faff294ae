"""Line, passage and near-duplicate removal against brute force over small documents."""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa

from chirpml.llm import line_dedup, near_dup, substring_dedup

FIRST = -(2**63)


def own(documents):
    return [(FIRST if r["doc_id"] is None else r["doc_id"], r["text"] or "") for r in documents.collect()]


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def test_lines_stay_in_their_first_document(documents):
    rows = own(documents)

    def key(line: str) -> str:
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    first = {}
    for doc, text in rows:
        for line in text.split("\n"):
            first[key(line)] = min(doc, first.get(key(line), doc))
    expected = Counter()
    for doc, text in rows:
        lines = text.split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or first[key(x)] == doc]
        expected[doc, "\n".join(kept), len(lines), len(lines) - len(kept)] += 1
    got = line_dedup.dedup_lines(documents, counts=("before", "gone"))
    assert got.columns == [*documents.columns, "before", "gone"]
    found = Counter((FIRST if r["doc_id"] is None else r["doc_id"], r["text"], r["before"], r["gone"]) for r in got.collect())
    assert found == expected


def test_passages_stay_in_their_first_document(documents):
    rows, n = own(documents), substring_dedup.LENGTH
    holders = {}
    for doc, text in rows:
        data = text.encode()
        for i in range(len(data) - n + 1):
            holders[data[i : i + n]] = min(doc, holders.get(data[i : i + n], doc))
    expected = Counter()
    for doc, text in rows:
        data = text.encode()
        gone = {j for i in range(len(data) - n + 1) if holders[data[i : i + n]] < doc for j in range(i, i + n)}
        runs = sum(j - 1 not in gone for j in gone)
        expected[doc, len(data), len(gone), runs, bytes(b for j, b in enumerate(data) if j not in gone)] += 1
    found = Counter(
        (FIRST if r["doc_id"] is None else r["doc_id"], r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"]))
        for r in substring_dedup.remove_repeats(documents).collect()
    )
    assert found == expected


def test_long_lists_of_pieces_are_settled_by_digest(monkeypatch):
    monkeypatch.setattr(substring_dedup, "BLOCK", 200)
    shared, n = b"a passage that all of these made-up documents hold in the middle", substring_dedup.LENGTH
    texts = [bytes([65 + k % 7]) * (k % 5) + shared + bytes([97 + k % 3]) * (4 + k) for k in range(40)]
    parts = []
    for doc, data in enumerate(texts):
        bounds, keys, _, _ = substring_dedup.pieces(data)
        for key, start, end in zip(keys.tolist(), bounds.tolist(), bounds[1:].tolist()):
            parts.append((key, data[start : end + n - 1], doc, 0, start, end + n - 1))
    columns = zip(*sorted(parts))
    batch = pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=list(substring_dedup.PLACES))
    found = [r for b in substring_dedup.compare(iter([batch])) for r in b.to_pylist()]
    assert any(r["digest"] is not None for r in found)
    first = {}
    for r in found:
        if r["digest"] is not None:
            first[r["digest"]] = min(r["doc"], first.get(r["digest"], r["doc"]))
    covered = {doc: set() for doc in range(len(texts))}
    for r in found:
        if r["digest"] is None or r["doc"] > first[r["digest"]]:
            covered[r["doc"]].update(range(r["start"], r["end"]))
    for doc, data in enumerate(texts):
        held = [i for i in range(len(data) - n + 1) if any(data[i : i + n] in earlier for earlier in texts[:doc])]
        assert covered[doc] == {j for i in held for j in range(i, i + n)}


def test_components_match_all_pairs(documents):
    rows = own(documents)
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
        size = min(3, len(words))
        sets.append({tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set())
    component = [doc for doc, _ in rows]
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    component[i] = component[j] = min(component[i], component[j])
    expected = Counter((doc, len(s), c, c == doc) for (doc, _), s, c in zip(rows, sets, component))
    found = Counter(
        tuple(FIRST if v is None else v for v in r) for r in near_dup.near_duplicates(documents, 3, 85).collect()
    )
    assert found == expected


def test_long_lists_are_compared_in_blocks(spark, monkeypatch):
    words = [f"w{i}" for i in range(200)]
    rows = [(k, " ".join([*words[:k], "changed", *words[k + 1 :]])) for k in range(12)]
    # neighbours are alike here, others are not, so only a chain of links connects them
    rows += [(100 + k, " ".join(f"v{i}" for i in range(12 * k, 12 * k + 150))) for k in range(30) if k != 15]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    expected = {k: 0 if k < 100 else 100 if k < 115 else 116 for k, _ in rows}
    for setting, value in (("BLOCK", 2048), ("BLOCK", 3), ("BLOCK_SHINGLES", 500)):
        with monkeypatch.context() as m:
            m.setattr(near_dup, setting, value)
            found = near_dup.near_duplicates(table, 3, 80).collect()
        assert {r["doc_id"]: r["component_id"] for r in found} == expected


def test_texts_are_compared_without_a_shuffle_of_all_texts(spark, capsys):
    words = [f"w{i}" for i in range(100)]
    rows = [(k, " ".join([*words[:k], "changed", *words[k + 1 :]])) for k in range(5)]
    rows += [(100 + k, f"{k} other words of text {k}") for k in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    sets = near_dup.signatures(docs, 3, "doc_id", "text").withColumnRenamed("n_shingles", "size").drop("same")
    members = sets.selectExpr("0L list", "0 x", "0 y", "doc", "0 side", "signature", "size")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as for a large table
    try:
        links = near_dup.confirmed(docs, members, 3, 80, "doc_id", "text")
        links.explain("formatted")
        found = near_dup.components(links).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert {tuple(r) for r in found} == {(k, 0) for k in range(1, 5)}
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert shuffled and not any("text#" in columns for columns in shuffled)


def test_empty_tables(no_documents):
    assert line_dedup.dedup_lines(no_documents).count() == 0
    assert substring_dedup.remove_repeats(no_documents).count() == 0
    assert near_dup.near_duplicates(no_documents).count() == 0
