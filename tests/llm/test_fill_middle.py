"""Fill-in-the-middle texts against plain slicing, and back."""

from __future__ import annotations

import hashlib
from collections import Counter

import pyarrow as pa

from chirpml.llm import fill_middle


def arranged(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return doc_id, len(text), "plain", None, None, text
    a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return doc_id, len(text), "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(text), "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_cut_and_rebuilt(spark, documents, no_documents):
    # made-up texts with marks, parts of marks and characters of one to four bytes
    odd = [(100 + k, t * 3) for k, t in enumerate(["a<P>b", "<M", "S><S", "é한😀\r\n", "\x00", "<"] * 12)]
    docs = documents.select("doc_id", "text").unionByName(spark.createDataFrame(odd, "doc_id long, text string"))
    found = fill_middle.fill_in_middle(docs)
    rows = docs.collect()
    assert Counter(map(tuple, found.collect())) == Counter(arranged(*r) for r in rows)
    back = found.select("doc_id", fill_middle.restored(found["output"], found["form"])).collect()
    assert Counter(map(tuple, back)) == Counter((r["doc_id"], r["text"] or "") for r in rows)
    assert {r["form"] for r in found.collect()} == {"plain", "psm", "spm"}
    assert fill_middle.fill_in_middle(no_documents).count() == 0


def test_long_texts_are_cut_in_parts(monkeypatch):
    monkeypatch.setattr(fill_middle, "PART", 40)
    texts = ["é한😀x" * 50, "", "short", "ab" * 19, "z" * 300]
    for a, b in ((0, 0), (0, 3), (2, 200), (150, 151)):
        cuts = [(min(a, len(t)), min(b, len(t))) for t in texts]
        columns = [[1] * 5, [len(t) for t in texts], ["psm"] * 5, *zip(*cuts), texts]
        names = ["doc_id", "n", "form", "first", "second", "text"]
        batch = pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)
        found = [x for part in fill_middle.rearrange(batch) for x in part.column("output").to_pylist()]
        assert found == [f"<P>{t[:i]}<S>{t[j:]}<M>{t[i:j]}" for t, (i, j) in zip(texts, cuts)]
