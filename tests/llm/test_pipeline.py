"""The corpus pipeline on small documents with odd rows, on an empty table and on one without languages."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from tests.llm.conftest import prose

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")

ITEM = "Which of the seven harbours on the northern coast stays free of ice in every winter of the century?"
LINE = "This line is shared by several of the made-up documents."


def rows() -> list[tuple]:
    found = [(k, prose(k, 60 + k), "en", "web") for k in range(30)]
    found += [(100, prose(1, 61), "en", "copy"), (101, f"{prose(50, 40)} {ITEM} {prose(51, 40)}", "en", "leak")]
    found += [(102, prose(52, 60) + "\n" + LINE, "en", "x"), (103, prose(53, 60) + "\n" + LINE, None, "x")]
    found += [(104, None, "en", "x"), (105, "", None, None), (106, "123 456 !", "en", "x"), (107, prose(54, 70), "en", "x")]
    # repeated rows, one id with different texts, and rows without an id
    found += [found[0], found[0], (2, prose(55, 64), "en", "x"), (None, prose(56, 66), "en", "x")]
    found += [(None, f"{ITEM} {prose(57, 50)}", "en", "leak")]
    return found


def packed(spark, folder: str, documents: list[tuple]) -> dict:
    kind = "doc_id long, text string, lang string, source string, _row string, _doc string, _key string"
    table = spark.createDataFrame([(*r, "own", "own", "own") for r in documents], kind)
    table.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    found: dict = {}
    for r in corpus_pipeline.run(spark, folder).collect():
        if r["start"] == 0:
            found[r["doc_id"]] = found.get(r["doc_id"], 0) + 1
    return found


def test_every_stage_takes_effect_and_clean_documents_stay(spark, tmp_folder):
    found = packed(spark, tmp_folder, rows())
    clean = {k: 1 for k in range(30) if k != 1} | {102: 1, 103: 1, 107: 1, None: 1, 2: 2}
    one_copy = {k: n for k, n in found.items() if k in (1, 100)}
    assert sum(one_copy.values()) == 1
    assert {k: n for k, n in found.items() if k not in (1, 100)} == clean


def test_documents_without_languages_stay(spark, tmp_folder):
    found = packed(spark, tmp_folder, [(k, text, None, None) for k, text, _, _ in rows()[:30]])
    assert found == {k: 1 for k in range(30)}


def test_empty_table(spark, tmp_folder):
    assert packed(spark, tmp_folder, []) == {}


def test_stages_keep_the_columns_of_documents(spark, tmp_folder):
    packed(spark, tmp_folder, rows())
    docs = spark.read.parquet(f"{tmp_folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tmp_folder)
        assert kept.columns and set(kept.columns) == set(docs.columns)
        assert {r["_row"] for r in kept.select("_row").distinct().collect()} == {"own"}
