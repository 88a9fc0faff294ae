"""Reports on the live feed and its predictions, the archive import, and retraining with later answers."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from chirpml.plans.archive import import_archive


def test_archive_keeps_whole_texts_and_sets_unknown_labels_apart(spark, tmp_folder):
    # made-up lines of the headerless sheet
    lines = [
        '"0","2050000000000000001","Sat Mar 07 09:15:02 PDT 2026","NO_QUERY","ann"," two\nlines, ""quoted"" "',
        '"4","2","yesterday","NO_QUERY","",caf\u00e9',
        '"1","3","Sat Mar 07 09:15:02 PDT 2026","NO_QUERY","bob","unknown label"',
        ',"4",,"NO_QUERY","bob","no label"',
    ]
    with open(f"{tmp_folder}/posts.csv", "w", encoding="latin-1") as f:
        f.write("\n".join(lines) + "\n")
    rows = import_archive(spark, f"{tmp_folder}/posts.csv", f"{tmp_folder}/archive").orderBy(F.desc("id"))
    utc = rows.withColumn("posted_at", F.unix_seconds("posted_at")).collect()
    posted = int(dt.datetime(2026, 3, 7, 16, 15, 2, tzinfo=dt.timezone.utc).timestamp())
    assert [tuple(r) for r in utc] == [
        (0.0, 2050000000000000001, posted, "NO_QUERY", "ann", ' two\nlines, "quoted" '),
        (4.0, 2, None, "NO_QUERY", None, "caf\u00e9"),
    ]
    assert spark.read.parquet(f"{tmp_folder}/archive/valid=false").count() == 2
