"""Latest-prediction table and the live-feed streaming jobs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from chirpml.plans.training import train_models
from chirpml.sources.schemas import LIVE_STATUS
from chirpml.streaming.upsert import LatestPredictions


def _brute_force_latest(rows):
    best = {}
    for r in rows:
        if r["tweetId"] is None or r["prediction"] is None:
            continue
        key = (r["timestamp"], r["partition"], r["offset"])
        if r["tweetId"] not in best or key > best[r["tweetId"]][0]:
            best[r["tweetId"]] = (key, r["prediction"])
    return {k: (v[1], v[0][0]) for k, v in best.items()}


def test_later_partition_and_offset_break_time_ties(spark, tmp_folder):
    ts = dt.datetime(2026, 3, 1, 12, 0, 0)
    rows = [(1, 0.0, ts, 0, 5), (1, 4.0, ts, 1, 0), (2, 2.0, ts, 3, 1), (2, 0.0, ts, 3, 2), (3, None, ts, 0, 9)]
    df = spark.createDataFrame(rows, "tweetId long, prediction double, timestamp timestamp, partition int, offset long")
    table = LatestPredictions(f"{tmp_folder}/t", spark)
    table.merge(df)
    assert {r["tweetId"]: r["prediction"] for r in table.read().collect()} == {1: 4.0, 2: 0.0}


SEPARABLE = [("1", 4.0, "love good movie"), ("2", 4.0, "love good day"), ("3", 0.0, "hate bad movie"),
             ("4", 0.0, "hate bad day")]


@pytest.fixture(scope="module")
def feed_and_models(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    models = train_models(spark.createDataFrame(SEPARABLE, "id string, label double, tweet string"), f"{folder}/m",
                          ("lr",))
    base = dt.datetime(2026, 3, 1)
    langs = ["en", "EN", "En", "fr", None, "und", "en"]
    texts = ["love good day", "hate bad movie", None, "bonjour", "love", "x", "hate bad day"]
    for f in range(3):
        rows = [
            (1000 * f + i, base, base + dt.timedelta(minutes=f * 10 + i), lang, "someone", text, None)
            for i, (lang, text) in enumerate(zip(langs, texts))
        ]
        spark.createDataFrame(rows, LIVE_STATUS).coalesce(1).write.parquet(f"{folder}/feed/part-{f}")
    return f"{folder}/feed", models
