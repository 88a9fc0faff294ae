"""Delay and vocabulary reports against SQL; the abuse reports against counts over collected predictions."""

from __future__ import annotations

import os
import re

import pytest
from chirpml.operators.percentiles import percentiles
from chirpml.plans import moderation, monitoring
from chirpml.plans.training import  with_valid_labels
from chirpml.session import table
from tests.conftest import duckdb_over, normalised


@pytest.mark.parametrize("query, sql", [
    (monitoring.prediction_delay, monitoring.PREDICTION_DELAY_SQL),
    (monitoring.vocabulary_drift, monitoring.VOCABULARY_DRIFT_SQL),
])
@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_reports_match_sql(spark, data_root, query, sql, size):
    folder = os.path.join(data_root, size)
    if not os.path.isdir(folder):
        pytest.skip("no such tables")
    expected = duckdb_over(folder).execute(sql).fetchall()
    assert expected and normalised(query(spark, folder).collect()) == normalised(expected)


def test_percentiles_are_values_of_the_group(spark):
    groups = {"a": [5], "b": [-3, -3, 7, 2_000_001], "c": list(range(-50, 150)), "d": [None]}
    rows = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g string, v long")
    found = {(r["g"], r["percent"]): r["v"] for r in percentiles(rows, "g", "v", [50, 95], width=10).collect()}
    assert found == {("a", 50): 5, ("a", 95): 5, ("b", 50): -3, ("b", 95): 2_000_001, ("c", 50): 49, ("c", 95): 139}


def test_models_are_compared_on_the_same_posts(spark, small):
    rows = moderation.compare_abuse_models(spark, small).collect()
    posts = {model: {r["label"]: r["posts"] for r in rows if r["model"] == model} for model in ("nb", "lr", "words")}
    labels = with_valid_labels(table(spark, small, "vote_sheets"), [0.0, 1.0, 2.0]).groupBy("label").count()
    assert posts["nb"] == posts["lr"] == posts["words"] == {int(r["label"]): r["count"] for r in labels.collect()}
    assert all(r["share"] == r["flagged"] / r["posts"] <= 1 for r in rows)
