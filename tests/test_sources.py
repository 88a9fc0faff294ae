"""CSV sheets, prediction messages and the SQL statements of table and topic queries."""

from __future__ import annotations

import os

import pytest
from tests.conftest import duckdb_over, normalised

EDGE_CSV = 'id,label,tweet\n1,0,café\n2,x,bad label\n3,1,\n4,1,"two\nlines ""q"""\n'


@pytest.mark.parametrize(
    "module,name",
    [
        ("tables", "row_count"),
        ("tables", "label_counts"),
        ("tables", "preview"),
        ("topic", "read_prediction_topic"),
        ("topic", "encode_messages"),
        ("topic", "class_names"),
        ("abuse", "tokenize"),
        ("abuse", "remove_stop_words"),
        ("abuse", "bigrams"),
        ("abuse", "bigram_vocabulary"),
        ("abuse", "bigram_counts"),
        ("abuse", "nb_holdout_confusion"),
        ("abuse", "hashed_tf"),
        ("abuse", "idf_weights"),
        ("abuse", "tf_idf"),
        ("abuse", "assemble_features"),
        ("abuse", "naive_bayes"),
        ("abuse", "naive_bayes_parameters"),
        ("abuse", "batch_score"),
        ("abuse", "report_against_answers"),
        ("abuse", "r2_score"),
        ("abuse", "feature_chain"),
        ("abuse", "label_join"),
        ("topic", "upsert_latest_predictions"),
    ],
)
def test_queries_match_sql(spark, small, module, name):
    import importlib

    mod = importlib.import_module(f"chirpml.plans.{module}")
    fn = {"preview": getattr(mod, "preview_test_sheet", None), "r2_score": getattr(mod, "r2_score_of_naive_bayes", None)}.get(
        name
    ) or getattr(mod, name)
    got = fn(spark, small).collect()
    expected = duckdb_over(small).execute(getattr(mod, name.upper() + "_SQL")).fetchall()
    assert normalised(got) == normalised(expected)
