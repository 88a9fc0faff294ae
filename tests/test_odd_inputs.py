"""Ordinary inputs that differ from the usual sheets: a missing class, accented lines, a feed of several files."""

from __future__ import annotations

from pyspark.ml.linalg import Vectors

from chirpml.operators.models import fit_classifier, naive_bayes


def test_a_class_without_rows_shifts_no_prediction(spark):
    rows = [(0.0, Vectors.dense(5.0, 0.0)), (4.0, Vectors.dense(0.0, 5.0))] * 3
    train = spark.createDataFrame(rows, ["label", "features"])
    model = fit_classifier(train, naive_bayes(), labels=[0.0, 2.0, 4.0])
    assert all(r["label"] == r["prediction"] for r in model.transform(train).collect())
