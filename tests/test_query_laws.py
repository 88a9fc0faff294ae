"""Laws of queries whose exact output is open: estimates, balancing, probabilities, reports."""

from __future__ import annotations

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from chirpml.operators.features import FeatureSettings, fit_feature_chain
from chirpml.plans import abuse, text
from chirpml.plans.training import id_divisible_by_5


def test_vocabulary_estimates_within_five_percent(spark, small):
    est = {r["label"]: r for r in text.approx_vocabulary_size(spark, small).collect()}
    words = text.drop_short_words(spark, small)
    posts = spark.read.parquet(f"{small}/sentiment_posts.parquet").select("label")
    assert set(est) == {r[0] for r in posts.distinct().collect()}
    from pyspark.ml.feature import NGram, StopWordsRemover, Tokenizer

    cleaned = spark.read.parquet(f"{small}/sentiment_posts.parquet").select(
        "label", text.tx.clean_text("tweet").alias("c"))
    toks = StopWordsRemover(inputCol="w", outputCol="f").transform(Tokenizer(inputCol="c", outputCol="w").transform(cleaned))
    grams = NGram(n=2, inputCol="f", outputCol="g").transform(toks)
    exact_words = dict(grams.select("label", F.explode("f").alias("t")).where("t <> ''").groupBy("label")
                       .agg(F.countDistinct("t")).collect())
    exact_grams = dict(grams.select("label", F.explode("g").alias("t")).groupBy("label").agg(F.countDistinct("t")).collect())
    for label, r in est.items():
        assert r["words_est"] == pytest.approx(exact_words.get(label, 0), rel=0.05)
        assert r["bigrams_est"] == pytest.approx(exact_grams.get(label, 0), rel=0.05)
    assert words.count() == posts.count()


def test_kmeans_balance_query_laws(spark, small):
    rows = abuse.kmeans_balance(spark, small).collect()
    train = abuse.training_rows(spark, small)
    k = train.where(F.col("label") == 1.0).count()
    originals = [r for r in rows if r["source"] == "original"]
    centres = [r for r in rows if r["source"] == "centroid"]
    assert len(originals) == k and all(r["label"] == 1.0 and r["id"] is not None for r in originals)
    chain = fit_feature_chain(train, FeatureSettings(use_ngrams=False))
    vectors = chain.transform(train.where(F.col("label") == 0.0)).select(vector_to_array("tfidf")).distinct().collect()
    assert len(centres) == min(k, len(vectors)) and all(r["label"] == 0.0 and r["id"] is None for r in centres)
    for slot in range(20):
        values = [v[0][slot] for v in vectors]
        assert all(min(values) <= r["features"][slot] <= max(values) for r in centres)
    assert all(len(r["features"]) == 20 for r in rows)


def test_balanced_model_report_counts_every_valid_row(spark, small):
    report = abuse.train_balanced_abuse_model(spark, small).collect()
    rows = abuse.labelled_rows(spark, small)
    for split, cond in (("train", ~id_divisible_by_5()), ("test", id_divisible_by_5())):
        assert sum(r["count"] for r in report if r["split"] == split) == rows.where(cond).count()


def test_lr_class_probabilities_laws(spark, small):
    probs = abuse.lr_class_probabilities(spark, small).collect()
    by_id: dict = {}
    for r in probs:
        by_id.setdefault(r["id"], []).append(r["probability"])
    assert all(len(v) == 2 and abs(sum(v) - 1) < 1e-9 and all(0 <= p <= 1 for p in v) for v in by_id.values())
    held = abuse.posts(spark, small).where(id_divisible_by_5()).count()
    assert len(by_id) == held


def test_r2_of_naive_bayes_matches_definition(spark, small):
    pairs = abuse.naive_bayes(spark, small).collect()
    ys = [r["label"] for r in pairs]
    mean = sum(ys) / len(ys)
    sst = sum((y - mean) ** 2 for y in ys)
    sse = sum((r["label"] - r["prediction"]) ** 2 for r in pairs)
    got = abuse.r2_score_of_naive_bayes(spark, small).first()["r2"]
    assert got == pytest.approx(1 - sse / sst)


def test_naive_bayes_predictions_follow_the_closed_form(spark, small):
    """Recompute NB by hand from the fitted chain's feature rows and compare predictions."""
    import math

    from chirpml.operators.features import long_features

    train = abuse.training_rows(spark, small)
    chain = fit_feature_chain(train)
    labelled = train.select("id", "label", "tweet").withColumn("row", F.monotonically_increasing_id()).persist()
    rows = long_features(chain.transform(labelled), ["row", "label"], chain).collect()
    size = rows[0]["size"]
    per_row: dict = {}
    for r in rows:
        per_row.setdefault((r["row"], r["label"]), {})[r["feature"]] = r["value"]
    all_rows = {(r["row"], r["label"]) for r in labelled.select("row", "label").collect()}
    labels = [0.0, 1.0]
    n = {c: sum(1 for _, lab in all_rows if lab == c) for c in labels}
    x = {c: {} for c in labels}
    for (_, lab), feats in per_row.items():
        for f, v in feats.items():
            x[lab][f] = x[lab].get(f, 0.0) + v
    total = {c: sum(x[c].values()) for c in labels}
    prior = {c: math.log((n[c] + 1) / (len(all_rows) + len(labels))) for c in labels}

    def predict(feats):
        scores = [
            prior[c] + sum(v * math.log((x[c].get(f, 0.0) + 1) / (total[c] + size)) for f, v in feats.items())
            for c in labels
        ]
        return labels[max(range(len(labels)), key=lambda i: (scores[i], -i))]

    expected = {}
    ids = dict(labelled.select("row", "id").collect())
    for key in all_rows:
        expected[ids[key[0]]] = predict(per_row.get(key, {}))
    got = {r["id"]: r["prediction"] for r in abuse.naive_bayes(spark, small).collect()}
    assert got == expected
    labelled.unpersist()


def test_reloaded_lr_beats_the_majority_answer_on_the_test_sheet(spark, data_root):
    """Held-out check for a model whose exact output is open (sf0.01 for enough answers)."""
    import os

    folder = os.path.join(data_root, "sf0.01")
    report = abuse.evaluate_saved_models(spark, folder).collect()
    total = sum(r["count"] for r in report)
    majority = max(sum(r["count"] for r in report if r["label"] == c) for c in (0.0, 1.0)) / total
    assert report[0]["accuracy"] >= majority
    assert sum(r["count"] for r in report if r["label"] == 1.0 and r["prediction"] == 1.0) > 0
