"""Classifiers, label decoding, k-means balancing and evaluation metrics."""

from __future__ import annotations

import math

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from chirpml.operators.balance import kmeans_balance, kmeans_centres
from chirpml.operators.features import feature_names
from chirpml.operators.metrics import accuracy_report, confusion_matrix, per_class_summary, r2_score
from chirpml.operators.models import class_probabilities, naive_bayes_parameters
from chirpml.plans import abuse, training
from chirpml.plans.training import load_models, train_models

SEPARABLE = [("1", 4.0, "love good movie"), ("2", 4.0, "love good day"), ("3", 0.0, "hate bad movie"), ("4", 0.0, "hate bad day")]


@pytest.fixture(scope="module")
def separable_models(spark):
    import tempfile

    df = spark.createDataFrame(SEPARABLE, "id string, label double, tweet string")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    train_models(df, folder)
    return df, load_models(folder)


def test_models_predict_label_values_after_reload(separable_models):
    df, models = separable_models
    for kind in ("nb", "lr"):
        got = [r["prediction"] for r in models.score(df, kind).orderBy("id").collect()]
        assert got == [4.0, 4.0, 0.0, 0.0], kind


@pytest.mark.parametrize("job", [train_models])
def test_classifiers_read_vectors_without_slot_names(spark, tmp_folder, monkeypatch, job):
    """Slot names are as long as the vocabulary and would travel with every task of every pass."""
    seen, fit = [], training.fit_classifier
    monkeypatch.setattr(training, "fit_classifier", lambda df, *a, **k: seen.append(df) or fit(df, *a, **k))
    job(spark.createDataFrame(SEPARABLE, "id string, label double, tweet string"), tmp_folder + "/models")
    assert [df.schema["features"].metadata for df in seen] == [{}, {}]


@pytest.mark.parametrize("job", [train_models])
def test_training_reads_each_text_once(spark, tmp_folder, job):
    read = spark.sparkContext.accumulator(0)

    def counted(text):
        read.add(1)
        return text

    rows = spark.createDataFrame(SEPARABLE, "id string, label double, tweet string")
    job(rows.withColumn("tweet", F.udf(counted)("tweet")), tmp_folder, kinds=("nb",))
    assert read.value == len(SEPARABLE)


@pytest.mark.parametrize("query, held_out", [(abuse.held_out_accuracy, 2), (abuse.held_out_confusion, 2), (abuse.lr_summary, 0),
                                             (abuse.logistic_regression, 0), (abuse.naive_bayes, 0)])
def test_scoring_the_sheet_of_the_training_reads_each_text_once(spark, monkeypatch, query, held_out):
    read = spark.sparkContext.accumulator(0)

    def counted(text):
        read.add(1)
        return text

    rows = [(id, label / 4, text) for id, label, text in SEPARABLE] + [("5", 1.0, "love day"), ("10", 0.0, "bad day")]
    sheet = spark.createDataFrame(rows, "id string, label double, tweet string")
    monkeypatch.setattr(abuse, "hate_train", lambda *_: sheet.withColumn("tweet", F.udf(counted)("tweet")))
    assert query(spark, "").collect()
    assert read.value == len(SEPARABLE) + held_out


def test_naive_bayes_parameters_are_distributions(spark, separable_models):
    _, models = separable_models
    rows = naive_bayes_parameters(models.classifiers["nb"], feature_names(models.features)).collect()
    priors = [r["log_prob"] for r in rows if r["term"] == "prior"]
    assert sum(math.exp(p) for p in priors) == pytest.approx(1.0)
    for label in (0.0, 4.0):
        likelihoods = [r["log_prob"] for r in rows if r["label"] == label and r["term"] != "prior"]
        assert len(likelihoods) == 26
        assert sum(math.exp(p) for p in likelihoods) == pytest.approx(1.0)
    # Closed form: prior ln((n_c + 1) / (N + C)).
    assert sorted(priors) == pytest.approx([math.log(3 / 6)] * 2)


def test_lr_probabilities_sum_to_one(separable_models):
    df, models = separable_models
    scored = models.score(df, "lr")
    probs = class_probabilities(scored, ["id"], models.classifiers["lr"]).collect()
    by_id: dict = {}
    for r in probs:
        by_id.setdefault(r["id"], []).append(r)
    for rs in by_id.values():
        assert sorted(r["class_label"] for r in rs) == [0.0, 4.0]
        assert sum(r["probability"] for r in rs) == pytest.approx(1.0, abs=1e-9)


def test_kmeans_balance_fixture(spark):
    pts = [(0.0, Vectors.dense([0, 0])), (0.0, Vectors.dense([0, 2])), (0.0, Vectors.dense([10, 10])),
           (0.0, Vectors.dense([10, 12])), (1.0, Vectors.dense([5, 5])), (1.0, Vectors.dense([6, 6]))]
    df = spark.createDataFrame(pts, ["label", "features"])
    out = kmeans_balance(df, 0.0, 2, seed=42).collect()
    centres = sorted(tuple(r["features"]) for r in out if r["source"] == "centroid")
    assert centres == [(0.0, 1.0), (10.0, 11.0)]
    assert sorted(tuple(r["features"]) for r in out if r["source"] == "original") == [(5.0, 5.0), (6.0, 6.0)]
    few = spark.createDataFrame([(0.0, Vectors.dense([v])) for v in (1, 1, 2, 2)] + [(1.0, Vectors.dense([0]))] * 3,
                                ["label", "features"])
    assert len([r for r in kmeans_balance(few, 0.0, 3).collect() if r["source"] == "centroid"]) <= 2


def test_parts_share_the_centres_exactly(spark):
    """Many parts, one point that holds most rows, and a coarse cluster too large for one part."""
    points = [[float(i % 40), float(i // 40)] for i in range(600)] + [[1e3, 1e3]] * 900
    df = spark.createDataFrame([(p,) for p in points], "features array<double>")
    found = [tuple(r["features"]) for r in kmeans_centres(df, 100, part_size=25).collect()]
    assert len(set(found)) == 100
    assert all(0 <= v <= 1e3 for c in found for v in c)
    near = sum(min((x - a) ** 2 + (y - b) ** 2 for a, b in found) for x, y in points[:600]) / 600
    assert near < 4  # 100 centres for a 40 x 15 grid: about 6 points each
    assert kmeans_centres(df, 5000, part_size=25).count() == 601


def test_centres_do_not_depend_on_partitions(spark):
    grid = [((i * 7919) % 10007 / 10, (i * 104729) % 4999 / 10) for i in range(3000)]
    rows = [([x, y],) for x, y in [*grid, *grid[:900]]]
    found = []
    for partitions in ("4", "7"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        try:
            df = spark.createDataFrame(rows, "features array<double>").repartition(int(partitions))
            found.append(sorted(tuple(r["features"]) for r in kmeans_centres(df, 150).collect()))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "4")
        rows.reverse()
    assert found[0] == found[1] and len(set(found[0])) == 150


PAIRS = [(0.0, 0.0), (0.0, 4.0), (2.0, 4.0), (4.0, 4.0), (4.0, 4.0)]


def test_metric_examples(spark):
    df = spark.createDataFrame(PAIRS, "label double, prediction double")
    assert confusion_matrix(df).count() == 4
    report = accuracy_report(df).collect()
    assert [r["accuracy"] for r in report] == pytest.approx([0.6] * 4)
    assert r2_score(df).first()["r2"] == pytest.approx(-0.25)
    same = spark.createDataFrame([(1.0, 1.0), (1.0, 0.0)], "label double, prediction double")
    assert r2_score(same).first()["r2"] is None


def test_null_label_counts_as_wrong(spark):
    df = spark.createDataFrame([(None, 1.0), (1.0, 1.0)], "label double, prediction double")
    report = accuracy_report(df).collect()
    assert len(report) == 2 and {r["accuracy"] for r in report} == {0.5}


def test_per_class_summary(spark):
    df = spark.createDataFrame(PAIRS, "label double, prediction double")
    rows = {r["label"]: r for r in per_class_summary(df, [0.0, 2.0, 4.0]).collect()}
    assert rows[4.0]["precision"] == pytest.approx(2 / 4) and rows[4.0]["recall"] == pytest.approx(1.0)
    assert rows[2.0]["precision"] == 0.0 and rows[2.0]["f_measure"] == 0.0
    assert rows[0.0]["false_positive_rate"] == 0.0
    assert rows[4.0]["false_positive_rate"] == pytest.approx(2 / 3)


def test_abuse_model_queries_obey_their_laws(spark, small, tmp_folder):
    from chirpml.plans import abuse

    sheet = spark.read.parquet(f"{small}/hate_train.parquet")
    sheet.unionByName(sheet.where("cast(id as int) % 3 = 1")).write.parquet(f"{tmp_folder}/hate_train.parquet")
    small = tmp_folder
    nb = abuse.naive_bayes(spark, small).collect()
    train_ids = {r["id"] for r in abuse.training_rows(spark, small).select("id").distinct().collect()}
    assert {r["id"] for r in nb} == train_ids
    assert {r["prediction"] for r in nb} <= {0.0, 1.0}
    lr = abuse.logistic_regression(spark, small).collect()
    assert all(0.5 <= r["probability"] <= 1.0 for r in lr)
    summary = {r["label"]: r for r in abuse.lr_summary(spark, small).collect()}
    # repeated training rows count as often as they are there
    predicted = {r["id"]: r["prediction"] for r in lr}
    rows = [(r["label"], predicted[r["id"]]) for r in abuse.training_rows(spark, small).collect()]
    assert len(rows) > len(predicted) and set(summary) == {0.0, 1.0}
    for c, found in summary.items():
        hits = sum(label == c == prediction for label, prediction in rows)
        assert found["recall"] == pytest.approx(hits / sum(label == c for label, _ in rows))
        assert found["precision"] == pytest.approx(hits / sum(prediction == c for _, prediction in rows))


def test_nb_holdout_confusion_counts_held_out_rows(spark, small):
    from chirpml.plans import abuse
    from chirpml.plans.training import id_divisible_by_5

    held = abuse.labelled_rows(spark, small).where(id_divisible_by_5()).count()
    assert sum(r["count"] for r in abuse.nb_holdout_confusion(spark, small).collect()) == held


def test_reloaded_scoring_equals_fresh_scoring(spark, small, tmp_folder):
    from chirpml.plans import abuse

    fresh = train_models(abuse.labelled_rows(spark, small), tmp_folder, ("nb",), labels=[0.0, 1.0])
    reloaded = load_models(tmp_folder, ("nb",))
    test = spark.read.parquet(f"{small}/hate_test.parquet")
    a = fresh.score(test, "nb").select("id", "prediction").collect()
    b = reloaded.score(test, "nb").select("id", "prediction").collect()
    assert sorted(a) == sorted(b) and len(a) == test.count()
    assert isinstance(reloaded.features, PipelineModel)
    assert reloaded.score(test, "nb").where(F.col("prediction").isNull()).count() == 0


def test_reports_are_appended_and_the_newest_wins(spark, tmp_folder):
    from chirpml.operators.metrics import latest_report, store_report

    first = spark.createDataFrame([(0.0, 0.0, 3)], "label double, prediction double, count long")
    second = spark.createDataFrame([(1.0, 1.0, 5)], "label double, prediction double, count long")
    assert [tuple(r) for r in store_report(first, f"{tmp_folder}/r").collect()] == [(0.0, 0.0, 3)]
    store_report(second, f"{tmp_folder}/r")
    assert [tuple(r) for r in latest_report(spark, f"{tmp_folder}/r").collect()] == [(1.0, 1.0, 5)]
