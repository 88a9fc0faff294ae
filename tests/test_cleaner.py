"""The cleaning stage with lemmas: settings, save and reload."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from chirpml.operators import lemmas
from chirpml.operators.cleaner import TextCleaner
from chirpml.operators.lemmas import lemma_map, lemmatize_distinct, sentence_tokens


def test_stage_with_lexicon_saves_and_reloads(spark, tmp_folder):
    lexicon = spark.createDataFrame(
        [("saw", "see", "VERB"), ("saw", "saw", "NOUN"), ("loved", "love", "VERB"), ("dogs", "dog", "NOUN")],
        "form string, lemma string, pos string",
    )
    lexicon.write.parquet(f"{tmp_folder}/lexicon")
    posts = spark.createDataFrame(
        [(1, "I SAW @x the dogs!"), (2, None), (3, ""), (4, "loved loved #dogs")], "id int, body string"
    )
    stage = TextCleaner(inputCol="body", outputCol="clean_body", lexiconPath=f"{tmp_folder}/lexicon")
    PipelineModel([stage]).write().save(f"{tmp_folder}/stage")
    reloaded = PipelineModel.load(f"{tmp_folder}/stage")
    a = sorted(tuple(r) for r in stage.transform(posts).collect())
    b = sorted(tuple(r) for r in reloaded.transform(posts).collect())
    assert a == b
    assert a == [(1, "I SAW @x the dogs!", "i see the dog"), (2, None, "null"), (3, "", ""),
                 (4, "loved loved #dogs", "love love #dogs")]
    assert reloaded.stages[0].getOutputCol() == "clean_body"


def test_lemma_map_prefers_verbs(spark):
    lexicon = spark.createDataFrame([("left", "left", "ADJ"), ("left", "leave", "VERB"), ("a", "a", "NOUN")],
                                    "form string, lemma string, pos string")
    assert dict(lemma_map(lexicon).collect()) == {"left": "leave", "a": "a"}


def test_only_words_that_change_are_looked_up(spark, monkeypatch):
    """Words that are their own lemma would be regrouped for nothing."""
    seen = []
    monkeypatch.setattr(lemmas, "broadcast_if_small", lambda df: seen.append(df) or df)
    posts = spark.createDataFrame([(1, "the dogs saw the cat"), (1, "cat"), (2, ""), (3, "dogs")], "id int, t string")
    lexicon = spark.createDataFrame([("dogs", "dog"), ("cat", "cat"), ("saw", "see")], "form string, lemma string")
    found = lemmatize_distinct(posts, ["id"], "t", lexicon, "lemmas")
    assert sorted(tuple(r) for r in found.collect()) == [
        (1, "cat", "cat"), (1, "the dogs saw the cat", "the dog see the cat"), (2, "", ""), (3, "dogs", "dog")
    ]
    assert sorted(tuple(r) for r in seen[0].select("token", "lemma").collect()) == [("dogs", "dog"), ("saw", "see")]


def test_token_table_keeps_empty_texts_and_positions(spark):
    df = spark.createDataFrame([(1, "a b c"), (2, ""), (3, "x. y z")], "id int, t string")
    rows = sorted(tuple(r) for r in sentence_tokens(df, ["id"], "t").select("id", "sentence_no", "token_no", "token").collect())
    assert rows == [(1, 0, 0, "a"), (1, 0, 1, "b"), (1, 0, 2, "c"), (2, 0, 0, None),
                    (3, 0, 0, "x."), (3, 1, 1, "y"), (3, 1, 2, "z")]


def test_a_text_on_half_of_all_rows_does_not_meet_in_one_task(spark, tmp_folder):
    spark.createDataFrame([("dogs", "dog", "NOUN")], "form string, lemma string, pos string").write.parquet(f"{tmp_folder}/l")
    text = F.when(F.col("id") % 2 == 0, "the dogs").otherwise(F.concat(F.lit("dogs "), F.col("id") % 1500))
    posts = spark.range(0, 8000, 1, 8).withColumn("tweet", text)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        stage = TextCleaner(inputCol="tweet", outputCol="clean", lexiconPath=f"{tmp_folder}/l")
        found = stage.transform(posts).withColumn("task", F.spark_partition_id())
        rows = found.where("clean = 'the dog'").groupBy("task").count().collect()
        assert sum(r["count"] for r in rows) == 4000 and max(r["count"] for r in rows) <= 500
        assert found.count() == 8000 and found.where("clean is null").count() == 0
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_tokens_of_long_texts_come_first_in_each_task(spark, monkeypatch):
    """A Parquet file has room for the first texts in its dictionary and stores each of the others once per word."""
    monkeypatch.setattr(lemmas, "REPEATED_CHARACTERS", 20_000)
    texts = [(i, " ".join(["word"] * (100 if i % 10 == 0 else 1 + i % 7))) for i in range(200)]
    df = spark.createDataFrame(texts + texts[:50], "id long, t string").coalesce(1)
    found = lemmas.distinct_longest_first(df, "t")
    parts = [[tuple(r) for r in part] for part in found.rdd.glom().collect()]
    assert sorted(r for part in parts for r in part) == texts
    assert len(parts) > 50  # 25 long rows with 100 words of 499 characters in all, each repeated 100 times
    for part in parts:
        lengths = [len(t) for _, t in part]
        assert lengths == sorted(lengths, reverse=True)
