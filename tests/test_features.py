"""Feature chain: tokens, stop words, hashed buckets, IDF, bigrams and the ranked vocabulary."""

from __future__ import annotations

import math

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from chirpml.operators import features as feat
from chirpml.operators.features import FeatureSettings, feature_names, fit_feature_chain, long_features
from chirpml.operators.vocabulary import RankedVocabulary, ranked_vocabulary


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """MurmurHash3 x86 32-bit, as a signed integer."""
    c1, c2, h = 0xCC9E2D51, 0x1B873593, seed
    n = len(data) // 4 * 4
    for i in range(0, n, 4):
        k = int.from_bytes(data[i : i + 4], "little")
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail = data[n:]
    k = 0
    for j, b in enumerate(tail):
        k |= b << (8 * j)
    if tail:
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def bucket(word: str, n: int = 20) -> int:
    return murmur3_32(word.encode("utf-8")) % n


def test_bucket_examples():
    assert [bucket(w) for w in ["", "a", "love", "good", "bad", "hate", "movie"]] == [12, 7, 0, 8, 16, 9, 19]
    assert bucket("day") == bucket("null") == 13


def _chain(spark, texts):
    df = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "id string, tweet string")
    return PipelineModel(feat.text_stages(FeatureSettings())).transform(df).orderBy(F.col("id").cast("int"))


def test_tokens_and_stop_words(spark):
    rows = _chain(spark, ["", "a  B ", "not good", "it is", "dont like"]).collect()
    # "a  B " cleans to "a b"; the tokenizer itself splits "a  b " into ["a", "", "b"].
    assert [r[feat.WORDS] for r in rows] == [[""], ["a", "b"], ["not", "good"], ["it", "is"], ["dont", "like"]]
    assert [r[feat.FILTERED] for r in rows] == [[""], ["b"], ["good"], [], ["dont", "like"]]
    from pyspark.ml.feature import Tokenizer

    raw = spark.createDataFrame([("a  B ",)], "t string")
    assert Tokenizer(inputCol="t", outputCol="w").transform(raw).first()["w"] == ["a", "", "b"]


SEPARABLE = [("1", 4.0, "love good movie"), ("2", 4.0, "love good day"), ("3", 0.0, "hate bad movie"), ("4", 0.0, "hate bad day")]


def test_separable_corpus_features(spark):
    df = spark.createDataFrame(SEPARABLE, "id string, label double, tweet string")
    chain = fit_feature_chain(df)
    names = feature_names(chain)
    assert len(names) == 26
    rows = long_features(chain.transform(df), ["id"], chain).collect()
    assert {r["size"] for r in rows} == {26}
    idf = {r["feature"]: r["value"] for r in rows if r["id"] == "1" and r["feature"].startswith("bucket:")}
    for b in (0, 8, 19):
        assert idf[f"bucket:{b}"] == pytest.approx(math.log(5 / 3))
    bigrams = {r["feature"] for r in rows if r["feature"].startswith("bigram:")}
    assert bigrams == {"bigram:love good", "bigram:good movie", "bigram:good day", "bigram:hate bad",
                       "bigram:bad movie", "bigram:bad day"}


def test_ranked_vocabulary_breaks_ties_by_term(spark):
    df = spark.createDataFrame([(["b", "a", "c", "c"],), (["d", "a"],), (["e"],)], "t array<string>")
    vocab = {r["term"]: r for r in ranked_vocabulary(df, "t", 3).collect()}
    assert vocab["a"]["total_count"] == 2 and vocab["a"]["doc_count"] == 2
    assert vocab["c"]["total_count"] == 2 and vocab["c"]["doc_count"] == 1
    assert sorted(t for t, r in vocab.items() if r["in_vocabulary"]) == ["a", "b", "c"]
    model = RankedVocabulary(inputCol="t", outputCol="v", vocabSize=3).fit(df)
    assert sorted(model.vocabulary) == ["a", "b", "c"]


def test_hashed_tf_matches_murmur3(spark, small):
    from chirpml.plans import abuse

    got = {(r["id"], r["bucket"]): r["tf"] for r in abuse.hashed_tf(spark, small).collect()}
    words = {r["id"]: r["words"] for r in abuse.remove_stop_words(spark, small).collect()}
    expected: dict = {}
    for i, ws in words.items():
        for w in ws:
            expected[(i, bucket(w))] = expected.get((i, bucket(w)), 0.0) + 1.0
    assert got == expected


def test_idf_weights_formula(spark, small):
    from chirpml.plans import abuse

    n = spark.read.parquet(f"{small}/hate_train.parquet").count()
    rows = abuse.idf_weights(spark, small).collect()
    assert [r["bucket"] for r in rows] == list(range(20))
    for r in rows:
        assert r["idf"] == pytest.approx(math.log((n + 1) / (r["doc_freq"] + 1)))


def test_feature_chain_reload_gives_same_rows(spark, small, tmp_folder):
    from chirpml.plans import abuse

    train = abuse.training_rows(spark, small)
    chain = fit_feature_chain(train)
    chain.write().save(f"{tmp_folder}/chain")
    reloaded = PipelineModel.load(f"{tmp_folder}/chain")
    posts = abuse.posts(spark, small)
    a = long_features(chain.transform(posts), ["id"], chain).collect()
    b = long_features(reloaded.transform(posts), ["id"], reloaded).collect()
    assert sorted(a) == sorted(b)


def test_ties_at_the_cut_go_to_the_smallest_terms(spark):
    from chirpml.operators.vocabulary import among_top_terms

    words = ["b", "a", "ab", "abc", "abd", "ba", "bb", "c", "ca", "a#", "aa", "zz", "abca", "é", "\U0001f600", "\uffee"]
    rows = [("top", 5), *((w, 2) for w in words), ("rare", 1)]
    df = spark.createDataFrame(rows, "term string, total_count long").repartition(5)
    ranked = ["top", *sorted(words), "rare"]
    for k in range(1, len(rows) + 2):
        got = [r["term"] for r in df.where(among_top_terms(df, k)).collect()]
        assert sorted(got) == sorted(ranked[:k]), k


def test_vector_entries_sparse_dense_and_empty(spark):
    from pyspark.ml.linalg import Vectors

    from chirpml.functions.vectors import vector_entries

    df = spark.createDataFrame(
        [(1, Vectors.sparse(5, [1, 3], [2.0, 0.1])), (2, Vectors.dense([1.5, 0.0, -3e-17])), (3, Vectors.sparse(4, [], [])),
         (4, Vectors.sparse(3, [0, 2], [0.0, 1e300]))],
        ["id", "v"],
    )
    got = sorted(tuple(r) for r in vector_entries(df, "v", ["id"]).collect())
    assert got == [(1, 1, 2.0, 5), (1, 3, 0.1, 5), (2, 0, 1.5, 3), (2, 2, -3e-17, 3), (4, 2, 1e300, 3)]
    kept = sorted(tuple(r) for r in vector_entries(df, "v", ["id"], keep_zeros=True).collect())
    assert (2, 1, 0.0, 3) in kept and (4, 0, 0.0, 3) in kept and not [r for r in kept if r[0] == 3]


def test_vocabulary_min_doc_freq_and_custom_stop_words(spark):
    df = spark.createDataFrame([(["a", "a", "b"],), (["a", "c"],), (["c"],)], "t array<string>")
    model = RankedVocabulary(inputCol="t", outputCol="v", vocabSize=10, minDocFreq=2).fit(df)
    assert sorted(model.vocabulary) == ["a", "c"]
    posts = spark.createDataFrame([("1", "the cat is not here")], "id string, tweet string")
    kept = PipelineModel(feat.text_stages(FeatureSettings(stop_words=("cat",)))).transform(posts).first()
    assert kept[feat.FILTERED] == ["the", "is", "not", "here"]
