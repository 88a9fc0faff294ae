"""Toxicity by a chain of linear classifiers, one per category.

Categories are predicted in the order given.  Each model sees a text's words and
the probabilities of the categories before its own.  For training, these
probabilities come from models fitted without the row's own fold, so a later model
learns how far the earlier ones can be trusted on texts they have not seen.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirpml.llm.common import cut

#: Labelled rows that a chain is fitted on; of more, those with the least hashes are taken.
MOST_LABELLED = 20_000

FOLDS = 3

#: From this probability on, a category applies. The penalty on weights keeps probabilities low where few words tell.
LEAST_PROBABILITY = 0.4

#: Words that the models see, those that tell most about any category, and in how many labelled texts each must be.
VOCABULARY = 500
LEAST_TEXTS = 5

#: Letters of a longer word that also count as a word of their own, so that inflected and compound insults are known.
STEMS = (5, 7)


@dataclass
class Chain:
    """One fitted model per category, in order; without training rows there are none, and nothing is toxic."""

    categories: tuple[str, ...]
    vocabulary: list[str] = field(default_factory=list)
    models: list[LogisticRegressionModel] = field(default_factory=list)


def with_split(rows: DataFrame, text_column: str) -> DataFrame:
    """``rows`` with ``_split``, the lower-cased words of the text and the stems of longer words; none for a null text."""
    texts = rows.withColumn("_text", F.coalesce(text_column, F.lit("")))
    split = RegexTokenizer(inputCol="_text", outputCol="_split", pattern=r"[^\p{L}\p{N}]+").transform(texts).drop("_text")
    return split.withColumn("_split", F.concat("_split", *map(stems, STEMS)))


def stems(n: int) -> Column:
    """The first ``n`` letters, with a star, of each longer word."""
    longer = F.filter("_split", lambda w: F.length(w) > n)
    return F.transform(longer, lambda w: F.concat(F.left(w, F.lit(n)), F.lit("*")))


def with_words(rows: DataFrame, vocabulary: list[str]) -> DataFrame:
    """``rows`` with ``_words``, which words of the vocabulary are in ``_split``."""
    counter = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="_split", outputCol="_words")
    return counter.setBinary(True).transform(rows).drop("_split")


def telling_words(rows: DataFrame, categories: tuple[str, ...]) -> list[str]:
    """The words of ``_split`` whose presence differs most between rows with and without some category (chi-squared)."""
    sums = [F.sum(c).alias(c) for c in categories]
    total = rows.agg(F.count("*").alias("n"), *sums).first()
    words = rows.select(F.explode(F.array_distinct("_split")).alias("word"), *categories)
    found = words.groupBy("word").agg(F.count("*").alias("n"), *sums).where(F.col("n") >= LEAST_TEXTS)

    def chi_squared(category: str) -> Column:
        share = (total[category] or 0) / max(total["n"], 1)
        spread = F.col("n") * share * (1 - share) * (1 - F.col("n") / F.lit(total["n"] + 1))
        return F.when(spread > 0, F.pow(F.col(category) - F.col("n") * share, 2) / spread).otherwise(0.0)

    best = F.greatest(*map(chi_squared, categories), F.lit(0.0))
    return [r["word"] for r in found.orderBy(F.desc(best), "word").limit(VOCABULARY).collect()]


def with_inputs(rows: DataFrame, earlier: tuple[str, ...]) -> DataFrame:
    """``rows`` with ``_inputs``: the words and the probabilities of earlier categories."""
    parts = ["_words", *(f"_p_{c}" for c in earlier)]
    return VectorAssembler(inputCols=parts, outputCol="_inputs").transform(rows)


def with_probability(rows: DataFrame, model: LogisticRegressionModel, earlier: tuple[str, ...], category: str) -> DataFrame:
    scored = model.transform(with_inputs(rows, earlier))
    probability = vector_to_array("_probability")[1]
    return scored.withColumn(f"_p_{category}", probability).drop("_inputs", "_raw", "_probability", "_predicted")


def fit_chain(labelled: DataFrame, categories: tuple[str, ...], text_column: str = "text") -> Chain:
    """A chain fitted on rows with a text and a 0/1 column per category; rows with a null among these are left out."""
    rows = labelled.select(F.col(text_column).alias("text"), *categories).dropna()
    chosen = rows.orderBy(F.xxhash64("text")).limit(MOST_LABELLED)
    fold = F.pmod(F.xxhash64("text", F.lit(1)), F.lit(FOLDS))
    split = cut(with_split(chosen.withColumn("_fold", fold), "text").drop("text"))
    chain = Chain(categories, telling_words(split, categories))
    if not chain.vocabulary:
        return chain
    known = with_words(split, chain.vocabulary)
    for k, category in enumerate(categories):
        earlier = categories[:k]
        learner = LogisticRegression(
            featuresCol="_inputs", labelCol=category, rawPredictionCol="_raw", probabilityCol="_probability",
            predictionCol="_predicted", regParam=0.005, elasticNetParam=1.0, maxIter=40,
        )
        inputs = with_inputs(known, earlier).persist()
        chain.models.append(learner.fit(inputs))
        if k + 1 < len(categories):
            held_out = None
            for n in range(FOLDS):
                model = learner.fit(inputs.where(F.col("_fold") != n))
                part = with_probability(known.where(F.col("_fold") == n), model, earlier, category)
                held_out = part if held_out is None else held_out.unionByName(part)
            known = cut(held_out)
        inputs.unpersist()
    return chain


def score(docs: DataFrame, chain: Chain, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: doc_id, and per category whether it applies (``<category>``) and ``<category>_probability``.

    Null and empty texts are scored as texts without words.  Repeated rows give repeated rows.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    rows = with_words(with_split(texts, "text").drop("text"), chain.vocabulary or [""])
    for k, category in enumerate(chain.categories):
        if chain.models:
            rows = with_probability(rows, chain.models[k], chain.categories[:k], category)
        else:
            rows = rows.withColumn(f"_p_{category}", F.lit(0.0))
    flags = [(F.col(f"_p_{c}") >= LEAST_PROBABILITY).alias(c) for c in chain.categories]
    return rows.select("doc_id", *flags, *(F.col(f"_p_{c}").alias(f"{c}_probability") for c in chain.categories))
