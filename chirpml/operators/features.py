"""The feature chain: cleaned text to bigram counts plus 20 hashed TF-IDF buckets.

Stages, in order, with the column each one adds:

====================  =====================  ==================================
stage                 output column          what it does
====================  =====================  ==================================
TextCleaner           cleanedTweet           cleaning chain (optionally lemmas)
Tokenizer             words                  lower-case, split at each blank
StopWordsRemover      filteredWords          drop Spark's English stop words
HashingTF             tempFeatures           counts in 20 MurmurHash3 buckets
IDF                   tfidf                  times ln((N + 1) / (df + 1))
NGram                 nGrams                 adjacent word pairs
RankedVocabulary      ngramFeatureVector     counts of the top bigrams
VectorAssembler       features               bigram counts, then TF-IDF
====================  =====================  ==================================

Fitting cleans and tokenizes the training rows once, persists the token
table, fits IDF and the vocabulary from it and unpersists it.  The fitted
chain is a plain ``PipelineModel``: every stage is a narrow, row-wise map, so
it scores batch tables and streams alike without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import IDF, NGram, HashingTF, StopWordsRemover, Tokenizer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpml.functions.vectors import vector_entries
from chirpml.operators.cleaner import TextCleaner
from chirpml.operators.vocabulary import DEFAULT_VOCAB_SIZE, RankedVocabulary
from chirpml.session import broadcast_if_small

CLEANED, WORDS, FILTERED, HASHED, TFIDF = "cleanedTweet", "words", "filteredWords", "tempFeatures", "tfidf"
NGRAMS, NGRAM_COUNTS, FEATURES = "nGrams", "ngramFeatureVector", "features"


@dataclass(frozen=True)
class FeatureSettings:
    """Settings of the feature chain; the defaults are the classic chain."""

    text_col: str = "tweet"
    buckets: int = 20
    vocab_size: int = DEFAULT_VOCAB_SIZE
    ngram: int = 2
    min_word_len: int = 1
    lexicon_path: str = ""
    use_ngrams: bool = True
    use_tfidf: bool = True
    min_doc_freq: int = 1
    stop_words: tuple[str, ...] | None = None


def text_stages(s: FeatureSettings) -> list[Transformer]:
    """Cleaning, tokenizing and stop-word removal (no fitting needed)."""
    return [
        TextCleaner(inputCol=s.text_col, outputCol=CLEANED, minWordLength=s.min_word_len, lexiconPath=s.lexicon_path),
        Tokenizer(inputCol=CLEANED, outputCol=WORDS),
        StopWordsRemover(inputCol=WORDS, outputCol=FILTERED, caseSensitive=False,
                         **({"stopWords": list(s.stop_words)} if s.stop_words is not None else {})),
    ]


def fit_feature_chain(train: DataFrame, s: FeatureSettings = FeatureSettings()) -> PipelineModel:
    """Fit the chain on ``train`` (rows counted as given) and return it."""
    stages = text_stages(s)
    tokens = PipelineModel(stages).transform(train).select(FILTERED).persist()
    try:
        return PipelineModel(stages + fit_word_stages(tokens, s))
    finally:
        tokens.unpersist()


def fit_word_stages(tokens: DataFrame, s: FeatureSettings = FeatureSettings()) -> list[Transformer]:
    """The stages that follow the text stages, fitted on the filtered words of the training rows."""
    stages: list[Transformer] = []
    assembled = []
    if s.use_ngrams:
        ngram = NGram(n=s.ngram, inputCol=FILTERED, outputCol=NGRAMS)
        vocab = RankedVocabulary(
            inputCol=NGRAMS, outputCol=NGRAM_COUNTS, vocabSize=s.vocab_size, minDocFreq=s.min_doc_freq
        ).fit(
            ngram.transform(tokens)
        )
        stages += [ngram, vocab]
        assembled.append(NGRAM_COUNTS)
    if s.use_tfidf:
        hashing = HashingTF(numFeatures=s.buckets, inputCol=FILTERED, outputCol=HASHED)
        idf = IDF(minDocFreq=0, inputCol=HASHED, outputCol=TFIDF).fit(hashing.transform(tokens))
        stages += [hashing, idf]
        assembled.append(TFIDF)
    return stages + [VectorAssembler(inputCols=assembled, outputCol=FEATURES)]


def fit_word_counts(train: DataFrame, s: FeatureSettings = FeatureSettings()) -> PipelineModel:
    """Unigram counts over the top ``vocab_size`` filtered words (no TF-IDF)."""
    stages: list[Transformer] = text_stages(s)
    tokens = PipelineModel(stages).transform(train).select(FILTERED)
    vocab = RankedVocabulary(
        inputCol=FILTERED, outputCol=FEATURES, vocabSize=s.vocab_size, minDocFreq=s.min_doc_freq
    ).fit(tokens)
    return PipelineModel(stages + [vocab])


def _stage(chain: PipelineModel, kind: type):
    found = [st for st in chain.stages if isinstance(st, kind)]
    return found[0] if found else None


def feature_names(chain: PipelineModel) -> list[str]:
    """Names of the feature slots in order: ``bigram:<b>`` then ``bucket:<n>``.

    The list is as long as the vocabulary plus the bucket count - bounded by
    the chain's settings, not by the data.
    """
    from pyspark.ml.feature import CountVectorizerModel, IDFModel

    names: list[str] = []
    vocab = _stage(chain, CountVectorizerModel)
    ngram = _stage(chain, NGram)
    if vocab is not None:
        prefix = "bigram:" if ngram is not None else "word:"
        names += [prefix + t for t in vocab.vocabulary]
    idf = _stage(chain, IDFModel)
    if idf is not None:
        names += [f"bucket:{b}" for b in range(len(idf.idf))]
    return names


def long_features(df: DataFrame, keep: list[str], chain: PipelineModel, vector_col: str = FEATURES) -> DataFrame:
    """One row per non-zero feature: ``keep``, ``feature`` (name), ``value``, ``size``."""
    spark = df.sparkSession
    names = feature_names(chain)
    name_df = spark.createDataFrame(list(enumerate(names)), "index int, feature string")
    entries = vector_entries(df, vector_col, keep)
    return entries.join(broadcast_if_small(name_df), "index").select(*keep, "feature", "value", "size")
