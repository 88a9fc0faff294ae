"""Queries over post texts: each cleaning step, the token table and lemmas."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpml.functions import text as tx
from chirpml.operators.cleaner import TextCleaner
from chirpml.operators.lemmas import distinct_longest_first, lemma_map, lemmatize_distinct, sentence_tokens as token_table
from chirpml.plans import sql_text as q
from chirpml.session import new_work_folder, table


def _test_sheet(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "hate_test")


def _with_text(spark: SparkSession, folder: str) -> DataFrame:
    return _test_sheet(spark, folder).where(F.col("tweet").isNotNull())


def fill_null_text(spark: SparkSession, folder: str) -> DataFrame:
    """Test-sheet texts with a missing text replaced by the word ``null``."""
    return _test_sheet(spark, folder).select("id", tx.fill_null_text("tweet").alias("text"))


def strip_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Test-sheet texts without user mentions."""
    return _with_text(spark, folder).select("id", tx.strip_mentions("tweet").alias("text"))


def lowercase(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-cased test-sheet texts."""
    return _with_text(spark, folder).select("id", tx.lowercase("tweet").alias("text"))


def strip_special_chars(spark: SparkSession, folder: str) -> DataFrame:
    """Test-sheet texts keeping only ASCII letters and ``#`` in each word."""
    return _with_text(spark, folder).select("id", tx.strip_special_chars("tweet").alias("text"))


def _sentiment(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "sentiment_posts")


def clean_text(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned text of every sentiment post, repeats kept."""
    return _sentiment(spark, folder).select("id", tx.clean_text("tweet").alias("cleaned"))


def _stripped(spark: SparkSession, folder: str) -> DataFrame:
    t = tx.strip_special_chars(tx.lowercase(tx.strip_mentions(tx.fill_null_text("tweet"))))
    return _sentiment(spark, folder).select("id", t.alias("t"))


def drop_short_words(spark: SparkSession, folder: str) -> DataFrame:
    """The word filter with minimum length 1 (whitespace normalisation only)."""
    return _stripped(spark, folder).select("id", tx.drop_short_words("t", 1).alias("text"))


def drop_short_words_min3(spark: SparkSession, folder: str) -> DataFrame:
    """The word filter with minimum squeezed length 3."""
    return _stripped(spark, folder).select("id", tx.drop_short_words("t", 3).alias("text"))


def squeeze_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct cleaned word with its squeezed form and that form's length."""
    words = (
        _sentiment(spark, folder)
        .select(F.explode(F.split(tx.clean_text("tweet"), " ")).alias("word"))
        .where(F.col("word") != "")
        .distinct()
    )
    squeezed = tx.squeeze_repeats("word")
    return words.select("word", squeezed.alias("squeezed"), F.length(squeezed).alias("squeezed_length"))


def sentence_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """One row per token of each distinct (id, cleaned text) pair."""
    return token_table(distinct_longest_first(clean_text(spark, folder), "cleaned"), ["id", "cleaned"], "cleaned")


def lemmatize(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct (id, cleaned text) pair with its words replaced by lemmas."""
    lemmas = lemma_map(table(spark, folder, "lemma_forms"))
    return lemmatize_distinct(clean_text(spark, folder), ["id"], "cleaned", lemmas, "lemmas")


def cleaner_stage(spark: SparkSession, folder: str, output_col: str = "body_clean") -> DataFrame:
    """The cleaning stage with lemmas, saved, reloaded and applied to the test sheet."""
    work = new_work_folder(spark, "cleaner_stage")
    table(spark, folder, "lemma_forms").write.parquet(f"{work}/lexicon")
    stage = TextCleaner(inputCol="tweet", outputCol=output_col, lexiconPath=f"{work}/lexicon")
    PipelineModel([stage]).write().save(f"{work}/stage")
    reloaded = PipelineModel.load(f"{work}/stage")
    return reloaded.transform(_test_sheet(spark, folder)).select("id", "tweet", output_col)


def approx_vocabulary_size(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Per sentiment label: estimated distinct non-empty words and distinct bigrams.

    HyperLogLog sketches merge map-side, so the estimate costs one small
    shuffle however large the sheet and however skewed its labels.
    """
    from pyspark.ml.feature import NGram, StopWordsRemover, Tokenizer

    cleaned = _sentiment(spark, folder).select("label", tx.clean_text("tweet").alias("c"))
    words = StopWordsRemover(inputCol="w", outputCol="f").transform(Tokenizer(inputCol="c", outputCol="w").transform(cleaned))
    grams = NGram(n=2, inputCol="f", outputCol="g").transform(words)
    # Words never hold a space and bigrams always do, so one stream carries both.
    # explode_outer keeps a row for posts without words, so every label appears.
    terms = grams.select("label", F.explode_outer(F.concat("f", "g")).alias("t"))
    is_bigram = F.instr(F.col("t"), " ") > 0
    return terms.groupBy("label").agg(
        F.approx_count_distinct(F.when(~is_bigram & (F.col("t") != ""), F.col("t")), rsd).cast("double").alias("words_est"),
        F.approx_count_distinct(F.when(is_bigram, F.col("t")), rsd).cast("double").alias("bigrams_est"),
    )


# --- the same queries in DuckDB SQL, over the tables as views ----------------------

FILL_NULL_TEXT_SQL = f"SELECT id, {q.fill_null('tweet')} AS text FROM hate_test"
STRIP_MENTIONS_SQL = f"SELECT id, {q.strip_mentions('tweet')} AS text FROM hate_test WHERE tweet IS NOT NULL"
LOWERCASE_SQL = "SELECT id, lower(tweet) AS text FROM hate_test WHERE tweet IS NOT NULL"
STRIP_SPECIAL_CHARS_SQL = f"SELECT id, {q.strip_special('tweet')} AS text FROM hate_test WHERE tweet IS NOT NULL"
CLEAN_TEXT_SQL = f"SELECT id, {q.clean('tweet')} AS cleaned FROM sentiment_posts"
_STRIPPED = q.strip_special(f"lower({q.strip_mentions(q.fill_null('tweet'))})")
DROP_SHORT_WORDS_SQL = f"SELECT id, {q.normalise(_STRIPPED)} AS text FROM sentiment_posts"
DROP_SHORT_WORDS_MIN3_SQL = f"""
SELECT id, array_to_string(list_filter(string_split(t, ' '), lambda w: length({q.squeeze('w')}) >= 3), ' ') AS text
FROM (SELECT id, {q.normalise(_STRIPPED)} AS t FROM sentiment_posts)
"""
SQUEEZE_REPEATS_SQL = f"""
SELECT word, {q.squeeze('word')} AS squeezed, length({q.squeeze('word')}) AS squeezed_length
FROM (SELECT DISTINCT unnest(string_split({q.clean('tweet')}, ' ')) AS word FROM sentiment_posts)
WHERE word <> ''
"""
SENTENCE_TOKENS_SQL = f"""
WITH pairs AS (SELECT DISTINCT id, {q.clean('tweet')} AS cleaned FROM sentiment_posts)
SELECT id, cleaned, 0 AS sentence_no, CAST(i - 1 AS INTEGER) AS token_no, string_split(cleaned, ' ')[i] AS token
FROM pairs, range(1, len(string_split(cleaned, ' ')) + 1) AS r(i) WHERE cleaned <> ''
UNION ALL
SELECT id, cleaned, 0, 0, NULL FROM pairs WHERE cleaned = ''
"""
_LEMMA_MAP = """
  SELECT form, arg_min(lemma, [CASE pos WHEN 'VERB' THEN 1 WHEN 'NOUN' THEN 2 WHEN 'ADJ' THEN 3
                                         WHEN 'ADV' THEN 4 ELSE 5 END::VARCHAR, lemma]) AS lemma
  FROM lemma_forms GROUP BY form"""


def _lemmatized(pairs: str) -> str:
    """SELECT of ``id, cleaned, lemmas`` for a SELECT of distinct ``id, cleaned`` pairs."""
    return f"""
WITH pairs AS ({pairs}),
lemmas AS ({_LEMMA_MAP}),
tokens AS (
  SELECT id, cleaned, i, string_split(cleaned, ' ')[i] AS token
  FROM pairs, range(1, len(string_split(cleaned, ' ')) + 1) AS r(i) WHERE cleaned <> '')
SELECT p.id, p.cleaned, coalesce(l.lemmas, '') AS lemmas
FROM pairs p LEFT JOIN (
  SELECT id, cleaned, string_agg(coalesce(x.lemma, t.token), ' ' ORDER BY i) AS lemmas
  FROM tokens t LEFT JOIN lemmas x ON x.form = t.token GROUP BY id, cleaned) l
ON p.id = l.id AND p.cleaned = l.cleaned
"""


LEMMATIZE_SQL = _lemmatized(f"SELECT DISTINCT id, {q.clean('tweet')} AS cleaned FROM sentiment_posts")
CLEANER_STAGE_SQL = f"""
WITH cleaned AS ({_lemmatized(f"SELECT DISTINCT id, {q.clean('tweet')} AS cleaned FROM hate_test")})
SELECT h.id, h.tweet, c.lemmas AS body_clean FROM hate_test h JOIN cleaned c ON c.id = h.id
"""
