"""Lemmas as a corpus job: a token table joined to a word-form lexicon.

A lexicon row maps a word form and part of speech to a dictionary form.
Texts are exploded into an ordered token table, joined (broadcast when the
lexicon is proven small) to a one-lemma-per-form map, and regrouped in token
order.  Regrouping is keyed by the text itself, so each distinct text is
lemmatized once however often it repeats, and the regroup reuses the
partitioning of the de-duplication instead of shuffling again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirpml.operators.joins import lookup
from chirpml.session import broadcast_if_small, stored

# When a form has lemmas under several parts of speech, the first part of
# speech in this order wins; remaining ties go to the smallest lemma.
POS_PREFERENCE = ["VERB", "NOUN", "ADJ", "ADV"]

# Sentences end at a run of ., ! or ? followed by whitespace.
SENTENCE_BREAK = r"(?<=[.!?])\s+"

# Characters that the texts of one task may have once each is repeated for every one of its words.
REPEATED_CHARACTERS = 10**9


def lemma_map(lexicon: DataFrame) -> DataFrame:
    """One ``(form, lemma)`` row per form of the lexicon."""
    order = F.array(*[F.lit(p) for p in POS_PREFERENCE])
    pos_rank = F.when(F.array_position(order, F.col("pos")) > 0, F.array_position(order, F.col("pos"))).otherwise(
        F.lit(len(POS_PREFERENCE) + 1)
    )
    return (
        lexicon.where(F.col("form").isNotNull() & F.col("lemma").isNotNull())
        .groupBy("form")
        .agg(F.min_by("lemma", F.struct(pos_rank, F.col("lemma"))).alias("lemma"))
    )


def _words(c: Column) -> Column:
    """Space-separated words; the empty text has none."""
    return F.when(c == "", F.array().cast("array<string>")).otherwise(F.split(c, " "))


def distinct_longest_first(df: DataFrame, text_col: str) -> DataFrame:
    """The distinct rows of ``df``, in each task the longest texts first.

    A token table repeats a text for each of its words.  Parquet stores a repeated
    value once as long as its dictionary has room, which the first values of a file
    take.  So the longest texts come first, and there are as many tasks as it takes
    for each to have few of them.
    """
    repeated = F.length(text_col) * F.size(F.split(text_col, " ")).cast("double")
    tasks = int((df.agg(F.sum(repeated)).first()[0] or 0) / REPEATED_CHARACTERS) + 1
    tasks = max(tasks, df.sparkSession.sparkContext.defaultParallelism)
    return df.repartition(tasks, *df.columns).distinct().sortWithinPartitions(F.length(text_col).desc())


def sentence_tokens(df: DataFrame, keys: list[str], text_col: str) -> DataFrame:
    """One row per token: ``keys``, ``sentence_no``, ``token_no``, ``token``.

    ``token_no`` is the token's position among all words of the text.  A text
    without words gives one row with ``token_no`` 0 and a null token, so no
    text is lost.
    """
    text = F.col(text_col)
    sentences = F.when(text == "", F.array(F.lit(""))).otherwise(F.split(text, SENTENCE_BREAK))
    # One fold over the (few) sentences gives each sentence's first token number.
    starts = F.aggregate(
        sentences,
        F.struct(F.array().cast("array<int>").alias("starts"), F.lit(0).alias("next")),
        lambda acc, s: F.struct(
            F.concat(acc["starts"], F.array(acc["next"])).alias("starts"),
            (acc["next"] + F.size(_words(s))).alias("next"),
        ),
    )["starts"]
    per_sentence = df.select(
        *keys,
        F.posexplode(F.arrays_zip(sentences.alias("sentence"), starts.alias("start"))).alias("sentence_no", "s"),
    )
    tokens = per_sentence.select(
        *keys, "sentence_no", "s.start", F.posexplode_outer(_words(F.col("s.sentence"))).alias("j", "token")
    )
    # A sentence without words keeps a row only when it is the text's only sentence.
    return tokens.where(F.col("token").isNotNull() | (F.col("sentence_no") == 0)).select(
        *keys,
        "sentence_no",
        (F.col("start") + F.coalesce(F.col("j"), F.lit(0))).cast("int").alias("token_no"),
        "token",
    )


def text_key(c: Column | str) -> Column:
    """A 16-byte digest that stands for a text in groupings and joins."""
    col = F.col(c) if isinstance(c, str) else c
    return F.unhex(F.md5(col))


def lemmatize_distinct(df: DataFrame, id_cols: list[str], text_col: str, lemmas: DataFrame, out_col: str,
                       repeats: str | None = None) -> DataFrame:
    """Distinct ``(id_cols, text_col)`` rows with ``out_col``: each word replaced by its lemma.

    Texts are keyed by a 128-bit digest, so token rows carry a few bytes of
    key instead of the whole text.  Only words that their lemma changes are
    regrouped, on the partitioning of the de-duplication, and put into their places.
    Words missing from the lexicon stay as they are; a text without words stays
    empty; the result has as many words as the text.  ``repeats`` names a column
    for the number of rows that were equal.
    """
    keys = [*id_cols, "__key"]
    texts = (
        df.select(*id_cols, text_col)
        .groupBy(*id_cols, text_key(text_col).alias("__key"))
        .agg(F.first(text_col).alias(text_col), F.count("*").alias("__repeats"))
        .dropna(subset=keys)
    )
    tokens = texts.select(*keys, F.posexplode(_words(F.col(text_col))).alias("token_no", "token"))
    changing = lemmas.where(F.col("form") != F.col("lemma")).withColumnRenamed("form", "token")
    changes = (
        tokens.join(broadcast_if_small(changing), "token")
        .groupBy(*keys)
        .agg(F.map_from_entries(F.collect_list(F.struct("token_no", "lemma"))).alias("__changes"))
    )
    replaced = F.transform(
        _words(F.col(text_col)), lambda word, i: F.coalesce(F.try_element_at("__changes", i), word)
    )
    lemmatized = F.when(F.col("__changes").isNull(), F.col(text_col)).otherwise(F.array_join(replaced, " "))
    more = [F.col("__repeats").alias(repeats)] if repeats else []
    return texts.join(changes, keys, "left").select(*id_cols, text_col, lemmatized.alias(out_col), *more)


def lemmatize_column(df: DataFrame, text_col: str, out_col: str, lemmas: DataFrame) -> DataFrame:
    """``df`` with ``out_col`` set to the lemmatized ``text_col`` (a cleaned text).

    The lemmas of the distinct texts are written to the shared folder.  A text that
    many rows repeat is looked up where these rows are, so they never meet in one task.
    """
    mapped = lemmatize_distinct(df, [], text_col, lemmas, "__lemmas", "__repeats").select(
        text_key(text_col).alias("__key"), "__lemmas", "__repeats"
    )
    mapped = stored(mapped, "lemmas")
    joined = lookup(df.withColumn("__key", text_key(text_col)), mapped, "__key", "__repeats")
    others = [F.col(f"`{c}`") for c in df.columns if c != out_col]
    return joined.select(*others, F.col("__lemmas").alias(out_col))
