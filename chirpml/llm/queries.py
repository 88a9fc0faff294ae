"""Ready-made runs of the document operators over the tables of one folder.

Each takes a session and the folder holding ``documents.parquet`` and returns the
operator's result for every document.  Texts are returned as SHA-256 digests.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpml.llm import (
    chat,
    decontaminate,
    fill_middle,
    language_id,
    licenses,
    line_dedup,
    near_dup,
    packing,
    quality,
    simhash,
    substring_dedup,
    toxicity,
    vector_codes,
)
from chirpml.llm.common import cut
from chirpml.operators.joins import lookup
from chirpml.session import table

TOKENIZER = "word_bpe_49k.json"


def predict_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the three quarters of them that are not held out."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    profiles = language_id.fit_profiles(docs.where(~held_out))
    found = language_id.identify(docs, profiles)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def drop_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that an earlier document has."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    kept = line_dedup.dedup_lines(docs, counts=("n_lines", "n_dropped"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document names or quotes."""
    return licenses.scan(table(spark, folder, "documents"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether the newest policy keeps it."""
    rows = quality.ledger(table(spark, folder, "documents"))
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality.passes("base")).alias("base_failed"), quality.passes("2").alias("kept"), "failures",
    )


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in training sequences of 4096 tokens; TOKENIZER_DIR names the vocabularies' folder."""
    docs = table(spark, folder, "documents")
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of documents whose sets of 3-word shingles are at least 0.85 alike."""
    return near_dup.near_duplicates(table(spark, folder, "documents"), size=3, percent=85)


def format_chats(conversations: DataFrame) -> DataFrame:
    """Every conversation of plain-text turns (conv_id, turn, role, text), formatted and read back for comparison."""
    turns = conversations.withColumn("content", chat.text_content(F.col("text")))
    read = chat.format_conversations(turns).select(
        "conv_id",
        chat.read_turns(F.col("text")).alias("turns"),
        chat.trained_text(F.col("text"), F.col("loss_spans")).alias("trained"),
        F.length("text").cast("long").alias("formatted_chars"),
    )
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told.cast("binary"), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2(F.col("trained").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold an item of the benchmark, with at most a fifth of its words edited."""
    return decontaminate.find_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones: toxic, then toxic and of low quality."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    known = labels.dropna().select(
        "doc_id", "toxic", ((F.col("toxic") == 1) & (F.col("quality") == 0)).cast("int").alias("toxic_junk")
    )
    chosen = known.orderBy(F.xxhash64("doc_id")).limit(toxicity.MOST_LABELLED)
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return toxicity.score(docs, toxicity.fit_chain(labelled, ("toxic", "toxic_junk")))


def drop_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 50 bytes and more that an earlier one holds."""
    kept = substring_dedup.remove_repeats(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def group_similar_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints over 4-word shingles differ in at most 4 bits."""
    return simhash.similar_documents(table(spark, folder, "documents"), size=4, radius=4)


def move_middles(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle text, and rebuilt from it."""
    made = fill_middle.fill_in_middle(table(spark, folder, "documents"))
    restored = fill_middle.restored(F.col("output"), F.col("form"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restored.cast("binary"), 256).alias("restored_sha256"),
    )


def compress_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable vector as eight codebook numbers, with its error and that of all vectors with its label."""
    vectors = table(spark, folder, "embeddings")
    books = vector_codes.learn(vectors)
    coded = cut(vector_codes.encode(vectors, books, keep=("label",)).withColumn("group", F.struct("label")))
    totals = cut(coded.groupBy("group").agg(F.try_sum("error").alias("label_error"), F.count("*").alias("members")))
    return lookup(coded, totals, "group").select(
        "vec_id", "code", "error", "label_error", F.lit(vector_codes.digest(books)).alias("codebooks_sha256")
    )
