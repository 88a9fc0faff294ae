"""Turn raw documents into packed training sequences.

    spark-submit --py-files chirpml.zip corpus_pipeline.py FOLDER OUTPUT

FOLDER holds ``documents.parquet`` and ``benchmark.parquet``.  Each stage's
result is written to the session's shared checkpoint folder and read back as the
documents of the next stage, so a lost executor costs one stage at most.  The
environment variable TOKENIZER_DIR names the folder of tokenizer files.
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpml.llm import decontaminate, language_id, line_dedup, near_dup, packing
from chirpml.llm.common import stored, unused
from chirpml.llm.queries import TOKENIZER
from chirpml.session import new_work_folder, table

#: A text less like every learned language than this is in none of them.
LEAST_LIKENESS = 0.15


def with_row_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` and the name of a new column that only rows with the same id and text share.

    So a verdict on one row never meets another row of its id, or one without an id.
    """
    (key,) = unused(docs, "_row")
    return docs.withColumn(key, F.xxhash64("doc_id", "text")), key


def without(docs: DataFrame, rejected: DataFrame, key: str) -> DataFrame:
    """``docs`` without the rows whose key is in the only column of ``rejected``."""
    gone = stored(rejected.distinct().toDF(key), "rejected")  # so Spark knows its size before it joins
    return docs.join(gone, key, "left_anti")


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without letters and texts in none of the languages that the corpus labels.

    If no document has a language, only texts without letters (null and empty ones too) go.
    """
    return language_id.in_known_language(docs, language_id.fit_profiles(docs), LEAST_LIKENESS)


def unrepeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep a line that several documents share only in the first; documents left without text go.

    Rows of one id are one document, and those without an id form the first.
    """
    kept = line_dedup.dedup_lines(docs).where(F.trim("text") != "")
    return kept.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else kept


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group, and repeated rows once.

    Every row is a document of its own here, whatever its id.
    """
    docs, key = with_row_key(docs)
    found = near_dup.near_duplicates(docs, id_column=key)
    first = without(docs, found.where(~F.col("kept")).select("doc_id"), key)
    repeated = stored(docs.groupBy(key).count().where("count > 1").select(key), "repeated")
    if not repeated.isEmpty():
        once = first.join(repeated, key, "left_semi").dropDuplicates([key])
        first = first.join(repeated, key, "left_anti").unionByName(once)
    return first.drop(key)


def unseen_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop each row that holds an item of the benchmark, even with some words edited; null and empty texts stay."""
    docs, key = with_row_key(docs)
    leaks = decontaminate.find_items(docs, table(spark, folder, "benchmark"), id_column=key)
    return without(docs, leaks.select("doc_id"), key).drop(key)


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into sequences of 4096 tokens; a null text is packed as its end mark."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


STAGES = [
    ("language identification", known_languages),
    ("line dedup", unrepeated_lines),
    ("near-duplicate removal", distinct_documents),
    ("benchmark decontamination", unseen_benchmark),
    ("packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed pieces of the documents in ``folder`` that pass every stage."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        path = new_work_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.appName("corpus").getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
