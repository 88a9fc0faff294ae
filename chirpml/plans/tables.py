"""Table-level views: row counts, class counts and a repeatable preview."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpml.session import table

POST_TABLES = [
    "sentiment_posts",
    "hate_train",
    "hate_test",
    "hate_truth",
    "vote_sheets",
    "live_statuses",
    "prediction_messages",
    "lemma_forms",
]
LABELLED_TABLES = ["sentiment_posts", "hate_train", "hate_truth", "vote_sheets"]


def row_count(spark: SparkSession, folder: str, names: list[str] = POST_TABLES) -> DataFrame:
    """One row per table: its name and number of rows."""
    counts = [
        table(spark, folder, n).agg(F.count(F.lit(1)).cast("long").alias("rows")).select(
            F.lit(n).alias("table_name"), "rows"
        )
        for n in names
    ]
    return reduce(DataFrame.unionByName, counts)


def label_counts(spark: SparkSession, folder: str, names: list[str] = LABELLED_TABLES) -> DataFrame:
    """Rows per table and label value (null included), to see class skew."""
    counts = [
        table(spark, folder, n)
        .groupBy(F.col("label").cast("double").alias("label"))
        .agg(F.count(F.lit(1)).cast("long").alias("rows"))
        .select(F.lit(n).alias("table_name"), "label", "rows")
        for n in names
    ]
    return reduce(DataFrame.unionByName, counts)


def preview(df: DataFrame, n: int = 20, order_col: str = "id") -> DataFrame:
    """The ``n`` rows with the smallest ``order_col``: a repeatable ``show``."""
    return df.orderBy(F.col(order_col).asc_nulls_last()).limit(n)


def preview_test_sheet(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The first ``n`` test-sheet rows by id (compared as text)."""
    return preview(table(spark, folder, "hate_test").select("id", "tweet"), n)


# --- the same queries in DuckDB SQL, over the tables as views ----------------------

ROW_COUNT_SQL = " UNION ALL ".join(f"SELECT '{n}' AS table_name, count(*) AS rows FROM {n}" for n in POST_TABLES)
LABEL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, CAST(label AS DOUBLE) AS label, count(*) AS rows FROM {n} GROUP BY label"
    for n in LABELLED_TABLES
)
PREVIEW_SQL = "SELECT id, tweet FROM hate_test ORDER BY id LIMIT 20"
