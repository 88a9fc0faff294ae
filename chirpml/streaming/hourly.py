"""Posts joined to their predictions when both arrive as streams, in any order and however late.

Each batch adds what it says about a post: when the post was first delivered,
and its latest prediction.  Both are a minimum or a maximum, so facts can be
merged in any order, a replayed batch changes nothing, and no state has to be
kept or expired.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chirpml.functions.messages import class_name
from chirpml.functions.times import utc_hour
from chirpml.streaming.feed import english_only
from chirpml.streaming.upsert import LatestPredictions

POST = "struct<received_at: timestamp, created_at: timestamp>"
SAID = "struct<published_at: timestamp, partition: int, offset: bigint, prediction: double>"


def merged(facts: DataFrame) -> DataFrame:
    """One row per post: its first delivery and its latest prediction, as far as known."""
    return facts.groupBy("id").agg(F.min("post").alias("post"), F.max("said").alias("said"))


def gather(statuses: DataFrame, topic: DataFrame, folder: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Add the facts of each batch of both streams to ``folder``."""
    posts = english_only(statuses).select(
        F.col("status_id").alias("id"),
        F.struct("received_at", "created_at").cast(POST).alias("post"),
        F.lit(None).cast(SAID).alias("said"),
    )
    predictions = LatestPredictions.candidates(topic).select(
        F.col("tweetId").alias("id"),
        F.lit(None).cast(POST).alias("post"),
        F.struct("published_at", "partition", "offset", "prediction").cast(SAID).alias("said"),
    )

    def write(batch: DataFrame, _batch_id: int) -> None:
        merged(batch).write.mode("append").parquet(folder)

    writer = posts.unionByName(predictions).writeStream.option("checkpointLocation", checkpoint)
    return writer.foreachBatch(write).trigger(**trigger).start()


def posts_per_hour(facts: DataFrame) -> DataFrame:
    """``hour`` of writing, ``class_name`` and ``posts``; posts without a prediction are left out."""
    known = merged(facts).where(F.col("post").isNotNull() & F.col("said").isNotNull())
    return (
        known.select("post.created_at", "said.prediction")
        .groupBy(utc_hour("created_at").alias("hour"), class_name("prediction").alias("class_name"))
        .agg(F.count("*").alias("posts"))
    )
