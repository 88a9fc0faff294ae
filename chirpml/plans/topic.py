"""Queries over the prediction topic: decoding, encoding, class names and the latest-prediction table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpml.functions.messages import class_name, encode_key, encode_value
from chirpml.session import new_work_folder, table
from chirpml.sources.topics import decode_records
from chirpml.streaming.upsert import LatestPredictions


def read_prediction_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the topic decoded into post id and prediction."""
    return decode_records(table(spark, folder, "prediction_messages")).select(
        "partition", "offset", "tweetId", "prediction"
    )


def encode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded records re-encoded as keyed JSON messages."""
    decoded = read_prediction_topic(spark, folder).where(F.col("tweetId").isNotNull())
    return decoded.select(
        "partition", "offset", encode_key("tweetId").alias("key"), encode_value("tweetId", "prediction").alias("value")
    )


def class_names(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's prediction with its display name."""
    return read_prediction_topic(spark, folder).select(
        "partition", "offset", "prediction", class_name("prediction").alias("class_name")
    )


def upsert_latest_predictions(spark: SparkSession, folder: str, batches: int = 4) -> DataFrame:
    """The latest prediction per post, merged batch by batch in publish-time order."""
    records = decode_records(table(spark, folder, "prediction_messages"))
    latest = LatestPredictions(new_work_folder(spark, "latest_predictions"))
    for batch in LatestPredictions.time_batches(records, batches):
        latest.merge(batch)
    return latest.read().select("tweetId", "prediction", "published_at")


# --- the same queries in DuckDB SQL, over the tables as views ----------------------

_OBJECT = "json_valid(v) AND json_type(v) = 'OBJECT'"
_DECODED = f"""
SELECT partition, "offset", timezone('UTC', timestamp) AS timestamp,
  CASE WHEN {_OBJECT} AND json_type(v, '$.tweetId') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(json_extract(v, '$.tweetId') AS BIGINT) END AS tweetId,
  CASE WHEN {_OBJECT} AND json_type(v, '$.prediction') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN TRY_CAST(json_extract(v, '$.prediction') AS DOUBLE) END AS prediction
FROM (SELECT partition, "offset", timestamp, decode(value) AS v FROM prediction_messages)
"""
READ_PREDICTION_TOPIC_SQL = f'SELECT partition, "offset", tweetId, prediction FROM ({_DECODED})'
UPSERT_LATEST_PREDICTIONS_SQL = f"""
SELECT tweetId,
       arg_max(prediction, [epoch_us(timestamp), partition, "offset"]) AS prediction,
       arg_max(timestamp, [epoch_us(timestamp), partition, "offset"]) AS published_at
FROM ({_DECODED}) WHERE tweetId IS NOT NULL AND prediction IS NOT NULL GROUP BY tweetId
"""
ENCODE_MESSAGES_SQL = f"""
SELECT partition, "offset", CAST(tweetId AS VARCHAR) AS key,
  '{{"tweetId":' || CAST(tweetId AS VARCHAR)
  || CASE WHEN prediction IS NULL THEN '' ELSE ',"prediction":' || CAST(prediction AS VARCHAR) END || '}}' AS value
FROM ({READ_PREDICTION_TOPIC_SQL}) WHERE tweetId IS NOT NULL
"""
CLASS_NAMES_SQL = f"""
SELECT partition, "offset", prediction,
  CASE WHEN prediction IS NULL THEN NULL WHEN prediction = 0 THEN 'negative' WHEN prediction = 2 THEN 'neutral'
       WHEN prediction = 4 THEN 'positive' ELSE 'invalid prediction' END AS class_name
FROM ({READ_PREDICTION_TOPIC_SQL})
"""
