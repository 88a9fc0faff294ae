"""Is the live scorer keeping up, and do its models still know the feed's language?"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import NGram
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpml.functions.messages import SENTIMENT_CLASS_NAMES
from chirpml.functions.times import utc_day
from chirpml.operators import features as feat
from chirpml.operators.features import FeatureSettings
from chirpml.operators.percentiles import percentiles
from chirpml.operators.vocabulary import DEFAULT_VOCAB_SIZE, ranked_vocabulary
from chirpml.plans import sql_features as f
from chirpml.plans import sql_text as q
from chirpml.plans.live import FIRST_DELIVERY_SQL
from chirpml.plans.topic import READ_PREDICTION_TOPIC_SQL
from chirpml.plans.training import SENTIMENT_LABELS, id_divisible_by_5, with_valid_labels
from chirpml.session import broadcast_if_small, stored, table
from chirpml.sources.topics import decode_records
from chirpml.streaming.feed import english_only, first_deliveries


def delays(statuses: DataFrame, topic: DataFrame) -> DataFrame:
    """(day, delay) per English post: its day of arrival and the microseconds until its first valid prediction.

    ``delay`` is null for a post without one.  Later deliveries and publications change nothing.
    """
    arrived = english_only(statuses).groupBy(F.col("status_id").alias("id")).agg(F.min("received_at").alias("arrived"))
    valid = decode_records(topic).where(F.col("prediction").isin(list(SENTIMENT_CLASS_NAMES)))
    served = valid.groupBy(F.col("tweetId").alias("id")).agg(F.min("timestamp").alias("served"))
    return arrived.join(served, "id", "left").select(
        utc_day("arrived").alias("day"), (F.unix_micros("served") - F.unix_micros("arrived")).alias("delay")
    )


def prediction_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day: English posts, those never served, and the median, 95th percentile and longest delay."""
    rows = stored(delays(table(spark, folder, "live_statuses"), table(spark, folder, "prediction_messages")), "delays")
    days = rows.groupBy("day").agg(
        F.count("*").alias("posts"), F.count_if(F.col("delay").isNull()).alias("unserved"), F.max("delay").alias("max_us")
    )
    found = percentiles(rows, "day", "delay", [50, 95]).groupBy("day").agg(
        *[F.max(F.when(F.col("percent") == p, F.col("delay"))).alias(name) for p, name in ((50, "median_us"), (95, "p95_us"))]
    )
    return days.join(found, "day", "left").select("day", "posts", "unserved", "median_us", "p95_us", "max_us")


def with_bigrams(posts: DataFrame) -> DataFrame:
    """``posts`` with the word pairs that the classifiers' features count."""
    settings = FeatureSettings()
    pairs = NGram(n=settings.ngram, inputCol=feat.FILTERED, outputCol=feat.NGRAMS)
    return PipelineModel([*feat.text_stages(settings), pairs]).transform(posts)


def coverage(statuses: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Per UTC day of writing, how many of the English posts' bigrams are terms of ``vocabulary``.

    Bigrams are counted per day before they are looked up; a null among them stands for the post itself.
    """
    posts = first_deliveries(statuses, "created_at", "text").withColumnRenamed("text", "tweet")
    terms = F.explode(F.concat(F.array(F.lit(None).cast("string")), feat.NGRAMS)).alias("term")
    counts = with_bigrams(posts).select(utc_day("created_at").alias("day"), terms).groupBy("day", "term").agg(
        F.count("*").alias("n")
    )
    known = broadcast_if_small(vocabulary.select("term", F.lit(True).alias("known")))

    def total(condition: str):
        return F.coalesce(F.sum(F.when(F.expr(condition), F.col("n"))), F.lit(0))

    days = counts.join(known, "term", "left").groupBy("day").agg(
        total("term IS NULL").alias("posts"), total("term IS NOT NULL").alias("bigrams"), total("known").alias("known")
    )
    return days.withColumn("coverage", F.try_divide(F.col("known").cast("double"), F.col("bigrams")))


def vocabulary_drift(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`coverage` of the live feed by the vocabulary that the sentiment models are trained with."""
    rows = with_valid_labels(table(spark, folder, "sentiment_posts"), SENTIMENT_LABELS).where(~id_divisible_by_5())
    terms = ranked_vocabulary(with_bigrams(rows), feat.NGRAMS, DEFAULT_VOCAB_SIZE).where("in_vocabulary")
    return coverage(table(spark, folder, "live_statuses"), terms)


# --- the same queries in DuckDB SQL, over the tables as views ----------------------

PREDICTION_DELAY_SQL = f"""
WITH arrived AS (SELECT status_id, min(timezone('UTC', received_at)) AS at
                 FROM live_statuses WHERE lower(lang) = 'en' GROUP BY status_id),
served AS (SELECT tweetId, min(timezone('UTC', timestamp)) AS at
           FROM ({READ_PREDICTION_TOPIC_SQL}) JOIN prediction_messages USING (partition, "offset")
           WHERE prediction IN (0, 2, 4) GROUP BY tweetId),
waits AS (SELECT CAST(a.at AS DATE) AS day, epoch_us(s.at) - epoch_us(a.at) AS delay
          FROM arrived a LEFT JOIN served s ON s.tweetId = a.status_id),
placed AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY delay NULLS LAST) AS place,
                  count(delay) OVER (PARTITION BY day) AS n FROM waits)
SELECT day, count(*) AS posts, count(*) - count(delay) AS unserved,
       min(delay) FILTER (100 * place >= 50 * n) AS median_us, min(delay) FILTER (100 * place >= 95 * n) AS p95_us,
       max(delay) AS max_us
FROM placed GROUP BY day
"""
VOCABULARY_DRIFT_SQL = f"""
WITH learned AS (SELECT unnest({q.bigrams('words')}) AS term FROM (
  SELECT {f.WORDS} AS words FROM sentiment_posts WHERE label IN (0, 2, 4) AND NOT {f.HELD_OUT})),
vocabulary AS (SELECT term FROM learned GROUP BY term
               QUALIFY row_number() OVER (ORDER BY count(*) DESC, term) <= {DEFAULT_VOCAB_SIZE}),
posts AS (SELECT day, {q.bigrams('words')} AS pairs FROM (SELECT day, {f.WORDS} AS words FROM (
  SELECT CAST(post.created_at AS DATE) AS day, post.text AS tweet FROM ({FIRST_DELIVERY_SQL})))),
days AS (SELECT day, count(*) AS posts, coalesce(sum(len(pairs)), 0)::BIGINT AS bigrams FROM posts GROUP BY day),
hits AS (SELECT day, count(*) AS known FROM (SELECT day, unnest(pairs) AS term FROM posts) JOIN vocabulary USING (term)
         GROUP BY day)
SELECT day, posts, bigrams, coalesce(known, 0) AS known, coalesce(known, 0) / nullif(bigrams, 0) AS coverage
FROM days LEFT JOIN hits USING (day)
"""
