"""Jobs that apply saved post classifiers, with runnable entry points.

Each uses the newest finished training run below ``--models`` and trains nothing::

    python -m chirpml.plans.scoring evaluate --input posts.csv --sheet posts --answers answers.csv \\
        --models /shared/models --output /shared/report
    python -m chirpml.plans.scoring csv --input posts.parquet --models /shared/models --output /shared/predictions
    python -m chirpml.plans.scoring live --input kafka://broker:9092/posts --models /shared/models \\
        --output kafka://broker:9092/post-predictions --checkpoint /shared/checkpoints/live --seconds 60
    python -m chirpml.plans.scoring missing --input /feeds/statuses --models /shared/models --output /shared/topic
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpml.operators.metrics import accuracy_report, store_report
from chirpml.plans.training import ModelSet, latest_models
from chirpml.functions.messages import SENTIMENT_CLASS_NAMES
from chirpml.sources.csv import SHEETS, read_sheet, write_csv
from chirpml.sources.topics import KafkaTopic, decode_records, publish, read_records, topic_or_folder
from chirpml.streaming import feed


def join_answers(answers: DataFrame, predictions: DataFrame) -> DataFrame:
    """Answer labels joined to ``(id, prediction)`` pairs on id; unmatched ids drop out."""
    return answers.select("id", "label").join(predictions.select("id", "prediction"), "id", "inner")


def evaluate(sheet: DataFrame, models: ModelSet, kind: str, report: str, answers: DataFrame | None = None) -> DataFrame:
    """Score a sheet and store the result as the current report at ``report``.

    Labels are in the sheet, or in the separate table ``answers`` (id, label); an id
    answered twice counts twice.  A missing label is one that no prediction meets.
    """
    scored = models.score(sheet, kind)
    return store_report(accuracy_report(scored if answers is None else join_answers(answers, scored)), report)


def score_to_csv(posts: DataFrame, models: ModelSet, kind: str, output: str) -> None:
    """Write each post (id, tweet) with its prediction to the new CSV folder ``output``."""
    write_csv(feed.score(posts, models, kind), output)


def missing_messages(statuses: DataFrame, topic: DataFrame, models: ModelSet, kind: str) -> DataFrame:
    """Messages for the English posts that have no valid prediction among the records of ``topic``.

    A post that was delivered several times is scored once, on its latest text.
    """
    valid = F.col("prediction").isin(list(SENTIMENT_CLASS_NAMES))
    served = decode_records(topic).where(valid).select(F.col("tweetId").alias("id")).distinct()
    latest = F.max(F.struct("received_at", "text"))["text"].alias("tweet")
    posts = feed.english_only(statuses).groupBy(F.col("status_id").alias("id")).agg(latest)
    return feed.message_records(models.score(posts.join(served, "id", "left_anti"), kind))


def as_topic_records(messages: DataFrame, topic: str) -> DataFrame:
    """Messages with the columns in which a folder keeps a topic; offsets are unique within this publication."""
    return messages.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def score_live(
    spark: SparkSession,
    source: KafkaTopic | str,
    models: ModelSet,
    kind: str,
    sink: KafkaTopic | str,
    checkpoint: str,
    seconds: float | None = None,
    once: bool = False,
    records: bool = False,
    per_batch: int | None = None,
) -> bool:
    """Score the English posts of a live feed and publish their predictions; whether nothing was left to read.

    ``source`` is a topic of JSON statuses, a folder that keeps one (``records``),
    or a folder of status files; ``sink`` is a topic or a folder.  The job goes on where
    the last run with this ``checkpoint`` stopped, and ends after ``seconds``,
    or (``once``) when it has read what is there.
    """
    from_topic = records or isinstance(source, KafkaTopic)
    read = feed.read_feed_topic if from_topic else feed.read_feed
    posts = feed.english_posts(read(spark, source, per_batch))
    trigger = {"availableNow": True} if once else None
    return feed.run_for(feed.publish_batches(posts, models, kind, sink, checkpoint, trigger), seconds)


def publish_missing(spark: SparkSession, statuses: DataFrame, models: ModelSet, kind: str, topic: KafkaTopic | str) -> None:
    """Publish what :func:`missing_messages` finds to the same topic."""
    messages = missing_messages(statuses, read_records(spark, topic), models, kind)
    if isinstance(topic, KafkaTopic):
        publish(messages, topic)
    else:
        as_topic_records(messages, "post-predictions").write.mode("append").parquet(topic)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Apply saved post classifiers.  A topic is given as kafka://host:port/topic or as the folder that keeps it."
    )
    parser.add_argument("job", choices=["evaluate", "csv", "live", "missing"])
    parser.add_argument("--input", required=True, help="sheet (Parquet, or a path ending in .csv), or the live feed's folder or topic")
    parser.add_argument("--sheet", choices=list(SHEETS), default="posts", help="the columns of a CSV sheet")
    parser.add_argument("--answers", help="separate sheet of answers (id, label) to evaluate against")
    parser.add_argument("--models", required=True, help="folder that a training job has written to")
    parser.add_argument("--output", required=True, help="folder for the report or the CSV files, or the topic of predictions")
    parser.add_argument("--checkpoint", help="folder for the progress of the live job")
    parser.add_argument("--model", choices=["nb", "lr"], default="lr")
    parser.add_argument("--once", action="store_true", help="stop the live job when it has read what is there")
    parser.add_argument("--seconds", type=float, help="stop the live job after this time")
    parser.add_argument("--records", action="store_true", help="the input folder keeps the records of a topic")
    args = parser.parse_args(argv)
    if args.job == "live" and not args.checkpoint:
        parser.error("the live job needs --checkpoint")
    spark = SparkSession.builder.appName(f"chirpml-{args.job}").getOrCreate()
    models = latest_models(spark, args.models, (args.model,))
    if args.job == "evaluate":
        answers = read_sheet(spark, args.answers, "answers") if args.answers else None
        sheet = read_sheet(spark, args.input, args.sheet)
        evaluate(sheet, models, args.model, args.output, answers).show(100, truncate=False)
    elif args.job == "csv":
        score_to_csv(read_sheet(spark, args.input, args.sheet), models, args.model, args.output)
    elif args.job == "missing":
        publish_missing(spark, spark.read.parquet(args.input), models, args.model, topic_or_folder(args.output))
    else:
        score_live(
            spark, topic_or_folder(args.input), models, args.model, topic_or_folder(args.output), args.checkpoint,
            args.seconds, args.once, args.records,
        )


if __name__ == "__main__":
    main()
