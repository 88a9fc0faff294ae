"""Finding abuse with a Naive Bayes model of word counts: from which probability, by whom, and how well elsewhere.

    python -m chirpml.plans.moderation cutoff --input train.parquet --models /shared/models/words \\
        --posts test.parquet --answers truth.parquet --output /shared/reports/cutoff
    python -m chirpml.plans.moderation authors --input /feeds/statuses --models /shared/models/words \\
        --output /shared/reports/authors
    python -m chirpml.plans.moderation compare --input votes.csv --train train.parquet --models /shared/models/compared \\
        --output /shared/reports/compared
"""

from __future__ import annotations

import argparse
from functools import reduce

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpml.operators.features import fit_word_counts
from chirpml.operators.metrics import new_run, store_report
from chirpml.operators.models import labels_of
from chirpml.plans.sentiment import answered_posts
from chirpml.plans.training import (
    BINARY_LABELS,
    VOTE_LABELS,
    ModelSet,
    fit_and_save,
    id_divisible_by_5,
    latest_models,
    load_models,
    model_paths,
    train_models,
    with_valid_labels,
)
from chirpml.session import new_work_folder, table
from chirpml.sources.csv import read_sheet
from chirpml.streaming.feed import first_deliveries

#: Percentages from which a post may be flagged.
CUTOFFS = range(5, 100, 5)

#: A name behind an @ that does not itself follow a name's character, as in a mail address.
MENTION = "(?<![A-Za-z0-9_+])@([A-Za-z0-9_+]+)"


def train_word_model(rows: DataFrame, folder: str) -> ModelSet:
    """Naive Bayes on word counts, fitted on all abuse rows with a label, saved to the new ``folder`` and reloaded."""
    rows, paths = with_valid_labels(rows, BINARY_LABELS), model_paths(folder)
    counts = fit_word_counts(rows)
    counts.write().save(paths["features"])
    fit_and_save(counts.transform(rows), paths, ("nb",), BINARY_LABELS)
    return load_models(folder, ("nb",))


# --- the cutoff ----------------------------------------------------------------------


def flagged_by_cutoff(rows: DataFrame, models: ModelSet, cutoffs) -> DataFrame:
    """Per cutoff: ``flagged`` rows, ``hits`` among them (label 1), and ``abusive``, all rows with label 1."""
    labels = labels_of(models.classifiers["nb"])
    chance = vector_to_array("probability")[labels.index(1.0)] if 1.0 in labels else F.lit(0.0)
    scored = models.score(rows, "nb").select((F.col("label") == 1).alias("abuse"), chance.alias("chance"))
    counts = [
        F.struct(
            F.lit(c).alias("cutoff"),
            F.count_if(F.col("chance") >= c / 100).alias("flagged"),
            F.count_if((F.col("chance") >= c / 100) & F.col("abuse")).alias("hits"),
            F.count_if("abuse").alias("abusive"),
        )
        for c in cutoffs
    ]
    return scored.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))


def share(part: str, whole: str) -> Column:
    """part / whole, and 0 for 0 / 0."""
    return F.coalesce(F.try_divide(F.expr(part).cast("double"), F.expr(whole)), F.lit(0.0))


def choose_cutoff(train: DataFrame, answered: DataFrame, folder: str) -> DataFrame:
    """Precision, recall and F1 on held-out rows for each cutoff; the best F1 is chosen and tested on ``answered``.

    The model and the chosen cutoff (``folder``/cutoff) are saved.  The smallest of equally good cutoffs is chosen.
    """
    held_out = with_valid_labels(train, BINARY_LABELS).where(id_divisible_by_5())
    models = train_word_model(train.where(~id_divisible_by_5()), folder)
    measured = flagged_by_cutoff(held_out, models, CUTOFFS).select(
        "cutoff", "flagged", "hits", share("hits", "flagged").alias("precision"), share("hits", "abusive").alias("recall"),
        share("2 * hits", "flagged + abusive").alias("f1"),
    )
    measured.write.parquet(f"{folder}/cutoffs")
    measured = train.sparkSession.read.parquet(f"{folder}/cutoffs")
    best = measured.orderBy(F.desc("f1"), "cutoff").limit(1).select("cutoff")
    best.write.parquet(f"{folder}/cutoff")
    chosen = saved_cutoff(train.sparkSession, folder)
    tested = flagged_by_cutoff(with_valid_labels(answered, BINARY_LABELS), models, [chosen]).select(
        "cutoff", share("hits", "flagged").alias("test_precision"), share("hits", "abusive").alias("test_recall")
    )
    return measured.withColumn("chosen", F.col("cutoff") == chosen).join(tested, "cutoff", "left")


def saved_cutoff(spark: SparkSession, folder: str) -> int:
    """The percentage that was chosen for the model in ``folder``."""
    return spark.read.parquet(f"{folder}/cutoff").first()["cutoff"]


def choose_abuse_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`choose_cutoff` on the abuse sheet, tested on the answered test sheet."""
    answered = answered_posts(table(spark, folder, "hate_test"), table(spark, folder, "hate_truth"))
    return choose_cutoff(table(spark, folder, "hate_train"), answered, new_work_folder(spark, "cutoff"))


# --- accounts ------------------------------------------------------------------------


def authors_of_abuse(statuses: DataFrame, models: ModelSet) -> DataFrame:
    """Accounts with an abusive English post: posts, abusive ones, distinct names these mention, and the last one's time.

    Posts are first counted per account and mentioned name, so that neither a busy account
    nor its targets meet in one task; a null name stands for the post itself.
    """
    posts = first_deliveries(statuses, "user_name", "created_at", "text").withColumnRenamed("text", "tweet")
    abusive = F.col("prediction") == 1
    names = F.when(abusive, F.regexp_extract_all(F.lower("tweet"), F.lit(MENTION), F.lit(1)))
    none = F.array(F.lit(None).cast("string"))
    return (
        models.score(posts, "nb")
        .select("user_name", "created_at", abusive.alias("abusive"), F.coalesce(names, F.array().cast("array<string>")).alias("names"))
        .select("user_name", "created_at", "abusive", F.explode(F.concat(none, F.array_distinct("names"))).alias("name"))
        .groupBy("user_name", "name")
        .agg(
            F.count("*").alias("posts"),
            F.count_if("abusive").alias("abusive"),
            F.max(F.when(F.col("abusive"), F.col("created_at"))).alias("last_abuse"),
        )
        .groupBy("user_name")
        .agg(
            F.sum(F.when(F.col("name").isNull(), F.col("posts"))).alias("posts"),
            F.sum(F.when(F.col("name").isNull(), F.col("abusive"))).alias("abusive"),
            F.count("name").alias("targets"),
            F.max("last_abuse").alias("last_abuse"),
        )
        .where("abusive > 0")
    )


def abusive_authors(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`authors_of_abuse` in the live feed, by a model of the whole abuse sheet."""
    models = train_word_model(table(spark, folder, "hate_train"), new_work_folder(spark, "word_model"))
    return authors_of_abuse(table(spark, folder, "live_statuses"), models)


# --- another sheet -------------------------------------------------------------------


def compare_models(train: DataFrame, sheet: DataFrame, folder: str) -> DataFrame:
    """How many posts of each label (0 hate speech, 1 offensive, 2 neither) the three abuse models flag.

    ``nb`` and ``lr`` use the full features, ``words`` counts words.  All are fitted on ``train``, saved and reloaded.
    """
    train_models(with_valid_labels(train, BINARY_LABELS), f"{folder}/features", ("nb", "lr"), labels=BINARY_LABELS)
    full, words = load_models(f"{folder}/features"), train_word_model(train, f"{folder}/words")
    rows = with_valid_labels(sheet, VOTE_LABELS).select(F.col("label").cast("int").alias("label"), "tweet")
    scored = [
        models.score(rows, kind).select(F.lit(name).alias("model"), "label", "prediction")
        for name, models, kind in (("nb", full, "nb"), ("lr", full, "lr"), ("words", words, "nb"))
    ]
    flagged = F.count_if(F.col("prediction") == 1)
    return reduce(DataFrame.unionByName, scored).groupBy("model", "label").agg(
        F.count("*").alias("posts"), flagged.alias("flagged"), (flagged / F.count("*")).alias("share")
    )


def compare_abuse_models(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`compare_models` on the annotator vote sheet; the stored report."""
    work = new_work_folder(spark, "compared")
    found = compare_models(table(spark, folder, "hate_train"), table(spark, folder, "vote_sheets"), work)
    return store_report(found, f"{work}/report")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Find abusive posts and their authors")
    parser.add_argument("job", choices=["cutoff", "authors", "compare"])
    parser.add_argument("--input", required=True, help="abuse sheet (cutoff), feed folder (authors) or sheet of votes (compare)")
    parser.add_argument("--models", required=True, help="folder for the models; authors applies the newest that cutoff left there")
    parser.add_argument("--output", required=True, help="folder for the report; the newest run in it is the current one")
    parser.add_argument("--train", help="abuse sheet to train on, for compare")
    parser.add_argument("--posts", help="sheet (id, tweet) to test the cutoff on")
    parser.add_argument("--answers", help="sheet (id, label) of the answers to --posts, or to --input for compare")
    args = parser.parse_args(argv)
    if args.job == "cutoff" and not (args.posts and args.answers) or args.job == "compare" and not args.train:
        parser.error("cutoff needs --posts and --answers, compare needs --train")
    spark = SparkSession.builder.appName(f"chirpml-{args.job}").getOrCreate()
    answers = read_sheet(spark, args.answers, "answers") if args.answers else None
    run = new_run()
    if args.job == "cutoff":
        answered = answered_posts(read_sheet(spark, args.posts, "posts"), answers)
        report = choose_cutoff(read_sheet(spark, args.input, "abuse"), answered, f"{args.models}/{run}")
        store_report(report, f"{args.models}/report", run)
    elif args.job == "authors":
        report = authors_of_abuse(spark.read.parquet(args.input), latest_models(spark, args.models, ("nb",)))
    else:
        sheet = read_sheet(spark, args.input, "votes")
        sheet = sheet if answers is None else answered_posts(sheet, answers)
        report = compare_models(read_sheet(spark, args.train, "abuse"), sheet, f"{args.models}/{run}")
    store_report(report, args.output, run).show(100, truncate=False)


if __name__ == "__main__":
    main()
