"""Turn the raw headerless sentiment file into a typed table, once.

    python -m chirpml.plans.archive --input posts.csv --output /data/sentiment
"""

from __future__ import annotations

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpml.plans.training import SENTIMENT_LABELS
from chirpml.sources.csv import read_multiline_csv
from chirpml.sources.schemas import SENTIMENT

# Like "Sat Mar 07 09:15:02 PDT 2026"; PDT is seven hours behind UTC.
POSTED = r"^\w{3} (\w{3} \d{2} \d{2}:\d{2}:\d{2}) PDT (\d{4})$"


def posted_at(date: str) -> Column:
    """The instant that a posting date names; null for a date of another form."""
    text = F.concat(F.regexp_extract(date, POSTED, 1), F.lit(" "), F.regexp_extract(date, POSTED, 2), F.lit(" -07:00"))
    return F.try_to_timestamp(text, F.lit("MMM dd HH:mm:ss yyyy XXX"))


def import_archive(spark: SparkSession, csv_path: str, output: str) -> DataFrame:
    """Write the file's posts to the new folder ``output`` and return those with a valid label.

    Rows whose label is missing or unknown are kept apart, in the partition
    ``valid=false``.  Line breaks inside quotes belong to the text.
    """
    valid = F.coalesce(F.col("label").isin(SENTIMENT_LABELS), F.lit(False)).alias("valid")
    texts = [F.nullif(c, F.lit("")).alias(c) for c in ("flag", "user_name", "tweet")]
    rows = read_multiline_csv(spark, csv_path, SENTIMENT, header=False)
    rows.select("label", "id", posted_at("date").alias("posted_at"), *texts, valid).write.partitionBy("valid").parquet(output)
    return spark.read.parquet(output).where(F.col("valid") == "true").drop("valid")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Import the headerless sentiment file")
    parser.add_argument("--input", required=True, help="headerless Latin-1 CSV file")
    parser.add_argument("--output", required=True, help="new folder for the table")
    args = parser.parse_args(argv)
    import_archive(SparkSession.builder.appName("chirpml-archive").getOrCreate(), args.input, args.output)


if __name__ == "__main__":
    main()
