"""Evaluation: row counts, confusion matrices, accuracy, R-squared and reports.

Accuracy is derived from the confusion matrix, so a scored table is read
once; the confusion matrix is a partial aggregation with at most
groups x classes^2 rows.  A null label or prediction counts as wrong.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_count(df: DataFrame) -> DataFrame:
    """One row: ``rows``, the number of rows."""
    return df.agg(F.count(F.lit(1)).cast("long").alias("rows"))


def confusion_matrix(scored: DataFrame, by: list[str] | None = None, label_col: str = "label",
                     prediction_col: str = "prediction") -> DataFrame:
    """Counts per ``by`` group, label and prediction; cells that do not occur are absent."""
    by = by or []
    return scored.groupBy(*by, F.col(label_col).alias("label"), F.col(prediction_col).alias("prediction")).agg(
        F.count(F.lit(1)).cast("long").alias("count")
    )


def with_accuracy(confusion: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Add ``accuracy``: per ``by`` group, the diagonal share of the confusion counts."""
    # Without groups, every cell belongs to the one group keyed by a constant.
    keys = by or ["__all"]
    cells = confusion if by else confusion.withColumn("__all", F.lit(0))
    hit = F.coalesce(F.col("label") == F.col("prediction"), F.lit(False))
    totals = cells.groupBy(*keys).agg(
        (F.sum(F.when(hit, F.col("count")).otherwise(0)) / F.sum("count")).alias("accuracy")
    )
    # One row per group: the confusion table is at most groups x classes^2 rows.
    return cells.join(F.broadcast(totals), keys).drop("__all")


def accuracy_report(scored: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Confusion counts with the group's accuracy repeated on each row."""
    by = by or []
    return with_accuracy(confusion_matrix(scored, by), by).select(*by, "label", "prediction", "count", "accuracy")


def accuracy(scored: DataFrame) -> DataFrame:
    """One row: ``accuracy``, the share of rows whose prediction equals the label."""
    hit = F.coalesce(F.col("label") == F.col("prediction"), F.lit(False))
    return scored.agg(F.avg(hit.cast("double")).alias("accuracy"))


def r2_score(scored: DataFrame, label_col: str = "label", prediction_col: str = "prediction") -> DataFrame:
    """One row: ``r2`` = 1 - SSE/SST over class codes read as numbers; null when SST is 0."""
    y, p = F.col(label_col).cast("double"), F.col(prediction_col).cast("double")
    stats = scored.where(y.isNotNull() & p.isNotNull()).agg(
        F.sum((y - p) * (y - p)).alias("sse"),
        F.count(F.lit(1)).alias("n"),
        F.sum(y).alias("sy"),
        F.sum(y * y).alias("syy"),
    )
    sst = F.col("syy") - F.col("sy") * F.col("sy") / F.col("n")
    return stats.select(
        F.when(F.col("n") == 0, F.lit(None))
        .otherwise(F.lit(1.0) - F.try_divide(F.col("sse"), F.when(sst > 1e-12 * F.col("syy"), sst)))
        .cast("double")
        .alias("r2")
    )


def per_class_summary(scored: DataFrame, labels: list[float]) -> DataFrame:
    """Per label value: precision, recall, F-measure and false-positive rate.

    An empty share is 0, and so is the F-measure when precision and recall
    are both 0.
    """
    confusion = confusion_matrix(scored)
    # Each confusion cell is looked at once per class value.
    cells = confusion.withColumn("c", F.explode(F.array(*[F.lit(float(v)) for v in labels])))
    stats = cells.groupBy("c").agg(
        F.sum(F.when((F.col("prediction") == F.col("c")) & (F.col("label") == F.col("c")), F.col("count")).otherwise(0)).alias("tp"),
        F.sum(F.when(F.col("prediction") == F.col("c"), F.col("count")).otherwise(0)).alias("pred_c"),
        F.sum(F.when(F.col("label") == F.col("c"), F.col("count")).otherwise(0)).alias("label_c"),
        F.sum(F.when(F.col("prediction") == F.col("c"), F.col("count")).otherwise(0)
              - F.when((F.col("prediction") == F.col("c")) & (F.col("label") == F.col("c")), F.col("count")).otherwise(0)).alias("fp"),
        F.sum(F.when(~F.coalesce(F.col("label") == F.col("c"), F.lit(False)), F.col("count")).otherwise(0)).alias("neg"),
    )

    def share(a, b):
        return F.when(F.col(b) > 0, F.col(a) / F.col(b)).otherwise(F.lit(0.0))

    p, r = share("tp", "pred_c"), share("tp", "label_c")
    return stats.select(
        F.col("c").alias("label"),
        p.alias("precision"),
        r.alias("recall"),
        F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0)).alias("f_measure"),
        share("fp", "neg").alias("false_positive_rate"),
    )


def new_run() -> str:
    """A name for one run of a job; later runs sort after earlier ones."""
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]


def store_report(report: DataFrame, path: str, run: str | None = None) -> DataFrame:
    """Store ``report`` as the current report at ``path`` and return the stored rows.

    Each report is appended as a new ``run=`` partition named by the time it
    was written, so nothing is deleted; :func:`latest_report` reads the
    newest run, which replaces the previous one for every reader.
    """
    run = run or new_run()
    report.withColumn("run", F.lit(run)).write.mode("append").partitionBy("run").parquet(path)
    return report.sparkSession.read.parquet(f"{path}/run={run}")


def latest_run(spark, path: str) -> str:
    """The name of the newest run with a report at ``path``."""
    return spark.read.parquet(path).agg(F.max("run")).first()[0]


def latest_report(spark, path: str) -> DataFrame:
    """The newest report stored at ``path``."""
    return spark.read.parquet(path).where(F.col("run") == latest_run(spark, path)).drop("run")
