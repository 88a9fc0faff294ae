"""A term vocabulary that repeats run to run.

Spark's ``CountVectorizer`` keeps the most frequent terms but breaks ties at
the cut in whatever order the partitions arrive.  ``RankedVocabulary`` ranks
terms by total count and then by the term itself, in code-point order, and
hands the chosen terms to ``CountVectorizer`` so that the fitted model is an
ordinary, natively saved ``CountVectorizerModel``.

The counting is one aggregation with map-side combining.  The cut is a count
and a term: the count comes from a histogram of counts (one row per distinct
count value), the term from the terms tied at that count, sorted by range
across tasks.  Membership is then a comparison, without a join, and at most
``vocabSize`` terms reach the driver - the same bound ``CountVectorizer``
itself has.
"""

from __future__ import annotations

from pyspark.ml import Estimator
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chirpml.session import new_work_folder

DEFAULT_VOCAB_SIZE = 262_144


def term_counts(df: DataFrame, terms_col: str) -> DataFrame:
    """``term`` and ``total_count`` (occurrences); every row counts as given, repeated rows included."""
    terms = df.select(F.explode(terms_col).alias("term"))
    return terms.groupBy("term").agg(F.count(F.lit(1)).alias("total_count"))


def term_totals(df: DataFrame, terms_col: str) -> DataFrame:
    """:func:`term_counts` with ``doc_count``, the number of rows that hold the term."""
    terms = F.col(terms_col)
    items = F.concat(
        F.transform(terms, lambda t: F.struct(t.alias("term"), F.lit(1).alias("occ"), F.lit(0).alias("doc"))),
        F.transform(
            F.array_distinct(terms), lambda t: F.struct(t.alias("term"), F.lit(0).alias("occ"), F.lit(1).alias("doc"))
        ),
    )
    return (
        df.select(F.explode(items).alias("x"))
        .groupBy(F.col("x.term").alias("term"))
        .agg(F.sum("x.occ").cast("long").alias("total_count"), F.sum("x.doc").cast("long").alias("doc_count"))
    )


def among_top_terms(totals: DataFrame, k: int) -> Column:
    """True for the ``k`` terms of ``totals`` with the highest ``total_count``.

    Ties at the cut go to the smaller term in code-point order.  ``totals``
    is read up to twice, so it should be persisted or stored.
    """
    histogram = totals.groupBy("total_count").agg(F.count("*").alias("n"))
    # The histogram has one row per distinct count value, a small table.
    cumulative = Window.orderBy(F.desc("total_count")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cut = (
        histogram.withColumn("reached", F.sum("n").over(cumulative))
        .where(F.col("reached") >= k)
        .orderBy(F.desc("total_count"))
        .first()
    )
    if cut is None:
        return F.lit(True)
    count = F.col("total_count")
    if cut["reached"] == k:
        return count >= cut["total_count"]
    room = k - (cut["reached"] - cut["n"])
    if room == 0:
        return count > cut["total_count"]
    last = nth_term(totals.where(count == cut["total_count"]), room)
    return (count > cut["total_count"]) | ((count == cut["total_count"]) & (F.col("term") <= last))


def nth_term(terms: DataFrame, n: int) -> str:
    """The ``n``-th ``term`` (from 1) in code-point order.

    The terms are dealt to tasks by range, so only the range that holds the
    answer is put in order.
    """
    ranges = terms.select("term").repartitionByRange("term").withColumn("part", F.spark_partition_id()).persist()
    try:
        for part, size in sorted(ranges.groupBy("part").count().collect()):
            if n <= size:
                break
            n -= size
        place = F.row_number().over(Window.partitionBy("part").orderBy("term"))
        return ranges.where(F.col("part") == part).withColumn("place", place).where(F.col("place") == n).first()["term"]
    finally:
        ranges.unpersist()


def ranked_vocabulary(df: DataFrame, terms_col: str, k: int) -> DataFrame:
    """All terms of ``terms_col`` with totals and an ``in_vocabulary`` flag.

    The totals are stored in the shared work folder, so the texts are read once.
    """
    path = new_work_folder(df.sparkSession, "term_totals")
    term_totals(df, terms_col).write.parquet(path)
    totals = df.sparkSession.read.parquet(path)
    return totals.withColumn("in_vocabulary", among_top_terms(totals, k))


class RankedVocabulary(Estimator, HasInputCol, HasOutputCol):
    """Learn the ``vocabSize`` most frequent terms, ties by term; count them per row."""

    vocabSize = Param(Params._dummy(), "vocabSize", "maximum vocabulary size", typeConverter=TypeConverters.toInt)
    minDocFreq = Param(
        Params._dummy(), "minDocFreq", "rows a term must occur in to be kept", typeConverter=TypeConverters.toInt
    )

    def __init__(self, inputCol: str = "nGrams", outputCol: str = "ngramFeatureVector",
                 vocabSize: int = DEFAULT_VOCAB_SIZE, minDocFreq: int = 1) -> None:
        super().__init__()
        self._setDefault(vocabSize=DEFAULT_VOCAB_SIZE, minDocFreq=1)
        self._set(inputCol=inputCol, outputCol=outputCol, vocabSize=vocabSize, minDocFreq=minDocFreq)

    def _fit(self, dataset: DataFrame) -> CountVectorizerModel:
        k = self.getOrDefault(self.vocabSize)
        rows = self.getOrDefault(self.minDocFreq)
        if rows > 1:
            totals = term_totals(dataset, self.getInputCol()).where(F.col("doc_count") >= rows)
        else:
            totals = term_counts(dataset, self.getInputCol())
        totals = totals.persist()
        try:
            chosen = totals.where(among_top_terms(totals, k)).select(F.array("term").alias("__term"))
            # Each chosen term occurs once, so CountVectorizer keeps exactly these terms.
            model = CountVectorizer(
                inputCol="__term", outputCol=self.getOutputCol(), vocabSize=k, minDF=1.0, minTF=1.0
            ).fit(chosen)
        finally:
            totals.unpersist()
        return model.setInputCol(self.getInputCol())
