"""A table holding the latest published prediction per post.

For each batch of decoded topic records, the record that is latest by (publish
time, partition, offset) is kept per ``tweetId``.  The choice is a ``max`` over a
struct, a single partial aggregation that is associative and idempotent:
replaying a batch, or merging batches in a different grouping, gives the same
table.  So a merge only adds its batch's winners as a new version, and readers
take the latest among the versions.  Now and then a version holds the whole
table, and readers start from there.  A version is a uniquely named folder that
counts once it is in the log, so a reader never sees a half-written one, a
restarted job continues from the last complete one, and nothing is ever
overwritten or deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpml.functions.messages import decode_value
from chirpml.streaming.batch_log import BatchLog

TABLE = "tweetId bigint, prediction double, published_at timestamp, partition int, offset bigint"

#: Every so many merges the whole table is written; a read opens at most so many versions.
WHOLE_EVERY = 20


class LatestPredictions:
    """The latest prediction per post, stored as versions below ``folder``."""

    def __init__(self, folder: str, spark: SparkSession | None = None) -> None:
        self.folder = folder.rstrip("/")
        self.spark = spark or SparkSession.active()
        self.log = BatchLog(self.spark, f"{self.folder}/log")

    def version(self) -> int:
        """Number of the last complete version (0 for an empty table)."""
        return self.log.entries().agg(F.max("batch")).first()[0] or 0

    def read(self) -> DataFrame:
        """The current table: tweetId, prediction, published_at, partition, offset."""
        return self._read(self.version())

    def _read(self, version: int) -> DataFrame:
        if version == 0:
            return self.spark.createDataFrame([], TABLE)
        whole = version - version % WHOLE_EVERY
        paths = [r["attempt"] for r in self.log.entries().where(F.col("batch") >= whole).collect()]
        return self.latest(self.spark.read.schema(TABLE).parquet(*paths))

    @staticmethod
    def candidates(records: DataFrame) -> DataFrame:
        """Decoded records with both fields present, in table columns."""
        if "tweetId" not in records.columns:
            d = decode_value("value")
            records = records.select(
                d["tweetId"].alias("tweetId"), d["prediction"].alias("prediction"), "timestamp", "partition", "offset"
            )
        return records.where(F.col("tweetId").isNotNull() & F.col("prediction").isNotNull()).select(
            "tweetId", "prediction", F.col("timestamp").alias("published_at"), "partition", "offset"
        )

    @staticmethod
    def latest(rows: DataFrame) -> DataFrame:
        """Per tweetId, the row that is latest by (published_at, partition, offset)."""
        winner = F.max(F.struct("published_at", "partition", "offset", "prediction")).alias("w")
        return rows.groupBy("tweetId").agg(winner).select(
            "tweetId", "w.prediction", "w.published_at", "w.partition", "w.offset"
        )

    def merge(self, records: DataFrame) -> int:
        """Merge a batch of topic records (raw or decoded); returns the new version."""
        before = self.version()
        rows = self.candidates(records)
        if (before + 1) % WHOLE_EVERY == 0:
            rows = rows.unionByName(self._read(before))
        path = f"{self.folder}/v{before + 1}-{uuid.uuid4().hex[:12]}"
        self.latest(rows).write.parquet(path)
        self.log.add(before + 1, path)
        return before + 1

    def foreach_batch(self):
        """A ``foreachBatch`` function that merges each micro-batch of topic records."""

        def merge_batch(batch: DataFrame, _batch_id: int) -> None:
            self.merge(batch)

        return merge_batch

    @staticmethod
    def time_batches(records: DataFrame, n: int) -> list[DataFrame]:
        """``records`` cut into ``n`` consecutive publish-time ranges, in time order."""
        bounds = records.agg(F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi")).first()
        if bounds["lo"] is None:
            return [records]
        lo, hi = bounds["lo"], bounds["hi"]
        step = (hi - lo) / n
        cuts = [lo + step * i for i in range(1, n)]
        edges = [None] + cuts + [None]
        batches = []
        for a, b in zip(edges[:-1], edges[1:]):
            cond = F.lit(True)
            if a is not None:
                cond = cond & (F.col("timestamp") >= F.lit(a))
            if b is not None:
                cond = cond & (F.col("timestamp") < F.lit(b))
            batches.append(records.where(cond))
        return batches
