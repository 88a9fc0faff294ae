"""Session-level helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Lookup tables up to this many bytes, as Spark estimates them, are broadcast; larger
# ones are joined with a shuffle (and adaptive execution handles skew).
BROADCAST_MAX_BYTES = 64 * 2**20


def shared_folder(spark: SparkSession) -> str:
    """The folder every executor can reach, as the session names it.

    ``spark.checkpoint.dir`` is read first, then the context's checkpoint
    directory.  Jobs write models, reports and lineage cuts below it.  Only a
    local-mode session without either gets a fresh temporary folder; on a
    cluster the setting is required.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "No shared folder: set spark.checkpoint.dir to a location all executors can reach"
        )
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder below the shared folder."""
    return f"{shared_folder(spark)}/chirpml/{name}-{uuid.uuid4().hex[:12]}"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has no more than ``max_rows`` rows (stops counting early)."""
    return df.limit(max_rows + 1).count() <= max_rows


def estimated_bytes(df: DataFrame) -> int:
    """The size of ``df`` by the optimizer's estimate, which reads no data; huge where it knows nothing."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Hint a broadcast only for a side estimated at no more than ``max_bytes``."""
    return F.broadcast(df) if estimated_bytes(df) <= max_bytes else df


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder, and read from there."""
    path = new_work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
