"""Undersampling a majority class with k-means centres.

The majority class's rows are replaced by k centres, where k is usually the
size of the minority class.  As k grows with the rows, one k-means model over
all of them would cost the square of the input.  Instead the distinct vectors
are split into neighbourhoods of a bounded size, which share k by their numbers
of distinct vectors and find their centres side by side.  A neighbourhood that
is still too large is split around a few of its own vectors, those with the
least hashes.  So centres depend on the vectors and the seed, and neither on the
order of rows nor on the number of partitions.  Centres stay in a table.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chirpml.operators.joins import lookup
from chirpml.session import new_work_folder

#: Distinct vectors in a part at most; a part's work grows with the square of this.
PART_SIZE = 2000
#: Vectors around which a part that is too large is split.
PIVOTS = 16


def nearest_means(points: np.ndarray, weights: np.ndarray, k: int, seed: int, max_iter: int) -> np.ndarray:
    """``k`` means of distinct weighted points: spread-out starting points, then Lloyd's steps."""
    if k >= len(points):
        return points
    random = np.random.default_rng(seed)
    means = [points[random.choice(len(points), p=weights / weights.sum())]]
    distance = np.full(len(points), np.inf)
    while len(means) < k:
        distance = np.minimum(distance, ((points - means[-1]) ** 2).sum(axis=1))
        odds = weights * distance
        means.append(points[random.choice(len(points), p=odds / odds.sum())])
    centres = np.stack(means)
    for _ in range(max_iter):
        nearest = ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)
        total = np.bincount(nearest, weights, minlength=k)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points * weights[:, None])
        moved = np.where(total[:, None] > 0, sums / np.maximum(total, 1)[:, None], centres)
        if np.array_equal(moved, centres):
            break
        centres = moved
    return centres.clip(points.min(axis=0), points.max(axis=0))  # a mean may be off by a rounding error


def split_in_parts(points: DataFrame, part_size: int, seed: int, work: str) -> DataFrame:
    """``points`` (distinct ``features``, ``weight``) with ``part``, the name of a neighbourhood of at most ``part_size``."""
    spark = points.sparkSession
    rows, finished = points.withColumn("part", F.lit("")), []
    for level in count():
        rows.write.parquet(f"{work}/level-{level}")
        rows = spark.read.parquet(f"{work}/level-{level}")
        sizes = rows.groupBy("part").agg(F.count("*").alias("members"))
        by_hash = Window.partitionBy("part").orderBy(F.xxhash64("features", F.lit(seed)), "features")
        least = rows.withColumn("rank", F.row_number().over(by_hash)).where(F.col("rank") <= PIVOTS)
        pivots = least.groupBy("part").agg(F.array_sort(F.collect_list("features")).alias("pivots"))
        pivots.join(sizes.where(F.col("members") > part_size), "part").write.parquet(f"{work}/pivots-{level}")
        pivots = spark.read.parquet(f"{work}/pivots-{level}")
        if pivots.isEmpty():
            return reduce(DataFrame.unionByName, [*finished, rows])
        finished.append(rows.join(pivots, "part", "left_anti"))
        distances = F.transform("pivots", lambda p: F.aggregate(
            F.zip_with("features", p, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda total, d: total + d
        ))
        nearest = F.hex(F.array_position(distances, F.array_min(distances)) - 1)
        split = lookup(rows, pivots, "part").where("pivots is not null")
        rows = split.withColumn("part", F.concat("part", nearest)).drop("pivots")


def kmeans_centres(vectors: DataFrame, k: int, seed: int = 42, max_iter: int = 30, part_size: int = PART_SIZE) -> DataFrame:
    """``features``: k centres of the arrays in ``vectors.features``, or every distinct one when there are fewer."""
    spark = vectors.sparkSession
    work = new_work_folder(spark, "centres")
    vectors.groupBy("features").agg(F.count("*").cast("double").alias("weight")).write.parquet(f"{work}/points")
    points = split_in_parts(spark.read.parquet(f"{work}/points"), part_size, seed, work)
    # One row per part.  Rounding the running total makes the shares add up to k.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sizes = points.groupBy("part").agg(F.count("*").alias("size"))
    reached = sizes.withColumn("reached", F.sum("size").over(before))
    total = points.count()
    k = min(k, total)
    share = F.expr(f"cast(reached as decimal(38, 0)) * {k} div {max(total, 1)}")
    earlier = F.expr(f"cast(reached - size as decimal(38, 0)) * {k} div {max(total, 1)}")
    shares = reached.select("part", (share - earlier).alias("share")).where("share > 0")

    def centres(part: pd.DataFrame) -> pd.DataFrame:
        features = np.stack(part["features"])
        order = np.lexsort(features.T)  # the order of arrival must not matter
        found = nearest_means(features[order], part["weight"].to_numpy()[order], int(part["share"].iloc[0]), seed, max_iter)
        return pd.DataFrame({"features": list(found)})

    parts = points.join(shares, "part").groupBy("part")
    parts.applyInPandas(centres, "features array<double>").write.parquet(f"{work}/centres")
    return spark.read.parquet(f"{work}/centres")


def kmeans_balance(
    df: DataFrame,
    majority_label: float,
    k: int,
    features_col: str = "features",
    label_col: str = "label",
    keep: list[str] | None = None,
    seed: int = 42,
    max_iter: int = 30,
) -> DataFrame:
    """Replace ``majority_label`` rows by k-means centres labelled ``majority_label``.

    Returns ``label``, ``source`` ("original" or "centroid"), the ``keep``
    columns (null for centres) and ``features`` as an array of doubles.
    Fewer than ``k`` centres come back only when the majority rows hold fewer
    distinct vectors.
    """
    keep = keep or []
    majority = df.where(F.col(label_col) == majority_label)
    originals = df.where(F.col(label_col) != majority_label).select(
        F.col(label_col).cast("double").alias("label"),
        F.lit("original").alias("source"),
        *keep,
        vector_to_array(features_col).alias("features"),
    )
    if k <= 0:
        return originals
    centres = kmeans_centres(majority.select(vector_to_array(features_col).alias("features")), k, seed, max_iter)
    return originals.unionByName(
        centres.select(
            F.lit(float(majority_label)).alias("label"),
            F.lit("centroid").alias("source"),
            *[F.lit(None).cast(df.schema[c].dataType).alias(c) for c in keep],
            "features",
        )
    )
