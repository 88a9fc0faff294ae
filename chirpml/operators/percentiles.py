"""Exact percentiles of very many values, found from counts instead of sorted rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chirpml.session import stored


def percentiles(rows: DataFrame, group: str, value: str, percents: list[int], width: int = 1_000_000) -> DataFrame:
    """(group, percent, value): the smallest whole-numbered value that so many percent of the group do not exceed.

    Counts over ranges of ``width`` values say which range holds the answer, and only
    the distinct values of that range, ``width`` at most, are put in order.  Nulls are left out.
    """
    counts = rows.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count("*").alias("n"))
    counts = stored(counts.withColumn("range", F.floor(F.col(value) / width)), "value_counts")
    by_group = Window.partitionBy(group)
    ranges = (
        counts.groupBy(group, "range")
        .agg(F.sum("n").alias("n"))
        .select(
            group, "range", "n",
            F.sum("n").over(by_group.orderBy("range")).alias("reached"),
            F.sum("n").over(by_group).alias("total"),
        )
        .withColumn("percent", F.explode(F.array(*map(F.lit, percents))))
        .withColumn("wanted", F.expr("(percent * total + 99) div 100") - F.col("reached") + F.col("n"))
        .where("wanted BETWEEN 1 AND n")
    )
    reached = F.sum("v.n").over(Window.partitionBy("r.percent", f"v.{group}").orderBy(f"v.{value}"))
    return (
        counts.alias("v")
        .join(ranges.alias("r"), (F.col(f"v.{group}") == F.col(f"r.{group}")) & (F.col("v.range") == F.col("r.range")))
        .select(f"v.{group}", "r.percent", f"v.{value}", "r.wanted", reached.alias("reached"))
        .where("reached >= wanted")
        .groupBy(group, "percent")
        .agg(F.min(value).alias(value))
    )
