"""Access to the entries of ML vectors without densifying them.

A vector is stored as a struct of its size, indices and values; a dense one
has values only.  Reading that struct costs a sparse vector only its stored
entries, and no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def vector_parts(c: Column | str) -> tuple[Column, Column, Column]:
    """``(size, indices, values)`` of a vector column, as int, array<int> and array<double>."""
    vector = F.unwrap_udt(F.col(c) if isinstance(c, str) else c)
    values = vector["values"]
    return (
        F.coalesce(vector["size"], F.size(values)),
        F.coalesce(vector["indices"], F.transform(values, lambda _, i: i)),
        values,
    )


def vector_entries(df: DataFrame, vector_col: str, keep: list[str], keep_zeros: bool = False) -> DataFrame:
    """One row per stored entry of ``vector_col``: ``keep`` columns, ``index``, ``value``, ``size``.

    Sparse vectors give their stored entries; dense vectors give every slot.
    Zero values are dropped unless ``keep_zeros``.
    """
    size, indices, values = vector_parts(vector_col)
    out = df.select(
        *keep, size.alias("size"), F.explode(F.arrays_zip(indices.alias("index"), values.alias("value"))).alias("e")
    ).select(*keep, F.col("e.index").alias("index"), F.col("e.value").alias("value"), "size")
    if not keep_zeros:
        out = out.where(F.col("value") != 0.0)
    return out
