"""Joins that a very common key does not slow down."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is common if it has more than this part of all rows, so there are fewer common keys than this.
COMMON_PART = 1000


def lookup(rows: DataFrame, values: DataFrame, key: str, members: str = "members") -> DataFrame:
    """Left join of ``rows`` with ``values``, which has each key once.

    The column ``members`` of ``values`` says how many rows have the key; it is
    not returned.  Common keys are looked up in a broadcast table of fewer than
    ``COMMON_PART`` rows where their rows are, so only the others are exchanged.
    ``values`` is read several times, so hand in a stored table.
    """
    total, others = values.agg(F.sum(members)).first()[0] or 0, values.drop(members)
    common = values.where(F.col(members) > total / COMMON_PART).drop(members)
    if common.isEmpty():
        return rows.join(others, key, "left")
    common = F.broadcast(common)
    rest = rows.join(common.select(key), key, "left_anti").join(others, key, "left")
    return rows.join(common, key).unionByName(rest)
