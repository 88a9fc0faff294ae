from __future__ import annotations

from pyspark.sql import functions as F

from chirpml.operators.joins import lookup


def test_common_and_rare_keys_are_looked_up_alike(spark):
    rows = spark.range(5000).withColumn("key", F.when(F.col("id") < 4000, 0).when(F.col("id") < 4990, F.col("id")))
    values = (
        rows.groupBy("key").agg(F.count("*").alias("members")).where("key is null or key < 4980")
        .withColumn("value", F.col("key") * 2)
    )
    found = {r["id"]: (r["key"], r["value"]) for r in lookup(rows, values, "key").collect()}
    assert len(found) == 5000
    for i, (key, value) in found.items():
        expected = 0 if i < 4000 else i if i < 4990 else None
        assert key == expected
        assert value == (None if expected is None or expected >= 4980 else 2 * expected)
    assert lookup(rows.where("false"), values.where("false"), "key").count() == 0
