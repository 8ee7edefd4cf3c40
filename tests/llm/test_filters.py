"""Splits of rows by a set of hashes."""

from pyspark.sql import functions as F

from bibliospark.llm.filters import split_by


def test_rows_outside_a_set_of_hashes_are_not_shuffled(spark):
    rows = spark.range(3_000).withColumn("key", F.xxhash64(F.col("id") % 1_000))
    hashes = rows.where("id < 100").select("key")
    outside, others = split_by(rows, "key", hashes)
    assert "Exchange" not in outside._jdf.queryExecution().executedPlan().toString()
    ids = sorted(r["id"] for r in outside.collect()), sorted(r["id"] for r in others.collect())
    assert sorted(ids[0] + ids[1]) == list(range(3_000))
    assert all(i % 1_000 >= 100 for i in ids[0]) and len(ids[0]) > 2_600
