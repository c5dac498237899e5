"""Spreading keys changes how a join runs, never what it returns."""

from pyspark.sql import functions as F

from pricegrid.operators.skew import spread_join


def test_spread_join_equals_plain_join(spark):
    big = spark.range(0, 3000).select(
        F.when(F.col("id") % 10 < 7, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 5).cast("string"))).alias("k"),
        F.col("id"),
    )
    small = spark.createDataFrame([("hot", 1), ("hot", 2), ("k1", 3), ("k3", 4), ("zz", 5)], "k string, v int")
    plain = sorted(map(tuple, big.join(small, "k").collect()))
    spread = sorted(map(tuple, spread_join(big, small, ["k"], ["id"], parts=7).select("k", "id", "v").collect()))
    assert plain and spread == plain
