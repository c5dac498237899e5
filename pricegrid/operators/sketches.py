"""Quantiles that grow with new releases: small summaries are stored for every delivery and merged when asked.

A summary holds the number of values, the least, the greatest and a KLL sketch of them.  Old rows are never read again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Values that a sketch keeps; ranks are then off by less than half a percent of all values.
KEPT = 800


def add_deliveries(rows: DataFrame, delivery: str, keys: Sequence[str], value: str, table: str) -> None:
    """Store a summary of ``value`` for each of ``keys`` and each delivery in ``rows``; storing a delivery again replaces it.

    ``delivery`` names the column that tells them apart.
    """
    present = rows.where(F.col(value).isNotNull()).groupBy(delivery, *keys)
    summaries = present.agg(
        F.count("*").alias("n_values"), F.min(value).alias("least"), F.max(value).alias("greatest"), F.kll_sketch_agg_double(value, KEPT).alias("sketch")
    )
    summaries.repartition(delivery).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(delivery).parquet(table)


def quantiles(spark: SparkSession, table: str, keys: Sequence[str], shares: Sequence[float]) -> DataFrame:
    """``keys``, ``n_values``, ``least``, ``greatest`` and ``quantiles``, one for each of ``shares``, over all deliveries."""
    merged = spark.read.parquet(table).groupBy(*keys).agg(
        F.sum("n_values").alias("n_values"), F.min("least").alias("least"), F.max("greatest").alias("greatest"), F.kll_merge_agg_double("sketch", KEPT).alias("sketch")
    )
    found = F.array(*(F.kll_sketch_get_quantile_double("sketch", F.lit(float(q))) for q in shares))
    return merged.withColumn("quantiles", found).drop("sketch")
